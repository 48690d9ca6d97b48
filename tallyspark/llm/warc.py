"""Write payloads to WARC archives and read archives back, in chunks.

No step holds a whole record. A payload is a run of rows with its record's key and a chunk
number; digests are carried from chunk to chunk. A payload of one chunk becomes one WARC record, a longer one
the standard's segments: its first record and continuations. Payloads that an earlier record
has already are written as revisits, without content.

Archives are ``.warc.gz`` files with one gzip member for each record, as WARC tools expect. Spark's text writer
puts them down, so they can go to any file system, and a lost task leaves no half archives. It
ends every row with a separator. A member's last byte is the highest of its size, zero below 16 MB:
that byte is left to the writer.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.storing import stored

BLANK_LINE = b"\r\n\r\n"
LARGEST_CHUNK = 8 << 20
RECORD_ID = "urn:x-record:"
NO_KEY = "*"  # never part of a quoted key
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_COLUMNS = ("record_id string, key string, record_type string, refers_to string, uri string, archive string, "
                  "chunk int, last boolean, n_bytes long, digest string")


def record_id(key: object, tag: int) -> str:
    """A record's name: its key and a hash of its payload, so records that share a key differ."""
    return f"{RECORD_ID}{NO_KEY if key is None else quote(str(key), safe='')}:{tag & (2 ** 64 - 1):016x}"


def key_of(name: str | None) -> str | None:
    """The key in a record's name; None for other archives' names and records without a key."""
    if not name or not name.startswith(RECORD_ID):
        return None
    key = name[len(RECORD_ID):].split(":")[0]
    return None if key == NO_KEY else unquote(key)


def payload_chunks(records: DataFrame, chunk_bytes: int = 1 << 20) -> DataFrame:
    """Cut ``payload`` (NULL: empty) into rows with ``chunk`` from 0, ``last`` and ``data``; ``size`` is its length.

    A record's chunks stay together and in order. Empty payloads give one empty chunk.
    """
    if not 0 < chunk_bytes <= LARGEST_CHUNK:
        raise ValueError(f"chunks must have 1 to {LARGEST_CHUNK} bytes")
    sized = records.withColumn("payload", F.coalesce(F.col("payload").cast("binary"), F.lit(b""))) \
        .withColumn("size", F.octet_length("payload").cast("long"))
    last = F.greatest(F.floor((F.col("size") - 1) / chunk_bytes), F.lit(0)).cast("int")
    return (sized.withColumn("chunk", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("last", F.col("chunk") == last)
            .withColumn("data", F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)))
            .drop("payload"))


def payload_digests(chunks: DataFrame) -> DataFrame:
    """``key``, ``tag``, ``size`` and SHA-256 ``digest`` of every payload, carried through its chunks."""
    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = hashlib.sha256()
        for batch in batches:
            found = []
            for data, last in zip(batch.column("data"), batch.column("last").to_pylist()):
                running.update(data.as_buffer())
                if last:
                    found.append(running.hexdigest())
                    running = hashlib.sha256()
            ended = batch.select(["key", "tag", "size"]).filter(batch.column("last"))
            yield pa.RecordBatch.from_arrays([*ended.columns, pa.array(found, pa.string())],
                                             names=["key", "tag", "size", "digest"])

    kind = chunks.schema["key"].dataType.simpleString()
    return chunks.select("key", "tag", "size", "last", "data").mapInArrow(
        carry, f"key {kind}, tag long, size long, digest string")


def find_revisits(records: DataFrame, least: int, chunk_bytes: int) -> DataFrame:
    """Records whose payload of at least ``least`` bytes a record with a smaller key has too, named ``first``."""
    large = payload_digests(payload_chunks(records.where(F.octet_length("payload") >= least), chunk_bytes))
    digests = stored(large)
    firsts = digests.groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies")) \
        .where((F.col("copies") > 1) & F.col("first").isNotNull()).drop("copies")
    return digests.join(firsts, "digest").where(~F.col("key").eqNullSafe(F.col("first"))).distinct()


def header(fields: dict[str, object]) -> bytes:
    """A WARC record's header; fields without a value are left out."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + BLANK_LINE


def http_header(size: int, content_type: str) -> bytes:
    return f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {size}".encode() + BLANK_LINE


def archive_members(chunks: DataFrame, date: str, content_type: str) -> DataFrame:
    """Every chunk as the gzip member of one WARC record, without its last byte."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = hashlib.sha256()
        for batch in batches:
            members = []
            for row in zip(*(batch.column(c) for c in ("key", "tag", "uri", "size", "chunk", "last", "data", "first", "digest"))):
                key, tag, uri, size, chunk, last, data, first, digest = (value.as_py() for value in row)
                name, revisit = record_id(key, tag), digest is not None
                block = data if chunk else http_header(size, content_type) + data
                running.update(data)
                if last and not revisit:
                    digest = running.hexdigest()
                fields = {
                    "WARC-Type": "continuation" if chunk else "revisit" if revisit else "response",
                    "WARC-Record-ID": f"<{name}:{chunk + 1}>" if chunk else f"<{name}>",
                    "WARC-Date": date,
                    "WARC-Target-URI": uri and re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), uri),
                    "WARC-Profile": SAME_PAYLOAD if revisit else None,
                    "WARC-Refers-To": f"<{record_id(first, tag)}>" if revisit else None,
                    "WARC-Payload-Digest": digest and f"sha256:{digest}",
                    "WARC-Segment-Number": None if last and not chunk else chunk + 1,
                    "WARC-Segment-Origin-ID": f"<{name}>" if chunk else None,
                    "WARC-Segment-Total-Length": size + len(http_header(size, content_type)) if last and chunk else None,
                    "Content-Type": None if chunk else "application/http; msgtype=response",
                    "Content-Length": len(block),
                }
                members.append(zlib.compress(header(fields) + block + BLANK_LINE, wbits=31)[:-1])
                if last:
                    running = hashlib.sha256()
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])

    return chunks.mapInArrow(write, "member binary")


def write_archives(pages: DataFrame, path: str, key: str, payload: str, uri: str, least: int = 100,
                   content_type: str = "text/html; charset=utf-8", chunk_bytes: int = 1 << 20) -> None:
    """Write one WARC record for each row to new archives in the folder ``path``.

    Of records with equal payloads of at least ``least`` bytes, the one with the smallest key
    is the response and the others revisit it. Rows that share that key are all responses; a NULL key
    counts as larger than any other. NULL payloads are empty, NULL addresses are left out. An
    empty table gives an archive without records.
    """
    records = pages.select(F.col(key).alias("key"), F.col(uri).alias("uri"), F.col(payload).alias("payload"),
                           F.xxhash64(payload).alias("tag"))
    revisits = stored(find_revisits(records.drop("uri"), least, chunk_bytes)).select(
        F.col("key").alias("_key"), F.col("tag").alias("_tag"), "first", "digest", F.col("size").alias("_size"))
    # Few pages repeat others: this table is small or the pages are joined on their own, evenly spread keys.
    joined = records.join(revisits, F.col("key").eqNullSafe(F.col("_key")) & (F.col("tag") == F.col("_tag")), "left")
    chunks = payload_chunks(joined.withColumn("payload", F.when(F.col("digest").isNull(), F.col("payload"))), chunk_bytes)
    sized = chunks.withColumn("size", F.coalesce("_size", "size")).drop("_key", "_tag", "_size")
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archive_members(sized, now, content_type).select(F.col("member").cast("string")) \
        .write.option("lineSep", "\0").text(path)
    name_archives(pages.sparkSession, path)


def name_archives(spark: SparkSession, path: str) -> None:
    """Give the text writer's files the ending of archives."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in files.listStatus(folder):
        name = status.getPath().getName()
        if name.endswith(".txt"):
            files.rename(status.getPath(), folder.suffix(f"/{name.removesuffix('.txt')}.warc.gz"))


class RecordReader:
    """Follows one archive's bytes as they come and gives a row for every piece of a record's payload."""

    def __init__(self, archive: str):
        self.archive = archive
        self.waiting = b""           # bytes of a header that has not ended yet
        self.fields: dict[str, str] | None = None
        self.left = 0                # bytes of the block still to come
        self.http = False            # inside the HTTP header that starts a block
        self.name: str | None = None
        self.chunk, self.size, self.running = 0, 0, hashlib.sha256()

    def feed(self, piece: bytes) -> Iterator[tuple]:
        piece = self.waiting + piece
        self.waiting = b""
        while piece:
            if self.fields is None:
                # The blank line after a record may be read as the start of the next header.
                piece = piece.lstrip(b"\r\n")
                head, found, rest = piece.partition(BLANK_LINE)
                if not found:
                    self.waiting = piece
                    return
                self.begin(head)
                piece = rest
                if not self.left:
                    yield self.row(b"")
                continue
            if self.http:
                head, found, rest = piece.partition(BLANK_LINE)
                if not found and len(piece) < self.left:
                    self.waiting = piece
                    return
                self.http = False
                self.left -= len(head) + len(found)
                piece = rest
                length = re.search(rb"(?im)^content-length: *(\d+)", head)
                if self.fields["warc-type"] == "revisit" and length:
                    self.size = int(length[1])
                if not self.left:
                    yield self.row(b"")
                continue
            data, piece = piece[:self.left], piece[self.left:]
            self.left -= len(data)
            yield self.row(data)

    def begin(self, head: bytes) -> None:
        version, *lines = head.decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"{self.archive}: a record starts with {version[:40]!r}")
        pairs = (line.partition(":") for line in lines)
        self.fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
        self.left = int(self.fields["content-length"])
        if self.fields["warc-type"] == "continuation":
            if self.name != self.fields.get("warc-segment-origin-id", "").strip("<>"):
                raise ValueError(f"{self.archive}: a segment doesn't follow the ones before it")
            return
        self.name = self.fields.get("warc-record-id", "").strip("<>")
        self.kind, self.uri = self.fields["warc-type"], self.fields.get("warc-target-uri")
        self.refers_to = self.fields.get("warc-refers-to", "").strip("<>")
        self.http = self.fields.get("content-type", "").startswith("application/http") and self.left > 0
        self.chunk, self.size, self.running = 0, 0, hashlib.sha256()

    def row(self, data: bytes) -> tuple:
        """The row of a piece; the last of a record or segment also ends it."""
        fields = self.fields
        self.running.update(data)
        self.size += len(data)
        ended = not self.left
        last = ended and ("warc-segment-number" not in fields or "warc-segment-total-length" in fields)
        digest = self.running.hexdigest()
        written = fields.get("warc-payload-digest", "")
        if last and written.startswith("sha256:"):
            if self.kind == "revisit":
                digest = written[7:]
            elif digest != written[7:]:
                raise ValueError(f"{self.archive}: the payload of {self.name} doesn't have the digest written for it")
        found = (self.name, key_of(self.name), self.kind, key_of(self.refers_to), self.uri, self.archive,
                 self.chunk, last, self.size, digest, data)
        self.chunk += 1
        if ended:
            self.fields = None
        return found


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all ``.warc.gz`` files in ``path``, a row for each chunk of a payload.

    ``n_bytes`` and ``digest`` (SHA-256) cover the payload up to and with the chunk, so in the row that
    is ``last`` they describe all of it; for a revisit they are those of the payload it refers to. ``key``
    and ``refers_to`` are the keys given to ``write_archives``, as text. With ``payloads``, ``data``
    holds the chunk; without, only last rows are returned. Damaged archives raise an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            rows = []
            for value, archive in zip(batch.column(0), batch.column(1).to_pylist()):
                if reader is None or reader.archive != archive:
                    reader = RecordReader(archive)
                rows += [row if payloads else row[:-1] for row in reader.feed(value.as_py() + BLANK_LINE)
                         if payloads or row[7]]
            columns = list(zip(*rows)) or [[]] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema)

    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    columns = RECORD_COLUMNS + (", data binary" if payloads else "")
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])
    lines = spark.read.option("lineSep", BLANK_LINE.decode()).text(f"{path.rstrip('/')}/*.warc.gz")
    return lines.select(F.col("value").cast("binary"), F.col("_metadata.file_path")).mapInArrow(read, columns)
