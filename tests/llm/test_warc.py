"""Archives written and read back, with made-up payloads that look like parts of archives."""

from __future__ import annotations

import glob
import gzip
import hashlib
import random

import pytest

from tallyspark.llm import queries, warc


def pages() -> list[tuple[int | None, str | None, str | None]]:
    """Made-up pages: copies, NULLs, empty ones, and text full of the marks that end headers."""
    draw = random.Random(8)
    odd = ["".join(draw.choices(["\r", "\n", "\r\n", "\r\n\r\n", "a", "é", "\0", "WARC/1.1\r\n"], k=n)) for n in range(0, 200, 9)]
    texts = ["x" * 99, "x" * 99, "y" * 100, "y" * 100, "y" * 100, "é" * 50, "é" * 50, "", None, "long " * 9000, "long " * 9000, *odd]
    rows = [(i, f"http://host.example/{i} a\n", text) for i, text in enumerate(texts)]
    return [*rows, (None, None, "y" * 100), (3, "http://again.example", "y" * 100), (3, "http://other.example", "only here " * 20),
            (2, "http://again.example", "y" * 100)]


def expected(rows):
    """What each row's record must say, from the rule itself."""
    found = []
    for key, _, text in rows:
        payload = (text or "").encode()
        same = [k for k, _, t in rows if (t or "").encode() == payload and k is not None]
        first = min(same) if len(payload) >= 100 and same else key
        found.append((key, len(payload), hashlib.sha256(payload).hexdigest(), "response" if key == first else "revisit",
                      None if key == first else first))
    return found


def test_pages_come_back_with_sizes_digests_and_revisits(spark, scratch):
    rows = pages()
    spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, html string, key string, tag string") \
        .repartition(3).write.parquet(f"{scratch}/pages.parquet")
    got = [tuple(r) for r in queries.archived_pages(spark, scratch).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


@pytest.mark.parametrize("chunk_bytes", [7, 1000, 1 << 20])
def test_payloads_are_whole_again_from_chunks_of_any_size(spark, scratch, chunk_bytes):
    rows = [r for r in pages() if chunk_bytes > 100 or len(r[2] or "") < 1000]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    warc.write_archives(docs, f"{scratch}/a", "page_id", "html", "url", chunk_bytes=chunk_bytes)
    chunks = warc.read_archives(spark, f"{scratch}/a").collect()
    payloads: dict[str, bytes] = {}
    for row in sorted(chunks, key=lambda r: (r.record_id, r.chunk)):
        if row.record_type == "response" and row.key not in ("2", "3"):
            payloads[row.key] = payloads.get(row.key, b"") + row.data
            assert row.n_bytes == len(payloads[row.key])
            assert row.digest == hashlib.sha256(payloads[row.key]).hexdigest()
    responses = [key for key, _, _, kind, _ in expected(rows) if kind == "response" and key not in (2, 3)]
    assert payloads == {str(key): (text or "").encode() for key, _, text in rows if key in responses}
    assert max(len(r.data) for r in chunks) <= chunk_bytes


def test_every_record_is_a_gzip_member_of_its_own(spark, scratch):
    docs = spark.createDataFrame([(i, "http://host.example", "text " * i) for i in range(30)], "k long, u string, p string")
    warc.write_archives(docs.coalesce(1), f"{scratch}/a", "k", "p", "u")
    raw = b"".join(open(f, "rb").read() for f in glob.glob(f"{scratch}/a/*.warc.gz"))
    records = [gzip.decompress(b"\x1f\x8b\x08" + member) for member in raw.split(b"\x1f\x8b\x08")[1:]]
    assert len(records) == 30
    assert all(r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") for r in records)


def test_an_empty_table_and_a_damaged_payload(spark, scratch):
    schema = "k long, u string, p string"
    warc.write_archives(spark.createDataFrame([], schema), f"{scratch}/empty", "k", "p", "u")
    assert warc.read_archives(spark, f"{scratch}/empty").collect() == []
    warc.write_archives(spark.createDataFrame([(1, "u", "text")], schema).coalesce(1), f"{scratch}/a", "k", "p", "u")
    content = b"".join(gzip.open(f).read() for f in glob.glob(f"{scratch}/a/*.warc.gz"))
    reader = warc.RecordReader("archive")
    assert [row[-1] for row in reader.feed(content)] == [b"text"]
    with pytest.raises(ValueError, match="digest"):
        list(warc.RecordReader("archive").feed(content.replace(b"text\r\n", b"tent\r\n")))
