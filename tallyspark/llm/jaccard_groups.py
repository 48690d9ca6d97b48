"""Link documents whose sets of word shingles are similar, and find their connected classes.

Documents with equal sets are one node. Nodes that share a rare shingle are first compared in
random gatherings and with the node that gained most links there, which joins most similar documents
into groups. For each group the
union of its members' leading shingles stands in a matrix (shingle, group). A group is opened
for a document of another group only if they share shingles there, and of its members only those
are compared exactly whose count of shared leading shingles still allows a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.llm.components import smallest_reachable
from tallyspark.llm.frequent import most_frequent
from tallyspark.llm.prefilter import drop_unwanted
from tallyspark.llm.storing import stored
from tallyspark.llm.words import columns, distinct, mix, shared_count, shingle_sets

COMMON_SHINGLES = 2_000_000
GATHERING = 32
MANY_PAIRS = 1
FRUITLESS = 20


def _signature(values: np.ndarray) -> tuple[int, int]:
    """Two independent sums that identify a set of hashes."""
    first, second = mix(values ^ np.uint64(0x1234567)).sum(), mix(values + np.uint64(0x89ABCDE)).sum()
    return int(first.view(np.int64)), int(second.view(np.int64))


def sketch(values: np.ndarray) -> bytes:
    """A bitmap of a set of hashes; its width is a power of two and at least twice the set's size."""
    width = max(64, 1 << (2 * len(values)).bit_length())
    bits = np.zeros(width, dtype=bool)
    bits[(values & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def most_shared(a: bytes, a_size: int, b: bytes, b_size: int) -> int:
    """How many values two sets can share at the most, by their sketches.

    A bit that only one sketch has stands for at least one value that the other set lacks. A wider
    sketch is folded to the width of the other.
    """
    one, other = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    while len(one) > len(other):
        one = one[:len(one) // 2] | one[len(one) // 2:]
    while len(other) > len(one):
        other = other[:len(other) // 2] | other[len(other) // 2:]
    return min(a_size - int(np.bitwise_count(one & ~other).sum()), b_size - int(np.bitwise_count(other & ~one).sum()))


def shingle_signatures(docs: DataFrame, width: int, text: str) -> DataFrame:
    """Add the size of each text's shingle set (``n_shingles``), its signature (``node``, ``check``) and ``sketch``."""
    held = [c for c in docs.columns if c != text]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sketches = [], []
            for values in shingle_sets(batch.column(text), width):
                rows.append((len(values), *_signature(values)))
                sketches.append(sketch(values))
            table = np.array(rows, dtype=np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in held), *map(pa.array, table.T), pa.array(sketches, pa.binary())],
                names=[*held, "n_shingles", "node", "check", "sketch"])

    schema = docs.select(*held).schema
    for name in ("n_shingles", "node", "check"):
        schema = schema.add(name, "long")
    return docs.mapInArrow(sign, schema.add("sketch", "binary"))


def common_shingles(docs: DataFrame, width: int, text: str) -> np.ndarray:
    """Shingles that many different texts share, most frequent last; at most ``COMMON_SHINGLES``.

    They only set the order in which shingles are looked at. Any order finds the same links, so
    the bound on this list affects speed alone.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {(len(s), int(s[0]), int(s[-1])): s for s in shingle_sets(batch.column(0), width) if len(s)}
            if sets:
                shingle, times = np.unique(np.concatenate(list(sets.values())), return_counts=True)
                often = times >= 3
                yield columns(shingle[often], times[often].astype(np.int64), names=["shingle", "times"])

    counted = stored(docs.select(text).mapInArrow(count, "shingle long, times long").groupBy("shingle")
                     .agg(F.sum("times").alias("times")))
    found = most_frequent(counted, "times", COMMON_SHINGLES).toPandas().sort_values(["times", "shingle"])
    return found["shingle"].to_numpy(np.int64).view(np.uint64)


def leading_shingles(docs: DataFrame, width: int, percent: int, common: np.ndarray, text: str) -> DataFrame:
    """The shingles of which two similar sets must share one, as (``shingle``, ``node``, ``place``).

    ``place`` counts the node's shingles that stand before this one in the common order.

    Similar sets have at least ``percent`` of the larger one in common. If each set is put in
    one fixed order, rare shingles first, they meet within their first
    ``n - ceil(percent * n / 100) + 1``. Equal sets within a task are written once.
    """
    ordered = np.sort(common)
    place = np.argsort(common).astype(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast((ordered, place))

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        seen: set[int] = set()
        for batch in batches:
            found, nodes, sizes = [], [], []
            for values in shingle_sets(batch.column(0), width):
                node = _signature(values)[0]
                if not len(values) or node in seen:
                    continue
                seen.add(node)
                order = values >> np.uint64(1)
                if len(known):
                    at = np.searchsorted(known, values)
                    at[at == len(known)] = 0
                    frequent = known[at] == values
                    order[frequent] = rank[at[frequent]] + np.uint64(1 << 63)
                first = len(values) - -(-percent * len(values) // 100) + 1
                leading = np.argpartition(order, first - 1)[:first]
                found.append(values[leading[np.argsort(order[leading])]])
                nodes.append(node)
                sizes.append(first)
            if found:
                yield columns(np.concatenate(found), np.repeat(np.array(nodes, np.int64), sizes),
                              np.concatenate([np.arange(n) for n in sizes]), names=["shingle", "node", "place"])

    return docs.select(text).mapInArrow(lead, "shingle long, node long, place long")


def possible(pairs: DataFrame, signed: DataFrame, percent: int, key: str) -> DataFrame:
    """The pairs (``a``, ``b``) whose sketches leave room for a link.

    Comparing a pair exactly takes a copy of both texts to one place. Sketches are some twenty times smaller.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for a, a_size, b, b_size in zip(*(batch.column(c).to_pylist() for c in ("a_sketch", "a_size", "b_sketch", "b_size"))):
                both = most_shared(a, a_size, b, b_size)
                good.append(100 * both >= percent * (a_size + b_size - both))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    a, b = (signed.select(F.col(key).alias(s), F.col("n_shingles").alias(f"{s}_size"), F.col("sketch").alias(f"{s}_sketch"))
            for s in "ab")
    return pairs.join(a, "a").join(b, "b").mapInArrow(keep, "a long, b long").distinct()


def linked(pairs: DataFrame, docs: DataFrame, width: int, percent: int, key: str, text: str) -> DataFrame:
    """The pairs (``a``, ``b``) of document keys whose shingle sets reach the similarity exactly."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                # The rows of one task come in runs of equal b, so its text is cut into shingles once.
                b_ids = part.column("b").to_numpy()
                new = np.flatnonzero(np.r_[True, b_ids[1:] != b_ids[:-1]])
                second = list(shingle_sets(part.column("b_text").take(pa.array(new)), width))
                run = np.searchsorted(new, np.arange(len(b_ids)), side="right") - 1
                good = []
                for row, one in enumerate(shingle_sets(part.column("a_text"), width)):
                    other = second[run[row]]
                    both = shared_count(one, other)
                    good.append(100 * both >= percent * (len(one) + len(other) - both))
                yield part.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    wanted = pairs.select(F.col("a").alias("_key")).union(pairs.select(F.col("b").alias("_key")))
    side = drop_unwanted(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), wanted, "_key")
    met = (pairs.join(side.select(F.col("_key").alias("a"), F.col("_text").alias("a_text")), "a")
           .join(side.select(F.col("_key").alias("b"), F.col("_text").alias("b_text")), "b"))
    return met.select("a", "a_text", "b", "b_text").mapInArrow(keep, "a long, b long")


def near(percent: int) -> str:
    """Sizes that do not rule out a link by themselves."""
    return f"100 * least(a_size, b_size) >= {percent} * greatest(a_size, b_size)"


def early(size: Column, place: Column, percent: int) -> Column:
    """Whether a link with a set of equal or larger size can have its first common shingle at ``place``."""
    return 2 * percent * size <= (100 + percent) * (size - place)


def hosted(dealt: DataFrame, gathering: list[str], first: list[Column], percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of each node with the host of its gathering, where their groups differ.

    The host is the node that comes ``first``. That makes a pair for a row at most, however large a gathering is.
    """
    host = dealt.groupBy(*gathering).agg(F.min(F.struct(*first, "id", "size", "group")).alias("host"))
    return (dealt.join(host, gathering)
            .select(F.col("id").alias("a"), F.col("size").alias("a_size"), F.col("host.id").alias("b"),
                    F.col("host.size").alias("b_size"), "group", F.col("host.group").alias("b_group"))
            .where("group != b_group").where(near(percent)).select("a", "b").distinct())


def gathered(postings: DataFrame, percent: int, turn: int) -> DataFrame:
    """A few pairs (``a``, ``b``) of different groups for each shingle, others in each ``turn``.

    Only early shingles count, as sets that meet there are mostly similar. The nodes of a shingle are
    dealt into gatherings of about ``GATHERING``. In each, all are paired with the one that has the
    fewest rarer shingles: among copies that is the least changed one, which most others are similar to.
    """
    postings = postings.where(early(F.col("size"), F.col("place"), percent))
    sizes = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("nodes"))
    dealt = postings.join(sizes, "shingle").withColumn("seat", F.pmod(
        F.xxhash64("id", F.lit(turn)), F.ceil(F.col("nodes") / GATHERING)))
    return hosted(dealt, ["shingle", "seat"], [F.col("place")], percent)


def centred(postings: DataFrame, percent: int, links: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of nodes with the one that has most ``links`` among those that share an early shingle.

    Copies with many changes are similar to the original and to few other copies. Small gatherings mostly
    lack the original, but it stands out by its links there.
    """
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    dealt = postings.where(early(F.col("size"), F.col("place"), percent)).join(ends, "id", "left")
    return hosted(dealt, ["shingle"], [-F.coalesce("links", F.lit(0)), F.col("place")], percent)


def matrix_rows(postings: DataFrame, percent: int) -> DataFrame:
    """The rows whose shingle occurs in several groups.

    ``foreign`` is the number of nodes of other groups that have the shingle early, 0 if the row's own node has not.
    """
    soon = early(F.col("size"), F.col("place"), percent)
    matrix = postings.groupBy("shingle", "group").agg(F.count_if(soon).alias("members"))
    sizes = (matrix.groupBy("shingle").agg(F.sum("members").alias("nodes"), F.count(F.lit(1)).alias("groups"))
             .where("groups > 1").drop("groups"))
    bound = matrix.join(sizes, "shingle").select("shingle", "group", (F.col("nodes") - F.col("members")).alias("foreign"))
    return postings.join(bound, ["shingle", "group"]).withColumn("foreign", F.when(soon, F.col("foreign")).otherwise(0))


def opened(held: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups that share leading shingles early enough for a link.

    Linked sets of sizes a and b have at least ``percent * (a + b) / (100 + percent)`` shingles in
    common. The first of them in the common order must leave that many places in either set. So the
    smaller set needs only its earliest leading shingles, and copies with many changes of their
    own, which come first as rare ones, do not meet at the shingles that the whole family shares.
    The last shared leading shingle bounds what may follow it in the same way.
    """
    a, b = (held.select("shingle", *[F.col(c).alias(f"{s}_{c}") for c in ("id", "size", "place", "group")]) for s in "ab")
    room = F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place"))
    needed = percent * (F.col("a_size") + F.col("b_size"))
    met = (a.where(early(F.col("a_size"), F.col("a_place"), percent)).join(b, "shingle").where("a_group != b_group").where(near(percent))
           .where("a_size < b_size or a_size = b_size and a_id < b_id").where(needed <= (100 + percent) * room))
    seen = met.groupBy(F.col("a_id").alias("a"), F.col("b_id").alias("b")).agg(
        (F.count(F.lit(1)) - 1 + F.min(room)).alias("most"), F.first(needed).alias("needed"))
    return seen.where(F.col("needed") <= (100 + percent) * F.col("most")).select("a", "b")


def similar_classes(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to every document (without its text).

    Two documents are linked when their sets of distinct ``width``-word shingles (A to Z
    lower-cased) share at least ``percent`` per cent of their union; ``component_id`` is the
    smallest key reachable by links, the document's own included. Texts with fewer words have
    their whole word sequence as one shingle. Empty and NULL texts are linked with nothing.
    ``key`` is a long that identifies a text; rows that repeat one get equal results, and rows
    with a NULL key take part only through equal texts. An empty table gives an empty result.
    """
    added = ["n_shingles", "component_id", "node", "check", "sketch"]
    docs = docs.drop(*[c for c in added if c != text and c != key])
    signed = stored(shingle_signatures(docs, width, text))
    nodes = stored(signed.where("n_shingles > 0").groupBy("node", "check", "n_shingles")
             .agg(F.min(key).alias("id")).where("id is not null"))

    leading = leading_shingles(docs, width, percent, common_shingles(docs, width, text), text)
    by_shingle = Window.partitionBy("shingle")
    shared = (leading.withColumn("low", F.min("node").over(by_shingle)).withColumn("high", F.max("node").over(by_shingle))
              .where("low != high").select("shingle", "node", "place"))
    size = nodes.select("node", "id", F.col("n_shingles").alias("size"))
    postings = stored(shared.distinct().join(size, "node")
                .select("shingle", "id", "size", "place"))
    held, roots, turn, every = postings.withColumn("group", F.col("id")), None, 0, False
    while True:
        if every:
            pairs = opened(held, percent)
        else:
            pairs = centred(held, percent, found) if turn % 2 else gathered(held, percent, turn)
        tried = stored(pairs)
        close = stored(possible(tried, signed, percent, key))
        found = stored(linked(close, docs, width, percent, key, text))
        # The groups so far stand for the links that made them.
        roots = smallest_reachable(found if roots is None else found.union(roots))
        if every:
            break
        held = stored(matrix_rows(postings.join(roots.withColumnRenamed("node", "id"), "id", "left")
                           .withColumn("group", F.coalesce("root", "id")).drop("root"), percent))
        # Gatherings go on while they join groups; what remains is compared completely. A turn without
        # any link, or without any pair to try, would only be followed by more of its kind.
        rows, apart = held.agg(F.count(F.lit(1)), F.coalesce(F.sum("foreign"), F.lit(0)) / 2).first()
        every = apart <= MANY_PAIRS * rows or FRUITLESS * found.count() <= tried.count()
        turn += 1

    classes = nodes.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "node", "check", "n_shingles", F.coalesce("root", "id").alias("component_id"))
    return (signed.drop("sketch").join(classes, ["node", "check", "n_shingles"], "left")
            .withColumn("component_id", F.coalesce("component_id", F.col(key))).drop("node", "check"))
