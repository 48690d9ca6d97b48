"""Remove every passage that already stood earlier in the corpus.

Repeats are found by matching hashes, not by sorting suffixes as a suffix array would. In each
window of ``length`` bytes the 32-byte string with the smallest hash is its anchor, so equal
windows have equal anchors wherever they stand, and about one position in thirty-five is an
anchor. Hashes of anchors and their contexts are grouped and each group is ranked by document: a
context seen before settles all its windows at once. Only where one anchor has different contexts
are the hashes of the single windows grouped and ranked in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.llm.prefilter import drop_unwanted, split_wanted
from tallyspark.llm.storing import stored
from tallyspark.llm.words import BYTE_VALUES, columns, hash_spans, mix, scales, slices, utf8

ANCHOR = 32
STARTS = 1 << 19
PLACE = np.uint64((1 << 20) - 1)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if reach < width else values


def sampled_contexts(data: np.ndarray, rows: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows that share an anchor: (start, windows, anchor hash, hash of the text they span)."""
    open_at = np.zeros(len(data) + 1, dtype=np.int32)
    usable = rows[1:] - rows[:-1] >= length
    np.add.at(open_at, rows[:-1][usable], 1)
    np.add.at(open_at, rows[1:][usable] - length + 1, -1)
    whole = np.cumsum(open_at[:-1]) > 0
    up, down = scales(min(STARTS + length, len(data)))
    for low in range(0, len(data) - length + 1, STARTS):
        inside = whole[low:min(low + STARTS, len(data) - length + 1)]
        if not inside.any():
            continue
        part = data[low:low + len(inside) + length - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[part] * up[:len(part)], out=sums[1:])
        grams = (sums[ANCHOR:] - sums[:-ANCHOR]) * down[:len(part) - ANCHOR + 1]
        grams = mix(grams)
        place = np.arange(len(grams), dtype=np.uint64)
        anchor = sliding_least((grams & ~PLACE) | place, length - ANCHOR + 1) & PLACE
        change = np.ones(len(inside) + 1, dtype=bool)
        change[1:-1] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
        edges = np.flatnonzero(change)
        start, end = edges[:-1], edges[1:]
        held = inside[start]
        start, end = start[held], end[held]
        span = (sums[end + length - 1] - sums[start]) * down[start]
        yield start + low, end - start, grams[anchor[start].astype(np.int64)], mix(span + (end - start).astype(np.uint64))


def earlier_in_batch(value: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which rows repeat a value that an earlier document or an earlier start of the batch has.

    ``doc`` numbers the documents in corpus order; equal numbers are the same document.
    """
    order = np.lexsort((start, doc, value))
    v, d, s = value[order], doc[order], start[order]
    fresh = np.r_[True, v[1:] != v[:-1]]
    first = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    again = np.empty(len(order), dtype=bool)
    again[order] = (d != d[first]) | (s != s[first])
    return again


def corpus_order(batch: pa.RecordBatch) -> np.ndarray:
    """Number the rows of a batch by (document, version)."""
    doc = batch.column("doc")
    keys = np.column_stack([doc.to_numpy(), batch.column("version").to_numpy().astype(np.int64)])
    return np.unique(keys, axis=0, return_inverse=True)[1].ravel()


def _rows(batch: pa.RecordBatch, row: np.ndarray, *found: np.ndarray, names: list[str]) -> pa.RecordBatch:
    at = pa.array(row)
    found = tuple(f.astype(np.int32) if n in ("start", "windows") else f for f, n in zip(found, names, strict=True))
    return columns(batch.column("doc").take(at), batch.column("version").take(at), *found, names=["doc", "version", *names])


RUN = "doc long, version short, start int, windows int"


def contexts(texts: DataFrame, length: int) -> DataFrame:
    """One row per sampled suffix; ``again`` marks those that their own batch already shows as repeats."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, before = [], 0
            for part in slices(batch.column("text")):
                data, rows = utf8(part)
                for start, *rest in sampled_contexts(data, rows, length):
                    row = np.searchsorted(rows, start, side="right") - 1
                    found.append((row + before, start - rows[row], *rest))
                before += len(part)
            if not found:
                continue
            row, start, windows, anchor, context = (np.concatenate(x) for x in zip(*found, strict=True))
            again = earlier_in_batch(context, corpus_order(batch)[row], start)
            # Settled rows need no company: a value of their own spreads them over the tasks.
            anchor = np.where(again, mix(context + np.arange(len(row), dtype=np.uint64)), anchor)
            yield _rows(batch, row, start, windows.astype(np.int64), anchor, context, again,
                        names=["start", "windows", "anchor", "context", "again"])

    return texts.mapInArrow(sample, RUN + ", anchor long, context long, again boolean")


def single_windows(marked: DataFrame, length: int) -> DataFrame:
    """One row per window of the given runs, with the hash of its text."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                data, rows = utf8(part.column("text"))
                runs = part.column("runs")
                row = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
                flat = runs.flatten()
                start, windows = (flat.field(n).to_numpy() for n in ("start", "windows"))
                row, first = np.repeat(row, windows), np.repeat(start, windows)
                place = first + np.arange(len(first)) - np.repeat(np.cumsum(windows) - windows, windows)
                order = np.lexsort((place, row))
                row, place = row[order], place[order]
                at = rows[row] + place
                value = hash_spans(data, at, at + length, BYTE_VALUES)
                again = earlier_in_batch(value, corpus_order(part)[row], place)
                value = np.where(again, mix(value + np.arange(len(row), dtype=np.uint64)), value)
                yield _rows(part, row, place, np.ones(len(row), np.int64), value, again,
                            names=["start", "windows", "value", "again"])

    return marked.mapInArrow(spread, RUN + ", value long, again boolean")


def remove_repeats(docs: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text",
                   whole_characters: bool = False) -> DataFrame:
    """Cut out every byte covered by a ``length``-byte string that also starts earlier in the corpus.

    "Earlier" means a smaller ``key``, or an earlier start in the same document; strings never
    cross documents and are judged on the input. Returns the input's columns without the text,
    and ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the remaining
    bytes). ``whole_characters`` keeps a character unless all its bytes are covered, so ``kept``
    is valid UTF-8. NULL counts as empty and comes before other keys; rows that repeat key and
    text are one document and do not remove each other; an empty table gives an empty result.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    docs = docs.drop(*[c for c in added if c not in (key, text)])
    # A version tells texts apart that share a key; without a key, the text's hash stands in.
    digest = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    own = docs.withColumns({"_doc": F.coalesce(F.col(key).cast("long"), F.shiftright(digest, 1) - (1 << 62)),
                            "_version": F.pmod(digest, F.lit(32768)).cast("short")})
    texts = own.select(F.col("_doc").alias("doc"), F.col("_version").alias("version"), F.col(text).alias("text"))

    def not_first(value: str) -> Column:
        return F.rank().over(Window.partitionBy(*value.split()).orderBy("doc", "version", "start")) > 1

    def runs(which: Column) -> Column:
        return F.collect_set(F.when(which, F.struct("start", "windows")))

    by_anchor = Window.partitionBy("anchor")
    sampled = stored(contexts(texts, length)
               .withColumn("low", F.min("context").over(by_anchor)).withColumn("high", F.max("context").over(by_anchor))
               .withColumn("again", F.col("again") | not_first("anchor context")).where("again or low != high")
               .groupBy("doc", "version").agg(runs(F.col("again")).alias("settled"), runs(~F.col("again")).alias("runs")))
    unsettled = sampled.where(F.size("runs") > 0).select("doc", "version", "runs")
    spans = drop_unwanted(texts, unsettled, "doc").join(unsettled, ["doc", "version"])
    merged = stored(single_windows(spans.select("doc", "version", "text", "runs"), length)
              .withColumn("again", F.col("again") | not_first("value")).where("again")
              .groupBy("doc", "version").agg(runs(F.lit(True)).alias("single")))
    nothing = F.array().cast("array<struct<start:int,windows:int>>")
    covered = (sampled.select("doc", "version", "settled").join(merged, ["doc", "version"], "full")
               .select(F.col("doc").alias("_doc"), F.col("version").alias("_version"),
                       F.concat(F.coalesce("settled", nothing), F.coalesce("single", nothing)).alias("_runs"))
               .where(F.size("_runs") > 0))

    held = docs.drop(text).columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                data, rows = utf8(part.column("_text"))
                counts, kept = [], []
                for row, runs in enumerate(part.column("_runs")):
                    own = data[rows[row]:rows[row + 1]]
                    if not runs.is_valid:
                        counts.append((len(own), 0, 0))
                        kept.append(own.tobytes())
                        continue
                    start, windows = (runs.values.field(n).to_numpy() for n in ("start", "windows"))
                    change = np.zeros(len(own) + 1, dtype=np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + windows + length - 1, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    if whole_characters:
                        begins = np.flatnonzero((own & 0xC0) != 0x80)
                        gone = np.repeat(np.logical_and.reduceat(gone, begins), np.diff(np.r_[begins, len(own)]))
                    counts.append((len(own), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
                    kept.append(own[~gone].tobytes())
                table = np.array(counts, dtype=np.int64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in held), *map(pa.array, table.T),
                                                  pa.array(kept, pa.binary())], names=[*held, *added])

    schema = docs.select(*held).schema
    for name in added[:3]:
        schema = schema.add(name, "long")
    # Documents without repeats need no join, so their texts stay where they are.
    touched, clean = split_wanted(own.withColumnRenamed(text, "_text"), covered, "_doc")
    marked = touched.join(covered, ["_doc", "_version"], "left").select(*held, "_text", "_runs")
    return marked.union(clean.select(*held, "_text", F.lit(None).cast("array<struct<start:int,windows:int>>"))).mapInArrow(
        cut, schema.add("kept", "binary"))
