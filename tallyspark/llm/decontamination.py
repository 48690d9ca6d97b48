"""Find test items of a benchmark inside documents, however long the documents are.

A short item inside a long document has a tiny Jaccard similarity to it, so plain MinHash
banding misses it. What matters is containment: the share of the item's word shingles that the
document has. Items are partitioned by size, and an item of ``n`` shingles is searched by its
``n - ceil(threshold * n) + 1`` smallest hashes: a document without any of them lacks too many
shingles to contain the item. Documents that hold one are checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.words import combine, distinct, slices, word_hashes

BLOCK_SHINGLES = 2_000_000
FILTER_BITS = 22


class ItemIndex:
    """The smallest shingle hashes of a block of items, and all their shingles for the exact check."""

    def __init__(self, items: list[tuple[object, np.ndarray]], percent: int):
        self.sets = [values for _, values in items]
        self.names = [name for name, _ in items]
        self.needed = [-(-percent * len(values) // 100) for values in self.sets]
        # Items of one size class have minima of one number; each list stays sorted by hash.
        minima = [values[:len(values) - need + 1] for values, need in zip(self.sets, self.needed, strict=True)]
        owner = np.repeat(np.arange(len(minima)), [len(m) for m in minima])
        hashes = np.concatenate(minima) if minima else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner = hashes[order], owner[order]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def candidates(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``runs``, item) wherever a shingle is one of an item's minima."""
        place = np.flatnonzero(self.filter[runs >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.hashes, runs[place], side="left")
        many = np.searchsorted(self.hashes, runs[place], side="right") - low
        first = np.repeat(low - np.r_[0, np.cumsum(many)[:-1]], many) if len(many) else low
        return np.repeat(place, many), self.owner[first + np.arange(many.sum())]


def find_items(docs: DataFrame, items: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id",
               text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of an item and a document that holds at least ``percent`` per cent of its shingles.

    Returns ``item_key``, ``key``, ``shared`` and ``item_shingles`` (distinct shingles of
    ``width`` words, A to Z lower-cased). An item with fewer words is one shingle, looked for as
    it stands; items and documents without words match nothing. Repeated items and documents
    are reported each. Items are searched in blocks of at most ``BLOCK_SHINGLES`` shingles, one
    pass over the documents for each block, so tasks hold a bounded part of a large benchmark. An
    empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    item_kind, doc_kind = items.schema[item_key].dataType, docs.schema[key].dataType
    schema = f"`{item_key}` {item_kind.simpleString()}, `{key}` {doc_kind.simpleString()}, shared long, item_shingles long"
    sized = items.select(F.col(item_key).alias("name"), F.col(item_text).alias("text")).where(
        F.length(F.trim("text")) > 0)
    # A text has fewer shingles than characters, which bounds a block before anything is collected.
    characters = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-characters // BLOCK_SHINGLES)
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = sized.where(F.pmod(F.xxhash64("text", "name"), F.lit(blocks)) == block).collect()
        found = found.union(search_block(docs.select(key, text), [(r["name"], r["text"]) for r in own], width, percent, schema))
    return found


def search_block(docs: DataFrame, items: list[tuple[object, str]], width: int, percent: int, schema: str) -> DataFrame:
    hashes, bounds = word_hashes(pa.array([t for _, t in items], pa.string()))
    by_width: dict[int, list[tuple[object, np.ndarray]]] = {}
    for (name, _), start, end in zip(items, bounds[:-1], bounds[1:], strict=True):
        if end > start:
            own = min(width, int(end - start))
            by_width.setdefault(own, []).append((name, distinct(combine(hashes[start:end], own))))
    shared = docs.sparkSession.sparkContext.broadcast({w: ItemIndex(i, percent) for w, i in by_width.items()})
    names = [c.split(" ")[0].strip("`") for c in schema.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices, batches)):
            words, rows = word_hashes(batch.column(1))
            found = []
            for own, index in shared.value.items():
                runs = combine(words, own)
                place, item = index.candidates(runs)
                row = np.searchsorted(rows, place, side="right") - 1
                inside = place + own <= rows[row + 1]
                last, values = -1, runs[:0]
                for r, i in np.unique(np.column_stack([row[inside], item[inside]]), axis=0).tolist():
                    if r != last:
                        last, values = r, distinct(runs[rows[r]:rows[r + 1] - own + 1])
                    wanted = index.sets[i]
                    at = np.searchsorted(values, wanted)
                    at[at == len(values)] = 0
                    both = int((values[at] == wanted).sum())
                    if both >= index.needed[i]:
                        found.append((index.names[i], r, both, len(wanted)))
            if found:
                name, row, both, size = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name), batch.column(0).take(pa.array(row)), pa.array(both, pa.int64()),
                     pa.array(size, pa.int64())], names=names)

    return docs.mapInArrow(search, schema)
