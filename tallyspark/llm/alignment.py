"""Align the tokens of two tokenizers over the same text.

Both tokenizers cut a text's bytes without gaps, so a token is a byte range. A token's start lies in exactly
one token of the other side; an as-of join finds it, keyed by document, for a batch of documents at a time.
Both directions together give every pair of overlapping tokens. Where tokens of both sides end at
the same byte, a group of tokens ends.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.llm.packing import BYTE_SYMBOLS

# How byte-level vocabularies of this family split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_CHARACTERS = 1 << 20
ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups string, "
           "links array<struct<a: int, b: int, times: int>>")
# Pair counts up to this many rows, some 100 MB, are sent to every executor; more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000


@dataclass
class Side:
    """The tokens of a batch of texts on one side: ids, and the bytes of the batch before and up to each."""

    ids: np.ndarray
    document: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Tokenizers:
    """A byte-level BPE (A) and a sentencepiece model (B), with the bytes of every token."""

    def __init__(self, byte_level: str, pieces: str):
        import sentencepiece
        import tiktoken
        with open(byte_level, encoding="utf-8") as file:
            model = json.load(file)
        byte_of = {symbol: byte for byte, symbol in enumerate(chr(BYTE_SYMBOLS.get(b, b)) for b in range(256))}
        special = {token["content"] for token in model["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): number for token, number in model["model"]["vocab"].items()
                 if token not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.a_lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.a_lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(len(self.b))]
        self.b_lengths = np.array([len(piece) for piece in self.b_bytes])
        # The text of a token in a group list, with the mark that follows it.
        self.a_text = np.array([[f"{i}," for i in range(len(self.a_lengths))], [f"{i}|" for i in range(len(self.a_lengths))]], dtype=object)
        self.b_text = np.array([[f"{i}," for i in range(len(self.b_lengths))], [f"{i};" for i in range(len(self.b_lengths))]], dtype=object)

    def sides(self, texts: list[str | None]) -> tuple[Side, Side]:
        """Tokens of all texts that both sides keep byte for byte; other texts have none."""
        filled = [(number, text) for number, text in enumerate(texts) if text]
        found = self.b.encode([text for _, text in filled], num_threads=1)
        whole = [(number, text, ids) for (number, text), ids in zip(filled, found)
                 if b"".join([self.b_bytes[i] for i in ids]) == b" " + text.encode()]
        numbers = [number for number, _, _ in whole]
        # Byte-level tokens always join to their text, so only the other side needed the comparison.
        a = [self.a.encode_to_numpy(" " + text) for _, text, _ in whole]
        b = [np.array(ids, dtype=np.int64) for _, _, ids in whole]
        return self.side(a, numbers, self.a_lengths), self.side(b, numbers, self.b_lengths)

    @staticmethod
    def side(ids: list[np.ndarray], numbers: list[int], lengths: np.ndarray) -> Side:
        joined = np.concatenate([np.zeros(0, dtype=np.int64), *ids]).astype(np.int64)
        end = np.cumsum(lengths[joined])
        return Side(joined, np.repeat(np.array(numbers, dtype=np.int64), [len(i) for i in ids]), end - lengths[joined], end)


@lru_cache(maxsize=1)
def tokenizers(byte_level: str, pieces: str) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


def overlaps(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, A id and B id of every pair of tokens that share a byte."""
    frames = [pd.DataFrame({"document": s.document, "at": s.start, "start": s.start, "id": s.ids}) for s in (a, b)]
    over_a = pd.merge_asof(frames[0], frames[1], on="at", by="document", suffixes=("_a", "_b"))
    over_b = pd.merge_asof(frames[1], frames[0], on="at", by="document", suffixes=("_b", "_a"))
    over_b = over_b[over_b["start_a"] != over_b["start_b"]]  # pairs that start together are found already
    return tuple(np.concatenate([over_a[c].to_numpy(), over_b[c].to_numpy()]) for c in ("document", "id_a", "id_b"))


def group_lists(a: Side, b: Side, known: Tokenizers, texts: int) -> tuple[np.ndarray, list[str]]:
    """Per text the number of groups, and the groups as ``a1,a2|b1;a3|b2,b3``."""
    a_ends = b.end[np.minimum(np.searchsorted(b.end, a.end), max(len(b.end) - 1, 0))] == a.end
    b_ends = a.end[np.minimum(np.searchsorted(a.end, b.end), max(len(a.end) - 1, 0))] == b.end
    a_group, b_group = np.cumsum(a_ends) - a_ends, np.cumsum(b_ends) - b_ends
    # Each group's A tokens come before its B tokens.
    ordered = np.empty(len(a.ids) + len(b.ids), dtype=object)
    ordered[np.arange(len(a.ids)) + np.searchsorted(b_group, a_group)] = known.a_text[a_ends.astype(int), a.ids]
    ordered[np.arange(len(b.ids)) + np.searchsorted(a_group, b_group, side="right")] = known.b_text[b_ends.astype(int), b.ids]
    ends = np.cumsum(np.bincount(a.document, minlength=texts) + np.bincount(b.document, minlength=texts))
    lists = ["".join(ordered[start:end].tolist())[:-1] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]
    return np.bincount(a.document[a_ends], minlength=texts), lists


def align_texts(texts: list[str | None], known: Tokenizers) -> list[pa.Array]:
    """The columns of ``ALIGNED`` for some texts."""
    a, b = known.sides(texts)
    document, a_ids, b_ids = overlaps(a, b)
    groups, lists = group_lists(a, b, known, len(texts))
    width = len(known.b_lengths)
    pairs, times = np.unique((document * len(known.a_lengths) + a_ids) * width + b_ids, return_counts=True)
    of_text, pair = np.divmod(pairs, len(known.a_lengths) * width)
    ends = np.concatenate([[0], np.cumsum(np.bincount(of_text, minlength=len(texts)))])
    links = pa.StructArray.from_arrays(
        [pa.array(values, pa.int32()) for values in (pair // width, pair % width, times)], names=["a", "b", "times"])
    counts = [np.bincount(values, minlength=len(texts)) for values in (a.document, b.document)]
    return [*map(pa.array, (*counts, groups, np.bincount(document, minlength=len(texts)))), pa.array(lists, pa.string()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links)]


def align(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of each whole text in a byte-level vocabulary (A) and a sentencepiece model (B) meet.

    ``byte_level`` and ``pieces`` are the paths of the two vocabularies. Both sides read a space
    before the text; names of special tokens inside it are plain text. Returns the key, the numbers of
    tokens, groups and links, ``groups`` as ``a1,a2|b1;a3|b2,b3`` and ``links``, the distinct pairs of ids with
    how often each overlaps. NULL and empty texts, and texts that the sentencepiece model doesn't keep byte for byte,
    have zeros and no groups or links. Repeated rows and keys stay as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizers(byte_level, pieces)
        for batch in batches:
            sizes = np.cumsum([len(value.as_buffer() or b"") if value.is_valid else 0 for value in batch.column(1)])
            edges = np.flatnonzero(np.diff(sizes // BATCH_CHARACTERS)) + 1
            for start, end in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([part.column(0), *align_texts(part.column(1).to_pylist(), known)],
                                                 names=[key, *(c.split()[0] for c in ALIGNED.split(", ", 5))])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, {ALIGNED}")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Per linked pair ``a``, ``b`` in how many texts it is linked (``texts``), and whether no other B id has more (``best``)."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(
        F.count(F.lit(1)).alias("texts"))
    return counts.withColumn("best", F.col("texts") == F.max("texts").over(Window.partitionBy("a")))


def rate_links(aligned: DataFrame, counts: DataFrame, row: str) -> DataFrame:
    """Add ``n_best``, the links that are the best for their A id, and ``count_sum``, the sum of all links' ``texts``.

    Both tables are read more than once, so pass stored ones. ``row`` names a column of ``aligned`` that
    no two rows share.
    """
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    rated = (aligned.select(row, F.explode("links").alias("_link"))
             .select(row, F.col("_link.a").alias("a"), F.col("_link.b").alias("b"), "_link.times")
             .join(counts, ["a", "b"]).groupBy(row)
             .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                  F.sum(F.col("times") * F.col("texts")).alias("count_sum")))
    return aligned.drop("links").join(rated, row, "left").fillna(0, ["n_best", "count_sum"])
