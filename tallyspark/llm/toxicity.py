"""Score texts for toxicity by their most toxic passages.

Each word has the log-odds of standing in a toxic text. Its rate is shrunk by a Dirichlet prior
towards that of its first letters, so inflected and unseen forms follow their stem. A linear
scan finds all maximal-scoring passages of a text. How high a clean text of the same length
scores by chance follows an extreme-value distribution, which turns the best passage into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.frequent import most_frequent
from tallyspark.llm.storing import stored
from tallyspark.llm.words import FOLDED_VALUES, NOT_ALPHANUMERIC, columns, hash_spans, utf8, word_spans
from tallyspark.session import ensure_spark_checkpoint

LABELLED_TEXTS = 20_000
FEATURES = 500_000
STEMS = (4, 5, 6)
PRIOR = 6.0
NOTABLE = 3.0
DRIFT = -0.02


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word's first letters, shorter ones first, and of the word; and the text boundaries."""
    data, rows = utf8(column)
    starts, ends, bounds = word_spans(data, rows, NOT_ALPHANUMERIC)
    cuts = [np.minimum(ends, starts + letters) for letters in STEMS] + [ends]
    return np.stack([hash_spans(data, starts, cut, FOLDED_VALUES) + np.uint64(level)
                     for level, cut in enumerate(cuts)]), bounds


@dataclass
class ToxicWords:
    """Log-odds of the known stems and words, and what is needed to turn a text's score into a probability."""

    features: np.ndarray
    odds: np.ndarray
    base: float
    chance: float = 1.0

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of each word by its longest known form; unremarkable words pull slightly down."""
        odds = np.zeros(features.shape[1])
        for level in features:
            at = np.searchsorted(self.features, level)
            at[at == len(self.features)] = 0
            found = self.features[at] == level if len(self.features) else np.zeros(len(level), bool)
            odds[found] = self.odds[at[found]]
        return np.where(odds >= NOTABLE, odds, DRIFT)

    def probability(self, best: float, words: int) -> float:
        """Probability that the text is toxic.

        A text without a toxic word gets the share of toxic texts. A clean text reaches ``best`` with the chance p of the extreme-value distribution;
        ``-e p ln p`` bounds how much that speaks for a clean text.
        """
        if best <= 0:
            return self.base
        p = -np.expm1(-self.chance * max(words, 1) * np.exp(-best))
        clean = -np.e * p * np.log(p) if 0 < p < 1 / np.e else float(p > 0)
        return self.base / (self.base + (1 - self.base) * clean)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs as (start, end, score), in linear time (Ruzzo and Tompa)."""
    before = np.r_[0.0, np.cumsum(scores)]
    runs: list[tuple[int, int, float, float]] = []
    for at in np.flatnonzero(scores > 0).tolist():
        start, left, right = at, before[at], before[at + 1]
        while True:
            place = len(runs) - 1
            while place >= 0 and runs[place][2] >= left:
                place -= 1
            if place < 0 or runs[place][3] >= right:
                break
            start, left = runs[place][0], runs[place][2]
            del runs[place:]
        runs.append((start, at + 1, left, right))
    return [(start, end, float(right - left)) for start, end, left, right in runs]


def count_features(labelled: DataFrame) -> DataFrame:
    """Per stem or word: the form it extends, its level, and how many toxic and clean texts have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, bounds = word_features(batch.column(0))
            row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for level, own in enumerate(features):
                shorter = features[level - 1] if level else np.zeros_like(own)
                order = np.lexsort((row, own))
                once = np.r_[True, (own[order][1:] != own[order][:-1]) | (row[order][1:] != row[order][:-1])][:len(own)]
                kept = order[once]
                value, first, group = np.unique(own[kept], return_index=True, return_inverse=True)
                bad = np.bincount(group, weights=toxic[row[kept]], minlength=len(value)).astype(np.int64)
                yield columns(value, shorter[kept][first], np.full(len(value), level, np.int32), bad,
                              np.bincount(group, minlength=len(value)).astype(np.int64),
                              names=["feature", "shorter", "level", "toxic", "texts"])

    return (labelled.select("text", "toxic")
            .mapInArrow(count, "feature long, shorter long, level int, toxic long, texts long")
            .groupBy("feature").agg(F.first("shorter").alias("shorter"), F.first("level").alias("level"),
                                    F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")))


def learn(labelled: DataFrame) -> ToxicWords:
    """Fit word log-odds and the chance level to labelled texts (``text``, ``toxic`` 0 or 1)."""
    texts, toxic = labelled.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    base = ((toxic or 0) + 0.5) / (texts + 1)
    found = (most_frequent(stored(count_features(labelled).where("texts >= 3")), "texts", FEATURES)
             .toPandas().sort_values("feature", key=lambda f: f.to_numpy(np.int64).view(np.uint64)))
    feature = found["feature"].to_numpy(np.int64).view(np.uint64)
    shorter = np.searchsorted(feature, found["shorter"].to_numpy(np.int64).view(np.uint64))
    shorter[shorter == len(feature)] = 0
    rate = np.full(len(feature), base)
    for level in range(len(STEMS) + 1):
        own = np.flatnonzero(found["level"].to_numpy() == level)
        prior = rate[shorter[own]] if level else base
        rate[own] = ((found["toxic"].to_numpy()[own] + PRIOR * prior) / (found["texts"].to_numpy()[own] + PRIOR))
    words = ToxicWords(feature, np.log(rate / (1 - rate)) - np.log(base / (1 - base)), base)
    clean = find_passages(labelled.where("toxic = 0").select("text"), words)
    texts, reached = clean.agg(F.count(F.lit(1)), F.sum(F.col("n_words") * F.exp(-F.col("best")))).first()
    words.chance = texts / reached if reached else 1.0
    return words


PASSAGES = "array<struct<start:int,end:int,score:double>>"


def find_passages(docs: DataFrame, words: ToxicWords, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``best``, ``probability`` and ``passages`` (word positions and scores) to each text's row."""
    held = [c for c in docs.columns if c != text]
    shared = docs.sparkSession.sparkContext.broadcast(words)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                features, bounds = word_features(batch.column("_text"))
                scores = known.scores(features)
                some = np.searchsorted(np.flatnonzero(scores > 0), bounds)
                found, best = [], np.zeros(batch.num_rows)
                for row, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    runs = maximal_segments(scores[start:end]) if some[row + 1] > some[row] else []
                    found.append([{"start": s, "end": e, "score": v} for s, e, v in runs])
                    best[row] = max((v for _, _, v in runs), default=0.0)
                n_words = np.diff(bounds)
                chance = [known.probability(b, n) for b, n in zip(best, n_words, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in held), pa.array(n_words), pa.array(best), pa.array(chance, pa.float64()),
                     pa.array(found, kind)], names=[*held, "n_words", "best", "probability", "passages"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*held).schema]
    return docs.withColumnRenamed(text, "_text").select(*held, "_text").mapInArrow(
        scan, ", ".join([*fields, "n_words long", "best double", "probability double", f"passages {PASSAGES}"]))


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Column, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Add the toxicity ``probability`` and the toxic ``passages`` to every document (without its text).

    The model is fitted to the distinct texts of at most ``LABELLED_TEXTS`` rows of ``labels`` (``key``, ``toxic``) for which
    ``training`` holds, chosen by hash; NULL labels are left out. All whole texts are scored.
    Empty and NULL texts get the share of toxic texts. Repeated rows score alike, and an empty
    table gives an empty result. Input columns named like an added one are replaced.
    """
    ensure_spark_checkpoint(docs.sparkSession)
    chosen = (labels.where(training & F.col("toxic").isNotNull()).select(key, F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64(key), key).limit(LABELLED_TEXTS))
    labelled = (docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)
                .select("text", "toxic").dropDuplicates(["text"]).checkpoint())
    added = ["n_words", "best", "probability", "passages"]
    return find_passages(docs.drop(*[c for c in added if c not in (key, text)]), learn(labelled), text)
