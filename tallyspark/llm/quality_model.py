"""A text quality classifier trained without labels.

Several heuristic labellers look at each text and vote good, poor or nothing. How far each can
be trusted is estimated from how they agree, by expectation-maximisation over the counts of
vote patterns. The resulting probabilities are the training labels of a linear scorer over
hashed word shapes, which then scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.words import BYTE_VALUES, SPACE, combine, hash_spans, mix, row_sums, utf8, word_spans

GOOD, POOR, NONE = 0, 1, 2
TRAINING_TEXTS = 6_000
SHAPES = 1024
FALSE_ALARMS = 0.002

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LOWER = (np.arange(256) >= 97) & (np.arange(256) <= 122)
# Kinds of bytes for word shapes: upper case, lower case, digit, sentence mark, symbol, exclamation, other.
_KIND = np.full(256, 6, dtype=np.uint64)
for _kind, _values in enumerate((range(65, 91), range(97, 123), range(48, 58), b".,;:?'\"()-", b"#*$%&|<>", b"!")):
    _KIND[list(_values)] = _kind


def measures(column: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Shares that the labellers look at, and hashed shape features of each text."""
    data, rows = utf8(column)
    starts, ends, bounds = word_spans(data, rows)
    words = np.diff(bounds)
    each = np.maximum(words, 1)
    upper, lower = row_sums(_UPPER[data], rows), row_sums(_LOWER[data], rows)
    runs = combine(hash_spans(data, starts, ends, BYTE_VALUES), 3)
    repeated = np.zeros(len(words))
    for row, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if end - start >= 3:
            own = np.sort(runs[start:end - 2])
            repeated[row] = (own[1:] == own[:-1]).sum() / len(own)
    found = {
        "words": words, "symbols": row_sums(_SYMBOLS[data], rows) / each, "marks": row_sums(data == 33, rows) / each,
        "capitals": upper / np.maximum(upper + lower, 1), "repeated": repeated,
        "letters": row_sums(~SPACE[data], rows) / each,
    }
    row = np.repeat(np.arange(len(words)), words)
    if len(ends):
        size = np.minimum(ends - starts, 15).astype(np.uint64)
        shape = ((_KIND[data[starts]] * np.uint64(7) + _KIND[data[np.minimum(starts + 1, ends - 1)]]) * np.uint64(7)
                 + _KIND[data[ends - 1]]) * np.uint64(16) + size
    else:
        shape = np.zeros(0, np.uint64)
    coarse = np.stack([np.log2(words + 1).astype(np.uint64), (repeated * 10).astype(np.uint64) + np.uint64(50)], axis=1)
    place = np.concatenate([row * SHAPES + (mix(shape + np.uint64(1)) >> np.uint64(54)).astype(np.int64),
                            (np.arange(len(words))[:, None] * SHAPES
                             + (mix(coarse + np.uint64(10_000)) >> np.uint64(54)).astype(np.int64)).ravel()])
    weight = np.concatenate([1 / each[row], np.ones(2 * len(words))])
    return found, np.bincount(place, weights=weight, minlength=len(words) * SHAPES).reshape(-1, SHAPES)


# Each labeller calls a text poor beyond one limit and good before another, and else abstains.
LABELLERS = {
    "short": lambda m: (m["words"] < 5, m["words"] >= 80),
    "symbols": lambda m: (m["symbols"] > 0.3, m["symbols"] < 0.05),
    "shouting": lambda m: (m["marks"] > 0.5, m["marks"] < 0.05),
    "capitals": lambda m: (m["capitals"] > 0.5, m["capitals"] < 0.2),
    "repetition": lambda m: (m["repeated"] > 0.4, m["repeated"] < 0.1),
    "word_length": lambda m: ((m["letters"] < 2.5) | (m["letters"] > 15), (m["letters"] > 3) & (m["letters"] < 10)),
}


def votes(found: dict[str, np.ndarray]) -> np.ndarray:
    """Votes of all labellers, one row per text."""
    return np.column_stack([np.where(poor, POOR, np.where(good, GOOD, NONE))
                            for poor, good in (rule(found) for rule in LABELLERS.values())]).astype(np.int64)


def fit_labellers(patterns: np.ndarray, texts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text with each vote pattern is poor.

    Expectation-maximisation for two classes with independent labellers. Faults seldom come
    together, so a text is usually accused by one labeller and cleared by the others. What keeps
    that one vote from being outvoted is that labellers are written to accuse few good texts:
    the estimated share stays below ``FALSE_ALARMS``.
    """
    poor = np.where((patterns == POOR).any(axis=1), 0.9, 0.02)
    for _ in range(rounds):
        share = (texts @ poor + 1) / (texts.sum() + 10)
        odds = np.full(len(patterns), np.log(share / (1 - share)))
        for column in patterns.T:
            for weight, sign in ((texts * poor, 1), (texts * (1 - poor), -1)):
                seen = np.bincount(column, weights=weight, minlength=3) + 0.5
                seen /= seen.sum()
                if sign < 0:
                    seen[POOR] = min(seen[POOR], FALSE_ALARMS)
                odds += sign * np.log(seen)[column]
        poor = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return poor


def fit_scorer(features: np.ndarray, poor: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last weight is the constant."""
    scale = np.sqrt((features ** 2).mean(axis=0)) + 0.01
    inputs = np.column_stack([features / scale, np.ones(len(features))])
    weights, speed = np.zeros(inputs.shape[1]), np.zeros(inputs.shape[1])
    rate = 4 / max(1.0, float((inputs ** 2).sum(axis=1).mean()))
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        speed = 0.9 * speed - rate * (inputs.T @ (guess - poor) / len(poor) + 1e-4 * weights)
        weights += speed
    return np.r_[weights[:-1] / scale, weights[-1]]


def score_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``quality`` (0 to 1), ``good`` (at least 0.5) and ``label_quality`` to each document, without its text.

    ``label_quality`` is what the labellers alone say. Their accuracies are estimated from all
    texts, the linear scorer is fitted to at most ``TRAINING_TEXTS`` texts chosen by hash. Empty and
    NULL texts are scored as texts without words. Repeated rows score alike, and an empty table
    gives an empty result. Input columns named like an added one are replaced.
    """
    spark = docs.sparkSession
    added = ["quality", "good", "label_quality"]
    docs = docs.drop(*[c for c in added if c != text])
    names = list(LABELLERS)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                found = votes(measures(batch.column(0).slice(low, 1000))[0])
                patterns, counts = np.unique(found, axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([*map(pa.array, patterns.T), pa.array(counts)], names=[*names, "texts"])

    patterns = (docs.select(text).mapInArrow(vote, ", ".join(f"{n} long" for n in [*names, "texts"]))
                .groupBy(*names).agg(F.sum("texts").alias("texts")).orderBy(*names).toPandas())
    seen = patterns[names].to_numpy(np.int64).reshape(-1, len(names))
    codes = seen @ 3 ** np.arange(len(names))
    poor = np.full(3 ** len(names), 0.5)
    poor[codes] = fit_labellers(seen, patterns["texts"].to_numpy(float))

    # Texts are drawn by hash: distinct ones at the rate that gives the wanted number.
    rate = TRAINING_TEXTS / max(TRAINING_TEXTS, int(patterns["texts"].sum()))
    drawn = docs.select(text).where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < int(1_000_000 * rate)).limit(
        TRAINING_TEXTS)

    def learn_from(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                found, features = measures(batch.column(0).slice(low, 1000))
                label = poor[votes(found) @ 3 ** np.arange(len(names))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f.tobytes() for f in features.astype(np.float32)], pa.binary()), pa.array(label)],
                    names=["features", "poor"])

    rows = drawn.mapInArrow(learn_from, "features binary, poor double").toPandas()
    weights = np.zeros(SHAPES + 1)
    if len(rows):
        weights = fit_scorer(np.frombuffer(b"".join(rows["features"]), np.float32).reshape(-1, SHAPES).astype(float),
                             rows["poor"].to_numpy())
    held = [c for c in docs.columns if c != text]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                found, features = measures(batch.column("_text"))
                quality = 1 / (1 + np.exp(np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
                label = 1 - poor[votes(found) @ 3 ** np.arange(len(names))]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in held), pa.array(quality), pa.array(quality >= 0.5), pa.array(label)],
                    names=[*held, *added])

    schema = docs.select(*held).schema.add("quality", "double").add("good", "boolean").add("label_quality", "double")
    return docs.withColumnRenamed(text, "_text").select(*held, "_text").mapInArrow(score, schema)
