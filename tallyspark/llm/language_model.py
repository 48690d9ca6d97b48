"""A hidden Markov language model trained on a corpus, with exact sequence likelihoods.

Words are counted over the whole corpus. The most frequent ones are classes of their own, all
others fall into classes by their last letters. Hidden states emit classes, and a class emits
its words in proportion to their smoothed counts, so every text has a proper probability.
Baum-Welch counts are computed per task and added up by Spark; the scaled forward recursion
gives each text's exact likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tallyspark.llm.frequent import most_frequent
from tallyspark.llm.storing import stored
from tallyspark.llm.words import FOLDED_VALUES, columns, hash_spans, utf8, word_spans

OWN_CLASSES = 4096
ENDINGS = 1024
LOCAL_WORDS = 1 << 18
STATES = 6
ROUNDS = 4
SEGMENT = 256
SMOOTHING = 0.1
END = np.uint64(0xE17D)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of every token, an end token after each text, and the text boundaries."""
    data, rows = utf8(column)
    starts, ends, bounds = word_spans(data, rows)
    hashes = hash_spans(data, starts, ends, FOLDED_VALUES)
    last = FOLDED_VALUES[data[ends - 1]] if len(ends) else hashes
    before = FOLDED_VALUES[data[np.maximum(ends - 2, starts)]] if len(ends) else hashes
    endings = ((last * np.uint64(3) + before) >> np.uint64(54)).astype(np.int16)
    at = bounds[1:]
    return (np.insert(hashes, at, END), np.insert(endings, at, 0), bounds + np.arange(len(bounds)))


@dataclass
class Vocabulary:
    """Counts of the most frequent words, which every task holds, and sums over all words."""

    words: np.ndarray
    times: np.ndarray
    own: np.ndarray
    total: int
    distinct: int
    ending_mass: np.ndarray

    def frequent(self) -> Vocabulary:
        """Only the words that are classes of their own, which is all that training looks up."""
        kept = self.own >= 0
        return replace(self, words=self.words[kept], times=self.times[kept], own=self.own[kept])

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word among the held ones, or -1."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.searchsorted(self.words, hashes)
        at[at == len(self.words)] = 0
        return np.where(self.words[at] == hashes, at, -1)

    def classes(self, place: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """A word's own class, or the class of its ending after those."""
        if not len(self.own):
            return OWN_CLASSES + endings.astype(np.int64)
        own = np.where(place >= 0, self.own[place], -1)
        return np.where(own >= 0, own, OWN_CLASSES + endings.astype(np.int64))


@dataclass
class Model:
    """Start, transition and emission probabilities; ``emit`` has a row for each class."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def single(self) -> Model:
        """In single precision, which is enough for expected counts."""
        return Model(*(x.astype(np.float32) for x in (self.start, self.move, self.emit)))


def count_words(texts: DataFrame) -> DataFrame:
    """(``word``, ``ending``, ``times``) over the ``text`` column."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, endings, _ = tokens(batch.column(0))
            word, first, times = np.unique(hashes, return_index=True, return_counts=True)
            yield columns(word, endings[first], times, names=["word", "ending", "times"])

    return (texts.select("text").mapInArrow(count, "word long, ending short, times long")
            .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("times").alias("times")))


def vocabulary(counts: DataFrame) -> Vocabulary:
    top = most_frequent(counts, "times", LOCAL_WORDS).toPandas().sort_values(["times", "word"], ascending=[False, True])
    own = np.full(len(top), -1)
    own[:OWN_CLASSES] = np.arange(min(len(top), OWN_CLASSES))
    per_ending = counts.groupBy("ending").agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("words")).toPandas()
    mass = np.zeros((ENDINGS, 2))
    mass[per_ending["ending"].astype(int)] = per_ending[["times", "words"]]
    total, distinct = mass.sum(axis=0)
    ending = top["ending"].to_numpy(int)[:OWN_CLASSES]
    np.subtract.at(mass, ending, np.column_stack([top["times"].to_numpy()[:OWN_CLASSES], np.ones(len(ending))]))
    order = np.argsort(top["word"].to_numpy(np.int64).view(np.uint64))
    return Vocabulary(top["word"].to_numpy(np.int64).view(np.uint64)[order], top["times"].to_numpy(np.int64)[order],
                      own[order], int(total), int(distinct), mass[:, 0] + SMOOTHING * (mass[:, 1] + 1))


def steps(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First tokens of the texts, longest text first, and how many texts have a token at each step."""
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    return order, np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")


def forward(model: Model, classes: np.ndarray, bounds: np.ndarray,
            keep: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-likelihood of each sequence; with ``keep``, also the scaled state probabilities and scales."""
    order, active = steps(bounds)
    first, result = bounds[:-1][order], np.zeros(len(order))
    states = np.zeros((len(classes) if keep else 0, len(model.start)), dtype=model.move.dtype)
    scales = np.ones(len(classes) if keep else 0, dtype=model.move.dtype)
    now = np.broadcast_to(model.start, (len(order), len(model.start)))
    for step, many in enumerate(active.tolist()):
        at = first[:many] + step
        now = (now[:many] @ model.move if step else now[:many]) * model.emit[classes[at]]
        scale = now.sum(axis=1)
        now = now / scale[:, None]
        result[:many] += np.log(scale)
        if keep:
            states[at], scales[at] = now, scale
    likelihood = np.empty(len(order))
    likelihood[order] = result
    return likelihood, states, scales


def expected_counts(model: Model, classes: np.ndarray, bounds: np.ndarray) -> tuple[Model, float]:
    """Baum-Welch: expected starts, moves and emissions of the sequences, and their log-likelihood."""
    likelihood, states, scales = forward(model, classes, bounds, keep=True)
    order, active = steps(bounds)
    first, moves = bounds[:-1][order], np.zeros(model.move.shape)
    after = np.ones((0, len(model.start)), dtype=model.move.dtype)
    for step in range(len(active) - 1, -1, -1):
        many, going = int(active[step]), len(after)
        at = first[:many] + step
        back = np.ones((many, len(model.start)), dtype=model.move.dtype)
        if going:
            weight = model.emit[classes[at[:going] + 1]] * after / scales[at[:going] + 1][:, None]
            moves += states[at[:going]].T @ weight
            back[:going] = weight @ model.move.T
        states[at] *= back
        after = back
    emitted = np.column_stack([np.bincount(classes, weights=states[:, s], minlength=len(model.emit))
                               for s in range(len(model.start))])
    return Model(states[first].sum(axis=0), moves * model.move, emitted), float(likelihood.sum())


def cut_segments(bounds: np.ndarray) -> np.ndarray:
    """Boundaries of pieces of at most ``SEGMENT`` tokens, so training steps stay even."""
    length = np.diff(bounds)
    pieces = -(-length // SEGMENT)
    place = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.r_[np.repeat(bounds[:-1], pieces) + place * SEGMENT, bounds[-1:]]


def first_guess(share: np.ndarray) -> Model:
    """States that differ by chance; fixed seed, so training is repeatable."""
    draw = np.random.default_rng(7)
    emit = share[:, None] * draw.gamma(1.0, size=(len(share), STATES))
    move = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    return Model(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=0))


def train(texts: DataFrame, words: Vocabulary, rounds: int = ROUNDS) -> Model:
    """Fit the model to all of ``texts``, one pass over them each round."""
    size = OWN_CLASSES + ENDINGS
    spark = texts.sparkSession
    share = np.full(size, SMOOTHING)
    share[OWN_CLASSES:] += words.ending_mass
    held = words.own >= 0
    share[words.own[held]] += words.times[held]
    share /= share.sum()
    model = first_guess(share)
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((words.frequent(), model.single()))

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known, now = shared.value
            sums = [np.zeros(x.shape) for x in (now.start, now.move, now.emit)]
            for batch in batches:
                hashes, endings, bounds = tokens(batch.column(0))
                classes = known.classes(known.look_up(hashes), endings)
                cuts = cut_segments(bounds)
                for low in range(0, len(cuts) - 1, 1000):
                    own = cuts[low:low + 1001]
                    found, _ = expected_counts(now, classes[own[0]:own[-1]], own - own[0])
                    for total, part in zip(sums, (found.start, found.move, found.emit), strict=True):
                        total += part
            flat = np.concatenate([s.ravel() for s in sums])
            place = np.flatnonzero(flat)
            yield columns(place, flat[place], names=["place", "value"])

        found = (texts.select("text").mapInArrow(count, "place long, value double")
                 .groupBy("place").agg(F.sum("value").alias("value")).toPandas())
        flat = np.zeros(STATES + STATES * STATES + size * STATES)
        flat[found["place"].to_numpy(int)] = found["value"]
        start, move, emit = np.split(flat, [STATES, STATES + STATES * STATES])
        start, move, emit = start + 0.1, move.reshape(STATES, STATES) + 0.1, emit.reshape(size, STATES) + share[:, None]
        model = Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def score_texts(docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """Add each text's log10 probability under a model trained on the rows where ``training`` holds.

    Returns the input's columns without the text, and ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (smoothed word
    frequencies alone) and ``score`` (the hidden Markov model). NULL counts as empty: one end
    token. Repeated rows score alike, a NULL ``training`` does not train, and an empty table
    gives an empty result. A training set without rows leaves only the smoothing.
    """
    spark = docs.sparkSession
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = docs.drop(*[c for c in added if c != text])
    texts = docs.where(training).select(F.col(text).alias("text"))
    counts = stored(count_words(texts))
    words = vocabulary(counts)
    shared = spark.sparkContext.broadcast((words, train(texts, words)))
    held = [c for c in docs.columns if c != text]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared.value
        log_times = np.log10(known.times + SMOOTHING)
        log_mass = np.log10(known.ending_mass)
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                hashes, endings, bounds = tokens(batch.column("_text"))
                place = known.look_up(hashes)
                classes = known.classes(place, endings)
                likelihood = forward(model, classes, bounds)[0] / np.log(10)
                here, grouped = place >= 0, classes >= OWN_CLASSES
                times = np.where(here, log_times[place] if len(log_times) else 0.0, 0.0)
                within = np.where(grouped, times - log_mass[endings], 0.0)
                rare = pa.LargeListArray.from_arrays(pa.array(np.r_[0, np.cumsum(~here)][bounds]),
                                                     pa.array(hashes[~here].view(np.int64)))
                sums = [np.add.reduceat(x, bounds[:-1]) for x in (here.astype(np.int64), times, within)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in held), pa.array(np.diff(bounds)), pa.array(sums[0]), pa.array(sums[1]),
                     pa.array(likelihood + sums[2]), rare.cast(pa.list_(pa.int64()))],
                    names=[*held, "n_tokens", "n_known", "base_score", "score", "_rare"])

    schema = docs.select(*held).schema
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double"),
                       ("_rare", ArrayType(LongType()))):
        schema = schema.add(name, kind)
    scored = stored(docs.withColumnRenamed(text, "_text").select(*held, "_text").mapInArrow(score, schema)
              .withColumn("_row", F.monotonically_increasing_id()))
    # Words outside the held ones get their counts from the full table.
    rare = (scored.select("_row", F.explode("_rare").alias("word")).join(counts.select("word", "times"), "word", "left")
            .groupBy("_row").agg(F.count("times").alias("_seen"),
                                 F.sum(F.log10(F.coalesce("times", F.lit(0)) + SMOOTHING)).alias("_log")))
    log = F.coalesce("_log", F.lit(0.0))
    every = float(np.log10(words.total + SMOOTHING * (words.distinct + 1)))
    return (scored.drop("_rare").join(rare, "_row", "left").select(
        *held, "n_tokens", (F.col("n_known") + F.coalesce("_seen", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + log - F.col("n_tokens") * every).alias("base_score"), (F.col("score") + log).alias("score")))
