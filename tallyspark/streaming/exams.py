"""Scoring exam attempts from a live stream of their events.

An attempt closes at its first submit or one second before its time limit,
whichever comes first (an event's time is the attempt's start plus
``elapsed_ms``). Checkpointed state keeps what can still count for its result: the answers up to the first submit,
and that submit. Events may arrive in any order and however late: each micro-batch works out the results
of the attempts it touches, and only results that changed leave the state.

Results wait in a small table until their attempt has closed, by the arrival times seen so far, and
are written then. A later event that changes a written result writes a new one, which replaces it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyspark import schemas
from tallyspark.functions.text import WHITESPACE
from tallyspark.functions.timing import BANDS, LOWEST_BAND
from tallyspark.plans.assessment import require_questions
from tallyspark.sources.store import path_exists
from tallyspark.streaming.runner import (batch_folder, last_batch, read_sink, run_until_idle, small_python_batches,
                                         state_partitions)

RESULT_SCHEMA = ("attempt_id long, score long, wrong long, total long, percentage double, band string, "
                 "submitted boolean, time_taken_s long")
TIMED_SCHEMA = RESULT_SCHEMA + ", closes_ms long, seen_ms long"
SCORED_SCHEMA = TIMED_SCHEMA + ", changed boolean"
SCORED_COLUMNS = [c.split()[0] for c in SCORED_SCHEMA.split(", ")]
# Until so many rows have come out, Spark's Python worker holds a data frame for each row and each attempt's state.
BATCH_ROWS = 1000
# Answers by rising seq; the first submit's seq and time, -1 without one; the last result given out.
STATE_SCHEMA = ("seqs array<long>, questions array<int>, choices array<string>, submit_seq long, submit_ms long, "
                "score long, submitted boolean, taken long")


def _band(percentage: float) -> str:
    for bound, name in BANDS:
        if percentage >= bound:
            return name
    return LOWEST_BAND


def _key(text: str | None) -> str | None:
    return None if text is None else text.strip(WHITESPACE).upper()


def grade(answers: dict[int, tuple[int, str | None]], submit: tuple[int, int] | None, limit_s: int,
          keys: dict[int, str]) -> tuple[int, bool, int]:
    """Score, whether submitted, and seconds taken, as the batch grading has them.

    ``answers`` maps the seq of each answer that counts to its question and choice; ``submit`` is the first
    submit's seq and time.
    """
    last = {question: _key(choice) for _, (question, choice) in sorted(answers.items())}
    score = sum(choice is not None and choice == keys[question] for question, choice in last.items())
    if submit is None or submit[1] > (limit_s - 1) * 1000:
        return score, False, limit_s
    return score, True, limit_s - max(0, math.floor(limit_s - submit[1] / 1000.0))


def _scorer(keys: dict[int, str]):
    """The stateful function; every attempt gives a row, also an unchanged one, as only rows make the worker pass states on."""
    def score(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        answers, submit, given = {}, None, None
        if state.exists:
            seqs, questions, choices, submit_seq, submit_ms, *given = state.get
            answers = dict(zip(seqs, zip(questions, choices)))
            submit = (submit_seq, submit_ms) if submit_seq >= 0 else None
        seen_ms = limit_s = started_ms = None
        for batch in batches:
            if not len(batch) or pd.isna(batch["limit_s"].iat[0]):
                continue  # no such attempt
            limit_s, started_ms = int(batch["limit_s"].iat[0]), int(batch["started_ms"].iat[0])
            seen_ms = max(seen_ms or 0, int(batch["seen_ms"].max()))
            for seq, ms, kind, question, choice in zip(*(batch[c].tolist() for c in (
                    "seq", "elapsed_ms", "kind", "question_id", "choice"))):
                if kind == "submit":
                    submit = min(submit or (seq, ms), (seq, ms))
                elif kind == "answer" and question in keys and ms <= (limit_s - 1) * 1000:
                    answers[seq] = int(question), choice if isinstance(choice, str) else None
        if limit_s is None:
            yield pd.DataFrame([(key[0], 0, 0, 0, 0.0, "", False, 0, 0, 0, False)], columns=SCORED_COLUMNS)
            return
        if submit:
            answers = {seq: answer for seq, answer in answers.items() if seq <= submit[0]}
        result = grade(answers, submit, limit_s, keys)
        seqs = sorted(answers)
        state.update((seqs, [answers[s][0] for s in seqs], [answers[s][1] for s in seqs], *(submit or (-1, -1)), *result))
        right, submitted, taken = result
        percentage = 100 * right / len(keys)
        closes = min((limit_s - 1) * 1000, submit[1] if submit else math.inf)
        yield pd.DataFrame([(key[0], right, len(keys) - right, len(keys), percentage, _band(percentage), submitted, taken,
                             started_ms + closes, seen_ms, given is None or tuple(given) != result)], columns=SCORED_COLUMNS)

    return score


def attempt_results(events: DataFrame, attempts: DataFrame, bank: DataFrame) -> DataFrame:
    """The new and changed results of each micro-batch; ``bank`` is the usable question bank.

    The bank's keys travel with the function to every task: a bank is small
    and its size is checked before grading.
    """
    require_questions(bank)
    keys = {int(r["question_id"]): _key(r["answer"]) for r in bank.select("question_id", "answer").collect()}
    side = attempts.select("attempt_id", F.unix_millis("started_at").alias("started_ms"), "limit_s")
    return (events.withColumn("seen_ms", F.unix_millis("received_at")).join(side, "attempt_id", "left")
            .groupBy("attempt_id")
            .applyInPandasWithState(_scorer(keys), SCORED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
            .where("changed").drop("changed"))


def _waiting(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Results that waited for their attempt to close after the given micro-batch."""
    path = batch_folder(f"{folder}/waiting", batch_id)
    if batch_id < 0 or not path_exists(spark, path):
        return spark.createDataFrame([], TIMED_SCHEMA)
    return spark.read.schema(TIMED_SCHEMA).parquet(path)


def write_closed(results: DataFrame, batch_id: int, folder: str) -> None:
    """Write results of closed attempts; keep the others, with the latest arrival time, for later micro-batches."""
    spark = results.sparkSession
    results.persist()
    try:
        earlier = _waiting(spark, folder, batch_id - 1)
        known = earlier.join(results, "attempt_id", "left_anti").unionByName(results)
        now = earlier.unionByName(results).agg(F.max("seen_ms")).first()[0] or 0
        closed = F.col("closes_ms") <= now
        columns = [c.split()[0] for c in RESULT_SCHEMA.split(", ")]
        known.where(closed).select(*columns).write.mode("overwrite").parquet(batch_folder(f"{folder}/results", batch_id))
        known.where(~closed).withColumn("seen_ms", F.lit(now)).write.mode("overwrite").parquet(
            batch_folder(f"{folder}/waiting", batch_id))
    finally:
        results.unpersist()


def replay_exam_events(spark: SparkSession, source: str, attempts: DataFrame, bank: DataFrame,
                       folder: str, files_per_trigger: int | None = None, partitions: int | None = None,
                       finished: bool = True) -> DataFrame:
    """Run attempt scoring over everything at ``source`` and return the results.

    Running again with the same ``folder`` resumes from its checkpoint. ``finished`` says that no attempt is
    still running, so those that wait for their time limit are returned too.
    """
    folder = folder.rstrip("/")
    reader = spark.readStream.schema(schemas.EXAM_EVENTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    with state_partitions(spark, partitions), small_python_batches(spark, BATCH_ROWS):
        query = (attempt_results(reader.parquet(source), attempts, bank).writeStream
                 .foreachBatch(lambda batch, number: write_closed(batch, number, folder))
                 .option("checkpointLocation", f"{folder}/checkpoint").outputMode("append").start())
    run_until_idle(query)
    results = read_sink(spark, f"{folder}/results", RESULT_SCHEMA, ["attempt_id"])
    if not finished:
        return results
    waiting = _waiting(spark, folder, last_batch(spark, f"{folder}/waiting")).select(*results.columns)
    return results.join(waiting, "attempt_id", "left_anti").unionByName(waiting)
