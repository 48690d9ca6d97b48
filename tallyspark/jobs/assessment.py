"""Exam jobs over a question bank, attempts and their event logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyspark.plans import assessment as A
from tallyspark.session import cut_lineage
from tallyspark.sources import tables

# Parameters of the scheduled runs.
CLOCK_AS_OF = dt.datetime(2026, 3, 1, 12, 0, 0)
FINISHED_AS_OF = dt.datetime(2026, 8, 1, 0, 0, 0)
SHUFFLE_SEED = 7


def _bank(spark: SparkSession, folder: str) -> DataFrame:
    """The usable bank; an empty bank fails the job."""
    questions = tables.questions(spark, folder)
    A.validate_bank_columns(questions)
    bank = A.clean_questions(questions)
    A.require_questions(bank)
    return bank


def _accepted(spark: SparkSession, folder: str, *kinds: str) -> DataFrame:
    return A.accepted_events(tables.attempts(spark, folder), tables.exam_events(spark, folder), kinds)


def _papers(spark: SparkSession, folder: str, bank: DataFrame) -> DataFrame:
    return A.start_attempts(tables.attempts(spark, folder), bank)


def clean_questions(spark: SparkSession, folder: str) -> DataFrame:
    return _bank(spark, folder)


def load_question_bank(spark: SparkSession, folder: str) -> DataFrame:
    bank = A.load_question_bank(tables.questions(spark, folder))
    A.require_questions(bank)
    return bank


def question_options(spark: SparkSession, folder: str) -> DataFrame:
    return A.question_options(_bank(spark, folder))


def start_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return _papers(spark, folder, _bank(spark, folder))


def shuffle_papers(spark: SparkSession, folder: str) -> DataFrame:
    return A.shuffle_papers(start_attempts(spark, folder), SHUFFLE_SEED)


def accepted_events(spark: SparkSession, folder: str) -> DataFrame:
    return _accepted(spark, folder)


def rejected_exam_events(spark: SparkSession, folder: str) -> DataFrame:
    return A.rejected_events(tables.attempts(spark, folder), tables.exam_events(spark, folder))


def latest_answers(spark: SparkSession, folder: str) -> DataFrame:
    return A.latest_answers(_accepted(spark, folder, "view", "answer"), _bank(spark, folder))


def flagged_questions(spark: SparkSession, folder: str) -> DataFrame:
    return A.flagged_questions(_accepted(spark, folder, "flag"), _bank(spark, folder))


def visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    bank = _bank(spark, folder)
    return A.visit_counts(_papers(spark, folder, bank), _accepted(spark, folder))


def question_status(spark: SparkSession, folder: str) -> DataFrame:
    bank = _bank(spark, folder)
    return A.palette_status(_papers(spark, folder, bank), A.question_states(_accepted(spark, folder), bank))


def attempt_progress(spark: SparkSession, folder: str) -> DataFrame:
    bank = _bank(spark, folder)
    states = A.question_states(_accepted(spark, folder), bank)
    return A.attempt_progress(tables.attempts(spark, folder), bank, states)


def grade_responses(spark: SparkSession, folder: str) -> DataFrame:
    bank = _bank(spark, folder)
    latest = A.latest_answers(_accepted(spark, folder, "view", "answer"), bank)
    return A.grade_responses(_papers(spark, folder, bank), bank, latest)


def _responses(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, int]:
    """Counted answers marked right or wrong, with the bank and its size."""
    questions = tables.questions(spark, folder)
    A.validate_bank_columns(questions)
    bank = A.clean_questions(questions)
    size = A.require_questions(bank)
    return A.graded_responses(_accepted(spark, folder, "answer"), bank), bank, size


def exam_scores(spark: SparkSession, folder: str) -> DataFrame:
    responses, _, size = _responses(spark, folder)
    return A.scores_from_responses(tables.attempts(spark, folder), responses, size)


def band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return A.band_distribution(exam_scores(spark, folder))


def time_taken(spark: SparkSession, folder: str) -> DataFrame:
    return A.time_taken(tables.attempts(spark, folder), _accepted(spark, folder, "submit"), FINISHED_AS_OF)


def attempt_clock(spark: SparkSession, folder: str) -> DataFrame:
    return A.attempt_clock(tables.attempts(spark, folder), CLOCK_AS_OF)


def answer_review(spark: SparkSession, folder: str) -> DataFrame:
    bank = _bank(spark, folder)
    states = A.question_states(_accepted(spark, folder), bank)
    return A.answer_review(_papers(spark, folder, bank), bank, states)


def question_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    responses, bank, _ = _responses(spark, folder)
    return A.question_difficulty(responses, bank, tables.attempts(spark, folder))


def choice_distribution(spark: SparkSession, folder: str) -> DataFrame:
    bank = _bank(spark, folder)
    return A.choice_distribution(A.latest_answers(_accepted(spark, folder, "view", "answer"), bank), bank)


def approx_score_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_score_percentiles(exam_scores(spark, folder))


def candidate_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.candidate_summary(exam_scores(spark, folder), tables.attempts(spark, folder))


def grade_exam_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the bank, then grade every attempt from its counted events."""
    questions = tables.questions(spark, folder)
    A.validate_bank_columns(questions)
    bank = A.clean_questions(questions)
    size = A.require_questions(bank)
    attempts = tables.attempts(spark, folder)
    accepted = _accepted(spark, folder, "answer")
    return A.grade_attempts(attempts, accepted, bank, size)


def question_time_spent(spark: SparkSession, folder: str) -> DataFrame:
    """Milliseconds each attempt spent on each question, from its counted events."""
    return A.question_time_spent(_accepted(spark, folder), _bank(spark, folder))


def question_discrimination(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-minus-lower-group share correct per question."""
    responses, bank, size = _responses(spark, folder)
    # The responses feed both the scores and the per-question counts; keep them once.
    responses = cut_lineage(responses)
    scores = A.scores_from_responses(tables.attempts(spark, folder), responses, size)
    return A.question_discrimination(responses, scores, bank)


def practice_questions(spark: SparkSession, folder: str) -> DataFrame:
    """What each candidate should practise: questions missed in their latest attempt."""
    return A.practice_questions(grade_responses(spark, folder), tables.attempts(spark, folder))
