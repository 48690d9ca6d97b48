"""Exam grading: acceptance of events, answers, flags, scores, bands and clocks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.functions.timing import band, mmss, time_taken_seconds, urgency
from tallyspark.plans import assessment as A

START = dt.datetime(2026, 3, 1, 9, 0, 0)


def _bank(spark):
    rows = [(i, f"question {i}", "w", "x", "y", "z", None, None, key)
            for i, key in enumerate([" a", "B", "C", "D"])]
    return spark.createDataFrame(rows, "question_id int, question string, option1 string, option2 string, "
                                       "option3 string, option4 string, option5 string, option6 string, "
                                       "answer string")


def _attempts(spark, limit_s=120):
    return spark.createDataFrame([(1, 10, START, limit_s)], schemas.ATTEMPTS)


def _events(spark, rows):
    full = [(1, seq, ms, kind, q, choice, START) for seq, (ms, kind, q, choice) in enumerate(rows, start=1)]
    return spark.createDataFrame(full, schemas.EXAM_EVENTS)


HAND_EVENTS = [
    (0, "view", 0, None), (1000, "answer", 0, "B"), (2000, "answer", 0, "A"), (3000, "view", 0, None),
    (4000, "answer", 1, "C"), (5000, "view", 2, None), (6000, "flag", 2, None), (7000, "flag", 1, None),
    (8000, "flag", 1, None), (9000, "submit", None, None), (10000, "answer", 3, "D"),
]


def test_hand_worked_attempt(spark):
    bank, attempts = _bank(spark), _attempts(spark)
    accepted = A.accepted_events(attempts, _events(spark, HAND_EVENTS))
    papers = A.start_attempts(attempts, bank)
    latest = A.latest_answers(accepted, bank)
    flagged = A.flagged_questions(accepted, bank)
    graded = A.grade_responses(papers, bank, latest)
    score = A.exam_scores(graded).first()
    assert (score.score, score.wrong, score.total, score.percentage, score.band) == (1, 3, 4, 25.0, "study")
    states = A.question_states(accepted, bank)
    progress = A.attempt_progress(attempts, bank, states).first()
    assert (progress.attempted, progress.selected, progress.skipped, progress.flagged) == (3, 2, 1, 1)
    status = {r.question_id: r.status for r in A.question_status(papers, latest, flagged).collect()}
    assert status == {0: "answered", 1: "answered", 2: "flagged", 3: "not_answered"}
    palette = {r.question_id: r.status for r in A.palette_status(papers, states).collect()}
    assert palette == status
    result = A.grade_attempts(attempts, accepted, bank, 4).first()
    assert (result.score, result.submitted, result.time_taken_s) == (1, True, 9)
    quick = A.scores_from_responses(attempts, A.graded_responses(accepted, bank), 4).first()
    assert tuple(quick) == tuple(score)


def test_deadline_is_one_second_before_the_limit(spark):
    events = _events(spark, [(0, "view", 0, None), (119000, "answer", 0, "A"), (119001, "answer", 1, "B")])
    accepted = {r.seq for r in A.accepted_events(_attempts(spark, 120), events).collect()}
    assert accepted == {1, 2}
    rejected = {r.seq: r.reason for r in A.rejected_events(_attempts(spark, 120), events).collect()}
    assert rejected == {3: "past_deadline"}


def test_unknown_attempts_and_events_after_submit_are_rejected(spark):
    events = _events(spark, [(0, "submit", None, None), (10, "answer", 0, "A")])
    other = spark.createDataFrame([(99, 1, 0, "view", 0, None, START)], schemas.EXAM_EVENTS)
    rejected = {(r.attempt_id, r.seq): r.reason
                for r in A.rejected_events(_attempts(spark), events.unionByName(other)).collect()}
    assert rejected == {(1, 2): "after_submit", (99, 1): "unknown_attempt"}


@pytest.mark.parametrize("pct,expected", [(90.0, "outstanding"), (89.96, "great"), (75.0, "great"),
                                          (60.0, "good"), (59.99, "study")])
def test_bands(spark, pct, expected):
    assert spark.range(1).select(band(F.lit(pct))).first()[0] == expected


@pytest.mark.parametrize("left,expected", [(60, "critical"), (61, "warning"), (300, "warning"), (301, "normal")])
def test_urgency(spark, left, expected):
    assert spark.range(1).select(urgency(F.lit(left))).first()[0] == expected


def test_clock_formats(spark):
    row = spark.range(1).select(mmss(F.lit(999999)).alias("m"),
                                time_taken_seconds(F.lit(120), F.lit(10200)).alias("t")).first()
    assert (row.m, row.t) == ("16666:39", 11)


def test_attempt_clock_truncates_and_expires(spark):
    attempts = spark.createDataFrame([(1, 1, START, 120), (2, 1, START, 30), (3, 1, START + dt.timedelta(hours=1), 60)],
                                     schemas.ATTEMPTS)
    got = {r.attempt_id: (r.seconds_left, r.mmss, r.expired, r.urgency)
           for r in A.attempt_clock(attempts, START + dt.timedelta(seconds=59.5)).collect()}
    assert got == {1: (60, "01:00", False, "critical"), 2: (0, "00:00", True, "critical")}


def test_options_skip_blank_cells_without_shifting_letters(spark):
    bank = spark.createDataFrame([(0, "q", "x", " ", "z", None, None, None, "A")],
                                 "question_id int, question string, option1 string, option2 string, "
                                 "option3 string, option4 string, option5 string, option6 string, answer string")
    got = [(r.label, r.text) for r in A.question_options(bank).orderBy("label").collect()]
    assert got == [("A", "x"), ("C", "z")]


def test_empty_bank_is_refused(spark):
    bank = _bank(spark).where(F.lit(False))
    with pytest.raises(A.EmptyBankError):
        A.require_questions(bank)


def test_shuffle_is_a_reproducible_permutation(spark):
    attempts = spark.createDataFrame([(i, 1, START, 100) for i in range(20)], schemas.ATTEMPTS)
    papers = A.start_attempts(attempts, _bank(spark))
    one = sorted(tuple(r) for r in A.shuffle_papers(papers, 7).collect())
    two = sorted(tuple(r) for r in A.shuffle_papers(papers.repartition(5), 7).collect())
    assert one == two
    per_attempt = {}
    for a, pos, q in one:
        per_attempt.setdefault(a, []).append((pos, q))
    for rows in per_attempt.values():
        assert sorted(p for p, _ in rows) == [0, 1, 2, 3]
        assert sorted(q for _, q in rows) == [0, 1, 2, 3]


def test_new_attempts_limits(spark):
    sittings = spark.createDataFrame([(1, 2, START)], "attempt_id long, candidate_id long, started_at timestamp")
    assert A.new_attempts(sittings, 25).first().limit_s == 750
    assert A.new_attempts(sittings, 25, None).first().limit_s == 999999
    with pytest.raises(ValueError):
        A.new_attempts(sittings, 25, 9)
