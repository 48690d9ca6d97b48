"""Streams equal their batch versions across micro-batches, disorder and restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
import time

import pandas as pd
import pytest

from tallyspark import schemas
from tallyspark.operators.stock_fold import fold_movements
from tallyspark.plans import assessment as A
from tallyspark.plans import ledger as L
from tallyspark.streaming.exams import _scorer, replay_exam_events
from tallyspark.streaming.movements import replay_movements
from tallyspark.streaming.runner import small_python_batches
from tallyspark.streaming.trends import daily_totals, replay_sales_trend

T0 = dt.datetime(2026, 1, 1)


def _write_files(spark, rows, schema, folder, chunks, start=0):
    os.makedirs(folder, exist_ok=True)
    size = max(1, len(rows) // chunks + 1)
    for i in range(start, start + len(rows), size):
        df = spark.createDataFrame(rows[i - start:i - start + size], schemas.ddl(schema)).coalesce(1)
        df.write.parquet(os.path.join(folder, f"part-{i:06d}"))
        time.sleep(0.05)


def _movement_rows(seed):
    rng = random.Random(seed)
    rows, seq = [], 0
    for minute in range(300):
        p = rng.choice(["p0", "p0", "p1", "p2", "ghost"])
        seq += 1
        a, b = (rng.randint(1, 5), 0) if rng.random() < 0.5 else (0, rng.randint(1, 6))
        rows.append((p, seq, T0.date(), a, b, "r", T0 + dt.timedelta(minutes=minute)))
    rows += rng.sample(rows, 10)
    # Shuffle within short windows: arrivals out of order by less than the lateness.
    rows.sort(key=lambda r: r[6] + dt.timedelta(minutes=rng.randint(0, 20)))
    return rows


def _parts(folder):
    return os.path.join(folder, "*", "*.parquet")


def _as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


@pytest.mark.parametrize("late", [False, True])
def test_movement_stream_equals_batch_in_any_order_and_after_a_restart(spark, scratch, late):
    products = spark.createDataFrame([("p0", "0", "a", None, 5), ("p1", "1", "b", None, 0),
                                      ("p2", "2", "c", None, 40)], schemas.PRODUCTS)
    rows = _movement_rows(3)
    if late:
        random.Random(1).shuffle(rows)  # requests arrive up to the whole table late
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "run")
    half = len(rows) // 2
    _write_files(spark, rows[:half], schemas.MOVEMENTS, source, 2)
    replay_movements(spark, _parts(source), products, out, files_per_trigger=1)
    _write_files(spark, rows[half:], schemas.MOVEMENTS, source, 1, start=half)
    streamed = replay_movements(spark, _parts(source), products, out, files_per_trigger=1)
    movements = spark.createDataFrame(rows, schemas.MOVEMENTS)
    batch = L.apply_movements(products, spark.createDataFrame([], schemas.LEDGER), movements)
    alerts = L.low_stock_alerts(fold_movements(products, movements), 10)
    for name, expected in (("outcomes", batch.outcomes), ("ledger", batch.appended), ("alerts", alerts)):
        got = [tuple(r) for r in streamed[name].select(*expected.columns).collect()]
        assert got and sorted(got, key=str) == sorted(map(tuple, expected.collect()), key=str)


@pytest.mark.parametrize("late", [False, True])
def test_exam_stream_equals_batch_grading(spark, scratch, late):
    rng = random.Random(5)
    started = {a: T0 + dt.timedelta(hours=a) for a in range(1, 9)}
    attempts = spark.createDataFrame([(a, 1, s, 600 if a % 2 else 40) for a, s in started.items()],
                                     schemas.ATTEMPTS)
    bank = spark.createDataFrame([(i, f"q{i}", "a", "b", "c", None, None, None, "ABC"[i % 3]) for i in range(5)],
                                 "question_id int, question string, option1 string, option2 string, "
                                 "option3 string, option4 string, option5 string, option6 string, answer string")
    rows = []
    for a, s in started.items():
        ms = 0
        for seq in range(1, rng.randint(3, 25)):
            kind = rng.choice(["view", "answer", "answer", "flag"]) if seq > 1 else "view"
            if seq > 5 and rng.random() < 0.1:
                kind = "submit"
            q = None if kind == "submit" else rng.randint(0, 5)
            choice = rng.choice(["A", "b ", "C", None]) if kind == "answer" else None
            arrive = s + dt.timedelta(milliseconds=ms + rng.randint(0, 3_600_000))
            rows.append((a, seq, ms, kind, q, choice, arrive))
            ms += rng.randint(1000, 9000)
    rows += rng.sample(rows, 5) + [(99, 1, 0, "view", 0, None, T0)]
    if late:
        rng.shuffle(rows)
    else:
        rows.sort(key=lambda r: r[6])
    source, out = os.path.join(scratch, "events"), os.path.join(scratch, "run")
    half = len(rows) // 2
    _write_files(spark, rows[:half], schemas.EXAM_EVENTS, source, 2)
    running = replay_exam_events(spark, _parts(source), attempts, bank, out, files_per_trigger=1, finished=False)
    closed = {r.attempt_id for r in running.collect()}
    last = max(r[6] for r in rows[:half])
    assert all(started[a] <= last for a in closed)
    _write_files(spark, rows[half:], schemas.EXAM_EVENTS, source, 2, start=half)
    streamed = replay_exam_events(spark, _parts(source), attempts, bank, out, files_per_trigger=1)
    events = spark.createDataFrame(rows, schemas.EXAM_EVENTS)
    accepted = A.accepted_events(attempts, events)
    batch = A.grade_attempts(attempts, accepted, bank, 5)
    s = streamed.toPandas().sort_values("attempt_id").reset_index(drop=True)
    b = batch.toPandas().sort_values("attempt_id").reset_index(drop=True)
    assert list(s["attempt_id"]) == list(range(1, 9))
    pd.testing.assert_frame_equal(s[b.columns], b, check_dtype=False)


def test_an_event_a_month_late_replaces_a_result(spark, scratch):
    attempts = spark.createDataFrame([(1, 1, T0, 600), (2, 1, T0, 600)], schemas.ATTEMPTS)
    bank = spark.createDataFrame([(0, "q", "a", "b", "B")], "question_id int, question string, option1 string, "
                                                            "option2 string, answer string")
    source, out = os.path.join(scratch, "events"), os.path.join(scratch, "run")
    rows = [(1, 1, 0, "view", 0, None, T0), (1, 3, 9000, "submit", None, None, T0 + dt.timedelta(seconds=9)),
            (2, 1, 0, "view", 0, None, T0)]
    _write_files(spark, rows, schemas.EXAM_EVENTS, source, 1)
    first = replay_exam_events(spark, _parts(source), attempts, bank, out, finished=False)
    assert [tuple(r)[:2] for r in first.collect()] == [(1, 0)]  # the other attempt still runs
    _write_files(spark, [(1, 2, 4000, "answer", 0, "b ", T0 + dt.timedelta(days=30))], schemas.EXAM_EVENTS, source, 1, start=9)
    second = replay_exam_events(spark, _parts(source), attempts, bank, out, finished=False)
    assert sorted(tuple(r)[:2] for r in second.collect()) == [(1, 1), (2, 0)]


def test_daily_totals_stream_counts_late_rows(spark, scratch):
    rows = [(f"l{i}", dt.date(2026, 1, 1 + i % 4), "p", "1", "n", i % 3, i % 5, None) for i in range(40)]
    source = os.path.join(scratch, "ledger")
    _write_files(spark, rows, schemas.LEDGER, source, 5)
    streamed = replay_sales_trend(spark, _parts(source), os.path.join(scratch, "run"), files_per_trigger=1)
    batch = daily_totals(spark.createDataFrame(rows, schemas.LEDGER))
    assert _as_set(streamed, ["date", "sold", "added"]) == _as_set(batch, ["date", "sold", "added"])


def test_every_attempt_gives_a_row_so_that_states_do_not_pile_up_in_the_worker():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    events = pd.DataFrame({"seq": [1], "elapsed_ms": [2000], "kind": ["answer"], "question_id": [0], "choice": ["b"],
                           "limit_s": [600], "started_ms": [0], "seen_ms": [2000]})
    score, state = _scorer({0: "B"}), State()
    first, again = (pd.concat(score((1,), iter([events]), state)) for _ in range(2))
    assert first[["score", "changed"]].values.tolist() == [[1, True]]
    assert again[["score", "changed"]].values.tolist() == [[1, False]]
    unknown = pd.concat(score((2,), iter([events.assign(limit_s=None)]), State()))
    assert unknown["changed"].tolist() == [False]


def test_a_stream_started_with_small_batches_leaves_the_session_as_it_was(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    with small_python_batches(spark, 7):
        assert spark.conf.get(key) == "7"
        with small_python_batches(spark, 1000):
            assert spark.conf.get(key) == "7"
    assert spark.conf.get(key) == before
