"""Positions, running counts and last values over range slices equal their plain definitions."""

from __future__ import annotations

import random

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark.operators.ranking import global_position, running_count, running_last


def _table(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(rng.randint(1, 120)):
        g = rng.choice(["hot", "hot", "hot", "a", "b", "c"])
        v = rng.choice([None, None, rng.randint(0, 9)])
        rows.append((g, i, rng.random() < 0.4, v))
    rng.shuffle(rows)
    return rows, spark.createDataFrame(rows, "g string, k long, flag boolean, v long")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), parts=st.sampled_from([1, 3, 7]))
def test_sliced_helpers_match_their_definitions(spark, seed, parts):
    rows, df = _table(spark, seed)
    pdf = pd.DataFrame(rows, columns=["g", "k", "flag", "v"]).sort_values(["g", "k"])
    pdf["position"] = range(1, len(pdf) + 1)
    pdf["before"] = pdf.groupby("g")["flag"].cumsum() - pdf["flag"]
    pdf["last"] = pdf.groupby("g")["v"].ffill()

    pos = {r.k: r.position for r in global_position(df, [F.col("g"), F.col("k")], partitions=parts).collect()}
    assert pos == dict(zip(pdf["k"], pdf["position"]))
    counts = {r.k: r.before for r in running_count(df, ["g"], [F.col("k")], F.col("flag"), "before",
                                                   partitions=parts).collect()}
    assert counts == dict(zip(pdf["k"], pdf["before"].astype(int)))
    last = {r.k: r.v for r in running_last(df, ["g"], [F.col("k")], ["v"], partitions=parts).collect()}
    expected = {k: (None if pd.isna(v) else int(v)) for k, v in zip(pdf["k"], pdf["last"])}
    assert last == expected
