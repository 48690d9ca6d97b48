"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os

import pandas as pd

from tallyspark.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"top_sellers", "apply_stock_movements", "grade_exam_attempts", "stream_sales_trend"} <= set(names)
    assert set(names) == set(jobs())


def test_runs_a_job_into_parquet(spark, small_dir, scratch):
    out = os.path.join(scratch, "top")
    assert main(["top_sellers", small_dir, out]) == 0
    written = pd.read_parquet(out)
    assert list(written.columns) == ["rank", "id", "name", "category", "total_sold"]
    assert 0 < len(written) <= 10


def test_unknown_job_is_refused():
    assert main(["no_such_job", "a", "b"]) == 2
