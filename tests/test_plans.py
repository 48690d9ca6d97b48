"""Plan shape: pushed filters, pruned columns, and Python only where it is needed."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tallyspark.jobs import assessment, inventory_reports
from tallyspark.plans import reports
from tallyspark.sources import tables
from tallyspark.functions.text import clean_name, has_uppercase, strip_ws

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recent_filter_reaches_the_scan(spark, small_dir):
    text = plan(inventory_reports.recent_transactions(spark, small_dir))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(date,", text)


def test_date_filter_reaches_the_scan(spark, small_dir):
    text = plan(inventory_reports.transactions_on_date(spark, small_dir))
    assert re.search(r"PushedFilters: \[.*EqualTo\(date,", text)


def test_summary_reads_only_the_needed_ledger_columns(spark, small_dir):
    text = plan(reports.sales_summary(tables.products(spark, small_dir), tables.ledger(spark, small_dir)))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    ledger_schema = [s for s in schemas if "quantity_sold" in s]
    assert ledger_schema and "remarks" not in ledger_schema[0] and "product_name" not in ledger_schema[0]
    assert re.search(r"PushedFilters: \[.*GreaterThan\(quantity_sold,0\)", text)


@pytest.mark.parametrize("job", [
    inventory_reports.sales_summary, inventory_reports.stock_summary, inventory_reports.top_sellers,
    inventory_reports.transaction_history, inventory_reports.category_share_stock,
    inventory_reports.stock_ledger_gap, assessment.grade_exam_attempts, assessment.answer_review,
])
def test_reports_run_without_python(spark, small_dir, job):
    assert not PYTHON_NODES.search(plan(job(spark, small_dir)))


def test_trim_matches_python_strip(spark):
    # Text made up for this test: every kind of white space around and inside.
    samples = ["\t a b \n", " x　", " y ", "", None, "  ", "\x1c z \x1f"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_ws("s")).collect()]
    assert got == [None if s is None else s.strip() for s in samples]


def test_names_lower_then_trim_and_capitals_without_lower_form_remain(spark):
    df = spark.createDataFrame([(" ÀB\t",), ("ℂ pipe",), ("ok",)], "s string")
    got = [(r[0], r[1]) for r in df.select(clean_name("s").alias("n"),
                                           has_uppercase(clean_name("s"))).collect()]
    assert got == [("àb", False), ("ℂ pipe", True), ("ok", False)]


def test_ids_keep_case_and_inner_spaces(spark):
    df = spark.createDataFrame([(" A b ",)], "s string")
    assert df.select(strip_ws(F.col("s"))).first()[0] == "A b"
