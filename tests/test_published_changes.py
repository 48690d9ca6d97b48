"""Changes that jobs publish: a reader of the target sees the new catalogue and the full ledger."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyspark.jobs import inventory_changes as changes
from tallyspark.operators.id_allocation import allocate_ids
from tallyspark.plans import assessment, catalog, dashboard, reports
from tallyspark.sources import store, tables


@pytest.mark.parametrize("job, new_rows", [
    (changes.receive_stock_batch, True), (changes.append_ledger_rows, True), (changes.add_products, False),
    (changes.import_product_uploads, False)])
def test_target_holds_catalogue_and_full_ledger(spark, small_dir, scratch, job, new_rows):
    target = os.path.join(scratch, "store")
    outcomes = job(spark, small_dir, target)
    stored = store.read_inventory(spark, target)
    before = tables.ledger(spark, small_dir).count()
    assert (stored.ledger.count() > before) if new_rows else (stored.ledger.count() == before)
    added = outcomes.where("status = 'added'").count() if not new_rows else 0
    assert stored.products.count() == tables.products(spark, small_dir).count() + added


def test_ids_with_line_breaks_stay_unique(spark):
    stored = spark.createDataFrame([("a\nb",), ("a\nb(1)",)], "id string")
    rows = spark.createDataFrame([(1, 1, "a\nb"), (1, 2, "a\nb")], "upload_id long, row_no long, code string")
    found = allocate_ids(stored, rows, ["upload_id", "row_no"]).orderBy("row_no").collect()
    assert [r.allocated_id for r in found] == ["a\nb(2)", "a\nb(3)"]


def test_import_report_counts_and_lists(spark):
    uploads = spark.createDataFrame([(1, 1, "5", "Lamp"), (1, 3, None, "x"), (1, 2, "6", ""), (2, 1, "", "y")],
                                    "upload_id long, row_no long, id string, name string")
    assert {r.upload_id: (r.added, r.skipped_rows) for r in catalog.import_report(uploads).collect()} == {
        1: (1, [2, 3]), 2: (0, [1])}


def test_history_choices_and_totals_with_shared_names(spark):
    products = spark.createDataFrame([("nail", "Tools"), ("nail", None), ("saw", "Garden"), ("unsold", "Tools")],
                                     "name string, category string")
    ledger = spark.createDataFrame([("nail", 5, 0), ("nail", 0, 2), ("saw", 1, 0), ("gone", 9, 9)],
                                   "product_name string, quantity_added int, quantity_sold int")
    got = {tuple(r) for r in reports.history_filter_choices(ledger, products, ["Tools"]).collect()}
    assert got == {("category", "Tools"), ("category", "Garden"), ("product_name", "nail")}
    assert tuple(reports.transaction_totals(ledger, products).first()) == (20, 13)


def test_practice_follows_the_latest_attempt(spark):
    attempts = spark.createDataFrame([(1, 7, 1), (2, 7, 5), (3, 7, 5)], "attempt_id long, candidate_id long, s long") \
        .withColumn("started_at", F.timestamp_seconds("s"))
    graded = spark.createDataFrame([(1, 0, False), (1, 1, False), (1, 2, False), (3, 0, False), (3, 1, True),
                                    (3, 2, False), (3, 3, False), (2, 2, False), (2, 0, True)],
                                   "attempt_id long, question_id int, correct boolean")
    assert [tuple(r) for r in assessment.practice_questions(graded, attempts).orderBy("position").collect()] == [
        (7, 2, 3, 1), (7, 0, 2, 2), (7, 3, 1, 3)]


def test_only_needed_events_leave_the_scan(spark, small_dir):
    events = tables.exam_events(spark, small_dir)
    plan = assessment.accepted_events(tables.attempts(spark, small_dir), events, ("answer",))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(kind, [answer,submit])" in text


def test_dashboard_panels_hold_the_filtered_catalogue_and_the_whole_trend(spark):
    products = spark.createDataFrame([("a", "1", "nail", "Tools", 4), ("b", "2", "saw", "Tools", 12),
                                      ("c", "3", "mug", "Kitchen", 1)],
                                     "uuid string, id string, name string, category string, stock int")
    day = dt.date(2025, 5, 2)
    ledger = spark.createDataFrame([("a", day, 2), ("c", day, 5)], "product_uuid string, date date, quantity_sold int")
    board = dashboard.dashboard(products, ledger, ["Tools"], [], dt.datetime(2025, 5, 3)).tidy().collect()
    got = {(r.panel, r.position, r.uuid or r.name or r.category or str(r.date), r.value, r.share) for r in board}
    assert got == {
        ("catalogue", None, "a", 4, None), ("catalogue", None, "b", 12, None), ("low_stock", None, "a", 4, None),
        ("kpis", None, "product_count", 2, None), ("kpis", None, "total_stock", 16, None),
        ("kpis", None, "low_stock_count", 1, None), ("stock_by_category", None, "Tools", 16, 1.0),
        ("top_by_stock", 1, "b", 12, None), ("top_by_stock", 2, "a", 4, None), ("sales_trend", None, "2025-05-02", 7, None)}
