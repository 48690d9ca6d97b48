"""Reports and catalogue maintenance on a small hand-made catalogue."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.plans import catalog, reports

D = dt.date(2024, 3, 2)


@pytest.fixture
def shop(spark):
    products = spark.createDataFrame([
        ("u1", "10", "bolt", "metal", 6), ("u2", "10", "bolt", "metal", 6),
        ("u3", "2", "glue", None, 0), ("u4", "3", "tape", "office", 10),
    ], schemas.PRODUCTS)
    ledger = spark.createDataFrame([
        ("l1", D, "u1", "10", "bolt", 10, 0, "in"), ("l2", D, "u1", "10", "bolt", 0, 4, "out"),
        ("l3", D, "u2", "10", "bolt", 7, 0, "in"), ("l4", D, "u2", "10", "bolt", 0, 1, "out"),
        ("l5", D, "u3", "2", "glue", 3, 0, "in"), ("l6", D, "u3", "2", "glue", 0, 3, "out"),
    ], schemas.LEDGER)
    return products, ledger


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_summaries_merge_look_alikes(shop):
    products, ledger = shop
    stock = reports.stock_summary(products, ledger)
    assert sorted(rows(stock), key=str) == sorted([("10", "bolt", "metal", 6, 17), ("2", "glue", None, 0, 3)], key=str)
    assert rows(reports.stock_summary_kpis(stock)) == [(2, 20, 6)]
    sales = reports.sales_summary(products, ledger)
    assert sorted(rows(sales), key=str) == sorted([("10", "bolt", "metal", 5), ("2", "glue", None, 3)], key=str)
    assert rows(reports.sales_summary_kpis(sales)) == [(2, 8, 4.0)]
    assert rows(reports.sales_by_category(sales)) == [("metal", 5)]
    assert rows(reports.current_stock_by_category(stock)) == [("metal", 6)]


def test_catalogue_figures(shop):
    products, ledger = shop
    assert rows(reports.inventory_kpis(products)) == [(4, 22, 3)]
    assert rows(reports.stock_by_category(products)) == [("metal", 12), ("office", 10)]
    shares = {r.category: r.share for r in reports.category_share(reports.stock_by_category(products), "stock").collect()}
    assert shares == pytest.approx({"metal": 12 / 22, "office": 10 / 22})


def test_listing_orders_id_as_text(shop):
    products, ledger = shop
    listed = {r.uuid: r.position for r in reports.list_products(products).collect()}
    assert listed == {"u1": 1, "u2": 2, "u3": 3, "u4": 4}
    restocked = {r.uuid for r in reports.restocked_products(products, ledger).collect()}
    assert restocked == {"u1", "u2", "u3"}


def test_history_by_name_repeats_rows(shop):
    products, ledger = shop
    by_name = reports.transaction_history(ledger, products, on="name")
    assert by_name.count() == 10
    assert rows(reports.transaction_totals(ledger, products)) == [(37, 13)]
    by_key = reports.transaction_history(ledger, products, on="uuid")
    assert by_key.count() == 6
    assert rows(by_key.agg(F.sum("quantity_added"), F.sum("quantity_sold"))) == [(20, 8)]


def test_filters_match_null_category_when_listed(shop):
    products, _ = shop
    got = {r.uuid for r in reports.filter_categories(products, ["metal", None]).collect()}
    assert got == {"u1", "u2", "u3"}
    assert reports.filter_categories(products, []).count() == 4
    assert {r.uuid for r in reports.filter_low_stock(products).collect()} == {"u1", "u2", "u3"}


def test_recent_cut_off_rounds_up_to_midnight(spark):
    ledger = spark.createDataFrame(
        [(f"l{i}", d, "u", "1", "n", 0, 1, None) for i, d in
         enumerate([dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 4, 5), None])], schemas.LEDGER)
    noon = {r.date for r in reports.filter_recent(ledger, dt.datetime(2024, 3, 31, 12)).collect()}
    assert noon == {dt.date(2024, 3, 2), dt.date(2024, 4, 5)}
    midnight = {r.date for r in reports.filter_recent(ledger, dt.datetime(2024, 3, 31)).collect()}
    assert midnight == {dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 4, 5)}


def test_top_lists_break_ties(shop):
    products, _ = shop
    top = [(r.rank, r.uuid) for r in reports.top_by_stock(products, 3).orderBy("rank").collect()]
    assert top == [(1, "u4"), (2, "u1"), (3, "u2")]


def test_delete_cascades_to_the_ledger(spark, shop):
    products, ledger = shop
    keys = spark.createDataFrame([("u1",), ("nobody",)], "uuid string")
    result = catalog.delete_products(products, ledger, keys)
    assert rows(result.outcomes) == [("u1", 2)]
    assert result.products.count() == 3 and result.ledger.count() == 4


def test_edit_renames_product_and_its_ledger_rows(spark, shop):
    products, ledger = shop
    edits = spark.createDataFrame([("u1", 1, None, " NUT ", None, 0), ("u1", 2, "", None, None, None),
                                   ("u2", 3, None, None, None, -1), ("zz", 4, "x", None, None, None)],
                                  schemas.PRODUCT_EDITS)
    result = catalog.apply_product_edits(products, ledger, edits)
    got = {r.seq: (r.status, r.name, r.stock) for r in result.outcomes.collect()}
    assert got == {1: ("ok", "nut", 0), 2: ("no_changes", "nut", 0), 3: ("invalid_stock", "bolt", 6),
                   4: ("not_found", None, None)}
    after = {r.uuid: (r.name, r.stock) for r in result.products.collect()}
    assert after["u1"] == ("nut", 0) and after["u2"] == ("bolt", 6)
    renamed = {r.uuid: r.product_name for r in result.ledger.collect()}
    assert renamed["l1"] == "nut" and renamed["l2"] == "nut" and renamed["l3"] == "bolt"
    assert result.ledger.count() == 6


def test_resolve_picks_lowest_key(spark, shop):
    products, _ = shop
    refs = spark.createDataFrame([("10",), ("99",)], "ref string")
    assert rows(catalog.resolve_product_refs(products, refs)) == [("10", "u1", 2), ("99", None, 0)]


def test_resolve_by_label(spark, shop):
    products, _ = shop
    refs = spark.createDataFrame([("10 - bolt",), ("3 - tape",)], "ref string")
    assert rows(catalog.resolve_product_refs(products, refs, by="label")) == [("10 - bolt", "u1", 2),
                                                                             ("3 - tape", "u4", 1)]


def test_trend_is_oldest_first(spark):
    days = [dt.date(2025, 12, d) for d in (20, 1, 16, 30, 16)]
    ledger = spark.createDataFrame([(f"l{i}", d, "u", "1", "n", 0, i + 1, None) for i, d in enumerate(days)],
                                   schemas.LEDGER)
    got = [(r.date, r.sold) for r in reports.sales_trend(ledger, dt.datetime(2025, 12, 15, 12)).collect()]
    assert got == [(dt.date(2025, 12, 1), 2), (dt.date(2025, 12, 16), 8), (dt.date(2025, 12, 20), 1),
                   (dt.date(2025, 12, 30), 4)]


def test_delete_leaves_no_orphans(spark, shop):
    products, ledger = shop
    keys = spark.createDataFrame([("u2",), ("u3",)], "uuid string")
    result = catalog.delete_products(products, ledger, keys)
    orphans = result.ledger.join(result.products.withColumnRenamed("uuid", "product_uuid"), "product_uuid", "left_anti")
    assert orphans.count() == 0
    assert {r.uuid for r in result.ledger.collect()} == {"l1", "l2"}
