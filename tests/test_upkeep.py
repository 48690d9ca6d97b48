"""Upkeep jobs on hand-worked tables and against plain re-statements."""

from __future__ import annotations

import datetime as dt
import re

from tallyspark import schemas
from tallyspark.functions.text import WHITESPACE
from tallyspark.jobs import inventory_upkeep as upkeep
from tallyspark.operators.stock_fold import fold_movements
from tallyspark.plans import upkeep as plans
from tallyspark.session import cut_lineage
from tallyspark.sources import store, tables

PRODUCTS = [("a", "x(2)", "lamp", None, 4), ("b", "x", "lamp", None, None), ("c", "x(1)(1)", "lamp", None, 1),
            ("d", "x(0)", "lamp", None, 7), ("e", "x", "lamp", "light", 2), ("f", "x (1)", "lamp", None, 3)]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def save(spark, folder, products, ledger=()):
    spark.createDataFrame(products, schemas.ddl(schemas.PRODUCTS)).write.parquet(f"{folder}/products.parquet")
    spark.createDataFrame(list(ledger), schemas.ddl(schemas.LEDGER)).write.parquet(f"{folder}/ledger.parquet")


def test_duplicates_keep_stock_and_ledger_rows(spark, scratch):
    day = dt.date(2026, 1, 1)
    save(spark, scratch, PRODUCTS, [("l1", day, "a", "x(2)", "lamp", 4, 0, None), ("l2", day, "d", "x(0)", "lamp", 1, 0, None)])
    outcomes = upkeep.merge_duplicate_products(spark, scratch, scratch)
    assert rows(outcomes) == [("a", "b", 5), ("b", "b", 5), ("c", "b", 5), ("d", "d", 7), ("e", "e", 2), ("f", "f", 3)]
    merged = store.read_inventory(spark, scratch)
    assert rows(merged.products.select("uuid", "stock")) == [("b", 5), ("d", 7), ("e", 2), ("f", 3)]
    assert rows(merged.ledger.select("uuid", "product_uuid", "product_id")) == [("l1", "b", "x"), ("l2", "d", "x(0)")]
    again = upkeep.merge_duplicate_products(spark, scratch, scratch)
    assert rows(again) == [("b", "b", 5), ("d", "d", 7), ("e", "e", 2), ("f", "f", 3)]


def test_every_broken_rule_is_counted_and_each_row_set_aside_once(spark, scratch):
    save(spark, scratch, [("a", "1", "ℂ", None, -1), ("a", None, "b", None, 0), (None, "2", "c", None, None), ("ok", "", "", None, 1)],
         [("l", None, "ok", "", "", 1, 0, None), ("l", None, "a", "1", "old", 0, 0, None), (None, None, None, None, None, None, 1, None),
          ("m", None, "gone", "1", "b", -1, 2, None), ("n", None, "a", None, "b", 0, 3, None)])
    got = {(r.table_name, r.rule): r.failed_rows for r in upkeep.check_inventory(spark, scratch, f"{scratch}/aside").collect()}
    assert got == {("products", "missing_value"): 2, ("products", "repeated_key"): 2, ("products", "uppercase_name"): 1,
                   ("products", "negative_stock"): 1, ("ledger", "missing_value"): 1, ("ledger", "repeated_key"): 2,
                   ("ledger", "unknown_product"): 2, ("ledger", "stale_copy"): 1, ("ledger", "invalid_quantity"): 3}
    aside = spark.read.parquet(f"{scratch}/aside/ledger.parquet").collect()
    assert sorted((r.uuid or "", r.rules) for r in aside) == [
        ("", ["missing_value", "unknown_product", "invalid_quantity"]), ("l", ["repeated_key"]),
        ("l", ["repeated_key", "stale_copy", "invalid_quantity"]), ("m", ["unknown_product", "invalid_quantity"])]
    assert spark.read.parquet(f"{scratch}/aside/products.parquet").count() == 3
    assert store.read_inventory(spark, scratch).products.count() == 4


def plain_import(held, uploads):
    """Import rows one at a time, adding only products that are not held."""
    def root(code):
        return re.sub(r"(\([1-9][0-9]*\))+\Z", "", code)
    outcomes = []
    for r in sorted(uploads, key=lambda r: (r.upload_id, r.row_no)):
        name = r.name and r.name.lower().strip(WHITESPACE)
        if not r.id or not r.name or any(c.isupper() for c in name):
            outcomes.append((r.upload_id, r.row_no, "invalid", None))
            continue
        code, category = r.id.strip(WHITESPACE), r.category if r.category is None else r.category.strip(WHITESPACE)
        same = [i for i, n, c in held if (root(i), n, c) == (root(code), name, category)]
        taken, number, free = {i for i, _, _ in held}, 0, code
        while not same and free in taken:
            number += 1
            free = f"{code}({number})"
        outcomes.append((r.upload_id, r.row_no, "known" if same else "added", min(same) if same else free))
        if not same:
            held.append((free, name, category))
    return outcomes


def test_importing_twice_adds_once(spark, small_dir, scratch):
    held = [(r.id, r.name, r.category) for r in tables.products(spark, small_dir).collect()]
    uploads = tables.product_uploads(spark, small_dir).collect()
    expected = [(n, *row) for n in (1, 2) for row in plain_import(held, uploads)]
    got = upkeep.import_new_products(spark, small_dir, scratch)
    assert rows(got) == sorted(expected, key=str)
    assert not [r for r in expected if r[0] == 2 and r[3] == "added"]
    stored = store.read_inventory(spark, scratch).products
    assert stored.count() == len(held) == stored.select("uuid").distinct().count()


def test_imports_keep_odd_rows_apart(spark, scratch):
    held = [("a", "x(1)", "lamp", None, 1), ("b", "x", "lamp", None, 2), ("c", "x", "lamp", "", 3), ("d", "y", None, None, 4)]
    save(spark, scratch, held)
    given = [("x(7)", "Lamp", None), ("x", "lamp", " "), ("x", "lamp", "new"), ("x(2)", "lamp", "new"), ("x", "LAMP", "new "),
             ("y", "n", None), ("y", "n", ""), ("y(1)", "n", None), ("", "n", None), (None, "n", None), ("z", None, None),
             ("z", "\u2102", None), (" ", " ", None), ("x(2)", "other", None)]
    numbered = [(1 + n % 2, n, *row) for n, row in enumerate(given)]
    unnumbered = [(1, None, "v", "v", None), (None, 1, "w", "w", None)]
    schema = schemas.ddl(schemas.PRODUCT_UPLOADS)
    spark.createDataFrame(numbered + numbered[:5] + unnumbered, schema).write.parquet(f"{scratch}/product_uploads.parquet")
    uploads = spark.createDataFrame(numbered, schema).collect()
    catalogue = [row[1:4] for row in held]
    expected = [(n, *row) for n in (1, 2) for row in plain_import(catalogue, uploads)]
    assert rows(upkeep.import_new_products(spark, scratch, scratch)) == sorted(expected, key=str)
    assert rows(store.read_inventory(spark, scratch).products.select("id", "name", "category")) == sorted(catalogue, key=str)


def test_an_import_without_rows_changes_nothing(spark, scratch):
    save(spark, scratch, PRODUCTS)
    spark.createDataFrame([], schemas.PRODUCT_UPLOADS).write.parquet(f"{scratch}/product_uploads.parquet")
    assert rows(upkeep.import_new_products(spark, scratch, scratch)) == []
    assert rows(store.read_inventory(spark, scratch).products) == sorted(PRODUCTS, key=str)


def test_outcomes_of_an_import_need_neither_table_again(spark, small_dir):
    uploads = cut_lineage(plans.judged_uploads(tables.product_uploads(spark, small_dir)))
    outcomes = plans.import_new(tables.products(spark, small_dir), uploads).outcomes
    plan = outcomes._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" not in plan
    assert plan.count("Join ") == 1
    assert "Aggregate" not in plan


def test_categories_take_the_commonest_spelling(spark, scratch):
    names = ["Tools", " Tools", "tools", "tools\t", "TOOLS", None, " ", "", "b", "B"]
    save(spark, scratch, [(str(i), str(i), "n", c, 0) for i, c in enumerate(names)])
    got = {r.category: (r.unified, r.products) for r in upkeep.unify_categories(spark, scratch, scratch).collect()}
    assert got == {c: ("Tools" if c.strip() and c.strip().lower() == "tools" else "B" if c.strip() else "", 1)
                   for c in names if c is not None}
    stored = store.read_inventory(spark, scratch).products
    assert sorted(r.category or "" for r in stored.collect()) == ["", "", "", "B", "B", *["Tools"] * 5]
    assert all(r.category == r.unified for r in upkeep.unify_categories(spark, scratch, scratch).collect())


def test_shortages_end_with_the_next_receipt(spark):
    products = spark.createDataFrame([("p", "1", "n", None, 3), ("q", "2", "m", None, 0)], schemas.PRODUCTS)
    start = dt.datetime(2026, 1, 1)
    moves = [("p", 1, 0, 5), ("p", 2, 0, 2), ("p", 3, 1, 1), ("p", 4, 0, 4), ("p", 5, 2, 0), ("p", 6, 3, 0), ("p", 7, 0, 99),
             ("q", 8, 4, 0), ("gone", 9, 0, 1), ("p", 7, 0, 99)]
    movements = spark.createDataFrame([(p, s, None, a, b, None, start + dt.timedelta(hours=s)) for p, s, a, b in moves], schemas.MOVEMENTS)
    got = plans.stock_shortages(fold_movements(products, movements), movements)

    def at(hours):
        return start + dt.timedelta(hours=hours)
    assert rows(got) == [("p", 1, 2, 9, at(1), 5, at(5)), ("p", 7, 1, 99, at(7), None, None)]
