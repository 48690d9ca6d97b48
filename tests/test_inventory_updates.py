"""Several changes to one store: each counts once, also after reruns and failures."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.text import WHITESPACE
from tallyspark.jobs import inventory_changes as changes
from tallyspark.plans import ledger
from tallyspark.sources import store, tables


def totals(spark, location):
    current = store.read_inventory(spark, location)
    rows = current.ledger
    return (current.products.count(), current.products.agg(F.sum("stock")).first()[0], rows.count(),
            rows.select("uuid").distinct().count())


def test_every_change_to_one_store_counts_once(spark, small_dir, scratch):
    target = f"{scratch}/shop"
    products, _, rows, _ = totals(spark, small_dir)
    received = changes.receive_stock_batch(spark, small_dir, target)
    units, receipts = received.agg(F.sum("units_added"), F.sum("receipts")).first()
    stock = tables.products(spark, small_dir).agg(F.sum("stock")).first()[0]
    assert totals(spark, target) == (products, stock + units, rows + receipts, rows + receipts)
    added = changes.add_products(spark, small_dir, target).where("status = 'added'").count()
    assert added > 0
    assert totals(spark, target) == (products + added, stock + units, rows + receipts, rows + receipts)
    before = totals(spark, target)
    for _ in range(2):
        edits = changes.apply_product_edits(spark, small_dir, target)
        assert totals(spark, target)[0] == before[0] and totals(spark, target)[2:] == before[2:]
    edited = {r.product_uuid: r for r in edits.where("status = 'ok'").orderBy("seq").collect()}
    now = {r.uuid: r for r in store.read_inventory(spark, target).products.collect()}
    assert edited and all((now[u].id, now[u].name, now[u].stock) == (r.id, r.name, r.stock) for u, r in edited.items())
    again = changes.receive_stock_batch(spark, small_dir, target)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, received.collect()))
    assert totals(spark, target)[2:] == before[2:]
    assert store.newest_version(spark, target) == 3


def test_a_writer_that_was_overtaken_fails_and_undoes_nothing(spark, small_dir, scratch):
    start = store.read_inventory(spark, scratch, start=small_dir)
    one, other = start.products.where("stock > 5"), start.products.where("stock <= 5")
    store.publish_inventory(spark, one, scratch, after=start)
    with pytest.raises(RuntimeError, match="another writer"):
        store.publish_inventory(spark, other, scratch, after=start)
    assert store.read_inventory(spark, scratch).products.count() == one.count()


def test_versions_follow_their_number(spark, scratch):
    store.init_inventory(spark, scratch)
    product = spark.range(1).selectExpr("'u' uuid", "'1' id", "'n' name", "'c' category", "cast(id as int) stock")
    for stock in range(1, 12):
        store.publish_inventory(spark, product.withColumn("stock", F.lit(stock)), scratch, change=f"batch-{stock}")
    assert store.read_inventory(spark, scratch).products.first().stock == 11


def one_at_a_time(folder):
    """The tables of ``folder`` after all uploads, edits and requests, applied row by row."""
    import pandas as pd

    def read(name):
        frame = pd.read_parquet(f"{folder}/{name}.parquet").astype(object)
        return [{k: None if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)) else v
                 for k, v in row.items()} for row in frame.to_dict("records")]

    clean = {"id": lambda t: t.strip(WHITESPACE), "name": lambda t: t.lower().strip(WHITESPACE),
             "category": lambda t: t.strip(WHITESPACE)}
    products = {r["uuid"]: r for r in read("products")}
    taken, imported = {r["id"] for r in products.values()}, []
    for row in sorted(read("product_uploads"), key=lambda r: (r["upload_id"], r["row_no"])):
        if not row["id"] or not row["name"] or any(c.isupper() for c in clean["name"](row["name"])):
            continue
        code = free = clean["id"](row["id"])
        number = 0
        while free in taken:
            number += 1
            free = f"{code}({number})"
        taken.add(free)
        imported.append((free, clean["name"](row["name"]), row["category"] and clean["category"](row["category"]), 0, 0, 0, 0))
    for edit in sorted(read("product_edits"), key=lambda r: r["seq"]):
        product = products.get(edit["product_uuid"])
        if product is None or (edit["new_stock"] is not None and edit["new_stock"] < 0):
            continue
        for field, text in clean.items():
            if edit[f"new_{field}"]:
                product[field] = text(edit[f"new_{field}"])
        if edit["new_stock"] is not None:
            product["stock"] = edit["new_stock"]
    books = {uuid: Counter() for uuid in products}
    for row in read("ledger"):
        books[row["product_uuid"]].update(rows=1, added=row["quantity_added"] or 0, sold=row["quantity_sold"] or 0)
    for _, row in sorted({(r["product_uuid"], r["seq"]): r for r in read("movements")}.items()):
        product, added, sold = products.get(row["product_uuid"]), row["added"], row["sold"]
        if product is None or not ((added >= 1 and sold == 0) or (sold >= 1 and added == 0)):
            continue
        if sold <= (product["stock"] or 0):
            product["stock"] = (product["stock"] or 0) + added - sold
            books[row["product_uuid"]].update(rows=1, added=added, sold=sold)
    return sorted([(p["id"], p["name"], p["category"], p["stock"] or 0, b["rows"], b["added"], b["sold"])
                   for p, b in zip(products.values(), books.values())] + imported, key=str)


def test_update_equals_applying_every_row_by_itself(spark, small_dir, scratch, monkeypatch):
    target = f"{scratch}/shop"
    with monkeypatch.context() as broken:
        def stopped(*_):
            raise OSError("stopped before the commit")
        broken.setattr(store, "_commit", stopped)
        with pytest.raises(OSError, match="stopped"):
            changes.update_inventory(spark, small_dir, target)
    unchanged = store.read_inventory(spark, target, start=small_dir)
    assert unchanged.products.count() == tables.products(spark, small_dir).count()
    first = changes.update_inventory(spark, small_dir, target).collect()
    assert sorted([tuple(r)[1:] for r in first], key=str) == one_at_a_time(small_dir)
    assert len({r.uuid for r in first}) == len(first)
    again = changes.update_inventory(spark, small_dir, target).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, first), key=str)
    current = store.read_inventory(spark, target)
    stale = current.ledger.join(current.products.withColumnRenamed("uuid", "product_uuid"), "product_uuid").where(
        "product_id <> id or product_name <> name")
    assert stale.count() == 0


def test_refused_rows_are_kept_with_their_reason(spark, small_dir, scratch):
    changes.update_inventory(spark, small_dir, scratch)
    version = spark.read.schema(store.VERSION_SCHEMA).json(f"{scratch}/_versions/*.json").first()
    refused = store.change_reports(spark, scratch, version.change)["refused"]
    reasons = {(r.requests, r.reason) for r in refused.collect()}
    assert {("product_uploads", "missing_id"), ("movements", "insufficient_stock"), ("movements", "not_found")} <= reasons
    requests = tables.movements(spark, small_dir)
    left = requests.dropDuplicates(["product_uuid", "seq"]).count() - refused.where("requests = 'movements'").count()
    booked = store.read_inventory(spark, scratch).ledger.count() - tables.ledger(spark, small_dir).count()
    assert left == booked
    assert ledger.with_ledger_totals(*[getattr(store.read_inventory(spark, scratch), t) for t in ("products", "ledger")]) \
        .agg(F.sum("ledger_rows")).first()[0] == tables.ledger(spark, small_dir).count() + booked
