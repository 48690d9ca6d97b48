"""Jobs that change the catalogue or the ledger.

Each job takes requests from the tables in ``folder`` and applies them to the current
catalogue and ledger of a store. Both tables are published together (see ``sources.store``), and the
outcome of every request is kept and returned. ``target`` names the store to change, for example
``folder`` itself; one without tables starts with those in ``folder``. Without a target the change
goes into a new store under the shared checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import clean_id
from tallyspark.operators.stock_fold import fold_movements
from tallyspark.plans import catalog, ledger
from tallyspark.session import cut_lineage, scratch_path
from tallyspark.sources import store, tables

# Products of this exact category are cleared out by the scheduled delete,
# together with one key that names no product.
CLEARANCE_CATEGORY = "clearance"
UNKNOWN_KEY = "ffffffff-ffff-4fff-8fff-ffffffffffff"


def apply_change(spark: SparkSession, folder: str, target: str | None, job: str, requests: str | None,
            work_out: Callable[[store.Inventory], Any]) -> DataFrame:
    """Apply one change to a store's current tables, once, and return the outcomes kept with it.

    The change is named after the job and what the table of requests holds now, so running it
    again on the same requests changes nothing. A job without requests runs whenever it is asked to.
    """
    root = target or scratch_path(spark, job)
    change = f"{job} {store.content_id(spark, tables.table_path(folder, requests)) if requests else uuid.uuid4().hex}"
    done = store.change_reports(spark, root, change)
    if done is None:
        current = store.read_inventory(spark, root, start=folder)
        result = work_out(current)
        appended = getattr(result, "appended", None)
        rewritten = getattr(result, "ledger", None) if appended is None else None
        store.publish_inventory(spark, result.products, root, ledger=rewritten, appended=appended, change=change,
                                after=current, reports={"outcomes": result.outcomes})
        done = store.change_reports(spark, root, change)
    return done["outcomes"]


def clean_product_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.clean_product_uploads(tables.product_uploads(spark, folder))


def validate_product_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.validate_product_uploads(tables.product_uploads(spark, folder))


def add_products(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Treat every uploaded row as one manual entry and add the acceptable ones."""
    entries = tables.product_uploads(spark, folder)
    return apply_change(spark, folder, target, "add-products", "product_uploads",
                   lambda current: catalog.add_products(current.products, entries))


def lookup_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.lookup_products(tables.products(spark, folder), tables.movements(spark, folder))


def resolve_product_refs(spark: SparkSession, folder: str) -> DataFrame:
    refs = (tables.product_uploads(spark, folder)
            .select(clean_id("id").alias("ref")).where(F.col("ref").isNotNull()))
    return catalog.resolve_product_refs(tables.products(spark, folder), refs)


def set_stock(spark: SparkSession, folder: str) -> DataFrame:
    levels = catalog.latest_stock_levels(tables.product_edits(spark, folder))
    return catalog.set_stock(tables.products(spark, folder), levels)


def delete_products_cascade(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Delete the products that are in the clearance category of ``folder``, with their ledger rows."""
    keys = catalog.category_keys(tables.products(spark, folder), CLEARANCE_CATEGORY, [UNKNOWN_KEY])
    return apply_change(spark, folder, target, "delete-products", None,
                   lambda current: catalog.delete_products(current.products, current.ledger, keys))


def apply_product_edits(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    edits = tables.product_edits(spark, folder)
    return apply_change(spark, folder, target, "product-edits", "product_edits",
                   lambda current: catalog.apply_product_edits(current.products, current.ledger, edits))


def propagate_renames(spark: SparkSession, folder: str) -> DataFrame:
    products = tables.products(spark, folder)
    renamed = catalog.renames(products, tables.product_edits(spark, folder))
    return catalog.propagate_renames(tables.ledger(spark, folder), renamed)


def check_availability(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.check_availability(tables.products(spark, folder), tables.movements(spark, folder))


def append_ledger_rows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    movements = tables.movements(spark, folder)
    return apply_change(spark, folder, target, "append-ledger", "movements",
                   lambda current: ledger.append_ledger_rows(current.products, current.ledger, movements))


def receive_stock_batch(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    movements = tables.movements(spark, folder)
    return apply_change(spark, folder, target, "receive-stock", "movements",
                   lambda current: ledger.receive_stock(current.products, current.ledger, movements))


def apply_stock_movements(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    movements = tables.movements(spark, folder)
    return apply_change(spark, folder, target, "stock-movements", "movements",
                   lambda current: ledger.apply_movements(current.products, current.ledger, movements))


def init_inventory_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create missing tables in a store that already holds both; nothing is reset."""
    return store.init_inventory(spark, folder, reset=False)


def allocate_unique_ids(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.allocate_unique_ids(tables.products(spark, folder), tables.product_uploads(spark, folder))


def import_product_uploads(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    uploads = tables.product_uploads(spark, folder)
    return apply_change(spark, folder, target, "import-products", "product_uploads",
                   lambda current: catalog.import_products(current.products, uploads))


def update_inventory(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Import all uploads, then apply all edits, then all stock requests, and publish the result at once.

    Returns every product of the changed store with its number of ledger rows and the units they add and
    sell. Refused rows are kept with the change as the report ``refused``: which table they are from, their
    keys there, and the reason.
    """
    root = target or scratch_path(spark, "update-inventory")
    names = ("product_uploads", "product_edits", "movements")
    change = f"update-inventory {store.content_id(spark, *(tables.table_path(folder, name) for name in names))}"
    if store.change_reports(spark, root, change) is None:
        current = store.read_inventory(spark, root, start=folder)
        uploads, edits = tables.product_uploads(spark, folder), tables.product_edits(spark, folder)
        imported = catalog.import_products(current.products, uploads)
        edited = catalog.apply_product_edits(imported.products, current.ledger, edits)
        moved = ledger.apply_movements(cut_lineage(edited.products), edited.ledger, tables.movements(spark, folder))
        invalid = catalog.validate_product_uploads(uploads).where("not valid").withColumnRenamed("reason", "status")
        refused = invalid.select(F.lit("product_uploads").alias("requests"), "upload_id", "row_no", "status")
        for name, outcomes in (("product_edits", edited.outcomes), ("movements", moved.outcomes)):
            refused = refused.unionByName(outcomes.where("status <> 'ok'").select(
                F.lit(name).alias("requests"), "product_uuid", "seq", "status"), allowMissingColumns=True)
        store.publish_inventory(spark, moved.products, root, ledger=moved.ledger, change=change, after=current,
                                reports={"refused": refused.withColumnRenamed("status", "reason")})
    changed = store.read_inventory(spark, root)
    return ledger.with_ledger_totals(changed.products, changed.ledger)


def import_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file, how many rows an import adds and the numbers of the rows it skips."""
    return catalog.import_report(tables.product_uploads(spark, folder))


def stock_card(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and date, units received and sold by accepted requests and the closing stock."""
    applied = fold_movements(tables.products(spark, folder), tables.movements(spark, folder))
    return ledger.stock_card(applied)
