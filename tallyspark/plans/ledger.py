"""The stock ledger: checking, booking and applying receipts and sales.

A movement request is ``product_uuid, seq, date, added, sold, remarks``. The
date is a label chosen by the user; the order of a product's requests is
``seq``. Copies of a request (equal product and seq) count once.

Every operator returns its per-request outcomes together with the new
catalogue, the new ledger and the rows it appended;
``sources.store.publish_inventory`` commits a change as one version, writing
only the appended ledger rows.
New ledger rows get keys derived from the request, so a rerun on the same
input produces the same rows with the same keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.keys import stable_uuid
from tallyspark.operators.stock_fold import fold_movements

LEDGER_COLUMNS = ["uuid", "date", "product_uuid", "product_id", "product_name",
                  "quantity_added", "quantity_sold", "remarks"]
RECEIPT_REMARK = "New stock received"


@dataclass
class LedgerChange:
    outcomes: DataFrame
    products: DataFrame
    ledger: DataFrame                   # the whole new ledger
    appended: DataFrame | None = None   # only the rows the change added


def distinct_requests(movements: DataFrame) -> DataFrame:
    """One row per (product_uuid, seq): repeated deliveries of a request count once."""
    return movements.dropDuplicates(["product_uuid", "seq"])


def is_receipt() -> F.Column:
    return (F.col("added") >= 1) & (F.col("sold") == 0)


def is_sale() -> F.Column:
    return (F.col("sold") >= 1) & (F.col("added") == 0)


def _product_side(products: DataFrame) -> DataFrame:
    return products.select(F.col("uuid").alias("product_uuid"), F.col("stock").alias("_stock"),
                           F.col("id").alias("_pid"), F.col("name").alias("_pname"),
                           F.lit(True).alias("_known"))


def ledger_key(kind: str, product_uuid: str = "product_uuid", seq: str = "seq") -> F.Column:
    """The key of the ledger row booked for one request."""
    return stable_uuid(f"ledger-{kind}", product_uuid, seq)


def check_availability(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Judge each proposed sale alone against stored stock.

    Returns ``product_uuid, seq, status, remaining`` with status
    ``not_found``, ``insufficient_stock`` or ``ok``; ``remaining`` is what
    stock would be left after an ok sale.
    """
    sales = distinct_requests(movements).where(is_sale())
    joined = sales.join(_product_side(products), "product_uuid", "left")
    rest = F.col("_stock").cast("long") - F.col("sold")
    status = (F.when(F.col("_known").isNull(), F.lit("not_found"))
              .when(rest < 0, F.lit("insufficient_stock"))
              .otherwise(F.lit("ok")))
    return joined.select("product_uuid", "seq", status.alias("status"),
                         F.when(status == "ok", rest).alias("remaining"))


def append_ledger_rows(products: DataFrame, ledger: DataFrame, movements: DataFrame) -> LedgerChange:
    """Append one ledger row per request of a known product, without a stock check.

    Outcomes: ``product_uuid, seq, status`` (``appended`` or ``not_found``),
    the product's current id and name, and the request's date, quantities and
    remarks.
    """
    joined = distinct_requests(movements).join(_product_side(products), "product_uuid", "left")
    outcomes = joined.select(
        "product_uuid", "seq",
        F.when(F.col("_known").isNull(), F.lit("not_found")).otherwise(F.lit("appended")).alias("status"),
        F.col("_pid").alias("product_id"), F.col("_pname").alias("product_name"),
        "date", F.col("added").alias("quantity_added"), F.col("sold").alias("quantity_sold"),
        "remarks")
    new_rows = outcomes.where(F.col("status") == "appended").select(
        ledger_key("append").alias("uuid"), "date", "product_uuid", "product_id", "product_name",
        "quantity_added", "quantity_sold", "remarks")
    return LedgerChange(outcomes, products, ledger.select(*LEDGER_COLUMNS).unionByName(new_rows), new_rows)


def receive_stock(products: DataFrame, ledger: DataFrame, movements: DataFrame) -> LedgerChange:
    """Book a batch of receipts; order does not matter because receipts always succeed.

    Receipts are requests with ``added >= 1`` and ``sold = 0`` for known
    products. Outcomes, one row per product received: ``uuid, receipts,
    units_added, stock``. Each receipt becomes a ledger row with the standard remark.
    """
    receipts = (distinct_requests(movements).where(is_receipt())
                .join(_product_side(products), "product_uuid"))
    per_product = receipts.groupBy("product_uuid").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("added").cast("long").alias("units_added"))
    outcomes = (per_product.join(products.select(F.col("uuid").alias("product_uuid"), "stock"), "product_uuid")
                .select(F.col("product_uuid").alias("uuid"), "receipts", "units_added",
                        (F.coalesce(F.col("stock"), F.lit(0)).cast("long") + F.col("units_added")).alias("stock")))
    raised = outcomes.select("uuid", F.col("stock").alias("_new"))
    new_products = (products.join(raised, "uuid", "left")
                    .select("uuid", "id", "name", "category",
                            F.coalesce(F.col("_new"), F.col("stock")).cast("int").alias("stock")))
    new_rows = receipts.select(
        ledger_key("receipt").alias("uuid"), "date", "product_uuid",
        F.col("_pid").alias("product_id"), F.col("_pname").alias("product_name"),
        F.col("added").alias("quantity_added"), F.lit(0).alias("quantity_sold"),
        F.lit(RECEIPT_REMARK).alias("remarks"))
    return LedgerChange(outcomes, new_products, ledger.select(*LEDGER_COLUMNS).unionByName(new_rows), new_rows)


def apply_movements(products: DataFrame, ledger: DataFrame, movements: DataFrame) -> LedgerChange:
    """Apply receipts and sales in ``seq`` order per product, refusing overselling.

    Outcomes ``product_uuid, seq, status, stock_after``; status, first that
    applies: ``not_found``, ``invalid_quantity`` (not exactly one of added and
    sold at least 1 with the other 0), ``insufficient_stock``, ``ok``. Refused
    requests change nothing; ``stock_after`` is the stock after the request,
    NULL for unknown products. Every ok request becomes a ledger row carrying
    the product's id and name, and products get their final stock.
    """
    applied = fold_movements(products, movements)
    outcomes = applied.select("product_uuid", "seq", "status", "stock_after")
    final = (applied.where(F.col("status") != "not_found")
             .groupBy("product_uuid").agg(F.max_by("stock_after", "seq").alias("_final")))
    new_products = (products.join(final.withColumnRenamed("product_uuid", "uuid"), "uuid", "left")
                    .select("uuid", "id", "name", "category",
                            F.coalesce(F.col("_final").cast("int"), F.col("stock")).alias("stock")))
    new_rows = movement_ledger_rows(applied)
    return LedgerChange(outcomes, new_products, ledger.select(*LEDGER_COLUMNS).unionByName(new_rows),
                        new_rows)


def movement_ledger_rows(applied: DataFrame) -> DataFrame:
    """Ledger rows for the accepted requests among applied movements."""
    return applied.where(F.col("status") == "ok").select(
        ledger_key("movement").alias("uuid"), "date", "product_uuid", "product_id", "product_name",
        F.col("added").cast("int").alias("quantity_added"),
        F.col("sold").cast("int").alias("quantity_sold"), "remarks")


def low_stock_alerts(applied: DataFrame, threshold: int) -> DataFrame:
    """Applied sales that take stock from the threshold or more to below it."""
    return (applied.where((F.col("status") == "ok") & (F.col("sold") >= 1)
                          & (F.col("stock_before") >= threshold) & (F.col("stock_after") < threshold))
            .select("product_uuid", "seq", "stock_after"))


def with_ledger_totals(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every product with its number of ledger rows and the units they add and sell; NULL counts as 0."""
    totals = ledger.groupBy(F.col("product_uuid").alias("uuid")).agg(
        F.count(F.lit(1)).alias("ledger_rows"), F.sum("quantity_added").alias("total_added"),
        F.sum("quantity_sold").alias("total_sold"))
    return products.join(totals, "uuid", "left").select(
        "uuid", "id", "name", "category",
        *[F.coalesce(F.col(c).cast("long"), F.lit(0)).cast("long").alias(c)
          for c in ("stock", "ledger_rows", "total_added", "total_sold")])


def stock_card(applied: DataFrame) -> DataFrame:
    """Per product and date label: units received and sold by accepted requests, and closing stock.

    ``applied`` comes from the ordered fold. Closing stock is the stock after
    the product's last request (by ``seq``) with that date; requests of
    unknown products and undated requests are left out.
    """
    ok = F.col("status") == "ok"
    return (applied.where((F.col("status") != "not_found") & F.col("date").isNotNull())
            .groupBy("product_uuid", "date")
            .agg(F.coalesce(F.sum(F.when(ok, F.col("added"))), F.lit(0)).cast("long").alias("received"),
                 F.coalesce(F.sum(F.when(ok, F.col("sold"))), F.lit(0)).cast("long").alias("sold"),
                 F.max_by("stock_after", "seq").alias("closing_stock")))
