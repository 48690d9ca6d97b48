"""Upkeep of a catalogue and ledger: rule checks, duplicate products, repeated imports, spellings.

Importing a file again stores its products anew under numbered ids such as ``x(1)``. Two products are
the *same* if their names and categories are equal exactly (NULL equals NULL) and so are their ids without such
numbers at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import has_uppercase, strip_ws
from tallyspark.operators.id_allocation import allocate_ids
from tallyspark.operators.ranking import running_count
from tallyspark.plans.catalog import (ORDER_OF_SERVICE, PRODUCT_COLUMNS, clean_product_uploads, new_product_key,
                                      validate_product_uploads)
from tallyspark.plans.ledger import LEDGER_COLUMNS, is_receipt
from tallyspark.session import cut_lineage

RULES = {
    "products": ["missing_value", "repeated_key", "uppercase_name", "negative_stock"],
    "ledger": ["missing_value", "repeated_key", "unknown_product", "stale_copy", "invalid_quantity"],
}


def root_id(product_id: str = "id") -> Column:
    """An id without the numbers that imports add: ``x`` for ``x``, ``x(2)`` and ``x(1)(1)``."""
    return F.regexp_replace(product_id, r"(\([1-9][0-9]*\))+\z", "")


def same_product(other: str = "_") -> Column:
    """Join condition between products with ``root, name, category`` and ones whose columns start with ``other``."""
    return ((F.col("root") == F.col(f"{other}root")) & F.col("name").eqNullSafe(F.col(f"{other}name"))
            & F.col("category").eqNullSafe(F.col(f"{other}category")))


# ---------------------------------------------------------------- duplicates

@dataclass
class Merged:
    outcomes: DataFrame   # uuid, kept_uuid, stock
    products: DataFrame
    ledger: DataFrame


def merge_duplicates(products: DataFrame, ledger: DataFrame) -> Merged:
    """Merge products that are the same into the one with the lowest (id, uuid), adding up their stock.

    Ledger rows of merged products move to the kept one and copy its id and name. NULL stock counts as 0.
    """
    rooted = products.withColumn("root", root_id())
    sets = rooted.groupBy(F.col("root").alias("_root"), F.col("name").alias("_name"), F.col("category").alias("_category")).agg(
        F.min(F.struct("id", "uuid")).alias("kept"), F.coalesce(F.sum("stock"), F.lit(0)).cast("long").alias("total"))
    merged = cut_lineage(rooted.join(sets, same_product()).select("uuid", "id", "name", "category", "kept", "total"))
    kept = merged.where(F.col("uuid") == F.col("kept.uuid")).select(
        "uuid", "id", "name", "category", F.col("total").cast("int").alias("stock"))
    moves = merged.where(F.col("uuid") != F.col("kept.uuid")).select(
        F.col("uuid").alias("product_uuid"), "kept", F.col("name").alias("kept_name"))
    moved = F.col("kept").isNotNull()
    values = {"product_uuid": F.col("kept.uuid"), "product_id": F.col("kept.id"), "product_name": F.col("kept_name")}
    rows = ledger.join(moves, "product_uuid", "left").select(
        *[F.when(moved, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in LEDGER_COLUMNS])
    return Merged(merged.select("uuid", F.col("kept.uuid").alias("kept_uuid"), F.col("total").alias("stock")), kept, rows)


# ---------------------------------------------------------------- rules

def _with_rules(table: DataFrame, broken: dict[str, Column]) -> DataFrame:
    """Rows that break a rule, with all ``rules`` they break."""
    names = F.array_compact(F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in broken.items()]))
    return table.withColumn("rules", names).where(F.size("rules") > 0)


def _repeated(table: DataFrame) -> DataFrame:
    counts = table.where("uuid is not null").groupBy("uuid").agg(F.count(F.lit(1)).alias("_rows"))
    return table.join(counts.where("_rows > 1"), "uuid", "left").withColumn("_repeated", F.col("_rows").isNotNull()).drop("_rows")


def rule_breakers(products: DataFrame, ledger: DataFrame) -> dict[str, DataFrame]:
    """The rows of each table that a database with keys, references and the forms' rules would refuse.

    Each row stands once, with all ``rules`` it breaks. Repeated keys are compared without NULL ones. A ledger row's copy of
    its product's id and name is stale if no product with that key has both.
    """
    known = products.select(F.col("uuid").alias("product_uuid"), F.lit(True).alias("_known")).distinct()
    copies = products.select(F.col("uuid").alias("_uuid"), F.col("id").alias("_id"), F.col("name").alias("_name"),
                             F.lit(True).alias("_exact")).distinct()
    rows = _repeated(ledger).join(known, "product_uuid", "left").join(
        copies, (F.col("product_uuid") == F.col("_uuid")) & F.col("product_id").eqNullSafe(F.col("_id"))
        & F.col("product_name").eqNullSafe(F.col("_name")), "left")
    one_way = (((F.col("quantity_added") >= 1) & (F.col("quantity_sold") == 0))
               | ((F.col("quantity_sold") >= 1) & (F.col("quantity_added") == 0)))
    missing = F.col("uuid").isNull()
    return {
        "products": _with_rules(_repeated(products), {
            "missing_value": missing | F.col("id").isNull() | F.col("name").isNull(), "repeated_key": F.col("_repeated"),
            "uppercase_name": has_uppercase("name"), "negative_stock": F.col("stock") < 0,
        }).select(*PRODUCT_COLUMNS, "rules"),
        "ledger": _with_rules(rows, {
            "missing_value": missing, "repeated_key": F.col("_repeated"), "unknown_product": F.col("_known").isNull(),
            "stale_copy": F.col("_known") & F.col("_exact").isNull(), "invalid_quantity": ~F.coalesce(one_way, F.lit(False)),
        }).select(*LEDGER_COLUMNS, "rules"),
    }


def count_failures(breakers: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rule, failed_rows`` for every rule, also those that no row breaks."""
    spark = breakers["products"].sparkSession
    rules = spark.createDataFrame([(t, rule) for t, names in RULES.items() for rule in names], "table_name string, rule string")
    broken = None
    for name, rows in breakers.items():
        own = rows.select(F.lit(name).alias("table_name"), F.explode("rules").alias("rule"))
        broken = own if broken is None else broken.unionByName(own)
    counts = broken.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("failed_rows"))
    return rules.join(counts, ["table_name", "rule"], "left").fillna(0, ["failed_rows"])


# ---------------------------------------------------------------- repeated imports

@dataclass
class NewProducts:
    outcomes: DataFrame   # upload_id, row_no, status, product_id
    products: DataFrame


def judged_uploads(uploads: DataFrame) -> DataFrame:
    """Each uploaded row once, cleaned, with ``valid``."""
    judged = validate_product_uploads(uploads).select(*ORDER_OF_SERVICE, "valid").dropDuplicates(ORDER_OF_SERVICE)
    return clean_product_uploads(uploads).dropDuplicates(ORDER_OF_SERVICE).join(judged, ORDER_OF_SERVICE)


def import_new(products: DataFrame, rows: DataFrame) -> NewProducts:
    """Import ``judged_uploads``, adding only products that the catalogue doesn't hold yet.

    Of uploaded rows that are the same product, the first in order of service is ``added`` with the first free
    id and stock 0; later ones are ``known``, like those the catalogue holds, and ``invalid`` rows
    add nothing. A known row's ``product_id`` is the lowest id of the same products.
    """
    refused = rows.where("not valid").select(*ORDER_OF_SERVICE, F.lit("invalid").alias("status"),
                                             F.lit(None).cast("string").alias("product_id"))
    valid = rows.where("valid").withColumn("root", root_id())
    held = products.groupBy(root_id().alias("_root"), F.col("name").alias("_name"), F.col("category").alias("_category")) \
        .agg(F.min("id").alias("_held"))
    # Compared with the catalogue once: rows it holds are settled by this, only the others go on.
    compared = cut_lineage(valid.join(held, same_product(), "left").select(*ORDER_OF_SERVICE, "id", "root", "name", "category", "_held"))
    known = compared.where("_held is not null").select(*ORDER_OF_SERVICE, F.lit("known").alias("status"),
                                                       F.col("_held").alias("product_id"))
    unknown = compared.where("_held is null")
    firsts = cut_lineage(unknown.groupBy("root", "name", "category")
                         .agg(F.min(F.struct(*ORDER_OF_SERVICE, "id")).alias("first"), F.count(F.lit(1)).alias("times"))
                         .select("first.*", "root", "name", "category", "times"))
    free = allocate_ids(products.select("id"), firsts.withColumnRenamed("id", "code"), ORDER_OF_SERVICE)
    added = cut_lineage(firsts.drop("id").join(free, ORDER_OF_SERVICE))
    # Only new products that were uploaded more than once have later rows to look for.
    repeated = added.where("times > 1").select(F.struct(*ORDER_OF_SERVICE).alias("_first"), "allocated_id",
                                               *[F.col(c).alias(f"_{c}") for c in ("root", "name", "category")])
    later = unknown.join(repeated, same_product()).where(F.col("_first") != F.struct(*ORDER_OF_SERVICE))
    outcomes = known.unionByName(refused)
    for rows_of, status in ((added, "added"), (later, "known")):
        outcomes = outcomes.unionByName(rows_of.select(*ORDER_OF_SERVICE, F.lit(status).alias("status"),
                                                       F.col("allocated_id").alias("product_id")))
    stored = added.select(new_product_key(F.col("upload_id"), F.col("row_no")).alias("uuid"),
                          F.col("allocated_id").alias("id"), "name", "category", F.lit(0).alias("stock"))
    return NewProducts(outcomes, products.select(*PRODUCT_COLUMNS).unionByName(stored))


# ---------------------------------------------------------------- spellings

@dataclass
class Unified:
    outcomes: DataFrame   # category, unified, products
    products: DataFrame


def unify_categories(products: DataFrame) -> Unified:
    """Give categories that differ only in case or outer white space the spelling that most products have.

    Ties go to the lowest spelling. NULL categories stay as they are.
    """
    stored = products.where("category is not null").groupBy("category").agg(F.count(F.lit(1)).alias("products"))
    spelt = stored.withColumn("spelling", strip_ws("category")).withColumn("key", F.lower("spelling"))
    best = (spelt.groupBy("key", "spelling").agg(F.sum("products").alias("total"))
            .groupBy("key").agg(F.min_by("spelling", F.struct(-F.col("total"), F.col("spelling"))).alias("unified")))
    outcomes = cut_lineage(spelt.join(best, "key").select("category", "unified", "products"))
    changed = products.join(outcomes.select("category", "unified"), "category", "left")
    return Unified(outcomes, changed.withColumn("category", F.col("unified")).select(*PRODUCT_COLUMNS))


# ---------------------------------------------------------------- shortages

def stock_shortages(applied: DataFrame, movements: DataFrame) -> DataFrame:
    """Spells in which a product's sales were refused for lack of stock, up to its next accepted receipt.

    ``applied`` comes from the ordered fold of ``movements``. Returns ``product_uuid, first_seq, refused_requests,
    refused_units, started_at, ended_seq, ended_at``; the last two are NULL while a shortage lasts.
    """
    accepted = (F.col("status") == "ok") & is_receipt()
    marked = running_count(applied.where(accepted | (F.col("status") == "insufficient_stock")).select(
        "product_uuid", "seq", "sold", accepted.alias("receipt")), ["product_uuid"], [F.col("seq")], F.col("receipt"), "spell")
    spells = marked.where("not receipt").groupBy("product_uuid", "spell").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("refused_requests"), F.sum("sold").alias("refused_units"))
    ends = marked.where("receipt").select("product_uuid", "spell", F.col("seq").alias("ended_seq"))
    times = movements.select("product_uuid", "seq", "received_at").dropDuplicates(["product_uuid", "seq"])
    return (spells.join(ends, ["product_uuid", "spell"], "left")
            .join(times.withColumnsRenamed({"seq": "first_seq", "received_at": "started_at"}), ["product_uuid", "first_seq"])
            .join(times.withColumnsRenamed({"seq": "ended_seq", "received_at": "ended_at"}), ["product_uuid", "ended_seq"], "left")
            .select("product_uuid", "first_seq", "refused_requests", "refused_units", "started_at", "ended_seq", "ended_at"))
