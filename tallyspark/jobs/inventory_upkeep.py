"""Jobs that check and tidy a stored inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.jobs.inventory_changes import apply_change
from tallyspark.operators.stock_fold import fold_movements
from tallyspark.plans import upkeep
from tallyspark.session import cut_lineage, scratch_path
from tallyspark.sources import store, tables


def check_inventory(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Count the rows of a stored inventory that break each rule; the tables stay as they are.

    The failing rows are written below ``quarantine``, by default a new folder under the checkpoint
    folder: one table for ``products`` and one for ``ledger``, each row once with all ``rules`` it breaks.
    """
    current = store.read_inventory(spark, folder)
    root = quarantine or scratch_path(spark, "quarantine")
    written = {}
    for name, rows in upkeep.rule_breakers(current.products, current.ledger).items():
        rows.write.parquet(tables.table_path(root, name))
        written[name] = spark.read.parquet(tables.table_path(root, name))
    return upkeep.count_failures(written)


def merge_duplicate_products(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge products that repeated imports stored more than once, with their stock and ledger rows."""
    return apply_change(spark, folder, target, "merge-duplicates", None,
                        lambda current: upkeep.merge_duplicates(current.products, current.ledger))


def import_new_products(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Import all uploads twice in a row: ``import_no`` 1 adds what is new, 2 shows that nothing is added again."""
    uploads = tables.product_uploads(spark, folder)

    def work_out(current: store.Inventory) -> upkeep.NewProducts:
        rows = cut_lineage(upkeep.judged_uploads(uploads))
        first = upkeep.import_new(current.products, rows)
        second = upkeep.import_new(first.products, rows)
        outcomes = first.outcomes.withColumn("import_no", F.lit(1)).unionByName(second.outcomes.withColumn("import_no", F.lit(2)))
        return upkeep.NewProducts(outcomes.select("import_no", *first.outcomes.columns), second.products)

    return apply_change(spark, folder, target, "import-new-products", "product_uploads", work_out)


def unify_categories(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Give each category one spelling throughout the catalogue."""
    return apply_change(spark, folder, target, "unify-categories", None,
                        lambda current: upkeep.unify_categories(current.products))


def stock_shortages(spark: SparkSession, folder: str) -> DataFrame:
    """Every spell in which sales of a product were refused for lack of stock."""
    movements = tables.movements(spark, folder)
    return upkeep.stock_shortages(fold_movements(tables.products(spark, folder), movements), movements)
