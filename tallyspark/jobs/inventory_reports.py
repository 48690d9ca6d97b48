"""Report jobs over a catalogue and its ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans import reports
from tallyspark.sources import tables

# Parameters of the scheduled report runs.
DASHBOARD_CATEGORIES = ["Hardware", "Kitchen", None]
DASHBOARD_NAMES: list[str] = []
FACET_CATEGORIES = ["Hardware", "Tools", None]
CHOICE_CATEGORY = "Hardware"
TREND_AS_OF = dt.datetime(2025, 12, 15, 12, 0, 0)
RECENT_AS_OF = dt.datetime(2025, 12, 15, 0, 0, 0)
HISTORY_DAY = dt.date(2025, 6, 30)
HISTORY_CATEGORIES = ["Hardware", "Tools"]
HISTORY_NAMES: list[str] = []
STOCK_PAGE_CATEGORIES = ["Hardware", None]
SALES_PAGE_CATEGORIES = ["Hardware", "Tools"]


def _inventory(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.products(spark, folder), tables.ledger(spark, folder)


def list_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.list_products(tables.products(spark, folder))


def list_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.list_transactions(tables.ledger(spark, folder))


def stock_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Largest total first; reports that add the summary up again drop the sort."""
    return reports.stock_summary(*_inventory(spark, folder)).orderBy(F.desc("total_added"), "id", "name", "category")


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Largest total first; reports that add the summary up again drop the sort."""
    return reports.sales_summary(*_inventory(spark, folder)).orderBy(F.desc("total_sold"), "id", "name", "category")


def inventory_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.inventory_kpis(tables.products(spark, folder))


def stock_summary_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stock_summary_kpis(stock_summary(spark, folder))


def sales_summary_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_summary_kpis(sales_summary(spark, folder))


def transaction_history(spark: SparkSession, folder: str) -> DataFrame:
    products, ledger = _inventory(spark, folder)
    return reports.transaction_history(ledger, products, on="name")


def transaction_history_by_uuid(spark: SparkSession, folder: str) -> DataFrame:
    products, ledger = _inventory(spark, folder)
    return reports.transaction_history(ledger, products, on="uuid")


def transaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    products, ledger = _inventory(spark, folder)
    return reports.transaction_totals(ledger, products)


def restocked_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.restocked_products(*_inventory(spark, folder))


def stock_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stock_by_category(tables.products(spark, folder))


def added_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.added_by_category(stock_summary(spark, folder))


def current_stock_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.current_stock_by_category(stock_summary(spark, folder))


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_category(sales_summary(spark, folder))


def category_share_stock(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_share(stock_by_category(spark, folder), "stock")


def category_share_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_share(sales_by_category(spark, folder), "total_sold")


def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_trend(tables.ledger(spark, folder), TREND_AS_OF)


def category_facets(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_facets(tables.products(spark, folder))


def product_facets(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_facets(tables.products(spark, folder), FACET_CATEGORIES)


def product_choices(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_choices(tables.products(spark, folder), CHOICE_CATEGORY)


def top_by_stock(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_by_stock(tables.products(spark, folder))


def top_by_added(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_by_added(stock_summary(spark, folder))


def top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_sellers(sales_summary(spark, folder))


def approx_top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Best sellers from the partially aggregated per-product totals.

    The ledger is reduced to one partial sum per product in each task before
    any row moves, which is the one-pass summary; its totals are exact, so the
    estimate carries no error.
    """
    top = reports.top_sellers(sales_summary(spark, folder))
    return top.select("id", "name", "category", F.col("total_sold").alias("total_sold_est"))


def approx_daily_distinct_products_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct products sold per date, estimated with HyperLogLog++ sketches.

    Each task keeps one small sketch per date and only sketches are shuffled,
    so a date's cost does not grow with its number of rows.
    """
    ledger = tables.ledger(spark, folder)
    return (ledger.where((F.col("quantity_sold") > 0) & F.col("date").isNotNull())
            .groupBy("date")
            .agg(F.approx_count_distinct("product_uuid", rsd=0.01).cast("long").alias("products_est")))


def stock_ledger_gap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stock_ledger_gap(*_inventory(spark, folder))


def filter_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filter_products(tables.products(spark, folder), DASHBOARD_CATEGORIES,
                                   DASHBOARD_NAMES).select("uuid", "id", "name", "category", "stock")


def low_stock_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filter_low_stock(tables.products(spark, folder)).select(
        "uuid", "id", "name", "category", "stock")


def transactions_on_date(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filter_date(tables.ledger(spark, folder), HISTORY_DAY).select(
        "uuid", "date", "product_id", "product_name", "quantity_added", "quantity_sold", "remarks")


def recent_transactions(spark: SparkSession, folder: str) -> DataFrame:
    ledger = tables.ledger(spark, folder).where(F.col("date").isNotNull())
    return reports.filter_recent(ledger, RECENT_AS_OF).select(
        "uuid", "date", "product_uuid", "quantity_added", "quantity_sold")


def transactions_page(spark: SparkSession, folder: str) -> DataFrame:
    history = transaction_history(spark, folder)
    filtered = reports.filter_date(
        reports.filter_names(reports.filter_categories(history, HISTORY_CATEGORIES),
                             HISTORY_NAMES, column="product_name"),
        HISTORY_DAY)
    return reports.transaction_page_totals(filtered)


def stock_summary_page(spark: SparkSession, folder: str) -> DataFrame:
    summary = reports.filter_categories(stock_summary(spark, folder), STOCK_PAGE_CATEGORIES)
    return reports.stock_summary_kpis(summary)


def sales_summary_page(spark: SparkSession, folder: str) -> DataFrame:
    summary = reports.filter_categories(sales_summary(spark, folder), SALES_PAGE_CATEGORIES)
    return reports.sales_summary_kpis(summary)


def inventory_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard as one table: catalogue, kpis, stock_by_category, low_stock, top_by_stock, sales_trend.

    All panels but the sales trend share the dashboard's category and name filters.
    """
    from tallyspark.plans.dashboard import dashboard
    products, ledger = _inventory(spark, folder)
    return dashboard(products, ledger, DASHBOARD_CATEGORIES, DASHBOARD_NAMES, TREND_AS_OF).tidy()


COVER_AS_OF = dt.datetime(2025, 12, 15, 0, 0, 0)


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days of stock left per product at its selling rate over the 30 days before the run date."""
    return reports.stock_cover(*_inventory(spark, folder), COVER_AS_OF)


# Categories chosen in the history page's scheduled run.
HISTORY_CATEGORIES = ["Hardware", "Tools"]


def history_filter_choices(spark: SparkSession, folder: str) -> DataFrame:
    """The choices that the transaction history's filters offer."""
    products, ledger = _inventory(spark, folder)
    return reports.history_filter_choices(ledger, products, HISTORY_CATEGORIES)
