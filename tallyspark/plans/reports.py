"""Inventory reports: catalogue views, filters, summaries, headline figures, top lists.

Every function takes and returns DataFrames and builds one lazy plan. The
ledger is the large table; every summary aggregates it to one row per product
first (partial aggregation on the map side, so a product with a large share of
the rows costs one partial row per task) and only then joins the catalogue.

Text is compared exactly (case, spaces and Unicode as stored) and sorted by
binary order. A missing category (NULL) is a value of its own wherever the
catalogue is listed or grouped, and is left out of per-category totals.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.operators.ranking import global_position

LOW_STOCK_THRESHOLD = 10
TOP_N = 10
TREND_DAYS = 30


# ---------------------------------------------------------------- views and filters

def product_view(products: DataFrame) -> DataFrame:
    """The catalogue as shown to users: id, name, category and stock, no key."""
    return products.select("id", "name", "category", "stock")


def _in_list(c: Column, values: Sequence[str | None]) -> Column:
    """Exact membership where a listed None matches a NULL value."""
    present = [v for v in values if v is not None]
    cond = c.isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | c.isNull()
    return cond


def filter_categories(df: DataFrame, categories: Sequence[str | None]) -> DataFrame:
    """Keep rows whose category is listed; an empty list keeps everything."""
    if not categories:
        return df
    return df.where(_in_list(F.col("category"), categories))


def filter_names(df: DataFrame, names: Sequence[str], column: str = "name") -> DataFrame:
    """Keep rows whose product name is listed; an empty list keeps everything."""
    if not names:
        return df
    return df.where(_in_list(F.col(column), names))


def filter_products(products: DataFrame, categories: Sequence[str | None],
                    names: Sequence[str]) -> DataFrame:
    """The dashboard's catalogue filters: categories and names, combined with AND."""
    return filter_names(filter_categories(products, categories), names)


def filter_low_stock(df: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Rows with stock strictly below the threshold; NULL stock is not low."""
    return df.where(F.col("stock") < F.lit(threshold))


def filter_date(df: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Rows of one date; no date keeps everything. NULL dates never match."""
    if day is None:
        return df
    return df.where(F.col("date") == F.lit(day))


def recent_cutoff(as_of: dt.datetime, days: int = TREND_DAYS) -> dt.date:
    """The first date whose midnight is at or after ``as_of - days``."""
    start = as_of - dt.timedelta(days=days)
    first = start.date()
    if dt.datetime.combine(first, dt.time()) < start:
        first += dt.timedelta(days=1)
    return first


def filter_recent(df: DataFrame, as_of: dt.datetime, days: int = TREND_DAYS) -> DataFrame:
    """Rows dated within ``days`` before ``as_of``; later dates stay.

    The cut-off is folded into a date literal, so it reaches the Parquet scan
    as a pushed filter.
    """
    return df.where(F.col("date") >= F.lit(recent_cutoff(as_of, days)))


def product_choices(products: DataFrame, category: str | None = None) -> DataFrame:
    """Products of one category (exact match), or all, labelled ``id - name``."""
    chosen = products if category is None else products.where(F.col("category") == F.lit(category))
    return chosen.select("uuid", F.concat_ws(" - ", "id", "name").alias("label"))


def category_facets(products: DataFrame) -> DataFrame:
    """Distinct categories, the missing category included, as filter choices."""
    return products.select("category").distinct()


def product_facets(products: DataFrame, categories: Sequence[str | None]) -> DataFrame:
    """Distinct product names within the chosen categories."""
    return filter_categories(products, categories).select("name").distinct()


# ---------------------------------------------------------------- joins

def restocked_products(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Products with at least one receipt in the ledger, whatever their stock now.

    A semi join: each product appears once however many receipts it has.
    Positions follow the id as text, then the key.
    """
    receipts = ledger.where(F.col("quantity_added") > 0).select(F.col("product_uuid").alias("uuid"))
    found = products.join(receipts, "uuid", "left_semi")
    return global_position(found, [F.col("id").asc(), F.col("uuid").asc()]).select(
        "uuid", "position", "id", "name", "category", "stock")


def transaction_history(ledger: DataFrame, products: DataFrame, on: str = "name") -> DataFrame:
    """Ledger rows with a product category.

    ``on="name"`` pairs each row with every product of the same name, as the
    history page always has: a name shared by k products repeats the row k
    times. ``on="uuid"`` pairs each row with its own product only.
    """
    cols = ["uuid", "date", "product_id", "product_name", "quantity_added",
            "quantity_sold", "remarks"]
    if on == "name":
        side = products.select(F.col("name").alias("_match"), "category")
        key = "product_name"
    elif on == "uuid":
        side = products.select(F.col("uuid").alias("_match"), "category")
        key = "product_uuid"
    else:
        raise ValueError("on must be 'name' or 'uuid'")
    return (ledger.join(side, ledger[key] == side["_match"], "left")
            .select(*[ledger[c] for c in cols], side["category"]))


# ---------------------------------------------------------------- summaries

def _per_product(ledger: DataFrame, quantity: str) -> DataFrame:
    """Sum of one quantity per product over the rows where it is positive."""
    return (ledger.where(F.col(quantity) > 0)
            .groupBy("product_uuid")
            .agg(F.sum(quantity).alias("_total")))


def stock_summary(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Units received per product group, with the group's current stock.

    Groups are (id, name, category, stock): look-alike products merge only
    when their stock is equal, and the stock then counts once. Products
    without receipts and receipts without a product drop out.
    """
    totals = _per_product(ledger, "quantity_added")
    joined = totals.join(products, totals["product_uuid"] == products["uuid"])
    return (joined.groupBy("id", "name", "category", "stock")
            .agg(F.sum("_total").cast("long").alias("total_added"))
            .select("id", "name", "category", F.col("stock").alias("current_stock"),
                    "total_added"))


def sales_summary(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Units sold per product group (id, name, category), over products with sales."""
    totals = _per_product(ledger, "quantity_sold")
    joined = totals.join(products, totals["product_uuid"] == products["uuid"])
    return (joined.groupBy("id", "name", "category")
            .agg(F.sum("_total").cast("long").alias("total_sold")))


def stock_ledger_gap(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored stock against the ledger's units added minus units sold, per product.

    Stock is stored, not derived, and direct stock edits write no ledger row,
    so the two drift apart; ``gap`` shows by how much.
    """
    net = (ledger.groupBy("product_uuid")
           .agg((F.coalesce(F.sum("quantity_added"), F.lit(0))
                 - F.coalesce(F.sum("quantity_sold"), F.lit(0))).cast("long").alias("ledger_net")))
    joined = products.join(net, products["uuid"] == net["product_uuid"], "left")
    ledger_net = F.coalesce(F.col("ledger_net"), F.lit(0).cast("long"))
    return joined.select("uuid", "stock", ledger_net.alias("ledger_net"),
                         (F.col("stock").cast("long") - ledger_net).alias("gap"))


# ---------------------------------------------------------------- headline figures

def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def inventory_kpis(products: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Number of products, units in stock and products below the low-stock threshold."""
    return products.agg(
        F.count(F.lit(1)).alias("product_count"),
        _sum0("stock").alias("total_stock"),
        F.count_if(F.col("stock") < threshold).alias("low_stock_count"),
    )


def stock_summary_kpis(summary: DataFrame) -> DataFrame:
    """Rows, units received and current stock of a stock summary."""
    return summary.agg(
        F.count(F.lit(1)).alias("rows"),
        _sum0("total_added").alias("total_added"),
        _sum0("current_stock").alias("total_current_stock"),
    )


def sales_summary_kpis(summary: DataFrame) -> DataFrame:
    """Rows, units sold and the mean per row of a sales summary (NULL mean when empty)."""
    agg = summary.agg(F.count(F.lit(1)).alias("rows"), _sum0("total_sold").alias("total_sold"))
    return agg.select("rows", "total_sold",
                      F.try_divide(F.col("total_sold").cast("double"), F.col("rows")).alias("mean_sold"))


def transaction_totals(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Units added and sold over the name-matched history, where a ledger row counts once per product of its name.

    Rows whose name no product has count once. Both sides are reduced to one row per name before they meet, so shared names repeat nothing.
    """
    moved = ledger.groupBy(F.col("product_name").alias("name")).agg(
        F.sum("quantity_added").alias("_added"), F.sum("quantity_sold").alias("_sold"))
    named = products.groupBy("name").agg(F.count(F.lit(1)).alias("_products"))
    times = F.coalesce("_products", F.lit(1))
    repeated = moved.join(named, "name", "left").select((F.col("_added") * times).alias("quantity_added"),
                                                        (F.col("_sold") * times).alias("quantity_sold"))
    return repeated.agg(_sum0("quantity_added").alias("total_added"), _sum0("quantity_sold").alias("total_sold"))


def history_filter_choices(ledger: DataFrame, products: DataFrame, categories: list[str]) -> DataFrame:
    """Choices for filtering the transaction history, as (``facet``, ``value``).

    Every category of the history but NULL, and the product names of the chosen
    categories, or all names when none is chosen.
    """
    moved = ledger.select(F.col("product_name").alias("name")).distinct()
    held = products.select("name", "category").distinct().join(moved, "name", "left_semi")
    chosen = held.where(F.col("category").isin(categories)) if categories else moved
    return (held.where("category is not null").select(F.lit("category").alias("facet"), F.col("category").alias("value"))
            .union(chosen.select(F.lit("product_name"), "name")).distinct())


def transaction_page_totals(history: DataFrame) -> DataFrame:
    """Row count and units added and sold over a filtered history."""
    return history.agg(F.count(F.lit(1)).alias("rows"),
                       _sum0("quantity_added").alias("total_added"),
                       _sum0("quantity_sold").alias("total_sold"))


# ---------------------------------------------------------------- per category

def _by_category(df: DataFrame, value: str, alias: str) -> DataFrame:
    return (df.where(F.col("category").isNotNull())
            .groupBy("category")
            .agg(_sum0(value).alias(alias)))


def stock_by_category(products: DataFrame) -> DataFrame:
    """Units in stock per category over the whole catalogue."""
    return _by_category(products, "stock", "stock")


def added_by_category(summary: DataFrame) -> DataFrame:
    """Units received per category, from a stock summary."""
    return _by_category(summary, "total_added", "total_added")


def current_stock_by_category(summary: DataFrame) -> DataFrame:
    """Current stock per category from a stock summary: restocked products only."""
    return _by_category(summary, "current_stock", "current_stock")


def sales_by_category(summary: DataFrame) -> DataFrame:
    """Units sold per category, from a sales summary."""
    return _by_category(summary, "total_sold", "total_sold")


def category_share(totals: DataFrame, value: str) -> DataFrame:
    """Each row's share of the column total: the numbers behind a pie chart.

    The total is a one-row aggregate broadcast to every task; the share is
    NULL when the total is 0.
    """
    grand = totals.agg(F.sum(value).alias("_grand"))
    return (totals.crossJoin(F.broadcast(grand))
            .withColumn("share", F.try_divide(F.col(value).cast("double"), F.col("_grand")))
            .drop("_grand"))


def sales_trend(ledger: DataFrame, as_of: dt.datetime, days: int = TREND_DAYS) -> DataFrame:
    """Units sold per ledger date over the last ``days`` before ``as_of``, oldest first."""
    return (filter_recent(ledger.where(F.col("date").isNotNull()), as_of, days)
            .groupBy("date").agg(_sum0("quantity_sold").alias("sold"))
            .orderBy("date"))


# ---------------------------------------------------------------- top lists and listings

def _ranked_top(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1 to n.

    ``orderBy().limit()`` plans a per-task top-n followed by one small merge,
    so only n rows per task move; the numbering runs over those n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_by_stock(products: DataFrame, n: int = TOP_N) -> DataFrame:
    """Products with the most stock; NULL stock last, ties by id then key."""
    order = [F.col("stock").desc_nulls_last(), F.col("id").asc(), F.col("uuid").asc()]
    return _ranked_top(products, order, n).select("rank", "uuid", "id", "name", "category", "stock")


def top_by_added(summary: DataFrame, n: int = TOP_N) -> DataFrame:
    """Stock-summary groups that received the most units."""
    order = [F.col("total_added").desc(), F.col("id").asc(), F.col("name").asc(),
             F.col("category").asc_nulls_first(), F.col("current_stock").asc_nulls_first()]
    return _ranked_top(summary, order, n).select(
        "rank", "id", "name", "category", "total_added", "current_stock")


def top_sellers(summary: DataFrame, n: int = TOP_N) -> DataFrame:
    """Sales-summary groups that sold the most units."""
    order = [F.col("total_sold").desc(), F.col("id").asc(), F.col("name").asc(),
             F.col("category").asc_nulls_first()]
    return _ranked_top(summary, order, n).select("rank", "id", "name", "category", "total_sold")


def list_products(products: DataFrame) -> DataFrame:
    """The whole catalogue ordered by id as text (``10`` before ``2``), then key."""
    return global_position(products, [F.col("id").asc(), F.col("uuid").asc()]).select(
        "uuid", "position", "id", "name", "category", "stock")


def list_transactions(ledger: DataFrame) -> DataFrame:
    """The ledger without the product key, newest date first (undated rows first)."""
    ranked = global_position(ledger, [F.col("date").desc_nulls_first(), F.col("uuid").asc()])
    return ranked.select("uuid", "position", "date", "product_id", "product_name",
                         "quantity_added", "quantity_sold", "remarks")


def stock_cover(products: DataFrame, ledger: DataFrame, as_of: dt.datetime,
                days: int = TREND_DAYS) -> DataFrame:
    """Days of stock left per product at its selling rate over the ``days`` before ``as_of``.

    Sales count from ledger dates whose midnight lies in ``[as_of - days, as_of)``.
    ``cover_days`` is stock divided by units sold per day, NULL without sales.
    """
    first = recent_cutoff(as_of, days)
    end = as_of.date() if dt.datetime.combine(as_of.date(), dt.time()) < as_of else as_of.date() - dt.timedelta(days=1)
    sold = (ledger.where((F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(end))
                         & (F.col("quantity_sold") > 0))
            .groupBy("product_uuid").agg(F.sum("quantity_sold").cast("long").alias("_sold")))
    rate = F.col("sold_recent") / F.lit(float(days))
    return (products.join(sold, products["uuid"] == sold["product_uuid"], "left")
            .select("uuid", "id", "name", "stock",
                    F.coalesce(F.col("_sold"), F.lit(0).cast("long")).alias("sold_recent"))
            .withColumn("daily_rate", rate)
            .withColumn("cover_days", F.when(F.col("sold_recent") > 0, F.col("stock") / rate)))
