"""The inventory dashboard: several report panels under one set of filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.plans import reports


# Column of the tidy table, the panels' column that fills it, and its type.
PANEL_COLUMNS = [
    ("position", "position", "int"), ("uuid", "uuid", "string"), ("id", "id", "string"), ("name", "name", "string"),
    ("category", "category", "string"), ("date", "date", "date"), ("value", "stock", "long"), ("share", "share", "double"),
]


@dataclass
class Dashboard:
    catalogue: DataFrame      # filtered products: uuid, id, name, category, stock
    kpis: DataFrame           # product_count, total_stock, low_stock_count
    stock_share: DataFrame    # category, stock, share
    low_stock: DataFrame      # filtered products below the threshold
    top_stock: DataFrame      # rank, uuid, id, name, category, stock
    trend: DataFrame          # date, sold

    def tidy(self) -> DataFrame:
        """All panels in one table; columns that a panel does not use are NULL."""
        figures = ("product_count", "total_stock", "low_stock_count")
        kpis = self.kpis.select(F.explode(F.array(*[
            F.struct(F.lit(f).alias("name"), F.col(f).cast("long").alias("stock")) for f in figures])).alias("f"))
        panels = {
            "catalogue": self.catalogue,
            "kpis": kpis.select("f.*"),
            "stock_by_category": self.stock_share,
            "low_stock": self.low_stock,
            "top_by_stock": self.top_stock.withColumnRenamed("rank", "position"),
            "sales_trend": self.trend.withColumnRenamed("sold", "stock"),
        }
        return reduce(DataFrame.unionByName, (
            panel.select(F.lit(name).alias("panel"), *[
                (F.col(source) if source in panel.columns else F.lit(None)).cast(kind).alias(column)
                for column, source, kind in PANEL_COLUMNS])
            for name, panel in panels.items()))


def dashboard(products: DataFrame, ledger: DataFrame, categories: Sequence[str | None],
              names: Sequence[str], as_of: dt.datetime,
              threshold: int = reports.LOW_STOCK_THRESHOLD) -> Dashboard:
    """Build the panels from the same filtered catalogue; the sales trend covers the whole ledger."""
    catalogue = reports.filter_products(products, categories, names)
    return Dashboard(
        catalogue=catalogue.select("uuid", "id", "name", "category", "stock"),
        kpis=reports.inventory_kpis(catalogue, threshold),
        stock_share=reports.category_share(reports.stock_by_category(catalogue), "stock"),
        low_stock=reports.filter_low_stock(catalogue, threshold).select(
            "uuid", "id", "name", "category", "stock"),
        top_stock=reports.top_by_stock(catalogue),
        trend=reports.sales_trend(ledger, as_of),
    )
