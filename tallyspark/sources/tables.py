"""Reading the stored tables.

A table lives at ``<folder>/<name>.parquet`` (one file or a folder of part files).
Columns are selected and cast to the library's schema so later operators can
rely on types; Parquet pushes the selected columns and any later filters down
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return conform(df, schema) if schema is not None else df


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products", schemas.PRODUCTS)


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger", schemas.LEDGER)


def movements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movements", schemas.MOVEMENTS)


def product_edits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_edits", schemas.PRODUCT_EDITS)


def product_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_uploads", schemas.PRODUCT_UPLOADS)


def questions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "questions")


def attempts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "attempts", schemas.ATTEMPTS)


def exam_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "exam_events", schemas.EXAM_EVENTS)
