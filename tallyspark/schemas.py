"""Fixed schemas of the stored tables and of the change tables the operators accept."""

from pyspark.sql.types import (
    DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

PRODUCTS = StructType([
    StructField("uuid", StringType(), False),
    StructField("id", StringType(), False),
    StructField("name", StringType(), False),
    StructField("category", StringType(), True),
    StructField("stock", IntegerType(), True),
])

LEDGER = StructType([
    StructField("uuid", StringType(), False),
    StructField("date", DateType(), True),
    StructField("product_uuid", StringType(), True),
    StructField("product_id", StringType(), True),
    StructField("product_name", StringType(), True),
    StructField("quantity_added", IntegerType(), True),
    StructField("quantity_sold", IntegerType(), True),
    StructField("remarks", StringType(), True),
])

MOVEMENTS = StructType([
    StructField("product_uuid", StringType(), False),
    StructField("seq", LongType(), False),
    StructField("date", DateType(), True),
    StructField("added", IntegerType(), False),
    StructField("sold", IntegerType(), False),
    StructField("remarks", StringType(), True),
    StructField("received_at", TimestampType(), True),
])

PRODUCT_EDITS = StructType([
    StructField("product_uuid", StringType(), False),
    StructField("seq", LongType(), False),
    StructField("new_id", StringType(), True),
    StructField("new_name", StringType(), True),
    StructField("new_category", StringType(), True),
    StructField("new_stock", IntegerType(), True),
])

PRODUCT_UPLOADS = StructType([
    StructField("upload_id", LongType(), False),
    StructField("row_no", LongType(), False),
    StructField("id", StringType(), True),
    StructField("name", StringType(), True),
    StructField("category", StringType(), True),
])

ATTEMPTS = StructType([
    StructField("attempt_id", LongType(), False),
    StructField("candidate_id", LongType(), True),
    StructField("started_at", TimestampType(), False),
    StructField("limit_s", LongType(), False),
])

EXAM_EVENTS = StructType([
    StructField("attempt_id", LongType(), False),
    StructField("seq", LongType(), False),
    StructField("elapsed_ms", LongType(), False),
    StructField("kind", StringType(), False),
    StructField("question_id", IntegerType(), True),
    StructField("choice", StringType(), True),
    StructField("received_at", TimestampType(), True),
])

STORED_TABLES = {"products": PRODUCTS, "ledger": LEDGER}


def ddl(schema: StructType) -> str:
    """A schema as ``name type, ...`` text, as Spark's readers and Python functions accept."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
