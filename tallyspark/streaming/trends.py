"""Running sales and receipt totals per ledger date while ledger rows stream in.

Totals per date live in checkpointed aggregation state. Dates are few (one
per day), so the state stays small without a watermark, and a row arriving
late for an old date still updates that date. Each micro-batch writes the
dates it changed; the latest write per date is the running total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.streaming.runner import batch_writer, read_sink, run_until_idle, state_partitions

TREND_SCHEMA = "date date, sold long, added long"


def daily_totals(ledger_rows: DataFrame) -> DataFrame:
    """Units sold and received per non-NULL date; NULL quantities add nothing."""
    return (ledger_rows.where(F.col("date").isNotNull())
            .groupBy("date")
            .agg(F.coalesce(F.sum("quantity_sold"), F.lit(0)).cast("long").alias("sold"),
                 F.coalesce(F.sum("quantity_added"), F.lit(0)).cast("long").alias("added")))


def replay_sales_trend(spark: SparkSession, source: str, folder: str,
                       files_per_trigger: int | None = None, partitions: int | None = None) -> DataFrame:
    """Run the daily totals over everything at ``source`` and return the totals written."""
    reader = spark.readStream.schema(schemas.LEDGER)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    totals = daily_totals(reader.parquet(source))
    sink = f"{folder.rstrip('/')}/totals"
    with state_partitions(spark, partitions):
        query = (totals.writeStream.foreachBatch(batch_writer({sink: lambda b: b}))
                 .option("checkpointLocation", f"{folder.rstrip('/')}/checkpoint")
                 .outputMode("update").start())
    run_until_idle(query)
    return read_sink(spark, sink, TREND_SCHEMA, ["date"])
