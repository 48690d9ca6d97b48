"""Applying stock movements as they stream in.

Every micro-batch is applied with the batch ledger's own fold, so a product with a large share of
the requests is spread over tasks here too. Two tables below the stream's folder carry the state,
one sub-folder for each micro-batch, so a micro-batch that runs again after a stop finds the same state and
writes the same rows:

* ``balances``: the stock of every product requested so far and the highest ``seq`` applied to it;
* ``outcomes``: every request with its outcome. Where several micro-batches have the same request, the last counts.

Requests usually arrive in ``seq`` order and need only the balances. A request below its product's
highest ``seq`` is either a repeated delivery, which is dropped, or late, however late it is. Then the
product's later requests are applied again from there on, and their new outcomes replace the old ones.
The ledger rows of accepted movements and the low-stock alerts follow from the outcomes that count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import schemas
from tallyspark.operators.stock_fold import RESULT_COLUMNS, fold_movements
from tallyspark.plans.ledger import low_stock_alerts, movement_ledger_rows
from tallyspark.plans.reports import LOW_STOCK_THRESHOLD
from tallyspark.session import cut_lineage
from tallyspark.sources.store import path_exists
from tallyspark.streaming.runner import batch_folder, read_sink, run_until_idle

OUTCOME_SCHEMA = ("product_uuid string, seq long, status string, stock_after long, stock_before long, "
                  "added int, sold int, date date, remarks string, product_id string, product_name string")
REQUEST = ["product_uuid", "seq", "date", "added", "sold", "remarks"]


def _balances(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Balances before a micro-batch: ``product_uuid, last_seq, balance``."""
    path = batch_folder(f"{folder}/balances", batch_id - 1)
    if batch_id == 0 or not path_exists(spark, path):
        return spark.createDataFrame([], "product_uuid string, last_seq long, balance long")
    return spark.read.parquet(path)


def apply_micro_batch(requests: DataFrame, batch_id: int, products: DataFrame, folder: str) -> None:
    """Apply new requests and write their outcomes, replaced outcomes, and all balances."""
    spark = requests.sparkSession
    balances = _balances(spark, folder, batch_id)
    arrived = cut_lineage(requests.select(*REQUEST).dropDuplicates(["product_uuid", "seq"])
                          .join(balances, "product_uuid", "left"))
    to_apply = arrived.where("last_seq is null or seq > last_seq").select(*REQUEST)
    opening = products.join(arrived.select(F.col("product_uuid").alias("uuid")).distinct(), "uuid", "left_semi") \
        .join(balances.withColumnRenamed("product_uuid", "uuid"), "uuid", "left") \
        .select("uuid", "id", "name", F.coalesce("balance", "stock").alias("stock"), F.col("stock").alias("first_stock"))
    behind = arrived.where("seq <= last_seq").select(*REQUEST)
    if not behind.isEmpty():
        earlier = read_sink(spark, f"{folder}/outcomes", OUTCOME_SCHEMA, ["product_uuid", "seq"], before=batch_id)
        history = cut_lineage(earlier.join(behind.select("product_uuid").distinct(), "product_uuid", "left_semi"))
        late = behind.join(history, ["product_uuid", "seq"], "left_anti").select(*REQUEST)
        starts = late.groupBy("product_uuid").agg(F.min("seq").alias("start"))
        again = history.join(starts, "product_uuid")
        to_apply = to_apply.unionByName(late).unionByName(again.where("seq > start").select(*REQUEST))
        stock_then = again.where("seq < start").groupBy("product_uuid").agg(F.max_by("stock_after", "seq").alias("then"))
        restarts = starts.join(stock_then, "product_uuid", "left").withColumnRenamed("product_uuid", "uuid")
        opening = opening.join(restarts, "uuid", "left").withColumn(
            "stock", F.when(F.col("start").isNotNull(), F.coalesce("then", "first_stock")).otherwise(F.col("stock")))
    applied = fold_movements(opening, to_apply)
    applied.write.mode("overwrite").parquet(batch_folder(f"{folder}/outcomes", batch_id))
    written = spark.read.parquet(batch_folder(f"{folder}/outcomes", batch_id))
    changed = written.groupBy("product_uuid").agg(F.max("seq").alias("last_seq"), F.max_by("stock_after", "seq").alias("balance"))
    (balances.join(changed, "product_uuid", "left_anti").unionByName(changed)
     .write.mode("overwrite").parquet(batch_folder(f"{folder}/balances", batch_id)))


def start_movement_stream(spark: SparkSession, source: str, products: DataFrame, folder: str,
                          files_per_trigger: int | None = None):
    """Start the movement stream from Parquet files at ``source`` (a folder or glob).

    ``folder`` holds its checkpoint, balances and outcomes; starting again with the same folder resumes. Products
    are read as they were when the stream first started.
    """
    reader = spark.readStream.schema(schemas.MOVEMENTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return (reader.parquet(source).writeStream
            .foreachBatch(lambda batch, number: apply_micro_batch(batch, number, products, folder))
            .option("checkpointLocation", f"{folder}/checkpoint").start())


def movement_results(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """What a stream's folder says so far: the outcomes that count, their ledger rows and alerts."""
    applied = read_sink(spark, f"{folder}/outcomes", OUTCOME_SCHEMA, ["product_uuid", "seq"]).select(*RESULT_COLUMNS)
    return {"outcomes": applied.select("product_uuid", "seq", "status", "stock_after"),
            "ledger": movement_ledger_rows(applied), "alerts": low_stock_alerts(applied, LOW_STOCK_THRESHOLD)}


def replay_movements(spark: SparkSession, source: str, products: DataFrame, folder: str,
                     files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Run the movement stream over everything at ``source`` and return its results."""
    run_until_idle(start_movement_stream(spark, source, products, folder.rstrip("/"), files_per_trigger))
    return movement_results(spark, folder.rstrip("/"))
