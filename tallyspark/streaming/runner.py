"""Running a streaming job to completion and reading its sink.

Sinks are Parquet folders written by ``foreachBatch`` into one sub-folder per
micro-batch (``batch=<id>``), overwritten when a batch is replayed after a
restart. Output is therefore written exactly once per batch id even though
``foreachBatch`` itself may run a batch twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.sources.store import file_system, path_exists


def file_source(*paths: str) -> str:
    """A streaming file source path naming exactly the given files or folders.

    A file stream reads a folder or a glob; the given paths become one brace
    glob under their common parent folder, which also lets one stream read
    files from several folders.
    """
    parts = [p.rstrip("/").split("/") for p in paths]
    common = 0
    while all(len(p) > common + 1 for p in parts) and len({p[common] for p in parts}) == 1:
        common += 1
    head = "/".join(parts[0][:common])
    tails = ["/".join(p[common:]) for p in parts]
    return f"{head}/{{{','.join(tails)}}}"


@contextmanager
def small_python_batches(spark: SparkSession, rows: int):
    """Start a streaming query whose Python steps exchange at most ``rows`` rows at a time with Spark.

    A query keeps the setting it started with; the session's own is restored. A lower one stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key)
    if not 0 < int(previous) <= rows:
        spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start a streaming query with ``partitions`` state partitions.

    A stateful query takes its state partition count from
    ``spark.sql.shuffle.partitions`` when it first starts and keeps it in its
    checkpoint; the session setting is restored once the query has started.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def batch_writer(sinks: dict[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing derived frames into per-batch folders.

    ``sinks`` maps a sink folder to the function deriving its rows from the
    micro-batch's output. The batch is persisted once and reused by every sink.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for folder, derive in sinks.items():
                (derive(batch).write.mode("overwrite")
                 .parquet(batch_folder(folder, batch_id)))
        finally:
            batch.unpersist()

    return write


def run_until_idle(query: StreamingQuery, timeout_s: float = 600) -> None:
    """Process everything available, then stop the query."""
    try:
        query.processAllAvailable()
        # A watermark change is acted on in the following, data-less batch;
        # wait until the query reports that it has nothing left to do.
        deadline = time.monotonic() + timeout_s
        last = None
        while time.monotonic() < deadline:
            query.processAllAvailable()
            progress = query.lastProgress
            batch = progress["batchId"] if progress else None
            if batch == last and not query.status["isTriggerActive"]:
                break
            last = batch
            time.sleep(0.5)
        else:
            raise TimeoutError(f"the stream still had work after {timeout_s:g} seconds; its sink is incomplete")
        if query.exception():
            raise query.exception()
    finally:
        query.stop()


def batch_folder(folder: str, batch_id: int) -> str:
    """Where a sink keeps the rows of one micro-batch."""
    return f"{folder.rstrip('/')}/batch={batch_id:012d}"


def last_batch(spark: SparkSession, folder: str) -> int:
    """The number of the last micro-batch that a sink has a folder for; -1 without any."""
    files, path = file_system(spark, folder)
    if not files.exists(path):
        return -1
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return max((int(name.removeprefix("batch=")) for name in names if name.startswith("batch=")), default=-1)


def read_sink(spark: SparkSession, folder: str, schema: str, key: list[str], before: int | None = None) -> DataFrame:
    """Rows of a per-batch sink; where a key was written by several batches the latest wins.

    ``before`` leaves out the micro-batch of that number and later ones.
    """
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema + ", batch long").parquet(folder)
    if before is not None:
        df = df.where(F.col("batch") < before)
    cols = [c for c in df.columns if c != "batch"]
    latest = df.groupBy(*key).agg(F.max_by(F.struct(*[c for c in cols if c not in key]), "batch").alias("_v"))
    return latest.select(*key, "_v.*")
