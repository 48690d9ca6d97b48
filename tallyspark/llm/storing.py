"""Store a step's rows between jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.session import scratch_path

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table below the shared checkpoint folder and return it from there.

    Like a checkpoint it cuts the lineage and survives lost executors. It is compressed, and Spark
    deletes the shuffle files of the job as soon as the table is written, so long pipelines need
    the disk of their largest step and not of all steps. The table stays until the folder
    is cleared.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stored")
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)
