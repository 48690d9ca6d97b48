"""Assign rows to shards with jump consistent hashing, using built-in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def jump_shard(key: Column, shards: int) -> Column:
    """The shard from 0 to ``shards - 1`` that holds ``key``.

    A key walks through the shard numbers in growing jumps drawn from its own hash and stays
    at the last one that exists. The walk does not depend on the number of shards, so one
    shard more takes over only keys whose walk lands exactly on it and moves no others.
    NULL keys share one walk.
    """
    def draw(at: Column) -> Column:
        return (F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1).cast("double") / F.lit(float(1 << 31))

    def jump(walk: Column, _: Column) -> Column:
        there = walk["next"]
        return F.when(there < shards, F.struct(
            there.alias("at"), F.floor((there + 1) / draw(there)).alias("next"))).otherwise(walk)

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), begin, jump, lambda w: w["at"]).cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 within the shard) and ``grown_shard``.

    ``grown_shard`` is the row's place if one more shard were added. Slots are numbered in
    parallel: each shard is cut into parts by key hash, every part numbers its own rows, and
    the parts' row counts give the offsets. Rows with equal keys stay together and get
    separate slots. An empty table gives an empty result; other columns pass through.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (docs.withColumn("shard", jump_shard(F.col(key), shards))
              .withColumn("grown_shard", jump_shard(F.col(key), shards + 1))
              .withColumn("_part", F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts)).cast("int")))
    sizes = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("shard", "_part").orderBy(key)
    return (placed.withColumn("_place", F.row_number().over(within) - 1)
            .join(offsets, ["shard", "_part"])
            .withColumn("slot", (F.col("_offset") + F.col("_place")).cast("long"))
            .drop("_part", "_place", "_offset"))
