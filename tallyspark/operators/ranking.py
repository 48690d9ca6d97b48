"""Positions in a total order without gathering the table into one task.

``row_number()`` over a window with no partition moves every row into one task.
Here the table is range-partitioned on the order instead, so each task sorts a
slice; each slice counts its rows, the counts (one row per slice) give each
slice its offset, and a row's position is its offset plus its place in the
slice. A hot key value is spread over several slices because the range
boundaries include the tie-break columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.session import ensure_spark_checkpoint


def freeze_slices(df: DataFrame) -> DataFrame:
    """Checkpoint range-sliced rows so later reads see the same slices.

    Not cached first: Spark keeps the partitioning of a cached plan fixed,
    which would stop adaptive execution from merging small ranges. The
    checkpoint's second job reuses the exchange's shuffle files, so only the
    work after the exchange is repeated.
    """
    ensure_spark_checkpoint(df.sparkSession)
    return df.checkpoint(eager=True)


def range_slices(df: DataFrame, cols: list, partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``cols`` into slices.

    Without a partition count, the exchange uses the session's shuffle
    partitions and adaptive execution merges adjacent ranges into partitions
    of its advisory size, so slices grow with the data instead of being fixed
    in number. Merging keeps the range order, and a key value never straddles
    two slices unless the ordering goes beyond it.
    """
    if partitions:
        return df.repartitionByRange(partitions, *cols)
    return df.repartitionByRange(*cols)


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column following ``order`` (which must be total)."""
    spark = df.sparkSession
    ensure_spark_checkpoint(spark)
    # Within a sorted slice, monotonically_increasing_id() counts rows in order
    # from (slice << 33), so the local place needs no further shuffle.
    sliced = (range_slices(df, order, partitions)
                .sortWithinPartitions(*order)
                .withColumn("_slice", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.col("_slice").cast("long"), 33) + 1))
    # The slice a row lands in must not change between the count and the
    # numbering, so cut the lineage once: a re-run of a lost task reads the
    # checkpoint instead of re-sampling the range boundaries.
    sliced = freeze_slices(sliced)
    sizes = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_slice",
        (F.sum("_rows").over(Window.orderBy("_slice")) - F.col("_rows")).alias("_offset"))
    return (sliced.join(offsets, "_slice")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_slice", "_local", "_offset"))


def running_count(df: DataFrame, group: list[str], order: list[Column], flag: Column,
                  name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: how many rows of the same group before this one have ``flag`` true.

    "Before" follows ``order`` within the group. Like ``global_position`` the
    table is cut into range slices on (group, order), so a group holding a
    large share of the rows is counted by many tasks: each counts within its
    slice, and a table of per-slice totals (one row per slice and group, so
    bounded by groups plus slices) gives each slice its offset.
    """
    spark = df.sparkSession
    ensure_spark_checkpoint(spark)
    keys = [F.col(g) for g in group]
    sliced = freeze_slices(range_slices(df.withColumn("_flag", flag.cast("long")), [*keys, *order], partitions)
                           .withColumn("_slice", F.spark_partition_id()))
    before = (Window.partitionBy("_slice", *group).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = sliced.withColumn("_local", F.coalesce(F.sum("_flag").over(before), F.lit(0)))
    totals = sliced.groupBy("_slice", *group).agg(F.sum("_flag").alias("_total"))
    earlier = (Window.partitionBy(*group).orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_slice", *group,
                            F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    return (local.join(offsets, ["_slice", *group])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_flag", "_slice", "_local", "_offset"))


def running_last(df: DataFrame, group: list[str], order: list[Column], values: list[str],
                 partitions: int | None = None) -> DataFrame:
    """Replace each of ``values`` by its last non-NULL value so far within the group.

    "So far" follows ``order`` and includes the row itself. Built like
    ``running_count``: range slices on (group, order), a running value within
    each slice, and per slice and group the last value, carried into later
    slices through a table bounded by groups plus slices.
    """
    spark = df.sparkSession
    ensure_spark_checkpoint(spark)
    keys = [F.col(g) for g in group]
    sliced = freeze_slices(range_slices(df, [*keys, *order], partitions)
                           .withColumn("_slice", F.spark_partition_id())
                           .withColumn("_order", F.struct(*order)))
    upto = (Window.partitionBy("_slice", *group).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = sliced.select("*", *[F.last(v, ignorenulls=True).over(upto).alias(f"_run_{v}") for v in values])
    ends = sliced.groupBy("_slice", *group).agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col("_order"))).alias(f"_end_{v}") for v in values])
    earlier = (Window.partitionBy(*group).orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = ends.select("_slice", *group, *[F.last(f"_end_{v}", ignorenulls=True).over(earlier)
                                              .alias(f"_in_{v}") for v in values])
    joined = local.join(carried, ["_slice", *group])
    return joined.select(
        *[F.coalesce(F.col(f"_run_{c}"), F.col(f"_in_{c}")).alias(c) if c in values else F.col(c)
          for c in df.columns])
