"""Drop rows that a join would drop anyway before they are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23
GROUP = 32768


def drop_unwanted(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``'s column of that name."""
    return split_wanted(rows, wanted, key)[0]


def split_wanted(rows: DataFrame, wanted: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``wanted`` and those whose key is surely not.

    The wanted keys set bits of one bitmap of 1 MB, whatever their number, which the tasks test
    before they pass a row on. The first part has every wanted row and may have others, so a join must
    follow; with very many wanted keys it merely grows.
    """
    place = F.pmod(F.xxhash64(key), F.lit(BITS))
    groups = (wanted.select(place.alias("place")).groupBy(F.floor(F.col("place") / GROUP).alias("part"))
              .agg(F.bitmap_construct_agg(F.col("place") % GROUP).alias("bits")).collect())
    bitmap = np.zeros((BITS // GROUP, GROUP // 8), dtype=np.uint8)
    for group in groups:
        bitmap[group["part"]] = np.frombuffer(group["bits"], np.uint8)
    held = rows.columns
    shared = rows.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def part(hits: bool) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.column("_place").to_numpy()
                hit = (shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1) == hits
                yield batch.select(held).filter(pa.array(hit))

        return rows.withColumn("_place", place).mapInArrow(keep, rows.schema)

    return part(True), part(False)
