"""Pick the most frequent rows of a count table without sorting or gathering it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counted: DataFrame, times: str, most: int) -> DataFrame:
    """Rows of ``counted`` with the highest ``times`` (at least 1), ``most`` of them at the most.

    Counts are put in classes of about one per cent; a histogram of the classes, which has a few
    thousand rows for any table, tells which ones fit as a whole. ``counted`` is read twice, so pass a
    stored table.
    """
    size = F.floor(F.log2(times) * 64)
    least, total = None, 0
    for row in counted.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("size")).collect():
        total += row["rows"]
        if total > most:
            break
        least = row["size"]
    return counted.where(size >= least) if least is not None else counted.where(F.lit(False))
