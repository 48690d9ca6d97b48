"""Stable row keys.

New catalogue and ledger rows need keys that are the same when a job is rerun
on the same input, so a retried or replayed job rewrites rather than duplicates.
A key is a SHA-256 of a namespace and the identifying columns, laid out as a
36-character lower-case UUID string (version nibble 5, variant 8).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "\x1f"


def stable_uuid(namespace: str, *cols: str | Column) -> Column:
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.sha2(F.concat_ws(KEY_SEPARATOR, F.lit(namespace),
                           *[p.cast("string") for p in parts]), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(F.lit("8"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
