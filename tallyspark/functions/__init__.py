"""Column expressions shared by the operators. All are built-in Spark expressions."""

from tallyspark.functions.text import (
    WHITESPACE, clean_id, clean_name, has_uppercase, is_blank, is_missing,
    strip_ws, upper_key,
)
from tallyspark.functions.timing import (
    band, mmss, seconds_left, time_taken_seconds, urgency,
)

__all__ = [
    "WHITESPACE", "clean_id", "clean_name", "has_uppercase", "is_blank", "is_missing",
    "strip_ws", "upper_key", "band", "mmss", "seconds_left", "time_taken_seconds",
    "urgency",
]
