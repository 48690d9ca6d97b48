"""Exam clock and grading expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grade bands by unrounded percentage, highest first: (lower bound, band).
BANDS = [(90.0, "outstanding"), (75.0, "great"), (60.0, "good")]
LOWEST_BAND = "study"
BAND_ORDER = ["outstanding", "great", "good", "study"]

# Urgency of the remaining time: at most 60 seconds is critical, at most 300 a warning.
CRITICAL_SECONDS = 60
WARNING_SECONDS = 300

# An untimed attempt is stored with this limit in seconds.
UNTIMED_LIMIT_S = 999999


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(percentage: str | Column) -> Column:
    """Grade band of an unrounded percentage; rounding is for display only."""
    p = _col(percentage)
    expr = None
    for bound, name in BANDS:
        expr = F.when(p >= bound, F.lit(name)) if expr is None else expr.when(p >= bound, F.lit(name))
    return expr.otherwise(F.lit(LOWEST_BAND))


def mmss(seconds: str | Column) -> Column:
    """Seconds as ``MM:SS`` with minutes uncapped (999999 gives ``16666:39``)."""
    s = _col(seconds)
    return F.format_string("%02d:%02d", F.floor(s / 60), F.pmod(s, F.lit(60)))


def seconds_left(limit_s: str | Column, elapsed_seconds: Column) -> Column:
    """Whole seconds left, truncated, never below 0."""
    return F.greatest(F.lit(0).cast("long"),
                      F.floor(_col(limit_s).cast("double") - elapsed_seconds).cast("long"))


def urgency(left: str | Column) -> Column:
    s = _col(left)
    return (F.when(s <= CRITICAL_SECONDS, F.lit("critical"))
            .when(s <= WARNING_SECONDS, F.lit("warning"))
            .otherwise(F.lit("normal")))


def time_taken_seconds(limit_s: str | Column, submit_elapsed_ms: str | Column) -> Column:
    """Time an attempt took: frozen at its submit, or the whole limit without one.

    The clock truncates the time left, so a submit at 10,200 ms of a timed
    attempt takes 11 seconds.
    """
    limit = _col(limit_s)
    e = _col(submit_elapsed_ms)
    at_submit = limit - seconds_left(limit, e.cast("double") / 1000.0)
    return F.when(e.isNull(), limit).otherwise(at_submit)


def utc_timestamp(moment: dt.datetime) -> Column:
    """A timestamp literal for a moment given in UTC, whatever the session time zone.

    A naive ``moment`` is read as UTC.
    """
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (moment - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
