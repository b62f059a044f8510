"""Event-log operators: first/last values by time, conditional firsts.

A value "at the earliest time" is taken as ``min(struct(time, value)).value``:
one hash aggregate with a partial (map-side) phase, so a single hot key costs
one row per task after the partial phase instead of one giant group.  Ties in
time resolve deterministically to the smaller value first and the larger value
last, NULL ranking lowest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pair(time: str | Column, value: str | Column) -> Column:
    t = F.col(time) if isinstance(time, str) else time
    v = F.col(value) if isinstance(value, str) else value
    return F.struct(t.alias("t"), v.alias("v"))


def first_by_time(value: str | Column, time: str | Column, when: Column | None = None) -> Column:
    """Aggregate: value of the earliest ``time`` (ties: smallest value)."""
    s = _pair(time, value)
    if when is not None:
        s = F.when(when, s)
    return F.min(s).getField("v")


def last_by_time(value: str | Column, time: str | Column, when: Column | None = None) -> Column:
    """Aggregate: value of the latest ``time`` (ties: largest value)."""
    s = _pair(time, value)
    if when is not None:
        s = F.when(when, s)
    return F.max(s).getField("v")


def first_time(time: str | Column, when: Column) -> Column:
    """Aggregate: earliest ``time`` among rows matching ``when``."""
    return F.min(F.when(when, F.col(time) if isinstance(time, str) else time))


def any_true(cond: Column) -> Column:
    """Aggregate: true when some row matches; false (never NULL) otherwise."""
    return F.coalesce(F.max(F.coalesce(cond, F.lit(False))), F.lit(False))
