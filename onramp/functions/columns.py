"""Column expressions shared by the jobs.

All of these compile to built-in Catalyst expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_TZ = "America/Los_Angeles"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as double, NULL when ``b`` is 0 or either side is NULL.

    ANSI mode raises on any division by zero, doubles included, so every
    ratio in the library goes through here or :func:`div0`.
    """
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def div0(a: str | Column, b: str | Column) -> Column:
    """``a / b`` that gives 0 when ``b`` is 0 (and ``a`` is not NULL)."""
    a, b = col(a), col(b)
    return F.when((b == 0) & a.isNotNull(), F.lit(0.0)).otherwise(safe_div(a, b))


def to_local(ts: str | Column, tz: str = LOCAL_TZ) -> Column:
    """Wall-clock time in ``tz`` of a zone-less UTC timestamp (stays ``timestamp_ntz``)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), col(ts))


def week_start(c: str | Column) -> Column:
    """Monday of the week of a date or timestamp, as a date."""
    return F.trunc(col(c).cast("date"), "week")


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c).cast("date"), "month")


def quarter_start(c: str | Column) -> Column:
    return F.trunc(col(c).cast("date"), "quarter")


def minutes_crossed(start: str | Column, end: str | Column) -> Column:
    """Number of minute boundaries crossed from ``start`` to ``end``.

    10:00:59 to 10:01:00 is 1, as in warehouse ``datediff(minute, ...)``;
    Spark's own ``timestampdiff`` would say 0.
    """
    return F.timestamp_diff("MINUTE", F.date_trunc("MINUTE", col(start)),
                            F.date_trunc("MINUTE", col(end)))


def weeks_between(start: str | Column, end: str | Column) -> Column:
    """Whole weeks between two dates that are both Mondays."""
    return F.floor(F.datediff(col(end), col(start)) / 7).cast("int")






def clip_upper(c: str | Column, cap: float) -> Column:
    """``min(c, cap)`` that keeps NULL (``least`` would turn NULL into the cap)."""
    c = col(c)
    return F.when(c > cap, F.lit(cap)).otherwise(c)


def round_half_away(c: str | Column, step: float) -> Column:
    """Round to the nearest multiple of ``step``, halves away from zero."""
    return F.round(col(c).cast("double") / step, 0) * step


def round_half_even(c: str | Column, step: float) -> Column:
    """Round to the nearest multiple of ``step``, halves to even."""
    return F.bround(col(c).cast("double") / step, 0) * step


def finite(c: str | Column) -> Column:
    """True for a non-NULL, non-NaN, finite double."""
    c = col(c).cast("double")
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def normalize_city(c: str | Column) -> Column:
    """Trim, upper-case, drop dots, collapse spaces and spell a leading 'ST ' as 'SAINT '."""
    s = F.upper(F.trim(col(c)))
    s = F.regexp_replace(s, r"\.", "")
    s = F.trim(F.regexp_replace(s, r"\s+", " "))
    return F.regexp_replace(s, r"^ST ", "SAINT ")


def normalize_state(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))
