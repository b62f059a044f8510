"""Calendar tables derived by rule: date spines and US federal holidays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _nth_weekday(year: Column, month: int, weekday: str, n: int) -> Column:
    """The n-th given weekday of a month (n = -1 for the last one)."""
    if n > 0:
        first = F.next_day(F.date_sub(F.make_date(year, F.lit(month), F.lit(1)), 1), weekday)
        return F.date_add(first, 7 * (n - 1))
    last = F.last_day(F.make_date(year, F.lit(month), F.lit(1)))
    return F.next_day(F.date_sub(last, 7), weekday)


def _fixed(year: Column, month: int, day: int) -> Column:
    return F.make_date(year, F.lit(month), F.lit(day))


def us_federal_holidays(years: DataFrame) -> DataFrame:
    """``(holiday_date, holiday_name)`` for every ``year`` in ``years`` (a one-column frame).

    Dates are the holidays themselves, not the observed weekdays.
    """
    y = F.col("year")
    # US federal holidays in calendar order, with the rule that dates each one.
    rules = [
        ("New Year's Day", _fixed(y, 1, 1)),
        ("Martin Luther King Jr. Day", _nth_weekday(y, 1, "Mon", 3)),
        ("Presidents' Day", _nth_weekday(y, 2, "Mon", 3)),
        ("Memorial Day", _nth_weekday(y, 5, "Mon", -1)),
        ("Juneteenth National Independence Day", _fixed(y, 6, 19)),
        ("Independence Day", _fixed(y, 7, 4)),
        ("Labor Day", _nth_weekday(y, 9, "Mon", 1)),
        ("Columbus Day", _nth_weekday(y, 10, "Mon", 2)),
        ("Veterans Day", _fixed(y, 11, 11)),
        ("Thanksgiving Day", _nth_weekday(y, 11, "Thu", 4)),
        ("Christmas Day", _fixed(y, 12, 25)),
    ]
    rows = F.array(*[F.struct(d.alias("holiday_date"), F.lit(n).alias("holiday_name"))
                     for n, d in rules])
    return years.select(F.inline(rows))


def date_spine(bounds: DataFrame, start: str, end: str, unit: str = "day") -> DataFrame:
    """Explode each row's ``[start, end]`` into one row per day, week or month."""
    step = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAYS", "month": "INTERVAL 1 MONTH",
            "quarter": "INTERVAL 3 MONTHS"}[unit]
    return bounds.withColumn(
        "period", F.explode(F.sequence(F.col(start), F.col(end), F.expr(step))))
