"""Interval expansion: lease date ranges to the calendar months they cover.

A range join ``month_start BETWEEN lease_start AND lease_end`` of leases
against a month calendar plans as a nested-loop join.  Instead each lease is
expanded with ``sequence`` into just the month starts it covers (a bounded
list: at most the months of the requested range), which is a narrow,
per-row operation; the month then serves as an equi-join or grouping key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.constants import DEFAULT_FIRST_MONTH, DEFAULT_LAST_MONTH


def month_range(df: DataFrame, month: str | Column, first: str | None, last: str | None) -> tuple[str, str]:
    """The given first and last month, or else those that occur in ``df``, or the default ones if none do."""
    if first is None or last is None:
        found = df.agg(F.min(month), F.max(month)).first()
        first, last = first or found[0] or DEFAULT_FIRST_MONTH, last or found[1] or DEFAULT_LAST_MONTH
    return first, last


def month_start_of(text_month: str) -> Column:
    return F.to_date(F.lit(f"{text_month}-01"))


def first_month_start_on_or_after(day: Column) -> Column:
    """First day of a month that is on or after ``day``."""
    start = F.trunc(day, "month")
    return F.when(start == day, start).otherwise(F.add_months(start, 1))


def explode_month_starts(df: DataFrame, low: Column, high: Column, first_month: str, last_month: str,
                         out: str = "month_start") -> DataFrame:
    """One row per input row and month start M with low <= M <= high, M within [first_month, last_month].

    Rows whose window holds no month start (including low > high) give no rows.
    """
    months = F.sequence(F.col("_lo"), F.col("_hi"), F.expr("interval 1 month"))
    return _covering(df, low, high, first_month, last_month).withColumn(out, F.explode(months)).drop("_lo", "_hi")


def coverage_changes(df: DataFrame, low: Column, high: Column, first_month: str, last_month: str,
                     out: str = "month_start") -> DataFrame:
    """The same months as two changes per row: ``change`` is 1 at the first of them and -1 at the month after the last.

    Running sums of the changes give how many rows cover each month.  Rows that cover none give no changes.
    """
    changes = F.array(F.struct(F.col("_lo").alias(out), F.lit(1).alias("change")),
                      F.struct(F.add_months("_hi", 1).alias(out), F.lit(-1).alias("change")))
    return (_covering(df, low, high, first_month, last_month).select("*", F.inline(changes)).drop("_lo", "_hi")
            .filter(F.col(out) <= month_start_of(last_month)))


def _covering(df: DataFrame, low: Column, high: Column, first_month: str, last_month: str) -> DataFrame:
    """Rows that cover a month start of the range, with the first and the last of these."""
    lo = F.greatest(first_month_start_on_or_after(low), month_start_of(first_month))
    hi = F.least(F.trunc(high, "month"), month_start_of(last_month))
    return df.withColumns({"_lo": lo, "_hi": hi}).filter(F.col("_lo") <= F.col("_hi"))


def month_calendar(df: DataFrame, first_month: str, last_month: str, out: str = "month_start") -> DataFrame:
    """Each row of ``df`` repeated for every month start of the range (a per-row explode)."""
    months = F.sequence(month_start_of(first_month), month_start_of(last_month), F.expr("interval 1 month"))
    return df.withColumn(out, F.explode(months))
