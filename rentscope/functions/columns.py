"""Column expressions with the library's fixed semantics.

* Rounding: ``rnd`` rounds the exact decimal value half away from zero (the
  double is taken at 8 decimals first), so 2.195 -> 2.20 and 66.35 -> 66.4,
  independent of binary representation.
* Days are whole days between dates (``datediff``), so a lease ending on the
  as-of date has 0 days left.
* Divisions go through ``safe_div``: a zero or null denominator gives null.
* Bins are right-closed ``(a, b]``; values outside every bin give null.
* Flags treat a null comparison as false.
"""

from __future__ import annotations

from datetime import date
from typing import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentscope import constants as K


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c, digits: int) -> Column:
    """Round half away from zero on the exact decimal value; result is a double."""
    return F.round(col(c).cast("decimal(30,8)"), digits).cast("double")


def safe_div(num, den) -> Column:
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num, den) -> Column:
    """num / den * 100, null when den is 0 or null."""
    return safe_div(num, den) * F.lit(100.0)


def days_between(later, earlier) -> Column:
    return F.datediff(col(later), col(earlier))


def as_of_lit(as_of: date) -> Column:
    return F.lit(as_of).cast("date")


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (null counts as 0)."""
    return F.coalesce(condition, F.lit(False)).cast("int")


def count_where(condition: Column) -> Column:
    """Number of rows where the condition holds (null counts as not holding)."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def bin_right_closed(c, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed bin (edges[i], edges[i+1]]; null outside all bins."""
    value = col(c)
    expr = None
    for low, high, label in zip(edges[:-1], edges[1:], labels):
        cond = (value > F.lit(low)) & (value <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def mapped(c, mapping: Mapping[str, object]) -> Column:
    """Exact-match lookup; values not in the mapping (and null) give null."""
    value = col(c)
    expr = None
    for key, out in mapping.items():
        cond = value == F.lit(key)
        expr = F.when(cond, F.lit(out)) if expr is None else expr.when(cond, F.lit(out))
    return expr


def month_start(period_month) -> Column:
    """First day of a 'YYYY-MM' month."""
    return F.to_date(F.concat(col(period_month), F.lit("-01")))


def quarter_label(day) -> Column:
    """'Qn YYYY' of a date.  The label sorts by quarter, not by time; pair it with quarter_start."""
    d = col(day)
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string"))


def quarter_start(day) -> Column:
    return F.trunc(col(day), "quarter")


def expiry_bucket(days, with_far_bucket: bool = True) -> Column:
    """Expiry bucket from whole days to expiry.

    Reports list only leases within 90 days, so their last branch is
    '61-90 Days'; feature rows cover every lease and add '90+ Days'.
    """
    d = col(days)
    expr = (F.when(d < 0, F.lit(K.EXPIRED))
            .when(d <= 30, F.lit(K.D0_30))
            .when(d <= 60, F.lit(K.D31_60)))
    if with_far_bucket:
        return expr.when(d <= 90, F.lit(K.D61_90)).otherwise(F.lit(K.D90_PLUS))
    return expr.otherwise(F.lit(K.D61_90))


def lease_term_type(duration_days) -> Column:
    d = col(duration_days)
    return (F.when(d < 180, F.lit(K.TERM_SHORT))
            .when(d <= 365, F.lit(K.TERM_STANDARD))
            .otherwise(F.lit(K.TERM_LONG)))


def sla_days(priority) -> Column:
    """Service-level days of a priority, matched exactly; unknown priorities give null."""
    return mapped(priority, K.SLA_DAYS).cast("int")


def band(c, mapping: Mapping[str, str]) -> Column:
    return mapped(c, mapping)


def month_text(day) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(col(day), "yyyy-MM")


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(micros_per_day)).cast("int"))
