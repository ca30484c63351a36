"""Generated inputs checked against brute-force Python versions."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentscope.functions.columns import rnd
from rentscope.operators.intervals import explode_month_starts

money = st.tuples(st.integers(-10**9, 10**9), st.integers(0, 6))


@settings(max_examples=5, deadline=None)
@given(st.lists(money, min_size=1, max_size=200), st.integers(0, 3))
def test_rounding_matches_decimal_half_up(spark, values, digits):
    exact = [Decimal(k).scaleb(-d) for k, d in values]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(exact)], "i int, x double")
    got = {r.i: r.v for r in df.select("i", rnd("x", digits).alias("v")).collect()}
    for i, v in enumerate(exact):
        assert got[i] == float(v.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def month_starts(first: date, last: date):
    d = first
    while d <= last:
        yield d
        d = date(d.year + (d.month == 12), d.month % 12 + 1, 1)


day = st.dates(min_value=date(2021, 6, 1), max_value=date(2026, 6, 30))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(day, st.integers(-40, 900)), min_size=1, max_size=60))
def test_month_expansion_matches_a_calendar_loop(spark, leases):
    rows = [(i, start, start + timedelta(days=length)) for i, (start, length) in enumerate(leases)]
    df = spark.createDataFrame(rows, "id int, lo date, hi date")
    got = sorted((r.id, r.month_start) for r in
                 explode_month_starts(df, F.col("lo"), F.col("hi"), "2022-01", "2025-06").collect())
    want = sorted((i, m) for i, lo, hi in rows for m in month_starts(date(2022, 1, 1), date(2025, 6, 1))
                  if lo <= m <= hi)
    assert got == want
