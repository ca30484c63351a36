"""Approximate statistics against their exact values."""

import math

from pyspark.sql import functions as F

from rentscope.functions.columns import days_between, month_start
from rentscope.plans import sketches
from rentscope.sources.tables import load_tables


def test_distinct_payers_within_bounds(spark, medium):
    check_distinct_payers(spark, medium)


def test_distinct_payers_within_bounds_on_odd_tables(spark, odd):
    check_distinct_payers(spark, odd)


def check_distinct_payers(spark, folder):
    t = load_tables(spark, folder)
    exact = {r.period_month: r.n for r in t.rent_roll.filter(F.col("amount_paid") > 0)
             .groupBy("period_month").agg(F.count_distinct("tenant_id").alias("n")).collect()}
    got = {r.period_month: r.payers_estimate for r in sketches.distinct_payers_monthly(t).collect()}
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        if n < 100:
            assert got[month] == n
        assert abs(got[month] - n) <= 0.05 * n


def _check_ranks(groups, key, value_col, counts, result):
    for row in result:
        values = sorted(groups[row[key]])
        n = len(values)
        assert row[counts] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            target = math.ceil(q * n)
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert row[col] in values[lo - 1:hi], (row[key], q)


def test_days_to_pay_quantiles(spark, medium):
    check_days_to_pay(spark, medium)


def test_days_to_pay_quantiles_on_odd_tables(spark, odd):
    check_days_to_pay(spark, odd)


def check_days_to_pay(spark, folder):
    t = load_tables(spark, folder)
    paid = (t.charges().filter(F.col("payment_date").isNotNull())
            .select("property_id", days_between("payment_date", month_start("period_month")).alias("d")).collect())
    groups = {}
    for r in paid:
        groups.setdefault(r.property_id, []).append(r.d)
    _check_ranks(groups, "property_id", "d", "paid_charges", sketches.days_to_pay_quantiles(t).collect())


def test_resolution_days_quantiles(spark, medium):
    t = load_tables(spark, medium)
    closed = (t.maintenance.filter(F.col("close_date").isNotNull())
              .select("category", days_between("close_date", "open_date").alias("d")).collect())
    groups = {}
    for r in closed:
        groups.setdefault(r.category, []).append(r.d)
    _check_ranks(groups, "category", "d", "closed_tickets", sketches.resolution_days_quantiles(t).collect())
