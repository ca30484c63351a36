"""As-of features: one pass against single runs, later arrivals, and the forecasts built on them."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentscope.operators.as_of import totals_as_of
from rentscope.plans.forecast import missed_rent_forecast, rent_outlook
from rentscope.plans import lease_history
from rentscope.plans.lease_history import charge_balances, lease_feature_history, lease_states
from rentscope.sources.tables import load_tables

from helpers import tables


def test_totals_as_of_equal_a_plain_search(spark):
    pick = random.Random(3)
    day = lambda: date(2025, 1, 1) + timedelta(days=pick.randrange(20))
    events = [(pick.choice([1, 2, None]), pick.choice([day(), None]), pick.randrange(-3, 9)) for _ in range(200)]
    asked = [(i, pick.choice([1, 2, 3, None]), pick.choice([day(), None])) for i in range(60)]
    found = totals_as_of(spark.createDataFrame(asked, "id int, k int, at date"), spark.createDataFrame(events, "k int, at date, n int"), "k", "at", ["n"])
    assert found.columns == ["id", "k", "at", "n"]
    for row in found.collect():
        known = [n for k, at, n in events if k is not None and k == row.k and at is not None and row.at is not None and at <= row.at]
        assert row.n == sum(known)
    assert found.count() == len(asked)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_balances_of_repeated_charges_and_postings_of_any_date(spark):
    charge = {"tenant_id": 7, "unit_id": 1, "property_id": 3, "period_month": "2025-01", "amount_due": 10.0}
    arrived = lambda n, payment, amount, *day: {"posting_id": n, "payment_id": payment, "amount": amount,
                                                "ingest_time": datetime(*day, tzinfo=timezone.utc)}
    postings = [arrived(1, 1, 2.0, 2024, 11, 5), arrived(2, 1, 3.0, 2025, 1, 9), arrived(3, 1, 5.0, 2025, 3, 1), arrived(3, 1, 5.0, 2025, 3, 1),
                arrived(4, 1, -1.0, 2025, 5, 2), arrived(5, 9, 4.0, 2025, 1, 9)]
    t = tables(spark, rent_roll=[{**charge, "payment_id": 1}] * 3 + [{**charge, "payment_id": 2}], postings=postings)
    found = charge_balances(t, "2025-02").select("at", "left", "change", "opened")
    assert rows(found) == [(date(2025, 2, 1), Decimal(5), Decimal(5), 1), (date(2025, 2, 1), Decimal(10), Decimal(10), 1),
                           (date(2025, 4, 1), Decimal(0), Decimal(-5), -1), (date(2025, 6, 1), Decimal(1), Decimal(1), 1)]


def test_more_charges_get_more_tasks_not_larger_ones(spark, small, monkeypatch):
    t = load_tables(spark, small)
    monkeypatch.setattr(lease_history, "ROWS_PER_TASK", 200)
    balances = charge_balances(t, "2025-07")
    for found in (balances, lease_states(t, balances)):
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) > 2000 and max(sizes) < 600


def test_states_of_a_coming_month_are_those_known_when_it_begins(spark, small):
    t = load_tables(spark, small)
    with_next = lease_states(t, charge_balances(t, "2024-06").filter("at <= '2024-06-01'"), coming="2024-06")
    coming = with_next.filter("month = '2024-06-01'").drop("property_id", "missed", "month")
    billed = lease_feature_history(t, "2024-05", "2024-05").select("tenant_id")
    known = lease_feature_history(t, "2024-06", "2024-06").join(billed, "tenant_id").drop("period_month", "missed")
    both = coming.join(known.select("tenant_id"), "tenant_id").select(*known.columns)
    assert coming.count() == billed.count() and both.count() > 20 and rows(both) == rows(known)


def test_one_month_alone_gives_the_same_rows(spark, small):
    t = load_tables(spark, small)
    every = lease_feature_history(t)
    for month in ["2022-01", "2023-07", "2025-06"]:
        assert rows(lease_feature_history(t, month, month)) == rows(every.filter(F.col("period_month") == month))


@pytest.fixture(scope="module")
def later(spark, small):
    """The tables, and the same without what happened or arrived from June 2024 on."""
    t = load_tables(spark, small)
    known = t.with_frames(rent_roll=t.rent_roll.filter("period_month < '2024-06'"),
                          postings=t.postings.filter(F.col("ingest_time") < F.lit(datetime(2024, 6, 1))))
    return t, known


def test_later_postings_change_only_missed(later):
    full, known = later
    last = lambda t: rows(lease_feature_history(t, "2024-05", "2024-05"))
    assert last(full) == last(known)
    known = full.with_frames(postings=full.postings.filter(F.col("ingest_time") < F.lit(datetime(2024, 5, 1))))
    assert [r[:-1] for r in last(full)] == [r[:-1] for r in last(known)]


def test_forecasts_use_only_what_was_known(spark, later, tmp_path):
    full, known = later
    one, two = (missed_rent_forecast(spark, t, str(tmp_path / name), "2024-06") for name, t in (("a", full), ("b", known)))
    assert rows(one) == rows(two)
    assert sorted(r[0] for r in rows(one)) == sorted(r[0] for r in rows(lease_feature_history(full, "2024-05", "2024-05")))
    assert all(0 < p < 1 for _, p in rows(one))
    outlook = rows(rent_outlook(full, "2024-06"))
    assert outlook == rows(rent_outlook(known, "2024-06"))
    assert len(outlook) % 12 == 0 and all(0 <= low <= expected <= high for _, _, expected, low, high in outlook)


def test_forecasts_without_history(spark, tmp_path):
    lease = {"tenant_id": 7, "unit_id": 1, "lease_start": date(2025, 5, 1), "lease_end": date(2026, 5, 1)}
    charge = {"payment_id": 1, "tenant_id": 7, "unit_id": 1, "property_id": 3, "period_month": "2025-05", "amount_due": 10.0, "amount_paid": 8.0}
    t = tables(spark, tenants=[lease], rent_roll=[charge])
    assert [r.tenant_id for r in missed_rent_forecast(spark, t, str(tmp_path / "one")).collect()] == [7]
    assert missed_rent_forecast(spark, t, str(tmp_path / "none"), "2025-01").count() == 0
    assert {(r.expected, r.low <= 8 <= r.high) for r in rent_outlook(t, "2025-06").collect()} == {(8.0, True)}
    assert rent_outlook(t, "2025-01").count() == 0
