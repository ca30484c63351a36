"""Laws that tie the reports together, on the sf0.01 tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from rentscope.plans import charts, collections, document, features, leasing, loss_to_lease, maintenance, portfolio
from rentscope.sources.sql import run_sql
from rentscope.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, medium):
    return load_tables(spark, medium)


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_monthly_sums_equal_portfolio_totals(t):
    months = collections.monthly_collections(t)
    assert total(months, "total_charges") == t.charges().count()
    assert total(months, "delinquent_count") == t.charges().filter(F.col("status") == "Delinquent").count()


def test_bucket_counts_match_the_window_counts(t):
    wide = leasing.lease_expiry_wide(t).agg(*[F.sum(c).alias(c) for c in
                                              ("expiring_30d", "expiring_60d", "expiring_90d")]).first()
    summary = leasing.lease_expiration_summary(t).filter(F.col("expiry_bucket") != "Expired")
    assert total(summary, "units_expiring") == sum(wide)


def test_rollups_match(t):
    detail = maintenance.maintenance_cost_detail(t).groupBy("property_id", "category").agg(
        F.sum("total_tickets").alias("n"), F.sum("open_tickets").alias("o"))
    per_category = maintenance.maintenance_cost(t).select("property_id", "category", F.col("total_tickets").alias("n"),
                                                          F.col("open_tickets").alias("o"))
    assert detail.exceptAll(per_category).count() == 0 and per_category.exceptAll(detail).count() == 0
    kpi = loss_to_lease.loss_to_lease_kpi(t)
    portfolio_row = kpi.filter(F.col("property_id").isNull()).first()
    props = kpi.filter(F.col("property_id").isNotNull())
    assert portfolio_row.market_total == pytest.approx(total(props, "market_total"))
    assert portfolio_row.gap_total == pytest.approx(total(props, "gap_total"))


def test_totals_match_their_reports(t):
    totals = document.report_totals(t).first()
    assert totals.delinquent_accounts == collections.delinquency_detail(t).count()
    assert totals.delinquency_exposure == pytest.approx(total(collections.delinquency_detail(t), "balance_owed"))
    assert totals.annual_gap == pytest.approx(total(loss_to_lease.loss_to_lease_report(t), "annual_revenue_gap"))
    summary = collections.delinquency_sheet_summary(t).first()
    assert summary.total_exposure == pytest.approx(totals.delinquency_exposure)


def test_shares_and_mixes_sum_to_100(t):
    assert total(charts.risk_tier_share(t), "share_pct") == pytest.approx(100.0)
    mix = charts.unit_mix(t).select((F.col("pct_studio") + F.col("pct_1br_1ba") + F.col("pct_2br_1ba")
                                     + F.col("pct_2br_2ba") + F.col("pct_3br_2ba")).alias("s")).collect()
    assert all(r.s == pytest.approx(100.0) for r in mix)


def test_heat_values_in_range_and_occupancy_complements(t):
    heat = charts.kpi_heatmap(t)
    for c in ("occupancy", "collection", "vacancy_inv", "ltl_inv", "score"):
        lo, hi = heat.agg(F.min(c), F.max(c)).first()
        assert lo is None or (lo == 0.0 and hi == 100.0)
    occ = features.property_occupancy(t).filter(F.col("occupancy_rate") + F.col("vacancy_rate") != 100.0)
    assert occ.count() == 0


def test_cross_forms_agree(t):
    snap = portfolio.portfolio_snapshot(t).first()
    sheet = portfolio.exec_kpis(t).first()
    assert (sheet.total_props, sheet.occupied, sheet.monthly_rev) == (
        snap.total_properties, snap.occupied_units, snap.total_monthly_revenue)
    buckets = leasing.lease_buckets(t).first()
    assert buckets.d30 + buckets.d60 + buckets.d90 >= 0


def test_parameterised_sql_over_the_tables(spark, t):
    rows = run_sql(spark, t, "SELECT COUNT(*) AS n FROM tenants WHERE status = 'Active' AND lease_end >= :as_of",
                   as_of=date(2025, 7, 1)).first()
    expected = t.active_leases().filter(F.col("lease_end") >= F.lit(date(2025, 7, 1))).count()
    assert rows.n == expected
