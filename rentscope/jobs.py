"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Read-only jobs load the tables lazily and return the result DataFrame.  Jobs
that write tables or run streams run to completion and return a DataFrame over
what they wrote; they write to ``out_dir`` where one is given, and otherwise under
a fresh folder inside the session's shared checkpoint folder.  Further parameters,
such as ``as_of``, go to the plan behind the job.
"""

from __future__ import annotations

import functools
from datetime import date
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from rentscope import constants as K
from rentscope.plans import (bi_model, charts, collections, delivery, document, features, forecast, lease_history, leasing, ledger,
                             loss_to_lease, maintenance, market_rent, occupancy, payment_profile, phases, portfolio, profile,
                             quality, reconciliation, release, rent_drivers as drivers, sketches)
from rentscope.session import run_dir
from rentscope.sources import buckets, publish, schemas
from rentscope.sources.tables import load_tables
from rentscope.streaming import collections as rollups, feeds, postings, tickets


def _report(plan: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A read-only job over the plan function that computes it."""
    @functools.wraps(plan)
    def job(spark: SparkSession, folder: str, **parameters) -> DataFrame:
        return plan(load_tables(spark, folder), **parameters)
    job.__module__ = __name__
    return job


def _phase(write: Callable[..., DataFrame], name: str) -> Callable[..., DataFrame]:
    """A job over a function that builds and writes a group of tables."""
    @functools.wraps(write)
    def job(spark: SparkSession, folder: str, out_dir: str | None = None, **parameters) -> DataFrame:
        return write(spark, load_tables(spark, folder), out_dir or run_dir(spark, name), **parameters)
    job.__module__ = __name__
    return job


# Portfolio and property KPIs.
portfolio_snapshot = _report(portfolio.portfolio_snapshot)
property_kpis = _report(portfolio.property_kpis)
exec_kpis = _report(portfolio.exec_kpis)
exec_property_table = _report(portfolio.exec_property_table)
document_property_table = _report(portfolio.document_property_table)
occupancy_target = _report(portfolio.occupancy_target)

# Charges, collections and delinquency.
rent_roll_current = _report(collections.rent_roll_current)
monthly_collections = _report(collections.monthly_collections)
quarterly_revenue = _report(collections.quarterly_revenue)
quarterly_revenue_by_property = _report(collections.quarterly_revenue_by_property)
quarterly_revenue_portfolio = _report(collections.quarterly_revenue_portfolio)
delinquency = _report(collections.delinquency)
delinquency_detail = _report(collections.delinquency_detail)
delinquency_sheet = _report(collections.delinquency_sheet)
delinquency_sheet_summary = _report(collections.delinquency_sheet_summary)
delinquency_top10 = _report(collections.delinquency_top10)
rent_roll_sheet = _report(collections.rent_roll_sheet)
monthly_yield_sheet = _report(collections.monthly_yield_sheet)
collection_target = _report(collections.collection_target)

# Lease expiry.
lease_expiry_wide = _report(leasing.lease_expiry_wide)
upcoming_renewals = _report(leasing.upcoming_renewals)
lease_expiration_summary = _report(leasing.lease_expiration_summary)
lease_expiration_detail = _report(leasing.lease_expiration_detail)
lease_expiration_sheet = _report(leasing.lease_expiration_sheet)
lease_buckets = _report(leasing.lease_buckets)
lease_report_with_risk = _report(leasing.lease_report_with_risk)

# Loss-to-lease.
loss_to_lease_by_type = _report(loss_to_lease.loss_to_lease)
loss_to_lease_report = _report(loss_to_lease.loss_to_lease_report)
loss_to_lease_kpi = _report(loss_to_lease.loss_to_lease_kpi)
market_rent_benchmark = _report(market_rent.market_rent_benchmark)
rent_drivers = _report(drivers.rent_drivers)

# Maintenance.
maintenance_cost = _report(maintenance.maintenance_cost)
maintenance_cost_detail = _report(maintenance.maintenance_cost_detail)
maintenance_sheet = _report(maintenance.maintenance_sheet)
maintenance_by_category = _report(maintenance.maintenance_by_category)
sla_breaches = _report(maintenance.sla_breaches)
open_ticket_sla = _report(maintenance.open_ticket_sla)
sla_compliance = _report(maintenance.sla_compliance)

# Occupancy and lease intervals.
occupancy_trend = _report(occupancy.occupancy_trend)
charge_schedule = _report(occupancy.charge_schedule)
occupancy_snapshot = _report(occupancy.occupancy_snapshot)
occupancy_reported_vs_leases = _report(occupancy.occupancy_reported_vs_leases)

# Feature tables.
tenant_features = _report(features.tenant_features)
payment_behaviour = _report(features.payment_behaviour)
unit_features = _report(features.unit_features)
maintenance_features = _report(features.maintenance_feature_table)
property_occupancy = _report(features.property_occupancy)
property_revenue = _report(features.property_revenue)
property_maintenance = _report(features.property_maintenance)
property_scorecard = _report(features.property_scorecard)
lease_feature_history = _report(lease_history.lease_feature_history)
rent_outlook = _report(forecast.rent_outlook)
charge_features = _report(features.charge_features)
feature_insights = _report(phases.feature_insights)

# Chart datasets.
occupancy_ranked = _report(charts.occupancy_ranked)
ysr_trend = _report(charts.ysr_trend)
loss_to_lease_pivot = _report(charts.loss_to_lease_pivot)
risk_tier_share = _report(charts.risk_tier_share)
cost_by_category = _report(charts.cost_by_category)
sla_pivot = _report(charts.sla_pivot)
rent_comparison = _report(charts.rent_comparison)
unit_mix = _report(charts.unit_mix)
kpi_heatmap = _report(charts.kpi_heatmap)
delinquency_pivot = _report(charts.delinquency_pivot)

# Document statistics, totals and quality.
portfolio_stats = _report(document.portfolio_stats)
report_totals = _report(document.report_totals)
quality_bounds = _report(quality.quality_bounds)
quality_keys = _report(quality.quality_keys)
column_profile = _report(profile.column_profile)

# Sketches and reconciliation.
distinct_payers_monthly = _report(sketches.distinct_payers_monthly)
days_to_pay_quantiles = _report(sketches.days_to_pay_quantiles)
resolution_days_quantiles = _report(sketches.resolution_days_quantiles)
postings_reconciliation = _report(reconciliation.postings_reconciliation)
cash_application_lag = _report(reconciliation.cash_application_lag)
grace_day_delinquency = _report(reconciliation.grace_day_delinquency)

# Lease ledgers and ticket backlog.
tenant_ledger = _report(ledger.tenant_ledger)
billing_gaps = _report(ledger.billing_gaps)
ticket_backlog_monthly = _report(maintenance.ticket_backlog_monthly)
property_month_collections = _report(collections.property_month_collections)
vacancy_loss_monthly = _report(occupancy.vacancy_loss_monthly)
receivables_aging = _report(collections.receivables_aging)
unit_turnover = _report(leasing.unit_turnover)
lease_rent_change = _report(leasing.lease_rent_change)
receipts_by_method = _report(reconciliation.receipts_by_method)
unapplied_cash = _report(reconciliation.unapplied_cash)
receipts_revision_log = _report(reconciliation.receipts_revision_log)


# Jobs that write groups of tables.
feature_build = _phase(phases.feature_build, "features")
adhoc_reports = _phase(phases.adhoc_reports, "reports")
workbook_reports = _phase(phases.workbook_reports, "workbook")
chart_datasets = _phase(phases.chart_datasets, "charts")
kpi_document = _phase(phases.kpi_document, "document")
report_csv_delivery = _phase(delivery.deliver_reports, "delivery")
bi_model_build = _phase(bi_model.publish_bi_model, "bi-model")
anonymous_lease_release = _phase(release.release_leases, "release")
missed_rent_forecast = _phase(forecast.missed_rent_forecast, "missed-rent")
rolling_payment_profile = _phase(payment_profile.rolling_payment_profile, "payment-profile")


def base_table_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate the six base tables and publish them with fixed schemas; row counts per table."""
    return publish.publish_base_tables(spark, folder, out_dir or run_dir(spark, "published"))


def base_export_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export the six base tables as header CSV folders; rows written per table."""
    return publish.export_csv(load_tables(spark, folder), out_dir or run_dir(spark, "csv-export"))


def full_refresh(spark: SparkSession, folder: str, out_dir: str | None = None, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Publish the base tables, then run every phase over them.

    A second call with one ``out_dir`` resumes.  It starts anew only if the tables' files have changed.
    """
    out_dir = out_dir or run_dir(spark, "refresh")
    state = publish.source_state(spark, folder)
    published = publish.publish_once(spark, folder, f"{out_dir}/published", state)
    return phases.full_refresh(spark, publish.load_published(spark, published), out_dir, as_of, contents=state)


def lease_accounts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each lease's account over its life, from leases and charges stored in buckets of the lease.

    A later call with one ``out_dir`` reads what is stored there.  It stores anew only if the tables' files have changed.
    """
    path = f"{out_dir or run_dir(spark, 'lease-accounts')}/{publish.source_state(spark, folder)}"
    return ledger.lease_accounts(buckets.stored_by_lease(load_tables(spark, folder), path))


def monthly_charge_append(spark: SparkSession, folder: str, month: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Replace one month (the latest, if none is given) of the charge table in ``out_dir``.

    Without ``out_dir``, a new table with every month is made first.
    """
    tables = load_tables(spark, folder)
    target = out_dir or run_dir(spark, "charges")
    if out_dir is None:
        phases.append_month(tables, target, None)
    phases.append_month(tables, target, month or tables.rent_roll.agg({"period_month": "max"}).first()[0])
    return phases.charge_table_summary(spark, target)


# Streams over the feeds.
# A backlog is taken in batches of so many files.
FILES_PER_BATCH = 64


def postings_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the posting feed into a deduplicated postings table (quarantine for malformed rows)."""
    out = run_dir(spark, "postings")
    feed = feeds.table_feed_stream(spark, folder, "payment_postings", schemas.POSTINGS, FILES_PER_BATCH)
    for query in postings.ingest_postings(feed, f"{out}/postings", f"{out}/quarantine", f"{out}/checkpoints"):
        feeds.run_to_completion(query)
    return postings.read_postings(spark, f"{out}/postings")


def daily_receipts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the posting feed into daily receipts per property; late postings count in their own day."""
    out = run_dir(spark, "receipts")
    feed = feeds.table_feed_stream(spark, folder, "payment_postings", schemas.POSTINGS, FILES_PER_BATCH)
    feeds.run_to_completion(postings.daily_receipts_query(feed, f"{out}/log", f"{out}/checkpoint"))
    return postings.read_daily_receipts(spark, f"{out}/log")


def _ticket_log(spark: SparkSession, folder: str, out_dir: str) -> str:
    """Stream the ticket change feed into a log of each ticket's latest image."""
    feed = feeds.table_feed_stream(spark, folder, "ticket_updates", schemas.TICKET_UPDATES, FILES_PER_BATCH)
    feeds.run_to_completion(tickets.ticket_state_query(feed, f"{out_dir}/log", f"{out_dir}/checkpoint"))
    return f"{out_dir}/log"


def ticket_state_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ticket change feed into the maintenance snapshot; the current state of every ticket."""
    out = run_dir(spark, "tickets")
    return tickets.write_ticket_state(spark, load_tables(spark, folder).maintenance, _ticket_log(spark, folder, out),
                                      f"{out}/maintenance")


def open_ticket_sla_current(spark: SparkSession, folder: str, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Open tickets past their priority's service-level days, after the ticket change feed."""
    log = _ticket_log(spark, folder, run_dir(spark, "tickets"))
    return tickets.breaching_open_tickets(tickets.read_ticket_state(spark, load_tables(spark, folder).maintenance, log), as_of)


def ticket_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every state of every ticket and the time it held; a later call with one ``out_dir`` adds new images."""
    out = out_dir or run_dir(spark, "ticket-history")
    feed = feeds.table_feed_stream(spark, folder, "ticket_updates", schemas.TICKET_UPDATES, FILES_PER_BATCH)
    feeds.run_to_completion(tickets.keep_images_query(feed, f"{out}/images", f"{out}/checkpoint"))
    return tickets.ticket_history(load_tables(spark, folder).maintenance, tickets.read_images(spark, f"{out}/images"))


def sla_breach_alerts(spark: SparkSession, folder: str, out_dir: str | None = None, from_day: date = date(2025, 6, 1),
                      to_day: date = date(2025, 6, 30), run: int = 0) -> DataFrame:
    """Follow the ticket change feed and alert for tickets that pass their service level unresolved.

    A later call with one ``out_dir`` and a higher ``run`` takes in new images, raises new alerts and withdraws those
    that images have disproved.
    """
    out = out_dir or run_dir(spark, "alerts")
    state = tickets.read_ticket_state(spark, load_tables(spark, folder).maintenance, _ticket_log(spark, folder, out))
    tickets.update_alerts(state, f"{out}/alerts", run, from_day, to_day)
    return tickets.read_alerts(spark, f"{out}/alerts")


def collections_rollup_store(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Add the posting feed to the stored collection totals; a later call with one ``out_dir`` adds only new postings."""
    out = out_dir or run_dir(spark, "collections")
    tables = load_tables(spark, folder)
    rollups.store_charges(tables, out)
    feed = feeds.table_feed_stream(spark, folder, "payment_postings", schemas.POSTINGS, FILES_PER_BATCH)
    feeds.run_to_completion(rollups.collections_query(tables, feed, out, f"{out}/checkpoint"))
    return rollups.read_collections(spark, out)
