"""Headline statistics: the KPI document and the totals of the ad-hoc reports.

Each statistic is a global aggregate over its own table, added as a scalar
subquery column to one aggregate row; no rows are collected to the Spark driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope import constants as K
from rentscope.functions.columns import pct, rnd
from rentscope.plans.collections import delinquency_detail, quarterly_revenue_portfolio
from rentscope.plans.common import latest_month, latest_month_charges
from rentscope.plans.features import ticket_flags
from rentscope.plans.leasing import lease_expiration_detail
from rentscope.plans.loss_to_lease import loss_to_lease_report
from rentscope.plans.maintenance import maintenance_cost_detail, sla_breaches
from rentscope.sources.tables import Tables


def portfolio_stats(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Table sizes, mean reported occupancy, mean market rent, active revenue, latest month
    collection rate, open tickets and SLA breaches."""
    active = F.col("status") == "Active"
    units = tables.units.select(F.struct(F.count("*").alias("n"),
                                         rnd(F.avg("market_rent"), 0).alias("mean_rent"))).scalar()
    leases = tables.tenants.select(F.struct(
        F.count("*").alias("n"), F.count_if(F.coalesce(active, F.lit(False))).alias("active"),
        rnd(F.sum(F.when(active, F.col("monthly_rent"))), 0).alias("active_rent"))).scalar()
    tickets = ticket_flags(tables.maintenance, as_of).select(F.struct(
        F.count("*").alias("n"), F.sum("is_open").alias("open"), F.sum("sla_breach").alias("breaches"))).scalar()
    last = latest_month_charges(tables).agg(rnd(pct(F.sum("amount_paid"), F.sum("amount_due")), 1))
    # Each subquery is bound once as a column and its fields are read from there.
    row = tables.properties.agg(F.count("*").alias("n_props")).withColumns(
        {"_units": units, "_leases": leases, "_tickets": tickets})
    return row.select(
        F.col("n_props").cast("long"),
        F.col("_units.n").cast("long").alias("n_units"),
        F.col("_leases.n").cast("long").alias("n_tenants"),
        F.col("_leases.active").cast("long").alias("n_active_tenants"),
        tables.charges().select(F.count("*")).scalar().cast("long").alias("n_payments"),
        F.col("_tickets.n").cast("long").alias("n_tickets"),
        tables.occupancy.select(rnd(F.avg("occupancy_rate"), 1)).scalar().alias("avg_occ"),
        F.col("_units.mean_rent").alias("avg_mkt_rent"),
        F.col("_leases.active_rent").alias("monthly_rev"),
        latest_month(tables).alias("last_month"),
        last.scalar().alias("coll_rate"),
        F.col("_tickets.open").cast("long").alias("open_tickets"),
        F.col("_tickets.breaches").cast("long").alias("sla_breaches"))


def report_totals(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Headline scalars of the ad-hoc reports: exposure, leases at risk, annual gap, breaches, spend, quarters."""
    return totals_of(delinquency_detail(tables), lease_expiration_detail(tables, as_of), loss_to_lease_report(tables),
                     maintenance_cost_detail(tables), sla_breaches(tables, as_of), quarterly_revenue_portfolio(tables))


def totals_of(delinquent: DataFrame, expiring: DataFrame, gaps: DataFrame, maintenance: DataFrame,
              breaches: DataFrame, quarters: DataFrame) -> DataFrame:
    """The headline scalars of reports that are already built, or written."""
    leases = expiring.select(F.struct(F.count("*").alias("n"), F.sum("monthly_rent").alias("rent"))).scalar()
    revenue = quarters.select(F.struct(F.count("*").alias("n"), F.sum("collected_rent").alias("collected"))).scalar()
    row = delinquent.agg(F.count("*").alias("delinquent_accounts"), F.sum("balance_owed").alias("delinquency_exposure"))
    return row.withColumns({"_leases": leases, "_quarters": revenue}).select(
        F.col("delinquent_accounts").cast("long"), "delinquency_exposure",
        F.col("_leases.n").cast("long").alias("leases_90d"),
        F.col("_leases.rent").alias("revenue_at_risk"),
        gaps.select(F.sum("annual_revenue_gap")).scalar().alias("annual_gap"),
        breaches.select(F.coalesce(F.sum("sla_breach_count"), F.lit(0))).scalar().cast("long").alias("sla_breaches"),
        maintenance.select(F.sum("total_cost")).scalar().alias("maintenance_spend"),
        F.col("_quarters.n").cast("long").alias("quarters"),
        F.col("_quarters.collected").alias("collected_total"))
