"""Lease-level ledgers: running balances and billing against the expected schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.columns import rnd
from rentscope.operators.intervals import month_range
from rentscope.plans.occupancy import charge_schedule
from rentscope.sources.tables import Tables


def tenant_ledger(tables: Tables) -> DataFrame:
    """Per lease and charge month: amount charged, paid, the month's balance and the running balance.

    The running balance is a window per tenant_id ordered by month; a lease
    has one row per billed month, so every window partition stays small.
    """
    months = tables.charges().groupBy("tenant_id", "period_month").agg(
        F.count("*").alias("charges"), F.sum("amount_due").alias("charged"), F.sum("amount_paid").alias("paid"))
    running = Window.partitionBy("tenant_id").orderBy("period_month").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.col("charged") - F.col("paid")
    return months.select(
        "tenant_id", "period_month", F.col("charges").cast("long"),
        rnd(F.col("charged"), 2).alias("charged"), rnd(F.col("paid"), 2).alias("paid"),
        rnd(balance, 2).alias("balance"), rnd(F.sum(balance).over(running), 2).alias("running_balance"))


def billing_gaps(tables: Tables, first_month: str | None = None, last_month: str | None = None) -> DataFrame:
    """Lease-months the lease intervals expect but no charge bills ('missing'), and billed
    lease-months outside every expected window ('unscheduled').

    Both sides are reduced to one row per (tenant_id, period_month) before a
    full outer equi-join on that pair.  Without given months, all billed months
    from the first to the last are looked at.
    """
    first_month, last_month = month_range(tables.rent_roll, "period_month", first_month, last_month)
    expected = charge_schedule(tables, first_month, last_month).select(
        "tenant_id", "period_month", F.col("amount_due").alias("expected_due"))
    in_range = F.col("period_month").between(first_month, last_month)
    billed = tables.charges(in_range).groupBy("tenant_id", "period_month").agg(
        F.sum("amount_due").alias("billed_due"))
    rows = expected.join(billed, ["tenant_id", "period_month"], "full_outer")
    gap = (F.when(F.col("billed_due").isNull(), F.lit("missing"))
           .when(F.col("expected_due").isNull(), F.lit("unscheduled")))
    return (rows.withColumn("gap_type", gap).filter(F.col("gap_type").isNotNull())
            .select("tenant_id", "period_month", "expected_due", "billed_due", "gap_type"))


def lease_accounts(tables: Tables) -> DataFrame:
    """Per lease: charges, what was charged, paid and is still owed over its life, and the oldest month owed.

    This is what a final statement at move-out shows.  Leases without charges have zeros; overpaid charges make
    up for unpaid ones in ``balance``, but not in ``unpaid_charges`` and ``oldest_unpaid_month``.
    """
    unpaid = F.col("amount_paid") < F.col("amount_due")
    accounts = tables.charges().groupBy("tenant_id").agg(
        F.count("*").alias("charges"), F.sum("amount_due").alias("charged"), F.sum("amount_paid").alias("paid"),
        F.count_if(unpaid).alias("unpaid_charges"), F.min(F.when(unpaid, F.col("period_month"))).alias("oldest_unpaid_month"))
    leases = tables.tenants.select("tenant_id", "unit_id", "status", "lease_end")
    or_zero = lambda column: F.coalesce(column, F.lit(0))
    return leases.join(accounts, "tenant_id", "left").select(
        "tenant_id", "unit_id", "status", "lease_end", or_zero("charges").alias("charges"),
        or_zero(rnd(F.col("charged"), 2)).alias("charged"), or_zero(rnd(F.col("paid"), 2)).alias("paid"),
        or_zero(rnd(F.col("charged") - F.col("paid"), 2)).alias("balance"),
        or_zero("unpaid_charges").alias("unpaid_charges"), "oldest_unpaid_month")
