"""Rent roll, collections, delinquency and quarterly revenue over distinct charges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope import constants as K
from rentscope.functions.columns import (as_of_lit, band, count_where, days_between, flag, month_start, pct,
                                         quarter_label, quarter_start, rnd)
from rentscope.plans.common import charge_rows, latest_month_charges, with_property
from rentscope.sources.tables import Tables


def _collection_sums(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("total_charges"),
        F.sum("amount_due").alias("due"),
        F.sum("amount_paid").alias("paid"),
        count_where(F.col("status") == K.DELINQUENT).alias("delinquent_count"),
        count_where(F.col("status") == K.PARTIAL).alias("partial_count"))


def _rates(due="due", paid="paid"):
    return [rnd(F.col(due), 0).alias("gross_potential_rent"),
            rnd(F.col(paid), 0).alias("collected_rent"),
            rnd(F.col(due) - F.col(paid), 0).alias("uncollected"),
            rnd(pct(paid, due), 1).alias("collection_rate_pct")]


def monthly_collections(tables: Tables) -> DataFrame:
    """Per charge month: charges, gross potential rent, collected, uncollected, rate, delinquent and partial counts."""
    s = _collection_sums(tables.charges(), "period_month")
    return s.select("period_month", F.col("total_charges").cast("long"), *_rates(),
                    F.col("delinquent_count").cast("long"), F.col("partial_count").cast("long"))


def _with_quarter(charges: DataFrame) -> DataFrame:
    d = month_start("period_month")
    return charges.withColumns({"quarter": quarter_label(d), "quarter_start": quarter_start(d)})


def quarterly_revenue(tables: Tables) -> DataFrame:
    """Per calendar quarter of the charge month; quarter_start orders quarters by time."""
    s = _collection_sums(_with_quarter(tables.charges()), "quarter", "quarter_start")
    return s.select("quarter", "quarter_start", *_rates()[:4])


def quarterly_revenue_by_property(tables: Tables) -> DataFrame:
    """Per property and quarter (charges whose property exists).

    Charges are summed per property and quarter before the property names are
    attached, so the join sees one row per group instead of one per charge.
    """
    s = _collection_sums(_with_quarter(tables.charges()), "property_id", "quarter", "quarter_start")
    s = with_property(s, tables)
    return s.select("property_id", "property", "quarter", "quarter_start", *_rates())


def quarterly_revenue_portfolio(tables: Tables) -> DataFrame:
    """Portfolio quarters as sums of the rounded per-property figures."""
    s = (quarterly_revenue_by_property(tables)
         .groupBy("quarter", "quarter_start")
         .agg(F.sum("gross_potential_rent").alias("gross_potential_rent"),
              F.sum("collected_rent").alias("collected_rent"),
              F.sum("uncollected").alias("uncollected")))
    return s.select("quarter", "quarter_start", "gross_potential_rent", "collected_rent", "uncollected",
                    rnd(pct("collected_rent", "gross_potential_rent"), 1).alias("collection_rate_pct"))


def rent_roll_current(tables: Tables) -> DataFrame:
    """Every charge of the latest month with its lease, unit, property and balance."""
    rows = charge_rows(latest_month_charges(tables), tables)
    return rows.select(
        "payment_id", "property", "unit_number", "unit_type", "tenant", "lease_start", "lease_end",
        "market_rent", "monthly_rent",
        rnd(F.col("market_rent") - F.col("monthly_rent"), 0).alias("loss_to_lease"),
        "amount_due", "amount_paid",
        rnd(F.col("amount_due") - F.col("amount_paid"), 0).alias("balance_owed"),
        F.col("status").alias("payment_status"), "payment_date")


def latest_unpaid_rows(tables: Tables) -> DataFrame:
    """Latest-month Delinquent and Partial charges with lease, unit, property and balance owed."""
    charges = latest_month_charges(tables, F.col("status").isin(K.DELINQUENT, K.PARTIAL))
    return (charge_rows(charges, tables)
            .withColumn("balance_owed", rnd(F.col("amount_due") - F.col("amount_paid"), 0)))


def delinquency(tables: Tables) -> DataFrame:
    """Delinquent and partly paid charges of the latest month with tenant, unit and balance."""
    return latest_unpaid_rows(tables).select(
        "payment_id", "property", "tenant", "unit_number", "period_month", "amount_due", "amount_paid",
        "balance_owed", "status")


def delinquency_detail(tables: Tables) -> DataFrame:
    """The delinquency report with city, unit type and lease end."""
    return latest_unpaid_rows(tables).select(
        "payment_id", "property", "city", "tenant", "unit_number", "unit_type", "period_month",
        "amount_due", "amount_paid", "balance_owed", "status", "lease_end")


def delinquency_sheet(tables: Tables) -> DataFrame:
    """Delinquency sheet: the delinquency report with a status colour band (Delinquent red, Partial amber)."""
    return delinquency_detail(tables).withColumn("status_band", band("status", K.STATUS_BANDS))


def delinquency_sheet_summary(tables: Tables) -> DataFrame:
    """Fully delinquent accounts (partials not counted) and exposure of all listed accounts."""
    return delinquency_sheet(tables).agg(
        count_where(F.col("status") == K.DELINQUENT).cast("long").alias("delinquent_accounts"),
        F.sum("balance_owed").alias("total_exposure"))


def delinquency_top10(tables: Tables) -> DataFrame:
    """The ten largest balances of the latest month, ties by payment_id; a top-k report."""
    top = (latest_unpaid_rows(tables)
           .select("payment_id", "property", "tenant", "unit_type", "balance_owed", "status")
           .orderBy(F.col("balance_owed").desc(), F.col("payment_id").asc())
           .limit(10))
    # At most ten rows reach the window, so an unpartitioned ordering is bounded.
    order = Window.orderBy(F.col("balance_owed").desc(), F.col("payment_id").asc())
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


def rent_roll_sheet(tables: Tables) -> DataFrame:
    """Rent roll sheet with city, balance and a status colour band."""
    rows = charge_rows(latest_month_charges(tables), tables)
    return rows.select(
        "payment_id", "property", "city", "unit_number", "unit_type", "tenant", "lease_start",
        "lease_end", "monthly_rent", "market_rent",
        rnd(F.col("market_rent") - F.col("monthly_rent"), 0).alias("loss_to_lease"),
        "amount_due", "amount_paid",
        rnd(F.col("amount_due") - F.col("amount_paid"), 0).alias("balance"),
        "status", band("status", K.STATUS_BANDS).alias("status_band"))


def monthly_yield_sheet(tables: Tables) -> DataFrame:
    """Monthly yield sheet: gross potential rent, collected, uncollected and collection rate per month."""
    return monthly_collections(tables).select(
        "period_month", F.col("gross_potential_rent").alias("gpr"),
        F.col("collected_rent").alias("collected"), "uncollected",
        F.col("collection_rate_pct").alias("coll_rate"))


def collection_target(tables: Tables) -> DataFrame:
    """Per charge month, collection rate against the target of more than 96 percent."""
    rate = F.col("collection_rate_pct")
    return monthly_collections(tables).select(
        "period_month", "collection_rate_pct", flag(rate > F.lit(K.COLLECTION_TARGET)).alias("meets_target"))


def property_month_collections(tables: Tables) -> DataFrame:
    """Collections per property and charge month (the grain the monthly and quarterly reports share).

    Charges are summed per (property_id, period_month) before the property
    name is attached; charges whose property is missing keep a null name.
    """
    s = _collection_sums(tables.charges(), "property_id", "period_month")
    s = with_property(s, tables, how="left")
    return s.select("property_id", "property", "period_month", F.col("total_charges").cast("long"), *_rates(),
                    F.col("delinquent_count").cast("long"), F.col("partial_count").cast("long"))


def receivables_aging(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Unpaid balances by age of the charge month as of a date, per property and aging bucket.

    A charge owes amount_due - amount_paid when that is positive; its age is
    as_of minus the first day of its month.  Balances are summed per property
    and bucket before the names are attached.
    """
    owed = F.col("amount_due") - F.col("amount_paid")
    age = days_between(as_of_lit(as_of), month_start("period_month"))
    bucket = (F.when(age < 0, F.lit(K.AGING_NOT_DUE)).when(age <= 30, F.lit(K.AGING_0_30))
              .when(age <= 60, F.lit(K.AGING_31_60)).when(age <= 90, F.lit(K.AGING_61_90))
              .otherwise(F.lit(K.AGING_90_PLUS)))
    s = (tables.charges(owed > 0).withColumn("aging_bucket", bucket)
         .groupBy("property_id", "aging_bucket")
         .agg(F.count("*").alias("charges"), F.sum(owed).alias("owed")))
    s = with_property(s, tables, how="left")
    return s.select("property_id", "property", "aging_bucket", F.col("charges").cast("long"),
                    rnd(F.col("owed"), 2).alias("balance_owed"))
