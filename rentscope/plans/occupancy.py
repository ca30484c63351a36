"""Occupancy: reported monthly figures and occupancy derived from lease intervals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope import constants as K
from rentscope.functions.columns import as_of_lit, month_text, pct, rnd, safe_div
from rentscope.operators.intervals import coverage_changes, explode_month_starts, month_calendar, month_range
from rentscope.sources.tables import Tables


def occupancy_trend(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Reported occupancy rows of the last six months with property name.

    The bound is the date six calendar months before as_of (day clamped to the
    month end) written 'YYYY-MM-DD', compared with period_month as text, so
    the bound's own month drops out.
    """
    bound = F.date_format(F.add_months(as_of_lit(as_of), -6), "yyyy-MM-dd")
    occ = tables.occupancy.filter(F.col("period_month") >= bound)
    props = tables.properties.select("property_id", F.col("name").alias("property"))
    return occ.join(props, "property_id").select(
        "occ_id", "period_month", "property", "total_units", "occupied_units", "occupancy_rate",
        "avg_market_rent", "avg_actual_rent")


def charge_schedule(tables: Tables, first_month: str = K.DEFAULT_FIRST_MONTH,
                    last_month: str = K.DEFAULT_LAST_MONTH) -> DataFrame:
    """Expected rent: one due charge per lease and calendar month whose first day lies in
    [lease_start, lease_end + 30 days], also for a lease that ends before it starts."""
    leases = tables.tenants.select("tenant_id", "unit_id", "lease_start", "lease_end", "monthly_rent")
    rows = explode_month_starts(leases, F.col("lease_start"), F.date_add("lease_end", 30), first_month, last_month)
    return rows.select("tenant_id", "unit_id", month_text("month_start").alias("period_month"),
                       F.col("monthly_rent").alias("amount_due"))


def occupancy_snapshot(tables: Tables, first_month: str = K.DEFAULT_FIRST_MONTH,
                       last_month: str = K.DEFAULT_LAST_MONTH) -> DataFrame:
    """Per property with units and per month: units, leases covering the month's first day, rates.

    Leases are swept, not expanded: each adds one where its months begin and takes it away where they end, and running
    sums over a property's months give the leases and rents of each.  So a lease costs two rows, however long it runs.
    Rents are summed as decimals, as running sums of doubles would keep remainders of ended leases.
    """
    units = tables.units.select("unit_id", "property_id", "market_rent")
    per_property = units.groupBy("property_id").agg(F.count("*").alias("total_units"),
                                                    F.avg("market_rent").alias("mean_market"))
    leases = tables.tenants.select("unit_id", "lease_start", "lease_end", F.col("monthly_rent").cast("decimal(20,8)").alias("rent"))
    changes = coverage_changes(leases.join(units.select("unit_id", "property_id"), "unit_id"),
                               F.col("lease_start"), F.col("lease_end"), first_month, last_month)
    changes = changes.groupBy("property_id", "month_start").agg(
        F.sum("change").alias("leases"), F.sum(F.when(F.col("rent").isNotNull(), F.col("change"))).alias("rents"),
        F.sum(F.col("rent") * F.col("change")).alias("rent_sum"))
    upto = Window.partitionBy("property_id").orderBy("month_start")
    rows = month_calendar(per_property, first_month, last_month).join(changes, ["property_id", "month_start"], "left")
    rows = rows.withColumns({name: F.coalesce(F.sum(name).over(upto), F.lit(0)) for name in ("leases", "rents", "rent_sum")})
    occupied = F.col("leases").cast("long")
    return rows.select(
        "property_id", month_text("month_start").alias("period_month"),
        F.col("total_units").cast("long"), occupied.alias("occupied_units"),
        (F.col("total_units") - occupied).alias("vacant_units"),
        rnd(pct(occupied, "total_units"), 1).alias("occupancy_rate"),
        rnd(F.col("mean_market"), 0).alias("avg_market_rent"),
        rnd(safe_div("rent_sum", "rents"), 0).alias("avg_actual_rent"))


def occupancy_reported_vs_leases(tables: Tables, first_month: str = K.DEFAULT_FIRST_MONTH,
                                 last_month: str = K.DEFAULT_LAST_MONTH) -> DataFrame:
    """Reported monthly occupancy matched (full outer) with lease-derived occupancy per property and month."""
    derived = occupancy_snapshot(tables, first_month, last_month).select(
        "property_id", "period_month", F.col("occupied_units").alias("derived_occupied"),
        F.col("occupancy_rate").alias("derived_rate"))
    reported = tables.occupancy.select(
        "property_id", "period_month", "occ_id", F.col("occupied_units").alias("reported_occupied"),
        F.col("occupancy_rate").alias("reported_rate"))
    rows = reported.join(derived, ["property_id", "period_month"], "full_outer")
    return rows.select(
        "property_id", "period_month", "occ_id", "reported_occupied", "derived_occupied",
        (F.col("reported_occupied") - F.col("derived_occupied")).alias("difference"),
        "reported_rate", "derived_rate")


def vacancy_loss_monthly(tables: Tables, first_month: str | None = None, last_month: str | None = None) -> DataFrame:
    """Per property with units and per month: units without a lease covering the month's first day,
    and the market rent they forgo.

    Covered units are the distinct (unit, month) pairs of the expanded leases
    (overlapping leases count a unit once); the loss is the property's total
    market rent minus that of its covered units, so no unit x month grid is
    built.  Without given months, the months from the first to the last billed
    one are covered.
    """
    first_month, last_month = month_range(tables.rent_roll, "period_month", first_month, last_month)
    units = tables.units.select("unit_id", "property_id", "market_rent")
    per_property = units.groupBy("property_id").agg(
        F.count("*").alias("total_units"), F.coalesce(F.sum("market_rent"), F.lit(0.0)).alias("market_total"))
    leases = tables.tenants.select("unit_id", "lease_start", "lease_end")
    covered = (explode_month_starts(leases, F.col("lease_start"), F.col("lease_end"), first_month, last_month)
               .select("unit_id", "month_start").distinct()
               .join(units, "unit_id")
               .groupBy("property_id", "month_start")
               .agg(F.count("*").alias("covered_units"),
                    F.coalesce(F.sum("market_rent"), F.lit(0.0)).alias("covered_market")))
    rows = month_calendar(per_property, first_month, last_month).join(covered, ["property_id", "month_start"], "left")
    covered_units = F.coalesce(F.col("covered_units"), F.lit(0))
    return rows.select(
        "property_id", month_text("month_start").alias("period_month"), F.col("total_units").cast("long"),
        (F.col("total_units") - covered_units).cast("long").alias("vacant_units"),
        rnd(F.col("market_total") - F.coalesce(F.col("covered_market"), F.lit(0.0)), 0).alias("vacancy_loss"))
