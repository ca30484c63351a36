"""Loss-to-lease: market rent against the rent of active leases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope import constants as K
from rentscope.functions.columns import flag, pct, rnd, safe_div
from rentscope.sources.tables import Tables


def _leased_units(tables: Tables) -> DataFrame:
    """Units inner-joined to active leases; market_rent null rows keep only their count."""
    units = tables.units.select("unit_id", "property_id", "unit_type", "market_rent")
    leases = tables.active_leases().select("unit_id", "monthly_rent")
    rows = units.join(leases, "unit_id")
    known = F.col("market_rent").isNotNull()
    return rows.withColumns({
        "actual_known": F.when(known, F.col("monthly_rent")),
        "gap": F.col("market_rent") - F.col("monthly_rent"),
    })


def _by_property_and_type(tables: Tables) -> DataFrame:
    s = _leased_units(tables).groupBy("property_id", "unit_type").agg(
        F.count("*").alias("unit_count"),
        F.avg("market_rent").alias("mean_market"),
        F.avg("actual_known").alias("mean_actual"),
        F.avg("gap").alias("mean_gap"),
        F.sum("gap").alias("gap_sum"))
    props = tables.properties.select("property_id", F.col("name").alias("property"), "city")
    return s.join(props, "property_id")


def loss_to_lease(tables: Tables) -> DataFrame:
    """Per property and unit type over units with an active lease."""
    s = _by_property_and_type(tables)
    return s.select("property_id", "property", "unit_type", F.col("unit_count").cast("long"),
                    rnd(F.col("mean_market"), 0).alias("avg_market_rent"),
                    rnd(F.col("mean_actual"), 0).alias("avg_actual_rent"),
                    rnd(F.col("mean_gap"), 0).alias("avg_loss_to_lease"),
                    rnd(F.col("gap_sum") * 12, 0).alias("annual_gap"))


def loss_to_lease_report(tables: Tables) -> DataFrame:
    """Loss-to-lease with monthly and annual gap and loss percentage."""
    s = _by_property_and_type(tables)
    return s.select("property_id", "property", "city", "unit_type", F.col("unit_count").cast("long"),
                    rnd(F.col("mean_market"), 0).alias("avg_market_rent"),
                    rnd(F.col("mean_actual"), 0).alias("avg_actual_rent"),
                    rnd(F.col("mean_gap"), 0).alias("avg_loss_to_lease"),
                    rnd(F.col("gap_sum"), 0).alias("total_monthly_gap"),
                    rnd(F.col("gap_sum") * 12, 0).alias("annual_revenue_gap"),
                    rnd(pct(F.col("mean_market") - F.col("mean_actual"), "mean_market"), 1).alias("loss_pct"))


def loss_to_lease_kpi(tables: Tables) -> DataFrame:
    """Summed gap over summed market rent per property, plus a portfolio row (property_id null)."""
    rows = _leased_units(tables).filter(F.col("market_rent").isNotNull())
    s = rows.rollup("property_id").agg(F.sum("market_rent").alias("market_total"),
                                       F.sum("gap").alias("gap_total"))
    ratio = safe_div("gap_total", "market_total") * F.lit(100.0)
    return s.select("property_id", "market_total", "gap_total", ratio.alias("loss_to_lease_pct"),
                    flag(ratio > F.lit(K.LOSS_TO_LEASE_FLAG_PCT)).alias("flag"))
