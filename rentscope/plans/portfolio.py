"""Portfolio and per-property KPIs from units and active leases.

The joined rows are units (inner-joined to their property) left-joined to
leases with status 'Active'; a unit with two active leases gives two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope import constants as K
from rentscope.functions.columns import flag, pct, rnd, safe_div
from rentscope.plans.common import unit_occupancy_rows, unit_occupancy_sums
from rentscope.sources.tables import Tables


def _property_sums(tables: Tables) -> DataFrame:
    """Per property with units and an existing property row: sums over the joined rows."""
    sums = unit_occupancy_sums(unit_occupancy_rows(tables), "property_id")
    props = tables.properties.select("property_id", F.col("name").alias("property"), "city",
                                     "property_type", "total_units")
    return sums.join(props, "property_id")


def property_kpis(tables: Tables) -> DataFrame:
    """KPIs per property: declared units, occupied leases, occupancy, mean rents, loss-to-lease, revenue."""
    s = _property_sums(tables)
    mean_market = safe_div("market_sum", "market_n")
    mean_actual = safe_div("rent_sum", "rent_n")
    return s.select(
        "property_id", "property", "city", "property_type", "total_units",
        F.col("lease_rows").alias("occupied"),
        (F.col("total_units") - F.col("lease_rows")).alias("vacant"),
        rnd(pct("lease_rows", "total_units"), 1).alias("occupancy_pct"),
        rnd(mean_market, 0).alias("avg_market_rent"),
        rnd(mean_actual, 0).alias("avg_actual_rent"),
        rnd(mean_market - mean_actual, 0).alias("avg_loss_to_lease"),
        rnd(F.col("rent_sum"), 0).alias("monthly_revenue"),
        rnd(F.col("rent_sum") * 12, 0).alias("annual_revenue"),
    )


def portfolio_snapshot(tables: Tables) -> DataFrame:
    """One row of portfolio KPIs over all units that belong to a listed property."""
    s = _property_sums(tables).agg(
        F.count("*").alias("total_properties"),
        F.sum("units_counted").alias("total_units"),
        F.sum("lease_rows").alias("occupied_units"),
        F.sum("market_sum").alias("market_sum"),
        F.sum("market_n").alias("market_n"),
        F.sum("rent_sum").alias("rent_sum"),
        F.sum("rent_n").alias("rent_n"),
    )
    mean_market = safe_div("market_sum", "market_n")
    mean_actual = safe_div("rent_sum", "rent_n")
    return s.select(
        F.col("total_properties").cast("long"),
        F.coalesce(F.col("total_units"), F.lit(0)).cast("long").alias("total_units"),
        F.coalesce(F.col("occupied_units"), F.lit(0)).cast("long").alias("occupied_units"),
        rnd(pct("occupied_units", "total_units"), 1).alias("portfolio_occupancy_pct"),
        rnd(mean_market, 0).alias("avg_market_rent"),
        rnd(mean_actual, 0).alias("avg_actual_rent"),
        rnd(pct(mean_market - mean_actual, mean_market), 1).alias("loss_to_lease_pct"),
        rnd(F.col("rent_sum"), 0).alias("total_monthly_revenue"),
        rnd(F.col("rent_sum") * 12, 0).alias("projected_annual_revenue"),
    )


def exec_kpis(tables: Tables) -> DataFrame:
    """Executive summary sheet: seven portfolio KPIs."""
    return portfolio_snapshot(tables).select(
        F.col("total_properties").alias("total_props"), "total_units",
        F.col("occupied_units").alias("occupied"), F.col("portfolio_occupancy_pct").alias("occ_pct"),
        F.col("avg_market_rent").alias("avg_mkt"), F.col("avg_actual_rent").alias("avg_actual"),
        F.col("total_monthly_revenue").alias("monthly_rev"))


def exec_property_table(tables: Tables) -> DataFrame:
    """Executive sheet property table with an occupancy band: red below 80, green from 90."""
    k = property_kpis(tables)
    occ = F.col("occupancy_pct")
    return k.select("property_id", "property", "city", "total_units", "occupied", "occupancy_pct",
                    "avg_market_rent", "avg_actual_rent", "monthly_revenue",
                    F.when(occ < 80, F.lit("red")).when(occ >= 90, F.lit("green")).alias("occ_band"))


def document_property_table(tables: Tables) -> DataFrame:
    """Property table of the KPI document."""
    return property_kpis(tables).select(
        "property_id", F.col("property").alias("name"), "city", "property_type", "total_units",
        "occupied", F.col("occupancy_pct").alias("occ_pct"),
        F.col("avg_market_rent").alias("avg_mkt_rent"), F.col("monthly_revenue").alias("monthly_rev"))


def occupancy_target(tables: Tables) -> DataFrame:
    """Per-property occupancy against the 93 percent target."""
    occ = F.col("occupancy_pct")
    return property_kpis(tables).select(
        "property_id", "property", "occupancy_pct",
        F.lit(K.OCCUPANCY_TARGET).alias("target"),
        (occ - F.lit(K.OCCUPANCY_TARGET)).alias("gap"),
        flag(occ >= F.lit(K.OCCUPANCY_TARGET)).alias("meets_target"))


