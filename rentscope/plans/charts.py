"""Chart-ready datasets built from the reports and feature tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope import constants as K
from rentscope.functions.columns import count_where, pct, safe_div
from rentscope.plans.collections import latest_unpaid_rows, quarterly_revenue_portfolio
from rentscope.plans.features import scorecard_rows
from rentscope.plans.loss_to_lease import loss_to_lease_report
from rentscope.plans.maintenance import sla_breaches
from rentscope.sources.tables import Tables


def column_suffix(label: str) -> str:
    """'2BR/1BA' -> '2br_1ba'."""
    return label.lower().replace("/", "_").replace(" ", "_")


def occupancy_ranked(tables: Tables) -> DataFrame:
    """Properties by occupancy rate with colour band (<70 red, <80 amber, else green) and gap to 93."""
    rate = F.col("occupancy_rate")
    return scorecard_rows(tables).select(
        "property_id", "name", "occupancy_rate",
        F.when(rate < 70, F.lit("red")).when(rate < 80, F.lit("amber"))
         .when(rate.isNotNull(), F.lit("green")).alias("band"),
        (F.lit(K.OCCUPANCY_TARGET) - rate).alias("gap_to_target"))


def ysr_trend(tables: Tables) -> DataFrame:
    """Quarterly gross potential and collected rent in millions, with collection rate."""
    return quarterly_revenue_portfolio(tables).select(
        "quarter", "quarter_start", (F.col("gross_potential_rent") / 1e6).alias("gpr_m"),
        (F.col("collected_rent") / 1e6).alias("collected_m"), "collection_rate_pct")


def loss_to_lease_pivot(tables: Tables) -> DataFrame:
    """Annual gap per property and unit type (fixed type order, zero-filled) and the row total."""
    gap = F.coalesce(F.col("annual_revenue_gap"), F.lit(0.0))
    per_type = {f"gap_{column_suffix(t)}": F.coalesce(F.sum(F.when(F.col("unit_type") == t, gap)), F.lit(0.0))
                for t in K.UNIT_TYPES}
    s = loss_to_lease_report(tables).groupBy("property_id", "property").agg(
        *[c.alias(n) for n, c in per_type.items()], F.sum(gap).alias("total"))
    return s.select("property_id", "property", *per_type, "total")


def risk_tier_share(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Leases per delinquency risk tier in fixed order, with share of all tiered leases.

    One global aggregate counts every tier at once; ``stack`` turns the four
    counts into four rows, so tiers without leases still appear.
    """
    from rentscope.plans.features import tenant_features

    tier = F.col("risk_tier")
    counts = tenant_features(tables, as_of).agg(
        *[count_where(tier == t).alias(f"t{i}") for i, t in enumerate(K.RISK_TIERS, start=1)],
        F.count("risk_tier").alias("tiered"))
    pairs = ", ".join(f"'{t}', {i}, t{i}" for i, t in enumerate(K.RISK_TIERS, start=1))
    rows = counts.selectExpr(f"stack({len(K.RISK_TIERS)}, {pairs}) as (risk_tier, tier_order, leases)", "tiered")
    return rows.select("risk_tier", F.col("tier_order").cast("int"), F.col("leases").cast("long"),
                       pct("leases", "tiered").alias("share_pct"))


def cost_by_category(tables: Tables) -> DataFrame:
    """Total maintenance cost per ticket category over all tickets."""
    return tables.maintenance.groupBy("category").agg(
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("total_cost"))


def sla_pivot(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """SLA breach counts per property and priority, zero-filled."""
    p = (sla_breaches(tables, as_of).groupBy("property_id", "name")
         .pivot("priority", K.PRIORITIES).agg(F.sum("sla_breach_count")))
    return p.select("property_id", "name", *[F.coalesce(F.col(t), F.lit(0)).cast("long").alias(column_suffix(t))
                                             for t in K.PRIORITIES])


def rent_comparison(tables: Tables) -> DataFrame:
    """Mean market against mean actual rent per property (unrounded) and their gap."""
    return scorecard_rows(tables).select(
        "property_id", "name", "avg_market_rent", "avg_actual_rent",
        (F.col("avg_market_rent") - F.col("avg_actual_rent")).alias("gap"))


def unit_mix(tables: Tables) -> DataFrame:
    """Share of each unit type among a property's unit x active-lease rows, in percent."""
    units = tables.units.select("unit_id", "property_id", "unit_type")
    props = tables.properties.select("property_id", "name")
    leases = tables.active_leases().select("unit_id")
    rows = units.join(props, "property_id", "left").join(leases, "unit_id", "left")
    s = rows.groupBy("property_id", "name").agg(
        F.count("*").alias("rows"),
        *[count_where(F.col("unit_type") == t).alias(f"n_{column_suffix(t)}") for t in K.UNIT_TYPES])
    return s.select("property_id", "name", *[F.coalesce(pct(f"n_{column_suffix(t)}", "rows"), F.lit(0.0))
                                             .alias(f"pct_{column_suffix(t)}") for t in K.UNIT_TYPES])


def kpi_heatmap(tables: Tables) -> DataFrame:
    """Five property KPIs oriented so higher is better, each min-max scaled to 0-100 across properties.

    The minima and maxima come from one scalar subquery (a one-row aggregate
    over the scorecard returning a struct), so no property row is brought
    together with any other.
    """
    card = scorecard_rows(tables)
    raw = card.select(
        "property_id", "name",
        F.col("occupancy_rate").alias("occupancy"),
        F.col("collection_rate_pct").alias("collection"),
        (F.lit(100.0) - F.col("vacancy_rate")).alias("vacancy_inv"),
        (F.lit(10.0) - F.col("loss_to_lease_pct")).alias("ltl_inv"),
        F.col("performance_score").alias("score"))
    kpis = ["occupancy", "collection", "vacancy_inv", "ltl_inv", "score"]
    bounds = raw.select(F.struct(*[F.min(k).alias(f"lo_{k}") for k in kpis],
                                 *[F.max(k).alias(f"hi_{k}") for k in kpis])).scalar()
    # Bound once as a column so the plan holds one subquery, not one per field.
    raw = raw.withColumn("_bounds", bounds)
    scaled = []
    for k in kpis:
        lo, hi = F.col(f"_bounds.lo_{k}"), F.col(f"_bounds.hi_{k}")
        span = F.when(hi > lo, hi - lo)
        scaled.append((safe_div(F.col(k) - lo, span) * F.lit(100.0)).alias(k))
    return raw.select("property_id", "name", *scaled)


def delinquency_pivot(tables: Tables) -> DataFrame:
    """Accounts and amount owed per property and status (Delinquent, Partial), zero-filled."""
    p = (latest_unpaid_rows(tables).groupBy("property_id", "property")
         .pivot("status", [K.DELINQUENT, K.PARTIAL])
         .agg(F.count("payment_id").alias("accounts"), F.sum("balance_owed").alias("owed")))
    out = []
    for status in (K.DELINQUENT, K.PARTIAL):
        s = status.lower()
        out.append(F.coalesce(F.col(f"{status}_accounts"), F.lit(0)).cast("long").alias(f"{s}_accounts"))
    for status in (K.DELINQUENT, K.PARTIAL):
        s = status.lower()
        out.append(F.coalesce(F.col(f"{status}_owed"), F.lit(0.0)).alias(f"{s}_owed"))
    return p.select("property_id", "property", *out)
