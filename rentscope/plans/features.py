"""Feature tables: one row per lease, unit, ticket, charge, and the property scorecard."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope import constants as K
from rentscope.functions.columns import (as_of_lit, bin_right_closed, count_where, days_between, expiry_bucket,
                                         flag, lease_term_type, month_start, pct, quarter_label, rnd, safe_div,
                                         sla_days)
from rentscope.plans.common import latest_month_charges, unit_occupancy_rows, unit_occupancy_sums
from rentscope.sources.tables import Tables


def payment_behaviour(tables: Tables) -> DataFrame:
    """Per tenant id in the charges: status counts, sums, rates, risk score and tier."""
    s = tables.charges().groupBy("tenant_id").agg(
        F.count("*").alias("total_charges"),
        count_where(F.col("status") == K.PAID).alias("paid_count"),
        count_where(F.col("status") == K.PARTIAL).alias("partial_count"),
        count_where(F.col("status") == K.DELINQUENT).alias("delinquent_count"),
        F.sum("amount_due").alias("total_due"),
        F.sum("amount_paid").alias("total_paid"))
    reliability = rnd(pct("paid_count", "total_charges"), 2)
    raw_score = (F.lit(K.RISK_DELINQUENT_WEIGHT) * F.col("delinquent_count")
                 + F.lit(K.RISK_PARTIAL_WEIGHT) * F.col("partial_count")
                 + F.lit(K.RISK_RELIABILITY_WEIGHT) * (F.lit(100.0) - F.col("payment_reliability")))
    score = rnd(F.least(F.lit(100.0), F.greatest(F.lit(0.0), raw_score)), 1)
    return (s.select("tenant_id", *[F.col(c).cast("long") for c in
                     ("total_charges", "paid_count", "partial_count", "delinquent_count")],
                     "total_due", "total_paid",
                     rnd(pct("total_paid", "total_due"), 2).alias("collection_rate"),
                     reliability.alias("payment_reliability"))
            .withColumn("delinquency_risk_score", score)
            .withColumn("risk_tier", bin_right_closed("delinquency_risk_score", K.RISK_TIER_EDGES, K.RISK_TIERS)))


def tenant_features(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """One row per lease (all statuses): timing, bucket, term, market gap and payment behaviour."""
    t = tables.tenants.select("tenant_id", "unit_id", "lease_start", "lease_end", "monthly_rent")
    units = tables.units.select("unit_id", "market_rent", "unit_type")
    behaviour = payment_behaviour(tables).select("tenant_id", "total_charges", "delinquency_risk_score",
                                                 "risk_tier")
    duration = days_between("lease_end", "lease_start")
    to_expiry = days_between("lease_end", as_of_lit(as_of))
    loss = F.col("market_rent") - F.col("monthly_rent")
    loss_pct = rnd(pct(loss, "market_rent"), 2)
    rows = t.join(units, "unit_id", "left").join(behaviour, "tenant_id", "left")
    return rows.select(
        "tenant_id",
        duration.alias("lease_duration_days"),
        to_expiry.alias("days_to_expiry"),
        flag(F.col("lease_end") < as_of_lit(as_of)).alias("lease_expired"),
        expiry_bucket(to_expiry).alias("expiry_bucket"),
        lease_term_type(duration).alias("lease_term_type"),
        "market_rent", "unit_type",
        loss.alias("loss_to_lease"),
        loss_pct.alias("loss_to_lease_pct"),
        flag(loss_pct > F.lit(K.CONCESSION_PCT)).alias("concession_flag"),
        "total_charges", "delinquency_risk_score", "risk_tier")


def unit_features(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """One row per unit and active lease (one row with null tenant when none)."""
    units = tables.units.select("unit_id", "property_id", "sqft", "market_rent", "status")
    props = tables.properties.select("property_id", "name", "year_built")
    leases = tables.active_leases().select("unit_id", "tenant_id", "monthly_rent")
    rows = units.join(props, "property_id", "left").join(leases, "unit_id", "left")
    age = F.year(as_of_lit(as_of)) - F.col("year_built")
    actual = F.coalesce(F.col("monthly_rent"), F.lit(0.0))
    return rows.select(
        "unit_id", "tenant_id", "property_id", "name",
        flag(F.col("status") == "Vacant").alias("is_vacant"),
        (F.col("market_rent") * 12).alias("annual_market_revenue"),
        rnd(safe_div("market_rent", "sqft"), 2).alias("rent_per_sqft"),
        age.cast("int").alias("property_age"),
        flag(age > F.lit(K.ATTENTION_AGE_YEARS)).alias("needs_attention"),
        bin_right_closed("market_rent", K.RENT_TIER_EDGES, K.RENT_TIERS).alias("rent_tier"),
        actual.alias("actual_rent"),
        (F.col("market_rent") - actual).alias("loss_to_lease"),
        F.when(actual > 0, F.lit("Occupied")).otherwise(F.lit("Vacant")).alias("occupancy_status"))


def ticket_flags(tickets: DataFrame, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Adds is_open, days_open, sla_days and sla_breach to ticket rows."""
    days_open = F.coalesce(days_between(as_of_lit(as_of), "open_date"), F.lit(0))
    is_open = flag(F.col("status") == K.TICKET_OPEN)
    return (tickets.withColumns({"is_open": is_open, "days_open": days_open, "sla_days": sla_days("priority")})
            .withColumn("sla_breach", flag((F.col("is_open") == 1) & (F.col("days_open") > F.col("sla_days")))))


def maintenance_features(tables: Tables, as_of: date = K.DEFAULT_AS_OF, keep_open_date: bool = False) -> DataFrame:
    """One row per ticket: resolution days, open flag, days open, SLA days and breach, cost tier."""
    props = tables.properties.select("property_id", "name", "city")
    rows = ticket_flags(tables.maintenance, as_of).join(props, "property_id", "left")
    resolution = F.when(F.col("close_date").isNotNull(), days_between("close_date", "open_date"))
    cols = ["ticket_id", "property_id", "name", "city", "category", "priority", "status"]
    if keep_open_date:
        cols.append("open_date")
    return rows.select(
        *cols, resolution.alias("resolution_days"), "is_open", "days_open", "sla_days", "sla_breach",
        bin_right_closed("cost", K.COST_TIER_EDGES, K.COST_TIERS).alias("cost_tier"), "cost")


def maintenance_feature_table(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """One feature row per ticket: resolution days, open flag, days open, SLA days and breach, cost tier."""
    return maintenance_features(tables, as_of).drop("cost")


def property_occupancy(tables: Tables) -> DataFrame:
    """Per property of the units, from counted units and active leases (fan-out kept)."""
    s = unit_occupancy_sums(unit_occupancy_rows(tables), "property_id")
    occ = rnd(pct("rent_n", "joined_rows"), 1)
    mean_market = safe_div("market_sum", "market_n")
    mean_actual = safe_div("rent_sum", "rent_n")
    return s.select(
        "property_id",
        F.col("joined_rows").cast("long").alias("total_units_counted"),
        F.col("rent_n").cast("long").alias("occupied_units"),
        mean_market.alias("avg_market_rent"),
        mean_actual.alias("avg_actual_rent"),
        F.col("sqft_sum").cast("long").alias("total_sqft"),
        occ.alias("occupancy_rate"),
        rnd(F.lit(100.0) - occ, 1).alias("vacancy_rate"),
        rnd(pct(mean_market - mean_actual, mean_market), 2).alias("loss_to_lease_pct"))


def property_revenue(tables: Tables) -> DataFrame:
    """Per property, charges of the latest month."""
    s = latest_month_charges(tables).groupBy("property_id").agg(
        F.sum("amount_due").alias("gross_potential_rent"), F.sum("amount_paid").alias("collected_rent"))
    return s.select("property_id", "gross_potential_rent", "collected_rent",
                    rnd(pct("collected_rent", "gross_potential_rent"), 1).alias("collection_rate_pct"),
                    rnd(F.col("gross_potential_rent") - F.col("collected_rent"), 0).alias("uncollected"))


def property_maintenance(tables: Tables) -> DataFrame:
    """Per property: tickets, open tickets, total cost and the count of closed tickets."""
    s = tables.maintenance.groupBy("property_id").agg(
        F.count("*").alias("total_tickets"),
        count_where(F.col("status") == K.TICKET_OPEN).alias("open_tickets"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("total_maint_cost"),
        F.count("close_date").alias("closed_tickets"))
    return s.select("property_id", *[F.col(c).cast("long") if c != "total_maint_cost" else F.col(c)
                                     for c in ("total_tickets", "open_tickets", "total_maint_cost", "closed_tickets")])


def scorecard_rows(tables: Tables) -> DataFrame:
    """Properties left-joined to their occupancy, latest-month revenue and maintenance aggregates.

    Each side is aggregated to one row per property before the joins.
    """
    props = tables.properties.select("property_id", "name", "city", F.col("total_units").alias("total_units_declared"))
    rows = (props.join(property_occupancy(tables), "property_id", "left")
            .join(property_revenue(tables), "property_id", "left")
            .join(property_maintenance(tables), "property_id", "left"))
    score = rnd(F.lit(K.SCORE_OCCUPANCY_WEIGHT) * F.col("occupancy_rate")
                + F.lit(K.SCORE_COLLECTION_WEIGHT) * F.col("collection_rate_pct")
                + F.lit(K.SCORE_VACANCY_WEIGHT) * (F.lit(100.0) - F.col("vacancy_rate")), 1)
    return (rows.withColumns({
        "revenue_per_unit": rnd(safe_div("collected_rent", "occupied_units"), 0),
        "annual_revenue": rnd(F.col("collected_rent") * 12, 0),
        "performance_score": score})
        .withColumn("performance_grade", bin_right_closed("performance_score", K.GRADE_EDGES, K.GRADES)))


def property_scorecard(tables: Tables) -> DataFrame:
    """Property scorecard with revenue per unit, performance score and grade."""
    return scorecard_rows(tables).select(
        "property_id", "name", "city", "total_units_declared", "total_units_counted", "occupied_units",
        "occupancy_rate", "vacancy_rate", "loss_to_lease_pct", "collected_rent", "collection_rate_pct",
        "total_tickets", "open_tickets", "revenue_per_unit", "annual_revenue", "performance_score",
        "performance_grade")


def charge_features(tables: Tables) -> DataFrame:
    """One row per distinct charge: month date, days to pay, status flags, balance, late flag, quarter."""
    props = tables.properties.select("property_id", "name", "city")
    units = tables.units.select("unit_id", "unit_type")
    rows = tables.charges().join(props, "property_id", "left").join(units, "unit_id", "left")
    period_dt = month_start("period_month")
    to_pay = days_between("payment_date", period_dt)
    return rows.select(
        "payment_id", "property_id", "period_month", period_dt.alias("period_dt"),
        to_pay.alias("days_to_pay"),
        flag(F.col("status") == K.PAID).alias("is_paid"),
        flag(F.col("status") == K.DELINQUENT).alias("is_delinquent"),
        flag(F.col("status") == K.PARTIAL).alias("is_partial"),
        rnd(F.col("amount_due") - F.col("amount_paid"), 2).alias("balance_owed"),
        flag(to_pay > F.lit(K.LATE_DAYS)).alias("late_flag"),
        quarter_label(period_dt).alias("quarter"),
        "name", "city", "unit_type")
