"""Lease-expiry pipeline: active leases by whole days to expiry as of a date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope import constants as K
from rentscope.functions.columns import as_of_lit, band, count_where, days_between, expiry_bucket, pct, rnd
from rentscope.plans.common import active_lease_rows
from rentscope.sources.tables import Tables


def lease_expiry_wide(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Per property: leases already expired, expiring in 0-30, 31-60, 61-90 days, and rent at risk.

    The rent at risk includes expired leases; the three windows do not.
    """
    d = F.col("days_to_expiry")
    s = active_lease_rows(tables, as_of).groupBy("property_id", "property").agg(
        count_where(d < 0).alias("already_expired"),
        count_where(d.between(0, 30)).alias("expiring_30d"),
        count_where(d.between(31, 60)).alias("expiring_60d"),
        count_where(d.between(61, 90)).alias("expiring_90d"),
        F.sum(F.when(d <= 90, F.col("monthly_rent"))).alias("at_risk"))
    return s.select("property_id", "property", *[F.col(c).cast("long") for c in
                    ("already_expired", "expiring_30d", "expiring_60d", "expiring_90d")],
                    rnd(F.col("at_risk"), 0).alias("at_risk_revenue"))


def upcoming_renewals(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Active leases ending within 0 to 90 days."""
    rows = active_lease_rows(tables, as_of).filter(F.col("days_to_expiry").between(0, 90))
    return rows.select("tenant_id", "property", "unit_number", "unit_type", F.col("full_name").alias("tenant"),
                       "lease_start", "lease_end", F.col("days_to_expiry").cast("int"), "monthly_rent", "status")


def _expiring_or_expired(tables: Tables, as_of: date) -> DataFrame:
    rows = active_lease_rows(tables, as_of).filter(F.col("days_to_expiry") <= 90)
    return rows.withColumn("expiry_bucket", expiry_bucket("days_to_expiry", with_far_bucket=False))


def lease_expiration_summary(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Per property and expiry bucket: leases and rent at risk (expired leases included)."""
    s = _expiring_or_expired(tables, as_of).groupBy("property_id", "property", "expiry_bucket").agg(
        F.count("*").alias("units_expiring"), F.sum("monthly_rent").alias("rent"))
    return s.select("property_id", "property", "expiry_bucket", F.col("units_expiring").cast("long"),
                    rnd(F.col("rent"), 0).alias("revenue_at_risk"))


def lease_expiration_detail(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Active leases already ended or ending within 90 days, with bucket and days to expiry."""
    return _expiring_or_expired(tables, as_of).select(
        "tenant_id", "property", "city", F.col("full_name").alias("tenant"), "unit_number", "unit_type",
        "monthly_rent", "lease_end", F.col("days_to_expiry").cast("int"), "expiry_bucket", "status")


def lease_expiration_sheet(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Lease expiration sheet: the expiration detail with a bucket colour band."""
    return lease_expiration_detail(tables, as_of).withColumn(
        "bucket_band", band("expiry_bucket", K.BUCKET_BANDS))


def lease_buckets(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Portfolio counts of active leases ending in 0-30, 31-60, 61-90 days and rent at risk (no joins)."""
    d = days_between("lease_end", as_of_lit(as_of))
    s = tables.active_leases().select(d.alias("d"), "monthly_rent").agg(
        count_where(F.col("d").between(0, 30)).alias("d30"),
        count_where(F.col("d").between(31, 60)).alias("d60"),
        count_where(F.col("d").between(61, 90)).alias("d90"),
        F.sum(F.when(F.col("d").between(0, 90), F.col("monthly_rent"))).alias("at_risk"))
    return s.select(*[F.col(c).cast("long") for c in ("d30", "d60", "d90")],
                    F.coalesce(rnd(F.col("at_risk"), 0), F.lit(0.0)).alias("at_risk"))


def lease_report_with_risk(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Lease expiration list with each tenant's delinquency risk score and tier.

    Only the charges of the listed tenants are aggregated: the charge table is
    semi-joined to the (small) list before the per-tenant aggregation.
    """
    from rentscope.plans.features import payment_behaviour

    detail = lease_expiration_detail(tables, as_of)
    listed = tables.with_frames(
        rent_roll=tables.rent_roll.join(detail.select("tenant_id"), "tenant_id", "left_semi"))
    risk = payment_behaviour(listed).select("tenant_id", "delinquency_risk_score", "risk_tier")
    return detail.join(risk, "tenant_id", "left").select(
        "tenant_id", "property", "tenant", "unit_number", "lease_end", "days_to_expiry", "expiry_bucket",
        "monthly_rent", "delinquency_risk_score", "risk_tier")


def unit_turnover(tables: Tables) -> DataFrame:
    """Gaps between consecutive leases of each unit, summarised per property.

    Leases of a unit are ordered by start (ties by tenant_id) and each is
    paired with the next with ``lead`` over a window per unit, so a window
    holds one unit's lease chain.  gap_days = next start - this end
    (negative when the leases overlap).  Per property of the unit:
    turnovers (pairs), mean_gap_days, max_gap_days and overlapping pairs.
    Leases without a unit belong to no chain and are left out before the
    window, so they never gather in one window partition.
    """
    chain = Window.partitionBy("unit_id").orderBy("lease_start", "tenant_id")
    leases = tables.tenants.filter(F.col("unit_id").isNotNull()).select(
        "unit_id", "tenant_id", "lease_start", "lease_end")
    pairs = (leases.withColumn("next_start", F.lead("lease_start").over(chain))
             .filter(F.col("next_start").isNotNull())
             .withColumn("gap_days", days_between("next_start", "lease_end")))
    units = tables.units.select("unit_id", "property_id")
    s = pairs.join(units, "unit_id").groupBy("property_id").agg(
        F.count("*").alias("turnovers"), F.avg("gap_days").alias("mean_gap"), F.max("gap_days").alias("max_gap"),
        count_where(F.col("gap_days") < 0).alias("overlapping"))
    return s.select("property_id", F.col("turnovers").cast("long"), rnd(F.col("mean_gap"), 1).alias("mean_gap_days"),
                    F.col("max_gap").cast("int").alias("max_gap_days"), F.col("overlapping").cast("long"))


def lease_rent_change(tables: Tables) -> DataFrame:
    """Rent change from each lease to the next lease of the same unit, per property and unit type.

    A unit's leases are ordered by start (ties by tenant_id, then rent) in one
    window per unit; exact repeats of a lease sit next to each other there
    and count once, and ``lead`` pairs each lease with the next.  Pairs where
    either rent is unknown are left out.  change = next rent - rent,
    change_pct = change / rent * 100 (no percentage when the rent is 0).
    Per property and unit type of the unit: pairs, mean_change,
    mean_change_pct, increases and decreases.
    """
    chain = Window.partitionBy("unit_id").orderBy("lease_start", "tenant_id", "monthly_rent")
    lease = F.struct("tenant_id", "lease_start", "monthly_rent")
    leases = (tables.tenants.filter(F.col("unit_id").isNotNull())
              .select("unit_id", "tenant_id", "lease_start", "monthly_rent")
              .withColumn("repeat", F.lag(lease).over(chain).eqNullSafe(lease))
              .filter(~F.col("repeat")))
    pairs = (leases.withColumn("next_rent", F.lead("monthly_rent").over(chain))
             .filter(F.col("monthly_rent").isNotNull() & F.col("next_rent").isNotNull())
             .select("unit_id", (F.col("next_rent") - F.col("monthly_rent")).alias("change"),
                     pct(F.col("next_rent") - F.col("monthly_rent"), "monthly_rent").alias("change_pct")))
    units = tables.units.select("unit_id", "property_id", "unit_type")
    s = pairs.join(units, "unit_id").groupBy("property_id", "unit_type").agg(
        F.count("*").alias("pairs"), F.avg("change").alias("mean_change"), F.avg("change_pct").alias("mean_pct"),
        count_where(F.col("change") > 0).alias("increases"), count_where(F.col("change") < 0).alias("decreases"))
    return s.select("property_id", "unit_type", F.col("pairs").cast("long"),
                    rnd(F.col("mean_change"), 2).alias("mean_change"), rnd(F.col("mean_pct"), 2).alias("mean_change_pct"),
                    F.col("increases").cast("long"), F.col("decreases").cast("long"))
