"""Building blocks shared by several query families."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.columns import as_of_lit, days_between
from rentscope.sources.tables import Tables


def latest_month(tables: Tables) -> Column:
    """Greatest charge month, as a scalar subquery evaluated once per query."""
    return tables.rent_roll.select(F.max("period_month")).scalar()


def latest_month_charges(tables: Tables, condition: Column | None = None) -> DataFrame:
    """Distinct charges of the latest month (and meeting ``condition``), filtered before deduplication."""
    keep = F.col("period_month") == latest_month(tables)
    return tables.charges(keep if condition is None else keep & condition)


def unit_occupancy_rows(tables: Tables) -> DataFrame:
    """One row per unit with its active leases folded in.

    A unit with n active leases stands for max(n, 1) joined rows of
    "units left-joined to active leases".  Folding the leases per unit first
    turns every statistic over those joined rows into plain sums, so the
    property roll-ups need no distinct counts and partial aggregation absorbs
    a property that holds a large share of the units.
    """
    leases = (tables.active_leases()
              .groupBy("unit_id")
              .agg(F.count("*").alias("n_leases"),
                   F.count("monthly_rent").alias("n_rents"),
                   F.sum("monthly_rent").alias("rent_sum")))
    units = tables.units.select("unit_id", "property_id", "sqft", "market_rent")
    return (units.join(leases, "unit_id", "left")
            .withColumn("n_leases", F.coalesce("n_leases", F.lit(0)))
            .withColumn("n_rents", F.coalesce("n_rents", F.lit(0)))
            .withColumn("weight", F.greatest(F.col("n_leases"), F.lit(1))))


def unit_occupancy_sums(rows: DataFrame, *keys: str) -> DataFrame:
    """Sums over the joined unit x active-lease rows, grouped by ``keys``."""
    w = F.col("weight")
    return rows.groupBy(*keys).agg(
        F.count("*").alias("units_counted"),
        F.sum(w).alias("joined_rows"),
        F.sum(F.col("market_rent") * w).alias("market_sum"),
        F.sum(F.when(F.col("market_rent").isNotNull(), w)).alias("market_n"),
        F.sum("n_leases").alias("lease_rows"),
        F.sum("n_rents").alias("rent_n"),
        F.sum("rent_sum").alias("rent_sum"),
        F.sum(F.col("sqft").cast("long") * w).alias("sqft_sum"),
    )


def active_lease_rows(tables: Tables, as_of: date) -> DataFrame:
    """Active leases with unit and property (inner joins) and whole days to expiry."""
    leases = tables.active_leases().select(
        "tenant_id", "unit_id", "full_name", "lease_start", "lease_end", "monthly_rent", "status")
    units = tables.units.select("unit_id", "property_id", "unit_number", "unit_type")
    props = tables.properties.select("property_id", F.col("name").alias("property"), "city")
    return (leases.join(units, "unit_id").join(props, "property_id")
            .withColumn("days_to_expiry", days_between("lease_end", as_of_lit(as_of))))


def charge_rows(charges: DataFrame, tables: Tables) -> DataFrame:
    """Charges with their lease, unit and property (inner joins on the charge's keys)."""
    tenants = tables.tenants.select("tenant_id", F.col("full_name").alias("tenant"),
                                    "lease_start", "lease_end", "monthly_rent")
    units = tables.units.select("unit_id", "unit_number", "unit_type", "market_rent")
    props = tables.properties.select("property_id", F.col("name").alias("property"), "city")
    return (charges.join(tenants, "tenant_id").join(units, "unit_id").join(props, "property_id"))


def with_property(df: DataFrame, tables: Tables, how: str = "inner", name_as: str = "property",
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Attach the property name (and ``extra`` columns) to rows already grouped by property_id."""
    props = tables.properties.select("property_id", F.col("name").alias(name_as), *extra)
    return df.join(props, "property_id", how)
