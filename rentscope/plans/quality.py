"""Data-quality checks that report each violation as a row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope import constants as K
from rentscope.sources.tables import Tables


def quality_bounds(tables: Tables) -> DataFrame:
    """Reported occupancy outside 0-100 and charges paid above the amount due."""
    occ = (tables.occupancy.filter((F.col("occupancy_rate") < 0) | (F.col("occupancy_rate") > 100))
           .select(F.lit("occupancy_range").alias("rule"), F.lit("occupancy_monthly").alias("table_name"),
                   F.col("occ_id").alias("row_key"), F.col("occupancy_rate").alias("value")))
    over = (tables.charges(F.col("amount_paid") > F.col("amount_due"))
            .select(F.lit("paid_over_due").alias("rule"), F.lit("rent_roll").alias("table_name"),
                    F.col("payment_id").alias("row_key"),
                    (F.col("amount_paid") - F.col("amount_due")).alias("value")))
    return occ.unionByName(over)


# (child table, child column, parent table, parent key) of every documented relationship.
RELATIONSHIPS = [
    ("rental_units", "property_id", "rental_properties", "property_id"),
    ("tenants", "unit_id", "rental_units", "unit_id"),
    ("rent_roll", "tenant_id", "tenants", "tenant_id"),
    ("rent_roll", "unit_id", "rental_units", "unit_id"),
    ("rent_roll", "property_id", "rental_properties", "property_id"),
    ("maintenance", "unit_id", "rental_units", "unit_id"),
    ("maintenance", "property_id", "rental_properties", "property_id"),
    ("occupancy_monthly", "property_id", "rental_properties", "property_id"),
]

_FRAMES = {"rental_properties": "properties", "rental_units": "units", "tenants": "tenants",
           "rent_roll": "rent_roll", "maintenance": "maintenance", "occupancy_monthly": "occupancy"}


# (check, relationship) of every check; while they are counted, values carry only its place in this list.
CHECKS = ([("repeated_key", name) for name in _FRAMES] + [("orphan", f"{child}.{column}") for child, column, _, _ in RELATIONSHIPS]
          + [("multi_active_lease", "tenants.unit_id")])


def quality_keys(tables: Tables) -> DataFrame:
    """Orphan references, keys held by several distinct rows, and units with several active leases.

    Identical repeated rows count once.  Each table is read and deduplicated
    once; its rows are expanded to one small row per checked value and one per
    relationship that may refer to them.  A single aggregation counts the
    values and tells which are known, so parents' keys need no join.
    """
    values = reduce(DataFrame.unionByName, [_checked_values(name, getattr(tables, field).distinct())
                                            for name, field in _FRAMES.items()])
    counts = values.groupBy("check", "key_value").agg(F.count_if(~F.col("known")).alias("n"), F.bool_or("known").alias("known"))
    names = F.array(*[F.struct(F.lit(check).alias("check_name"), F.lit(relationship).alias("relationship")) for check, relationship in CHECKS])
    orphan = F.col("check").isin([i for i, (check, _) in enumerate(CHECKS) if check == "orphan"])
    return (counts.filter(F.when(orphan, ~F.col("known")).otherwise(F.col("n") > 1))
            .select(names[F.col("check")].alias("names"), "key_value", "n").select("names.*", "key_value", "n"))


def _checked_values(name: str, rows: DataFrame) -> DataFrame:
    """One row per value of ``rows`` that takes part in a check, and per key that a relationship may refer to (``known``)."""
    def value(check: str, relationship: str, column: str, condition: Column, known: bool = False) -> Column:
        return F.when(condition, F.struct(F.lit(CHECKS.index((check, relationship))).alias("check"),
                                          F.col(column).cast("long").alias("key_value"), F.lit(known).alias("known")))

    checks = [value("repeated_key", name, rows.columns[0], F.lit(True))]
    for child, column, parent, key in RELATIONSHIPS:
        if child == name:
            checks.append(value("orphan", f"{child}.{column}", column, F.col(column).isNotNull()))
        if parent == name:
            checks.append(value("orphan", f"{child}.{column}", key, F.col(key).isNotNull(), known=True))
    if name == "tenants":
        checks.append(value("multi_active_lease", "tenants.unit_id", "unit_id", F.col("status") == K.LEASE_ACTIVE))
    return rows.select(F.explode(F.array(*checks)).alias("c")).filter(F.col("c").isNotNull()).select("c.*")
