"""Lease data for outside analysts, without names, dates or ids, and with no lease that stands out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.functions.columns import rnd
from rentscope.sources.tables import Tables

# Attributes shown at each level of detail, from the first on.
LEVELS = [("city", "property_type", "unit_type", "start_year"), ("property_type", "unit_type", "start_year"),
          ("unit_type", "start_year"), ("unit_type",)]


def detail_levels(leases: DataFrame, k: int) -> DataFrame:
    """Per combination of attributes, the most detailed level at which its leases can be published, or null.

    Combinations are counted once.  Level by level, those not yet published are put together by the attributes that
    the level shows, and groups of ``k`` or more leases are published.
    """
    groups = leases.groupBy(*LEVELS[0]).agg(F.count("*").alias("n")).withColumn("detail_level", F.lit(None).cast("int"))
    for level, shown in enumerate(LEVELS, 1):
        waiting = F.sum(F.when(F.col("detail_level").isNull(), F.col("n"))).over(Window.partitionBy(*shown))
        groups = groups.withColumn("detail_level", F.coalesce("detail_level", F.when(waiting >= k, F.lit(level))))
    return groups.drop("n")


def release_leases(spark: SparkSession, tables: Tables, out_dir: str, k: int = 10) -> DataFrame:
    """Write the leases that can be published to ``out_dir/leases`` and the number withheld to ``out_dir/withheld``.

    Leases of unknown units or properties are withheld.  Rows are sorted by what they show, so that their order tells
    nothing else.  Returns the published leases.
    """
    units = tables.units.select("unit_id", "property_id", "unit_type")
    properties = tables.properties.select("property_id", F.lower(F.trim("city")).alias("city"), "property_type", F.lit(True).alias("known"))
    leases = (tables.tenants.select("unit_id", F.year("lease_start").alias("start_year"), "monthly_rent")
              .join(units, "unit_id", "left").join(properties, "property_id", "left")
              .select(*LEVELS[0], rnd("monthly_rent", -2).alias("monthly_rent"), "known"))
    levels = detail_levels(leases.filter("known"), k).select(F.struct(*LEVELS[0]).alias("_group"), "detail_level")
    group = F.when(F.col("known"), F.struct(*LEVELS[0]))
    judged = leases.join(levels, group.eqNullSafe(F.col("_group")), "left")
    shown = [F.when(F.col("detail_level") <= sum(name in level for level in LEVELS), F.col(name)).alias(name) for name in LEVELS[0]]
    published = judged.filter(F.col("detail_level").isNotNull()).select("detail_level", *shown, "monthly_rent")
    published.orderBy(*published.columns).write.mode("overwrite").parquet(f"{out_dir}/leases")
    released = spark.read.schema(published.schema).parquet(f"{out_dir}/leases")
    withheld = tables.tenants.count() - released.count()  # both from the files' footers
    spark.range(1).select(F.lit(withheld).alias("leases")).write.mode("overwrite").parquet(f"{out_dir}/withheld")
    return released
