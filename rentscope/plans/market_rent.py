"""Market rents compared with those of similar units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.columns import pct, safe_div
from rentscope.sources.tables import Tables

# A group's mean counts in full only when it rests on many more units than this.
PRIOR_UNITS = 20


def market_rent_benchmark(tables: Tables) -> DataFrame:
    """Per unit, the market rent that comparable units suggest, and its own rent's gap to it in percent.

    The estimate starts from the mean of all other priced units and moves to
    the means of ever closer groups: the same unit type, that type in the same
    city, and in the same property.  Each group weighs by its number of other
    priced units against PRIOR_UNITS, so small groups hardly move it.  A unit's
    own rent is taken out of every sum; sums are exact decimals, so nothing of it
    remains.

    Units are summed once per type and property; the wider groups are summed from
    that small table, which joins the units once.
    """
    total = F.sum(F.col("market_rent").cast("decimal(30,8)"))
    cities = tables.properties.select("property_id", F.lower(F.trim("city")).alias("city")).dropDuplicates(["property_id"])
    group = (tables.units.groupBy("unit_type", "property_id")
             .agg(total.alias("total"), F.count("market_rent").alias("n")).join(cities, "property_id", "left"))
    sums = F.struct(F.sum("total").cast("decimal(38,8)").alias("total"), F.sum("n").alias("n"))
    known = (group.withColumn("in_all", group.select(sums).scalar())
             .join(group.groupBy("unit_type").agg(sums.alias("in_type")), "unit_type", "left")
             .join(group.groupBy("unit_type", "city").agg(sums.alias("in_city")), ["unit_type", "city"], "left")
             .select(F.col("unit_type").alias("group_type"), F.col("property_id").alias("group_property"), "in_all",
                     "in_type", "in_city", F.struct("total", "n").alias("in_property")))
    units = tables.units.join(known, F.col("unit_type").eqNullSafe(F.col("group_type"))
                              & F.col("property_id").eqNullSafe(F.col("group_property")), "left")
    estimate = safe_div(_others("in_all", "total"), _others("in_all", "n"))
    for level in ["in_type", "in_city", "in_property"]:
        estimate = safe_div(_others(level, "total") + estimate * PRIOR_UNITS, _others(level, "n") + F.lit(PRIOR_UNITS))
    return (units.select("unit_id", "market_rent", estimate.alias("benchmark_rent"))
            .withColumn("gap_pct", pct(F.col("market_rent") - F.col("benchmark_rent"), "benchmark_rent")))


def _others(level: str, part: str) -> Column:
    """A group's sum of rents, or its number of priced units, without the unit itself; 0 for no group."""
    own = F.col("market_rent").cast("decimal(30,8)") if part == "total" else F.col("market_rent").isNotNull().cast("int")
    rest = F.col(f"{level}.{part}") - F.coalesce(own, F.lit(0))
    return F.coalesce(rest, F.lit(0)).cast("double")
