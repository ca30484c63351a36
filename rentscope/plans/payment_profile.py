"""How many tenants pay, and how fast, over rolling periods, from a stored summary per property and month.

A summary holds a sketch of who paid (HLL) and one of the days they took
(KLL).  Both merge, so any span of months is answered from the summaries
without reading the charges again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.columns import days_between, month_start, month_text
from rentscope.operators.sketches import HLL_LG_K
from rentscope.sources.tables import Tables

# Rank errors of quantiles stay below 0.4 %, also after merging; up to so many values are kept exactly.
KLL_K = 800
MONTHS = 12
QUANTILES = {"p50_days": 0.5, "p90_days": 0.9}


def monthly_summaries(tables: Tables) -> DataFrame:
    """Per property and charge month: sketches of the tenants who paid and of the days to pay, null where none did."""
    paid = F.col("payment_date").isNotNull()
    days = days_between("payment_date", month_start("period_month")).cast("long")
    return tables.charges().groupBy("property_id", "period_month").agg(
        F.hll_sketch_agg(F.when(F.col("amount_paid") > 0, F.col("tenant_id")), HLL_LG_K).alias("payers"),
        F.kll_sketch_agg_bigint(F.when(paid, days), KLL_K).alias("days"))


def rolling_profile(summaries: DataFrame, months: int = MONTHS) -> DataFrame:
    """Payers and days to pay over so many months up to each month with charges, per property and for the portfolio.

    Summaries go to each later month that they count for and are merged there, partially before the shuffle.
    """
    month = month_start("period_month")
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")
    spread = (summaries.select(F.explode(F.array("property_id", F.lit(None).cast("long"))).alias("property_id"), month.alias("month"), "payers", "days")
              .select("*", ahead).withColumn("month", F.add_months("month", F.col("ahead"))))
    merged = spread.groupBy("property_id", "month").agg(
        F.hll_union_agg("payers").alias("payers"), F.kll_merge_agg_bigint("days").alias("days"), F.min("ahead").alias("own"))
    paid = F.kll_sketch_get_n_bigint("days")
    quantiles = [F.when(paid > 0, F.kll_sketch_get_quantile_bigint("days", F.lit(q))).cast("int").alias(name)
                 for name, q in QUANTILES.items()]
    return merged.filter("own = 0").select(
        "property_id", month_text("month").alias("period_month"), F.round(F.hll_sketch_estimate("payers")).cast("long").alias("payers"),
        paid.alias("paid_charges"), *quantiles)


def rolling_payment_profile(spark: SparkSession, tables: Tables, out_dir: str) -> DataFrame:
    """Store the monthly summaries at ``out_dir/summaries`` and answer the rolling periods from them."""
    summaries = monthly_summaries(tables)
    summaries.write.mode("overwrite").partitionBy("period_month").parquet(f"{out_dir}/summaries")
    return rolling_profile(spark.read.schema(summaries.schema).parquet(f"{out_dir}/summaries"))
