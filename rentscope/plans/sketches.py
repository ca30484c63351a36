"""Approximate statistics over charges and tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.functions.columns import days_between, month_start
from rentscope.operators.sketches import approx_distinct, approx_quantiles
from rentscope.sources.tables import Tables


def distinct_payers_monthly(tables: Tables) -> DataFrame:
    """Estimated distinct tenants who paid something, per charge month (months with payers only).

    Repeated charge rows cannot change a distinct count, so the raw table is
    sketched directly without a deduplicating shuffle.
    """
    paying = tables.rent_roll.filter(F.col("amount_paid") > 0)
    return paying.groupBy("period_month").agg(approx_distinct("tenant_id").alias("payers_estimate"))


def days_to_pay_quantiles(tables: Tables) -> DataFrame:
    """Per property over paid charges: exact count, approximate median and 90th percentile of days to pay."""
    paid = (tables.charges(F.col("payment_date").isNotNull())
            .withColumn("days_to_pay", days_between("payment_date", month_start("period_month"))))
    s = paid.groupBy("property_id").agg(F.count("*").alias("paid_charges"),
                                        approx_quantiles("days_to_pay", [0.5, 0.9]).alias("q"))
    return s.select("property_id", F.col("paid_charges").cast("long"),
                    F.col("q")[0].cast("int").alias("p50_days"), F.col("q")[1].cast("int").alias("p90_days"))


def resolution_days_quantiles(tables: Tables) -> DataFrame:
    """Per ticket category over closed tickets: exact count, approximate median and 90th percentile."""
    closed = (tables.maintenance.filter(F.col("close_date").isNotNull())
              .withColumn("resolution_days", days_between("close_date", "open_date")))
    s = closed.groupBy("category").agg(F.count("*").alias("closed_tickets"),
                                       approx_quantiles("resolution_days", [0.5, 0.9]).alias("q"))
    return s.select("category", F.col("closed_tickets").cast("long"),
                    F.col("q")[0].cast("int").alias("p50_days"), F.col("q")[1].cast("int").alias("p90_days"))
