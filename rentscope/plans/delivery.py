"""Delivery of the ad-hoc reports as CSV, for readers outside Spark."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope import constants as K
from rentscope.plans.phases import CONCURRENT_WRITES, REPORT_TABLES, with_shared_charges
from rentscope.sources.tables import CSV_OPTIONS, CSV_READ_OPTIONS, Tables, put_in_place

# Delivered name: the report, the columns it is sorted by, and whether they ascend.
DELIVERED = {
    "adhoc1_delinquency": ("a1_delinquency", ["balance_owed"], False),
    "adhoc2_lease_expiration": ("a2_lease_expiration_summary", ["property", "expiry_bucket"], True),
    "adhoc2_lease_expiration_detail": ("a2_lease_expiration_detail", ["days_to_expiry"], True),
    "adhoc3_loss_to_lease": ("a3_loss_to_lease", ["annual_revenue_gap"], False),
    "adhoc4_maintenance_cost": ("a4_maintenance_cost", ["total_cost"], False),
    "adhoc4_sla_breaches": ("a4_sla_breaches", ["name", "priority"], True),
    "adhoc5_ysr_by_property": ("a5_ysr_by_property", ["property", "quarter"], True),
    "adhoc5_ysr_portfolio": ("a5_ysr_portfolio", ["quarter"], True),
}


def plain_number(amount: Column) -> Column:
    """The text of a number without an exponent, to four decimals; at least one is shown."""
    return F.regexp_replace(amount.cast("decimal(38,4)").cast("string"), r"(\.\d+?)0+$", "$1")


def deliver_reports(spark: SparkSession, tables: Tables, out_dir: str, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Write the eight reports as header CSV folders of fixed names, each in place of its earlier version.

    A report's files, taken by name, hold its rows in display order; a report
    without rows is a file with the header alone.  All reports are written aside first and then renamed, so a run
    that fails leaves the earlier delivery whole; what was replaced is kept under ``_replaced``.  Amounts are written
    in full, however large.  Returns report_name and data_rows.
    """
    tables = with_shared_charges(tables)
    run = uuid.uuid4().hex

    def write(name: str) -> tuple[str, T.StructType]:
        report, order, ascending = DELIVERED[name]
        rows = REPORT_TABLES[report][0](tables, as_of)
        plain = {c: plain_number(F.col(c)) for c, kind in rows.dtypes if kind == "double"}
        rows.orderBy(*order, ascending=ascending).withColumns(plain).write.options(**CSV_OPTIONS).csv(f"{out_dir}/_staged/{run}/{name}")
        return name, rows.schema

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        written = list(pool.map(write, DELIVERED))
    counts = []
    for name, schema in written:
        put_in_place(spark, f"{out_dir}/_staged/{run}/{name}", f"{out_dir}/{name}", f"{out_dir}/_replaced/{run}/{name}")
        rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(f"{out_dir}/{name}")
        counts.append(rows.agg(F.count("*").alias("data_rows")).select(F.lit(name).alias("report_name"), "data_rows"))
    return reduce(DataFrame.unionByName, counts)
