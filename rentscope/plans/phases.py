"""Batch phases that build and write whole groups of tables for one as-of date.

Each run writes its tables to folders of its own, ``<table>/as_of=<date>/run=<time>``
(charge-grain tables further by ``period_month``).  Spark marks a folder that was
written to the end, and readers take the newest marked one.  So a rerun replaces
all rows of the one before, also with none, and a failed run leaves the earlier
table readable.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import reduce
from typing import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import constants as K
from rentscope.plans import charts, collections, document, features, leasing, loss_to_lease, maintenance, portfolio
from rentscope.session import run_dir
from rentscope.sources.schemas import RENT_ROLL
from rentscope.sources.tables import CSV_OPTIONS, CSV_READ_OPTIONS, Tables, files_matching

Builder = Callable[[Tables, date], DataFrame]


def write_table(df: DataFrame, path: str, as_of: date, by_month: bool = False, fmt: str = "parquet") -> None:
    """Write this run's version of the table at ``path`` (Parquet, or header CSV with ``fmt='csv'``)."""
    run = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    writer = df.write.partitionBy(*["period_month"] * by_month)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.format(fmt).save(f"{_versions(path, as_of)}{run}")


def _versions(path: str, as_of: date) -> str:
    """What the folders of all versions for an as-of date start with."""
    return f"{path}/as_of={as_of.isoformat()}/run="


def read_written(spark: SparkSession, path: str, as_of: date, fmt: str = "parquet", schema=None) -> DataFrame:
    """The newest finished version of a written table for an as-of date.

    CSV tables need ``schema``, and so do tables split by month, which have no files when they have no rows.
    """
    finished = files_matching(spark, f"{_versions(path, as_of)}*/_SUCCESS")
    if not finished:
        raise ValueError(f"{path} has no finished run for {as_of}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    return reader.format(fmt).load(max(finished).removesuffix("/_SUCCESS"))


def with_shared_charges(tables: Tables) -> Tables:
    """Deduplicate the charges once, for phases that read them many times.

    The distinct charges are written as a Parquet table partitioned by
    period_month in a fresh folder under the shared checkpoint folder: that
    cuts the lineage, survives lost executors, and later reads keep column
    pruning and can skip to the months they filter on.  Published tables are
    already deduplicated and pass through.
    """
    if tables.deduplicated:
        return tables
    spark = tables.rent_roll.sparkSession
    path = run_dir(spark, "distinct-charges")
    tables.charges().write.partitionBy("period_month").parquet(path)
    charges = spark.read.schema(RENT_ROLL).parquet(path).select(*RENT_ROLL.fieldNames())
    return tables.with_frames(rent_roll=charges, deduplicated=True)


# Independent tables of a phase are written by this many concurrent Spark jobs.
CONCURRENT_WRITES = 4


def _write_all(spark: SparkSession, tables: Tables, out_dir: str, as_of: date,
               builders: Mapping[str, tuple[Builder, bool]], fmt: str = "parquet") -> dict[str, DataFrame]:
    """Write every table of a phase and return them as written; the jobs are submitted from a few
    threads so that small tables do not leave the cluster idle.  The first failure is raised."""
    from concurrent.futures import ThreadPoolExecutor

    def write(item):
        name, (build, by_month) = item
        rows = build(tables, as_of)
        write_table(rows, f"{out_dir}/{name}", as_of, by_month, fmt)
        return name, read_written(spark, f"{out_dir}/{name}", as_of, fmt, rows.schema)

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        return dict(pool.map(write, builders.items()))


FEATURE_TABLES: dict[str, tuple[Builder, bool]] = {
    "f_tenants": (lambda t, d: features.tenant_features(t, d), False),
    "f_units": (lambda t, d: features.unit_features(t, d), False),
    "f_maintenance": (lambda t, d: features.maintenance_feature_table(t, d), False),
    "f_property_kpis": (lambda t, d: features.property_scorecard(t), False),
    "f_rent_roll": (lambda t, d: features.charge_features(t), True),
}

REPORT_TABLES: dict[str, tuple[Builder, bool]] = {
    "a1_delinquency": (lambda t, d: collections.delinquency_detail(t), True),
    "a2_lease_expiration_summary": (lambda t, d: leasing.lease_expiration_summary(t, d), False),
    "a2_lease_expiration_detail": (lambda t, d: leasing.lease_expiration_detail(t, d), False),
    "a3_loss_to_lease": (lambda t, d: loss_to_lease.loss_to_lease_report(t), False),
    "a4_maintenance_cost": (lambda t, d: maintenance.maintenance_cost_detail(t), False),
    "a4_sla_breaches": (lambda t, d: maintenance.sla_breaches(t, d), False),
    "a5_ysr_by_property": (lambda t, d: collections.quarterly_revenue_by_property(t), False),
    "a5_ysr_portfolio": (lambda t, d: collections.quarterly_revenue_portfolio(t), False),
}

WORKBOOK_SHEETS: dict[str, tuple[Builder, bool]] = {
    "e1_exec_kpis": (lambda t, d: portfolio.exec_kpis(t), False),
    "e1_property_table": (lambda t, d: portfolio.exec_property_table(t), False),
    "e2_rent_roll": (lambda t, d: collections.rent_roll_sheet(t), False),
    "e3_lease_expiration": (lambda t, d: leasing.lease_expiration_sheet(t, d), False),
    "e4_delinquency": (lambda t, d: collections.delinquency_sheet(t), False),
    "e4_delinquency_summary": (lambda t, d: collections.delinquency_sheet_summary(t), False),
    "e5_ysr_monthly": (lambda t, d: collections.monthly_yield_sheet(t), False),
    "e6_maintenance": (lambda t, d: maintenance.maintenance_sheet(t), False),
    "e7_feature_insights": (lambda t, d: feature_insights(t), False),
}

CHART_DATASETS: dict[str, tuple[Builder, bool]] = {
    "c1_occupancy_ranked": (lambda t, d: charts.occupancy_ranked(t), False),
    "c2_ysr_trend": (lambda t, d: charts.ysr_trend(t), False),
    "c3_loss_to_lease_pivot": (lambda t, d: charts.loss_to_lease_pivot(t), False),
    "c4_risk_tier_share": (lambda t, d: charts.risk_tier_share(t, d), False),
    "c5_cost_by_category": (lambda t, d: charts.cost_by_category(t), False),
    "c6_sla_pivot": (lambda t, d: charts.sla_pivot(t, d), False),
    "c7_rent_comparison": (lambda t, d: charts.rent_comparison(t), False),
    "c8_unit_mix": (lambda t, d: charts.unit_mix(t), False),
    "c9_kpi_heatmap": (lambda t, d: charts.kpi_heatmap(t), False),
    "c10_delinquency_pivot": (lambda t, d: charts.delinquency_pivot(t), False),
}

DOCUMENT_TABLES: dict[str, tuple[Builder, bool]] = {
    "d2_property_table": (lambda t, d: portfolio.document_property_table(t), False),
    "d3_delinquency_top10": (lambda t, d: collections.delinquency_top10(t), False),
    "d4_lease_buckets": (lambda t, d: leasing.lease_buckets(t, d), False),
    "d5_maint_by_category": (lambda t, d: maintenance.maintenance_by_category(t), False),
}


def feature_insights(tables: Tables) -> DataFrame:
    """Feature insight sheet: scorecard columns with a grade colour band."""
    from rentscope.functions.columns import band

    return features.scorecard_rows(tables).select(
        "property_id", "name", "city", "occupancy_rate", "vacancy_rate", "avg_market_rent", "avg_actual_rent",
        "loss_to_lease_pct", "collection_rate_pct", "revenue_per_unit", "performance_score", "performance_grade",
        band("performance_grade", K.GRADE_BANDS).alias("grade_band"))


def feature_build(spark: SparkSession, tables: Tables, out_dir: str, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Build and write the five feature tables; returns the written scorecard."""
    tables = with_shared_charges(tables)
    written = _write_all(spark, tables, out_dir, as_of, FEATURE_TABLES)
    return written["f_property_kpis"].select("property_id", "name", "performance_score", "performance_grade")


def adhoc_reports(spark: SparkSession, tables: Tables, out_dir: str, as_of: date = K.DEFAULT_AS_OF,
                  fmt: str = "parquet") -> DataFrame:
    """Build and write the eight report tables (Parquet, or header CSV); returns the headline totals."""
    tables = with_shared_charges(tables)
    written = _write_all(spark, tables, out_dir, as_of, REPORT_TABLES, fmt)
    return document.totals_of(*[written[name] for name in (
        "a1_delinquency", "a2_lease_expiration_detail", "a3_loss_to_lease", "a4_maintenance_cost", "a4_sla_breaches", "a5_ysr_portfolio")])


def workbook_reports(spark: SparkSession, tables: Tables, out_dir: str, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Write the report sheets with their colour-band columns; returns one row per sheet."""
    tables = with_shared_charges(tables)
    return written_summary(_write_all(spark, tables, out_dir, as_of, WORKBOOK_SHEETS))


def chart_datasets(spark: SparkSession, tables: Tables, out_dir: str, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Write the ten chart datasets; returns one row per dataset."""
    tables = with_shared_charges(tables)
    return written_summary(_write_all(spark, tables, out_dir, as_of, CHART_DATASETS))


def kpi_document(spark: SparkSession, tables: Tables, out_dir: str, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Write the document tables; returns the headline statistics row."""
    tables = with_shared_charges(tables)
    _write_all(spark, tables, out_dir, as_of, DOCUMENT_TABLES)
    return document.portfolio_stats(tables, as_of)


def written_summary(written: Mapping[str, DataFrame]) -> DataFrame:
    """table_name and rows of each written table."""
    return reduce(DataFrame.unionByName, [table.agg(F.count("*").cast("long").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
                                          for name, table in written.items()])


# At most so many files hold a month of the charge table.
FILES_PER_MONTH = 16


def append_month(tables: Tables, target_dir: str, month: str | None) -> None:
    """Replace one period_month partition of the charge table (all months when ``month`` is None).

    Other months stay as they are and a rerun writes the same partition again.  A month that no longer has charges
    is left without rows.
    """
    rows = tables.charges(None if month is None else F.col("period_month") == month)
    if month is not None and rows.isEmpty():  # a partition overwrite only touches months that have rows
        rows.drop("period_month").write.mode("overwrite").parquet(f"{target_dir}/period_month={month}")
        return
    (rows.repartition("period_month", F.col("payment_id") % FILES_PER_MONTH).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("period_month").parquet(target_dir))


def charge_table_summary(spark: SparkSession, target_dir: str) -> DataFrame:
    """Per period_month of the charge table: charges and total amount due."""
    return spark.read.schema(RENT_ROLL).parquet(target_dir).groupBy("period_month").agg(
        F.count("*").cast("long").alias("charges"), F.sum("amount_due").alias("amount_due_total"))


PHASES = ["features", "reports", "workbook", "charts"]


def full_refresh(spark: SparkSession, tables: Tables, out_dir: str, as_of: date = K.DEFAULT_AS_OF,
                 phases: Mapping[str, Callable] | None = None, contents: str | None = None) -> DataFrame:
    """Run the phases in order for one as-of date, stopping at the first failure; resumable.

    A phase that completes records itself in ``out_dir/_phases``; a rerun
    skips phases already recorded for the same as-of date and the same table
    contents, and continues with the first missing one.  ``contents`` names a state of the tables;
    without it all their rows are hashed.  Returns phase, as_of and the run in which each phase completed.
    """
    import uuid

    steps = phases or {"features": feature_build, "reports": adhoc_reports,
                       "workbook": workbook_reports, "charts": chart_datasets}
    log = f"{out_dir}/_phases"
    tables = with_shared_charges(tables)
    contents = contents or _contents(tables)
    done = _completed_phases(spark, log, as_of, contents)
    run_id = uuid.uuid4().hex[:12]
    for phase, step in steps.items():
        if phase in done:
            continue
        step(spark, tables, f"{out_dir}/{phase}", as_of)
        marker = spark.createDataFrame([(phase, as_of.isoformat(), run_id, contents)], PHASE_LOG_SCHEMA)
        marker.write.mode("append").parquet(log)
    return (spark.read.schema(PHASE_LOG_SCHEMA).parquet(log)
            .filter((F.col("as_of") == as_of.isoformat()) & (F.col("contents") == contents))
            .groupBy("phase", "as_of").agg(F.min("run").alias("run")))


PHASE_LOG_SCHEMA = "phase string, as_of string, run string, contents string"


def _contents(tables: Tables) -> str:
    """A digest of the base tables' rows, whatever their order and files: per table, their number and sum of hashes."""
    frames = [tables.properties, tables.units, tables.tenants, tables.rent_roll, tables.maintenance, tables.occupancy]
    parts = [frame.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*frame.columns).cast("decimal(20,0)")).alias("hashes"))
             .select(F.lit(i).alias("i"), "n", "hashes") for i, frame in enumerate(frames)]
    return " ".join(f"{row.n}:{row.hashes}" for row in sorted(reduce(DataFrame.unionByName, parts).collect()))


def _completed_phases(spark: SparkSession, log: str, as_of: date, contents: str) -> set[str]:
    """Phases recorded as complete for ``as_of`` and these table contents (a handful of marker rows).

    The log folder is created empty on first use, so reading it never fails.
    """
    spark.createDataFrame([], PHASE_LOG_SCHEMA).write.mode("append").parquet(log)
    markers = spark.read.schema(PHASE_LOG_SCHEMA).parquet(log)
    rows = markers.filter((F.col("as_of") == as_of.isoformat()) & (F.col("contents") == contents)).select("phase").distinct().collect()
    return {r.phase for r in rows}
