"""The base tables as a linked model of dimensions and facts, for desktop BI tools."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.sources.tables import CSV_OPTIONS, Tables, put_in_place

# Published table: the base table, its own key if it is a dimension, and its references to dimensions.
MODEL = {
    "dim_property": ("properties", "property_id", []),
    "dim_unit": ("units", "unit_id", ["property_id"]),
    "dim_lease": ("tenants", "tenant_id", ["unit_id"]),
    "fact_charge": ("rent_roll", None, ["tenant_id", "unit_id", "property_id"]),
    "fact_ticket": ("maintenance", None, ["unit_id", "property_id"]),
    "fact_occupancy": ("occupancy", None, ["property_id"]),
}
# References are named like the key they refer to.
DIMENSIONS = {key: field for field, key, _ in MODEL.values() if key}


def publish_bi_model(spark: SparkSession, tables: Tables, out_dir: str) -> DataFrame:
    """Write the model's six tables as header CSV folders, each in place of its earlier version.

    All tables are written aside first and then renamed, so a run that fails leaves the earlier model whole; what was
    replaced is kept under ``_replaced``.

    Each dimension gets one more member, 'Unknown'; references that are null or
    name no row of their dimension point to it, so joining a fact to its
    dimensions keeps every row.  Returns per table the rows published, without
    the unknown member, and the references that point to one.
    """
    unknown, run = unknown_keys(tables), uuid.uuid4().hex
    counts = {}
    for name, (field, key, references) in MODEL.items():
        rows = tables.charges() if field == "rent_roll" else getattr(tables, field).distinct()
        dangling = [F.count_if(F.col(c) == unknown[c]) for c in references]
        # Counted while they are written.  Nothing after this shuffles or sorts the rows, which could count some twice.
        counts[name] = Observation()
        linked = _linked(rows, references, tables, unknown).observe(
            counts[name], F.count("*").alias("published_rows"), sum(dangling, F.lit(0).cast("long")).alias("unknown_references"))
        if key:
            linked = linked.unionByName(_unknown_member(spark, rows.schema, [key, *references], unknown))
        linked.write.options(**CSV_OPTIONS).csv(f"{out_dir}/_staged/{run}/{name}")
    for name in MODEL:
        put_in_place(spark, f"{out_dir}/_staged/{run}/{name}", f"{out_dir}/{name}", f"{out_dir}/_replaced/{run}/{name}")
    summary = [(name, counted.get["published_rows"], counted.get["unknown_references"]) for name, counted in counts.items()]
    return spark.createDataFrame(summary, "table_name string, published_rows long, unknown_references long")


def unknown_keys(tables: Tables) -> dict[str, int]:
    """Per dimension key, a negative value below all keys and references in use."""
    used = [getattr(tables, field).select(*[c for c in DIMENSIONS if c in (key, *references)])
            for field, key, references in MODEL.values()]
    lowest = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), used)
              .agg(*[F.least(F.min(c), F.lit(0)).alias(c) for c in DIMENSIONS]).first())
    return {key: lowest[key] - 1 for key in DIMENSIONS}


def _linked(rows: DataFrame, references: list[str], tables: Tables, unknown: dict[str, int]) -> DataFrame:
    """Rows whose references all name a member of their dimension."""
    columns = rows.columns
    for column in references:
        members = getattr(tables, DIMENSIONS[column]).select(F.col(column).alias("member")).distinct()
        rows = (rows.join(members, F.col(column) == F.col("member"), "left")
                .withColumn(column, F.coalesce("member", F.lit(unknown[column]))).drop("member"))
    return rows.select(*columns)


def _unknown_member(spark: SparkSession, schema: T.StructType, keys: list[str], unknown: dict[str, int]) -> DataFrame:
    row = [unknown[f.name] if f.name in keys else "Unknown" if isinstance(f.dataType, T.StringType) else None
           for f in schema.fields]
    return spark.createDataFrame([tuple(row)], schema)
