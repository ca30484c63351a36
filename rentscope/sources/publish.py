"""Publishing validated base tables and exporting them as CSV."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.sources import schemas
from rentscope.sources.tables import CSV_OPTIONS, CSV_READ_OPTIONS, Tables, files_matching, load_tables, table_path

CORRUPT = "_corrupt_record"
REJECTED = "_rejected"


def _read_raw(spark: SparkSession, base: str, name: str, fmt: str, suffix: str) -> DataFrame:
    """Read one table as its declared schema, marking rows whose values do not fit it.

    CSV rows that do not parse keep their text in _corrupt_record.  Parquet
    columns are cast to their declared types with ``try_cast``; a row with a
    present value that does not convert keeps its original values, as JSON
    text, in _corrupt_record.  Declared columns missing from the file are null.
    """
    schema = schemas.ALL_TABLES[name]
    path = table_path(base, name, suffix)
    if fmt == "csv":
        with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
        reader = (spark.read.schema(with_corrupt).options(**CSV_READ_OPTIONS).option("mode", "PERMISSIVE")
                  .option("columnNameOfCorruptRecord", CORRUPT))
        return reader.csv(path)
    source = spark.read.format(fmt).load(path)
    present = set(source.columns)
    columns, misfits = [], []
    for field in schema.fields:
        if field.name in present:
            converted = F.col(field.name).try_cast(field.dataType)
            misfits.append(F.col(field.name).isNotNull() & converted.isNull())
        else:
            converted = F.lit(None).cast(field.dataType)
        columns.append(converted.alias(field.name))
    misfit = reduce(lambda a, b: a | b, misfits, F.lit(False))
    original = F.to_json(F.struct(*[F.col(c) for c in source.columns]))
    return source.select(*columns, F.when(misfit, original).alias(CORRUPT))


# Published tables split by charge month, so month filters skip whole folders.
PARTITIONED_BY_MONTH = {"rent_roll"}


def _parse_once(spark: SparkSession, marked: DataFrame, name: str, intake: str) -> DataFrame:
    """Write parsed, marked rows once as typed Parquet split by ``_rejected``, and read them back.

    Parsing text is the costly step of a CSV source; the quarantine, the
    published table and the input count then read the intake table, and the
    split lets each read only its own half.
    """
    marked.write.mode("overwrite").partitionBy(REJECTED).parquet(intake)
    schema = T.StructType(schemas.ALL_TABLES[name].fields + [T.StructField(CORRUPT, T.StringType(), True),
                                                             T.StructField(REJECTED, T.BooleanType(), True)])
    return spark.read.schema(schema).parquet(intake)


def publish_base_tables(spark: SparkSession, source: str, out_dir: str, *, fmt: str = "parquet",
                        suffix: str = ".parquet") -> DataFrame:
    """Validate the six base tables and publish them as typed Parquet tables under ``out_dir``.

    Rows with a null key or values that do not fit the schema go to
    ``out_dir/_quarantine/<table>``; identical repeated rows are published once.
    A CSV source is parsed once, into ``out_dir/_intake/<table>``, and both
    outputs are taken from there.  Every output is written with overwrite, so
    a rerun after a stop gives the same tables.  Returns one row per table
    with rows_in, rows_published, rows_rejected and key_repeats, counted from
    the written tables.
    """
    counts = []
    for name in schemas.BASE_TABLES:
        key = schemas.key_column(name)
        raw = _read_raw(spark, source, name, fmt, suffix)
        raw = raw.withColumn(REJECTED, F.col(key).isNull() | F.col(CORRUPT).isNotNull())
        if fmt == "csv":
            raw = _parse_once(spark, raw, name, f"{out_dir}/_intake/{name}")
        bad = F.col(REJECTED)
        raw.filter(bad).drop(REJECTED).write.mode("overwrite").parquet(f"{out_dir}/_quarantine/{name}")
        published = raw.filter(~bad).drop(CORRUPT, REJECTED).distinct()
        writer = published.write.mode("overwrite")
        if name in PARTITIONED_BY_MONTH:
            writer = writer.partitionBy("period_month")
        writer.parquet(f"{out_dir}/{name}")
        counts.append((name, raw, key))
    rows = []
    for name, raw, key in counts:
        written = spark.read.schema(schemas.ALL_TABLES[name]).parquet(f"{out_dir}/{name}")
        rejected = spark.read.parquet(f"{out_dir}/_quarantine/{name}")
        repeats = written.groupBy(key).count().filter(F.col("count") > 1)
        rows.append(raw.agg(F.count("*").alias("rows_in")).select(
            F.lit(name).alias("table_name"), F.col("rows_in").cast("long"),
            written.select(F.count("*")).scalar().cast("long").alias("rows_published"),
            rejected.select(F.count("*")).scalar().cast("long").alias("rows_rejected"),
            repeats.select(F.count("*")).scalar().cast("long").alias("key_repeats")))
    return reduce(DataFrame.unionByName, rows)


def source_state(spark: SparkSession, source: str, *, fmt: str = "parquet", suffix: str = ".parquet") -> str:
    """A digest of the base tables' files, of their paths, sizes and times: it changes when a file does.

    No column is read, and only the number of files and a sum of hashes per table reach the driver.
    """
    parts = []
    for name in schemas.BASE_TABLES:
        stored = spark.read.schema(schemas.ALL_TABLES[name]).format(fmt).load(table_path(source, name, suffix))
        files = stored.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        parts.append(files.agg(F.count("*").alias("files"), F.sum(F.xxhash64(*files.columns).cast("decimal(20,0)")).alias("hashes"))
                     .select(F.lit(name).alias("name"), "files", "hashes"))
    state = F.array_join(F.array_sort(F.collect_list(F.concat_ws(":", "name", "files", "hashes"))), " ")
    return reduce(DataFrame.unionByName, parts).select(F.sha2(state, 256)).first()[0]


def publish_once(spark: SparkSession, source: str, out_dir: str, state: str) -> str:
    """Publish the base tables under ``out_dir/<state>``, unless an earlier run did so to the end; return that folder."""
    target = f"{out_dir}/{state}"
    if not files_matching(spark, f"{target}/{list(schemas.BASE_TABLES)[-1]}/_SUCCESS"):  # the last one written
        publish_base_tables(spark, source, target)
    return target


def load_published(spark: SparkSession, out_dir: str, feeds_from: str | None = None) -> Tables:
    """Tables published by ``publish_base_tables`` (repeats already dropped)."""
    tables = load_tables(spark, out_dir, suffix="", feeds=False, deduplicated=True)
    if feeds_from:
        feeds = load_tables(spark, feeds_from)
        tables = tables.with_frames(postings=feeds.postings, ticket_updates=feeds.ticket_updates,
                                    settlements=feeds.settlements)
    return tables


_BASE_FRAMES = {"rental_properties": "properties", "rental_units": "units", "tenants": "tenants",
                "rent_roll": "rent_roll", "maintenance": "maintenance", "occupancy_monthly": "occupancy"}


def export_csv(tables: Tables, out_dir: str) -> DataFrame:
    """Write each base table unchanged as a header CSV folder ``out_dir/<table>`` (overwriting).

    Returns table_name and rows_written (all rows, repeats included).
    """
    rows = []
    for name, field in _BASE_FRAMES.items():
        frame = getattr(tables, field)
        frame.write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{out_dir}/{name}")
        rows.append(frame.agg(F.count("*").cast("long").alias("rows_written"))
                    .select(F.lit(name).alias("table_name"), "rows_written"))
    return reduce(DataFrame.unionByName, rows)


def read_csv_export(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read an exported CSV folder back with the table's schema."""
    return spark.read.schema(schemas.ALL_TABLES[name]).options(**CSV_READ_OPTIONS).csv(f"{out_dir}/{name}")
