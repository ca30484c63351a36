"""Reading a feed folder as a stream, and the per-batch upsert log used as a sink.

Upsert log: a stateful query in update mode emits, per micro-batch, the rows
whose aggregate changed.  Each batch is written to its own ``batch_id=N``
folder with overwrite, so a batch replayed after a failure rewrites the same
folder and nothing is lost or doubled.  The current table is, per key, the
row of the highest batch.

Compaction keeps reads short without deleting anything: it writes the
current rows as of batch N to ``<compacted>/upto=N``; readers then take the
newest snapshot and only the batches after it.  A query can compact its own
log every few batches (``compact_every``), right after writing the batch.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def feed_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet feed folder as a stream with a fixed schema (new files are picked up as they land)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_feed_stream(spark: SparkSession, base: str, table: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored feed ``<base>/<table>.parquet`` as a stream.

    A feed stored as a folder of files is followed as files land in it; a
    feed stored as a single file is picked out of ``base`` by its name.
    """
    path = f"{base.rstrip('/')}/{table}.parquet"
    if _is_folder(spark, path):
        return feed_stream(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return feed_stream(spark, base, schema, f"{table}.parquet", max_files_per_trigger)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def _log_schema(schema: StructType) -> StructType:
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType(), True)])


def create_upsert_log(spark: SparkSession, log_dir: str, schema: StructType) -> None:
    """Create the log folder up front, so a log that received no batch yet reads as empty."""
    spark.createDataFrame([], _log_schema(schema)).write.mode("append").partitionBy("batch_id").parquet(log_dir)


def upsert_log_writer(log_dir: str, compacted_dir: str | None = None, keys: Sequence[str] = (),
                      columns: Sequence[str] = (), compact_every: int = 0):
    """foreachBatch function writing each micro-batch's changed rows to its own batch folder.

    With ``compacted_dir`` and ``compact_every`` = k, every k-th batch also
    writes a snapshot of the current rows up to itself.  A batch replayed
    after a failure writes the same folder and the same snapshot again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir.rstrip('/')}/batch_id={batch_id}")
        if compacted_dir is not None and compact_every > 0 and (batch_id + 1) % compact_every == 0:
            compact_upsert_log(batch.sparkSession, log_dir, compacted_dir, keys, columns, upto=batch_id)
    return write


def _latest(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("row"))
    return latest.select(*keys, *[F.col(f"row.{c}").alias(c) for c in columns])


def read_upsert_log(spark: SparkSession, log_dir: str, keys: Sequence[str], columns: Sequence[str],
                    compacted_dir: str | None = None, schema: StructType | None = None,
                    before: int | None = None) -> DataFrame:
    """Current rows of an upsert log: per key, the row of the latest batch, or of the latest ``before`` a given batch.

    With ``compacted_dir``, the newest snapshot stands for every batch up to
    its own, and only later batches are read from the log.  With ``schema``
    (the rows' columns), a log without batches reads as empty.
    """
    reader = spark.read if schema is None else spark.read.schema(_log_schema(schema))
    log = reader.parquet(log_dir).select("batch_id", *keys, *columns)
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    if compacted_dir is None:
        return _latest(log, keys, columns)
    return _current(spark, log, compacted_dir, keys, columns, before)


def compact_upsert_log(spark: SparkSession, log_dir: str, compacted_dir: str, keys: Sequence[str],
                       columns: Sequence[str], upto: int | None = None) -> int:
    """Write the current rows as of batch ``upto`` (default: the latest written) as a snapshot.

    Returns the snapshot's batch id.  The snapshot is built from the newest
    earlier snapshot and the batches after it up to ``upto``; later batches
    are left for the next compaction, and rerunning writes the same
    snapshot partition again.
    """
    if upto is None:
        upto = spark.read.parquet(log_dir).agg(F.max("batch_id")).first()[0]
        if upto is None:
            return -1
    log = spark.read.parquet(log_dir).filter(F.col("batch_id") <= upto).select("batch_id", *keys, *columns)
    current = _current(spark, log, compacted_dir, keys, columns, before=upto)
    (current.withColumn("upto", F.lit(upto).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("upto").parquet(compacted_dir))
    return int(upto)


def _current(spark: SparkSession, log: DataFrame, compacted_dir: str, keys: Sequence[str],
             columns: Sequence[str], before: int | None = None) -> DataFrame:
    """Newest snapshot (older than batch ``before``, if given) plus the log batches after it,
    latest row per key."""
    schema = T.StructType(log.drop("batch_id").schema.fields + [T.StructField("upto", T.LongType(), True)])
    # The snapshot folder is created empty on first use, so reading it never fails.
    spark.createDataFrame([], schema).write.mode("append").partitionBy("upto").parquet(compacted_dir)
    snapshots = spark.read.schema(schema).parquet(compacted_dir)
    if before is not None:
        snapshots = snapshots.filter(F.col("upto") < before)
    upto = snapshots.select(F.max("upto")).scalar()
    newest = snapshots.filter(F.col("upto") == upto).select(F.col("upto").alias("batch_id"), *keys, *columns)
    later = log.filter(F.col("batch_id") > F.coalesce(upto, F.lit(-1)))
    return _latest(newest.unionByName(later), keys, columns)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an availableNow query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
