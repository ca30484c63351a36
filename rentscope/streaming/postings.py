"""Cash-posting feed: deduplicated ingestion and daily receipts per property."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rentscope.functions.columns import utc_date
from rentscope.sources.schemas import POSTINGS
from rentscope.streaming.feeds import compact_upsert_log, create_upsert_log, read_upsert_log, upsert_log_writer

POSTING_TYPES = ("payment", "reversal")


def well_formed(frame: DataFrame) -> Column:
    """Every column but method present, and a known posting type."""
    required = [F.col(c).isNotNull() for c in POSTINGS.fieldNames() if c != "method"]
    return reduce(lambda a, b: a & b, required) & F.col("posting_type").isin(*POSTING_TYPES)


def ingest_postings(feed: DataFrame, target_dir: str, quarantine_dir: str, checkpoint_dir: str,
                    available_now: bool = True) -> list[StreamingQuery]:
    """Start the ingestion: well-formed, deduplicated postings to ``target_dir``; others to quarantine.

    Copies of a posting are identical, ingest time included.  So each batch is
    compared with the stored postings of its own ingest days only, and no
    posting is too late, in whatever order files land.  A batch replayed after
    a failure writes its own folder again, without looking at what it had
    written: nothing is lost or doubled.
    """
    ok = F.coalesce(well_formed(feed), F.lit(False))
    create_posting_store(feed.sparkSession, target_dir)

    def store(batch: DataFrame, batch_id: int) -> None:
        store_new_postings(batch, batch_id, target_dir)

    def start(writer: DataStreamWriter, name: str) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}")
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    return [start(feed.filter(ok).writeStream.foreachBatch(store), "postings"),
            start(feed.filter(~ok).writeStream.format("parquet").option("path", quarantine_dir), "quarantine")]


def create_posting_store(spark: SparkSession, target_dir: str) -> None:
    spark.createDataFrame([], STORED_POSTINGS).write.mode("append").partitionBy("batch_id", "ingest_month").parquet(target_dir)


def store_new_postings(batch: DataFrame, batch_id: int, target_dir: str) -> DataFrame:
    """Store the batch's postings that no other batch has stored, in a folder of the batch's own; return them.

    The folder is split by ingest month, and sorted by day: a backlog of years makes few files, and the files'
    ranges of days still keep a later batch from reading more than its own days.
    """
    day = utc_date("ingest_time")
    days = [row[0] for row in batch.select(day).distinct().collect()]  # one value a day
    rows = batch.dropDuplicates(["posting_id"]).withColumns({"ingest_date": day, "ingest_month": F.date_format(day, "yyyy-MM")})
    months = sorted({f"{d:%Y-%m}" for d in days})
    stored = (_stored_postings(batch.sparkSession, target_dir)
              .filter((F.col("batch_id") != batch_id) & F.col("ingest_month").isin(months) & F.col("ingest_date").isin(days)))
    (rows.join(stored.select("posting_id"), "posting_id", "left_anti").hint("rebalance", F.col("ingest_month"))
     .sortWithinPartitions("ingest_month", "ingest_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("ingest_month")
     .parquet(f"{target_dir.rstrip('/')}/batch_id={batch_id}"))
    return _stored_postings(batch.sparkSession, target_dir).filter(F.col("batch_id") == batch_id)


STORED_POSTINGS = T.StructType([*POSTINGS.fields, T.StructField("ingest_date", T.DateType()),
                                T.StructField("batch_id", T.LongType()), T.StructField("ingest_month", T.StringType())])


def _stored_postings(spark: SparkSession, target_dir: str) -> DataFrame:
    return spark.read.schema(STORED_POSTINGS).parquet(target_dir)


def read_postings(spark: SparkSession, target_dir: str) -> DataFrame:
    return _stored_postings(spark, target_dir).select(*POSTINGS.fieldNames())


RECEIPT_KEYS = ["property_id", "receipt_date"]
RECEIPT_COLUMNS = ["postings", "payments", "reversals", "net_receipts"]
RECEIPT_SCHEMA = T.StructType([T.StructField("property_id", T.LongType()), T.StructField("receipt_date", T.DateType()),
                               T.StructField("postings", T.LongType()), T.StructField("payments", T.DoubleType()),
                               T.StructField("reversals", T.DoubleType()),
                               T.StructField("net_receipts", T.DoubleType())])


def daily_receipts_query(feed: DataFrame, log_dir: str, checkpoint_dir: str,
                         available_now: bool = True, compacted_dir: str | None = None,
                         compact_every: int = 0) -> StreamingQuery:
    """Start the daily receipts aggregation, kept current in an upsert log.

    Each batch adds its new postings to the totals of their days.  What was counted before is looked up among the
    stored postings of the same ingest days, so a posting counts in its own day however late it lands, a backlog
    can be taken in steps and in any order, and no state is held between batches.  A batch replayed after a failure
    starts from the totals before it, so it counts once.
    With ``compacted_dir``, every ``compact_every``-th batch also writes a snapshot for readers to start from.
    """
    spark = feed.sparkSession
    seen_dir = f"{log_dir.rstrip('/')}/_postings"  # readers of the log pass over names that start so
    create_upsert_log(spark, log_dir, RECEIPT_SCHEMA)
    create_posting_store(spark, seen_dir)
    sink = upsert_log_writer(log_dir, compacted_dir, RECEIPT_KEYS, RECEIPT_COLUMNS, compact_every)

    def add(batch: DataFrame, batch_id: int) -> None:
        added = _daily_sums(store_new_postings(batch, batch_id, seen_dir))
        earlier = read_upsert_log(batch.sparkSession, log_dir, RECEIPT_KEYS, RECEIPT_COLUMNS, compacted_dir,
                                  RECEIPT_SCHEMA, before=batch_id)
        totals = (added.withColumn("changed", F.lit(True)).unionByName(earlier.withColumn("changed", F.lit(False)))
                  .groupBy(*RECEIPT_KEYS).agg(*[F.sum(c).alias(c) for c in RECEIPT_COLUMNS], F.max("changed").alias("changed")))
        sink(totals.filter("changed").drop("changed"), batch_id)

    writer = feed.filter(well_formed(feed)).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_daily_receipts(spark: SparkSession, log_dir: str, compacted_dir: str | None = None) -> DataFrame:
    return read_upsert_log(spark, log_dir, RECEIPT_KEYS, RECEIPT_COLUMNS, compacted_dir, RECEIPT_SCHEMA)


def compact_daily_receipts(spark: SparkSession, log_dir: str, compacted_dir: str, upto: int | None = None) -> int:
    return compact_upsert_log(spark, log_dir, compacted_dir, RECEIPT_KEYS, RECEIPT_COLUMNS, upto)


def daily_receipts_batch(postings: DataFrame) -> DataFrame:
    """The same daily receipts computed in one batch."""
    return _daily_sums(postings.dropDuplicates(["posting_id"]))


def _daily_sums(postings: DataFrame) -> DataFrame:
    amount = F.col("amount")
    sums = postings.groupBy("property_id", utc_date("event_time").alias("receipt_date")).agg(
        F.count("*").alias("postings"),
        F.coalesce(F.sum(F.when(F.col("posting_type") == "payment", amount)), F.lit(0.0)).alias("payments"),
        F.coalesce(F.sum(F.when(F.col("posting_type") == "reversal", amount)), F.lit(0.0)).alias("reversals"))
    return sums.withColumn("net_receipts", F.col("payments") + F.col("reversals"))
