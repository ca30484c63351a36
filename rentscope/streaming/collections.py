"""Collection totals that postings add to as they arrive.

The store holds sums per property and charge month: ``due``, what the charges
come to, a folder per month; and ``received``, what each batch of postings
adds, a folder per batch.  A batch writes only the months that it touches, and
one replayed after a failure writes its own folder again, so nothing is lost
or counted twice.  Longer periods are added up from the months on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentscope.functions.columns import month_start, pct, quarter_label, rnd
from rentscope.sources.tables import Tables
from rentscope.streaming.postings import create_posting_store, store_new_postings

DUE = "property_id long, charges long, due decimal(38,8), period_month string"
RECEIVED = "property_id long, period_month string, received decimal(38,8), last_arrival timestamp, batch_id long"


def store_charges(tables: Tables, store_dir: str) -> None:
    """Store what the charges come to, in place of the same months' earlier sums."""
    sums = tables.charges().groupBy("property_id", "period_month").agg(
        F.count("*").alias("charges"), F.sum(F.col("amount_due").cast("decimal(28,8)")).alias("due"))
    (sums.repartition("period_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("period_month").parquet(f"{store_dir}/due"))


def apply_postings(tables: Tables, batch: DataFrame, batch_id: int, store_dir: str) -> None:
    """Add one batch of postings to the totals; those seen in other batches, or of unknown charges, add nothing."""
    new = store_new_postings(batch, batch_id, f"{store_dir}/postings")
    charges = tables.charges().select("payment_id", F.col("property_id").alias("of_property"), "period_month")
    sums = (new.groupBy("payment_id").agg(F.sum(F.col("amount").cast("decimal(28,8)")).alias("amount"), F.max("ingest_time").alias("arrival"))
            .join(charges, "payment_id").groupBy(F.col("of_property").alias("property_id"), "period_month")
            .agg(F.sum("amount").cast("decimal(38,8)").alias("received"), F.max("arrival").alias("last_arrival")))
    sums.write.mode("overwrite").parquet(f"{store_dir}/received/batch_id={batch_id}")


def collections_query(tables: Tables, feed: DataFrame, store_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start adding the posting feed to the totals in ``store_dir``."""
    spark = feed.sparkSession
    create_posting_store(spark, f"{store_dir}/postings")
    spark.createDataFrame([], RECEIVED).write.mode("append").partitionBy("batch_id").parquet(f"{store_dir}/received")
    writer = (feed.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda batch, batch_id: apply_postings(tables, batch, batch_id, store_dir)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_collections(spark: SparkSession, store_dir: str) -> DataFrame:
    """Totals per month, quarter and year, for each property and, with a null property_id, for the portfolio."""
    received = spark.read.schema(RECEIVED).parquet(f"{store_dir}/received").groupBy("property_id", "period_month").agg(
        F.sum("received").alias("received"), F.max("last_arrival").alias("last_arrival"))
    months = spark.read.schema(DUE).parquet(f"{store_dir}/due").join(received, ["property_id", "period_month"], "left")
    day = month_start("period_month")
    periods = F.array(*[F.struct(F.lit(grain).alias("grain"), period.alias("period")) for grain, period in
                        [("month", F.col("period_month")), ("quarter", quarter_label(day)), ("year", F.substring("period_month", 1, 4))]])
    rows = (months.select("*", F.inline(periods))
            .withColumn("property_id", F.explode(F.array("property_id", F.lit(None).cast("long")))))
    totals = rows.groupBy("grain", "period", "property_id").agg(
        F.sum("charges").alias("charges"), F.sum("due").alias("due"), F.coalesce(F.sum("received"), F.lit(0)).alias("received"),
        F.max("last_arrival").alias("last_arrival"))
    return totals.select("grain", "period", "property_id", "charges", rnd("due", 2).alias("due"), rnd("received", 2).alias("received"),
                         rnd(pct("received", "due"), 1).alias("collection_rate"), "last_arrival")
