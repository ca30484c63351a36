"""Ticket change feed merged into the maintenance snapshot (latest image wins)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentscope import constants as K
from rentscope.functions.columns import as_of_lit, days_between, sla_days
from rentscope.sources.schemas import MAINTENANCE, TICKET_UPDATES
from rentscope.streaming.feeds import compact_upsert_log, create_upsert_log, read_upsert_log, upsert_log_writer

TICKET_COLUMNS = MAINTENANCE.fieldNames()
_IMAGE = [c for c in TICKET_COLUMNS if c != "ticket_id"]


def _latest_image(updates: DataFrame) -> DataFrame:
    """Per ticket, the image with the latest update_time (tie: larger update_id).

    The maximum of (update_time, update_id, image) is order-free and
    idempotent, so batches may arrive late, repeated or in any grouping.
    """
    best = F.max(F.struct("update_time", "update_id", *_IMAGE)).alias("best")
    latest = updates.groupBy("ticket_id").agg(best)
    return latest.select("ticket_id", *[F.col(f"best.{c}").alias(c) for c in ["update_time", "update_id", *_IMAGE]])


def apply_images(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Snapshot rows without an update, plus the winning image of every updated ticket."""
    images = latest.select(*TICKET_COLUMNS)
    kept = snapshot.select(*TICKET_COLUMNS).join(images.select("ticket_id"), "ticket_id", "left_anti")
    return kept.unionByName(images)


def merge_ticket_updates(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Current state of every ticket, in one batch."""
    return apply_images(snapshot, _latest_image(updates))


def ticket_state_query(feed: DataFrame, log_dir: str, checkpoint_dir: str,
                       available_now: bool = True, compacted_dir: str | None = None,
                       compact_every: int = 0) -> StreamingQuery:
    """Start the streaming merge: the per-ticket latest image lives in the state store and every
    changed ticket is written to an upsert log; the checkpoint records progress through the feed.
    With ``compacted_dir``, every ``compact_every``-th batch also writes a log snapshot."""
    create_upsert_log(feed.sparkSession, log_dir, _LOG_SCHEMA)
    sink = upsert_log_writer(log_dir, compacted_dir, ["ticket_id"], _LOG_COLUMNS, compact_every)
    writer = (_latest_image(feed).writeStream.outputMode("update")
              .foreachBatch(sink).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


_LOG_COLUMNS = ["update_time", "update_id", *_IMAGE]
_LOG_SCHEMA = T.StructType([TICKET_UPDATES[c] for c in ["ticket_id", *_LOG_COLUMNS]])


def read_ticket_state(spark: SparkSession, snapshot: DataFrame, log_dir: str,
                      compacted_dir: str | None = None) -> DataFrame:
    latest = read_upsert_log(spark, log_dir, ["ticket_id"], _LOG_COLUMNS, compacted_dir, _LOG_SCHEMA)
    return apply_images(snapshot, latest)


def compact_ticket_log(spark: SparkSession, log_dir: str, compacted_dir: str, upto: int | None = None) -> int:
    return compact_upsert_log(spark, log_dir, compacted_dir, ["ticket_id"], _LOG_COLUMNS, upto)


def write_ticket_state(spark: SparkSession, snapshot: DataFrame, log_dir: str, out_dir: str) -> DataFrame:
    """Write the current state of every ticket as a table at ``out_dir`` and return it.

    Rerunning after more feed batches rewrites the table from the snapshot
    and the log, so the result depends only on the images seen, never on
    how often or in which batches they were applied.
    """
    read_ticket_state(spark, snapshot, log_dir).write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(MAINTENANCE).parquet(out_dir)


def breaching_open_tickets(tickets: DataFrame, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Open tickets past their priority's service-level days."""
    days_open = days_between(as_of_lit(as_of), "open_date")
    rows = tickets.filter(F.col("status") == K.TICKET_OPEN).select(
        "ticket_id", "property_id", "priority", "open_date", days_open.alias("days_open"),
        sla_days("priority").alias("sla_days"))
    return rows.filter(F.col("days_open") > F.col("sla_days"))


_UPDATE_COLUMNS = [c for c in TICKET_UPDATES.fieldNames() if c != "update_id"]


def keep_images_query(feed: DataFrame, log_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start storing every image of the change feed; a batch replayed after a failure replaces itself."""
    create_upsert_log(feed.sparkSession, log_dir, TICKET_UPDATES)
    writer = feed.writeStream.foreachBatch(upsert_log_writer(log_dir)).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_images(spark: SparkSession, log_dir: str) -> DataFrame:
    """The stored images, each once."""
    return read_upsert_log(spark, log_dir, ["update_id"], _UPDATE_COLUMNS, schema=TICKET_UPDATES)


_STATE = ["priority", "status", "close_date", "cost"]


def ticket_history(snapshot: DataFrame, images: DataFrame) -> DataFrame:
    """Every state of every ticket and the time it held, numbered from 1 per ticket.

    The snapshot row comes first and holds since before the feed (null
    valid_from); the images follow by update_time, then update_id.  Intervals are
    derived from the stored images, so a late image splits the interval it falls
    into, and neither arrival order nor repeated batches change the history.
    """
    first = snapshot.select("ticket_id", F.lit(None).cast("long").alias("update_id"),
                            F.lit(None).cast("timestamp").alias("valid_from"), *_STATE)
    later = images.select("ticket_id", "update_id", F.col("update_time").alias("valid_from"), *_STATE)
    in_order = Window.partitionBy("ticket_id").orderBy("valid_from", "update_id")
    return first.unionByName(later).select(
        "ticket_id", F.row_number().over(in_order).alias("version"), "update_id", "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
        F.lead(F.lit(1)).over(in_order).isNull().alias("is_current"), *_STATE)


def states_at(history: DataFrame, moment: Column) -> DataFrame:
    """The state each ticket was in at a moment; tickets that did not exist yet are left out."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.filter(begun & (F.col("is_current") | (F.col("valid_to") > moment)))


ALERT_COLUMNS = ["property_id", "priority", "open_date", "alert_date", "close_date"]
_ALERTS = T.StructType([*[MAINTENANCE[c] for c in ("ticket_id", "property_id", "priority", "open_date")],
                        T.StructField("alert_date", T.DateType()), MAINTENANCE["close_date"], T.StructField("raised", T.BooleanType())])


def due_alerts(state: DataFrame, from_day: date, to_day: date) -> DataFrame:
    """Tickets that pass their service level unresolved on one of these days."""
    alert = F.date_add("open_date", sla_days("priority") + 1)
    unresolved = F.col("close_date").isNull() | (F.col("close_date") >= F.col("alert_date"))
    return (state.withColumn("alert_date", alert).filter(F.col("alert_date").between(as_of_lit(from_day), as_of_lit(to_day)) & unresolved)
            .select("ticket_id", *ALERT_COLUMNS))


def update_alerts(state: DataFrame, log_dir: str, run: int, from_day: date, today: date) -> None:
    """Log what changed since the runs before: alerts to raise (new or with other details) and alerts to withdraw.

    To be called each day, and after late images: alerts come from the dates, so a ticket needs no new image for its
    own.  ``run`` numbers the calls; one repeated after a failure writes the same changes again.
    """
    spark = state.sparkSession
    create_upsert_log(spark, log_dir, _ALERTS)
    log = spark.read.schema(T.StructType([*_ALERTS.fields, T.StructField("batch_id", T.LongType())])).parquet(log_dir)
    earlier = log.filter(F.col("batch_id") < run).groupBy("ticket_id").agg(F.max_by(F.struct(*ALERT_COLUMNS, "raised"), "batch_id").alias("old"))
    now = due_alerts(state, from_day, today).select("ticket_id", F.struct(*ALERT_COLUMNS, F.lit(True).alias("raised")).alias("new"))
    both = now.join(earlier.filter("old.raised"), "ticket_id", "full_outer").filter(~F.col("new").eqNullSafe(F.col("old")))
    latest = F.coalesce("new", "old")
    (both.select("ticket_id", *[latest[c].alias(c) for c in ALERT_COLUMNS], F.col("new").isNotNull().alias("raised"))
     .write.mode("overwrite").parquet(f"{log_dir.rstrip('/')}/batch_id={run}"))


def read_alerts(spark: SparkSession, log_dir: str) -> DataFrame:
    """Alerts that are raised and not withdrawn."""
    current = read_upsert_log(spark, log_dir, ["ticket_id"], [*ALERT_COLUMNS, "raised"], schema=_ALERTS)
    return current.filter("raised").select("ticket_id", *ALERT_COLUMNS)
