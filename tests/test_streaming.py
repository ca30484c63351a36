"""Streams over the posting and ticket feeds: restart safety and equality with batch results."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from rentscope.compare import diff_rows
from rentscope.sources import schemas
from rentscope.sources.tables import load_tables
from rentscope.streaming import feeds, postings, tickets


def split_feed(spark, source_df, folder, pieces):
    """Write a feed as ``pieces`` files in ingest order, one sub-folder per piece, as it would land."""
    # A test-sized feed: one ordering window over all rows is fine here.
    ordered = source_df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy("ingest_time", source_df.columns[0])))
    paths = []
    for i in range(1, pieces + 1):
        path = os.path.join(folder, f"piece-{i:03d}")
        ordered.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def land(paths, feed_dir, upto):
    """Move the first ``upto`` pieces' files into the feed folder (a new file landing)."""
    for path in paths[:upto]:
        for name in os.listdir(path):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(feed_dir, os.path.basename(path) + name)):
                os.link(os.path.join(path, name), os.path.join(feed_dir, os.path.basename(path) + name))


def rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_postings_ingest_survives_restart(spark, small):
    check_ingest_with_restarts(spark, small)


def test_postings_ingest_survives_restart_on_odd_tables(spark, odd):
    check_ingest_with_restarts(spark, odd)


def check_ingest_with_restarts(spark, folder):
    work = tempfile.mkdtemp(prefix="run-")
    source = load_tables(spark, folder).postings
    paths = split_feed(spark, source, os.path.join(work, "pieces"), 6)
    feed_dir = os.path.join(work, "feed")
    os.makedirs(feed_dir)
    out = os.path.join(work, "out")
    for upto in (2, 4, 6):
        land(paths, feed_dir, upto)
        feed = feeds.feed_stream(spark, feed_dir, schemas.POSTINGS, max_files_per_trigger=1)
        for q in postings.ingest_postings(feed, f"{out}/postings", f"{out}/quarantine", f"{out}/checkpoints"):
            feeds.run_to_completion(q)
    got = postings.read_postings(spark, f"{out}/postings")
    cols = schemas.POSTINGS.fieldNames()
    assert not diff_rows(rows(got, cols), rows(source.dropDuplicates(["posting_id"]), cols))
    assert spark.read.parquet(f"{out}/quarantine").count() == 0


def test_malformed_postings_go_to_quarantine(spark):
    work = tempfile.mkdtemp(prefix="run-")
    from datetime import datetime
    good = (1, 10, 100, 5, "payment", 25.0, None, datetime(2025, 1, 1), datetime(2025, 1, 2))
    unknown_type = (2, 11, 100, 5, "refund", 25.0, "card", datetime(2025, 1, 1), datetime(2025, 1, 2))
    missing = (3, None, 100, 5, "payment", 25.0, "card", datetime(2025, 1, 1), datetime(2025, 1, 2))
    spark.createDataFrame([good, good, unknown_type, missing], schemas.POSTINGS).coalesce(1).write.parquet(
        os.path.join(work, "feed"))
    feed = feeds.feed_stream(spark, os.path.join(work, "feed"), schemas.POSTINGS)
    for q in postings.ingest_postings(feed, f"{work}/postings", f"{work}/quarantine", f"{work}/ck"):
        feeds.run_to_completion(q)
    assert [r.posting_id for r in postings.read_postings(spark, f"{work}/postings").collect()] == [1]
    assert sorted(r.posting_id for r in spark.read.parquet(f"{work}/quarantine").collect()) == [2, 3]


def test_daily_receipts_stream_equals_batch_with_late_rows(spark, small):
    work = tempfile.mkdtemp(prefix="run-")
    source = load_tables(spark, small).postings
    paths = split_feed(spark, source, os.path.join(work, "pieces"), 5)
    feed_dir = os.path.join(work, "feed")
    os.makedirs(feed_dir)
    for upto in (3, 5):
        land(paths, feed_dir, upto)
        feed = feeds.feed_stream(spark, feed_dir, schemas.POSTINGS, max_files_per_trigger=1)
        feeds.run_to_completion(postings.daily_receipts_query(feed, f"{work}/log", f"{work}/ck"))
        if upto == 3:
            postings.compact_daily_receipts(spark, f"{work}/log", f"{work}/compacted")
    want = postings.daily_receipts_batch(source)
    cols = ["property_id", "receipt_date", "postings", "payments", "reversals", "net_receipts"]
    got = postings.read_daily_receipts(spark, f"{work}/log")
    assert not diff_rows(rows(got, cols), rows(want, cols))
    compacted = postings.read_daily_receipts(spark, f"{work}/log", f"{work}/compacted")
    assert not diff_rows(rows(compacted, cols), rows(want, cols))
    postings.compact_daily_receipts(spark, f"{work}/log", f"{work}/compacted")
    again = postings.read_daily_receipts(spark, f"{work}/log", f"{work}/compacted")
    assert not diff_rows(rows(again, cols), rows(want, cols))


def snapshot_batches(spark, folder):
    return sorted(r.upto for r in spark.read.parquet(folder).select("upto").distinct().collect())


def test_streams_compact_their_logs_every_few_batches(spark, small):
    work = tempfile.mkdtemp(prefix="run-")
    t = load_tables(spark, small)
    paths = split_feed(spark, t.postings, os.path.join(work, "pieces"), 5)
    feed_dir = os.path.join(work, "feed")
    os.makedirs(feed_dir)
    for upto in (3, 5):
        land(paths, feed_dir, upto)
        feed = feeds.feed_stream(spark, feed_dir, schemas.POSTINGS, max_files_per_trigger=1)
        feeds.run_to_completion(postings.daily_receipts_query(
            feed, f"{work}/log", f"{work}/ck", compacted_dir=f"{work}/compacted", compact_every=2))
    batches = sorted(int(n.split("=")[1]) for n in os.listdir(f"{work}/log") if n.startswith("batch_id="))
    assert snapshot_batches(spark, f"{work}/compacted") == [b for b in batches if (b + 1) % 2 == 0]
    cols = ["property_id", "receipt_date", "postings", "payments", "reversals", "net_receipts"]
    got = postings.read_daily_receipts(spark, f"{work}/log", f"{work}/compacted")
    assert not diff_rows(rows(got, cols), rows(postings.daily_receipts_batch(t.postings), cols))

    paths = split_feed(spark, t.ticket_updates, os.path.join(work, "ticket-pieces"), 4)
    feed_dir = os.path.join(work, "ticket-feed")
    os.makedirs(feed_dir)
    land(paths, feed_dir, 4)
    feed = feeds.feed_stream(spark, feed_dir, schemas.TICKET_UPDATES, max_files_per_trigger=1)
    feeds.run_to_completion(tickets.ticket_state_query(
        feed, f"{work}/tlog", f"{work}/tck", compacted_dir=f"{work}/tcompacted", compact_every=3))
    assert snapshot_batches(spark, f"{work}/tcompacted") == [2]
    got = tickets.read_ticket_state(spark, t.maintenance, f"{work}/tlog", f"{work}/tcompacted")
    cols = schemas.MAINTENANCE.fieldNames()
    assert not diff_rows(rows(got, cols), rows(tickets.merge_ticket_updates(t.maintenance, t.ticket_updates), cols))


def test_compacting_a_batch_again_gives_the_same_snapshot(spark, small):
    work = tempfile.mkdtemp(prefix="run-")
    t = load_tables(spark, small)
    paths = split_feed(spark, t.ticket_updates, os.path.join(work, "pieces"), 3)
    feed_dir = os.path.join(work, "feed")
    os.makedirs(feed_dir)
    land(paths, feed_dir, 3)
    feed = feeds.feed_stream(spark, feed_dir, schemas.TICKET_UPDATES, max_files_per_trigger=1)
    feeds.run_to_completion(tickets.ticket_state_query(feed, f"{work}/log", f"{work}/ck"))
    args = (f"{work}/log", f"{work}/compacted")
    tickets.compact_ticket_log(spark, *args, upto=1)
    first = spark.read.parquet(f"{work}/compacted").filter("upto = 1").drop("upto")
    first_rows = sorted(map(tuple, first.collect()))
    # A replayed batch compacts the same id again, now with its own snapshot already present.
    tickets.compact_ticket_log(spark, *args, upto=1)
    again = spark.read.parquet(f"{work}/compacted").filter("upto = 1").drop("upto")
    assert sorted(map(tuple, again.collect())) == first_rows
    assert tickets.compact_ticket_log(spark, *args) == 2


def test_ticket_merge_in_batches_equals_one_batch(spark, small):
    work = tempfile.mkdtemp(prefix="run-")
    t = load_tables(spark, small)
    paths = split_feed(spark, t.ticket_updates, os.path.join(work, "pieces"), 4)
    feed_dir = os.path.join(work, "feed")
    os.makedirs(feed_dir)
    for upto in (1, 3, 4, 4):
        land(paths, feed_dir, upto)
        feed = feeds.feed_stream(spark, feed_dir, schemas.TICKET_UPDATES, max_files_per_trigger=1)
        feeds.run_to_completion(tickets.ticket_state_query(feed, f"{work}/log", f"{work}/ck"))
        tickets.compact_ticket_log(spark, f"{work}/log", f"{work}/compacted")
    got = tickets.read_ticket_state(spark, t.maintenance, f"{work}/log", f"{work}/compacted")
    want = tickets.merge_ticket_updates(t.maintenance, t.ticket_updates)
    cols = schemas.MAINTENANCE.fieldNames()
    assert not diff_rows(rows(got, cols), rows(want, cols))
    assert got.count() == got.select("ticket_id").distinct().count()


def test_latest_image_wins_regardless_of_arrival(spark):
    from datetime import date, datetime
    snap = spark.createDataFrame(
        [(1, 10, 5, "HVAC", "Low", date(2025, 5, 1), None, 0.0, "Open")], schemas.MAINTENANCE)
    # Made-up change images: the close arrives after a later cost correction was ingested.
    updates = spark.createDataFrame([
        (2, 1, "update", 10, 5, "HVAC", "Low", date(2025, 5, 1), date(2025, 6, 3), 90.0, "Closed",
         datetime(2025, 6, 10), datetime(2025, 6, 10)),
        (1, 1, "close", 10, 5, "HVAC", "Low", date(2025, 5, 1), date(2025, 6, 3), 80.0, "Closed",
         datetime(2025, 6, 3), datetime(2025, 6, 20)),
        (3, 2, "open", 11, 5, None, "Urgent", date(2025, 6, 5), None, 0.0, "Open",
         datetime(2025, 6, 5), datetime(2025, 6, 5)),
    ], schemas.TICKET_UPDATES)
    state = {r.ticket_id: r for r in tickets.merge_ticket_updates(snap, updates).collect()}
    assert state[1].cost == 90.0 and state[1].status == "Closed"
    assert state[2].priority == "Urgent" and state[2].close_date is None


def test_stream_jobs_follow_feeds_stored_as_folders(spark, small):
    from rentscope import jobs
    work = tempfile.mkdtemp(prefix="run-")
    t = load_tables(spark, small)
    for name in schemas.ALL_TABLES:
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{work}/{name}.parquet")
    cols = ["property_id", "receipt_date", "postings", "payments", "reversals", "net_receipts"]
    got = jobs.daily_receipts_stream(spark, work)
    assert not diff_rows(rows(got, cols), rows(postings.daily_receipts_batch(t.postings), cols))
    cols = schemas.MAINTENANCE.fieldNames()
    got = jobs.ticket_state_merge(spark, work)
    assert not diff_rows(rows(got, cols), rows(tickets.merge_ticket_updates(t.maintenance, t.ticket_updates), cols))


def test_upsert_logs_without_batches_read_as_empty(spark):
    work = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{work}/feed")
    feed = feeds.feed_stream(spark, f"{work}/feed", schemas.POSTINGS)
    feeds.run_to_completion(postings.daily_receipts_query(feed, f"{work}/log", f"{work}/ck"))
    assert postings.read_daily_receipts(spark, f"{work}/log").count() == 0
    feed = feeds.feed_stream(spark, f"{work}/feed", schemas.TICKET_UPDATES)
    feeds.run_to_completion(tickets.ticket_state_query(feed, f"{work}/tlog", f"{work}/tck"))
    no_tickets = spark.createDataFrame([], schemas.MAINTENANCE)
    assert tickets.read_ticket_state(spark, no_tickets, f"{work}/tlog").count() == 0


def test_postings_out_of_ingest_order_are_all_kept(spark):
    """Made-up postings: a file lands hours after later ones, with a copy of a stored posting, across a restart."""
    from datetime import datetime
    work = tempfile.mkdtemp(prefix="run-")
    row = lambda i, hour: (i, 10 + i, 100, 5, "payment", 25.0, None, datetime(2025, 1, 1), datetime(2025, 1, 2, hour))
    os.makedirs(f"{work}/feed")
    for landed in ([row(1, 12), row(2, 13)], [row(3, 7), row(4, 8), row(1, 12)], [row(5, 20), row(3, 7)]):
        spark.createDataFrame(landed, schemas.POSTINGS).coalesce(1).write.mode("append").parquet(f"{work}/feed")
        feed = feeds.feed_stream(spark, f"{work}/feed", schemas.POSTINGS, max_files_per_trigger=1)
        for q in postings.ingest_postings(feed, f"{work}/postings", f"{work}/quarantine", f"{work}/ck"):
            feeds.run_to_completion(q)
    assert sorted(r.posting_id for r in postings.read_postings(spark, f"{work}/postings").collect()) == [1, 2, 3, 4, 5]


def test_receipts_count_very_late_postings_and_replayed_batches_once(spark):
    """Made-up postings: one lands a year late, in a batch that fails after its totals are written and runs again."""
    from datetime import datetime
    work = tempfile.mkdtemp(prefix="run-")
    row = lambda i, year, kind="payment", amount=25.0: (
        i, 10 + i, 100, 5, kind, amount, None, datetime(year, 1, 1, 12), datetime(2025, 1, 2, i))
    os.makedirs(f"{work}/feed")
    start = lambda: feeds.run_to_completion(postings.daily_receipts_query(
        feeds.feed_stream(spark, f"{work}/feed", schemas.POSTINGS), f"{work}/log", f"{work}/ck",
        compacted_dir=f"{work}/compacted", compact_every=1))
    for landed in ([row(1, 2025), row(2, 2024)], [row(3, 2024), row(1, 2025), row(4, 2025, "reversal", -5.0)]):
        spark.createDataFrame(landed, schemas.POSTINGS).coalesce(1).write.mode("append").parquet(f"{work}/feed")
        start()
    # Without its commit mark the last batch counts as unfinished.
    for name in ("1", ".1.crc"):
        os.replace(f"{work}/ck/commits/{name}", f"{work}/{name}-unfinished")
    start()
    for compacted in (None, f"{work}/compacted"):
        found = postings.read_daily_receipts(spark, f"{work}/log", compacted).collect()
        assert sorted((r.receipt_date.year, r.postings, r.payments, r.reversals, r.net_receipts) for r in found) == [
            (2024, 2, 50.0, 0.0, 50.0), (2025, 2, 25.0, -5.0, 20.0)]
