"""Tables written for readers outside Spark, the market-rent benchmark and the ticket history."""

import os
import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rentscope import jobs
from rentscope.compare import diff_rows
from rentscope.plans import bi_model, delivery, market_rent, phases
from rentscope.sources import publish, schemas
from rentscope.sources.tables import CSV_READ_OPTIONS, load_tables
from rentscope.streaming import tickets

from helpers import frame, tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def csv_lines(folder):
    files = sorted(f for f in os.listdir(folder) if f.endswith(".csv"))
    return [line for f in files for line in open(os.path.join(folder, f)).read().splitlines()]


def test_reports_are_delivered_in_order_and_replaced_by_empty_ones(spark, small):
    out, t = tempfile.mkdtemp(prefix="run-"), load_tables(spark, small)
    counts = {r.report_name: r.data_rows for r in delivery.deliver_reports(spark, t, out).collect()}
    assert counts.keys() == delivery.DELIVERED.keys() and counts["adhoc1_delinquency"] > 0
    for name, (report, order, ascending) in delivery.DELIVERED.items():
        want = phases.REPORT_TABLES[report][0](t, date(2025, 7, 1))
        back = spark.read.schema(want.schema).options(**CSV_READ_OPTIONS).csv(f"{out}/{name}")
        assert not diff_rows(rows(back), rows(want)), name
        values = [tuple(r) for r in back.select(*order).collect() if None not in r]
        assert values == sorted(values, reverse=not ascending), name
    nothing = t.with_frames(rent_roll=t.rent_roll.withColumns({"status": F.lit("Paid"), "amount_paid": F.col("amount_due")}))
    counts = {r.report_name: r.data_rows for r in delivery.deliver_reports(spark, nothing, out).collect()}
    assert counts["adhoc1_delinquency"] == 0
    lines = csv_lines(f"{out}/adhoc1_delinquency")
    assert len(lines) == 1 and lines[0].startswith("payment_id,")


def test_model_has_no_dangling_references(spark, small):
    out, t = tempfile.mkdtemp(prefix="run-"), load_tables(spark, small)
    first = rows(bi_model.publish_bi_model(spark, t, out))
    assert rows(bi_model.publish_bi_model(spark, t, out)) == first
    read = {name: spark.read.options(header="true").csv(f"{out}/{name}") for name in bi_model.MODEL}
    assert dict((r[0], r[1]) for r in first)["fact_charge"] == t.charges().count() == read["fact_charge"].count()
    joined = (read["fact_charge"].join(read["dim_lease"].select("tenant_id"), "tenant_id")
              .join(read["dim_unit"].select("unit_id"), "unit_id").join(read["dim_property"].select("property_id"), "property_id"))
    assert joined.count() == t.charges().count()


def test_unknown_member_takes_no_used_key(spark):
    """Made-up rows: a unit of no listed property, and a property that already holds key -1."""
    t = tables(spark, properties=[{"property_id": -1, "name": "Elm"}],
               units=[{"unit_id": 1, "property_id": 7}, {"unit_id": 2, "property_id": -1}, {"unit_id": 3}])
    assert bi_model.unknown_keys(t)["property_id"] == -2
    out = tempfile.mkdtemp(prefix="run-")
    counts = {r.table_name: (r.published_rows, r.unknown_references) for r in bi_model.publish_bi_model(spark, t, out).collect()}
    assert counts["dim_property"] == (1, 0) and counts["dim_unit"] == (3, 2) and counts["fact_charge"] == (0, 0)


def test_model_is_counted_without_reading_it_again(spark):
    """Made-up rows: a charge loaded twice, text with a line break, and references that are null or name nothing."""
    charge = {"payment_id": 1, "tenant_id": 5, "unit_id": 1, "property_id": 1}
    t = tables(spark, properties=[{"property_id": 1, "name": "Elm\nPark"}] * 2, units=[{"unit_id": 1, "property_id": 1}, {}],
               tenants=[{"tenant_id": 5, "unit_id": 1}, {"tenant_id": 6}], rent_roll=[charge, charge, {"payment_id": 2, "tenant_id": 9, "unit_id": 1}])
    found = bi_model.publish_bi_model(spark, t, tempfile.mkdtemp(prefix="run-"))
    assert sorted(rows(found)) == [("dim_lease", 2, 1), ("dim_property", 1, 0), ("dim_unit", 2, 1), ("fact_charge", 2, 2),
                           ("fact_occupancy", 0, 0), ("fact_ticket", 0, 0)]
    assert found.inputFiles() == []


def test_benchmark_ignores_the_units_own_rent(spark):
    """Made-up units: changing one rent moves only the others' benchmarks."""
    unit = lambda i, rent, kind="Studio", prop=1: {"unit_id": i, "property_id": prop, "unit_type": kind, "market_rent": rent}
    others = [unit(2, 1100.0), unit(3, None), unit(4, 2000.0, "2BR/2BA", 9)]
    result = lambda rent: {r.unit_id: r for r in market_rent.market_rent_benchmark(
        tables(spark, properties=[{"property_id": 1, "city": "Springfield"}], units=[unit(1, rent), *others])).collect()}
    low, high = result(1000.0), result(9000.0)
    assert low[1].benchmark_rent == high[1].benchmark_rent and low[2].benchmark_rent < high[2].benchmark_rent
    assert low[3].gap_pct is None and low[3].benchmark_rent > 0 and low[4].benchmark_rent > 0
    alone = market_rent.market_rent_benchmark(tables(spark, units=[unit(1, 1000.0)])).first()
    assert alone.benchmark_rent is None and alone.gap_pct is None


def test_benchmark_is_as_close_as_the_mean_of_the_type(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "sf0.1"))
    got = market_rent.market_rent_benchmark(t)
    assert got.count() == t.units.count()
    error = got.select(F.avg(F.abs(F.col("market_rent") - F.col("benchmark_rent")))).first()[0]
    sums = t.units.groupBy("unit_type").agg(F.sum("market_rent").alias("s"), F.count("market_rent").alias("n"))
    plain = t.units.join(sums, "unit_type").select(
        F.avg(F.abs(F.col("market_rent") - (F.col("s") - F.col("market_rent")) / (F.col("n") - 1)))).first()[0]
    assert error <= 1.02 * plain


def test_late_images_split_the_interval_they_fall_into(spark):
    """Made-up ticket images arriving in two orders, some twice."""
    snap = frame(spark, schemas.MAINTENANCE, [{"ticket_id": 1, "status": "Open", "cost": 0.0}])
    image = lambda i, day, cost: {"update_id": i, "ticket_id": 1, "status": "Open", "cost": cost,
                                  "update_time": datetime(2025, 6, day)}
    images = [image(5, 10, 1.0), image(6, 20, 2.0), image(4, 15, 3.0)]

    def history(*batches):
        work = tempfile.mkdtemp(prefix="run-")
        for batch in batches:
            frame(spark, schemas.TICKET_UPDATES, batch).coalesce(1).write.mode("append").parquet(f"{work}/feed/ticket_updates.parquet")
            snap.write.mode("overwrite").parquet(f"{work}/feed/maintenance.parquet")
            from rentscope.streaming import feeds
            feed = feeds.feed_stream(spark, f"{work}/feed/ticket_updates.parquet", schemas.TICKET_UPDATES)
            feeds.run_to_completion(tickets.keep_images_query(feed, f"{work}/images", f"{work}/ck"))
        return tickets.ticket_history(snap, tickets.read_images(spark, f"{work}/images"))

    got = history(images[:2], images[1:])
    assert [(r.version, r.update_id, r.cost) for r in got.orderBy("version").collect()] == [
        (1, None, 0.0), (2, 5, 1.0), (3, 4, 3.0), (4, 6, 2.0)]
    assert not diff_rows(rows(got), rows(history(images[::-1])))
    at = tickets.states_at(got, F.lit(datetime(2025, 6, 16)))
    assert [r.update_id for r in at.collect()] == [4]


def test_refresh_resumes_and_reruns_on_changed_tables(spark, small):
    out, t, calls = tempfile.mkdtemp(prefix="run-"), load_tables(spark, small), []
    steps = {"features": lambda *a: calls.append("features")}
    phases.full_refresh(spark, t, out, phases=steps)
    phases.full_refresh(spark, t, out, phases=steps)
    assert len(calls) == 1
    phases.full_refresh(spark, t.with_frames(maintenance=t.maintenance.limit(5)), out, phases=steps)
    assert len(calls) == 2


def test_tables_are_published_anew_only_when_their_files_change(spark, small, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "published")
    for name in schemas.BASE_TABLES:
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{source}/{name}.parquet")
    state = publish.source_state(spark, source)
    first = publish.publish_once(spark, source, out, state)
    files = sorted(os.listdir(f"{first}/tenants"))
    assert publish.source_state(spark, source) == state
    assert publish.publish_once(spark, source, out, state) == first and sorted(os.listdir(f"{first}/tenants")) == files
    spark.read.parquet(f"{small}/tenants.parquet").limit(1).write.mode("append").parquet(f"{source}/tenants.parquet")
    changed = publish.source_state(spark, source)
    assert changed != state and publish.publish_once(spark, source, out, changed) != first
    assert publish.load_published(spark, first).tenants.count() == spark.read.parquet(f"{small}/tenants.parquet").count()


def test_jobs_take_dates_and_folders(spark, small):
    out = tempfile.mkdtemp(prefix="run-")
    assert jobs.adhoc_reports(spark, small, out_dir=out, as_of=date(2025, 8, 1), fmt="csv").count() == 1
    assert os.listdir(f"{out}/a4_sla_breaches").count("as_of=2025-08-01") == 1


def test_failed_delivery_leaves_the_earlier_one_whole(spark, small, tmp_path):
    t, out = load_tables(spark, small), str(tmp_path)
    first = {r.report_name: r.data_rows for r in delivery.deliver_reports(spark, t, out).collect()}
    model = {r.table_name: r.published_rows for r in bi_model.publish_bi_model(spark, t, f"{out}/model").collect()}
    # The last tables to be written can't be: their source fails when it is read.
    broken = t.maintenance.withColumn("status", F.raise_error(F.lit("made up for the test")).cast("string"))
    for publish, folder in ((delivery.deliver_reports, out), (bi_model.publish_bi_model, f"{out}/model")):
        with pytest.raises(Exception):
            publish(spark, t.with_frames(maintenance=broken), folder)
    lines = lambda folder: spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(folder).count()
    assert {name: lines(f"{out}/{name}") for name in first} == first
    assert all(lines(f"{out}/model/{name}") in (rows, rows + 1) for name, rows in model.items())


def test_large_amounts_are_written_in_full(spark, tmp_path):
    charge = {"payment_id": 1, "tenant_id": 1, "unit_id": 1, "property_id": 1, "period_month": "2025-06", "amount_due": 12345678.5, "amount_paid": 0.0}
    t = tables(spark, properties=[{"property_id": 1, "name": "Elm"}], rent_roll=[charge])
    delivery.deliver_reports(spark, t, str(tmp_path))
    text = "".join(r.value for r in spark.read.text(str(tmp_path / "adhoc5_ysr_by_property")).collect())
    assert "E7" not in text and "1234567" in text


def test_numbers_are_written_as_before(spark):
    values = [0.0, 66.4, 100.0, -1234.55, 9999999.25, 12345678.5, None]
    found = spark.createDataFrame([(v,) for v in values], "v double").select(delivery.plain_number(F.col("v"))).collect()
    assert [r[0] for r in found] == [v if v is None else str(v) for v in values]
