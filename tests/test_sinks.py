"""Writers: CSV export round trip, published base tables, month partitions, phase outputs."""

import os
import tempfile
from datetime import date

from pyspark.sql import functions as F

from rentscope.compare import diff_rows
from rentscope.plans import features, phases
from rentscope.sources import publish
from rentscope.sources.tables import load_tables

from helpers import tables


def test_csv_export_round_trip_keeps_text(spark, odd):
    out = tempfile.mkdtemp(prefix="run-")
    t = load_tables(spark, odd)
    counts = {r.table_name: r.rows_written for r in publish.export_csv(t, out).collect()}
    assert counts["rent_roll"] == t.rent_roll.count()
    for name, frame in [("rental_properties", t.properties), ("tenants", t.tenants), ("rental_units", t.units)]:
        back = publish.read_csv_export(spark, out, name)
        assert not diff_rows([tuple(r) for r in back.collect()], [tuple(r) for r in frame.collect()])


def test_csv_quoting_of_awkward_text(spark):
    out = tempfile.mkdtemp(prefix="run-")
    # Made-up names with a comma, quotes, a line break, an empty string and leading zeros.
    props = [{"property_id": 1, "name": 'Elm, "Court"', "city": "Line\nBreak", "zip": "01234",
              "property_type": "", "total_units": 3, "year_built": 2001},
             {"property_id": 2, "name": "  padded  ", "city": None, "zip": None, "property_type": "Townhome",
              "total_units": 1, "year_built": 1999}]
    t = tables(spark, properties=props)
    publish.export_csv(t, out)
    back = publish.read_csv_export(spark, out, "rental_properties")
    assert not diff_rows([tuple(r) for r in back.collect()], [tuple(r) for r in t.properties.collect()])


def test_publish_drops_repeats_and_quarantines_null_keys(spark):
    out = tempfile.mkdtemp(prefix="run-")
    src = tempfile.mkdtemp(prefix="run-")
    charge = {"payment_id": 1, "tenant_id": 1, "unit_id": 1, "property_id": 1, "period_month": "2025-06",
              "amount_due": 10.0, "amount_paid": 10.0, "payment_date": date(2025, 6, 2), "status": "Paid"}
    t = tables(spark, rent_roll=[charge, charge, {**charge, "payment_id": None}])
    for name, field in [("rental_properties", "properties"), ("rental_units", "units"), ("tenants", "tenants"),
                        ("rent_roll", "rent_roll"), ("maintenance", "maintenance"), ("occupancy_monthly", "occupancy")]:
        getattr(t, field).write.parquet(os.path.join(src, f"{name}.parquet"))
    counts = {r.table_name: r for r in publish.publish_base_tables(spark, src, out).collect()}
    r = counts["rent_roll"]
    assert (r.rows_in, r.rows_published, r.rows_rejected, r.key_repeats) == (3, 1, 1, 0)
    again = {x.table_name: x for x in publish.publish_base_tables(spark, src, out).collect()}
    assert again["rent_roll"] == r


def test_month_append_replaces_only_that_month(spark, small):
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "charges")
    t = load_tables(spark, small)
    months = sorted(r.period_month for r in t.rent_roll.select("period_month").distinct().collect())
    for month in reversed(months[-3:]):
        phases.append_month(t, target, month)
    phases.append_month(t, target, months[-2])
    got = phases.charge_table_summary(spark, target)
    want = (t.charges().filter(F.col("period_month").isin(months[-3:])).groupBy("period_month")
            .agg(F.count("*").alias("charges"), F.sum("amount_due").alias("amount_due_total")))
    assert not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_month_without_charges_leaves_the_charge_table(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "charges")
    charges = [{"payment_id": i, "period_month": month, "amount_due": 10.0} for i, month in enumerate(["2025-05", "2025-06", "2025-06"])]
    for month in (None, "2025-06"):
        phases.append_month(tables(spark, rent_roll=charges), target, month)
    phases.append_month(tables(spark, rent_roll=charges[:1]), target, "2025-06")
    assert [tuple(r) for r in phases.charge_table_summary(spark, target).collect()] == [("2025-05", 1, 10.0)]


def test_feature_build_writes_five_tables(spark, small):
    out = tempfile.mkdtemp(prefix="run-")
    t = load_tables(spark, small)
    card = phases.feature_build(spark, t, out)
    assert sorted(os.listdir(out)) == sorted(phases.FEATURE_TABLES)
    want = features.property_scorecard(t).select("property_id", "name", "performance_score", "performance_grade")
    assert not diff_rows([tuple(r) for r in card.collect()], [tuple(r) for r in want.collect()])
    charges = phases.read_written(spark, f"{out}/f_rent_roll", date(2025, 7, 1))
    assert charges.count() == t.charges().count()


def test_full_refresh_resumes_after_a_failed_phase(spark, small):
    out = tempfile.mkdtemp(prefix="run-")
    t = load_tables(spark, small)
    calls = []

    def failing(spark_, tables_, path, as_of):
        calls.append("reports")
        raise RuntimeError("made-up failure for the test")

    steps = {"features": phases.feature_build, "reports": failing}
    try:
        phases.full_refresh(spark, t, out, phases=steps)
    except RuntimeError:
        pass
    done = {r.phase for r in spark.read.parquet(f"{out}/_phases").collect()}
    assert done == {"features"}
    steps = {"features": lambda *a: calls.append("features again"), "reports": phases.adhoc_reports}
    result = {r.phase for r in phases.full_refresh(spark, t, out, phases=steps).collect()}
    assert result == {"features", "reports"} and "features again" not in calls


def test_load_tables_reads_an_exported_csv_folder(spark, odd):
    out = tempfile.mkdtemp(prefix="run-")
    t = load_tables(spark, odd)
    publish.export_csv(t, out)
    back = load_tables(spark, out, suffix="", fmt="csv", feeds=False)
    for field in ("properties", "units", "tenants", "rent_roll", "maintenance", "occupancy"):
        got = [tuple(r) for r in getattr(back, field).collect()]
        assert not diff_rows(got, [tuple(r) for r in getattr(t, field).collect()]), field


def test_publish_rejects_values_that_do_not_fit_the_schema(spark):
    src = tempfile.mkdtemp(prefix="run-")
    out = tempfile.mkdtemp(prefix="run-")
    t = tables(spark)
    for name, field in [("rental_properties", "properties"), ("tenants", "tenants"), ("rent_roll", "rent_roll"),
                        ("maintenance", "maintenance"), ("occupancy_monthly", "occupancy")]:
        getattr(t, field).write.parquet(os.path.join(src, f"{name}.parquet"))
    # Made-up unit rows stored with text columns where numbers are declared; one value is not a number.
    units = spark.createDataFrame(
        [(1, 1, "007", "Studio", "450", "1200.5", "1", "Active"), (2, 1, "008", "Studio", "n/a", "1300", "1", "Vacant")],
        "unit_id long, property_id long, unit_number string, unit_type string, sqft string, market_rent string, "
        "floor string, status string")
    units.write.parquet(os.path.join(src, "rental_units.parquet"))
    counts = {r.table_name: r for r in publish.publish_base_tables(spark, src, out).collect()}
    assert (counts["rental_units"].rows_published, counts["rental_units"].rows_rejected) == (1, 1)
    kept = spark.read.parquet(f"{out}/rental_units").first()
    assert (kept.unit_number, kept.sqft, kept.market_rent) == ("007", 450, 1200.5)
    rejected = spark.read.parquet(f"{out}/_quarantine/rental_units").first()
    assert '"sqft":"n/a"' in rejected._corrupt_record


def test_reports_as_header_csv(spark, small):
    from pyspark.sql import types as T

    from rentscope.plans import collections

    out = tempfile.mkdtemp(prefix="run-")
    t = load_tables(spark, small)
    phases.adhoc_reports(spark, t, out, fmt="csv")
    want = collections.delinquency_detail(t)
    columns = T.StructType([f for f in want.schema.fields if f.name != "period_month"])
    back = phases.read_written(spark, f"{out}/a1_delinquency", date(2025, 7, 1), fmt="csv", schema=columns)
    cols = want.columns
    assert not diff_rows([tuple(r) for r in back.select(*cols).collect()], [tuple(r) for r in want.collect()])
    header = next(open(os.path.join(root, f)).readline() for root, _, files in os.walk(f"{out}/a1_delinquency")
                  for f in files if f.endswith(".csv"))
    assert header.startswith("payment_id,property,city,tenant")


def test_publish_from_csv_parses_once_and_splits_rows(spark, odd):
    src = tempfile.mkdtemp(prefix="run-")
    out = tempfile.mkdtemp(prefix="run-")
    t = load_tables(spark, odd)
    publish.export_csv(t, src)
    # A made-up unit row whose sqft is not a number, landing as one more file of the export.
    with open(os.path.join(src, "rental_units", "late-rows.csv"), "w") as f:
        f.write("unit_id,property_id,unit_number,unit_type,sqft,market_rent,floor,status\n")
        f.write("999999,1,001,Studio,n/a,1000.0,1,Vacant\n")
    counts = {r.table_name: r for r in publish.publish_base_tables(spark, src, out, fmt="csv", suffix="").collect()}
    for name, field in [("rental_properties", "properties"), ("tenants", "tenants"), ("rent_roll", "rent_roll"),
                        ("maintenance", "maintenance"), ("occupancy_monthly", "occupancy"),
                        ("rental_units", "units")]:
        frame = getattr(t, field)
        key = frame.columns[0]
        extra = 1 if name == "rental_units" else 0
        valid = frame.filter(F.col(key).isNotNull())
        r = counts[name]
        assert r.rows_in == frame.count() + extra, name
        assert r.rows_rejected == frame.count() - valid.count() + extra, name
        assert r.rows_published == valid.distinct().count(), name
        written = spark.read.parquet(f"{out}/{name}").select(*frame.columns)
        assert not diff_rows([tuple(x) for x in written.collect()], [tuple(x) for x in valid.distinct().collect()])
    rejected = spark.read.parquet(f"{out}/_quarantine/rental_units").filter(F.col("_corrupt_record").isNotNull())
    assert [x.unit_id for x in rejected.collect()] == [999999]
    again = {r.table_name: r for r in publish.publish_base_tables(spark, src, out, fmt="csv", suffix="").collect()}
    assert again == counts


def test_reruns_replace_all_rows_also_with_none(spark, small):
    """The same date again, after all charges were paid and all tickets closed."""
    from pyspark.sql import functions as F
    out, day, tables = tempfile.mkdtemp(prefix="run-"), date(2025, 7, 1), load_tables(spark, small)
    phases.adhoc_reports(spark, tables, out, day)
    assert phases.read_written(spark, f"{out}/a1_delinquency", day).count() > 0
    paid = tables.rent_roll.withColumns({"status": F.lit("Paid"), "amount_paid": F.col("amount_due")})
    settled = tables.with_frames(rent_roll=paid, maintenance=tables.maintenance.limit(0))
    phases.adhoc_reports(spark, settled, out, day)
    assert phases.read_written(spark, f"{out}/a1_delinquency", day, schema="tenant_id long").count() == 0
    assert phases.read_written(spark, f"{out}/a4_sla_breaches", day, schema="property_id long").count() == 0
    assert phases.workbook_reports(spark, settled, out, day).filter("rows = 0").count() > 0


def test_settings_by_kind_of_master():
    from rentscope.session import CLUSTER_SETTINGS, settings_for
    assert settings_for("local[4]")["spark.sql.shuffle.partitions"] == "8"
    assert CLUSTER_SETTINGS.items() <= settings_for("yarn").items()
    assert settings_for("yarn", 500)["spark.sql.shuffle.partitions"] == "500"


def test_months_come_from_the_data(spark, small):
    """A charge for no lease in a month after all others is reported."""
    from pyspark.sql import functions as F
    from rentscope.plans import ledger
    tables = load_tables(spark, small)
    late = tables.rent_roll.limit(1).withColumns({"period_month": F.lit("2025-09"), "tenant_id": F.lit(-1).cast("long"),
                                                  "payment_id": F.lit(-1).cast("long")})
    gaps = ledger.billing_gaps(tables.with_frames(rent_roll=tables.rent_roll.union(late)))
    assert gaps.filter("period_month = '2025-09' AND gap_type = 'unscheduled'").count() == 1
