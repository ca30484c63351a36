from datetime import date

import pytest
from pyspark.sql import functions as F

from rentscope import constants as K
from rentscope.functions import columns as C


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first().v


@pytest.mark.parametrize("value,digits,expected", [(2.195, 2, 2.20), (66.35, 1, 66.4), (1.05, 1, 1.1),
                                                   (2.5, 0, 3.0), (-2.5, 0, -3.0), (0.125, 2, 0.13)])
def test_rounding_is_half_away_from_zero_on_the_decimal_value(spark, value, digits, expected):
    assert one(spark, C.rnd(F.lit(value), digits)) == expected


def test_division_by_zero_gives_null(spark):
    assert one(spark, C.pct(F.lit(5), F.lit(0))) is None
    assert one(spark, C.safe_div(F.lit(5.0), F.lit(None).cast("double"))) is None


@pytest.mark.parametrize("score,tier", [(0.0, "Low Risk"), (10.0, "Low Risk"), (10.1, "Medium Risk"),
                                        (30.0, "Medium Risk"), (60.0, "High Risk"), (100.0, "Critical"),
                                        (100.5, None), (-1.0, None)])
def test_risk_bins_are_right_closed(spark, score, tier):
    assert one(spark, C.bin_right_closed(F.lit(score), K.RISK_TIER_EDGES, K.RISK_TIERS)) == tier


@pytest.mark.parametrize("score,grade", [(0.0, None), (60.0, "D"), (80.0, "B"), (80.1, "A"), (100.0, "A+"),
                                         (100.1, None)])
def test_grade_bins(spark, score, grade):
    assert one(spark, C.bin_right_closed(F.lit(score), K.GRADE_EDGES, K.GRADES)) == grade


@pytest.mark.parametrize("end,bucket", [(date(2025, 7, 1), "0-30 Days"), (date(2025, 6, 30), "Expired"),
                                        (date(2025, 7, 31), "0-30 Days"), (date(2025, 8, 1), "31-60 Days"),
                                        (date(2025, 8, 30), "31-60 Days"), (date(2025, 8, 31), "61-90 Days"),
                                        (date(2025, 9, 29), "61-90 Days"), (date(2025, 9, 30), "90+ Days")])
def test_expiry_buckets_by_whole_days(spark, end, bucket):
    days = C.days_between(F.lit(end), C.as_of_lit(date(2025, 7, 1)))
    assert one(spark, C.expiry_bucket(days)) == bucket


def test_null_condition_flag_is_zero(spark):
    assert one(spark, C.flag(F.lit(None).cast("int") > 5)) == 0
    assert one(spark, C.flag(F.lit(6) > 5)) == 1


def test_quarter_label_and_start(spark):
    d = C.month_start(F.lit("2024-02"))
    assert one(spark, C.quarter_label(d)) == "Q1 2024"
    assert one(spark, C.quarter_start(C.month_start(F.lit("2025-11")))) == date(2025, 10, 1)


@pytest.mark.parametrize("priority,days", [("Emergency", 1), ("High", 3), ("Medium", 7), ("Low", 14),
                                           ("Urgent", None), (None, None)])
def test_sla_days_exact_match(spark, priority, days):
    assert one(spark, C.sla_days(F.lit(priority).cast("string"))) == days


def test_utc_date_ignores_the_session_time_zone(spark):
    from datetime import datetime, timezone

    instant = datetime(2025, 3, 1, 23, 30, tzinfo=timezone.utc)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.createDataFrame([(instant,)], "t timestamp")
        assert df.select(C.utc_date("t").alias("d")).first().d == date(2025, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_shuffle_width_grows_with_the_data():
    from rentscope.session import cluster_settings, shuffle_partitions_for

    assert shuffle_partitions_for(10 * 1024 ** 2) == 200
    assert shuffle_partitions_for(100 * 1024 ** 4) == 409600
    assert cluster_settings(100 * 1024 ** 4)["spark.sql.shuffle.partitions"] == "409600"
