"""Forecasts from the charges known when a month begins: leases that will miss their rent, and collections to come."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import constants as K
from rentscope.functions.columns import month_start, month_text
from rentscope.plans.lease_history import charge_balances, lease_states
from rentscope.sources.tables import Tables

# A property's own share of missed months counts in full only when it rests on many more lease-months than this.
PRIOR_MONTHS = 200
FEATURES = ["property_odds", "open_share", "owed", "expiry", "tickets", "first_months"]
HIGHEST_ODDS = 12.0


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _with_features(rows: DataFrame, odds: DataFrame) -> DataFrame:
    """What the model looks at, each on a scale of a few units."""
    return rows.join(odds, "property_id").select(
        "tenant_id", "missed", "property_odds", (F.col("prior_open") / (F.col("prior_charges") + 3)).alias("open_share"),
        F.log1p(F.col("prior_owed") / 100).alias("owed"), (F.least(F.greatest("days_to_expiry", F.lit(-90)), F.lit(360)) / 90).alias("expiry"),
        F.least("open_tickets", F.lit(3)).cast("double").alias("tickets"), F.exp(-F.col("prior_charges") / 3).alias("first_months"))


def missed_rent_forecast(spark: SparkSession, tables: Tables, out_dir: str, month: str = K.DEFAULT_LAST_MONTH) -> DataFrame:
    """Per lease billed in the month before, the probability that the rent of ``month`` will be missed.

    A logistic regression learns from all earlier months what was known of each lease when they began and whether its
    rent was then missed, and is applied to what is known as ``month`` begins.  The states of leases are stored once in
    ``out_dir``, as learning reads them many times.
    """
    balances = charge_balances(tables, month).filter(F.col("at") <= month_start(F.lit(month)))
    lease_states(tables, balances, coming=month).write.mode("overwrite").parquet(f"{out_dir}/states")
    states, start = spark.read.parquet(f"{out_dir}/states"), month_start(F.lit(month))
    learned, current = states.filter(F.col("month") < start), states.filter(F.col("month") == start)
    n, missed = learned.agg(F.count("*"), F.sum("missed")).first()
    overall = ((missed or 0) + 0.5) / (n + 1)
    odds = learned.groupBy("property_id").agg(_log_odds(
        (F.sum("missed") + PRIOR_MONTHS * overall) / (F.count("*") + PRIOR_MONTHS)).alias("property_odds"))
    rows = _with_features(current, odds)
    if missed in (None, 0, n):  # nothing to tell apart
        return rows.select("tenant_id", F.lit(float(overall)).alias("probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_with_features(learned, odds))
    model = LogisticRegression(labelCol="missed", regParam=1e-4, maxIter=50).fit(vectors)
    score = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    # Sums over many tasks differ in their last digits from run to run; rounding hides that.
    bounded = F.round(F.least(F.greatest(score, F.lit(-HIGHEST_ODDS)), F.lit(HIGHEST_ODDS)), 6)
    return rows.select("tenant_id", (1 / (1 + F.exp(-bounded))).alias("probability"))


HORIZON = 12
LEVEL_MONTHS = 3
# Quantiles of past forecasts' outcomes that bound the range; it is meant to hold four outcomes of five.
LOW, MIDDLE, HIGH = 0.1, 0.5, 0.9
# Growth and decline rarely last: so much of what past months showed is expected to go on.
TREND_KEPT = 0.5
PRIOR_OUTCOMES = {LOW: 0.8, MIDDLE: 1.0, HIGH: 1.2}


def rent_outlook(tables: Tables, first_month: str = "2024-07") -> DataFrame:
    """Per property billed in the month before, expected collections of the twelve months from ``first_month`` on.

    The level is the property's mean of the last three months.  How collections went on from such a level, month by
    month ahead, is measured over all properties and all earlier months: the median outcome, moved towards no change, gives the
    expected sum, and the tenths at both ends the range.  Months further ahead than any outcome so far use the furthest one known.
    """
    sums = tables.charges(F.col("period_month") < first_month).groupBy("property_id", "period_month").agg(
        F.sum(F.col("amount_paid").cast("decimal(20,4)")).cast("double").alias("paid"))
    months = sums.select("property_id", month_start("period_month").alias("month"), "paid")
    # Each month counts towards the levels of the three months after it.
    levels = (months.withColumn("month", F.explode(F.transform(F.sequence(F.lit(1), F.lit(LEVEL_MONTHS)), lambda i: F.add_months("month", i))))
              .groupBy("property_id", "month").agg((F.sum("paid") / F.count("*")).alias("level"), F.count("*").alias("months")))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(HORIZON - 1))).alias("ahead")
    past = levels.filter((F.col("months") == LEVEL_MONTHS) & (F.col("level") > 0)).select("property_id", "month", "level", ahead)
    outcomes = (past.withColumn("month", F.add_months("month", F.col("ahead"))).join(months, ["property_id", "month"])
                .groupBy("ahead").agg(F.percentile_approx(F.col("paid") / F.col("level"), [LOW, MIDDLE, HIGH], 10_000).alias("ratios")))
    start = month_start(F.lit(first_month))
    billed = months.filter(F.col("month") == F.add_months(start, -1)).select("property_id")
    steps = outcomes.agg(F.sort_array(F.collect_list(F.struct("ahead", "ratios"))).alias("known"))  # at most a row a month ahead
    rows = levels.filter(F.col("month") == start).join(billed, "property_id").select("property_id", "level", ahead).withColumn("known", steps.scalar())
    furthest = F.element_at(F.filter("known", lambda step: step["ahead"] <= F.col("ahead")), -1)["ratios"]
    ratios = F.when(F.size("known") > 0, furthest).otherwise(F.array(*[F.lit(r) for r in PRIOR_OUTCOMES.values()]))
    expected = 1 + (ratios[1] - 1) * TREND_KEPT
    amount = lambda ratio: F.round(F.greatest(F.col("level") * ratio, F.lit(0.0)), 2)
    return rows.select("property_id", month_text(F.add_months(start, F.col("ahead"))).alias("period_month"),
                       amount(expected).alias("expected"), amount(F.least(expected, ratios[0])).alias("low"),
                       amount(F.greatest(expected, ratios[2])).alias("high"))
