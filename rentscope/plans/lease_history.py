"""What was known about each lease when a month began, for many months at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope import constants as K
from rentscope.functions.columns import days_between, flag, month_start, month_text, rnd, utc_date
from rentscope.operators.as_of import totals_as_of
from rentscope.sources.tables import Tables


# Charges and postings are dealt over so many tasks that each holds about this many, however large the tables are.
ROWS_PER_TASK = 500_000
FEWEST_TASKS = 8


def _tasks(tables: Tables) -> int:
    """How many tasks share the charges and postings; stored tables are counted from their files' footers."""
    return max(FEWEST_TASKS, sum(rows.count() for rows in (tables.rent_roll, tables.postings) if rows is not None) // ROWS_PER_TASK)


def next_month_start(day: Column) -> Column:
    """The first month start after a date; what happens on a month's first day is known from the next month on."""
    return F.add_months(F.trunc(day, "month"), 1)


def _exact(amount: str) -> Column:
    return F.col(amount).cast("decimal(30,8)")


def charge_balances(tables: Tables, before_month: str) -> DataFrame:
    """Per charge of earlier months, its balance at the start of each month in which that changed.

    The ``first`` such month is the one after the charge's own.  Postings count from the first month start after they
    arrived.  ``change`` and ``opened`` are how the balance, if above 0, and the number of open charges changed.

    Charges and postings are put together and sorted once per charge, so that a task holds them only once; copies of a
    charge fall together there.  They are shuffled with months in place of times and with amounts as stored, since
    exact ones take more room.
    """
    tasks = _tasks(tables)
    charges = (tables.rent_roll.filter(F.col("period_month") < before_month)
               .select("payment_id", "tenant_id", "property_id", F.add_months(month_start("period_month"), 1).alias("counted"), "amount_due")
               .repartition(tasks, "payment_id")
               .select("payment_id", "counted", F.struct("tenant_id", "property_id", F.col("counted").alias("first"),
                                                         _exact("amount_due").alias("due")).alias("charge")))
    arrived = None if tables.postings is None else tables.postings.select(
        "posting_id", "payment_id", next_month_start(utc_date("ingest_time")).alias("counted"), "amount")
    posted = (tables.with_frames(postings=arrived).distinct_postings(tasks).select("payment_id", "counted", "amount")
              .repartition(tasks, "payment_id").groupBy("payment_id", "counted")
              .agg(F.sum(_exact("amount")).alias("amount")))
    in_order = Window.partitionBy("payment_id").orderBy("counted")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = lambda window: F.coalesce(F.sum("amount").over(window), F.lit(0).cast("decimal(38,8)"))
    rows = (charges.unionByName(posted, allowMissingColumns=True)
            .select("counted", F.lead("counted").over(in_order).alias("next"), total(in_order).alias("paid"), total(earlier).alias("paid_before"),
                    F.max("charge").over(whole).alias("charge"))
            .select("counted", "next", "paid", "paid_before", "charge.*").withColumn("at", F.greatest("first", "counted")))
    # What arrived before the first month start counts there, with the last of these rows; postings without a charge have none.
    rows = rows.filter(F.col("first").isNotNull() & (F.col("next").isNull() | (F.col("next") > F.col("at"))))
    left = F.col("due") - F.col("paid")
    owed = lambda balance: F.greatest(F.round(balance, 2).cast("decimal(30,2)"), F.lit(0).cast("decimal(30,2)"))
    before = F.when(F.col("at") > F.col("first"), owed(F.col("due") - F.col("paid_before"))).otherwise(F.lit(0).cast("decimal(30,2)"))
    return rows.select("tenant_id", "property_id", "first", "at", left.alias("left"), (owed(left) - before).alias("change"),
                       (flag(owed(left) > 0) - flag(before > 0)).alias("opened"))


def _ticket_changes(tables: Tables) -> DataFrame:
    """Per unit and month start, how many tickets came to be open there and how many no longer were."""
    opened = next_month_start(F.col("open_date"))
    changes = F.array(F.struct(opened.alias("month"), F.lit(1).alias("open_tickets")),
                      F.struct(F.greatest(opened, next_month_start(F.col("close_date"))).alias("month"), F.lit(-1).alias("open_tickets")))
    closed = F.when(F.col("close_date").isNull(), F.slice(changes, 1, 1)).otherwise(changes)
    return tables.maintenance.select("unit_id", F.inline(closed))


def lease_states(tables: Tables, balances: DataFrame, coming: str | None = None) -> DataFrame:
    """Per lease and billed month, what was known when the month began and whether its charges were then missed.

    With ``coming``, leases billed in the month before it also get a row for that month, whose ``missed`` is null.  A month's
    charges are missed if they are not fully paid when the next one begins.  Only what had happened and arrived by a date counts.
    """
    tasks = _tasks(tables)
    own = F.col("at") == F.col("first")
    months = balances.repartition(tasks, "tenant_id").groupBy("tenant_id", "at").agg(
        F.count_if(own).alias("prior_charges"), F.sum("opened").alias("prior_open"), F.sum("change").alias("prior_owed"),
        F.sum(F.when(own, F.col("left"))).alias("left"), F.max(F.when(own, F.col("property_id"))).alias("property_id"))
    # What changed at the start of a later month was not known at the start of this one.
    known = Window.partitionBy("tenant_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    totals = ["prior_charges", "prior_open", "prior_owed"]
    before = F.struct(*[F.coalesce(F.sum(c).over(known), F.lit(0)).alias(c) for c in totals])
    rows = months.withColumn("before", before).filter(F.col("left").isNotNull())
    state = lambda month, left, total: F.struct(month.alias("month"), left.alias("left"), *[total(c).alias(c) for c in totals])
    states = F.array(state(F.add_months("at", -1), F.col("left"), lambda c: F.col("before")[c]))
    if coming is not None:
        next_state = state(F.col("at"), F.lit(None), lambda c: F.col("before")[c] + F.coalesce(F.col(c), F.lit(0)))
        states = F.when(F.col("at") == month_start(F.lit(coming)), F.concat(states, F.array(next_state))).otherwise(states)
    rows = rows.select("tenant_id", "property_id", F.inline(states))
    leases = tables.tenants.select("tenant_id", "unit_id", "lease_end")
    rows = totals_as_of(rows.join(leases, "tenant_id").repartition(tasks, "unit_id"), _ticket_changes(tables).repartition(tasks, "unit_id"),
                        "unit_id", "month", ["open_tickets"])
    return rows.select(
        "tenant_id", "property_id", "month", days_between("lease_end", "month").alias("days_to_expiry"), F.col("prior_charges").cast("long"),
        F.col("prior_open").cast("long"), rnd("prior_owed", 2).alias("prior_owed"), F.col("open_tickets").cast("long"),
        F.when(F.col("left").isNotNull(), flag(F.round("left", 2) > 0)).alias("missed"))


def lease_feature_history(tables: Tables, first_month: str = K.DEFAULT_FIRST_MONTH,
                          last_month: str = K.DEFAULT_LAST_MONTH) -> DataFrame:
    """Training table: per lease and billed month, what was known when the month began and whether its rent was missed.

    One pass gives every month; each month's rows are those that a run for it alone gives.
    """
    rows = lease_states(tables, charge_balances(tables, following(last_month)))
    return (rows.filter(F.col("month") >= month_start(F.lit(first_month)))
            .withColumn("period_month", month_text("month")).drop("month")
            .select("tenant_id", "period_month", "days_to_expiry", "prior_charges", "prior_open", "prior_owed", "open_tickets", "missed"))


def following(month: str, months: int = 1) -> str:
    """The 'YYYY-MM' so many months after another."""
    count = int(month[:4]) * 12 + int(month[5:]) - 1 + months
    return f"{count // 12:04d}-{count % 12 + 1:02d}"
