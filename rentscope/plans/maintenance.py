"""Maintenance cost, resolution time and service-level breaches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope import constants as K
from rentscope.functions.columns import as_of_lit, band, count_where, days_between, month_text, pct, rnd, sla_days
from rentscope.plans.common import with_property
from rentscope.sources.tables import Tables


def _ticket_sums(tickets: DataFrame, *keys) -> DataFrame:
    resolution = F.when(F.col("close_date").isNotNull(), days_between("close_date", "open_date"))
    return tickets.groupBy(*keys).agg(
        F.count("*").alias("total_tickets"),
        count_where(F.col("status") == K.TICKET_OPEN).alias("open_tickets"),
        F.avg(resolution).alias("mean_resolution"),
        F.sum("cost").alias("cost_sum"),
        F.avg("cost").alias("cost_mean"))


def maintenance_cost(tables: Tables) -> DataFrame:
    """Per property and category (null category its own group): counts, mean resolution days, cost."""
    s = with_property(_ticket_sums(tables.maintenance, "property_id", "category"), tables)
    return s.select("property_id", "property", "category", F.col("total_tickets").cast("long"),
                    F.col("open_tickets").cast("long"),
                    rnd(F.col("mean_resolution"), 1).alias("avg_resolution_days"),
                    rnd(F.col("cost_sum"), 0).alias("total_cost"))


def maintenance_cost_detail(tables: Tables) -> DataFrame:
    """Per property, category and priority, odd priorities kept."""
    s = with_property(_ticket_sums(tables.maintenance, "property_id", "category", "priority"), tables,
                      extra=("city",))
    return s.select("property_id", "property", "city", "category", "priority",
                    F.col("total_tickets").cast("long"), F.col("open_tickets").cast("long"),
                    rnd(F.col("mean_resolution"), 1).alias("avg_resolution_days"),
                    rnd(F.col("cost_sum"), 0).alias("total_cost"),
                    rnd(F.col("cost_mean"), 0).alias("avg_cost_per_ticket"))


def maintenance_sheet(tables: Tables) -> DataFrame:
    """Maintenance sheet: tickets per property, category and priority with a priority colour band."""
    return maintenance_cost_detail(tables).select(
        "property_id", "property", "category", "priority", "total_tickets", "open_tickets",
        F.col("avg_resolution_days").alias("avg_res_days"), "total_cost",
        F.col("avg_cost_per_ticket").alias("avg_cost"),
        band("priority", K.PRIORITY_BANDS).alias("priority_band"))


def maintenance_by_category(tables: Tables) -> DataFrame:
    """Per category over all tickets, no property join."""
    s = _ticket_sums(tables.maintenance, "category")
    return s.select("category", F.col("total_tickets").cast("long").alias("tickets"),
                    F.col("open_tickets").cast("long"),
                    rnd(F.col("mean_resolution"), 1).alias("avg_days_to_close"),
                    rnd(F.col("cost_sum"), 0).alias("total_cost"))


def sla_breaches(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Open tickets past their priority's service-level days, per property and priority.

    Breaching tickets are counted per property before the name is attached
    (left join: a ticket whose property is missing counts under a null name).
    """
    from rentscope.plans.features import ticket_flags

    s = (ticket_flags(tables.maintenance, as_of).filter(F.col("sla_breach") == 1)
         .groupBy("property_id", "priority").agg(F.count("*").alias("sla_breach_count")))
    s = with_property(s, tables, how="left", name_as="name")
    return s.select("property_id", "name", "priority", F.col("sla_breach_count").cast("long"))


def open_ticket_sla(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Open tickets with property, category, priority, days open and breach flag."""
    from rentscope.plans.features import maintenance_features

    f = maintenance_features(tables, as_of, keep_open_date=True).filter(F.col("is_open") == 1)
    return f.select("ticket_id", "property_id", "name", "category", "priority", "open_date", "days_open",
                    "sla_days", "sla_breach")


def ticket_backlog_monthly(tables: Tables, first_month: str | None = None, last_month: str | None = None) -> DataFrame:
    """Open tickets per property at each month end: opened on or before it and not closed by then.

    Each ticket is expanded to the month ends it stays open across (bounded
    by the month range) and counted per property and month; tickets closing
    before they open cover no month end.  Without given months, those from the
    first opened ticket to the last one opened or closed are covered.
    """
    from rentscope.operators.intervals import explode_month_starts, month_range

    active = tables.maintenance.select(F.explode(F.array("open_date", "close_date")).alias("day"))
    first_month, last_month = month_range(active, F.date_format("day", "yyyy-MM"), first_month, last_month)
    tickets = tables.maintenance.select("ticket_id", "property_id", "open_date", "close_date")
    last_open_day = F.coalesce(F.date_sub(F.trunc("close_date", "month"), 1),
                               F.last_day(F.to_date(F.lit(f"{last_month}-01"))))
    # A ticket is open at the end of month M when open_date <= last_day(M) < close_date,
    # i.e. for months from open_date's month through the month before close_date's month.
    spans = tickets.filter(F.col("close_date").isNull() | (F.col("close_date") > F.col("open_date")))
    rows = explode_month_starts(spans, F.trunc("open_date", "month"), last_open_day, first_month, last_month)
    month_end = F.last_day("month_start")
    s = rows.groupBy("property_id", "month_start").agg(
        F.count("*").alias("open_tickets"), F.avg(days_between(month_end, "open_date")).alias("mean_age"))
    return s.select("property_id", F.date_format("month_start", "yyyy-MM").alias("period_month"),
                    F.col("open_tickets").cast("long"), rnd(F.col("mean_age"), 1).alias("mean_age_days"))


def sla_compliance(tables: Tables, as_of: date = K.DEFAULT_AS_OF) -> DataFrame:
    """Tickets resolved within their priority's service level, per property, priority and month opened.

    A ticket without a close date is pending until its limit passes and missed
    afterwards.  Priorities without a limit are listed with their tickets alone.
    """
    closed = F.col("close_date").isNotNull()
    in_time = days_between(F.coalesce(F.col("close_date"), as_of_lit(as_of)), "open_date") <= sla_days("priority")
    s = tables.maintenance.groupBy("property_id", "priority", month_text("open_date").alias("opened_month")).agg(
        F.count("*").alias("tickets"), count_where(closed & in_time).alias("met"),
        count_where(~in_time).alias("missed"), count_where(~closed & in_time).alias("pending"))
    return s.withColumn("compliance_pct", rnd(pct("met", F.col("met") + F.col("missed")), 1))
