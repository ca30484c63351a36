"""Plan shape of every read-only job: no pair-producing joins, pruned scans, filters before shuffles."""

import contextlib
import inspect
import io
import re

import pytest

from rentscope import jobs
from rentscope.plans.lease_history import charge_balances
from rentscope.sources.tables import load_tables

# Jobs that write tables or run streams before returning; every other job is a lazy query.
WRITING = {"base_table_load", "base_export_csv", "feature_build", "adhoc_reports", "workbook_reports",
           "chart_datasets", "kpi_document", "full_refresh", "monthly_charge_append", "postings_stream_ingest",
           "daily_receipts_stream", "ticket_state_merge", "open_ticket_sla_current",
           "ticket_history", "report_csv_delivery", "bi_model_build", "anonymous_lease_release", "rolling_payment_profile",
           "sla_breach_alerts", "collections_rollup_store", "missed_rent_forecast"}
READ_ONLY = [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
             if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in WRITING]


def plan_of(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_cartesian_or_nested_loop_join(spark, small, name):
    plan = plan_of(getattr(jobs, name)(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_monthly_collections_reads_only_needed_columns(spark, small):
    df = jobs.monthly_collections(spark, small)
    text = plan_of(df)
    schema_line = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    for absent in ("tenant_id", "unit_id", "property_id", "payment_date"):
        assert absent not in schema_line


def test_latest_month_filter_reaches_the_scan(spark, small):
    df = jobs.rent_roll_current(spark, small)
    text = plan_of(df)
    assert "EqualTo(period_month,ScalarSubquery" in text


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_evaluation(spark, small, name):
    plan = plan_of(getattr(jobs, name)(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_charges_and_postings_are_sorted_once(spark, small):
    """A join would hold both sides sorted, and their rows once more for the running sums."""
    plan = plan_of(charge_balances(load_tables(spark, small), "2025-07"), "simple")
    assert "Join" not in plan and plan.count(" Sort [") == 1


def test_charges_and_postings_are_shuffled_as_small_rows(spark, small):
    """Exact amounts, times and rows packed in a struct would take more room."""
    plan = plan_of(charge_balances(load_tables(spark, small), "2025-07"))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert {tuple(re.sub(r"#\d+L?", "", columns).split(", ")) for columns in shuffled} == {
        ("payment_id", "tenant_id", "property_id", "counted", "amount_due"),
        ("posting_id", "payment_id", "counted", "amount"), ("payment_id", "counted", "amount")}


def test_key_checks_count_small_rows_without_a_join(spark, small):
    plan = plan_of(jobs.quality_keys(spark, small), "simple")
    assert "Join" not in plan and "keys=[check#" in plan
