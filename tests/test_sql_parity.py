"""Every read-only query against its independent SQL statement, run in DuckDB over the same tables."""

import pytest

from rentscope import jobs
from rentscope.compare import diff_rows
from rentscope.plans import sql

from helpers import duck_over

# SQL files named for what they compute, where the job's name differs.
JOB_OF_SQL = {"charge_table_summary": "monthly_charge_append", "daily_receipts": "daily_receipts_stream",
              "postings_ingest": "postings_stream_ingest", "ticket_state": "ticket_state_merge",
              "base_table_counts": "base_table_load", "base_export_counts": "base_export_csv",
              "scorecard_grades": "feature_build"}

NAMES = sql.names()


def check(spark, folder, name):
    job = getattr(jobs, JOB_OF_SQL.get(name, name))
    df = job(spark, folder)
    got = [tuple(r) for r in df.collect()]
    res = duck_over(folder).execute(sql.load(name))
    assert df.columns == [d[0] for d in res.description]
    problems = diff_rows(got, res.fetchall())
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", NAMES)
def test_small_scale(spark, small, name):
    check(spark, small, name)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd, name):
    check(spark, odd, name)
