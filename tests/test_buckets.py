"""Leases and charges stored in buckets: same results, no shuffle, and written once."""

import pytest

from rentscope import jobs
from rentscope.plans import features, ledger
from rentscope.sources.buckets import stored_by_lease
from rentscope.sources.tables import files_matching, load_tables


@pytest.fixture
def no_broadcasts(spark):
    """Joins as they are planned for sides too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("plan", [ledger.lease_accounts, features.payment_behaviour])
def test_bucketed_tables_need_no_shuffle(spark, small, tmp_path, no_broadcasts, plan):
    tables = load_tables(spark, small)
    stored = stored_by_lease(tables, str(tmp_path / "it's stored"), 5)
    assert "Exchange" in plan_of(plan(tables))
    assert "Exchange" not in plan_of(plan(stored))
    assert rows_of(plan(stored)) == rows_of(plan(tables))


def test_each_bucket_is_one_file_and_written_once(spark, small, tmp_path):
    tables = load_tables(spark, small)
    for _ in range(2):
        stored_by_lease(tables, str(tmp_path), 3)
        assert len(files_matching(spark, f"{tmp_path}/rent_roll/*/*.parquet")) == 3


def test_unfinished_tables_are_written_anew(spark, small, tmp_path):
    tables = load_tables(spark, small)
    (tmp_path / "tenants" / "3-buckets-0").mkdir(parents=True)  # what a failed run may leave
    assert stored_by_lease(tables, str(tmp_path), 3).tenants.count() == tables.tenants.count()


def test_accounts_are_read_again_from_one_folder(spark, small, tmp_path):
    first, second = (rows_of(jobs.lease_accounts(spark, small, out_dir=str(tmp_path))) for _ in range(2))
    assert first == second and first
    assert len(files_matching(spark, f"{tmp_path}/*/tenants/*/_SUCCESS")) == 1
