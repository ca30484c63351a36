"""Totals and alerts that are kept current in batches: any order, repeats and restarts give one full run's result."""

import math
from datetime import date, timedelta

from pyspark.sql import functions as F

from rentscope.plans import sql
from rentscope.plans.payment_profile import monthly_summaries, rolling_profile
from rentscope.sources.tables import load_tables
from rentscope.streaming import collections, tickets
from rentscope.streaming.postings import create_posting_store

from helpers import duck_over, tables


def test_postings_in_any_batches_give_the_same_totals(spark, small, tmp_path):
    t = load_tables(spark, small)
    store = str(tmp_path)
    collections.store_charges(t, store)
    create_posting_store(spark, f"{store}/postings")
    part = F.pmod(F.xxhash64("posting_id", "event_time"), F.lit(3))
    batches = [t.postings.filter(part == i) for i in (2, 0, 1)]
    # The second batch is replayed, and the last one brings the first one's postings again.
    for number, batch in [(0, batches[0]), (1, batches[1]), (1, batches[1]), (2, batches[2].union(batches[0]))]:
        collections.apply_postings(t, batch, number, store)
    collections.store_charges(t, store)
    found = [tuple(r) for r in collections.read_collections(spark, store).collect()]
    key = lambda r: tuple(str(c) for c in r[:3])
    expected = duck_over(small).execute(sql.load("collections_rollup_store")).fetchall()
    assert [r[:7] for r in sorted(found, key=key)] == [r[:7] for r in sorted(expected, key=key)]


def ticket(number, priority, opened, closed=None):
    return {"ticket_id": number, "property_id": 1, "unit_id": 1, "priority": priority, "open_date": opened, "close_date": closed}


def test_alerts_are_raised_on_their_day_and_withdrawn_by_late_images(spark, tmp_path):
    june = lambda day: date(2025, 6, day)
    log = str(tmp_path / "alerts")
    first = [ticket(1, "High", june(1)), ticket(2, "Low", june(1)), ticket(3, "Urgent", june(1)), ticket(4, "High", june(1), june(5)),
             ticket(5, "High", june(1), june(4)), ticket(6, "Emergency", june(1) - timedelta(days=9))]

    def run(number, rows, day):
        state = tables(spark, maintenance=rows).maintenance
        tickets.update_alerts(state, log, number, june(1), june(day))
        changes = spark.read.parquet(f"{log}/batch_id={number}")
        return {r.ticket_id for r in tickets.read_alerts(spark, log).collect()}, {(r.ticket_id, r.raised) for r in changes.collect()}

    assert run(0, first, 4) == (set(), set())
    assert run(1, first, 5) == ({1, 4}, {(1, True), (4, True)})
    assert run(1, first, 5) == ({1, 4}, {(1, True), (4, True)})  # repeated after a failure
    # No new image, but its day has come; ticket 1 turns out to have been closed in time.
    late = [ticket(1, "High", june(1), june(3)), *first[1:]]
    assert run(2, late, 16) == ({2, 4}, {(1, False), (2, True)})
    assert run(3, late, 17) == ({2, 4}, set())


def test_rolling_profile_equals_exact_figures(spark, small):
    t = load_tables(spark, small)
    found = rolling_profile(monthly_summaries(t)).collect()
    charges = [(r.property_id, int(r.period_month[:4]) * 12 + int(r.period_month[5:]), r.tenant_id if r.amount_paid > 0 else None,
                r.payment_date and (r.payment_date - date.fromisoformat(f"{r.period_month}-01")).days) for r in t.charges().collect()]
    assert len(found) == len({c[:2] for c in charges}) + len({c[1] for c in charges})
    for row in found[::7]:
        month = int(row.period_month[:4]) * 12 + int(row.period_month[5:])
        mine = [c for c in charges if row.property_id in (None, c[0]) and month - 12 < c[1] <= month]
        payers, days = len({c[2] for c in mine} - {None}), sorted(c[3] for c in mine if c[3] is not None)
        assert row.payers == payers if payers < 100 else abs(row.payers - payers) <= 0.05 * payers
        assert row.paid_charges == len(days)
        for share, value in ((0.5, row.p50_days), (0.9, row.p90_days)):
            rank, slack = math.ceil(share * len(days)), max(1, 0.02 * len(days))
            assert value in days[max(0, math.floor(rank - 1 - slack)):math.ceil(rank + slack)] if days else value is None
