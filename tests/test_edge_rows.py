"""Hand-made rows for the edge cases of the feature and report semantics.

All names, ids and amounts below are made up for the tests.
"""

from datetime import date, datetime, timezone

from rentscope.plans import collections, features, leasing, maintenance, occupancy, portfolio, quality

from helpers import AS_OF, tables

PROPS = [{"property_id": 1, "name": "Elm Court", "city": "Springfield", "property_type": "Townhome",
          "total_units": 4, "year_built": 2010},
         {"property_id": 2, "name": "Oak Row", "city": "Springfield", "property_type": "Condominium",
          "total_units": 1, "year_built": 2020}]


def test_unit_rows(spark):
    units = [{"unit_id": 10, "property_id": 1, "unit_number": "007", "unit_type": "Studio", "sqft": 500,
              "market_rent": 1500.0, "floor": 1, "status": "Vacant"},
             {"unit_id": 11, "property_id": 1, "unit_number": "008", "unit_type": "Studio", "sqft": 0,
              "market_rent": 1600.0, "floor": 1, "status": "Notice"},
             {"unit_id": 12, "property_id": 1, "unit_number": "009", "unit_type": "1BR/1BA", "sqft": 700,
              "market_rent": 2000.0, "floor": 2, "status": "Active"},
             {"unit_id": 13, "property_id": 1, "unit_number": "010", "unit_type": "1BR/1BA", "sqft": 700,
              "market_rent": 2100.0, "floor": 2, "status": "Active"}]
    leases = [{"tenant_id": 100, "unit_id": 12, "full_name": "A. Person", "lease_start": date(2025, 1, 1),
               "lease_end": date(2026, 1, 1), "monthly_rent": 1900.0, "status": "Active"},
              {"tenant_id": 101, "unit_id": 13, "full_name": "B. Person", "lease_start": date(2025, 1, 1),
               "lease_end": date(2026, 1, 1), "monthly_rent": 2000.0, "status": "Active"},
              {"tenant_id": 102, "unit_id": 13, "full_name": "C. Person", "lease_start": date(2025, 2, 1),
               "lease_end": date(2026, 2, 1), "monthly_rent": 2050.0, "status": "Active"},
              {"tenant_id": 103, "unit_id": 11, "full_name": "D. Person", "lease_start": date(2024, 1, 1),
               "lease_end": date(2025, 1, 1), "monthly_rent": 1500.0, "status": "Moved Out"}]
    t = tables(spark, properties=PROPS, units=units, tenants=leases)
    rows = {(r.unit_id, r.tenant_id): r for r in features.unit_features(t, AS_OF).collect()}
    assert len(rows) == 5
    assert rows[(10, None)].actual_rent == 0.0 and rows[(10, None)].occupancy_status == "Vacant"
    assert rows[(10, None)].is_vacant == 1 and rows[(10, None)].loss_to_lease == 1500.0
    assert rows[(11, None)].occupancy_status == "Vacant" and rows[(11, None)].is_vacant == 0
    assert rows[(11, None)].rent_per_sqft is None
    assert rows[(12, 100)].occupancy_status == "Occupied" and rows[(12, 100)].rent_tier == "Mid-Range"
    assert rows[(10, None)].rent_tier == "Economy" and rows[(10, None)].property_age == 15
    kpis = portfolio.property_kpis(t).collect()[0]
    assert kpis.occupied == 3 and kpis.vacant == 1 and kpis.occupancy_pct == 75.0
    snap = portfolio.portfolio_snapshot(t).collect()[0]
    assert snap.total_units == 4 and snap.occupied_units == 3
    occ = features.property_occupancy(t).collect()[0]
    assert occ.total_units_counted == 5 and occ.occupied_units == 3
    assert occ.occupancy_rate + occ.vacancy_rate == 100.0
    multi = [r for r in quality.quality_keys(t).collect() if r.check_name == "multi_active_lease"]
    assert [(r.key_value, r.n) for r in multi] == [(13, 2)]


def test_charge_edges(spark):
    leases = [{"tenant_id": 100, "unit_id": 12, "full_name": "A. Person", "lease_start": date(2024, 1, 1),
               "lease_end": date(2026, 1, 1), "monthly_rent": 1000.0, "status": "Active"},
              {"tenant_id": 101, "unit_id": 13, "full_name": "B. Person", "lease_start": date(2024, 1, 1),
               "lease_end": date(2026, 1, 1), "monthly_rent": 1000.0, "status": "Active"}]
    base = {"tenant_id": 100, "unit_id": 12, "property_id": 1}
    charges = [
        {**base, "payment_id": 1, "period_month": "2025-05", "amount_due": 1000.0, "amount_paid": 0.0,
         "payment_date": None, "status": "Delinquent"},
        {**base, "payment_id": 2, "period_month": "2025-05", "amount_due": 1000.0, "amount_paid": 1000.0,
         "payment_date": date(2025, 6, 20), "status": "Paid"},
        {**base, "payment_id": 3, "period_month": "2025-06", "amount_due": 50.0, "amount_paid": 20.0,
         "payment_date": date(2025, 6, 3), "status": "Partial"},
        {**base, "payment_id": 3, "period_month": "2025-06", "amount_due": 50.0, "amount_paid": 20.0,
         "payment_date": date(2025, 6, 3), "status": "Partial"},
        {**base, "payment_id": 4, "period_month": "2025-06", "amount_due": 0.0, "amount_paid": 0.0,
         "payment_date": None, "status": "Delinquent"},
        {**base, "payment_id": 5, "period_month": "2024-06", "amount_due": 100.0, "amount_paid": 120.0,
         "payment_date": date(2024, 5, 28), "status": "Paid"},
    ]
    units = [{"unit_id": 12, "property_id": 1, "unit_number": "009", "unit_type": "1BR/1BA", "sqft": 700,
              "market_rent": 1100.0, "floor": 2, "status": "Active"}]
    t = tables(spark, properties=PROPS, units=units, tenants=leases, rent_roll=charges)
    feats = {r.payment_id: r for r in features.charge_features(t).collect()}
    assert len(feats) == 5
    assert feats[1].days_to_pay is None and feats[1].late_flag == 0
    assert feats[2].days_to_pay == 50 and feats[2].late_flag == 1
    assert feats[5].days_to_pay == -4 and feats[5].quarter == "Q2 2024"
    months = {r.period_month: r for r in collections.monthly_collections(t).collect()}
    assert months["2025-06"].total_charges == 2 and months["2025-06"].partial_count == 1
    assert months["2024-06"].uncollected == -20.0
    late = collections.delinquency(t).collect()
    assert sorted(r.payment_id for r in late) == [3, 4]
    behaviour = {r.tenant_id: r for r in features.payment_behaviour(t).collect()}
    assert behaviour[100].total_charges == 5 and behaviour[100].delinquent_count == 2
    tenant = {r.tenant_id: r for r in features.tenant_features(t, AS_OF).collect()}
    assert tenant[101].delinquency_risk_score is None and tenant[101].risk_tier is None
    bounds = quality.quality_bounds(t).collect()
    assert [(r.rule, r.row_key, r.value) for r in bounds] == [("paid_over_due", 5, 20.0)]


def test_ticket_edges(spark):
    tickets = [
        {"ticket_id": 1, "unit_id": 12, "property_id": 1, "category": None, "priority": "Urgent",
         "open_date": date(2025, 1, 1), "close_date": None, "cost": 0.0, "status": "Open"},
        {"ticket_id": 2, "unit_id": 12, "property_id": 1, "category": "HVAC", "priority": "Low",
         "open_date": date(2025, 6, 1), "close_date": None, "cost": 0.0, "status": "Open"},
        {"ticket_id": 3, "unit_id": 12, "property_id": 1, "category": "HVAC", "priority": "Low",
         "open_date": date(2025, 6, 20), "close_date": None, "cost": 0.0, "status": "Open"},
        {"ticket_id": 4, "unit_id": 12, "property_id": 9, "category": "HVAC", "priority": "High",
         "open_date": date(2025, 5, 1), "close_date": date(2025, 4, 28), "cost": None, "status": "Closed"},
        {"ticket_id": 5, "unit_id": 12, "property_id": 9, "category": "HVAC", "priority": "Emergency",
         "open_date": date(2025, 6, 28), "close_date": None, "cost": 0.0, "status": "Open"},
    ]
    t = tables(spark, properties=PROPS, maintenance=tickets)
    f = {r.ticket_id: r for r in features.maintenance_features(t, AS_OF).collect()}
    assert f[1].sla_days is None and f[1].sla_breach == 0
    assert f[2].sla_breach == 1 and f[3].sla_breach == 0
    assert f[4].resolution_days == -3 and f[4].cost_tier is None and f[4].name is None
    assert f[2].cost_tier == "No Cost"
    breaches = {(r.property_id, r.priority): (r.name, r.sla_breach_count)
                for r in maintenance.sla_breaches(t, AS_OF).collect()}
    assert breaches == {(1, "Low"): ("Elm Court", 1), (9, "Emergency"): (None, 1)}


def test_six_month_trend_drops_the_boundary_month(spark):
    occ = [{"occ_id": 1, "property_id": 1, "period_month": "2025-01", "total_units": 4, "occupied_units": 3,
            "vacant_units": 1, "occupancy_rate": 75.0, "avg_market_rent": 1.0, "avg_actual_rent": 1.0},
           {"occ_id": 2, "property_id": 1, "period_month": "2025-02", "total_units": 4, "occupied_units": 5,
            "vacant_units": -1, "occupancy_rate": 125.0, "avg_market_rent": 1.0, "avg_actual_rent": 1.0}]
    t = tables(spark, properties=PROPS, occupancy=occ)
    assert [r.occ_id for r in occupancy.occupancy_trend(t, AS_OF).collect()] == [2]
    assert [r.row_key for r in quality.quality_bounds(t).collect()] == [2]
    # Six months before the 31st of August is clamped to 2025-02-28, so February is the boundary month.
    kept = occupancy.occupancy_trend(t, date(2025, 8, 31)).collect()
    assert kept == []


def test_lease_windows_and_reversed_leases(spark):
    leases = [{"tenant_id": 1, "unit_id": 12, "full_name": "A", "lease_start": date(2025, 1, 15),
               "lease_end": date(2025, 3, 10), "monthly_rent": 1000.0, "status": "Moved Out"},
              {"tenant_id": 2, "unit_id": 12, "full_name": "B", "lease_start": date(2025, 5, 1),
               "lease_end": date(2025, 4, 1), "monthly_rent": 1000.0, "status": "Active"}]
    units = [{"unit_id": 12, "property_id": 1, "unit_number": "009", "unit_type": "1BR/1BA", "sqft": 700,
              "market_rent": 1100.0, "floor": 2, "status": "Active"}]
    t = tables(spark, properties=PROPS, units=units, tenants=leases)
    sched = sorted((r.tenant_id, r.period_month) for r in occupancy.charge_schedule(t).collect())
    # The second lease ends before it starts, but its window of 30 more days still holds the first of May.
    assert sched == [(1, "2025-02"), (1, "2025-03"), (1, "2025-04"), (2, "2025-05")]
    snap = {r.period_month: r.occupied_units for r in occupancy.occupancy_snapshot(t, "2025-01", "2025-05").collect()}
    assert snap == {"2025-01": 0, "2025-02": 1, "2025-03": 1, "2025-04": 0, "2025-05": 0}
    expiry = leasing.lease_expiration_detail(t, AS_OF).collect()
    assert [(r.tenant_id, r.expiry_bucket) for r in expiry] == [(2, "Expired")]


def test_constant_kpi_column_scales_to_null(spark):
    from rentscope.plans import charts

    # Two made-up properties with identical units, leases and charges, so every KPI is equal.
    props = [{**PROPS[0], "property_id": 1}, {**PROPS[0], "property_id": 2, "name": "Twin Court"}]
    units = [{"unit_id": 10 + p, "property_id": p, "unit_number": "001", "unit_type": "Studio", "sqft": 500,
              "market_rent": 1000.0, "floor": 1, "status": "Active"} for p in (1, 2)]
    leases = [{"tenant_id": 100 + p, "unit_id": 10 + p, "full_name": "A", "lease_start": date(2025, 1, 1),
               "lease_end": date(2026, 1, 1), "monthly_rent": 900.0, "status": "Active"} for p in (1, 2)]
    charges = [{"payment_id": p, "tenant_id": 100 + p, "unit_id": 10 + p, "property_id": p, "period_month": "2025-06",
                "amount_due": 900.0, "amount_paid": 900.0, "payment_date": date(2025, 6, 2), "status": "Paid"}
               for p in (1, 2)]
    t = tables(spark, properties=props, units=units, tenants=leases, rent_roll=charges)
    rows = charts.kpi_heatmap(t).collect()
    assert len(rows) == 2
    assert all(r.occupancy is None and r.collection is None and r.score is None for r in rows)


def _at(day, hour=12):
    return datetime(2025, 3, day, hour, tzinfo=timezone.utc)


def test_lease_rent_change(spark):
    units = [{"unit_id": 10, "property_id": 1, "unit_number": "001", "unit_type": "Studio", "market_rent": 1200.0},
             {"unit_id": 11, "property_id": 1, "unit_number": "002", "unit_type": "1BR/1BA", "market_rent": 1500.0}]

    def lease(tid, unit, start_year, rent):
        return {"tenant_id": tid, "unit_id": unit, "full_name": "A. Person", "lease_start": date(start_year, 1, 1),
                "lease_end": date(start_year, 12, 31), "monthly_rent": rent, "status": "Moved Out"}

    leases = [lease(100, 10, 2020, 1000.0), lease(101, 10, 2021, 1100.0), lease(101, 10, 2021, 1100.0),
              lease(102, 10, 2022, 990.0), lease(103, 10, 2023, None), lease(104, 10, 2024, 1200.0),
              lease(110, 11, 2021, 0.0), lease(111, 11, 2022, 500.0),
              lease(120, None, 2020, 700.0), lease(121, None, 2021, 900.0)]
    t = tables(spark, properties=PROPS, units=units, tenants=leases)
    got = {(r.property_id, r.unit_type): tuple(r)[2:] for r in leasing.lease_rent_change(t).collect()}
    assert got == {(1, "Studio"): (2, -5.0, 0.0, 1, 1), (1, "1BR/1BA"): (1, 500.0, None, 1, 0)}
