"""Rent drivers, column profile and anonymous release against plain computations."""

import collections
from datetime import date

import numpy as np
import pytest

from rentscope.plans.profile import column_profile
from rentscope.plans.release import release_leases
from rentscope.plans.rent_drivers import rent_drivers
from rentscope.sources.tables import load_tables, stored_frames

from helpers import tables


def plain_fit(units, properties):
    """Least squares on the whole table of units."""
    built = {p["property_id"]: p for p in properties}
    used = [(u, built[u["property_id"]]) for u in units if u["market_rent"] is not None and u["sqft"] > 0 and u["property_id"] in built]
    kinds = [("unit_type", sorted({u["unit_type"] for u, _ in used})[1:]), ("property_type", sorted({p["property_type"] for _, p in used})[1:])]
    names = [("intercept", ""), ("sqft", ""), ("floor", ""), ("age", ""), *[(kind, t) for kind, types in kinds for t in types]]
    table = np.array([[1, u["sqft"], u["floor"], 2025 - p["year_built"], *[(u | p)[kind] == t for kind, types in kinds for t in types]]
                      for u, p in used], float)
    rents = np.array([u["market_rent"] for u, _ in used])
    effects, _, rank, _ = np.linalg.lstsq(table, rents, rcond=None)
    inverse = np.linalg.pinv(table.T @ table)
    errors = np.sqrt(((rents - table @ effects) ** 2).sum() / (len(used) - rank) * np.diag(inverse)) if len(used) > rank else None
    return names, effects, errors, len(used)


def test_rent_drivers_equal_least_squares(spark, small):
    t = load_tables(spark, small)
    names, effects, errors, used = plain_fit(*[[r.asDict() for r in frame.collect()] for frame in (t.units, t.properties)])
    found = rent_drivers(t).collect()
    assert [(r.term, r.level) for r in found] == names and {r.units for r in found} == {used}
    assert np.allclose([r.effect for r in found], effects, rtol=1e-6, atol=1e-6)
    assert np.allclose([r.std_error for r in found], errors, rtol=1e-5)


def test_effects_that_the_units_leave_open_are_null(spark):
    properties = [{"property_id": 1, "property_type": "A", "year_built": 2000}, {"property_id": 2, "property_type": "B", "year_built": 2010}]
    # All units of a property share floor and type, so floor, age and both types can't be told apart.
    units = [{"unit_id": i, "property_id": 1 + i % 2, "unit_type": "XY"[i % 2], "sqft": 500 + 10 * i, "floor": i % 2,
              "market_rent": 1000.0 + 20 * i} for i in range(8)]
    found = {(r.term, r.level): r.effect for r in rent_drivers(tables(spark, properties=properties, units=units)).collect()}
    assert found.pop(("sqft", "")) == pytest.approx(2.0)
    assert set(found.values()) == {None}
    assert rent_drivers(tables(spark, properties=properties)).count() == 0


def test_column_profile_is_within_its_errors(spark, small):
    t = load_tables(spark, small)
    found = {(r.table_name, r.column_name): r for r in column_profile(t).collect()}
    assert len(found) == sum(len(f.columns) for f in stored_frames(t).values())
    for name, frame in stored_frames(t).items():
        rows = frame.selectExpr(*[f"cast({c} AS string) AS {c}" for c in frame.columns]).collect()
        for column in frame.columns:
            counts = collections.Counter(r[column] for r in rows)
            row, nulls = found[name, column], counts.pop(None, 0)
            assert (row.total_rows, row.null_rows) == (len(rows), nulls)
            assert abs(row.distinct_values - len(counts)) <= (0.05 * len(counts) if len(counts) >= 100 else 0)
            assert abs(row.top_rows - counts[row.top_value]) <= 0.01 * len(rows)
            assert max(counts.values(), default=0) - counts[row.top_value] <= 0.01 * len(rows)
            if dict(frame.dtypes)[column] == "string" and counts:
                assert (row.min_value, row.max_value) == (min(counts), max(counts))


def test_profile_of_empty_and_null_columns(spark):
    rows = {(r.table_name, r.column_name): r for r in column_profile(tables(spark, properties=[{"property_id": 5}])).collect()}
    for key, total in ((("rental_properties", "city"), 1), (("tenants", "email"), 0)):
        assert tuple(rows[key])[2:] == (total, total, 0, None, None, None, 0)
    assert tuple(rows["rental_properties", "property_id"])[2:] == (1, 0, 1, "5", "5", "5", 1)


def test_no_released_lease_stands_out(spark, tmp_path):
    properties = [{"property_id": 1, "city": " Elm ", "property_type": "A"}, {"property_id": 2, "city": None, "property_type": "A"}]
    units = [{"unit_id": i, "property_id": i, "unit_type": "X"} for i in (1, 2, 3)]
    # Made-up leases: four in one property, two in another with a null city, and two that lead to no property.
    leases = [{"tenant_id": i, "unit_id": u, "lease_start": date(2024, 1, 1), "monthly_rent": 1250.0} for i, u in enumerate([1, 1, 1, 1, 2, 2, 3, 9])]
    t = tables(spark, properties=properties, units=units, tenants=leases)
    for k, expected, withheld in ((2, {(1, "elm"): 4, (1, None): 2}, 2), (3, {(1, "elm"): 4}, 4), (6, {(2, None): 6}, 2), (7, {}, 8)):
        released = release_leases(spark, t, str(tmp_path / str(k)), k).collect()
        assert collections.Counter((r.detail_level, r.city) for r in released) == expected
        assert {r.monthly_rent for r in released} <= {1300.0}
        assert spark.read.parquet(str(tmp_path / str(k) / "withheld")).first().leases == withheld
