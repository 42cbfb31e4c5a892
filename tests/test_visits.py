"""Visits and the registry on a few made-up observations, worked out by hand."""

from __future__ import annotations

from airstate.plans.reports import aircraft_registry, aircraft_visits
from helpers import observations, ts


def test_visits_cross_hours_and_end_after_a_longer_gap(spark):
    rows = observations(spark, [
        {"icao": "ABC123", "captured_at": ts("2026-03-01T00:59:30"), "callsign": "TWO"},
        {"icao": "abc123", "captured_at": ts("2026-03-01T01:00:30"), "callsign": "ONE "},
        {"icao": "ABC123", "captured_at": ts("2026-03-01T01:01:30.000001")},
        {"icao": "ABC123", "captured_at": None},
        {"icao": "", "captured_at": ts("2026-03-01T01:00:00")},
    ])
    got = sorted(tuple(r) for r in aircraft_visits(rows.unionByName(rows)).select("hex", "observations", "flights").collect())
    assert got == [("abc123", 1, []), ("abc123", 2, ["ONE", "TWO"])]
    assert aircraft_visits(rows, 61).select("observations").collect() == [(3,)]


def test_registry_keeps_the_last_known_value_of_each_field(spark):
    rows = observations(spark, [
        {"icao": "ABC123", "captured_at": ts("2026-03-01T02:00:00"), "type_code": "NEW"},
        {"icao": "abc123", "captured_at": ts("2026-03-01T01:00:00"), "type_code": "OLD", "registration": "REG"},
        {"icao": "ABC123", "captured_at": ts("2026-03-01T03:00:00")},
        {"icao": "~abc123", "captured_at": ts("2026-03-01T03:00:00")},
    ])
    got = {r.hex: (r.r, r.t, r.desc) for r in aircraft_registry(rows).collect()}
    assert got == {"abc123": ("REG", "NEW", None), "~abc123": (None, None, None)}
