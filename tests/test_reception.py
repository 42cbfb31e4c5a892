"""Outages, range and encounters on a few made-up rows, worked out by hand."""

from __future__ import annotations

import pytest

from airstate.plans.reception import close_encounters, reception_range, receiver_outages
from helpers import messages, observations, sessions, ts


def test_outages_run_between_messages_and_session_bounds(spark):
    heard = messages(spark, [ts("2026-03-01T00:01:00"), ts("2026-03-01T00:01:59.999999"), ts("2026-03-01T00:03:00"),
                             ts("2026-03-01T00:03:00"), ts("2026-03-01T00:30:00"), None])
    windows = sessions(spark, [
        (1, ts("2026-03-01T00:00:00"), ts("2026-03-01T00:04:00")),
        (2, ts("2026-03-01T00:01:30"), ts("2026-03-01T00:02:40")),
        (3, ts("2026-03-01T00:10:00"), None),
        (4, ts("2026-03-01T00:05:00"), ts("2026-03-01T00:05:00")),
    ])
    got = receiver_outages(heard, windows, "2026-03-01T00:12:00Z").select("session_id", "seconds").collect()
    assert sorted(got) == [(1, 60.000001), (3, 120.0)]
    assert receiver_outages(heard.limit(0), windows.limit(0), "2026-03-01T00:12:00Z").isEmpty()
    with pytest.raises(ValueError):
        receiver_outages(heard, windows, "2026-03-01T00:12:00Z", 0)


def test_range_keeps_the_farthest_position_of_each_direction(spark):
    at = ts("2026-03-01T00:00:00")
    rows = observations(spark, [
        {"icao": "NEAR", "captured_at": at, "lat": 1.0, "lon": 0.0},
        {"icao": "FAR", "captured_at": at, "lat": 2.0, "lon": 0.0},
        {"icao": "WEST", "captured_at": at, "lat": 0.0, "lon": -1.0},
        {"icao": "SITE", "captured_at": at, "lat": 0.0, "lon": 0.0},
        {"icao": "FAULTY", "captured_at": at, "lat": 50.0, "lon": 0.0},
        {"icao": "BEYOND", "captured_at": at, "lat": 91.0, "lon": 0.0},
    ])
    got = reception_range(rows.unionByName(rows), 0, 0).select("bearing", "positions", "hex").collect()
    assert sorted(got) == [(0, 2, "far"), (270, 1, "west")]


def test_encounters_cross_the_date_line_and_leave_out_spellings(spark):
    def row(icao, time, lat, lon, altitude=3000):
        return {"icao": icao, "captured_at": ts(time), "lat": lat, "lon": lon, "altitude": altitude}

    rows = observations(spark, [
        row("AAA", "2026-03-01T00:00:00", 0.0, 179.99), row("~aaa ", "2026-03-01T00:00:01", 0.0, 179.99),
        row("BBB", "2026-03-01T00:01:00", 0.0, -179.99, 4000), row("BBB", "2026-03-01T00:01:01.000001", 0.0, -179.99),
        row("CCC", "2026-03-01T00:00:00", 0.0, 179.99, 0), row("DDD", "2026-03-01T00:00:00", 89.99, 0.0),
        row("EEE", "2026-03-01T00:00:00", 89.99, 180.0), row("FFF", "2026-03-01T00:00:00", 0.2, 179.99),
    ])
    got = close_encounters(rows.unionByName(rows)).select("aircraft_a", "aircraft_b", "contacts").collect()
    assert sorted(got) == [("aaa", "bbb", 2), ("ddd", "eee", 1)]
