"""Exported documents: envelope, ordering, empty windows, window bounds."""

from __future__ import annotations

import datetime as dt
import json
import random

from airstate.operators.latest import latest_per_tick
from airstate.plans import exports as E
from helpers import observations, tables, ts


# All aircraft rows and documents in these tests are made up for the test.


def test_empty_session_document(spark):
    t = tables(spark, [], [(1, ts("2026-05-11 01:00:00"), ts("2026-05-11 02:20:00"))], [])
    row = E.session_export(t, "2026-06-01T00:00:00Z").first()
    assert json.loads(row.body) == {"now": 1778466000.0, "messages": 0, "aircraft": []}
    assert row.aircraft_count == 0


def test_session_document_latest_state_and_order(spark):
    start, end = ts("2026-05-11 00:00:00"), ts("2026-05-11 01:00:00")
    obs = [
        dict(icao="AAA111", captured_at=start + dt.timedelta(minutes=5), lat=1.0, lon=2.0),
        dict(icao="AAA111", captured_at=start + dt.timedelta(minutes=50)),
        dict(icao="BBB222", captured_at=start + dt.timedelta(minutes=55), altitude=0),
        dict(icao="bbb222", captured_at=start + dt.timedelta(minutes=10)),
        dict(icao=None, captured_at=start + dt.timedelta(minutes=20), snapshot='{"icao":"CCC333"}'),
        dict(icao=None, captured_at=start + dt.timedelta(minutes=30), snapshot='{"icao":"DDD444"}'),
        dict(icao="EEE555", captured_at=start),
        dict(icao="FFF666", captured_at=end),
    ]
    msgs = [start, start + dt.timedelta(minutes=1), end, None]
    t = tables(spark, obs, [(7, start, end)], msgs)
    row = E.session_export(t, "2026-06-01T00:00:00Z").first()
    body = json.loads(row.body)
    assert body["messages"] == 2
    hexes = [a["hex"] for a in body["aircraft"]]
    # Newest first; the newest row of AAA111 has no position; null icao
    # rows form one group whose newest row wins.
    assert hexes == ["bbb222", "aaa111", "ddd444", "bbb222", "eee555"]
    assert body["aircraft"][0]["alt_baro"] == 0
    assert "lat" not in body["aircraft"][1]
    assert body["aircraft"][-1]["seen"] == 3600.0


def test_live_snapshot_includes_future_rows_unless_bounded(spark):
    as_of = ts("2026-05-11 02:20:00")
    obs = [dict(icao="AAA111", captured_at=as_of - dt.timedelta(seconds=60)),
           dict(icao="BBB222", captured_at=as_of + dt.timedelta(seconds=5)),
           dict(icao="CCC333", captured_at=as_of - dt.timedelta(seconds=61))]
    t = tables(spark, obs, [], [as_of, as_of + dt.timedelta(seconds=1), None])
    live = json.loads(E.live_snapshot(t, as_of, 60).first().body)
    assert [a["hex"] for a in live["aircraft"]] == ["bbb222", "aaa111"]
    assert live["aircraft"][0]["seen"] == 0.0 and live["messages"] == 3
    bounded = json.loads(E.live_snapshot(t, as_of, 60, bounded=True).first().body)
    assert [a["hex"] for a in bounded["aircraft"]] == ["aaa111"] and bounded["messages"] == 1


def test_rolling_snapshots_match_bounded_live_snapshots(spark):
    base = ts("2026-05-11 00:00:00")
    obs = [dict(icao=f"A{i % 3}", captured_at=base + dt.timedelta(seconds=37 * i), altitude=i) for i in range(40)]
    msgs = [base + dt.timedelta(seconds=23 * i) for i in range(60)] + [None]
    t = tables(spark, obs, [], msgs)
    end = base + dt.timedelta(minutes=20)
    rolling = {r.tick.astimezone(dt.timezone.utc): r for r in
               E.rolling_snapshots(t, base, end, refresh_seconds=120, max_age_seconds=300).collect()}
    assert len(rolling) == 11
    for tick, row in rolling.items():
        live = E.live_snapshot(t, tick, 300, bounded=True).first()
        assert json.loads(row.body) == json.loads(live.body), tick


def test_latest_row_per_tick_equals_brute_force(spark):
    start, minute = ts("2026-05-11 00:00:00"), dt.timedelta(minutes=1)
    rng = random.Random(5)
    rows = [dict(icao=rng.choice(["A", "a", "", None]), captured_at=start + dt.timedelta(seconds=rng.randrange(-9000, 200_000)))
            for _ in range(150)]
    rows += [dict(icao="A", captured_at=start + at) for at in (-60 * minute, 0 * minute, 0 * minute, 1439 * minute, 1440 * minute)]
    rows.append(dict(icao="A", captured_at=None))
    ticks, age = 3000, 60 * minute
    expected = set()
    for icao in ("A", "a", "", None):
        seen = sorted((r["captured_at"], i + 1) for i, r in enumerate(rows) if r["icao"] == icao and r["captured_at"])
        for k in range(ticks):
            held = [i for at, i in seen if start + k * minute - age <= at <= start + k * minute]
            if held:
                expected.add((k, icao, held[-1]))
    got = latest_per_tick(observations(spark, rows), start, 60_000_000, ticks, 3_600_000_000).select("k", "icao", "id").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_a_folder_without_messages_counts_none(spark, scratch):
    import os

    from airstate.plans.exports import live_snapshot
    from airstate.sources.tables import read_tables
    from helpers import observations, sessions, ts

    seen = [{"icao": "ABCDEF", "captured_at": ts("2026-04-01 00:00:00")}]
    observations(spark, seen).write.parquet(os.path.join(scratch, "adsb_snapshots.parquet"))
    sessions(spark, []).write.parquet(os.path.join(scratch, "adsb_sessions.parquet"))
    row = live_snapshot(read_tables(spark, scratch), "2026-04-01T00:00:10Z", 60).first()
    assert (row.messages, row.aircraft_count) == (0, 1)
