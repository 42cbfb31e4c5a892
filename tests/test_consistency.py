"""Jobs without reference SQL, checked against an exact companion, a
brute-force computation in Python, or a law they must satisfy."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from airstate import jobs
from compare import duckdb_rows


def tables_dir(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_aircraft_within_five_percent(spark, scale):
    exact = {r.day: r.aircraft for r in jobs.daily_activity(spark, tables_dir(scale)).collect()}
    approx = {r.day: r.aircraft for r in jobs.approx_aircraft_per_day(spark, tables_dir(scale)).collect()}
    assert exact.keys() == approx.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, day


def test_daily_counts_add_up(spark):
    rows = jobs.daily_activity(spark, tables_dir()).collect()
    params = jobs.sql_params()
    _, total = duckdb_rows(tables_dir(), f"""
        WITH d AS (SELECT min(day_start) AS lo, max(day_end) AS hi FROM (
          SELECT timezone({params['tz']}, CAST(d AS TIMESTAMP)) AS day_start,
                 least(timezone({params['tz']}, CAST(d + INTERVAL 1 DAY AS TIMESTAMP)), {params['as_of']}) AS day_end
          FROM generate_series(CAST({params['first_date']} AS TIMESTAMP), CAST({params['last_date']} AS TIMESTAMP), INTERVAL 1 DAY) g(d)))
        SELECT (SELECT count(DISTINCT id) FROM adsb_snapshots, d WHERE captured_at >= lo AND captured_at < hi),
               (SELECT count(DISTINCT id) FROM adsb_messages, d WHERE received_at >= lo AND received_at < hi)""")
    assert sum(r.observations for r in rows) == total[0][0]
    assert sum(r.messages for r in rows) == total[0][1]


def test_replay_documents_agree_with_window_counts(spark):
    counts = {(r.day, r.session_id): r for r in jobs.replay_window_counts(spark, tables_dir()).collect()}
    docs = jobs.historical_backfill(spark, tables_dir()).collect()
    written = {k for k, r in counts.items() if r.written}
    assert {(d.day, d.session_id) for d in docs} == written
    for d in docs:
        c = counts[(d.day, d.session_id)]
        body = json.loads(d.body)
        assert d.aircraft_count == len(body["aircraft"]) == c.aircraft
        assert d.messages == body["messages"] == c.messages
        assert body["now"] == pytest.approx(d.window_end.timestamp())
        seen = [a["seen"] for a in body["aircraft"]]
        assert seen == sorted(seen)


def test_session_documents_agree_with_summary(spark):
    summary = {r.session_id: r for r in jobs.session_aircraft_summary(spark, tables_dir()).collect()}
    docs = jobs.session_export(spark, tables_dir()).collect()
    assert {d.session_id for d in docs} == set(summary)
    for d in docs:
        body = json.loads(d.body)
        assert d.aircraft_count == len(body["aircraft"]) == summary[d.session_id].aircraft
        assert d.messages == summary[d.session_id].messages
        hexes = [a["hex"] for a in body["aircraft"]]
        assert all(h != "" for h in hexes)
        for a in body["aircraft"]:
            assert list(a)[:2] == ["hex", "type"]
            assert ("lat" in a) == ("lon" in a) == ("seen_pos" in a)


def test_export_names_match_zoneinfo(spark):
    names = {r.session_id: r.file_name for r in jobs.export_names(spark, tables_dir()).collect()}
    _, sessions = duckdb_rows(tables_dir(), "SELECT id, epoch_us(started_at) FROM adsb_sessions")
    zone = ZoneInfo(jobs.TZ)
    for sid, us in sessions:
        t = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)
        assert names[sid] == f"{jobs.PREFIX}_{t.astimezone(zone).strftime('%Y%m%d_%H%M%S%Z')}.json"


def test_name_collisions_brute_force(spark):
    docs = jobs.historical_backfill(spark, tables_dir()).collect()
    _, starts = duckdb_rows(tables_dir(), "SELECT id, epoch_us(started_at) FROM adsb_sessions")
    start = dict(starts)
    by_name = defaultdict(list)
    for d in docs:
        by_name[d.file_name].append((d.day, start[d.session_id], d.session_id))
    expected = {}
    for name, rows in by_name.items():
        if len(rows) < 2:
            continue
        for rank, (day, _, sid) in enumerate(sorted(rows, reverse=True), 1):
            expected[(day, sid)] = (name, rank)
    got = {(r.day, r.session_id): (r.file_name, r.rank) for r in jobs.replay_name_collisions(spark, tables_dir()).collect()}
    assert got == expected


def test_rotation_against_duckdb(spark):
    from airstate import sql

    params = jobs.sql_params()
    ticks = sql.load("active_session_timeline", **params).replace("SELECT tick, session_id FROM", "SELECT k, tick, session_id FROM", 1)
    text = f"""
      WITH t AS ({ticks}),
      p AS (SELECT tick, session_id AS s, lag(session_id) OVER (ORDER BY k) AS p FROM t),
      w AS (
        SELECT tick, 0 AS o, 'final' AS kind, p AS session_id FROM p WHERE p IS NOT NULL AND p IS DISTINCT FROM s
        UNION ALL SELECT tick, 1, 'rolling', s FROM p WHERE s IS NOT NULL
        UNION ALL SELECT tick, 2, 'latest', s FROM p WHERE s IS NOT NULL)
      SELECT tick, CAST(row_number() OVER (PARTITION BY tick ORDER BY o) AS INTEGER) AS seq, kind, session_id FROM w"""
    _, expected = duckdb_rows(tables_dir(), text)
    got = jobs.live_session_rotation(spark, tables_dir()).select("tick", "seq", "kind", "session_id").collect()
    norm = lambda rows: sorted((t.replace(tzinfo=None) if t.tzinfo is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None), s, k, i) for t, s, k, i in rows)
    assert norm([tuple(r) for r in got]) == norm(expected)


def test_written_summary_matches_export_summary(spark):
    from airstate.operators import sessions as S
    from airstate.plans import exports as E
    from airstate.plans import reports as P
    from airstate.sources.tables import read_tables

    t = read_tables(spark, tables_dir())
    args = (jobs.FIRST_DATE, jobs.LAST_DATE, jobs.TZ, jobs.AS_OF)
    docs = E.historical_backfill(t, *args)
    got = P.written_summary(docs, S.day_windows(t.sessions, *args),
                            S.local_days(spark, *args)).collect()
    expected = jobs.export_summary(spark, tables_dir()).collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in expected)
