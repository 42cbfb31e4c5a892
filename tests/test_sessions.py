"""Session windows, local days, export names, the polling timeline and the
writes of the live exporter."""

from __future__ import annotations

import datetime as dt

from airstate.functions.names import export_file_name
from airstate.operators import sessions as S
from airstate.operators import timeline as TL
from helpers import sessions, ts
from pyspark.sql import functions as F


def test_local_days_across_daylight_saving(spark):
    days = S.local_days(spark, "2026-03-08", "2026-03-08", "America/New_York", "2027-01-01T00:00:00Z").first()
    assert days.day_start.astimezone(dt.timezone.utc) == ts("2026-03-08 05:00:00")
    assert (days.day_end - days.day_start) == dt.timedelta(hours=23)
    days = S.local_days(spark, "2026-11-01", "2026-11-01", "America/New_York", "2027-01-01T00:00:00Z").first()
    assert days.day_start.astimezone(dt.timezone.utc) == ts("2026-11-01 04:00:00")
    assert (days.day_end - days.day_start) == dt.timedelta(hours=25)


def test_export_names(spark):
    df = spark.createDataFrame([(ts("2026-05-11 02:19:33.9"),)], "t timestamp")
    name = lambda tz, replay=False: df.select(export_file_name(F.col("t"), tz, "aircraft", replay)).first()[0]
    assert name("America/New_York") == "aircraft_20260510_221933EDT.json"
    assert name("UTC", True) == "aircraft_replay_20260511_021933UTC.json"
    assert name("America/Sao_Paulo") == "aircraft_20260510_231933-03.json"


def test_current_session_boundaries(spark):
    s = sessions(spark, [(1, ts("2026-01-01 00:00"), ts("2026-01-01 10:00")),
                         (2, ts("2026-01-01 10:00"), None),
                         (3, ts("2026-01-01 05:00"), ts("2026-01-01 05:00"))])
    assert [r.id for r in S.current_session(s, "2026-01-01T10:00:00Z").collect()] == [2]
    assert [r.id for r in S.current_session(s, "2026-01-01T05:00:00Z").collect()] == [1]
    assert S.current_session(s, "2025-12-31T23:59:59Z").count() == 0


def _rotation(spark, session_rows, n_ticks):
    s = sessions(spark, session_rows)
    start, end = "2026-01-01T00:00:00Z", f"2026-01-01T00:0{n_ticks - 1}:00Z"
    tick_df = TL.ticks(spark, start, end, 60)
    timeline = TL.active_sessions(s, tick_df, start, end)
    writes = TL.rotation(timeline).orderBy("k", "seq").collect()
    return [(w.k + 1, w.kind, w.session_id) for w in writes]


def test_live_rotation_sequence(spark):
    # Tick 1 none, 2-3 session A, 4 session B, 5-6 none.
    a = (1, ts("2026-01-01 00:00:30"), ts("2026-01-01 00:02:30"))
    b = (2, ts("2026-01-01 00:02:30"), ts("2026-01-01 00:03:30"))
    got = _rotation(spark, [a, b], 6)
    assert got == [
        (2, "rolling", 1), (2, "latest", 1),
        (3, "rolling", 1), (3, "latest", 1),
        (4, "final", 1), (4, "rolling", 2), (4, "latest", 2),
        (5, "final", 2),
    ]


def test_nested_session_switches_in_and_out(spark):
    outer = (1, ts("2026-01-01 00:00:00"), ts("2026-01-01 00:05:00"))
    inner = (2, ts("2026-01-01 00:01:30"), ts("2026-01-01 00:02:30"))
    s = sessions(spark, [outer, inner])
    start, end = "2026-01-01T00:00:00Z", "2026-01-01T00:05:00Z"
    timeline = TL.active_sessions(s, TL.ticks(spark, start, end, 60), start, end)
    kinds = [(r.previous_session_id, r.session_id, r.kind) for r in TL.transitions(timeline).orderBy("k").collect()]
    assert kinds == [(None, 1, "open"), (1, 2, "switch"), (2, 1, "switch"), (1, None, "close")]


def test_session_between_ticks_is_missed(spark):
    s = sessions(spark, [(6, ts("2026-01-01 00:00:10"), ts("2026-01-01 00:00:40"))])
    start, end = "2026-01-01T00:00:00Z", "2026-01-01T00:02:00Z"
    timeline = TL.active_sessions(s, TL.ticks(spark, start, end, 60), start, end)
    assert [r.id for r in TL.missed_sessions(s, timeline, start, end).collect()] == [6]


def test_overlaps(spark):
    s = sessions(spark, [(1, ts("2026-01-01 00:00"), ts("2026-01-01 10:00")),
                         (2, ts("2026-01-01 02:00"), ts("2026-01-01 03:00")),
                         (3, ts("2026-01-01 09:00"), ts("2026-01-01 12:00")),
                         (4, ts("2026-01-01 12:00"), ts("2026-01-01 13:00"))])
    got = sorted(tuple(r) for r in S.session_overlaps(s, "2026-02-01T00:00:00Z").collect())
    assert got == [(1, 2, "nested", 3600.0), (1, 3, "overlap", 3600.0)]
