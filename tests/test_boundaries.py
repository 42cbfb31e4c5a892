"""Exact window edges: half-open windows, the rolling age bound, and the
range join against a brute-force check."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from airstate.operators.intervals import join_windows
from airstate.operators.observations import in_window, rolling
from helpers import observations, ts

START, END = ts("2026-04-02 00:00:00"), ts("2026-04-03 00:00:00")
US = dt.timedelta(microseconds=1)


def _ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_half_open_window(spark):
    obs = observations(spark, [
        dict(icao="A", captured_at=START), dict(icao="A", captured_at=END),
        dict(icao="A", captured_at=END - US), dict(icao="A", captured_at=START - US),
        dict(icao="A", captured_at=None),
    ])
    assert _ids(in_window(obs, START, END)) == [1, 3]
    assert _ids(in_window(obs, END, START)) == []


def test_rolling_age_bound(spark):
    as_of = ts("2026-04-02 12:00:00")
    obs = observations(spark, [
        dict(captured_at=as_of - dt.timedelta(seconds=60)),
        dict(captured_at=as_of - dt.timedelta(seconds=60) - US),
        dict(captured_at=as_of + dt.timedelta(hours=3)),
        dict(captured_at=as_of),
    ])
    assert _ids(rolling(obs, as_of, 60)) == [1, 3, 4]
    assert _ids(rolling(obs, as_of, 60, bounded=True)) == [1, 4]


def test_range_join_matches_brute_force(spark):
    rnd = random.Random(7)
    base = ts("2026-04-01 00:00:00")
    windows = []
    for i in range(40):
        s = base + dt.timedelta(seconds=rnd.randrange(0, 3 * 86400))
        e = s + dt.timedelta(seconds=rnd.randrange(-600, 86400))
        windows.append((i, s, e))
    windows += [(100, base, base), (101, base + dt.timedelta(hours=5), None)]
    times = [base + dt.timedelta(seconds=rnd.randrange(-3600, 4 * 86400)) for _ in range(500)] + [None]
    times += [w[1] for w in windows[:10]] + [w[2] for w in windows[:10]]
    rows = spark.createDataFrame([(j, t) for j, t in enumerate(times)], "id long, t timestamp")
    wdf = spark.createDataFrame([w for w in windows if w[2] is not None],
                                "w long, window_start timestamp, window_end timestamp")
    got = sorted((r.id, r.w) for r in join_windows(rows, wdf, "t", bucket_seconds=1800).collect())
    expected = sorted((j, w) for j, t in enumerate(times) for w, s, e in windows
                      if t is not None and e is not None and s <= t < e)
    assert got == expected
    # Over the broadcast cap the windows are not hinted for broadcast; the
    # shuffled join on the bucket gives the same pairs.
    capped = join_windows(rows, wdf, "t", bucket_seconds=1800, max_broadcast_rows=0)
    assert sorted((r.id, r.w) for r in capped.collect()) == expected
    outside = sorted(r.id for r in join_windows(rows, wdf, "t", how="left_anti").where(F.col("t").isNotNull()).collect())
    inside = {j for j, _ in expected}
    assert outside == sorted(j for j, t in enumerate(times) if t is not None and j not in inside)
