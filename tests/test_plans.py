"""Physical plans: time filters reach the Parquet scan, no observation or
message path uses a nested-loop or cartesian join, and Python runs only to
format file names."""

from __future__ import annotations

import os

import pytest

from airstate import jobs
from airstate.plans import exports as E
from airstate.plans import reports as P
from airstate.sources.tables import read_tables

FORBIDDEN_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    return read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def _plans(spark, tables):
    args = (jobs.FIRST_DATE, jobs.LAST_DATE, jobs.TZ, jobs.AS_OF)
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return {
        "window_aircraft_records": jobs.window_aircraft_records(spark, tables_dir),
        "live_snapshot": E.live_snapshot(tables, jobs.LIVE_AS_OF, 60),
        "rolling_snapshots": E.rolling_snapshots(tables, jobs.TICK_START, jobs.TICK_END, 3600, 3600),
        "session_export": E.session_export(tables, jobs.AS_OF, jobs.TZ),
        "historical_backfill": E.historical_backfill(tables, *args),
        "daily_activity": P.daily_activity(tables, *args),
        "session_observations": P.session_observations(tables, jobs.AS_OF),
        "unsessioned_observations": P.unsessioned_observations(tables, jobs.AS_OF),
        "active_session_timeline": P.session_timeline(tables.sessions, jobs.TICK_START, jobs.TICK_END, 60),
    }


def test_no_nested_loop_or_cartesian_joins(spark, tables):
    for name, df in _plans(spark, tables).items():
        plan = plan_of(df)
        for op in FORBIDDEN_JOINS:
            assert op not in plan, (name, op)


def test_python_only_for_file_names(spark, tables):
    for name, df in _plans(spark, tables).items():
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan, name
        expected = 1 if name in ("session_export", "historical_backfill") else 0
        assert plan.count("ArrowEvalPython") == expected, name


def test_time_bounds_pushed_to_scan(spark, tables):
    plans = _plans(spark, tables)
    for name in ("window_aircraft_records", "live_snapshot", "rolling_snapshots", "historical_backfill",
                 "daily_activity", "session_export", "session_observations"):
        scans = [line for line in plan_of(plans[name]).splitlines()
                 if "FileScan parquet" in line and "captured_at" in line]
        assert scans, name
        assert any("GreaterThanOrEqual(captured_at" in line for line in scans), name


def test_latest_row_limited_before_shuffle(spark, tables):
    plan = plan_of(jobs.latest_per_aircraft(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")))
    assert "WindowGroupLimit" in plan
    assert plan.index("WindowGroupLimit") != plan.rindex("WindowGroupLimit")
