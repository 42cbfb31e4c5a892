"""Normalisation of observations into aircraft records, worked out by hand
from the exporter's rules."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from airstate.operators.records import aircraft_records
from helpers import observations, ts

# Addresses, callsigns, registrations and snapshots below are made up for the
# test, including the deliberately broken JSON.
REF = ts("2026-05-11 02:20:00")
AGO = REF - dt.timedelta(seconds=12.34)
BASE = {"hex": "a1b2c3", "type": "adsb_icao", "seen": 12.3}


def record(spark, **row):
    row.setdefault("icao", "A1B2C3")
    row.setdefault("captured_at", AGO)
    if "snapshot" in row and not isinstance(row["snapshot"], str):
        row["snapshot"] = json.dumps(row["snapshot"])
    df = aircraft_records(observations(spark, [row]), REF, document=True)
    out = [json.loads(r[0]) for r in df.select(F.to_json("record")).collect()]
    return out[0] if out else None


CASES = [
    (dict(callsign="UAL123  ", registration=" N1 ", squawk="0421"),
     {"flight": "UAL123", "r": " N1 ", "squawk": "0421"}),
    (dict(callsign="", snapshot={"callsign": " DAL9 "}), {"flight": "DAL9"}),
    (dict(callsign="   ", snapshot={"callsign": "DAL9"}), {}),
    (dict(altitude=0, snapshot={"altitude": 900}), {"alt_baro": 0}),
    (dict(snapshot={"altitude": "ground", "speed": 12.5, "heading": None}), {"alt_baro": "ground", "gs": 12.5}),
    (dict(lat=40.5), {}),
    (dict(lat=0.0, snapshot={"lon": "-73.75"}), {"lat": 0.0, "lon": -73.75, "seen_pos": 12.3}),
    (dict(snapshot={"squawk": 421}), {"squawk": "421"}),
    (dict(snapshot={"squawk": 0}), {}),
    (dict(snapshot={"squawk": "0"}), {"squawk": "0"}),
    (dict(icao="", snapshot={"icao": "ABCDEF"}), {"hex": "abcdef"}),
    (dict(captured_at=REF + dt.timedelta(seconds=5)), {"seen": 0.0}),
    (dict(snapshot="[1, 2]"), {}),
    (dict(snapshot="{not json"), {}),
    (dict(type_desc='{"MAKER MODEL, variant",CODE}'), {"desc": "MAKER MODEL, variant"}),
    (dict(type_desc="{}", snapshot={"type_desc": "B738"}), {}),
    (dict(callsign=None, snapshot='{"callsign": "OLD1", "callsign": "NEW2"}'), {"flight": "NEW2"}),
    (dict(snapshot='{"lat": 43.1, "lon":'), {}),
    (dict(lat=1.0, snapshot='{"lon": 2.0} trailing'), {}),
    (dict(lat=1.0, snapshot='{"lon": 2.0}, {"lon": 3.0}'), {}),
    (dict(lat=1.0, snapshot="{'lon': 2.0}"), {}),
]


@pytest.mark.parametrize("row,change", CASES)
def test_golden_record(spark, row, change):
    expected = dict(BASE)
    expected.update(change)
    assert record(spark, **row) == expected


def test_null_address_is_dropped(spark):
    assert record(spark, icao=None) is None


def test_null_time_keeps_position_with_zero_age(spark):
    got = record(spark, captured_at=None, lat=1.0, lon=2.0)
    assert got == {"hex": "a1b2c3", "type": "adsb_icao", "lat": 1.0, "lon": 2.0, "seen_pos": 0.0}


@pytest.mark.parametrize("age,seen", [(0.05, 0.1), (0.15, 0.1), (0.25, 0.2), (0.35, 0.3), (0.45, 0.5),
                                      (12.34, 12.3), (0.75, 0.8), (2.675, 2.7)])
def test_age_rounding(spark, age, seen):
    got = record(spark, captured_at=REF - dt.timedelta(microseconds=round(age * 1e6)))
    assert got["seen"] == seen == round(age, 1)


def test_snapshot_problems(spark):
    from airstate.functions.snapshot import snapshot_problem

    # Snapshot texts made up for the test, some deliberately broken.
    cases = [('{"a": 1}', None), ("  {}  ", None), ("[]", "not_object"), ('"s"', "not_object"),
             ("12", "not_object"), ("null", "not_object"), ("{bad", "malformed"), ("", "malformed"),
             ('{"a": 1} trailing', "malformed"), ('{"a": 1}, {"b": 2}', "malformed"), (None, None),
             ('{"a": 1, "a": 2}', None), ("{'a': 1}", "malformed")]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, s string")
    got = dict(df.select("i", snapshot_problem(F.col("s"))).collect())
    assert [got[i] for i in range(len(cases))] == [p for _, p in cases]
