"""Session documents compared with a plain recount that polls the sessions
tick by tick, or walks through them for one date, as the exporter does."""

from __future__ import annotations

import datetime as dt
import json
import random
from zoneinfo import ZoneInfo

import pytest

from airstate.plans import exports as E
from helpers import tables, ts

START, MINUTE = ts("2026-03-28 22:00:00"), dt.timedelta(minutes=1)
AS_OF = START + 2000 * MINUTE


def at(minutes: float) -> dt.datetime:
    return START + minutes * MINUTE


# All sessions, aircraft and messages are made up for the test: sessions that
# follow at once, nest, are missed between ticks, are inverted or stay open.
SESSIONS = [(1, at(-30), at(45.5)), (2, at(45.5), at(200)), (3, at(90), at(120)), (4, at(300.2), at(300.8)),
            (5, at(400), at(390)), (6, at(500), at(500)), (7, at(700), at(1500)), (8, at(1600), None), (9, at(1600), at(1650))]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    seen = [dict(icao=rng.choice(["AB01", "AB02", "AB03", "AB04", "", None]), captured_at=at(rng.randrange(-600, 20_000) / 10))
            for _ in range(250)]
    seen += [dict(icao="AB05", captured_at=edge) for _, start, end in SESSIONS for edge in (start, end) if edge]
    heard = [at(rng.randrange(-600, 20_000) / 10) for _ in range(300)] + [s for _, s, _ in SESSIONS] + [None]
    return seen, heard


def document(rows, start, end):
    """Message count and (address, age) of each aircraft in ``[start, end)``, newest first."""
    seen, heard = rows
    latest = {}
    for row in seen:
        if start <= row["captured_at"] < end and row["captured_at"] >= latest.get(row["icao"], start):
            latest[row["icao"]] = row["captured_at"]
    aircraft = sorted(((t, icao) for icao, t in latest.items() if icao), key=lambda a: (-a[0].timestamp(), a[1]))
    return (sum(1 for t in heard if t and start <= t < end),
            [(icao.lower(), round((end - t).total_seconds(), 1)) for t, icao in aircraft])


def written(row):
    body = json.loads(row.body)
    assert body["now"] == row.now and len(body["aircraft"]) == row.aircraft_count
    return body["messages"], [(a["hex"], a["seen"]) for a in body["aircraft"]]


def test_finalised_sessions_equal_a_polling_loop(spark, rows):
    expected, previous = {}, None
    for k in range(1801):
        now = at(k)
        active = max(((start, i) for i, start, end in SESSIONS if start <= now and (end is None or end > now)), default=None)
        if previous and previous != active:
            expected[now.timestamp(), previous[1]] = document(rows, previous[0], now)
        previous = active
    docs = E.session_finalisation(tables(spark, rows[0], SESSIONS, rows[1]), START, at(1800)).collect()
    assert {(r.now, r.session_id): written(r) for r in docs} == expected
    assert len(docs) == len(expected) > 4


@pytest.mark.parametrize("date", ["2026-03-28", "2026-03-29", "2026-03-30", "2026-04-02"])
def test_replayed_date_equals_a_walk_through_its_sessions(spark, rows, date):
    """The second date is 23 hours long in the zone of the test."""
    zone, day = ZoneInfo("Europe/Berlin"), dt.date.fromisoformat(date)
    first, last = (dt.datetime.combine(d, dt.time(), zone).astimezone(dt.timezone.utc) for d in (day, day + dt.timedelta(days=1)))
    last, expected = min(last, AS_OF), {}
    for i, start, end in SESSIONS:
        if start < last and (end is None or end > first):
            stop = min(last, end or AS_OF)
            found = document(rows, max(start, first), stop)
            if found[1]:
                expected[i, stop.timestamp()] = found
    docs = E.historical_replay(tables(spark, rows[0], SESSIONS, rows[1]), date, "Europe/Berlin", AS_OF).collect()
    assert {(r.session_id, r.now): written(r) for r in docs} == expected
    assert len(docs) == len(expected)
