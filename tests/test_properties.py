"""Laws of the latest-row and record operators: row order, partitioning and
older rows do not change the result."""

from __future__ import annotations

import datetime as dt
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from airstate.operators.latest import latest_per_aircraft
from helpers import observations, ts

BASE = ts("2026-04-01 00:00:00")

# Generated rows are made up for the test.
rows = st.lists(
    st.fixed_dictionaries({
        "icao": st.sampled_from(["ABC123", "abc123", "", None, " ABC123", "~1F2E3D"]),
        "captured_at": st.one_of(st.none(), st.integers(0, 50).map(lambda s: BASE + dt.timedelta(seconds=s))),
        "altitude": st.one_of(st.none(), st.integers(-100, 40000)),
    }),
    min_size=1, max_size=30,
)


def _latest(spark, data, parts=1):
    df = observations(spark, data).repartition(parts)
    return sorted((r.icao or "\0", r.id) for r in latest_per_aircraft(df).collect())


@settings(max_examples=15, deadline=None)
@given(rows, st.randoms(use_true_random=False))
def test_order_and_partitioning_do_not_matter(spark, data, rnd):
    keyed = [dict(r, id=i + 1) for i, r in enumerate(data)]
    shuffled = keyed[:]
    rnd.shuffle(shuffled)
    assert _latest(spark, keyed) == _latest(spark, shuffled, parts=3)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_older_row_changes_nothing(spark, data):
    keyed = [dict(r, id=i + 1) for i, r in enumerate(data)]
    timed = [r for r in keyed if r["captured_at"] is not None]
    assume(timed)
    # An older row for a group that already has a latest row.
    older = dict(icao=timed[0]["icao"], captured_at=BASE - dt.timedelta(days=1), id=10_000)
    assert _latest(spark, keyed) == _latest(spark, keyed + [older])


def test_global_row_number_matches_sorted_order(spark):
    from pyspark.sql import functions as F

    from airstate.operators.ordering import global_row_number

    values = [(i % 97, i) for i in range(2000)]
    df = spark.createDataFrame(values, "a int, b int")
    got = global_row_number(df, [F.col("a").desc(), F.col("b")], partitions=7).collect()
    order = sorted(values, key=lambda v: (-v[0], v[1]))
    assert sorted((r.position, r.a, r.b) for r in got) == [(i + 1, a, b) for i, (a, b) in enumerate(order)]
