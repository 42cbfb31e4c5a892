"""Message counts of windows that overlap a lot, against a plain count."""

from __future__ import annotations

import datetime as dt
import random

from airstate.operators.sessions import overlapping_message_counts
from helpers import messages, ts

BEGIN = ts("2026-03-01T00:00:00")


def test_overlapping_windows_count_as_one_by_one(spark):
    draw = random.Random(7)

    def moment():
        # Few different moments, so that bounds, messages and full hours often coincide.
        return BEGIN + dt.timedelta(minutes=15 * draw.randrange(40))

    times = [moment() for _ in range(200)] + [None]
    windows = [(i, moment(), moment()) for i in range(150)] + [(150, BEGIN, None), (151, BEGIN, BEGIN)]
    rows = messages(spark, times)
    table = spark.createDataFrame(windows, "window_id int, window_start timestamp, window_end timestamp")
    got = dict(map(tuple, overlapping_message_counts(rows.unionByName(rows), table, ["window_id"]).collect()))
    assert got == {i: sum(bool(t and end and start <= t < end) for t in times) for i, start, end in windows}
    assert set(overlapping_message_counts(rows.limit(0), table, ["window_id"]).select("messages").distinct().collect()) == {(0,)}
