"""Zone-less timestamps from a database are read as UTC instants whatever
the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airstate.sources.jdbc import ntz_as_utc


def test_ntz_read_as_utc(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30, 0, 123456),)], "t timestamp_ntz")
        us = df.select(F.unix_micros(ntz_as_utc(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = dt.datetime(2026, 3, 8, 2, 30, 0, 123456, tzinfo=dt.timezone.utc).timestamp()
    assert us == round(expected * 1_000_000)
