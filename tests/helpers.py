"""Building small observation, session and message tables in tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airstate.sources.tables import MESSAGE_SCHEMA, OBSERVATION_SCHEMA, SESSION_SCHEMA, Tables

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def observations(spark: SparkSession, rows: list[dict]) -> DataFrame:
    full = []
    for i, r in enumerate(rows):
        row = {name: None for name in OBSERVATION_SCHEMA.names}
        row["id"] = i + 1
        row.update(r)
        full.append(tuple(row[n] for n in OBSERVATION_SCHEMA.names))
    return spark.createDataFrame(full, OBSERVATION_SCHEMA)


def sessions(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SESSION_SCHEMA)


def messages(spark: SparkSession, times: list[dt.datetime | None]) -> DataFrame:
    return spark.createDataFrame([(i + 1, t, None, 17, None) for i, t in enumerate(times)], MESSAGE_SCHEMA)


def tables(spark, obs_rows, session_rows, message_times) -> Tables:
    return Tables(observations(spark, obs_rows), sessions(spark, session_rows), messages(spark, message_times))
