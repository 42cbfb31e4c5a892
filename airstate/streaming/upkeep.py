"""Replay documents kept up to date while late rows still arrive.

Observations and messages are read as one stream. Each batch finds the (local day,
session) windows that its rows fall into and adds to two logs: the latest row of each
aircraft and window in the batch, and the message ids of each window. Only the
documents of these windows are put together again, from the logs of their days, and
only those whose text has changed are written. A file that several sessions of a day
share holds the document of the one that started last.

The sessions, and the instant that ends open ones, are fixed when the upkeep starts.
Everything a batch writes is keyed by its id and depends only on the batches before
it, so a batch that is run again after a failure leaves the same tables and files.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from airstate.functions.names import export_file_name
from airstate.operators.documents import assemble
from airstate.operators.intervals import join_windows, prepare_windows
from airstate.operators.latest import latest_per_aircraft
from airstate.operators.records import aircraft_records
from airstate.operators.sessions import day_windows
from airstate.plans.exports import SESSION_DOCUMENT_COLUMNS
from airstate.sinks.documents import remove_documents, write_documents
from airstate.sources.tables import (MESSAGES, OBSERVATION_SCHEMA, OBSERVATIONS, SESSIONS, read_table,
                                     stream_table)
from airstate.streaming.versions import BatchLog, VersionedTable

_KEYS = ("day", "session_id")
_WINDOW = [T.StructField("day", T.DateType()), T.StructField("session_id", T.LongType())]
_DOCUMENT = T.StructType([
    *_WINDOW, T.StructField("batch", T.LongType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("now", T.DoubleType()), T.StructField("messages", T.LongType()),
    T.StructField("aircraft_count", T.IntegerType()), T.StructField("body", T.StringType())])


def _newest(documents: DataFrame) -> DataFrame:
    """The last version of every document."""
    rest = [c for c in _DOCUMENT.names if c not in _KEYS]
    return documents.groupBy(*_KEYS).agg(F.max_by(F.struct(*rest), "batch").alias("d")).select(*_KEYS, "d.*")


@dataclass(frozen=True)
class ReplaySettings:
    """What to replay, from which folder of tables, and where files and state go."""

    tables_dir: str
    output_dir: str
    state_dir: str
    first_date: str
    last_date: str
    as_of: str
    tz: str = "UTC"
    prefix: str = "aircraft"


class ReplayUpkeep:
    """The tables behind a folder of replay documents."""

    def __init__(self, settings: ReplaySettings):
        def log(name: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]) -> BatchLog:
            return BatchLog(posixpath.join(settings.state_dir, name), schema, merge, partition="day")

        self.settings = settings
        self.windows = VersionedTable(posixpath.join(settings.state_dir, "windows"))
        self.latest = log("latest", T.StructType([*_WINDOW, *OBSERVATION_SCHEMA]), lambda rows: latest_per_aircraft(rows, _KEYS))
        self.received = log("received", T.StructType([*_WINDOW, T.StructField("id", T.LongType())]), lambda rows: rows.distinct())
        self.documents = log("documents", _DOCUMENT, _newest)
        self._files: set[str] = set()

    def fix_windows(self, spark: SparkSession) -> None:
        """Store the replay windows, unless an earlier run has."""
        if self.windows.newest(spark) is None:
            s = self.settings
            windows = day_windows(read_table(spark, s.tables_dir, SESSIONS), s.first_date, s.last_date, s.tz, s.as_of)
            self.windows.write(windows.withColumn("file_name", export_file_name(F.col("started_at"), s.tz, s.prefix, replay=True)), 0)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Take in a batch of ``observation`` and ``message`` structs."""
        spark = rows.sparkSession
        windows = self.windows.read(spark)
        bounds = prepare_windows(windows.select(*_KEYS, "window_start", "window_end"))
        seen = join_windows(rows.where("observation is not null").select("observation.*"), windows, "captured_at", prepared=bounds)
        self.latest.add(latest_per_aircraft(seen, _KEYS), batch_id)
        heard = join_windows(rows.where("message is not null").select("message.*"), windows, "received_at", prepared=bounds)
        self.received.add(heard.select(*_KEYS, "id").distinct(), batch_id)

        touched = self.latest.added(spark, batch_id).select(*_KEYS).unionByName(
            self.received.added(spark, batch_id).select(*_KEYS)).distinct()
        days = [row.day for row in touched.select("day").distinct().collect()]  # of the replayed range at most
        self._rewrite(spark, windows.join(touched, list(_KEYS), "left_semi"), days, batch_id)

    def _rewrite(self, spark: SparkSession, windows: DataFrame, days: list, batch_id: int) -> None:
        """Put the documents of ``windows`` together and write those that changed."""
        def of_days(log: BatchLog, before: int) -> DataFrame:
            return log.read(spark, before).where(F.col("day").isin(days))

        latest = latest_per_aircraft(of_days(self.latest, batch_id + 1), _KEYS).join(
            windows.select(*_KEYS, "window_end"), list(_KEYS))
        records = aircraft_records(latest, F.col("window_end"), keep=[*_KEYS, "icao", "captured_at", "id"], document=True)
        counts = of_days(self.received, batch_id + 1).groupBy(*_KEYS).agg(F.count_distinct("id").alias("messages"))
        before = _newest(of_days(self.documents, batch_id)).select(*_KEYS, F.col("body").alias("old_body"))
        # A window that has never had an aircraft has no document.
        changed = assemble(records, counts, windows, _KEYS).join(before, list(_KEYS), "left").where(
            ~F.col("body").eqNullSafe(F.col("old_body")) & (F.col("old_body").isNotNull() | (F.col("aircraft_count") > 0)))
        self.documents.add(changed.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

        documents = _newest(of_days(self.documents, batch_id + 1))
        names = documents.where(F.col("batch") == batch_id).select("day", "file_name").distinct()
        shown = F.when(F.col("aircraft_count") > 0, F.struct("started_at", "session_id", "batch", "body"))
        # Of the sessions that share a file, the last one with aircraft is shown.
        files = documents.join(names, ["day", "file_name"]).groupBy("day", "file_name").agg(
            F.max(shown).alias("d"), F.bool_or((F.col("aircraft_count") == 0) & (F.col("batch") == batch_id)).alias("emptied"))
        write = files.where((F.col("d.batch") == batch_id) | F.col("emptied")).where("d is not null").select("day", "file_name", "d.*")
        self._files.update(write_documents(write, self.settings.output_dir, group="day"))
        empty = {f"{r.day}/{r.file_name}" for r in files.where("d is null").select("day", "file_name").collect()}
        remove_documents(spark, self.settings.output_dir, sorted(empty & self._files))


def start_replay_upkeep(spark: SparkSession, settings: ReplaySettings, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Start keeping ``settings.output_dir`` up to date, one folder per local day.

    A document that loses its last aircraft, because a later row of the aircraft has
    no address, leaves the result; its file is removed if this run wrote it."""
    upkeep = ReplayUpkeep(settings)
    upkeep.fix_windows(spark)

    def whole(name: str, alias: str, other: str) -> DataFrame:
        rows = stream_table(spark, settings.tables_dir, name, max_files_per_trigger, max_bytes_per_trigger)
        return rows.select(F.struct(*rows.columns).alias(alias), F.lit(None).alias(other))

    observations = whole(OBSERVATIONS, "observation", "message")
    messages = whole(MESSAGES, "message", "observation")
    writer = observations.unionByName(messages).writeStream.foreachBatch(upkeep.apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def replay_documents(spark: SparkSession, settings: ReplaySettings) -> DataFrame:
    """All documents as of the last batch: ``day`` and the session document columns."""
    documents = _newest(ReplayUpkeep(settings).documents.read(spark))
    return documents.where("aircraft_count > 0").select("day", *SESSION_DOCUMENT_COLUMNS)
