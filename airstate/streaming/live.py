"""The live exporter as a restartable Structured Streaming job.

Each polling tick is a row of a tick stream (a folder of Parquet files, one
per span of ticks, read with ``maxFilesPerTrigger``). For every micro-batch
of ticks, ``foreachBatch``:

1. finds each tick's active session in the sessions table; the session of the
   tick before the batch is the one that the last batch stored, so a session
   whose end is recorded late is still left, and finalised, when it is noticed;
2. lists the tick's writes in order: 'final' for a session just left,
   'rolling' for the active session and 'latest' for the fixed-name mirror;
3. keeps only the last write of each file name in the batch, and only where
   it is newer than what the manifest says the folder already holds;
4. computes those bodies: a whole-session document over
   ``[started_at, tick)`` for 'final', the bounded live snapshot at the tick
   for 'rolling' and 'latest';
5. writes the files (overwriting renames), then records the new manifest
   version, the batch's last session and its ticks in the tick log, all keyed
   by batch id.

Progress lives in the stream checkpoint; the manifest and tick log live
beside it. A batch that is run again after a failure rewrites the same
files with the same bodies and the same manifest version, so a stop and
restart at any point ends in the same folder as an uninterrupted run, with
no finalisation lost or repeated.

Observations and messages arrive as streams of their own: ingest streams
append every micro-batch of the recorder's files to landing tables owned by
the exporter (one folder per batch id, so a replayed batch rewrites the same
folder). Before anything else, each tick batch stores which landed batches it
sees and a copy of the sessions table, as the exporter polls its database once
per tick. A batch that is run again reads the same rows, whatever has landed
since.

Message totals grow with the table, so they are kept per UTC day: copies of a
message share its time, hence distinct counts of separate days add up. An ingest
batch recounts only the days that its rows touch, and a tick adds the counts of
the days before it to what its own day has received so far.
"""

from __future__ import annotations

import posixpath
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from airstate.functions.names import export_file_name
from airstate.operators import documents as D
from airstate.operators import timeline as TL
from airstate.operators.intervals import broadcast_if_small
from airstate.plans.exports import _cumulative_message_counts, finalisation_documents
from airstate.sinks.documents import read_documents, write_documents
from airstate.sources.tables import (MESSAGES, OBSERVATIONS, SCHEMAS, SESSIONS, Tables, read_table, read_tables,
                                     stream_table, table_path)
from airstate.streaming.versions import VersionedTable

# Tick files: tick number, tick instant, and the span (file) they belong to.
TICK_SCHEMA = T.StructType([
    T.StructField("k", T.LongType(), False),
    T.StructField("tick", T.TimestampType(), False),
    T.StructField("span", T.LongType(), False),
])


@dataclass(frozen=True)
class LiveSettings:
    tables_dir: str
    output_dir: str
    state_dir: str
    tick_start: str
    tick_end: str
    refresh_seconds: float = 60
    max_age_seconds: float = 60
    tz: str = "UTC"
    prefix: str = "aircraft"
    write_latest: bool = True
    latest_name: str = "aircraft.json"
    landing_dir: str | None = None


def _day(ts: str) -> Column:
    """Number of the UTC day of an instant."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")


def _day_counts(landing_dir: str) -> VersionedTable:
    return VersionedTable(posixpath.join(landing_dir, "message_counts"))


def _land_observations(df: DataFrame, batch_id: int, landing_dir: str) -> None:
    df.write.mode("overwrite").parquet(posixpath.join(table_path(landing_dir, OBSERVATIONS), f"batch={batch_id}"))


def _land_messages(df: DataFrame, batch_id: int, landing_dir: str, counts: VersionedTable) -> None:
    """Store a batch of messages by day and recount the days it touches."""
    spark = df.sparkSession
    path = table_path(landing_dir, MESSAGES)
    batch_path = posixpath.join(path, f"batch={batch_id}")
    df.withColumn("day", _day("received_at")).repartition("day", F.pmod("id", F.lit(16))).write.partitionBy("day").mode(
        "overwrite").parquet(batch_path)
    days = [row.day for row in df.select(_day("received_at").alias("day")).distinct().collect() if row.day is not None]
    previous = counts.read(spark, before=batch_id)
    if days:
        recounted = _landed_messages(spark, landing_dir).where(
            F.col("day").isin(days) & (F.col("batch") <= batch_id)).groupBy("day").agg(F.count_distinct("id").alias("n"))
        kept = None if previous is None else previous.where(~F.col("day").isin(days))
        counts.write((recounted if kept is None else kept.unionByName(recounted)).coalesce(1), batch_id)


def _landed_messages(spark: SparkSession, landing_dir: str) -> DataFrame:
    schema = T.StructType([*SCHEMAS[MESSAGES], T.StructField("batch", T.LongType()), T.StructField("day", T.IntegerType())])
    return spark.read.schema(schema).parquet(table_path(landing_dir, MESSAGES))


@dataclass(frozen=True)
class Landed:
    """The last landed batch of observations and of messages that a tick batch
    sees (-1 for none), and the version of the message counts that goes with it."""

    observations: int
    messages: int
    counts: int | None


def _last_batch(spark: SparkSession, path: str) -> int:
    """The newest batch that has landed completely in a landing table."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(path, "batch=*", "_SUCCESS"))
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return max((int(status.getPath().getParent().getName().split("=")[1]) for status in found), default=-1)


def landed_now(spark: SparkSession, landing_dir: str) -> Landed:
    """What has landed so far."""
    messages = _last_batch(spark, table_path(landing_dir, MESSAGES))
    return Landed(_last_batch(spark, table_path(landing_dir, OBSERVATIONS)), messages,
                  _day_counts(landing_dir).newest(spark, before=messages + 1))


def landed_message_counts(spark: SparkSession, landing_dir: str, ticks: DataFrame, landed: Landed | None = None) -> DataFrame:
    """Per tick (``k``, ``tick``), the distinct messages of the ``landed`` batches
    received up to it. Reads the messages of the ticks' own days only, unless the
    stored counts of the other days have been replaced since."""
    landed = landed or landed_now(spark, landing_dir)
    messages = _landed_messages(spark, landing_dir).where(F.col("batch") <= landed.messages)
    ticks = ticks.select("k", "tick", _day("tick").alias("day"))
    days = [row.day for row in ticks.select("day").distinct().collect()]
    today = messages.where(F.col("day").isin(days)).select("id", "received_at", "day")
    so_far = today.join(F.broadcast(ticks), "day").where(F.col("received_at") <= F.col("tick")).groupBy("k").agg(
        F.count_distinct("id").alias("today"))
    # One row per day and tick: a running total over the days before each tick.
    events = ticks.select("k", "day", F.lit(0).cast("long").alias("n"))
    stored = _day_counts(landing_dir)
    counts = stored.read(spark, before=landed.messages + 1)
    if landed.counts != stored.newest(spark, before=landed.messages + 1):
        counts = messages.where(F.col("day").isNotNull()).groupBy("day").agg(F.count_distinct("id").alias("n"))
    if counts is not None:
        events = events.unionByName(counts.select(F.lit(None).cast("long").alias("k"), "day", "n"))
    earlier = F.sum("n").over(Window.orderBy("day").rangeBetween(Window.unboundedPreceding, -1))
    totals = events.withColumn("earlier", earlier).where(F.col("k").isNotNull())
    return totals.join(so_far, "k", "left").select(
        "k", (F.coalesce("earlier", F.lit(0)) + F.coalesce("today", F.lit(0))).cast("long").alias("messages"))


def start_ingest(spark: SparkSession, tables_dir: str, landing_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> list[StreamingQuery]:
    """Stream observations and messages from ``tables_dir`` into landing
    tables under ``landing_dir``, with their declared schemas."""
    counts = _day_counts(landing_dir)
    landings = {
        OBSERVATIONS: lambda df, batch_id: _land_observations(df, batch_id, landing_dir),
        MESSAGES: lambda df, batch_id: _land_messages(df, batch_id, landing_dir, counts),
    }
    queries = []
    for name, land in landings.items():
        writer = (
            stream_table(spark, tables_dir, name, max_files_per_trigger).writeStream
            .foreachBatch(land)
            .option("checkpointLocation", posixpath.join(checkpoint_dir, name))
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries


def landed_tables(spark: SparkSession, settings: LiveSettings, seen: Landed | None = None) -> Tables:
    """Sessions from the recorder's tables; observations and messages from
    the landing tables when ingest streams feed them, up to the batches ``seen``."""
    tables = read_tables(spark, settings.tables_dir)
    if settings.landing_dir is None:
        return tables
    seen, landed = seen or landed_now(spark, settings.landing_dir), {}
    for name, last in ((OBSERVATIONS, seen.observations), (MESSAGES, seen.messages)):
        schema = T.StructType([*SCHEMAS[name], T.StructField("batch", T.LongType())])
        rows = spark.read.schema(schema).parquet(table_path(settings.landing_dir, name))
        landed[name] = rows.where(F.col("batch") <= last).select(*SCHEMAS[name].names)
    return Tables(landed[OBSERVATIONS], tables.sessions, landed[MESSAGES])


def _seen_by(spark: SparkSession, settings: LiveSettings, batch_id: int) -> tuple[Landed | None, DataFrame]:
    """What a tick batch sees: the landed batches and the sessions, as they were
    when the batch first ran."""
    sessions = VersionedTable(posixpath.join(settings.state_dir, "sessions"))
    landed = VersionedTable(posixpath.join(settings.state_dir, "landed"))
    # The landed batches are stored last: with them, both are complete.
    if landed.newest(spark, before=batch_id + 1) != batch_id:
        sessions.write(read_table(spark, settings.tables_dir, SESSIONS).coalesce(1), batch_id)
        now = landed_now(spark, settings.landing_dir) if settings.landing_dir else Landed(-1, -1, None)
        landed.write(spark.createDataFrame([astuple(now)], "observations long, messages long, counts long").coalesce(1), batch_id)
    stored = Landed(*landed.read(spark, before=batch_id + 1).first())
    return stored if settings.landing_dir else None, sessions.read(spark, before=batch_id + 1)


def write_tick_files(spark: SparkSession, settings: LiveSettings, folder: str,
                     ticks_per_file: int = 1440) -> None:
    """Write the ticks of the period as Parquet files of ``ticks_per_file``
    ticks each, named in tick order, for the tick stream to read."""
    ticks = TL.ticks(spark, settings.tick_start, settings.tick_end, settings.refresh_seconds)
    (ticks.withColumn("span", (F.col("k") / ticks_per_file).cast("long"))
     .repartition("span").write.partitionBy("span").mode("overwrite").parquet(folder))


def _manifest(settings: LiveSettings) -> VersionedTable:
    return VersionedTable(posixpath.join(settings.state_dir, "manifest"))


def process_batch(ticks: DataFrame, batch_id: int, settings: LiveSettings, manifest: VersionedTable) -> None:
    """Perform the writes of one micro-batch of ticks."""
    spark = ticks.sparkSession
    seen, sessions = _seen_by(spark, settings, batch_id)
    tables = replace(landed_tables(spark, settings, seen), sessions=sessions)
    batch = ticks.select("k", "tick").cache()
    try:
        _process(spark, batch, batch_id, settings, tables, manifest, seen)
    finally:
        batch.unpersist()


def _process(spark, batch, batch_id, settings, tables, manifest, seen) -> None:
    step = TL.refresh_micros(settings.refresh_seconds)
    # This batch's ticks and the tick before each, for the previous session.
    prev = batch.select((F.col("k") - 1).alias("k"),
                        F.timestamp_micros(F.unix_micros("tick") - F.lit(step)).alias("tick"))
    around = batch.unionByName(prev.where(F.col("k") >= 0)).distinct()
    timeline = TL.active_sessions(tables.sessions, around, settings.tick_start, settings.tick_end)
    last_session = VersionedTable(posixpath.join(settings.state_dir, "last_session"))
    remembered = last_session.read(spark, before=batch_id)
    if remembered is not None:
        k, session_id = remembered.first()
        timeline = timeline.withColumn("session_id", F.when(F.col("k") == k, F.lit(session_id)).otherwise(F.col("session_id")))
    writes = TL.rotation(timeline, settings.write_latest).join(batch.select("k"), "k")
    named = tables.sessions.select(
        "id", "started_at", export_file_name(F.col("started_at"), settings.tz, settings.prefix).alias("file_name"))
    writes = TL.name_writes(writes, broadcast_if_small(named), settings.latest_name)

    # Only the last write of each name in the batch can survive it.
    last = writes.groupBy("file_name").agg(F.max_by(F.struct("k", "tick", "seq", "kind", "session_id",
                                                             "started_at"), F.struct("k", "seq")).alias("w"))
    last = last.select("file_name", "w.*")
    written = manifest.read(spark, before=batch_id)
    if written is not None:
        last = last.join(written.select("file_name", F.col("k").alias("done_k")), "file_name", "left").where(
            F.col("done_k").isNull() | (F.col("k") > F.col("done_k"))).drop("done_k")
    last = last.cache()

    finals = last.where(F.col("kind") == "final")
    final_docs = finalisation_documents(tables, finals.select("tick", "session_id", "started_at", "file_name"))
    final_docs = final_docs.join(finals.select("tick", "session_id", "file_name", "k"),
                                 ["tick", "session_id", "file_name"])

    live = last.where(F.col("kind") != "final")
    live_ticks = live.select("k", "tick").distinct()
    age = int(round(settings.max_age_seconds * 1_000_000))
    windows = live_ticks.select(
        "k", "tick",
        F.timestamp_micros(F.unix_micros("tick") - F.lit(age)).alias("window_start"),
        F.timestamp_micros(F.unix_micros("tick") + F.lit(1)).alias("window_end"),
    )
    if settings.landing_dir is None:
        all_ticks = TL.ticks(spark, settings.tick_start, settings.tick_end, settings.refresh_seconds)
        counts = _cumulative_message_counts(tables.messages, all_ticks, settings.tick_start,
                                            settings.refresh_seconds).join(live_ticks.select("k"), "k")
    else:
        counts = landed_message_counts(spark, settings.landing_dir, live_ticks, seen)
    live_bodies = D.documents(tables.observations, None, windows, ["k"], ref="tick", counts=counts,
                              bucket_seconds=max(3600, int(settings.max_age_seconds)))
    live_docs = live.join(live_bodies.select("k", "body"), "k")

    docs = final_docs.select("file_name", "body", "k").unionByName(live_docs.select("file_name", "body", "k"))
    write_documents(docs.withColumn("session_id", F.lit(0)), settings.output_dir, order=("k", "session_id"))

    entries = last.select("file_name", "k", "tick")
    merged = entries if written is None else (
        written.unionByName(entries).groupBy("file_name").agg(
            F.max_by(F.struct("k", "tick"), F.col("k")).alias("m")).select("file_name", "m.*"))
    manifest.write(merged, batch_id)
    log = posixpath.join(settings.state_dir, "tick_log", f"batch={batch_id}")
    timeline.join(batch.select("k"), "k").write.mode("overwrite").parquet(log)
    last_session.write(spark.read.parquet(log).orderBy(F.desc("k")).limit(1).select("k", "session_id"), batch_id)
    last.unpersist()


def start_live_export(spark: SparkSession, settings: LiveSettings, ticks_dir: str, checkpoint: str,
                      ticks_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the live export over the tick files in ``ticks_dir``."""
    stream = (spark.readStream.schema(TICK_SCHEMA)
              .option("maxFilesPerTrigger", ticks_per_trigger).parquet(ticks_dir))
    manifest = _manifest(settings)
    writer = (stream.writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, settings, manifest))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def exported_files(spark: SparkSession, settings: LiveSettings) -> DataFrame:
    """The output folder: one row per file with its body and the tick of its
    last write."""
    files = read_documents(spark, settings.output_dir)
    manifest = _manifest(settings).read(spark)
    if manifest is None:
        return files.select("file_name", "body", F.lit(None).cast("timestamp").alias("written_tick"))
    return files.join(manifest.select("file_name", F.col("tick").alias("written_tick")), "file_name", "left")


def tick_log(spark: SparkSession, settings: LiveSettings) -> DataFrame:
    """The active session of every processed tick."""
    return spark.read.parquet(posixpath.join(settings.state_dir, "tick_log"))
