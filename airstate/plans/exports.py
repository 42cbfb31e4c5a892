"""The exporter's documents as Spark plans.

* ``live_snapshot``: the live ``aircraft.json`` at one instant.
* ``rolling_snapshots``: the live document of every tick of a period, in one
  pass over the observations.
* ``session_export``: one whole-session document per session.
* ``historical_backfill`` / ``historical_replay``: one document per non-empty
  (session, local day) window of a date range / one date.
* ``session_finalisation``: the whole-session documents the live exporter
  writes when it notices that a session closed or was replaced.

Every plan covers all its windows at once: windows are a DataFrame, and the
observations and messages are each scanned once however many sessions, days
or ticks are asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.names import export_file_name
from airstate.functions.timefmt import epoch_seconds, fixed_as_of, instant, local_date_range_bounds, to_micros
from airstate.operators import documents as D
from airstate.operators import sessions as S
from airstate.operators import timeline as TL
from airstate.operators.intervals import broadcast_if_small
from airstate.operators.latest import latest_per_aircraft, latest_per_tick
from airstate.operators.observations import rolling
from airstate.operators.records import aircraft_records
from airstate.sources.tables import Tables
from airstate.workspace import written

SESSION_DOCUMENT_COLUMNS = (
    "session_id", "file_name", "window_start", "window_end", "now", "messages",
    "aircraft_count", "body",
)


def live_snapshot(tables: Tables, as_of, max_age_seconds: float = 60,
                  bounded: bool = False) -> DataFrame:
    """The live document at ``as_of``: the latest state of every aircraft
    seen in the last ``max_age_seconds`` (rows stamped after ``as_of`` are
    included unless ``bounded``), aged at ``as_of``, newest first, with the
    message total of the whole table (only up to ``as_of`` when bounded).
    Exactly one row: now, messages, aircraft_count, body.

    Records and message ids are aggregated separately, each to one row; the two
    rows are then put together without a join.
    """
    recent = rolling(tables.observations, as_of, max_age_seconds, bounded)
    recs = aircraft_records(latest_per_aircraft(recent), as_of, keep=["icao", "captured_at", "id"],
                            document=True)
    items = recs.agg(F.collect_list(D.list_item(recs)).alias("_items"))
    if tables.messages is not None:
        msgs = tables.messages
        if bounded:
            msgs = msgs.where(F.col("received_at") <= instant(as_of))
        count = msgs.agg(F.count_distinct("id").alias("messages"))
        rows = items.unionByName(count, allowMissingColumns=True)
    else:
        rows = items.withColumn("messages", F.lit(0).cast("long"))
    totals = rows.agg(F.first("_items", ignorenulls=True).alias("_items"),
                      F.first("messages", ignorenulls=True).alias("messages"))
    aircraft = D.ordered_aircraft(F.col("_items"))
    now = epoch_seconds(instant(as_of))
    return totals.select(
        now.alias("now"),
        F.col("messages").cast("long").alias("messages"),
        F.size(aircraft).cast("int").alias("aircraft_count"),
        D.body_json(now, F.col("messages").cast("long"), aircraft).alias("body"),
    )


def _cumulative_message_counts(messages: DataFrame, tick_df: DataFrame, tick_start,
                               refresh_seconds: float, block: int = 4096) -> DataFrame:
    """Per tick ``k``, distinct message ids received at or before the tick.

    Each distinct message is counted once at the first tick at or after its
    reception, then a running total is taken over ticks in two levels
    (within blocks of ticks, then over block totals), so no single task
    holds the whole timeline.
    """
    start = to_micros(tick_start)
    step = TL.refresh_micros(refresh_seconds)
    firsts = (
        messages.where(F.col("received_at").isNotNull())
        .groupBy("id").agg(F.min("received_at").alias("received_at"))
    )
    offset = F.unix_micros("received_at") - F.lit(start)
    first_k = F.greatest(F.ceil(offset / F.lit(step)), F.lit(0)).cast("long")
    per_k = firsts.select(first_k.alias("k")).groupBy("k").agg(F.count("*").alias("n"))
    per_tick = tick_df.select("k").join(per_k, "k", "left").select(
        "k", F.coalesce(F.col("n"), F.lit(0)).alias("n"), (F.col("k") / block).cast("long").alias("blk")
    )
    within = per_tick.withColumn(
        "run", F.sum("n").over(Window.partitionBy("blk").orderBy("k").rowsBetween(Window.unboundedPreceding, 0))
    )
    totals = per_tick.groupBy("blk").agg(F.sum("n").alias("tot"))
    before = totals.withColumn(
        "before", F.coalesce(F.sum("tot").over(Window.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("blk", "before")
    return within.join(before, "blk").select("k", (F.col("run") + F.col("before")).cast("long").alias("messages"))


def rolling_snapshots(tables: Tables, tick_start, tick_end, refresh_seconds: float = 60,
                      max_age_seconds: float = 60) -> DataFrame:
    """The bounded live document of every tick: a row counts for tick ``T``
    when ``T - max_age <= captured_at <= T``, so one row can count for several
    ticks. One row per tick, ticks without aircraft included."""
    spark = tables.observations.sparkSession
    tick_df = TL.ticks(spark, tick_start, tick_end, refresh_seconds)
    age = int(round(max_age_seconds * 1_000_000))
    lo = to_micros(tick_start) - age
    hi = to_micros(tick_end) + 1
    obs = tables.observations.where(
        (F.col("captured_at") >= F.timestamp_micros(F.lit(lo)))
        & (F.col("captured_at") < F.timestamp_micros(F.lit(hi)))
    )
    if tables.messages is None:
        counts = tick_df.select("k", F.lit(0).cast("long").alias("messages"))
    else:
        received = tables.messages.where(F.col("received_at") <= instant(tick_end))
        counts = _cumulative_message_counts(received, tick_df, tick_start, refresh_seconds)
    step = TL.refresh_micros(refresh_seconds)
    latest = latest_per_tick(obs, tick_start, step, TL.tick_count(tick_start, tick_end, refresh_seconds), age)
    tick = F.timestamp_micros(F.lit(to_micros(tick_start)) + F.col("k") * F.lit(step))
    records = aircraft_records(latest, tick, keep=["k", "icao", "captured_at", "id"], document=True)
    docs = D.assemble(records, counts, tick_df, ["k"], ref="tick")
    return docs.select("tick", "now", "messages", "aircraft_count", "body")


def window_documents(tables: Tables, windows: DataFrame, keys: Sequence[str], as_of) -> DataFrame:
    """One document per row of any table of windows (``keys``,
    ``window_start``, ``window_end`` and other columns, which pass through). A
    window without an end lasts until ``as_of``; an empty or inverted one gives
    a document without aircraft."""
    ended = windows.withColumn("window_end", F.coalesce("window_end", instant(as_of)))
    counts = None if tables.messages is None else S.overlapping_message_counts(tables.messages, ended, keys)
    return D.documents(tables.observations, tables.messages, ended, keys, counts=counts)


def session_export(tables: Tables, as_of, tz: str = "UTC", prefix: str = "aircraft") -> DataFrame:
    """One whole-session document per session, empty and inverted windows
    included: window ``[started_at, ended_at)`` with ``as_of`` for an open
    session, aged at the window end, with the live-form file name."""
    windows = S.session_windows(tables.sessions, as_of)
    docs = D.documents(tables.observations, tables.messages, windows, ["session_id"])
    return docs.withColumn("file_name", export_file_name(F.col("started_at"), tz, prefix)).select(
        *SESSION_DOCUMENT_COLUMNS
    )


def _bounded_observations(tables: Tables, lo_us: int, hi_us: int) -> Tables:
    """Tables with literal time bounds applied, so the scans skip row groups
    outside the replayed period."""
    lo, hi = F.timestamp_micros(F.lit(lo_us)), F.timestamp_micros(F.lit(hi_us))
    obs = tables.observations.where((F.col("captured_at") >= lo) & (F.col("captured_at") < hi))
    msgs = None
    if tables.messages is not None:
        msgs = tables.messages.where((F.col("received_at") >= lo) & (F.col("received_at") < hi))
    return Tables(obs, tables.sessions, msgs)


def replay_windows(tables: Tables, first_date, last_date, tz: str, as_of) -> DataFrame:
    """Replay windows: every session clipped to each local day of the range."""
    return S.day_windows(tables.sessions, first_date, last_date, tz, as_of)


def historical_backfill(tables: Tables, first_date, last_date, tz: str = "UTC", as_of=None,
                        prefix: str = "aircraft") -> DataFrame:
    """Replay every local date of a range at once: one document per
    (day, session) window that has aircraft, with the replay-form file name
    from the unclipped session start. Columns: day plus the session document
    columns. Without ``as_of`` the current time caps the last day and ends
    open sessions."""
    as_of = fixed_as_of(as_of)
    lo, hi = local_date_range_bounds(first_date, last_date, tz, as_of)
    bounded = _bounded_observations(tables, lo, hi)
    windows = replay_windows(tables, first_date, last_date, tz, as_of)
    docs = D.documents(bounded.observations, bounded.messages, windows, ["day", "session_id"])
    written = docs.where(F.col("aircraft_count") > 0)
    return written.withColumn(
        "file_name", export_file_name(F.col("started_at"), tz, prefix, replay=True)
    ).select("day", *SESSION_DOCUMENT_COLUMNS, "started_at")


def historical_replay(tables: Tables, date, tz: str = "UTC", as_of=None,
                      prefix: str = "aircraft") -> DataFrame:
    """Replay one local date: one document per session overlapping it,
    clipped to the day, windows without aircraft skipped."""
    return historical_backfill(tables, date, date, tz, as_of, prefix).drop("day")


def live_writes(tables: Tables, tick_start, tick_end, refresh_seconds: float = 60,
                tz: str = "UTC", prefix: str = "aircraft", write_latest: bool = True,
                latest_name: str = "aircraft.json") -> DataFrame:
    """Every write of the live exporter over the ticks: ``k``, ``tick``,
    ``seq``, ``kind``, ``session_id``, ``file_name``, ``started_at``."""
    spark = tables.sessions.sparkSession
    tick_df = TL.ticks(spark, tick_start, tick_end, refresh_seconds)
    timeline = TL.active_sessions(tables.sessions, tick_df, tick_start, tick_end)
    writes = TL.rotation(timeline, write_latest)
    named = tables.sessions.select(
        "id", "started_at", export_file_name(F.col("started_at"), tz, prefix).alias("file_name")
    )
    return TL.name_writes(writes, broadcast_if_small(named), latest_name)


def finalisation_documents(tables: Tables, finals: DataFrame) -> DataFrame:
    """Documents of 'final' writes (``tick``, ``session_id``, ``started_at``,
    ``file_name``): window ``[started_at, tick)``, ``now`` = the tick."""
    windows = finals.select(
        "tick", "session_id", "file_name",
        F.col("started_at").alias("window_start"), F.col("tick").alias("window_end"),
    )
    docs = D.documents(tables.observations, tables.messages, windows, ["tick", "session_id"])
    return docs.select("tick", "session_id", "file_name", "window_start", "window_end", "now",
                       "messages", "aircraft_count", "body")


def session_finalisation(tables: Tables, tick_start, tick_end, refresh_seconds: float = 60,
                         tz: str = "UTC", prefix: str = "aircraft") -> DataFrame:
    """Whole-session documents written when the live exporter notices that a
    session closed or was replaced: window from the session start up to that
    tick (``ended_at`` is ignored, so rows of the next session may be in)."""
    writes = live_writes(tables, tick_start, tick_end, refresh_seconds, tz, prefix, False)
    # A few rows per session, derived from the whole tick timeline: written
    # once so the size check and the joins that read them do not recompute the
    # timeline.
    finals = written(writes.where(F.col("kind") == "final"), "final_writes")
    return finalisation_documents(tables, finals)
