"""The live exporter's polling timeline, computed for all ticks at once.

Ticks are ``tick_start + k * refresh`` for ``k = 0, 1, ...`` up to and
including ``tick_end``. They are generated with ``spark.range`` (distributed,
never listed on the Spark driver). The session active at each tick is found with
the bucketed range join, and the previous tick's session with an equi-join
on ``k - 1`` rather than a ``lag`` over a single, unpartitioned window, so a
timeline of millions of ticks still spreads over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.functions.timefmt import to_micros
from airstate.operators.intervals import bucketed_windows, broadcast_if_small


def refresh_micros(refresh_seconds: float) -> int:
    """Refresh interval in microseconds (must be positive)."""
    us = int(round(float(refresh_seconds) * 1_000_000))
    if us <= 0:
        raise ValueError("refresh_seconds must be positive")
    return us


def tick_count(tick_start, tick_end, refresh_seconds: float) -> int:
    """Number of ticks from ``tick_start`` up to and including ``tick_end``."""
    span = to_micros(tick_end) - to_micros(tick_start)
    return span // refresh_micros(refresh_seconds) + 1 if span >= 0 else 0


def ticks(spark: SparkSession, tick_start, tick_end, refresh_seconds: float = 60) -> DataFrame:
    """Columns ``k`` (tick number) and ``tick`` (TIMESTAMP)."""
    start = to_micros(tick_start)
    step = refresh_micros(refresh_seconds)
    n = tick_count(tick_start, tick_end, refresh_seconds)
    return spark.range(n).select(
        F.col("id").alias("k"),
        F.timestamp_micros(F.lit(start) + F.col("id") * F.lit(step)).alias("tick"),
    )


def active_sessions(sessions: DataFrame, tick_df: DataFrame, tick_start, tick_end) -> DataFrame:
    """Per tick, the id of the session the exporter treats as active: among
    sessions with ``started_at <= tick`` and ``ended_at`` null or after it,
    the latest started (highest id on ties); null when none. Columns ``k``,
    ``tick``, ``session_id``."""
    lo = F.timestamp_micros(F.lit(to_micros(tick_start)))
    hi = F.timestamp_micros(F.lit(to_micros(tick_end) + 1))
    # Windows clipped to the tick range only to bound the bucket explosion;
    # the exact test below uses the stored bounds.
    spans = sessions.select(
        F.col("id").alias("session_id"),
        F.col("started_at").alias("s_start"),
        F.col("ended_at").alias("s_end"),
        F.greatest(F.col("started_at"), lo).alias("window_start"),
        F.least(F.coalesce(F.col("ended_at"), hi), hi).alias("window_end"),
    )
    width = 3600 * 1_000_000
    right = broadcast_if_small(bucketed_windows(spans))
    left = tick_df.withColumn("_bucket", F.floor(F.unix_micros("tick") / F.lit(width)).cast("long"))
    cond = (
        (left["_bucket"] == right["_bucket"])
        & (right["s_start"] <= left["tick"])
        & (right["s_end"].isNull() | (right["s_end"] > left["tick"]))
    )
    joined = left.join(right, cond, "left")
    return joined.groupBy("k", "tick").agg(
        F.max_by("session_id", F.struct("s_start", "session_id")).alias("session_id")
    )


def with_previous(timeline: DataFrame) -> DataFrame:
    """Add ``previous_session_id``: the session of tick ``k - 1`` (null before
    the first tick)."""
    prev = timeline.select(
        (F.col("k") + 1).alias("k"), F.col("session_id").alias("previous_session_id")
    )
    return timeline.join(prev, "k", "left")


def transitions(timeline: DataFrame) -> DataFrame:
    """Ticks whose session differs from the previous tick's (nulls equal):
    ``kind`` is 'open', 'close' or 'switch'."""
    t = with_previous(timeline)
    changed = t.where(~F.col("session_id").eqNullSafe(F.col("previous_session_id")))
    kind = (
        F.when(F.col("previous_session_id").isNull(), "open")
        .when(F.col("session_id").isNull(), "close")
        .otherwise("switch")
    )
    return changed.select("k", "tick", "previous_session_id", "session_id", kind.alias("kind"))


def rotation(timeline: DataFrame, write_latest: bool = True) -> DataFrame:
    """The writes of each tick, in order: 'final' for the session just left
    (when the previous tick had a different, non-null session), then
    'rolling' and, with ``write_latest``, 'latest' for the active session.
    Columns ``k``, ``tick``, ``seq``, ``kind``, ``session_id``."""
    t = with_previous(timeline)
    p, s = F.col("previous_session_id"), F.col("session_id")
    final = F.when(p.isNotNull() & ~p.eqNullSafe(s),
                   F.struct(F.lit("final").alias("kind"), p.alias("session_id")))
    rolling = F.when(s.isNotNull(), F.struct(F.lit("rolling").alias("kind"), s.alias("session_id")))
    items = [final, rolling]
    if write_latest:
        items.append(F.when(s.isNotNull(), F.struct(F.lit("latest").alias("kind"), s.alias("session_id"))))
    writes = F.filter(F.array(*items), lambda x: x.isNotNull())
    return (
        t.select("k", "tick", F.posexplode(writes).alias("pos", "w"))
        .select("k", "tick", (F.col("pos") + 1).cast("int").alias("seq"),
                F.col("w.kind").alias("kind"), F.col("w.session_id").alias("session_id"))
    )


def missed_sessions(sessions: DataFrame, timeline: DataFrame, tick_start, tick_end) -> DataFrame:
    """Sessions that could be live during the period (``started_at <=
    tick_end`` and ``ended_at`` null or after ``tick_start``) but are never
    the active session at any tick."""
    lo = F.timestamp_micros(F.lit(to_micros(tick_start)))
    hi = F.timestamp_micros(F.lit(to_micros(tick_end)))
    candidates = sessions.where(
        (F.col("started_at") <= hi) & (F.col("ended_at").isNull() | (F.col("ended_at") > lo))
    )
    seen = timeline.where(F.col("session_id").isNotNull()).select(F.col("session_id").alias("id")).distinct()
    return candidates.join(seen, "id", "left_anti").select("id", "started_at", "ended_at")


def name_writes(writes: DataFrame, sessions_named: DataFrame, latest_name: str) -> DataFrame:
    """Attach ``file_name``: the session's live file name, or ``latest_name``
    for 'latest' writes. ``sessions_named`` is small (one row per session);
    callers pass it through ``broadcast_if_small``."""
    named = writes.join(
        sessions_named.select(F.col("id").alias("session_id"), "file_name", "started_at"),
        "session_id", "left",
    )
    fname: Column = F.when(F.col("kind") == "latest", F.lit(latest_name)).otherwise(F.col("file_name"))
    return named.withColumn("file_name", fname)
