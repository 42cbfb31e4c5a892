"""Receiver sessions: which is active, their windows, and local-day replay
windows.

Sessions are a small dimension table (about one row per receiver restart).
They are joined to time-indexed rows through ``intervals.join_windows``;
nothing here is collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstate.functions.timefmt import day_bounds, instant, to_date
from airstate.operators.intervals import DEFAULT_BUCKET_SECONDS, bucketed_windows, join_windows, window_bounds, within_bounds


def current_session(sessions: DataFrame, t) -> DataFrame:
    """The session active at instant ``t`` (``started_at <= t`` and
    ``ended_at`` null or after ``t``), the most recently started one if
    several are; no row when none is. Empty and inverted sessions are never
    active. Ties on ``started_at`` go to the highest id."""
    at = instant(t)
    active = sessions.where(
        (F.col("started_at") <= at) & (F.col("ended_at").isNull() | (F.col("ended_at") > at))
    )
    return active.orderBy(F.col("started_at").desc(), F.col("id").desc()).limit(1)


def session_windows(sessions: DataFrame, as_of) -> DataFrame:
    """Each session's whole window ``[started_at, ended_at)``, with ``as_of``
    in place of a null ``ended_at``. Empty and inverted windows are kept."""
    return sessions.select(
        F.col("id").alias("session_id"),
        F.col("started_at"),
        F.col("started_at").alias("window_start"),
        F.coalesce(F.col("ended_at"), instant(as_of)).alias("window_end"),
    )


def local_days(spark: SparkSession, first_date, last_date, tz: str, as_of) -> DataFrame:
    """One row per local date of the range: ``day``, ``day_start`` (local
    midnight) and ``day_end`` (next local midnight, capped at ``as_of``)."""
    first, last = to_date(first_date), to_date(last_date)
    n = (last - first).days + 1
    days = spark.range(max(n, 0)).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("day")
    )
    start, end = day_bounds(F.col("day"), tz, instant(as_of))
    return days.select("day", start.alias("day_start"), end.alias("day_end"))


def _candidate_days(sessions: DataFrame, first_date, last_date, tz: str) -> DataFrame:
    """Sessions with every local date they could overlap, within the range: a
    superset that the exact overlap test then narrows. The two-day margin
    covers any zone offset and the session zone used by ``to_date``."""
    first, last = to_date(first_date), to_date(last_date)
    start_day = F.to_date(F.from_utc_timestamp(F.col("started_at"), tz))
    end_day = F.to_date(F.from_utc_timestamp(F.col("ended_at"), tz))
    lo = F.greatest(F.date_sub(F.least(start_day, F.coalesce(end_day, start_day)), 2), F.lit(first))
    hi = F.least(F.date_add(F.greatest(start_day, F.coalesce(end_day, F.lit(last))), 2), F.lit(last))
    return sessions.where(lo <= hi).withColumn("day", F.explode(F.sequence(lo, hi)))


def sessions_by_day(sessions: DataFrame, first_date, last_date, tz: str, as_of) -> DataFrame:
    """Sessions overlapping each local day of the range, as the replay selects
    them: ``started_at < day_end`` and (``ended_at`` null or after
    ``day_start``). Columns: day, day_start, day_end, id, started_at,
    ended_at."""
    spark = sessions.sparkSession
    days = local_days(spark, first_date, last_date, tz, as_of)
    # One row per date of the range: the size is bounded by the parameters.
    cand = _candidate_days(sessions, first_date, last_date, tz)
    joined = cand.join(F.broadcast(days), "day")
    return joined.where(
        (F.col("started_at") < F.col("day_end"))
        & (F.col("ended_at").isNull() | (F.col("ended_at") > F.col("day_start")))
    ).select("day", "day_start", "day_end", "id", "started_at", "ended_at")


def sessions_for_date(sessions: DataFrame, date, tz: str, as_of) -> DataFrame:
    """Sessions overlapping one local date, with ``position`` 1, 2, ... by
    ``started_at`` (ties by id)."""
    picked = sessions_by_day(sessions, date, date, tz, as_of)
    w = Window.partitionBy("day").orderBy("started_at", "id")
    return picked.select(
        "id", "started_at", "ended_at", F.row_number().over(w).alias("position")
    )


def day_windows(sessions: DataFrame, first_date, last_date, tz: str, as_of) -> DataFrame:
    """Replay windows: every session clipped to each local day it overlaps.

    ``window_start`` is the later of ``started_at`` and the day start,
    ``window_end`` the earlier of the day end and ``ended_at`` (``as_of`` when
    open). Empty or inverted windows are kept as they are.
    """
    picked = sessions_by_day(sessions, first_date, last_date, tz, as_of)
    return picked.select(
        "day",
        F.col("id").alias("session_id"),
        "started_at",
        F.greatest(F.col("started_at"), F.col("day_start")).alias("window_start"),
        F.least(F.col("day_end"), F.coalesce(F.col("ended_at"), instant(as_of))).alias("window_end"),
    )


def session_overlaps(sessions: DataFrame, as_of) -> DataFrame:
    """Pairs of sessions sharing at least one instant of their half-open
    intervals (a null end counts as ``as_of``; sessions whose end is not after
    their start are ignored).

    The pairs are found with the bucketed range join: each session's start is
    joined to the windows of the other sessions containing it, so only
    overlapping pairs are ever formed. ``first_id`` started earlier (lower id
    on equal starts); ``kind`` is 'nested' when the second ends no later than
    the first, else 'overlap'.
    """
    spans = sessions.select(
        F.col("id"), F.col("started_at").alias("s"),
        F.coalesce(F.col("ended_at"), instant(as_of)).alias("e"),
    ).where(F.col("s") < F.col("e"))
    # Two intervals overlap exactly when the later-starting one starts inside
    # the earlier one.
    firsts = spans.select(
        F.col("id").alias("first_id"), F.col("s").alias("window_start"),
        F.col("e").alias("window_end"),
    )
    seconds = spans.select(F.col("id").alias("second_id"), F.col("s").alias("s2"),
                           F.col("e").alias("e2"))
    pairs = join_windows(seconds, firsts, "s2")
    ordered = pairs.where(
        (F.col("first_id") != F.col("second_id"))
        & ((F.col("window_start") < F.col("s2"))
           | ((F.col("window_start") == F.col("s2")) & (F.col("first_id") < F.col("second_id"))))
    )
    shared = (F.unix_micros(F.least(F.col("window_end"), F.col("e2")))
              - F.unix_micros(F.col("s2"))) / F.lit(1e6)
    return ordered.select(
        "first_id", "second_id",
        F.when(F.col("e2") <= F.col("window_end"), "nested").otherwise("overlap").alias("kind"),
        shared.alias("overlap_seconds"),
    )


def message_count(messages: DataFrame | None, as_of=None) -> DataFrame:
    """Total messages as the live document reports it: distinct ids over the
    whole table, whatever their ``received_at``; with ``as_of``, only those
    received at or before it. No messages table counts 0."""
    if messages is None:
        return messages_none()
    m = messages
    if as_of is not None:
        m = m.where(F.col("received_at") <= instant(as_of))
    return m.agg(F.count_distinct("id").alias("messages"))


def messages_none() -> DataFrame:
    """The message total when there is no messages table: 0."""
    spark = SparkSession.getActiveSession()
    return spark.range(1).select(F.lit(0).cast("long").alias("messages"))


def window_message_counts(messages: DataFrame, windows: DataFrame, keys,
                          prepared: DataFrame | None = None) -> DataFrame:
    """Distinct message ids received inside each window, every window listed
    (0 when none; empty and inverted windows give 0). Suits windows that hardly
    overlap, as it counts a message once per window."""
    keys = list(keys)
    counted = join_windows(
        messages.select("id", "received_at"),
        windows.select(*keys, "window_start", "window_end"),
        "received_at", prepared=prepared,
    ).groupBy(*keys).agg(F.count_distinct("id").alias("messages"))
    return windows.select(*keys).join(counted, keys, "left").select(
        *keys, F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages")
    )


def _segments(windows: DataFrame) -> DataFrame:
    """The time that ``windows`` cover, cut at all their bounds and at full hours:
    ``hour``, ``segment_start`` and ``segment_end``. Segments are disjoint."""
    width = DEFAULT_BUCKET_SECONDS * 1_000_000
    covered = bucketed_windows(windows).select((F.col("_bucket") * width).alias("edge"))
    bounds = windows.where("window_start < window_end").select(
        F.explode(F.array(F.unix_micros("window_start"), F.unix_micros("window_end"))).alias("edge"))
    edges = covered.unionByName(bounds).distinct().withColumn("hour", F.floor(F.col("edge") / width))
    following = F.lead("edge").over(Window.partitionBy("hour").orderBy("edge"))
    return edges.select("hour", F.timestamp_micros("edge").alias("segment_start"),
                        F.timestamp_micros(F.coalesce(following, (F.col("hour") + 1) * width)).alias("segment_end"))


def overlapping_message_counts(messages: DataFrame, windows: DataFrame, keys) -> DataFrame:
    """As ``window_message_counts``, for windows that overlap a lot.

    Windows may overlap as much as they like: each message is counted once, in its
    segment between two neighbouring window bounds, and a window's count is the
    difference of the running totals at its end and its start. Rows with equal ids are
    copies, so they share a segment.
    """
    keys = list(keys)
    heard = within_bounds(messages.select("id", "received_at"), "received_at", window_bounds(windows))
    counted = join_windows(heard, _segments(windows), "received_at", "segment_start", "segment_end").groupBy(
        F.unix_micros("segment_start").alias("edge")).agg(F.count_distinct("id").alias("n"))
    sign = F.when(F.col("window_start") < F.col("window_end"), 1).otherwise(0)
    bounds = windows.select(F.struct(*keys).alias("window"), F.explode(F.array(
        F.struct(F.unix_micros("window_start").alias("edge"), (-sign).alias("sign")),
        F.struct(F.unix_micros("window_end").alias("edge"), sign.alias("sign")))).alias("bound")).select("window", "bound.*")
    # A null sign marks a count and sorts after the bounds at its edge, which it does not belong to.
    events = bounds.withColumn("n", F.lit(0).cast("long")).unionByName(counted, allowMissingColumns=True).withColumn(
        "hour", F.floor(F.col("edge") / (DEFAULT_BUCKET_SECONDS * 1_000_000)))
    # One row per hour, so the window over all of them stays small.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("hour").agg(F.sum("n").alias("n")).select("hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("so_far"))
    within = Window.partitionBy("hour").orderBy("edge", F.col("sign").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    totals = events.withColumn("n", F.sum("n").over(within)).where("sign is not null").join(hours, "hour")
    return totals.groupBy("window").agg(F.sum(F.col("sign") * (F.col("n") + F.col("so_far"))).alias("messages")).select("window.*", "messages")
