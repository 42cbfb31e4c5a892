"""Reports over the recorder's tables: data-quality audits, per-session and
per-day activity, replay accounting and the session timeline.

All are aggregations or joins over whole tables, planned by Catalyst; the
only work on the Spark driver is building literal parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions import snapshot as SN
from airstate.functions.names import export_file_name
from airstate.functions.timefmt import local_date_range_bounds
from airstate.operators import sessions as S
from airstate.operators import timeline as TL
from airstate.operators.intervals import join_windows, window_bounds, within_bounds
from airstate.operators.observations import distinct_rows
from airstate.operators.records import aircraft_records, with_hex
from airstate.plans.exports import _bounded_observations, replay_windows
from airstate.sources.tables import Tables


def empty_hex_rows(observations: DataFrame) -> DataFrame:
    """Observations that exports drop because no address is found: ``icao``
    null or '' and no usable snapshot ``icao``."""
    rows = observations.where(F.col("icao").isNull() | (F.col("icao") == ""))
    return distinct_rows(with_hex(rows).where(F.col("hex") == "")).select(
        "id", "icao", "captured_at", "snapshot"
    )


def invalid_snapshot_rows(observations: DataFrame) -> DataFrame:
    """Observations whose snapshot text is present but not a JSON object:
    problem 'malformed' or 'not_object'."""
    rows = observations.where(F.col("snapshot").isNotNull()).select(
        "id", "snapshot", SN.snapshot_problem(F.col("snapshot")).alias("problem")
    )
    return distinct_rows(rows.where(F.col("problem").isNotNull()))


def hex_spellings(observations: DataFrame) -> DataFrame:
    """(hex, raw icao) pairs for hex values reached from two or more raw
    spellings (null counts as one), with the number of distinct ids."""
    rows = with_hex(observations.select("id", "icao", "snapshot")).where(F.col("hex") != "")
    pairs = rows.groupBy("hex", "icao").agg(F.count_distinct("id").alias("rows"))
    w = Window.partitionBy("hex")
    return (
        pairs.withColumn("_n", F.count(F.lit(1)).over(w))
        .where(F.col("_n") >= 2)
        .select("hex", "icao", "rows")
    )


def _session_scope(tables: Tables, as_of) -> tuple[DataFrame, Tables]:
    """Whole-session windows, and the tables cut to the windows' overall time
    bounds (literal filters that reach the scans)."""
    windows = S.session_windows(tables.sessions, as_of)
    bounds = window_bounds(windows)
    messages = None if tables.messages is None else within_bounds(tables.messages, "received_at", bounds)
    return windows, Tables(within_bounds(tables.observations, "captured_at", bounds), tables.sessions, messages)


def session_observations(tables: Tables, as_of) -> DataFrame:
    """(session, observation) for every session window containing the row."""
    windows, tables = _session_scope(tables, as_of)
    windows = windows.select("session_id", "window_start", "window_end")
    joined = join_windows(tables.observations.select("id", "icao", "captured_at"), windows, "captured_at")
    return joined.dropDuplicates(["session_id", "id"]).select("session_id", "id", "icao", "captured_at")


def unsessioned_observations(tables: Tables, as_of) -> DataFrame:
    """Observations with a timestamp that lie in no session window."""
    windows = S.session_windows(tables.sessions, as_of).select("session_id", "window_start", "window_end")
    rows = tables.observations.where(F.col("captured_at").isNotNull()).select("id", "icao", "captured_at")
    outside = join_windows(rows, windows, "captured_at", how="left_anti")
    return distinct_rows(outside)


def session_message_counts(tables: Tables, as_of) -> DataFrame:
    """Distinct messages inside each session's whole window."""
    windows, tables = _session_scope(tables, as_of)
    return S.window_message_counts(tables.messages, windows, ["session_id"])


def _aircraft_groups(observations: DataFrame, windows: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Per window and raw icao: the ``hex`` of the latest row, the first and last
    times, and ``more`` aggregates. Only rows without a stored address carry
    their snapshot text into the join."""
    address_text = F.when(F.coalesce("icao", F.lit("")) == "", F.col("snapshot")).alias("snapshot")
    joined = join_windows(observations.select("id", "icao", "captured_at", address_text),
                          windows.select(*keys, "window_start", "window_end"), "captured_at")
    groups = joined.groupBy(*keys, "icao").agg(
        F.max_by(F.struct("snapshot"), F.struct("captured_at", "id")).alias("_latest"),
        F.min("captured_at").alias("first_at"), F.max("captured_at").alias("last_at"), *more)
    return with_hex(groups.withColumn("snapshot", F.col("_latest.snapshot"))).drop("_latest", "snapshot")


def session_aircraft_summary(tables: Tables, as_of) -> DataFrame:
    """Per session: aircraft in its whole-session document, messages, and the
    first and last observation times in its window."""
    windows, tables = _session_scope(tables, as_of)
    seen = _aircraft_groups(tables.observations, windows, ["session_id"]).groupBy("session_id").agg(
        F.count_if(F.col("hex") != "").alias("aircraft"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    counts = S.window_message_counts(tables.messages, windows, ["session_id"])
    return (
        windows.select("session_id").join(seen, "session_id", "left").join(counts, "session_id", "left")
        .select("session_id", F.coalesce("aircraft", F.lit(0)).cast("long").alias("aircraft"),
                "messages", "first_at", "last_at")
    )


def aircraft_session_history(tables: Tables, as_of) -> DataFrame:
    """Per (session, raw icao group) with a non-empty hex: the hex of its
    latest row, that row's time and the group's distinct row count."""
    windows, tables = _session_scope(tables, as_of)
    groups = _aircraft_groups(tables.observations, windows, ["session_id"], F.count_distinct("id").alias("rows"))
    return groups.where(F.col("hex") != "").select("session_id", "icao", "hex", "last_at", "rows")


def replay_window_counts(tables: Tables, first_date, last_date, tz: str, as_of) -> DataFrame:
    """Per (day, session) replay window: aircraft records, distinct messages
    and whether a replay document is written (aircraft > 0)."""
    lo, hi = local_date_range_bounds(first_date, last_date, tz, as_of)
    bounded = _bounded_observations(tables, lo, hi)
    windows = replay_windows(tables, first_date, last_date, tz, as_of)
    keys = ["day", "session_id"]
    aircraft = _aircraft_groups(bounded.observations, windows, keys).groupBy(*keys).agg(
        F.count_if(F.col("hex") != "").alias("aircraft"))
    counts = S.window_message_counts(bounded.messages, windows, keys)
    out = windows.join(aircraft, keys, "left").join(counts, keys, "left")
    n = F.coalesce(F.col("aircraft"), F.lit(0)).cast("long")
    return out.select("day", "session_id", "window_start", "window_end", n.alias("aircraft"),
                      "messages", (n > 0).alias("written"))


def export_summary(tables: Tables, first_date, last_date, tz: str, as_of) -> DataFrame:
    """Per replayed date, including dates without sessions: sessions found,
    documents written, and aircraft and messages in the written documents."""
    counts = replay_window_counts(tables, first_date, last_date, tz, as_of)
    per_day = counts.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions_found"),
        F.count_if(F.col("written")).alias("documents_written"),
        F.sum(F.when(F.col("written"), F.col("aircraft")).otherwise(0)).alias("aircraft_written"),
        F.sum(F.when(F.col("written"), F.col("messages")).otherwise(0)).alias("messages_written"),
    )
    days = S.local_days(tables.sessions.sparkSession, first_date, last_date, tz, as_of).select("day")
    return days.join(per_day, "day", "left").select(
        "day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                 for c in ("sessions_found", "documents_written", "aircraft_written", "messages_written")]
    )


def written_summary(docs: DataFrame, windows: DataFrame, days: DataFrame) -> DataFrame:
    """Per day, from replay documents already computed and the replay windows:
    sessions found, documents written, and aircraft and messages in them."""
    found = windows.groupBy("day").agg(F.count(F.lit(1)).alias("sessions_found"))
    written = docs.groupBy("day").agg(
        F.count(F.lit(1)).alias("documents_written"),
        F.sum("aircraft_count").alias("aircraft_written"),
        F.sum("messages").alias("messages_written"),
    )
    return days.select("day").join(found, "day", "left").join(written, "day", "left").select(
        "day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                 for c in ("sessions_found", "documents_written", "aircraft_written", "messages_written")]
    )


def _day_rows(tables: Tables, first_date, last_date, tz: str, as_of):
    lo, hi = local_date_range_bounds(first_date, last_date, tz, as_of)
    bounded = _bounded_observations(tables, lo, hi)
    days = S.local_days(tables.sessions.sparkSession, first_date, last_date, tz, as_of).select(
        "day", F.col("day_start").alias("window_start"), F.col("day_end").alias("window_end"))
    obs = join_windows(with_hex(bounded.observations.select("id", "icao", "captured_at", "snapshot")),
                       days, "captured_at")
    return bounded, days, obs


def daily_activity(tables: Tables, first_date, last_date, tz: str, as_of) -> DataFrame:
    """Per local day: distinct observation ids, distinct message ids and
    distinct non-empty hex values, empty days included."""
    bounded, days, obs = _day_rows(tables, first_date, last_date, tz, as_of)
    per_day = obs.groupBy("day").agg(
        F.count_distinct("id").alias("observations"),
        F.count_distinct(F.when(F.col("hex") != "", F.col("hex"))).alias("aircraft"),
    )
    msgs = S.window_message_counts(bounded.messages, days, ["day"])
    return days.select("day").join(per_day, "day", "left").join(msgs, "day", "left").select(
        "day", F.coalesce("observations", F.lit(0)).cast("long").alias("observations"),
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("aircraft", F.lit(0)).cast("long").alias("aircraft"),
    )


def approx_aircraft_per_day(tables: Tables, first_date, last_date, tz: str, as_of,
                            relative_sd: float = 0.01) -> DataFrame:
    """Per local day, a HyperLogLog++ estimate of distinct non-empty hex
    values (relative standard deviation ``relative_sd``); 0 for empty days.
    Partial sketches are merged across tasks, so no exact distinct set is
    ever shuffled."""
    _, days, obs = _day_rows(tables, first_date, last_date, tz, as_of)
    per_day = obs.where(F.col("hex") != "").groupBy("day").agg(
        F.approx_count_distinct("hex", relative_sd).alias("aircraft"))
    return days.select("day").join(per_day, "day", "left").select(
        "day", F.coalesce("aircraft", F.lit(0)).cast("double").alias("aircraft"))


def replay_name_collisions(tables: Tables, first_date, last_date, tz: str, as_of,
                           prefix: str = "aircraft") -> DataFrame:
    """Replay file names shared by several written session-day documents;
    ``rank`` 1 is the one a single folder keeps (latest day, then latest
    start), then going back."""
    lo, hi = local_date_range_bounds(first_date, last_date, tz, as_of)
    windows = replay_windows(tables, first_date, last_date, tz, as_of)
    keys = ["day", "session_id"]
    filled = _aircraft_groups(_bounded_observations(tables, lo, hi).observations, windows, keys).where(
        F.col("hex") != "").select(*keys)
    written = windows.join(filled, keys, "left_semi").select(
        export_file_name(F.col("started_at"), tz, prefix, replay=True).alias("file_name"), *keys, "started_at")
    w_all = Window.partitionBy("file_name")
    w = w_all.orderBy(F.col("day").desc(), F.col("started_at").desc(), F.col("session_id").desc())
    return (
        written.withColumn("_n", F.count(F.lit(1)).over(w_all))
        .where(F.col("_n") >= 2)
        .select("file_name", "day", "session_id", F.row_number().over(w).cast("int").alias("rank"))
    )


def export_names(sessions: DataFrame, tz: str = "UTC", prefix: str = "aircraft",
                 replay: bool = False) -> DataFrame:
    """Each session's export file name (live or replay form) in zone ``tz``."""
    return sessions.select(F.col("id").alias("session_id"),
                           export_file_name(F.col("started_at"), tz, prefix, replay).alias("file_name"))


def session_timeline(sessions: DataFrame, tick_start, tick_end, refresh_seconds: float = 60) -> DataFrame:
    """The active session at every tick of a period."""
    tick_df = TL.ticks(sessions.sparkSession, tick_start, tick_end, refresh_seconds)
    return TL.active_sessions(sessions, tick_df, tick_start, tick_end)


def _numbered_stays(rows: DataFrame, keys: list[str], order: list[str], begins: str, ends: str, gap: int) -> DataFrame:
    """Add ``stay``, which grows by one wherever a row begins more than ``gap``
    microseconds after the row before it ended."""
    in_order = Window.partitionBy(*keys).orderBy(*order)
    pause = F.unix_micros(begins) - F.unix_micros(F.lag(ends).over(in_order))
    opened = rows.withColumn("_opens", F.when(pause <= gap, 0).otherwise(1))
    return opened.withColumn("stay", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))


def aircraft_visits(observations: DataFrame, max_age_seconds: float = 60) -> DataFrame:
    """Every unbroken stay of each aircraft in range: ``hex``, ``first_at``,
    ``last_at``, ``observations`` (distinct ids) and ``flights`` (distinct flight
    ids, sorted). A stay goes on while the next observation comes at most
    ``max_age_seconds`` later.

    Stays are found within each hour first and then joined across hours, so an
    aircraft with very many rows is spread over tasks by hour.
    """
    gap = round(max_age_seconds * 1_000_000)
    seen = aircraft_records(observations.where(F.col("captured_at").isNotNull()), F.col("captured_at"), keep=("id", "captured_at"))
    hourly = seen.select("id", "captured_at", "hex", "flight",
                         F.floor(F.unix_micros("captured_at") / 3_600_000_000).alias("hour"))
    within = _numbered_stays(hourly, ["hex", "hour"], ["captured_at", "id"], "captured_at", "captured_at", gap)
    # Copies of a row share its time and id, so they follow each other.
    copy = F.lag("id").over(Window.partitionBy("hex", "hour").orderBy("captured_at", "id")) == F.col("id")
    parts = within.withColumn("_new", F.when(copy, 0).otherwise(1)).groupBy("hex", "hour", "stay").agg(
        F.min("captured_at").alias("begins"), F.max("captured_at").alias("ends"),
        F.sum("_new").alias("n"), F.collect_set("flight").alias("names")).drop("stay")
    return _numbered_stays(parts, ["hex"], ["begins"], "begins", "ends", gap).groupBy("hex", "stay").agg(
        F.min("begins").alias("first_at"), F.max("ends").alias("last_at"), F.sum("n").alias("observations"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("flights")).drop("stay")


def aircraft_registry(observations: DataFrame) -> DataFrame:
    """Every aircraft ever received: ``hex``, its first and last time, and its last
    known registration ``r``, type ``t`` and description ``desc``, each from the
    latest row that has one (ties by the higher id)."""
    seen = aircraft_records(observations.where(F.col("captured_at").isNotNull()), F.col("captured_at"), keep=("id", "captured_at"))

    def last_known(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.struct("captured_at", "id"))).alias(name)

    return seen.groupBy("hex").agg(F.min("captured_at").alias("first_at"), F.max("captured_at").alias("last_at"),
                                   last_known("r"), last_known("t"), last_known("desc"))
