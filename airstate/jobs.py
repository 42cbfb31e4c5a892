"""Ready-to-run jobs: each takes ``(spark, tables_dir)``, reads the recorder's
tables from ``tables_dir`` and returns the job's result as a DataFrame.

Parameters default to a replay of the recorded period (March and April
2026): a one-day window for window queries, the end of the period as the
reference instant, New York local days (which cross a daylight-saving
change) for replays, and ticks over the whole period for the live timeline.
Each job is a thin call of a plan in ``airstate.plans`` or an operator in
``airstate.operators``; use those directly for other parameters.
"""

from __future__ import annotations

import logging
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.functions.timefmt import instant
from airstate.operators import records as R
from airstate.operators import sessions as S
from airstate.operators import timeline as TL
from airstate.operators.documents import window_records
from airstate.operators.latest import latest_per_aircraft as latest_rows
from airstate.operators.observations import distinct_rows, in_window, rolling
from airstate.plans import exports as E
from airstate.plans import reception
from airstate.plans import reports as P
from airstate.sinks.documents import read_documents, write_documents
from airstate.sources import documents as exported
from airstate.sources.tables import OBSERVATION_COLUMNS, read_tables, spread, table_path
from airstate.workspace import new_folder, written

log = logging.getLogger("airstate")

# One day of traffic, for window queries.
WINDOW_START = "2026-04-02T00:00:00Z"
WINDOW_END = "2026-04-03T00:00:00Z"
# End of the recorded period: reference instant and end of open sessions.
AS_OF = "2026-05-01T00:00:00Z"
# Live snapshot instant and rolling age for the live document.
LIVE_AS_OF = "2026-04-14T12:00:00Z"
LIVE_MAX_AGE_SECONDS = 3600
# Replays: local days of the whole period in a zone with daylight saving.
TZ = "America/New_York"
FIRST_DATE = "2026-03-01"
LAST_DATE = "2026-04-30"
REPLAY_DATE = "2026-03-08"
PREFIX = "aircraft"
# Live timeline: the exporter's default one-minute polling over the period.
TICK_START = "2026-03-01T00:00:00Z"
TICK_END = "2026-05-01T00:00:00Z"
REFRESH_SECONDS = 60
# Rolling snapshots: the default tick and age, one minute each.
ROLLING_REFRESH_SECONDS = 60
ROLLING_MAX_AGE_SECONDS = 60
LATEST_NAME = "aircraft.json"
# Size of the files that one batch of a stream over recorded tables reads.
BATCH_BYTES = 1 << 30
# The receiver's site, in degrees.
RX_LAT = 43.61
RX_LON = -1.87


def window_aircraft_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft seen in the window and the last normalised state of each."""
    t = read_tables(spark, tables_dir)
    windows = spark.range(1).select(
        F.lit(1).alias("w"), instant(WINDOW_START).alias("window_start"),
        instant(WINDOW_END).alias("window_end"))
    obs = in_window(t.observations, WINDOW_START, WINDOW_END)
    recs = window_records(obs, windows, ["w"])
    return recs.select("icao", "captured_at", "id", *R.RECORD_COLUMNS)


def window_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation rows of the window, one per id."""
    t = read_tables(spark, tables_dir)
    return distinct_rows(in_window(t.observations, WINDOW_START, WINDOW_END))


def rolling_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation rows of the live age window at the live instant (no upper bound), one per id."""
    t = read_tables(spark, tables_dir)
    return distinct_rows(rolling(t.observations, LIVE_AS_OF, LIVE_MAX_AGE_SECONDS))


def latest_per_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest whole row per raw address within the window."""
    t = read_tables(spark, tables_dir)
    return latest_rows(in_window(t.observations, WINDOW_START, WINDOW_END)).select(
        *OBSERVATION_COLUMNS)


def aircraft_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observation normalised into an aircraft record aged at the end of
    the period; empty addresses left out."""
    t = read_tables(spark, tables_dir)
    return distinct_rows(R.aircraft_records(spread(t.observations), AS_OF))


def snapshot_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve data fields of every observation resolved from column or snapshot."""
    t = read_tables(spark, tables_dir)
    return distinct_rows(R.resolved_fields(spread(t.observations)))


def clean_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored callsigns and descriptions cleaned as exported."""
    from airstate.functions.text import clean_callsign, clean_desc

    t = read_tables(spark, tables_dir)
    return distinct_rows(t.observations.select(
        "id", clean_callsign(F.col("callsign")).alias("flight"),
        clean_desc(F.col("type_desc")).alias("desc")))


def observation_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of every observation at the end of the period, rounded as exported."""
    from airstate.functions.timefmt import seen_seconds

    t = read_tables(spark, tables_dir)
    return distinct_rows(t.observations.select(
        "id", seen_seconds(F.col("captured_at"), instant(AS_OF)).alias("seen")))


def positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported position of every observation: lat, lon and position age together or not at all."""
    t = read_tables(spark, tables_dir)
    recs = R.aircraft_records(spread(t.observations), AS_OF, drop_empty=False)
    return distinct_rows(recs.select("id", "lat", "lon", "seen_pos"))


def empty_hex_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations that exports drop because no address is found."""
    return P.empty_hex_rows(read_tables(spark, tables_dir).observations)


def invalid_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations whose snapshot text is not a JSON object."""
    return P.invalid_snapshot_rows(read_tables(spark, tables_dir).observations)


def hex_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses stored under several raw spellings."""
    return P.hex_spellings(read_tables(spark, tables_dir).observations)


def aircraft_by_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window's records numbered newest first, as the document lists them."""
    from airstate.operators.ordering import global_row_number

    recs = window_aircraft_records(spark, tables_dir).select("icao", "hex", "captured_at")
    return global_row_number(recs, [F.col("captured_at").desc(), F.col("icao").asc_nulls_last()])


def current_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session active at the live instant, if any."""
    return S.current_session(read_tables(spark, tables_dir).sessions, LIVE_AS_OF)


def sessions_for_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions overlapping the replay date, in start order."""
    return S.sessions_for_date(read_tables(spark, tables_dir).sessions, REPLAY_DATE, TZ, AS_OF)


def session_day_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session clipped to each local day of the period."""
    return S.day_windows(read_tables(spark, tables_dir).sessions, FIRST_DATE, LAST_DATE, TZ, AS_OF)


def session_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations assigned to every session window containing them."""
    return P.session_observations(read_tables(spark, tables_dir), AS_OF)


def session_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages inside each session's window."""
    return P.session_message_counts(read_tables(spark, tables_dir), AS_OF)


def message_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages of the whole table."""
    return S.message_count(read_tables(spark, tables_dir).messages)


def unsessioned_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations outside every session window."""
    return P.unsessioned_observations(read_tables(spark, tables_dir), AS_OF)


def session_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of overlapping or nested sessions."""
    return S.session_overlaps(read_tables(spark, tables_dir).sessions, AS_OF)


def session_aircraft_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: aircraft, messages, first and last observation times."""
    return P.session_aircraft_summary(read_tables(spark, tables_dir), AS_OF)


def aircraft_session_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session and raw address: hex, latest time and rows."""
    return P.aircraft_session_history(read_tables(spark, tables_dir), AS_OF)


def export_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live-form export file name of each session."""
    return P.export_names(read_tables(spark, tables_dir).sessions, TZ, PREFIX, replay=False)


def active_session_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The active session at every one-minute tick of the period."""
    tl = P.session_timeline(read_tables(spark, tables_dir).sessions, TICK_START, TICK_END, REFRESH_SECONDS)
    return tl.select("tick", "session_id")


def session_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks where the active session opens, closes or switches."""
    tl = P.session_timeline(read_tables(spark, tables_dir).sessions, TICK_START, TICK_END, REFRESH_SECONDS)
    return TL.transitions(tl).select("tick", "previous_session_id", "session_id", "kind")


def live_session_rotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live exporter's writes at every tick, in order, with file names."""
    writes = E.live_writes(read_tables(spark, tables_dir), TICK_START, TICK_END, REFRESH_SECONDS, TZ,
                           PREFIX, True, LATEST_NAME)
    return writes.select("tick", "seq", "kind", "session_id", "file_name")


def missed_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions never active at any tick of the period."""
    sessions = read_tables(spark, tables_dir).sessions
    tl = P.session_timeline(sessions, TICK_START, TICK_END, REFRESH_SECONDS)
    return TL.missed_sessions(sessions, tl, TICK_START, TICK_END)


def session_finalisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-session documents written when the live exporter leaves a session."""
    return E.session_finalisation(read_tables(spark, tables_dir), TICK_START, TICK_END, REFRESH_SECONDS,
                                  TZ, PREFIX)


def session_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-session documents of every session, written as files."""
    docs = written(E.session_export(read_tables(spark, tables_dir), AS_OF, TZ, PREFIX)
                   .withColumn("started_at", F.col("window_start")), "session_export")
    write_documents(docs, new_folder(spark, "session_export_files"))
    return docs.select(*E.SESSION_DOCUMENT_COLUMNS)


def document_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole-session documents to a folder and read back the files
    written: one row per name, the later-started session winning a clash."""
    docs = E.session_export(read_tables(spark, tables_dir), AS_OF, TZ, PREFIX).withColumn(
        "started_at", F.col("window_start"))
    folder = new_folder(spark, "document_sink")
    return read_documents(spark, folder, names=write_documents(docs, folder))


def exported_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole-session documents to a folder and read the aircraft of its
    files back as one flat table; files that are no documents are logged by name."""
    docs = E.session_export(read_tables(spark, tables_dir), AS_OF, TZ, PREFIX).withColumn("started_at", F.col("window_start"))
    folder = new_folder(spark, "exported_records")
    write_documents(docs, folder)
    files = read_documents(spark, folder)
    unreadable = (row.file_name for row in exported.unreadable_documents(files).toLocalIterator())
    for name in chain(exported.empty_files(spark, folder), unreadable):
        log.warning("not an aircraft document: %s", name)
    return exported.exported_records(files)


def live_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live document at the live instant."""
    return E.live_snapshot(read_tables(spark, tables_dir), LIVE_AS_OF, LIVE_MAX_AGE_SECONDS)


def rolling_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bounded live document of every one-minute tick of the period."""
    return E.rolling_snapshots(read_tables(spark, tables_dir), TICK_START, TICK_END,
                               ROLLING_REFRESH_SECONDS, ROLLING_MAX_AGE_SECONDS)


def historical_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay one local date: documents of its non-empty session windows,
    written as files, with the number of sessions found and written logged."""
    t = read_tables(spark, tables_dir)
    docs = written(E.historical_replay(t, REPLAY_DATE, TZ, AS_OF, PREFIX), "historical_replay")
    write_documents(docs, new_folder(spark, "historical_replay_files"))
    found = S.day_windows(t.sessions, REPLAY_DATE, REPLAY_DATE, TZ, AS_OF).count()
    log.info("replay of %s (%s): %d session(s) found, %d document(s) written",
             REPLAY_DATE, TZ, found, docs.count())
    return docs.select(*E.SESSION_DOCUMENT_COLUMNS)


def window_aircraft_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The aircraft document of every requested export window."""
    windows = spark.read.parquet(table_path(tables_dir, "export_windows"))
    docs = E.window_documents(read_tables(spark, tables_dir), windows, ["window_id"], AS_OF)
    return docs.select("window_id", "label", "window_start", "window_end", "now", "messages", "aircraft_count", "body")


def historical_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every local date of the period in one run, written as files
    grouped by day."""
    t = read_tables(spark, tables_dir)
    docs = written(E.historical_backfill(t, FIRST_DATE, LAST_DATE, TZ, AS_OF, PREFIX), "historical_backfill")
    write_documents(docs, new_folder(spark, "historical_backfill_files"), group="day")
    windows = S.day_windows(t.sessions, FIRST_DATE, LAST_DATE, TZ, AS_OF)
    days = S.local_days(spark, FIRST_DATE, LAST_DATE, TZ, AS_OF)
    # One summary row per replayed date, as the replay reports after a run.
    for row in P.written_summary(docs, windows, days).orderBy("day").collect():
        log.info("replay %s: %d session(s) found, %d document(s) written, %d aircraft, %d messages",
                 row.day, row.sessions_found, row.documents_written, row.aircraft_written,
                 row.messages_written)
    return docs.select("day", *E.SESSION_DOCUMENT_COLUMNS)


def replay_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per replay window of the period: aircraft, messages and whether it is written."""
    return P.replay_window_counts(read_tables(spark, tables_dir), FIRST_DATE, LAST_DATE, TZ, AS_OF)


def export_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per replayed date of the period: sessions found, documents written, aircraft and messages."""
    return P.export_summary(read_tables(spark, tables_dir), FIRST_DATE, LAST_DATE, TZ, AS_OF)


def replay_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay file names written more than once over the period, ranked by
    which a folder keeps."""
    return P.replay_name_collisions(read_tables(spark, tables_dir), FIRST_DATE, LAST_DATE, TZ, AS_OF, PREFIX)


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local day: observations, messages and distinct aircraft."""
    return P.daily_activity(read_tables(spark, tables_dir), FIRST_DATE, LAST_DATE, TZ, AS_OF)


def approx_aircraft_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local day: estimated distinct aircraft."""
    return P.approx_aircraft_per_day(read_tables(spark, tables_dir), FIRST_DATE, LAST_DATE, TZ, AS_OF)


def aircraft_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unbroken stay of each aircraft in range, with the flight ids it used."""
    return P.aircraft_visits(spread(read_tables(spark, tables_dir).observations))


def aircraft_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last known registration, type and description of every aircraft."""
    return P.aircraft_registry(spread(read_tables(spark, tables_dir).observations))


def receiver_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of over a minute in each session without any message."""
    t = read_tables(spark, tables_dir)
    return reception.receiver_outages(t.messages, t.sessions, AS_OF)


def reception_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The farthest position received in every direction from the site."""
    return reception.reception_range(spread(read_tables(spark, tables_dir).observations), RX_LAT, RX_LON)


def close_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of aircraft that came close to each other in the air."""
    return reception.close_encounters(spread(read_tables(spark, tables_dir).observations))


def _ts_sql(value) -> str:
    from airstate.functions.timefmt import to_micros

    return f"make_timestamptz(CAST({to_micros(value)} AS BIGINT))"


def sql_params() -> dict[str, str]:
    """The parameters above as DuckDB literals, for the SQL in ``airstate.sql``."""
    from airstate.functions.timefmt import to_micros

    live_lower = to_micros(LIVE_AS_OF) - LIVE_MAX_AGE_SECONDS * 1_000_000
    return {
        "window_start": _ts_sql(WINDOW_START),
        "window_end": _ts_sql(WINDOW_END),
        "as_of": _ts_sql(AS_OF),
        "live_as_of": _ts_sql(LIVE_AS_OF),
        "live_lower": f"make_timestamptz(CAST({live_lower} AS BIGINT))",
        "tz": f"'{TZ}'",
        "rx_lat": str(RX_LAT),
        "rx_lon": f"({RX_LON})",
        "first_date": f"DATE '{FIRST_DATE}'",
        "last_date": f"DATE '{LAST_DATE}'",
        "replay_date": f"DATE '{REPLAY_DATE}'",
        "tick_start": _ts_sql(TICK_START),
        "tick_end": _ts_sql(TICK_END),
        "refresh_us": str(int(REFRESH_SECONDS * 1_000_000)),
        "tick_count": str(TL.tick_count(TICK_START, TICK_END, REFRESH_SECONDS)),
    }


def latest_state_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the latest-state upsert stream over the observations until all
    available files are processed, and return the state table."""
    from airstate.streaming.latest_state import read_state, start_latest_state

    folder = new_folder(spark, "latest_state")
    query = start_latest_state(spark, tables_dir, f"{folder}/state", f"{folder}/checkpoint",
                               max_bytes_per_trigger=BATCH_BYTES)
    query.awaitTermination()
    return read_state(spark, f"{folder}/state")


def latest_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the history stream over the observations and return the latest state
    of every aircraft as of the end of each local day of the period."""
    from airstate.streaming.latest_state import read_state_history, start_state_history

    folder = new_folder(spark, "state_history")
    start_state_history(spark, tables_dir, folder, FIRST_DATE, TZ, max_bytes_per_trigger=BATCH_BYTES).awaitTermination()
    return read_state_history(spark, folder, LAST_DATE)


def replay_upkeep_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the period's replay documents up to date over the streams of
    observations and messages, and return them as of the last batch."""
    from airstate.streaming.upkeep import ReplaySettings, replay_documents, start_replay_upkeep

    folder = new_folder(spark, "replay_upkeep")
    settings = ReplaySettings(tables_dir, f"{folder}/out", f"{folder}/state", FIRST_DATE, LAST_DATE, AS_OF, TZ, PREFIX)
    start_replay_upkeep(spark, settings, f"{folder}/checkpoint", max_bytes_per_trigger=BATCH_BYTES).awaitTermination()
    return replay_documents(spark, settings)


def live_export_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live exporter as a stream over the period's ticks and return
    the output folder: file_name, body and the tick of its last write."""
    from airstate.streaming.live import (LiveSettings, exported_files, start_ingest, start_live_export,
                                         write_tick_files)

    folder = new_folder(spark, "live_export")
    settings = LiveSettings(
        tables_dir=tables_dir, output_dir=f"{folder}/out", state_dir=f"{folder}/state",
        tick_start=TICK_START, tick_end=TICK_END, refresh_seconds=REFRESH_SECONDS,
        max_age_seconds=REFRESH_SECONDS, tz=TZ, prefix=PREFIX, latest_name=LATEST_NAME,
        landing_dir=f"{folder}/landing",
    )
    for query in start_ingest(spark, tables_dir, settings.landing_dir, f"{folder}/ingest_checkpoint"):
        query.awaitTermination()
    write_tick_files(spark, settings, f"{folder}/ticks", ticks_per_file=7 * 24 * 60)
    start_live_export(spark, settings, f"{folder}/ticks", f"{folder}/checkpoint",
                      ticks_per_trigger=3).awaitTermination()
    return exported_files(spark, settings)
