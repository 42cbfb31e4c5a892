"""Replay documents kept by the stream equal a backfill of the whole tables."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from airstate.plans import exports as E
from airstate.sinks.documents import write_documents
from airstate.sources.tables import read_tables
from airstate.streaming.upkeep import ReplaySettings, replay_documents, start_replay_upkeep
from airstate.streaming.versions import BatchLog
from conftest import data_dir


def files(folder: str) -> dict[str, tuple[str, int]]:
    """Text and time stamp of every document below a folder."""
    found = {}
    for day in os.listdir(folder):
        for name in os.listdir(os.path.join(folder, day)):
            path = os.path.join(folder, day, name)
            if not name.startswith("."):
                with open(path, encoding="utf-8") as file:
                    found[f"{day}/{name}"] = (file.read(), os.stat(path).st_mtime_ns)
    return found


def test_upkeep_with_late_and_repeated_rows_and_a_restart_equals_the_backfill(spark, scratch):
    tables_dir = os.path.join(scratch, "tables")
    os.makedirs(tables_dir)
    shutil.copyfile(os.path.join(data_dir("odd"), "adsb_sessions.parquet"), os.path.join(tables_dir, "adsb_sessions.parquet"))

    def land(name: str, part: str, low: float, high: float) -> None:
        rows = pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet"))
        folder = os.path.join(tables_dir, f"{name}.parquet")
        os.makedirs(folder, exist_ok=True)
        low, high = int(low * len(rows)), int(high * len(rows))
        pq.write_table(rows.slice(low, high - low), os.path.join(folder, f"{part}.parquet"))

    settings = ReplaySettings(tables_dir, os.path.join(scratch, "out"), os.path.join(scratch, "state"),
                              "2026-03-03", "2026-03-20", "2026-05-01T00:00:00Z", "America/New_York")

    def run() -> None:
        start_replay_upkeep(spark, settings, os.path.join(scratch, "checkpoint"), 1).awaitTermination()

    # The end of the tables arrives before the rest, and some rows twice.
    land("adsb_snapshots", "a", 0.5, 1)
    land("adsb_messages", "a", 0, 0.7)
    run()
    land("adsb_snapshots", "b", 0, 0.6)
    land("adsb_messages", "b", 0.6, 1)
    run()
    docs = E.historical_backfill(read_tables(spark, data_dir("odd")), settings.first_date, settings.last_date, settings.tz, settings.as_of)
    expected = sorted(map(tuple, docs.drop("started_at").collect()))
    assert sorted(map(tuple, replay_documents(spark, settings).collect())) == expected and len(expected) > 20
    write_documents(docs, os.path.join(scratch, "backfill"), group="day")
    before = files(settings.output_dir)
    assert {k: v[0] for k, v in before.items()} == {k: v[0] for k, v in files(os.path.join(scratch, "backfill")).items()}
    # Rows that are all known change no file.
    land("adsb_snapshots", "c", 0.2, 0.4)
    run()
    assert files(settings.output_dir) == before


def test_upkeep_reads_waiting_files_in_few_batches(spark, scratch):
    tables_dir = os.path.join(scratch, "tables")
    for name in ("adsb_sessions", "adsb_snapshots", "adsb_messages"):
        os.makedirs(os.path.join(tables_dir, f"{name}.parquet"))
        rows = pq.read_table(os.path.join(data_dir("odd"), f"{name}.parquet"))
        for k in range(3):
            pq.write_table(rows.slice(k * len(rows) // 3, (k + 1) * len(rows) // 3 - k * len(rows) // 3), os.path.join(tables_dir, f"{name}.parquet", f"{k}.parquet"))
    settings = ReplaySettings(tables_dir, os.path.join(scratch, "out"), os.path.join(scratch, "state"), "2026-03-03", "2026-03-05", "2026-05-01T00:00:00Z")
    start_replay_upkeep(spark, settings, os.path.join(scratch, "checkpoint"), max_bytes_per_trigger=1 << 30).awaitTermination()
    assert os.listdir(os.path.join(scratch, "state", "documents")) == ["batch=0"]
    docs = E.historical_backfill(read_tables(spark, tables_dir), settings.first_date, settings.last_date, settings.tz, settings.as_of)
    expected = sorted(map(tuple, docs.drop("started_at").collect()))
    assert expected and sorted(map(tuple, replay_documents(spark, settings).collect())) == expected


def test_logs_stay_bounded_and_batches_can_be_repeated(spark, scratch):
    schema = spark.range(1).schema
    log = BatchLog(os.path.join(scratch, "log"), schema, lambda rows: rows.distinct(), merge_every=3)
    for batch in range(12):
        log.add(spark.range(batch + 1), batch)
        log.add(spark.range(batch + 1), batch)
        assert {r.id for r in log.read(spark).collect()} == set(range(batch + 1))
        assert {r.id for r in log.read(spark, before=batch).collect()} == set(range(batch))
        assert len(log.folders(spark)) <= 3
    assert len([name for name in os.listdir(log.path) if "=" in name]) <= 8
