"""The latest-state stream equals the batch latest-row query, whatever the
file boundaries, repeats and restarts."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from airstate.operators.latest import latest_per_aircraft
from airstate.sources.tables import OBSERVATION_COLUMNS, read_table
from airstate.streaming.latest_state import read_state, read_state_history, start_latest_state, start_state_history
from airstate.streaming.live import landed_message_counts, landed_now, start_ingest
from airstate.streaming.versions import VersionedTable
from compare import diff
from conftest import data_dir
from helpers import ts


def _split(src: str, folder: str, parts: int) -> list[str]:
    """Copy the observation table into ``parts`` files, keeping row order."""
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    os.makedirs(folder)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_stream_with_restart_equals_batch(spark, scratch):
    src = os.path.join(data_dir("odd"), "adsb_snapshots.parquet")
    staging = os.path.join(scratch, "staging")
    paths = _split(src, staging, 6)
    tables_dir = os.path.join(scratch, "tables")
    landing = os.path.join(tables_dir, "adsb_snapshots.parquet")
    os.makedirs(landing)
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    # First run sees half of the files, then stops.
    for p in paths[:3]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    start_latest_state(spark, tables_dir, state, ckpt, max_files_per_trigger=1).awaitTermination()
    # The rest lands (and one file again, as a repeat); a restart resumes.
    for p in paths[3:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    os.link(paths[0], os.path.join(landing, "part-repeat.parquet"))
    start_latest_state(spark, tables_dir, state, ckpt, max_files_per_trigger=2).awaitTermination()
    got = read_state(spark, state).select(*OBSERVATION_COLUMNS).collect()
    expected = latest_per_aircraft(read_table(spark, data_dir("odd"), "adsb_snapshots")).select(
        *OBSERVATION_COLUMNS).collect()
    assert not diff([tuple(r) for r in got], [tuple(r) for r in expected])


def test_waiting_files_are_merged_in_few_batches(spark, scratch):
    paths = _split(os.path.join(data_dir("odd"), "adsb_snapshots.parquet"), os.path.join(scratch, "tables", "adsb_snapshots.parquet"), 6)
    state = os.path.join(scratch, "state")
    query = start_latest_state(spark, os.path.join(scratch, "tables"), state, os.path.join(scratch, "checkpoint"), max_bytes_per_trigger=1 << 30)
    query.awaitTermination()
    assert len(paths) == 6 and os.listdir(state) == ["v=0"]
    assert not query.lastProgress["stateOperators"]
    expected = latest_per_aircraft(read_table(spark, data_dir("odd"), "adsb_snapshots").where("captured_at is not null"))
    assert not diff([tuple(r) for r in read_state(spark, state).collect()], [tuple(r) for r in expected.select(*OBSERVATION_COLUMNS).collect()])


def test_history_with_restart_equals_the_latest_rows_before_each_midnight(spark, scratch):
    paths = _split(os.path.join(data_dir("odd"), "adsb_snapshots.parquet"), os.path.join(scratch, "staging"), 4)
    tables_dir, folder = os.path.join(scratch, "tables"), os.path.join(scratch, "history")
    landing = os.path.join(tables_dir, "adsb_snapshots.parquet")
    os.makedirs(landing)
    for landed in (paths[2:], paths[:2]):
        for p in landed:
            os.link(p, os.path.join(landing, os.path.basename(p)))
        start_state_history(spark, tables_dir, folder, "2026-03-07", "America/New_York", 1).awaitTermination()
    got = [tuple(r) for r in read_state_history(spark, folder, "2026-03-09").collect()]
    rows, expected = read_table(spark, data_dir("odd"), "adsb_snapshots"), []
    # Clocks go forward on 8 March: midnight moves from 05:00 to 04:00 UTC.
    for day, end in ((7, "2026-03-08T05:00:00"), (8, "2026-03-09T04:00:00"), (9, "2026-03-10T04:00:00")):
        latest = latest_per_aircraft(rows.where(rows.captured_at < ts(end))).select(*OBSERVATION_COLUMNS)
        expected += [(dt.date(2026, 3, day), *r) for r in latest.collect()]
    assert expected and not diff(got, expected)


def test_history_reads_waiting_files_in_few_batches(spark, scratch):
    tables_dir, folder = os.path.join(scratch, "tables"), os.path.join(scratch, "history")
    _split(os.path.join(data_dir("odd"), "adsb_snapshots.parquet"), os.path.join(tables_dir, "adsb_snapshots.parquet"), 4)
    start_state_history(spark, tables_dir, folder, "2026-03-07", max_bytes_per_trigger=1 << 30).awaitTermination()
    assert os.listdir(os.path.join(folder, "days")) == ["batch=0"]
    whole = os.path.join(scratch, "whole")
    start_state_history(spark, data_dir("odd"), whole, "2026-03-07").awaitTermination()
    got, expected = ([tuple(r) for r in read_state_history(spark, f, "2026-03-09").collect()] for f in (folder, whole))
    assert expected and not diff(got, expected)


def test_versions_stay_bounded(spark, scratch):
    table = VersionedTable(os.path.join(scratch, "state"), keep=2)
    for version in range(5):
        table.write(spark.range(version), version)
    assert sorted(os.listdir(table.path)) == ["v=3", "v=4"]
    # A new run reads what the last one left and replaces only its own versions.
    resumed = VersionedTable(table.path, keep=2)
    assert resumed.newest(spark) == 4 and resumed.read(spark, before=4).count() == 3
    resumed.write(spark.range(9), 5)
    assert resumed.read(spark).count() == 9


def test_message_totals_with_late_and_repeated_rows(spark, scratch):
    tables_dir, landing = os.path.join(scratch, "tables"), os.path.join(scratch, "landing")
    path = os.path.join(tables_dir, "adsb_messages.parquet")
    read_table(spark, data_dir("sf0.001"), "adsb_snapshots").limit(1).write.parquet(
        os.path.join(tables_dir, "adsb_snapshots.parquet"))
    ticks = spark.createDataFrame([(0, ts("2026-04-01 00:00")), (1, ts("2026-04-02 12:00")), (2, ts("2026-04-04 00:00"))],
                                  "k long, tick timestamp")

    # Message ids and times are made up for the test.
    def receive(rows):
        spark.createDataFrame([(i, ts(t) if t else None, None, None, None) for i, t in rows],
                              read_table(spark, data_dir("sf0.001"), "adsb_messages").schema).write.mode("append").parquet(path)
        for query in start_ingest(spark, tables_dir, landing, os.path.join(scratch, "ckpt")):
            query.awaitTermination()
        found = landed_message_counts(spark, landing, ticks).collect()
        # Without the stored counts of the days, they are counted again.
        replaced = replace(landed_now(spark, landing), counts=-5)
        assert sorted(found) == sorted(landed_message_counts(spark, landing, ticks, replaced).collect())
        return {r.k: r.messages for r in found}

    assert receive([(1, "2026-03-31 23:59"), (2, "2026-04-02 12:00"), (3, "2026-04-02 12:01"), (4, None)]) == {0: 1, 1: 2, 2: 3}
    # After a restart: copies of two rows, a late row, and one on a new day.
    assert receive([(1, "2026-03-31 23:59"), (3, "2026-04-02 12:01"), (5, "2026-04-01 00:00"),
                    (6, "2026-04-03 08:00")]) == {0: 2, 1: 3, 2: 5}


def test_live_export_restart_equals_uninterrupted_run(spark, scratch):
    import datetime as dt
    import json
    import shutil

    from airstate.plans import exports as E
    from airstate.sources.tables import read_tables
    from airstate.streaming.live import LiveSettings, exported_files, start_live_export, write_tick_files

    tables_dir = data_dir("sf0.001")

    def settings(name):
        return LiveSettings(tables_dir=tables_dir, output_dir=os.path.join(scratch, name, "out"),
                            state_dir=os.path.join(scratch, name, "state"),
                            tick_start="2026-04-09T00:00:00Z", tick_end="2026-04-12T00:00:00Z",
                            refresh_seconds=1800, max_age_seconds=7200)

    whole = settings("whole")
    ticks_all = os.path.join(scratch, "ticks")
    write_tick_files(spark, whole, ticks_all, ticks_per_file=24)
    start_live_export(spark, whole, ticks_all, os.path.join(scratch, "whole", "ckpt"), 1).awaitTermination()

    parted = settings("parted")
    ticks_some = os.path.join(scratch, "ticks_some")
    spans = sorted(os.listdir(ticks_all))
    spans = [s for s in spans if s.startswith("span=")]
    os.makedirs(ticks_some)
    for span in spans[:2]:
        shutil.copytree(os.path.join(ticks_all, span), os.path.join(ticks_some, span))
    ckpt = os.path.join(scratch, "parted", "ckpt")
    start_live_export(spark, parted, ticks_some, ckpt, 1).awaitTermination()
    for span in spans[2:]:
        shutil.copytree(os.path.join(ticks_all, span), os.path.join(ticks_some, span))
    start_live_export(spark, parted, ticks_some, ckpt, 2).awaitTermination()

    a = sorted(tuple(r) for r in exported_files(spark, whole).collect())
    b = sorted(tuple(r) for r in exported_files(spark, parted).collect())
    assert a == b and len(a) > 1
    # The latest file holds the bounded live snapshot of its last tick.
    latest = [r for r in a if r[0] == "aircraft.json"][0]
    tick = latest[2].replace(tzinfo=dt.timezone.utc) if latest[2].tzinfo is None else latest[2]
    expected = E.live_snapshot(read_tables(spark, tables_dir), tick, 7200, bounded=True).first().body
    assert json.loads(latest[1]) == json.loads(expected)


def test_ingest_streams_land_whole_tables(spark, scratch):
    from airstate.sources.tables import read_tables
    from airstate.streaming.live import LiveSettings, landed_tables, start_ingest

    tables_dir = data_dir("odd")
    landing = os.path.join(scratch, "landing")
    for query in start_ingest(spark, tables_dir, landing, os.path.join(scratch, "ckpt")):
        query.awaitTermination()
    settings = LiveSettings(tables_dir=tables_dir, output_dir=os.path.join(scratch, "out"),
                            state_dir=os.path.join(scratch, "state"), tick_start="2026-04-01T00:00:00Z",
                            tick_end="2026-04-01T01:00:00Z", landing_dir=landing)
    landed, original = landed_tables(spark, settings), read_tables(spark, tables_dir)
    for a, b in ((landed.observations, original.observations), (landed.messages, original.messages)):
        assert a.columns == b.columns
        assert not diff([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])


def test_live_export_equals_batch_plans(spark, scratch):
    import json

    from pyspark.sql import functions as F

    from airstate.plans import exports as E
    from airstate.sources.tables import read_tables
    from airstate.streaming.live import LiveSettings, exported_files, start_live_export, write_tick_files

    tables_dir = data_dir("sf0.001")
    start, end, refresh, age = "2026-04-09T00:00:00Z", "2026-04-12T00:00:00Z", 1800, 7200
    settings = LiveSettings(tables_dir=tables_dir, output_dir=os.path.join(scratch, "out"),
                            state_dir=os.path.join(scratch, "state"), tick_start=start, tick_end=end,
                            refresh_seconds=refresh, max_age_seconds=age)
    ticks_dir = os.path.join(scratch, "ticks")
    write_tick_files(spark, settings, ticks_dir, ticks_per_file=48)
    start_live_export(spark, settings, ticks_dir, os.path.join(scratch, "ckpt"), 2).awaitTermination()
    got = {r.file_name: json.loads(r.body) for r in exported_files(spark, settings).collect()}

    # The batch plans: the last write of each file name, and its body.
    tables = read_tables(spark, tables_dir)
    writes = E.live_writes(tables, start, end, refresh)
    last = writes.groupBy("file_name").agg(
        F.max_by(F.struct("k", "tick", "kind", "session_id", "started_at"), F.struct("k", "seq")).alias("w")
    ).select("file_name", "w.*").collect()
    rolling = {r.tick: json.loads(r.body) for r in E.rolling_snapshots(tables, start, end, refresh, age).collect()}
    finals = [r for r in last if r.kind == "final"]
    final_bodies = {}
    if finals:
        fdf = spark.createDataFrame([(r.tick, r.session_id, r.started_at, r.file_name) for r in finals],
                                    "tick timestamp, session_id long, started_at timestamp, file_name string")
        final_bodies = {r.file_name: json.loads(r.body) for r in E.finalisation_documents(tables, fdf).collect()}
    expected = {r.file_name: (final_bodies[r.file_name] if r.kind == "final" else rolling[r.tick]) for r in last}
    assert got == expected and len(got) > 2


def live_folder(spark, scratch, session_rows, ticks_end):
    """Settings over made-up tables: one aircraft seen every minute."""
    from airstate.streaming.live import LiveSettings
    from helpers import messages, observations, sessions

    tables_dir, landing = os.path.join(scratch, "tables"), os.path.join(scratch, "landing")
    settings = LiveSettings(tables_dir=tables_dir, output_dir=os.path.join(scratch, "out"), state_dir=os.path.join(scratch, "state"),
                            tick_start="2026-04-01T00:00:00Z", tick_end=ticks_end, landing_dir=landing)

    def record(minutes, rows, kind="AB"):
        seen = [{"icao": f"{kind}{m:04d}", "captured_at": ts(f"2026-04-01 00:{m:02d}:00")} for m in minutes]
        observations(spark, seen).write.mode("append").parquet(os.path.join(tables_dir, "adsb_snapshots.parquet"))
        messages(spark, [r["captured_at"] for r in seen]).withColumn("id", F.xxhash64(F.lit(kind), "received_at")).write.mode(
            "append").parquet(os.path.join(tables_dir, "adsb_messages.parquet"))
        sessions(spark, rows).write.mode("overwrite").parquet(os.path.join(tables_dir, "adsb_sessions.parquet"))
        for query in start_ingest(spark, tables_dir, landing, os.path.join(scratch, "ingest")):
            query.awaitTermination()

    record(range(6), session_rows)
    return settings, record


def test_a_session_whose_end_is_recorded_late_is_finalised(spark, scratch):
    import json

    from airstate.streaming.live import _manifest, exported_files, process_batch

    # The session ends at 00:01:30, but the table says so only after the tick of 00:03.
    start = ts("2026-04-01 00:00:30")
    settings, record = live_folder(spark, scratch, [(1, start, None)], "2026-04-01T00:10:00Z")
    for k in range(6):
        if k == 4:
            record([], [(1, start, ts("2026-04-01 00:01:30"))])
        ticks = spark.createDataFrame([(k, ts(f"2026-04-01 00:0{k}:00"))], "k long, tick timestamp")
        process_batch(ticks, k, settings, _manifest(settings))
    files = {r.file_name: r for r in exported_files(spark, settings).collect()}
    (final,) = [r for name, r in files.items() if name != "aircraft.json"]
    # Everything from the start to the tick that noticed the end.
    assert [a["hex"] for a in json.loads(final.body)["aircraft"]] == ["ab0003", "ab0002", "ab0001"]
    assert final.written_tick.minute == 4 and files["aircraft.json"].written_tick.minute == 3


def test_a_repeated_tick_batch_sees_what_it_saw_at_first(spark, scratch):
    from airstate.streaming.live import _manifest, exported_files, process_batch

    start = ts("2026-04-01 00:00:30")
    settings, record = live_folder(spark, scratch, [(1, start, None)], "2026-04-01T00:10:00Z")
    ticks = spark.createDataFrame([(5, ts("2026-04-01 00:05:00"))], "k long, tick timestamp")
    process_batch(ticks, 0, settings, _manifest(settings))
    before = sorted(map(tuple, exported_files(spark, settings).collect()))
    # Another aircraft of the last minute lands before the batch is run again.
    record([5], [(1, start, None)], "CD")
    process_batch(ticks, 0, settings, _manifest(settings))
    assert sorted(map(tuple, exported_files(spark, settings).collect())) == before and len(before) == 2
    fresh = replace(settings, state_dir=os.path.join(scratch, "state2"), output_dir=os.path.join(scratch, "out2"))
    process_batch(ticks, 0, fresh, _manifest(fresh))
    assert all("cd0005" in r.body and '"messages":7' in r.body for r in exported_files(spark, fresh).collect())
