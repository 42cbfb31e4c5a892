"""Reading exported documents back: made-up files, and a round trip."""

from __future__ import annotations

import json
from pathlib import Path

from airstate import jobs
from airstate.plans import exports as E
from airstate.sinks.documents import read_documents
from airstate.sources.documents import empty_files, exported_records, unreadable_documents
from airstate.sources.tables import read_tables
from conftest import data_dir
from helpers import ts


def test_only_documents_give_rows(spark, scratch):
    # Made up for the test, broken files included.
    entry = {"hex": "abc", "flight": " É ", "alt_baro": "ground", "gs": 12.5, "track": "7", "seen": 0.1, "other": [1]}
    files = {
        "good.json": json.dumps({"now": 1772323200.000001, "messages": 3, "aircraft": [entry, entry, {}]}),
        "empty-list.json": '{"now": 1, "messages": 0, "aircraft": []}',
        "empty.json": "", "cut.json": '{"now": 1, "aircraft": [{"hex": "a"}', "list.json": "[]",
        "none.json": '{"now": 1}', "object.json": '{"aircraft": {}}', "null.json": '{"aircraft": null}',
        ".unfinished.json": "{",
    }
    for name, body in files.items():
        Path(scratch, name).write_text(body)
    read = read_documents(spark, scratch)
    got = exported_records(read).select("file_name", "messages", "observed_at", "hex", "flight", "alt_baro", "gs", "track").collect()
    full = ("good.json", 3, ts("2026-02-28T23:59:59.900001").replace(tzinfo=None), "abc", " É ", None, 12.5, None)
    assert sorted(map(tuple, got), key=str) == sorted([full, full, ("good.json", 3) + (None,) * 6], key=str)
    assert {r.file_name for r in unreadable_documents(read).collect()} == {
        "cut.json", "list.json", "none.json", "object.json", "null.json"}
    assert list(empty_files(spark, scratch)) == ["empty.json"]


def test_written_documents_come_back_whole(spark):
    tables_dir = data_dir("sf0.001")
    docs = E.session_export(read_tables(spark, tables_dir), jobs.AS_OF, jobs.TZ, jobs.PREFIX).orderBy("window_start", "session_id").collect()
    kept = {d.file_name: json.loads(d.body) for d in docs}
    expected = sorted((name, d["now"], a["hex"], a.get("flight") or "", a["seen"]) for name, d in kept.items() for a in d["aircraft"])
    got = jobs.exported_records(spark, tables_dir).collect()
    assert sorted((r.file_name, r.now, r.hex, r.flight or "", r.seen) for r in got) == expected
