"""Document files: one per name, same-named files replaced, others kept,
reruns byte for byte identical, days kept apart."""

from __future__ import annotations

import filecmp
import os

from airstate.sinks.documents import read_documents, write_documents
from helpers import ts


# File names and bodies are made up for the test.
def _docs(spark, rows):
    return spark.createDataFrame(rows, "file_name string, body string, started_at timestamp, session_id long, day string")


def _listing(folder):
    out = {}
    for root, _, files in os.walk(folder):
        for f in files:
            path = os.path.join(root, f)
            with open(path, "rb") as fh:
                out[os.path.relpath(path, folder)] = fh.read()
    return out


def test_write_replace_keep_and_rerun(spark, scratch):
    folder = os.path.join(scratch, "out")
    os.makedirs(folder)
    with open(os.path.join(folder, "other.json"), "w") as fh:
        fh.write("keep me\n")
    with open(os.path.join(folder, "a.json"), "w") as fh:
        fh.write("old\n")
    docs = _docs(spark, [
        ("a.json", '{"n":1}', ts("2026-01-01 00:00"), 1, None),
        ("a.json", '{"n":2}', ts("2026-01-01 00:00:00.5"), 2, None),
        ("b.json", '{"n":3}', ts("2026-01-01 01:00"), 3, None),
    ])
    write_documents(docs, folder)
    first = _listing(folder)
    assert first == {"other.json": b"keep me\n", "a.json": b'{"n":2}\n', "b.json": b'{"n":3}\n'}
    write_documents(docs, folder)
    assert _listing(folder) == first
    back = {r.file_name: r.body for r in read_documents(spark, folder).collect()}
    assert back == {"other.json": "keep me", "a.json": '{"n":2}', "b.json": '{"n":3}'}


def test_grouped_by_day(spark, scratch):
    folder = os.path.join(scratch, "days")
    docs = _docs(spark, [
        ("s.json", "d1", ts("2026-01-01 00:00"), 1, "2026-01-01"),
        ("s.json", "d2", ts("2026-01-01 00:00"), 1, "2026-01-02"),
    ])
    write_documents(docs, folder, group="day")
    assert _listing(folder) == {"2026-01-01/s.json": b"d1\n", "2026-01-02/s.json": b"d2\n"}


def test_reads_back_only_what_was_written(spark, scratch):
    folder = os.path.join(scratch, "my out")
    os.makedirs(folder)
    with open(os.path.join(folder, "other.json"), "w") as fh:
        fh.write("keep me\n")
    names = write_documents(_docs(spark, [("my craft_1+03%.json", "x", ts("2026-01-01 00:00"), 1, None)]), folder)
    assert names == ["my craft_1+03%.json"]
    assert [tuple(r) for r in read_documents(spark, folder, names=names).collect()] == [("my craft_1+03%.json", "x")]
    assert read_documents(spark, folder).count() == 2
