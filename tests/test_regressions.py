"""Row numbers over many partitions, strict snapshot text, file names with
special characters, and documents of arbitrary windows."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from airstate.functions.snapshot import DECIMAL_NUMBER, parse_keys, snapshot_problem
from airstate.operators.ordering import global_row_number
from airstate.plans.exports import live_snapshot, window_documents
from airstate.sinks.documents import read_documents, write_documents
from helpers import tables, ts


def test_row_numbers_of_many_rows_with_other_columns(spark):
    rows = spark.range(100_000).select(
        (F.xxhash64("id") % 1_000_000_007).alias("key"), "id", F.lit("text").alias("other"))
    numbered = global_row_number(rows, [F.col("key").desc(), F.col("id")], partitions=16)
    found = numbered.select("position", "key", "id", "other").toPandas().sort_values("position")
    assert found["position"].tolist() == list(range(1, 100_001))
    assert found["id"].tolist() == found.sort_values(["key", "id"], ascending=[False, True])["id"].tolist()


# Deliberately broken JSON, made up for the test.
@pytest.mark.parametrize(("text", "lon", "problem"), [
    ('{"lon": 2.0}', "2", None),
    ('{"lon": 2.0}]', None, "malformed"),
    ("[1,2]]", None, "malformed"),
    ("1,2]", None, "malformed"),
    ("[1,2]", None, "not_object"),
    ('[{"a":1,"a":2}]', None, "not_object"),
    ("", None, "malformed"),
])
def test_snapshot_text_is_one_json_value(spark, text, lon, problem):
    df = spark.createDataFrame([(text,)], "text string")
    row = df.select(F.to_json(parse_keys(F.col("text"))).alias("keys"), snapshot_problem(F.col("text")).alias("problem")).first()
    value = json.loads(row.keys or "{}").get("lon")
    assert (value if value is None else float(value)) == (lon and float(lon))
    assert row.problem == problem


def test_decimal_number_takes_no_line_end(spark):
    row = spark.createDataFrame([("2.5", "2.5\n")], "a string, b string").select(
        F.col("a").rlike(DECIMAL_NUMBER), F.col("b").rlike(DECIMAL_NUMBER)).first()
    assert tuple(row) == (True, False)


def test_names_with_blanks_and_signs_are_read_back(spark, scratch):
    names = ["my craft_1+03.json", "50%.json"]
    docs = spark.createDataFrame([(n, "{}", ts("2026-01-01 00:00"), 1) for n in names],
                                 "file_name string, body string, started_at timestamp, session_id long")
    write_documents(docs, os.path.join(scratch, "names"))
    assert sorted(r.file_name for r in read_documents(spark, os.path.join(scratch, "names")).collect()) == sorted(names)


def test_window_documents_and_live_snapshot(spark):
    t = tables(spark, [{"icao": "ABC123", "captured_at": ts("2026-01-01 00:10")}], [],
               [ts("2026-01-01 00:05"), ts("2026-01-01 00:20")])
    windows = spark.createDataFrame([
        (1, None, ts("2026-01-01 00:00"), ts("2026-01-01 00:10")),
        (2, "open", ts("2026-01-01 00:10"), None),
        (3, "inverted", ts("2026-01-01 01:00"), ts("2026-01-01 00:00")),
    ], "window_id long, label string, window_start timestamp, window_end timestamp")
    docs = {r.window_id: r for r in window_documents(t, windows, ["window_id"], "2026-01-01T00:30:00Z").collect()}
    assert {k: (r.messages, r.aircraft_count) for k, r in docs.items()} == {1: (1, 0), 2: (1, 1), 3: (0, 0)}
    assert json.loads(docs[3].body)["aircraft"] == [] and docs[2].label == "open"
    live = live_snapshot(t, "2026-01-01T12:00:00Z").collect()
    assert [(r.messages, r.aircraft_count) for r in live] == [(2, 0)]
