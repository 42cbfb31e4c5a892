"""Assembling ``aircraft.json`` documents, one row per window.

For a table of windows (any key columns plus ``window_start`` and
``window_end``) the plan is: range-join observations to windows -> latest row
per (window, raw icao) -> normalise with the window end as reference -> drop
empty hex -> collect per window, newest first. Message counts per window come
from one pass over the messages. Every window gets a row, with an empty
aircraft list when nothing was seen.

A document is a single JSON value, so its aircraft list is built in one task;
it holds one entry per aircraft of the window (bounded by the number of
distinct addresses), never raw rows, because rows are reduced to the latest
per aircraft before the collect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions.timefmt import epoch_seconds
from airstate.operators.intervals import (DEFAULT_BUCKET_SECONDS, join_windows, prepare_windows, window_bounds,
                                         within_bounds)
from airstate.operators.latest import latest_per_aircraft
from airstate.operators.records import aircraft_records
from airstate.operators.sessions import window_message_counts

DOCUMENT_COLUMNS = ("now", "messages", "aircraft_count", "body")


def _newest_first(a: Column, b: Column) -> Column:
    """Comparator: newer ``t`` first; ties by raw icao, nulls last."""
    return (
        F.when(a["t"] > b["t"], F.lit(-1))
        .when(a["t"] < b["t"], F.lit(1))
        .when(a["k"].isNull() & b["k"].isNull(), F.lit(0))
        .when(a["k"].isNull(), F.lit(1))
        .when(b["k"].isNull(), F.lit(-1))
        .when(a["k"] < b["k"], F.lit(-1))
        .when(a["k"] > b["k"], F.lit(1))
        .otherwise(F.lit(0))
    )


def window_latest(observations: DataFrame, windows: DataFrame, keys: Sequence[str],
                  ref: str = "window_end", **join_kw) -> DataFrame:
    """Latest observation row per (window, raw icao), with the window's
    bounds (and ``ref`` column) carried along."""
    keys = list(keys)
    extra = [ref] if ref not in ("window_start", "window_end", *keys) else []
    joined = join_windows(observations, windows.select(*keys, "window_start", "window_end", *extra),
                          "captured_at", **join_kw)
    return latest_per_aircraft(joined, keys)


def window_records(observations: DataFrame, windows: DataFrame, keys: Sequence[str],
                   document: bool = False, ref: str = "window_end", **join_kw) -> DataFrame:
    """Aircraft records per window: the latest row of each raw icao group,
    normalised with the window's ``ref`` column (its end by default) as the
    reference instant; empty hex left out."""
    keys = list(keys)
    latest = window_latest(observations, windows, keys, ref=ref, **join_kw)
    return aircraft_records(latest, F.col(ref),
                            keep=[*keys, "icao", "captured_at", "id"], document=document)


def list_item(records: DataFrame) -> Column:
    """The sortable item a record contributes to a document's list."""
    return F.struct(
        F.unix_micros("captured_at").alias("t"), F.col("icao").alias("k"), F.col("record").alias("r")
    )


def ordered_aircraft(items: Column) -> Column:
    """Collected items as the document's ``aircraft`` array, newest first."""
    return F.transform(F.array_sort(items, _newest_first), lambda x: x["r"])


def aircraft_lists(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per window, the ``aircraft`` array of record structs, newest first."""
    grouped = records.groupBy(*keys).agg(F.collect_list(list_item(records)).alias("_items"))
    return grouped.select(*keys, ordered_aircraft(F.col("_items")).alias("aircraft"))


def body_json(now: Column, messages: Column, aircraft: Column) -> Column:
    """``{"now", "messages", "aircraft"}`` as compact JSON; null record
    fields are omitted."""
    return F.to_json(F.struct(now.alias("now"), messages.alias("messages"), aircraft.alias("aircraft")))


def documents(observations: DataFrame, messages: DataFrame | None, windows: DataFrame,
              keys: Sequence[str], ref: str = "window_end", counts: DataFrame | None = None,
              **join_kw) -> DataFrame:
    """One document per window row: the window columns plus ``now`` (the
    ``ref`` column, the window end by default, in epoch seconds),
    ``messages``, ``aircraft_count`` and ``body``.

    ``messages`` is the number of distinct message ids received in the window,
    unless ``counts`` (keys plus ``messages``) is given.
    """
    keys = list(keys)
    # Literal bounds of all windows reach the scans, so rows no window can
    # hold are never read.
    bounds = window_bounds(windows)
    observations = within_bounds(observations, "captured_at", bounds)
    if messages is not None:
        messages = within_bounds(messages, "received_at", bounds)
    extra = [ref] if ref not in ("window_start", "window_end", *keys) else []
    bucket = join_kw.get("bucket_seconds", DEFAULT_BUCKET_SECONDS)
    prepared = prepare_windows(windows.select(*keys, "window_start", "window_end", *extra),
                               bucket_seconds=bucket)
    recs = window_records(observations, windows, keys, document=True, ref=ref, prepared=prepared, **join_kw)
    if counts is None:
        if messages is None:
            counts = windows.select(*keys, F.lit(0).cast("long").alias("messages"))
        else:
            counts = window_message_counts(messages, windows, keys, prepared=prepared)
    return assemble(recs, counts, windows, keys, ref)


def assemble(records: DataFrame, counts: DataFrame, windows: DataFrame, keys: Sequence[str],
             ref: str = "window_end") -> DataFrame:
    """The documents of all ``windows`` from their aircraft ``records`` and
    message ``counts`` (``keys`` plus ``messages``; 0 where a window is missing)."""
    keys = list(keys)
    lists = aircraft_lists(records, keys)
    out = windows.join(lists, keys, "left").join(counts, keys, "left")
    element = lists.schema["aircraft"].dataType.elementType
    aircraft = F.coalesce(F.col("aircraft"), F.array_compact(F.array(F.lit(None).cast(element))))
    now_col = epoch_seconds(F.col(ref))
    return (
        out.withColumn("aircraft", aircraft)
        .withColumn("now", now_col)
        .withColumn("messages", F.coalesce(F.col("messages"), F.lit(0)).cast("long"))
        .withColumn("aircraft_count", F.size("aircraft").cast("int"))
        .withColumn("body", body_json(F.col("now"), F.col("messages"), F.col("aircraft")))
        .drop("aircraft")
    )
