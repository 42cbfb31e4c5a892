"""Range join of timestamped rows to half-open windows.

A bare ``start <= ts < end`` join condition plans as a nested-loop join that
compares every row with every window. Instead each window is exploded into
the fixed-width time buckets it touches, rows get the bucket of their
timestamp, and the join is an equi-join on the bucket with the exact
half-open test as a residual filter. A row still joins **every** window that
contains it (nested or overlapping sessions).

The bucketed window table grows with total window length divided by the
bucket width, not with the data. It is broadcast only after its row count is
checked against a limit; above it the join falls back to a shuffled
equi-join on the bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600
# Largest bucketed window table that is broadcast (about 80 bytes a row, so
# at most about 40 MB sent to each executor).
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``
    unchanged so Spark shuffles both sides. Counting runs one small job."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bucketed_windows(windows: DataFrame, start: str = "window_start", end: str = "window_end",
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per (window, bucket it touches). Empty and inverted windows
    contain nothing and are dropped here (``sequence`` would count down)."""
    width = bucket_seconds * 1_000_000
    s = F.unix_micros(F.col(start))
    e = F.unix_micros(F.col(end))
    first = F.floor(s / F.lit(width)).cast("long")
    last = F.floor((e - F.lit(1)) / F.lit(width)).cast("long")
    return (
        windows.where(F.col(start) < F.col(end))
        .withColumn("_bucket", F.explode(F.sequence(first, last)))
    )


def prepare_windows(windows: DataFrame, start: str = "window_start", end: str = "window_end",
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                    max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The bucketed window table, marked for broadcast when small enough;
    build it once when several joins use the same windows."""
    return broadcast_if_small(bucketed_windows(windows, start, end, bucket_seconds), max_broadcast_rows)


def join_windows(rows: DataFrame, windows: DataFrame, ts: str,
                 start: str = "window_start", end: str = "window_end",
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                 max_broadcast_rows: int = MAX_BROADCAST_ROWS, how: str = "inner",
                 prepared: DataFrame | None = None) -> DataFrame:
    """Range join: every (row, window) with ``start <= row[ts] < end``.

    ``how`` is 'inner', 'left' (rows in no window kept once, with null window
    columns) or 'left_anti' (only rows in no window). Rows with a null ``ts``
    never match. Window columns must not clash with row columns. ``prepared``
    is the result of ``prepare_windows`` for the same windows and bucket
    width, to reuse it.
    """
    width = bucket_seconds * 1_000_000
    right = prepared if prepared is not None else prepare_windows(
        windows, start, end, bucket_seconds, max_broadcast_rows)
    right = right.withColumnRenamed("_bucket", "_wbucket")
    left = rows.withColumn(
        "_bucket", F.floor(F.unix_micros(F.col(ts)) / F.lit(width)).cast("long")
    )
    cond = (
        (left["_bucket"] == right["_wbucket"])
        & (left[ts] >= right[start]) & (left[ts] < right[end])
    )
    if how == "inner":
        left = left.where(F.col(ts).isNotNull())
    out = left.join(right, cond, how)
    return out.drop("_bucket", "_wbucket")



def window_bounds(windows: DataFrame, start: str = "window_start",
                  end: str = "window_end") -> tuple[int, int] | None:
    """Earliest start and latest end (epoch microseconds) of the non-empty
    windows, or None when there are none: two numbers from the small window
    table, used as literal filters that reach the Parquet scan."""
    row = (
        windows.where(F.col(start) < F.col(end))
        .agg(F.min(F.unix_micros(F.col(start))).alias("lo"), F.max(F.unix_micros(F.col(end))).alias("hi"))
        .first()
    )
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def within_bounds(rows: DataFrame, ts: str, bounds: tuple[int, int] | None) -> DataFrame:
    """Rows with ``lo <= ts < hi`` (none when there are no bounds). Every row
    a window of those bounds can contain passes."""
    if bounds is None:
        return rows.where(F.lit(False))
    lo, hi = bounds
    c = F.col(ts)
    return rows.where((c >= F.timestamp_micros(F.lit(lo))) & (c < F.timestamp_micros(F.lit(hi))))
