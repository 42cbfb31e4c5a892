"""Row filters over observations and messages.

Bounds are literals, so Catalyst pushes them into the Parquet scan
(``PushedFilters`` on ``captured_at``) and row groups outside the window are
skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.functions.timefmt import instant, to_micros


def distinct_rows(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per ``key``. Rows with equal ids are copies, so any one is kept."""
    return df.dropDuplicates([key])


def in_window(df: DataFrame, window_start, window_end, ts: str = "captured_at") -> DataFrame:
    """Rows with ``window_start <= ts < window_end``: a row at the start is
    in, one at the end is out, null timestamps never. Empty or inverted
    windows give no rows."""
    c = F.col(ts)
    return df.where((c >= instant(window_start)) & (c < instant(window_end)))


def rolling(df: DataFrame, as_of, max_age_seconds: float = 60, bounded: bool = False,
            ts: str = "captured_at") -> DataFrame:
    """Rows of the live rolling window: ``ts >= as_of - max_age``.

    A row exactly ``max_age`` old is in. Without ``bounded`` there is no upper
    bound, so rows stamped after ``as_of`` (receiver clock ahead) are in; with
    it, only rows up to and including ``as_of``.
    """
    ref = to_micros(as_of)
    lower = ref - int(round(max_age_seconds * 1_000_000))
    c = F.col(ts)
    cond = c >= F.timestamp_micros(F.lit(lower))
    if bounded:
        cond = cond & (c <= F.timestamp_micros(F.lit(ref)))
    return df.where(cond)


def up_to(df: DataFrame, as_of, ts: str) -> DataFrame:
    """Rows with ``ts <= as_of`` (null timestamps never)."""
    return df.where(F.col(ts) <= instant(as_of))
