"""Instants, ages and local days as column expressions.

All expressions here are independent of ``spark.sql.session.timeZone``:
instants are built from epoch microseconds and local days from an explicit
IANA zone, so a job gives the same answer whatever the session's zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def to_micros(value) -> int:
    """Epoch microseconds of an instant given as ``datetime`` or ISO text.

    Values without a zone are taken as UTC, as the recorder stores them.
    """
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def fixed_as_of(as_of) -> dt.datetime:
    """The reference instant of one evaluation: ``as_of`` as given, or the
    current time read once when it is None, so every part of a plan uses the
    same clock reading."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc)
    return as_of


def to_date(value) -> dt.date:
    """A date given as ``date``, ``datetime`` or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def instant(value) -> Column:
    """A TIMESTAMP literal for an instant (folded to a constant by Catalyst)."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def epoch_seconds(ts: Column) -> Column:
    """Instant as fractional epoch seconds (DOUBLE)."""
    return F.unix_micros(ts) / F.lit(1e6)


def age_micros(ts: Column, ref: Column) -> Column:
    """Microseconds from ``ts`` to ``ref``, clamped at zero; null for null."""
    diff = F.unix_micros(ref) - F.unix_micros(ts)
    return F.when(ts.isNotNull(), F.greatest(diff, F.lit(0)))


def round_tenths(us: Column) -> Column:
    """Seconds rounded to one decimal place, for a non-negative age in
    microseconds, exactly as rounding the nearest double to ``us / 1e6``.

    Off the halfway point the remainder below a tenth decides. On it, the
    direction is the sign of the double's error, ``fl(x) * 1e6 - us``, which is
    computed exactly with Dekker's two-product (Veltkamp split of ``x``; 1e6
    needs only 14 bits). An exact tie goes to the even tenth. Exact for ages
    below about 2**33 seconds.
    """
    x = us / F.lit(1e6)
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    lo = x - hi
    p = x * F.lit(1e6)
    err = (hi * F.lit(1e6) - p) + lo * F.lit(1e6)
    direction = (p - us.cast("double")) + err
    tenths = F.floor(us / F.lit(100_000)).cast("long")
    rest = us - tenths * F.lit(100_000)
    up = (
        F.when(rest > 50_000, True)
        .when(rest < 50_000, False)
        .when(direction > 0, True)
        .when(direction < 0, False)
        .otherwise(tenths % 2 == 1)
    )
    return (tenths + F.when(up, 1).otherwise(0)) / F.lit(10.0)


def with_rounded_tenths(df, us: str, out: str):
    """``df`` with column ``out`` = ``round_tenths`` of column ``us``, built
    in small projections so each intermediate value is computed once and the
    expression trees stay small for the optimizer."""
    u = F.col(us)
    a = df.select("*", (u / F.lit(1e6)).alias("_rt_x"),
                  F.floor(u / F.lit(100_000)).cast("long").alias("_rt_tenths"))
    x = F.col("_rt_x")
    b = a.select("*", (x * F.lit(134217729.0)).alias("_rt_c"), (x * F.lit(1e6)).alias("_rt_p"))
    c = F.col("_rt_c")
    d = b.select("*", (c - (c - x)).alias("_rt_hi"))
    hi, p = F.col("_rt_hi"), F.col("_rt_p")
    e = d.select("*", ((p - u.cast("double")) + ((hi * F.lit(1e6) - p) + (x - hi) * F.lit(1e6))).alias("_rt_dir"),
                 (u - F.col("_rt_tenths") * F.lit(100_000)).alias("_rt_rest"))
    rest, direction, tenths = F.col("_rt_rest"), F.col("_rt_dir"), F.col("_rt_tenths")
    up = (
        F.when(rest > 50_000, True)
        .when(rest < 50_000, False)
        .when(direction > 0, True)
        .when(direction < 0, False)
        .otherwise(tenths % 2 == 1)
    )
    rounded = (tenths + F.when(up, 1).otherwise(0)) / F.lit(10.0)
    return e.select("*", rounded.alias(out)).drop("_rt_x", "_rt_tenths", "_rt_c", "_rt_p", "_rt_hi",
                                                  "_rt_dir", "_rt_rest")


def seen_seconds(ts: Column, ref: Column) -> Column:
    """Age of an observation at ``ref`` as exported: seconds, clamped at 0,
    rounded to one decimal; null when ``ts`` is null."""
    return round_tenths(age_micros(ts, ref))


def local_midnight(day: Column, tz: str) -> Column:
    """Instant of local midnight starting ``day`` (DATE) in zone ``tz``.

    A midnight that does not exist or occurs twice is read with the offset in
    force just before the change.
    """
    return F.make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.lit(0), F.lit(0), F.lit(0), F.lit(tz),
    )


def day_bounds(day: Column, tz: str, as_of: Column) -> tuple[Column, Column]:
    """``(day_start, day_end)`` of a local day: from its midnight to the next
    local midnight (23 or 25 hours across daylight-saving changes), capped at
    ``as_of``."""
    start = local_midnight(day, tz)
    end = F.least(local_midnight(F.date_add(day, 1), tz), as_of)
    return start, end


def local_date_range_bounds(first_date, last_date, tz: str, as_of) -> tuple[int, int]:
    """Literal bounds in epoch microseconds that surely contain every local day
    of the range, for pushing a coarse filter down to the scan."""
    margin = dt.timedelta(days=2)
    lo = dt.datetime.combine(to_date(first_date), dt.time()) - margin
    hi = dt.datetime.combine(to_date(last_date), dt.time()) + margin + dt.timedelta(days=1)
    return to_micros(lo), min(to_micros(hi), to_micros(as_of))
