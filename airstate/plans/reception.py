"""What the receiver hears: silent stretches, its range by direction, and aircraft
that came close to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.text import strip_ws
from airstate.operators.intervals import join_windows
from airstate.operators.observations import distinct_rows
from airstate.operators.records import aircraft_records
from airstate.operators.sessions import session_windows

EARTH_KM = 6371.0
#: Width of a search cell, as a multiple of the distance searched.
_CELL = 4


def receiver_outages(messages: DataFrame, sessions: DataFrame, as_of, min_silence_seconds: float = 60) -> DataFrame:
    """Stretches of over ``min_silence_seconds`` (above 0) in a session without any
    message: ``session_id``, ``silent_from``, ``silent_to`` and ``seconds``. A stretch
    runs between messages, or from the session's start or to its end (``as_of`` for
    an open session).

    Messages are first reduced to the earliest and latest of every time slot as wide
    as the shortest outage. No outage fits between messages of one slot, so the slots
    tell as much as the messages, and what is joined with sessions grows with the time
    covered instead of with the traffic.
    """
    width = round(min_silence_seconds * 1_000_000)
    if width <= 0:
        raise ValueError("min_silence_seconds must be above 0")
    slot = F.floor(F.unix_micros("received_at") / width)
    slots = messages.where(F.col("received_at").isNotNull()).groupBy(slot.alias("slot")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    heard = slots.select(F.explode(F.array("first", "last")).alias("mark"))
    windows = session_windows(sessions, as_of).where("window_start < window_end").select("session_id", "window_start", "window_end")
    bounds = windows.select("session_id", F.explode(F.array("window_start", "window_end")).alias("mark"))
    marks = join_windows(heard, windows, "mark").select("session_id", "mark").unionByName(bounds)
    before = F.lag("mark").over(Window.partitionBy("session_id").orderBy("mark"))
    silence = F.unix_micros("silent_to") - F.unix_micros("silent_from")
    return marks.select("session_id", before.alias("silent_from"), F.col("mark").alias("silent_to")).where(
        silence > width).withColumn("seconds", silence / 1_000_000)


def _positions(observations: DataFrame) -> DataFrame:
    """Observations with a time, an address and a position on the globe, one per id."""
    seen = aircraft_records(observations.where(F.col("captured_at").isNotNull()), F.col("captured_at"), keep=("id", "captured_at"))
    return distinct_rows(seen.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)).select(
        "id", "captured_at", "hex", "lat", "lon", "alt_baro"))


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two points in degrees (haversine formula)."""
    up, across = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    h = up * up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * across * across
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _bearing(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Initial bearing from the first point to the second, in whole degrees 0 to 359."""
    a, b, turn = F.radians(lat1), F.radians(lat2), F.radians(lon2 - lon1)
    angle = F.atan2(F.sin(turn) * F.cos(b), F.cos(a) * F.sin(b) - F.sin(a) * F.cos(b) * F.cos(turn))
    return F.pmod(F.floor(F.degrees(angle)), F.lit(360)).cast("int")


def reception_range(observations: DataFrame, rx_lat: float, rx_lon: float, max_km: float = 500) -> DataFrame:
    """The farthest position received in every direction from the receiver's site:
    ``bearing`` (whole degrees), ``positions`` (how many were received there),
    ``distance_km``, and the ``hex`` and ``captured_at`` of the farthest one (of equal
    ones the latest). Positions at the site itself or beyond ``max_km`` are faulty and
    left out; directions without a position are absent."""
    site = F.lit(float(rx_lat)), F.lit(float(rx_lon))
    placed = _positions(observations).select(
        "id", "captured_at", "hex", distance_km(*site, F.col("lat"), F.col("lon")).alias("distance_km"),
        _bearing(*site, F.col("lat"), F.col("lon")).alias("bearing")).where((F.col("distance_km") > 0) & (F.col("distance_km") <= max_km))
    farthest = F.max(F.struct("distance_km", "captured_at", "id", "hex")).alias("far")
    return placed.groupBy("bearing").agg(F.count(F.lit(1)).alias("positions"), farthest).select(
        "bearing", "positions", "far.distance_km", "far.hex", "far.captured_at")


def _cells(value: Column, width: float, reach: float = 0) -> Column:
    """The cells of ``width`` that hold ``value`` or anything within ``reach`` of it."""
    return F.sequence(F.floor((value - reach) / width), F.floor((value + reach) / width))


def close_encounters(observations: DataFrame, max_km: float = 9.26, max_feet: float = 1000, max_seconds: float = 60) -> DataFrame:
    """Pairs of aircraft that came close in the air: ``aircraft_a``, ``aircraft_b``,
    ``contacts`` (pairs of their observations within all three limits),
    ``closest_km``, ``first_at`` and ``last_at``. Rows on the ground (altitude 0) or
    without an altitude do not count. An address counts without white space around it
    and without the mark ``~``, so its spellings never meet each other.

    Observations meet in cells of time and space, where space is measured in straight
    lines through the globe, so cells are alike at the poles and at the date line. One
    side of a pair stands in its own cell only, the other in all cells within reach,
    so a pair meets once. A cell holds a few minutes of a few dozen kilometres,
    however long the recording is.
    """
    name = F.regexp_replace(strip_ws(F.col("hex")), "^~", "")
    lat, lon = F.radians("lat"), F.radians("lon")
    flying = _positions(observations).where(F.col("alt_baro") != 0).select(
        name.alias("aircraft"), F.unix_micros("captured_at").alias("at"), "lat", "lon", F.col("alt_baro").alias("feet"),
        (F.cos(lat) * F.cos(lon) * EARTH_KM).alias("x"), (F.cos(lat) * F.sin(lon) * EARTH_KM).alias("y"),
        (F.sin(lat) * EARTH_KM).alias("z")).where("aircraft != ''")
    # A chord is never longer than its arc; the margin covers rounding.
    reach, pause = max_km + 0.001, round(max_seconds * 1_000_000)
    axes = {"at": (_CELL * max(pause, 1), pause)} | {axis: (_CELL * reach, reach) for axis in "xyz"}
    a, b = flying, flying
    for axis, (width, near) in axes.items():
        a = a.withColumn(f"cell_{axis}", F.floor(F.col(axis) / width))
        b = b.withColumn(f"cell_{axis}", F.explode(_cells(F.col(axis), width, near)))
    a, b = a.alias("a"), b.alias("b")
    same_cell = [F.col(f"a.cell_{axis}") == F.col(f"b.cell_{axis}") for axis in axes]
    close = [F.col("a.aircraft") < F.col("b.aircraft"), F.abs(F.col("a.at") - F.col("b.at")) <= pause,
             F.abs(F.col("a.feet") - F.col("b.feet")) <= max_feet]
    met = a.join(b, same_cell + close).select(
        F.col("a.aircraft").alias("aircraft_a"), F.col("b.aircraft").alias("aircraft_b"),
        distance_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon")).alias("km"),
        F.least("a.at", "b.at").alias("begins"), F.greatest("a.at", "b.at").alias("ends")).where(F.col("km") <= max_km)
    return met.groupBy("aircraft_a", "aircraft_b").agg(
        F.count(F.lit(1)).alias("contacts"), F.min("km").alias("closest_km"),
        F.timestamp_micros(F.min("begins")).alias("first_at"), F.timestamp_micros(F.max("ends")).alias("last_at"))
