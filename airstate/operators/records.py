"""Normalising observations into readsb-style aircraft records.

One ``select`` of native expressions: every field is resolved from its
column with the snapshot JSON as fallback, cleaned and typed. The snapshot
is read once per row into VARIANT values of the twelve data keys. Run this
after choosing the latest row per aircraft, so JSON is read only for the rows
that are exported.

Record keys, in document order: hex, type, flight, r, t, desc, alt_baro, gs,
track, baro_rate, squawk, seen, lat, lon, seen_pos. A null field is omitted
from the document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.functions import snapshot as S
from airstate.functions.text import clean_callsign, clean_desc
from airstate.functions.timefmt import age_micros, instant, with_rounded_tenths

RECORD_TYPE = "adsb_icao"

TEXT_FIELDS = ("icao", "callsign", "registration", "type_code", "type_desc", "squawk")
NUMBER_FIELDS = ("altitude", "speed", "heading", "vertical_rate")
COORDINATE_FIELDS = ("lat", "lon")

# Flat record columns, in document key order.
RECORD_COLUMNS = (
    "hex", "type", "flight", "r", "t", "desc", "alt_baro", "gs", "track",
    "baro_rate", "squawk", "seen", "lat", "lon", "seen_pos",
)

# Document key and the stored field it comes from, for the four numeric keys.
NUMBER_KEYS = (("alt_baro", "altitude"), ("gs", "speed"), ("track", "heading"),
               ("baro_rate", "vertical_rate"))

_SNAP = "_snap"


def _ref_column(ref) -> Column:
    return ref if isinstance(ref, Column) else instant(ref)


def with_snapshot(df: DataFrame, keys=S.DATA_KEYS) -> DataFrame:
    """Parse the snapshot once per row and extract the parts of each key the
    fallback rules use, as columns of their own, so no key is read twice."""
    parsed = df.withColumn(_SNAP, S.parse_keys(F.col("snapshot"), keys))
    return S.with_keys(parsed, _SNAP, keys)


def resolved_fields(df: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
    """Each of the twelve data fields resolved from its column, falling back
    to the same snapshot key: text fields when the column is null or empty,
    numeric fields when it is null. Nothing is trimmed or case-changed."""
    parsed = with_snapshot(df)
    cols = [F.col(c) for c in keep]
    cols += [S.text_fallback(F.col(c), c).alias(c) for c in TEXT_FIELDS]
    cols += [S.number_fallback(F.col(c), c).alias(c) for c in NUMBER_FIELDS]
    cols += [S.coordinate_fallback(F.col(c), c).alias(c) for c in COORDINATE_FIELDS]
    return parsed.select(*cols)


def _resolved_stage(parsed: DataFrame, ref: Column, document: bool) -> DataFrame:
    """Resolved fields and the age in microseconds as columns of their own."""
    cols = [S.text_fallback(F.col(c), c).alias("_r_" + c) for c in TEXT_FIELDS]
    cols += [S.number_fallback(F.col(c), c).alias("_r_" + c) for c in NUMBER_FIELDS]
    cols += [S.coordinate_fallback(F.col(c), c).alias("_r_" + c) for c in COORDINATE_FIELDS]
    cols.append(age_micros(F.col("captured_at"), ref).alias("_age_us"))
    if document:
        cols += [S.variant_fallback(F.col(c), c).alias("_rv_" + c) for c in NUMBER_FIELDS]
    return parsed.select("*", *cols)


def _record_parts(document: bool) -> dict[str, Column]:
    lat, lon, seen = F.col("_r_lat"), F.col("_r_lon"), F.col("_seen")
    has_pos = lat.isNotNull() & lon.isNotNull()
    parts = {
        "hex": F.lower(F.coalesce(F.col("_r_icao"), F.lit(""))),
        "type": F.lit(RECORD_TYPE),
        "flight": clean_callsign(F.col("_r_callsign")),
        "r": F.col("_r_registration"),
        "t": F.col("_r_type_code"),
        "desc": clean_desc(F.col("_r_type_desc")),
        "squawk": F.col("_r_squawk"),
        "seen": seen,
        "lat": F.when(has_pos, lat),
        "lon": F.when(has_pos, lon),
        "seen_pos": F.when(has_pos, F.coalesce(seen, F.lit(0.0))),
    }
    for key, field in NUMBER_KEYS:
        parts[key] = F.col("_r_" + field)
        if document:
            parts["_v_" + key] = F.col("_rv_" + field)
    return parts


def aircraft_records(df: DataFrame, ref, keep: Sequence[str] = ("id",),
                     document: bool = False, drop_empty: bool = True) -> DataFrame:
    """Normalise observations into aircraft records aged at ``ref``.

    ``ref`` is an instant or a column (for example each row's window end).
    Returns ``keep`` columns plus the flat record columns, where alt_baro, gs,
    track and baro_rate are DOUBLE and a non-number gives null. With
    ``document``, also a ``record`` struct in document key order whose four
    numeric keys are VARIANT, so a snapshot value such as "ground" is exported
    as it is. With ``drop_empty``, records with an empty hex are left out.

    The record is built in a few projections (parsed snapshot, key parts,
    resolved fields, age, record) so every value is computed once per row.
    """
    staged = _resolved_stage(with_snapshot(df), _ref_column(ref), document)
    staged = with_rounded_tenths(staged, "_age_us", "_seen")
    parts = _record_parts(document)
    cols = [F.col(c) for c in keep] + [parts[c].alias(c) for c in RECORD_COLUMNS]
    if document:
        fields = []
        for c in RECORD_COLUMNS:
            src = parts["_v_" + c] if ("_v_" + c) in parts else parts[c]
            fields.append(src.alias(c))
        cols.append(F.struct(*fields).alias("record"))
    out = staged.select(*cols)
    if drop_empty:
        out = out.where(F.col("hex") != F.lit(""))
    return out


def hex_column() -> Column:
    """The exported hex of an observation ('' when no address). The snapshot
    is parsed only for rows without a stored address."""
    icao = S.text_fallback_inline(F.col("icao"), F.col("snapshot"), "icao")
    return F.lower(F.coalesce(icao, F.lit("")))


def with_hex(df: DataFrame) -> DataFrame:
    """Add the exported ``hex`` of each observation ('' when no address)."""
    return df.withColumn("hex", hex_column())
