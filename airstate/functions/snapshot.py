"""Reading fields out of the ``snapshot`` JSON text as column expressions.

The snapshot is parsed once per row into a VARIANT with ``try_parse_json``:
broken text becomes null instead of failing the job, and a key looked up in
anything that is not an object (an array, a bare string, a number) is simply
absent. Values keep their JSON type, so ``"ground"`` or ``12.5`` can reach an
exported document unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The twelve data keys a snapshot may carry, in the order of the stored columns.
DATA_KEYS = (
    "icao", "callsign", "registration", "type_code", "type_desc", "altitude",
    "speed", "heading", "vertical_rate", "lat", "lon", "squawk",
)

# A string that reads wholly as a decimal number (used for lat and lon).
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


# Reader options for snapshot text: standard JSON only (no single quotes), and
# input that does not parse as an object is kept in ``_corrupt_record``.
STRICT_JSON = {"allowSingleQuotes": "false", "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": "_corrupt_record"}


def single_value(text: Column) -> Column:
    """True when the text holds exactly one JSON value (white space around it
    allowed): wrapped in brackets it is an array of length one, and of length
    two with one more item behind it. Text that closes the bracket itself hides
    that item and fails."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce((alone == 1) & (followed == 2), F.lit(False))


def parse_keys(text: Column, keys: Sequence[str] = DATA_KEYS) -> Column:
    """The snapshot's values for ``keys`` as a struct of VARIANT fields, read
    in one streaming pass that skips every other key (such as long trails).
    Null, unparsable or non-object text, or text with more after one value,
    gives a null struct; a repeated key keeps its last value.

    The text is read as the first item of an array that closes with the text's
    own hash. Exactly one value stands before that hash only if the text is one
    value: further values move it, and text that closes the array hides it.
    """
    check = F.xxhash64(text)
    fields = ", ".join(f"{k}: VARIANT" for k in keys)
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_check":'), check.cast("string"), F.lit("}]")),
                        f"ARRAY<STRUCT<{fields}, _check: BIGINT>>", STRICT_JSON)
    # One-element array: the parsed items are used three times, but read once.
    return F.transform(F.array(items), lambda i: F.when((F.size(i) == 2) & (F.get(i, F.lit(1))["_check"] == check), F.get(i, F.lit(0))))[0]


NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def key_columns(v: Column) -> dict[str, Column]:
    """The parts of one snapshot key ``v`` (a VARIANT, null when missing or
    JSON null) that the fallback rules need, so each is extracted once per
    row: its type name (``t``: STRING, BOOLEAN, a numeric type, ARRAY<..>,
    OBJECT<..>), its text for scalars (``s``), its value as a double for
    numbers (``d``) and its compact JSON text for arrays and objects (``j``).

    Each extraction runs only where the type allows it: a failed
    string-to-double attempt costs far more than the test.
    """
    t = F.schema_of_variant(v)
    numeric = t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")
    container = t.startswith("ARRAY") | t.startswith("OBJECT")
    return {
        "t": t,
        "s": F.when(~container, F.try_variant_get(v, "$", "string")),
        "d": F.when(numeric, F.try_variant_get(v, "$", "double")),
        "j": F.when(container, F.to_json(v)),
    }


def present(v: Column) -> Column:
    """A VARIANT value, or null when it is JSON null."""
    return F.when(~F.is_variant_null(v), v)


def with_keys(df: DataFrame, snap: str, keys: Sequence[str]) -> DataFrame:
    """Add ``_t_<key>``, ``_s_<key>``, ``_d_<key>`` and ``_j_<key>`` for each
    snapshot key (and the value itself as ``_v_<key>``) from the struct column
    ``snap`` made by ``parse_keys``, in two projections so each key is read
    once per row."""
    values = df.select("*", *[present(F.col(snap)[k]).alias(f"_v_{k}") for k in keys])
    parts = []
    for key in keys:
        for part, col in key_columns(F.col(f"_v_{key}")).items():
            parts.append(col.alias(f"_{part}_{key}"))
    return values.select("*", *parts)


def _parts(key: str) -> tuple[Column, Column, Column, Column]:
    return F.col(f"_t_{key}"), F.col(f"_s_{key}"), F.col(f"_d_{key}"), F.col(f"_j_{key}")


def snapshot_text(key: str) -> Column:
    """Text fallback value of ``key`` (from ``with_keys`` columns).

    A JSON string is taken unchanged and any other value as its compact JSON
    text. Values that are missing or falsy (``""``, ``0``, ``0.0``, ``false``,
    ``[]``, ``{}``, JSON null) give null, while the string ``"0"`` is kept.
    """
    return _text_from(*_parts(key))


def _text_from(t: Column, s: Column, d: Column, j: Column) -> Column:
    text = F.coalesce(j, s)
    no = F.lit(False)
    falsy = (
        text.isNull()
        | F.coalesce((t == "STRING") & (s == ""), no)
        | F.coalesce((t == "BOOLEAN") & (s == "false"), no)
        | F.coalesce(j.isin("[]", "{}"), no)
        | F.coalesce(d == F.lit(0.0), no)
    )
    return F.when(~falsy, text)


def text_fallback_inline(col: Column, snapshot_text_col: Column, key: str) -> Column:
    """``text_fallback`` as one expression over the raw snapshot text: the
    snapshot is parsed only for rows whose column is null or empty. Suits a
    single field; for several fields ``with_keys`` parses once per row."""
    parts = key_columns(present(parse_keys(snapshot_text_col, [key])[key]))
    fallback = _text_from(parts["t"], parts["s"], parts["d"], parts["j"])
    return F.when(col.isNotNull() & (col != F.lit("")), col).otherwise(fallback)


def snapshot_number(key: str) -> Column:
    """Numeric fallback value of ``key`` as DOUBLE: JSON numbers only."""
    return F.col(f"_d_{key}")


def snapshot_coordinate(key: str) -> Column:
    """Coordinate fallback of ``key``: a JSON number, or a string that reads
    wholly as a decimal number, as DOUBLE."""
    t, s, d, _ = _parts(key)
    from_string = F.when((t == "STRING") & s.rlike(DECIMAL_NUMBER), s.try_cast("double"))
    return F.coalesce(d, from_string)


def text_fallback(col: Column, key: str) -> Column:
    """Stored text column when non-null and not empty, else the snapshot's
    text value. A blank stored value counts as present."""
    return F.when(col.isNotNull() & (col != F.lit("")), col).otherwise(snapshot_text(key))


def number_fallback(col: Column, key: str) -> Column:
    """Stored numeric column when non-null (zero is kept), else the
    snapshot's JSON number, as DOUBLE."""
    return F.coalesce(col.cast("double"), snapshot_number(key))


def coordinate_fallback(col: Column, key: str) -> Column:
    """Stored coordinate when non-null, else the snapshot's coordinate, as DOUBLE."""
    return F.coalesce(col.cast("double"), snapshot_coordinate(key))


def variant_fallback(col: Column, key: str) -> Column:
    """Stored column when non-null, else the snapshot value of any JSON type,
    as VARIANT (needs ``_v_<key>``), for exported documents."""
    return F.coalesce(col.cast("variant"), F.col(f"_v_{key}"))


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object (white space around it
    allowed; a repeated key is allowed, as a JSON reader keeps the last)."""
    parsed = F.from_json(text, "_corrupt_record STRING, _probe STRING", STRICT_JSON)
    return single_value(text) & parsed["_corrupt_record"].isNull()


def snapshot_problem(text: Column) -> Column:
    """'malformed' for text that is not one JSON value, 'not_object' for a
    JSON value other than an object, null otherwise (and for null text)."""
    # As a member of an object, so that single quotes are refused here too.
    member = F.from_json(F.concat(F.lit('{"_value":'), text, F.lit("}")), "_corrupt_record STRING, _value STRING", STRICT_JSON)
    return (
        F.when(text.isNull() | is_json_object(text), F.lit(None).cast("string"))
        .when(single_value(text) & member["_corrupt_record"].isNull(), F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )
