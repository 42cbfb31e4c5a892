"""Text cleaning of stored callsigns and type descriptions, as column expressions.

Every function takes and returns a ``Column`` so the work stays inside Spark's
generated code; nothing here runs per row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters that count as white space when stripping text fields:
# U+0009-U+000D, U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000. Spark's trim() removes only U+0020.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column) -> Column:
    """Remove white space (see ``WHITESPACE``) from both ends."""
    return F.btrim(col, F.lit(WHITESPACE))


def empty_to_null(col: Column) -> Column:
    return F.when(col != F.lit(""), col)


def clean_callsign(col: Column) -> Column:
    """Callsign as exported: stripped of white space; empty becomes null."""
    return empty_to_null(strip_ws(col))


def clean_desc(col: Column) -> Column:
    """Type description as exported.

    The stored value is stripped. A value wrapped in braces is a text-array
    literal such as ``{"MAKER MODEL, variant",CODE}``, and its first element is
    kept: a quoted element runs to the next double quote (no escape handling,
    and with no closing quote the inner text loses its first and last
    characters); an unquoted one runs to the first comma and is stripped.
    Any empty result is null.
    """
    s = strip_ws(col)
    wrapped = (F.length(s) >= 2) & s.startswith("{") & s.endswith("}")
    inner = F.substring(s, F.lit(2), F.length(s) - 2)
    close = F.locate('"', inner, 2)
    quoted = F.when(
        close > 0, F.substring(inner, F.lit(2), close - 2)
    ).otherwise(F.substring(inner, F.lit(2), F.length(inner) - 2))
    unquoted = strip_ws(F.substring_index(inner, ",", 1))
    unwrapped = F.when(inner.startswith('"'), quoted).otherwise(unquoted)
    return empty_to_null(F.when(wrapped, unwrapped).otherwise(s))
