"""Column expressions on document text shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Runs of white space that are not already a single space.
_LOOSE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, split at white space."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def single_spaced(text: Column) -> Column:
    """The text with every run of white space replaced by one space."""
    return F.regexp_replace(text, _LOOSE_SPACE, " ")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body``
    uses it, also inside higher-order functions."""
    return F.transform(F.array(value), body)[0]
