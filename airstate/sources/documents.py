"""Reading exported ``aircraft.json`` documents back into flat tables, so that
exports stay of use after the recording database is pruned."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.functions.snapshot import key_columns, parse_keys

#: The keys of an aircraft entry, in document order, and whether each is a number.
ENTRY_KEYS = {
    "hex": False, "type": False, "flight": False, "r": False, "t": False, "desc": False,
    "alt_baro": True, "gs": True, "track": True, "baro_rate": True, "squawk": False,
    "seen": True, "lat": True, "lon": True, "seen_pos": True,
}


def _parsed(files: DataFrame) -> DataFrame:
    """``file_name`` and the document's parts; ``aircraft`` is null unless the text is
    one JSON object with an aircraft list."""
    parts = files.select("file_name", parse_keys(F.col("body"), ["now", "messages", "aircraft"]).alias("d"))
    is_list = F.schema_of_variant(F.col("d.aircraft")).startswith("ARRAY")
    return parts.select("file_name", "d.now", "d.messages",
                        F.when(is_list, F.try_variant_get(F.col("d.aircraft"), "$", "array<variant>")).alias("aircraft"))


def _number(value: Column) -> Column:
    return key_columns(value)["d"]


def _micros(seconds: str) -> Column:
    return F.round(F.col(seconds) * 1_000_000).cast("long")


def exported_records(files: DataFrame) -> DataFrame:
    """One row per entry of each document's aircraft list, repeated ones included.

    ``files`` has ``file_name`` and ``body``, as ``sinks.documents.read_documents``
    returns them. The result has ``file_name``, the document's ``now`` and
    ``messages``, ``observed_at`` (``now`` less the entry's age ``seen``) and the
    entry's keys. An absent key gives null, as does a number's key with another value
    such as "ground". Files that are no such document give no rows; see
    ``unreadable_documents``.
    """
    entries = _parsed(files).select("file_name", _number(F.col("now")).alias("now"),
                                    _number(F.col("messages")).cast("long").alias("messages"), F.explode("aircraft").alias("entry"))
    values = entries.select("file_name", "now", "messages", *[
        F.try_variant_get("entry", f"$.{key}", "variant" if number else "string").alias(key) for key, number in ENTRY_KEYS.items()])
    flat = values.select("file_name", "now", "messages", *[
        (_number(F.col(key)) if number else F.col(key)).alias(key) for key, number in ENTRY_KEYS.items()])
    observed = F.timestamp_micros(_micros("now") - _micros("seen"))
    return flat.select("file_name", "now", "messages", observed.alias("observed_at"), *ENTRY_KEYS)


def unreadable_documents(files: DataFrame) -> DataFrame:
    """``file_name`` of every file that is not a JSON object with an aircraft list.
    Spark reads no files without content; ``empty_files`` names those."""
    return _parsed(files).where("aircraft is null").select("file_name")


def empty_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Names of the files in ``folder`` without any content, one at a time. Hidden
    files are unfinished writes and left out."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listing = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatusIterator(path)
    while listing.hasNext():
        status = listing.next()
        if status.isFile() and status.getLen() == 0 and not status.getPath().getName().startswith("."):
            yield status.getPath().getName()
