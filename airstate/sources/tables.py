"""The recorder's three tables: declared schemas and readers.

Tables are read with their schema declared, never inferred, and only the
columns a plan uses reach the scan: Catalyst prunes columns and pushes literal
time filters down to Parquet, so a replay of one day reads only the row groups
of that day. Timestamps are instants (``TIMESTAMP``); zone-less values from a
database are read as UTC by the JDBC source.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OBSERVATIONS = "adsb_snapshots"
SESSIONS = "adsb_sessions"
MESSAGES = "adsb_messages"

OBSERVATION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("icao", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("registration", T.StringType()),
    T.StructField("type_code", T.StringType()),
    T.StructField("type_desc", T.StringType()),
    T.StructField("altitude", T.IntegerType()),
    T.StructField("speed", T.IntegerType()),
    T.StructField("heading", T.IntegerType()),
    T.StructField("vertical_rate", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("squawk", T.StringType()),
    T.StructField("snapshot", T.StringType()),
])

SESSION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("started_at", T.TimestampType(), False),
    T.StructField("ended_at", T.TimestampType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("icao", T.StringType()),
    T.StructField("df", T.IntegerType()),
    T.StructField("raw", T.StringType()),
])

SCHEMAS = {
    OBSERVATIONS: OBSERVATION_SCHEMA,
    SESSIONS: SESSION_SCHEMA,
    MESSAGES: MESSAGE_SCHEMA,
}

OBSERVATION_COLUMNS = tuple(OBSERVATION_SCHEMA.names)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table (a Parquet file or folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of the Parquet files that land in it, in batches of
    at most so many files or of about so many bytes.

    A table stored as a single file is matched by a one-file glob, because a
    file stream source watches folders.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if os.path.isdir(path):
        return reader.parquet(path)
    glob = path[:-1] + "[" + path[-1] + "]"
    return reader.option("basePath", tables_dir).parquet(glob)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over at least the cluster's default parallelism before
    CPU-heavy per-row work. A large table already scans as many splits and is
    returned unchanged; a table stored as a few unsplittable files would
    otherwise be parsed by a few tasks."""
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's splits.
        return df
    if current >= target:
        return df
    return df.repartition(target)


@dataclass(frozen=True)
class Tables:
    """The three recorder tables as DataFrames."""

    observations: DataFrame
    sessions: DataFrame
    messages: DataFrame | None


def read_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """Read observations, sessions and messages from a folder of Parquet
    tables named after the recorder's tables. A recorder may keep no messages;
    without that table, documents count 0 of them."""
    try:
        messages = read_table(spark, tables_dir, MESSAGES)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        messages = None
    return Tables(
        observations=read_table(spark, tables_dir, OBSERVATIONS),
        sessions=read_table(spark, tables_dir, SESSIONS),
        messages=messages,
    )
