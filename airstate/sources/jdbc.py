"""Reading the recorder's tables straight from its relational database.

The read is split into parallel slices by ``id``: one tiny query fetches the
id range, then Spark's JDBC source issues one range query per slice (the
first and last slices are open-ended, so every row is read whatever the
bounds). Column types are cast to the declared schemas. Timestamps stored
without a zone arrive as ``TIMESTAMP_NTZ`` and are read as UTC wall-clock
values, whatever the session time zone. A failed slice fails the whole job,
so a read never returns part of a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstate.sources.tables import MESSAGES, OBSERVATIONS, SCHEMAS, SESSIONS, Tables


def ntz_as_utc(col: Column) -> Column:
    """A zone-less timestamp read as a UTC instant (session zone ignored)."""
    # Casting TIMESTAMP_NTZ to text keeps the wall-clock value as stored; the
    # 'Z' suffix makes the text an instant in UTC.
    return F.concat(col.cast("string"), F.lit("Z")).cast("timestamp")


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        source = df.schema[field.name].dataType
        if isinstance(source, T.TimestampNTZType):
            c = ntz_as_utc(c)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    slices: int = 8) -> DataFrame:
    """Read table ``name`` with its declared schema in ``slices`` parallel
    range queries on ``id``."""
    bounds = (
        spark.read.format("jdbc").option("url", url).options(**properties)
        .option("query", f"SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}")
        .load().first()
    )
    reader = (
        spark.read.format("jdbc").option("url", url).options(**properties)
        .option("dbtable", name).option("preferTimestampNTZ", "true")
    )
    if bounds is not None and bounds[0] is not None and slices > 1:
        lo, hi = int(bounds[0]), int(bounds[1])
        reader = (reader.option("partitionColumn", "id").option("lowerBound", lo)
                  .option("upperBound", hi + 1).option("numPartitions", slices))
    return _typed(reader.load(), SCHEMAS[name])


def read_jdbc_tables(spark: SparkSession, url: str, properties: dict[str, str],
                     slices: int = 8) -> Tables:
    """Observations, sessions and messages from the same database."""
    return Tables(
        observations=read_jdbc_table(spark, url, OBSERVATIONS, properties, slices),
        sessions=read_jdbc_table(spark, url, SESSIONS, properties, 1),
        messages=read_jdbc_table(spark, url, MESSAGES, properties, slices),
    )
