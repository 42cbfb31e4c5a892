"""A table of every aircraft's latest observed state, kept up to date from
the observation stream.

Each micro-batch is reduced to its latest row per raw ``icao`` (nulls form one
group) with ``max(struct(captured_at, id, ...))``. ``foreachBatch`` merges those
rows into the state table, written as one version folder per batch: version N is
version N-1 merged with batch N. The table itself is the only state, so nothing is
kept twice. A batch that is run again after a failure rewrites the same version from
the same inputs, so restarts never change the result. Only the last few versions are
kept. Every batch writes the whole table, so batches should be large: cut them by
bytes rather than by files where many files wait.
Late and repeated rows need no special care: a row replaces the state only
when its ``captured_at`` is greater (ties by the higher ``id``), and maximum
is idempotent.

The history stream also keeps the latest row per group and local day. Each
micro-batch adds these rows to a log, which merges its small folders from time to
time; reading takes the latest of each day and carries it on until the group has a
newer one. So a late row corrects every day for which it is the latest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from airstate.functions.timefmt import local_midnight, to_date
from airstate.sources.tables import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA, OBSERVATIONS, stream_table
from airstate.streaming.versions import BatchLog, VersionedTable

_ORDER = ("captured_at", "id")
_REST = tuple(c for c in OBSERVATION_COLUMNS if c not in ("icao", *_ORDER))


def _max_row(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys, "icao").agg(F.max(F.struct(*_ORDER, *_REST)).alias("_m")).select(
        *keys, "icao", "_m.*").select(*keys, *OBSERVATION_COLUMNS)


def latest_updates(rows: DataFrame) -> DataFrame:
    """Per raw icao, the latest of the rows (those without a timestamp never enter)."""
    return _max_row(rows.where(F.col("captured_at").isNotNull()))


def read_state(spark: SparkSession, state_path: str) -> DataFrame | None:
    """The latest complete version of the state table."""
    return VersionedTable(state_path).read(spark)


def merge_batch(updates: DataFrame, batch_id: int, state: VersionedTable) -> None:
    """Merge the latest rows of one micro-batch into the state table."""
    previous = state.read(updates.sparkSession, before=batch_id)
    state.write(updates if previous is None else _max_row(previous.unionByName(updates)), batch_id)


def start_latest_state(spark: SparkSession, tables_dir: str, state_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True, max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Start the upsert stream over the observation files of ``tables_dir``."""
    stream = stream_table(spark, tables_dir, OBSERVATIONS, max_files_per_trigger, max_bytes_per_trigger)
    state = VersionedTable(state_path)
    writer = (
        stream.writeStream
        .foreachBatch(lambda rows, batch_id: merge_batch(latest_updates(rows), batch_id, state))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _local_day(at: Column, tz: str) -> Column:
    """The local date from whose midnight to the next an instant lies."""
    utc_day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(at) / 86_400_000_000).cast("int"))
    return (F.when(at < local_midnight(utc_day, tz), F.date_sub(utc_day, 1))
            .when(at < local_midnight(F.date_add(utc_day, 1), tz), utc_day).otherwise(F.date_add(utc_day, 1)))


def _days(folder: str) -> BatchLog:
    schema = T.StructType([T.StructField("day", T.DateType()), *OBSERVATION_SCHEMA])
    return BatchLog(f"{folder}/days", schema, lambda rows: _max_row(rows, "day"))


def start_state_history(spark: SparkSession, tables_dir: str, folder: str, first_date, tz: str = "UTC",
                        max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that keeps ``folder/state`` (the current latest state) and
    ``folder/days`` (what ``read_state_history`` reads). Rows from before
    ``first_date`` count as seen on that date."""
    state, days = VersionedTable(f"{folder}/state"), _days(folder)

    def add(rows: DataFrame, batch_id: int) -> None:
        latest = _max_row(rows.where(F.col("captured_at").isNotNull()).withColumn(
            "day", F.greatest(_local_day(F.col("captured_at"), tz), F.lit(to_date(first_date)))), "day")
        days.add(latest, batch_id)
        merge_batch(_max_row(rows.where(F.col("captured_at").isNotNull())), batch_id, state)

    return (stream_table(spark, tables_dir, OBSERVATIONS, max_files_per_trigger, max_bytes_per_trigger).writeStream.foreachBatch(add)
            .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())


def read_state_history(spark: SparkSession, folder: str, last_date) -> DataFrame:
    """``day`` and the whole latest row of every raw ``icao`` as of the end of each
    day, up to ``last_date``, from a group's first observation on."""
    last = F.lit(to_date(last_date))
    latest = _max_row(_days(folder).read(spark).where(F.col("day") <= last), "day")
    following = F.lead("day").over(Window.partitionBy("icao").orderBy("day"))
    until = F.coalesce(F.date_sub(following, 1), last)
    return latest.withColumn("_days", F.sequence("day", until)).select(
        F.explode("_days").alias("day"), *OBSERVATION_COLUMNS)
