"""Latest whole row per group.

``row_number() = 1`` over ``(group, captured_at desc, id desc)``. Spark plans
this with a partial ``WindowGroupLimit`` before the shuffle, so each map task
sends at most one row per group: an aircraft holding a third of all rows
costs one row per task in the exchange, not a third of the data. The row is
kept whole; older rows never fill its nulls. Ties on ``captured_at`` go to
the highest ``id``, which makes the choice deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstate.functions.timefmt import to_micros


def latest_per_group(df: DataFrame, keys: Sequence[str], ts: str = "captured_at",
                     tiebreak: str = "id") -> DataFrame:
    """One row per distinct value of ``keys`` (nulls form one group): the row
    with the greatest ``ts``. Rows with a null ``ts`` never win."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc(), F.col(tiebreak).desc())
    return (
        df.where(F.col(ts).isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def latest_per_aircraft(observations: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Latest whole observation per raw ``icao`` (exactly as stored: case,
    blanks and '~' matter, '' is its own group and all nulls one group),
    optionally within further ``keys`` such as a window id."""
    return latest_per_group(observations, [*keys, "icao"])


def latest_per_tick(observations: DataFrame, tick_start, step: int, ticks: int, age: int) -> DataFrame:
    """Latest whole observation per raw ``icao`` at every tick ``k`` (0 to
    ``ticks`` - 1, ``step`` microseconds apart), among the rows from ``age``
    microseconds before the tick up to the tick itself.

    Such windows overlap heavily, so rows are not joined to them. Each aircraft
    is first reduced to one row per pane, the stretch between two ticks. That
    row then holds from the tick closing its pane until a newer pane replaces
    it or it grows too old. The only rows made are those of the result.

    Ticks are handled in blocks at least as long as ``age``. A row reaches two
    blocks at most, and no task holds an aircraft's whole history.
    """
    block = max(1440, -(-age // step))
    since = F.unix_micros("captured_at") - F.lit(to_micros(tick_start))
    first = F.greatest(-F.floor(-since / F.lit(step)), F.lit(0)).cast("long")
    last = F.least(F.floor((since + F.lit(age)) / F.lit(step)), F.lit(ticks - 1)).cast("long")
    spans = observations.withColumn("_first", first).withColumn("_last", last).where("_first <= _last")
    panes = latest_per_group(spans, ["icao", "_first"])
    blocks = panes.withColumn("_block", F.explode(F.sequence(F.floor(F.col("_first") / block), F.floor(F.col("_last") / block))))
    newer = F.lead("_first").over(Window.partitionBy("icao", "_block").orderBy("_first"))
    lo = F.greatest(F.col("_first"), F.col("_block") * block)
    hi = F.least(F.col("_last"), (F.col("_block") + 1) * block - 1, F.col("_newer") - 1)
    return (
        blocks.withColumn("_newer", newer).where(lo <= hi)
        .withColumn("k", F.explode(F.sequence(lo, hi)))
        .drop("_first", "_last", "_block", "_newer")
    )
