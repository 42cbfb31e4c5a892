"""Intermediate tables that cut a long lineage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airstate.workspace import new_folder

#: Spark's setting that removes the shuffle files of a query when it has ended.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders written in each open ``temporary_tables`` block, the innermost last.
_BLOCKS: ContextVar[tuple[list[str], ...]] = ContextVar("blocks", default=())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that ``stored`` wrote inside the block when it ends, all
    but lasting ones, so that later steps do not need disk for them as well."""
    made: list[str] = []
    token = _BLOCKS.set((*_BLOCKS.get(), made))
    try:
        yield
    finally:
        _BLOCKS.reset(token)
        for name in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read
    back, so that a lost executor costs no recomputation of what led to it. The
    shuffle files of the write go with it, since nothing reads them again. A
    ``lasting`` table outlives the innermost ``temporary_tables`` block."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    blocks = _BLOCKS.get()[:-1] if lasting else _BLOCKS.get()
    if blocks:
        blocks[-1].append(path)
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
