"""Tables that streams keep: some replaced as a whole, one folder per version, and
some that every batch adds to.

A micro-batch writes the version that carries its batch id from the version
before it, so a batch that is run again after a failure writes the same
version again. Readers take the newest complete one.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class VersionedTable:
    """A table under ``path`` of which the last ``keep`` versions stay.

    Older versions are removed once this object has written them and ``keep``
    newer ones; those of earlier runs stay, at most ``keep`` for each run.
    """

    def __init__(self, path: str, keep: int = 3):
        self.path = path
        self.keep = keep
        self._written: list[int] = []

    def _folder(self, version: int) -> str:
        return posixpath.join(self.path, f"v={version}")

    def newest(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The newest complete version (below ``before``), if there is one."""
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return None
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        for version in sorted((int(n[2:]) for n in names if n.startswith("v=")), reverse=True):
            done = jvm.org.apache.hadoop.fs.Path(posixpath.join(self._folder(version), "_SUCCESS"))
            if (before is None or version < before) and fs.exists(done):
                return version
        return None

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The rows of the newest complete version (below ``before``)."""
        version = self.newest(spark, before)
        return None if version is None else spark.read.parquet(self._folder(version))

    def write(self, rows: DataFrame, version: int) -> None:
        """Write one version, then remove the oldest ones of this run."""
        rows.write.mode("overwrite").parquet(self._folder(version))
        if version not in self._written:
            self._written.append(version)
        jvm, conf = rows.sparkSession.sparkContext._jvm, rows.sparkSession.sparkContext._jsc.hadoopConfiguration()
        while len(self._written) > self.keep:
            old = jvm.org.apache.hadoop.fs.Path(self._folder(self._written.pop(0)))
            old.getFileSystem(conf).delete(old, True)


class BatchLog:
    """A table under ``path`` that every batch of a stream adds rows to.

    Each batch has a folder of its own, so a batch that is run again replaces what
    it wrote. Every ``merge_every`` batches, ``merge`` combines all rows so far into
    one folder, which later reads start from; what the merge before it had replaced
    is then removed, as far as this object wrote it. So the folders that a read
    opens, and those that a run leaves, stay few however long the stream runs.
    """

    def __init__(self, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame] | None = None,
                 partition: str | None = None, merge_every: int = 20):
        self.path, self.schema, self.partition = path, schema, partition
        self.merge, self.merge_every = merge or (lambda rows: rows), merge_every
        self._written: list[tuple[str, int]] = []

    def _complete(self, spark: SparkSession, kind: str) -> list[int]:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(self.path, f"{kind}=*", "_SUCCESS"))
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
        return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in found)

    def folders(self, spark: SparkSession, before: int | None = None) -> list[str]:
        """The folders that hold the rows of all batches (below ``before``)."""
        def early(kind: str) -> list[int]:
            return [n for n in self._complete(spark, kind) if before is None or n < before]

        merged = early("merged")[-1:]
        single = [n for n in early("batch") if not merged or n > merged[0]]
        return [posixpath.join(self.path, f"merged={n}") for n in merged] + [posixpath.join(self.path, f"batch={n}") for n in single]

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The rows of all batches (below ``before``), merged ones combined."""
        # Each folder is partitioned on its own, so Spark reads them one by one.
        parts = [spark.read.schema(self.schema).parquet(folder).select(*self.schema.names) for folder in self.folders(spark, before)]
        return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], self.schema)

    def added(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one batch has just added."""
        return spark.read.schema(self.schema).parquet(posixpath.join(self.path, f"batch={batch_id}")).select(*self.schema.names)

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        writer = rows.select(*self.schema.names).write.mode("overwrite")
        (writer.partitionBy(self.partition) if self.partition else writer).parquet(posixpath.join(self.path, f"{kind}={batch_id}"))
        if (kind, batch_id) not in self._written:
            self._written.append((kind, batch_id))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of a batch, and merge if it is time."""
        spark = rows.sparkSession
        self._write(rows, "batch", batch_id)
        merged = [n for n in self._complete(spark, "merged") if n < batch_id]
        if batch_id - (merged[-1] if merged else -1) < self.merge_every:
            return
        self._write(self.merge(self.read(spark, batch_id + 1)), "merged", batch_id)
        # A repeated batch reads the merge before this one and the batches since.
        old = [(kind, n) for kind, n in self._written if merged and (n < merged[-1] or (kind, n) == ("batch", merged[-1]))]
        for kind, n in old:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(self.path, f"{kind}={n}"))
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            self._written.remove((kind, n))
