"""Writing export documents as files, one per name.

Executors write every document body (plus one newline) into a staging
folder inside the target, partitioned by name, one part file per name.
The Spark driver then moves each part file onto ``<target>/[<group>/]<file_name>``
with an overwriting rename, which replaces a same-named file in one step and
leaves every other file alone, and finally removes the staging folder it
made. No document body passes through the Spark driver: it only renames files,
many at a time, because file systems are reached through the driver's JVM.

When several documents of one group share a name, the one with the greatest
order key (by default the later ``started_at``, then the higher
``session_id``) is written, as a sequential writer would have left it.
Writing the same documents again leaves the folder byte for byte the same.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAGING_PREFIX = "_staging-"
RENAMES_AT_ONCE = 32


def pick_winners(docs: DataFrame, group: Sequence[str] = (),
                 order: Sequence[str] = ("started_at", "session_id")) -> DataFrame:
    """One row per (group, file_name): the body with the greatest ``order``."""
    keys = [*group, "file_name"]
    return docs.groupBy(*keys).agg(
        F.max_by("body", F.struct(*order)).alias("body")
    )


def _jvm_paths(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, conf


def write_documents(docs: DataFrame, folder: str, group: str | None = None,
                    order: Sequence[str] = ("started_at", "session_id")) -> list[str]:
    """Write ``docs`` (``file_name``, ``body``, the ``order`` columns and an
    optional ``group`` column) as files under ``folder``; with ``group``,
    each group's files go to ``folder/<group value>/``. Returns the names of the
    files written, below ``folder``."""
    spark = docs.sparkSession
    groups = [group] if group else []
    winners = pick_winners(docs, groups, order)
    if group:
        winners = winners.withColumn(group, F.col(group).cast("string"))
    staging = posixpath.join(folder, STAGING_PREFIX + uuid.uuid4().hex)
    winners.select(*groups, "file_name", "body").write.partitionBy(*groups, "file_name").text(staging)
    return _commit(spark, staging, folder, depth=len(groups) + 1)


def _commit(spark: SparkSession, staging: str, folder: str, depth: int) -> list[str]:
    jvm, conf = _jvm_paths(spark)
    Path = jvm.org.apache.hadoop.fs.Path
    staging_path = Path(staging)
    fs = staging_path.getFileSystem(conf)
    pattern = staging + "".join("/*=*" for _ in range(depth)) + "/part-*"
    statuses = fs.globStatus(Path(pattern)) or []
    # Hadoop's local file system keeps a checksum file beside each file; the
    # raw file system renames only the document (a POSIX rename, which
    # replaces the target in one step) and the checksum stays in staging.
    checksummed = jvm.java.lang.Class.forName("org.apache.hadoop.fs.ChecksumFileSystem").isInstance(fs)
    raw = fs.getRawFileSystem() if checksummed else None
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(Path(folder).toUri(), conf)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    moves = {}
    for status in statuses:
        steps = status.getPath().toString().split("/")[-depth - 1:-1]
        moves["/".join(unquote(step.split("=", 1)[1]) for step in steps)] = status.getPath()
    for parent in {posixpath.dirname(name) for name in moves}:
        fs.mkdirs(Path(posixpath.join(folder, parent)))

    def move(name: str) -> None:
        target = Path(posixpath.join(folder, name))
        if raw is None:
            fc.rename(moves[name], target, options)
        elif not raw.rename(moves[name], target):
            raise OSError(f"could not move {moves[name]} to {target}")

    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        list(pool.map(move, moves))
    fs.delete(staging_path, True)
    return list(moves)


def read_documents(spark: SparkSession, folder: str, grouped: bool = False,
                   names: Sequence[str] | None = None) -> DataFrame:
    """Read document files back: ``file_name`` and ``body`` (the text without
    its one trailing newline), plus ``group`` when written grouped. With
    ``names``, as ``write_documents`` returns them, only those files."""
    pattern = posixpath.join(folder, "*", "*") if grouped else posixpath.join(folder, "*")
    raw = spark.read.option("wholetext", True).text(pattern).select(
        "value", F.col("_metadata.file_path").alias("path"))
    # Part files of a write that never reached its commit stay in staging.
    raw = raw.where(~F.col("path").contains("/" + STAGING_PREFIX))
    # Paths come back URL-encoded, except that a plus sign stands for itself.
    parts = F.split(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), "/")
    cols = [
        F.element_at(parts, -1).alias("file_name"),
        F.regexp_replace(F.col("value"), "\n$", "").alias("body"),
    ]
    if grouped:
        cols.insert(0, F.element_at(parts, -2).alias("group"))
    if names is not None:
        wanted = spark.createDataFrame([(name,) for name in names], "_name string")
        found = F.concat_ws("/", F.slice(parts, -2, 2)) if grouped else F.element_at(parts, -1)
        raw = raw.join(wanted, found == F.col("_name"), "left_semi")
    return raw.select(*cols)


def remove_documents(spark: SparkSession, folder: str, names: Sequence[str]) -> None:
    """Remove files that ``write_documents`` returned the names of in this run."""
    jvm, conf = _jvm_paths(spark)
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(posixpath.join(folder, name))
        path.getFileSystem(conf).delete(path, False)
