"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, tables_dir) over all documents that the
stage before it kept. Its result is written as Parquet and read again, so a lost
executor or a restart repeats one stage at most. All stages but the last return
the columns of ``documents``. Rows without an id pass the stages that drop
documents by id; null texts count as empty; an empty table passes through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.llm.byte_bpe import read_ranks
from airstate.llm.exact_dedup import exact_duplicates
from airstate.llm.near_dedup import near_duplicates
from airstate.llm.sequence_packing import pack_documents
from airstate.llm.storage import stored
from airstate.llm.substring_dedup import with_cuts
from airstate.llm.text import text_or_empty
from airstate.llm.toxicity import THRESHOLD, fit_toxicity, toxicity_score
from airstate.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    model = fit_toxicity(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return docs.where(toxicity_score(model, text_or_empty()) < THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    dropped = exact_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that earlier documents have. A text that was
    cut gets the character count of what is left; bytes that no longer form a
    character are replaced. A document of which nothing is left goes."""
    left = F.when(F.col("cut.n_removed") > 0, F.make_valid_utf8(F.col("cut.kept_bytes").cast("string")))
    cut = with_cuts(docs).withColumn("left_text", left).where(F.col("left_text").isNull() | (F.col("left_text") != ""))
    changed = {"text": F.coalesce("left_text", "text"), "n_chars": F.coalesce(F.length("left_text").cast("long"), "n_chars")}
    return cut.select(*[changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences."""
    return pack_documents(docs, read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
