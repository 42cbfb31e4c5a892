"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int):
    """Whether a document belongs to the held-out fold: the CRC-32 of its id as
    text, modulo ``folds``, equals ``fold``. False for rows without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def labelled_ids(labels: DataFrame, label: str, value: object, max_rows: int) -> DataFrame:
    """``doc_id`` of at most ``max_rows`` documents labelled with ``value``, chosen
    by a hash of the id. Small enough to broadcast."""
    known = labels.where(F.col("doc_id").isNotNull() & (F.col(label) == F.lit(value)))
    return known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` labelled documents for
    each value of ``label``, chosen by a hash of the id.

    Only the chosen ids, a table bounded by ``max_rows`` per value, are
    broadcast; texts never shuffle. Rows with a null id or label are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", label)
    values = [r[0] for r in known.select(label).distinct().collect()]
    chosen = None
    for value in sorted(values):
        part = known.where(F.col(label) == F.lit(value)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        chosen = known
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    return texts.join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id").select("text", label)
