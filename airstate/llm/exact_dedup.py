"""Exact deduplication by content hash, with a comparison of the bytes.

Texts are equal when they are identical after every run of white space becomes
one space. Documents are grouped by the 128-bit hash of that text *and* the text
itself, so two texts that merely share a hash land in different groups. The
grouping pre-aggregates before its shuffle: a text copied into a third of the
corpus travels once per task. Each document then looks its group up by hash and
SHA-256, a join of small rows that adaptive execution splits when one group is
huge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.llm.text import single_spaced, text_or_empty


def exact_duplicates(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Which document of each group of equal texts stays.

    Returns one row per document: ``doc_id``, ``keep_id`` (smallest id of its
    group), ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex of the
    normalised text in UTF-8). Null and empty texts form one group. Rows that
    repeat an id with the same text share their verdict. A row without an id
    counts in its group and stays only if no row of the group has an id.
    An empty table gives an empty result. ``content_hash`` maps the normalised
    text to the hash that spreads the groups.
    """
    texts = docs.select("doc_id", single_spaced(text_or_empty()).alias("norm"))
    groups = (
        texts.groupBy(content_hash(F.col("norm")).alias("hash"), "norm")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    keys = texts.select("doc_id", content_hash(F.col("norm")).alias("hash"), F.sha2("norm", 256).alias("text_sha256"))
    return keys.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
