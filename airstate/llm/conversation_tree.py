"""The tree of conversation prefixes: which openings conversations share, and how
many characters a store of shared prefixes saves.

Conversations that are equal from first to last turn collapse into one weighted
sequence with a list of the conversations that it ends. Sequences that others
continue are no leaves; an anti-join finds those that none does. Every prefix of a
sequence then adds the sequence's weight to its node.

A prefix is known by a running exclusive-or of hashes of its turns and their places,
which a window computes turn by turn, so no conversation is ever held in one value.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.llm.storage import stored

_ROOT = "0 0"
#: Conversation ids whose decimal text is joined in one value.
_IDS_AT_ONCE = 10_000


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn as the end of a prefix: ``conv_id``, ``depth``, ``node`` (the
    prefix), ``parent`` (the prefix without the turn), ``size`` (characters of the
    turn) and ``last`` (whether the conversation ends here)."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).select(
        "*", F.row_number().over(order).alias("depth"), F.lead(F.lit(False), 1, True).over(order).alias("last"))
    content = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    own = [F.xxhash64(F.lit(salt), "depth", content) for salt in (1, 2)]
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = placed.select("*", own[0].alias("x"), own[1].alias("y")).select(
        "*", F.bit_xor("x").over(so_far).alias("p"), F.bit_xor("y").over(so_far).alias("q"))
    return hashed.select(
        "conv_id", "depth", F.concat_ws(" ", "p", "q").alias("node"),
        F.concat_ws(" ", F.col("p").bitwiseXOR(F.col("x")), F.col("q").bitwiseXOR(F.col("y"))).alias("parent"),
        F.length("text").cast("long").alias("size"), "last")


def _list_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: the SHA-256 of the ids that end there, in
    ascending order, joined by commas. Ids are joined in pieces of bounded length,
    and the pieces of a list pass through one running digest."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["node"], batch["ids"]):
                if key == node:
                    running.update(b"," + ids.encode())
                else:
                    if node is not None:
                        done.append((node, running.hexdigest()))
                    node, running = key, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, running.hexdigest())], columns=["node", "ends_sha256"])

    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / _IDS_AT_ONCE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInPandas(
        digest, "node string, ends_sha256 string")


def _from_here_on(size: Column) -> Column:
    """The sum of ``size`` over this and all longer prefixes of the sequence."""
    return F.sum(size).over(Window.partitionBy("first_id").orderBy(F.desc("depth")))


def conversation_tree(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``), from the empty prefix on.

    Turns are in the order of ``turn``, nulls first, then of role and text; a null
    role or text counts as empty, and rows without ``conv_id`` are left out.
    ``ids`` may name conversations (``conv_id``) that have no turn.

    Returns ``conv_id`` (the smallest id among the members, the conversations
    that start with the prefix), ``depth`` (its turns), ``parent_conv_id`` (null
    for the root), ``n_convs`` (members), ``n_children`` (prefixes that are one
    turn longer), ``n_leaves`` (prefixes from here on that nothing continues),
    ``saved_tokens`` (characters of last turns that members repeat, summed over
    all prefixes from here on) and ``ends_sha256`` (digest of the members that end
    here). An empty table gives no rows.
    """
    prefixes = stored(_prefixes(turns), "tree-prefixes")
    ends = prefixes.where("last").select("conv_id", "node")
    if ids is not None:
        silent = ids.where(F.col("conv_id").isNotNull()).select("conv_id").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", F.lit(_ROOT).alias("node")))
    sequences = ends.groupBy("node").agg(F.min("conv_id").alias("first_id"), F.count(F.lit(1)).alias("weight"))
    leaves = sequences.join(prefixes.select(F.col("parent").alias("node")).distinct(), "node", "left_anti").select(
        "first_id", F.lit(1).alias("leaf"))
    weighted = sequences.drop("node").join(leaves, "first_id", "left").withColumn("leaf", F.coalesce("leaf", F.lit(0)))
    steps = weighted.join(prefixes.withColumnRenamed("conv_id", "first_id").drop("last"), "first_id")
    root = weighted.select("*", F.lit(0).alias("depth"), F.lit(_ROOT).alias("node"), F.lit(None).cast("string").alias("parent"),
                           F.lit(0).cast("long").alias("size"))
    steps = stored(steps.unionByName(root), "tree-sequences")
    nodes = stored(steps.groupBy("node").agg(
        F.min("first_id").alias("conv_id"), F.first("depth").cast("long").alias("depth"), F.first("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves")), "tree-nodes")

    # Each node's text is stored once, with the sequence of its smallest member.
    kept = F.when(F.col("conv_id") == F.col("first_id"), F.col("size")).otherwise(0)
    saved = (steps.join(nodes.select("node", "conv_id"), "node")
             .select("node", (F.col("weight") * _from_here_on(F.col("size")) - _from_here_on(kept)).alias("saved"))
             .groupBy("node").agg(F.sum("saved").alias("saved_tokens")))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(saved, "node").join(children, "node", "left").join(_list_digests(ends), "node", "left").join(above, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
