"""Ranked lexical search: the best documents for each item of a query set.

The terms of the items are dealt to a few owners, the rarest terms first. Bundles of
items travel from owner to owner, one shard of the documents at a time: at each stop a
bundle meets the owner's postings of that shard, adds what its terms score there to the
documents' totals, and moves on with the totals. After the last owner the best
documents of all shards are ranked.

A document whose total can no longer reach the best ones of its shard, even if it held
every term still to come, is left behind; the result is exact. All scores are whole
numbers, so the order of additions does not matter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstate.llm.storage import stored
from airstate.llm.text import text_or_empty
from airstate.operators.intervals import broadcast_if_small

TOP = 10
#: A term belongs to the first owner whose share of the documents it does not exceed.
OWNER_SHARES = (0.001, 0.01, 0.1, 1.0)
#: Documents of a shard and items of a bundle; together they bound a task's memory.
SHARD_DOCUMENTS = 8192
BUNDLE_ITEMS = 256
#: Scores per unit of weight stay below this.
_MOST = 1_000_000
#: ASCII letters in lower case and digits as they are; other ASCII characters part terms.
_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
_BUNDLE = "bundle long, shard long, item long, terms array<struct<term: long, owner: int, weight: long>>, places array<long>, doc_ids array<long>, scores array<long>"


def _terms(text: Column) -> Column:
    """The distinct terms of each text and how often each occurs, after an empty
    term that counts them all; nothing for a text without terms."""
    @F.arrow_udf("array<struct<term: binary, tf: long>>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            terms, counts, ends = [], [], [0]
            for text in texts:
                found = Counter(text.as_py().translate(_PLAIN).split())
                if found:
                    terms += [b"", *found]
                    counts += [found.total(), *found.values()]
                ends.append(len(terms))
            pairs = pa.StructArray.from_arrays([pa.array(terms, pa.binary()), pa.array(counts, pa.int64())], ["term", "tf"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)

    return count(F.encode(text, "UTF-8"))


def _counted(rows: DataFrame, row_id: str) -> DataFrame:
    """``place`` (a number of the row), its id, ``n`` (terms with repeats), ``term`` and ``tf``."""
    found = rows.where(F.col(row_id).isNotNull()).select(
        F.monotonically_increasing_id().alias("place"), F.col(row_id).cast("long").alias(row_id), _terms(text_or_empty()).alias("found"))
    return found.select("place", row_id, F.col("found")[0]["tf"].alias("n"), F.explode("found").alias("one")).select(
        "place", row_id, "n", "one.term", "one.tf")


def _visit(owner: int, top: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """What one owner does with a bundle and its own postings of a shard."""
    last = owner == len(OWNER_SHARES) - 1

    def visit(bundle: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        known = np.concatenate([postings["place"].to_numpy(), *bundle["places"]]).astype(np.int64)
        places, first = np.unique(known, return_index=True)
        doc_ids = np.concatenate([postings["doc_id"].to_numpy(), *bundle["doc_ids"]]).astype(np.int64)[first]
        postings = postings.sort_values("term")
        at, impact = np.searchsorted(places, postings["place"].to_numpy()), postings["impact"].to_numpy()
        names, starts = np.unique(postings["term"].to_numpy(), return_index=True)
        parts = {name: slice(a, b) for name, a, b in zip(names.tolist(), starts.tolist(), [*starts[1:].tolist(), len(postings)])}
        rows = []
        for row in bundle.itertuples(index=False):
            total = np.zeros(len(places), np.int64)
            total[np.searchsorted(places, row.places)] = row.scores
            to_come = 0
            for term in row.terms:
                if term["owner"] > owner:
                    to_come += term["weight"] * _MOST
                elif term["owner"] == owner and (part := parts.get(term["term"])):
                    total[at[part]] += term["weight"] * impact[part]
            found = np.flatnonzero(total)
            if len(found) > top:
                least = np.partition(total[found], -top)[-top]
                found = found[total[found] + to_come >= least]
            if last:
                found = found[np.lexsort((places[found], doc_ids[found], -total[found]))[:top]]
            rows.append((row.bundle, row.shard, row.item, row.terms, places[found], doc_ids[found], total[found]))
        return pd.DataFrame(rows, columns=["bundle", "shard", "item", "terms", "places", "doc_ids", "scores"])

    return visit


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` (``doc_id``, ``text``) with the highest
    scores above 0 for every row of ``items`` (``item_id``, ``text``).

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII;
    only A to Z match in either case. With N documents that hold a term, L terms in
    all of them, n terms in one and df documents holding a term, the term's weight is
    ``floor(1000 * ln((2N + 2) / (2df + 1)))`` and a document's length norm m is
    ``25 + 75 * n * N div L``; each occurrence of a term in the item adds its weight
    times ``10^9 * tf div (1000 * tf + 8m)``.

    Returns ``item_id``, ``rank`` (from 1, equal scores by ascending ``doc_id``),
    ``doc_id`` and ``score``. Rows without an id are ignored, those that repeat one
    are ranked or answered one by one, and null texts hold no terms. An empty table
    gives no rows.
    """
    asked = stored(_counted(items, "item_id"), "search-items")
    vocabulary = asked.select("term").distinct()
    postings = stored(_counted(docs, "doc_id").join(broadcast_if_small(vocabulary), "term"), "search-postings")
    every = F.col("term") == F.lit(b"")
    n_docs, n_terms = postings.where(every).agg(F.count(F.lit(1)), F.coalesce(F.sum("tf"), F.lit(1))).first()

    df = F.col("df")
    owner = F.lit(len(OWNER_SHARES) - 1)
    for k in reversed(range(len(OWNER_SHARES) - 1)):
        owner = F.when(df <= OWNER_SHARES[k] * n_docs, k).otherwise(owner)
    terms = stored(postings.where(~every).groupBy(F.col("term").alias("name")).agg(F.count(F.lit(1)).alias("df")).select(
        "name", F.monotonically_increasing_id().alias("term"), owner.alias("owner"),
        F.floor(1000 * F.log((F.lit(2.0 * n_docs + 2)) / (2 * df + 1))).cast("long").alias("weight")), "search-terms")
    bundle = F.pmod(F.xxhash64("item"), F.lit(asked.where(every).count() // BUNDLE_ITEMS + 1)).alias("bundle")
    wanted = asked.select(F.col("place").alias("item"), F.col("term").alias("name"), "tf").join(terms, "name").withColumn("bundle", bundle)
    shards = n_docs // SHARD_DOCUMENTS + 1
    bundles = (wanted.groupBy("bundle", "item").agg(F.collect_list(F.struct(
        "term", "owner", (F.col("weight") * F.col("tf")).alias("weight"))).alias("terms"))
        .select("bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), "item", "terms",
                *[F.array().cast("array<long>").alias(c) for c in ("places", "doc_ids", "scores")]))

    norm = F.expr(f"25 + (75 * n * {n_docs}) div {n_terms}")
    owned = postings.withColumnRenamed("term", "name").withColumn("norm", norm).join(
        broadcast_if_small(wanted.select("bundle", "name", "term", "owner").distinct()), "name")
    met = stored(owned.select("owner", "bundle", F.pmod(F.xxhash64("place"), F.lit(shards)).alias("shard"), "term", "place", "doc_id",
                              F.expr("(1000000000 * tf) div (1000 * tf + 8 * norm)").alias("impact")), "search-owned")
    for k in range(len(OWNER_SHARES)):
        own = met.where(F.col("owner") == k).drop("owner")
        bundles = bundles.groupBy("bundle", "shard").cogroup(own.groupBy("bundle", "shard")).applyInPandas(_visit(k, top), _BUNDLE)

    best = bundles.select("item", F.explode(F.arrays_zip("doc_ids", "scores", "places")).alias("one")).select("item", "one.*")
    order = Window.partitionBy("item").orderBy(F.desc("scores"), "doc_ids", "places")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(asked.where(every).select(F.col("place").alias("item"), "item_id"), "item").select(
        "item_id", "rank", F.col("doc_ids").alias("doc_id"), F.col("scores").alias("score"))
