"""Near-duplicate detection with DartMinHash signatures.

A text is the set of its shingles of five words, in lower case and without
punctuation. Hashed darts are thrown at each shingle: a dart has a rank, a
coordinate of the signature and a height, and hits if the height lies under the
shingle's weight. The hit with the lowest rank of each coordinate makes the
signature, so two texts agree in a coordinate with the probability of their
weighted Jaccard similarity, and the work per text is about one hash per shingle
however long the signature is.

Signatures are cut into bands. Texts that agree in a band meet in a bucket, where
each is compared with two centres instead of with all others; the exact
similarity of the shingle sets decides. Further rounds compare texts of a bucket
that still belong to different classes through new centres, until a round finds no
new link. Texts of buckets that then still hold several classes, such as texts made
from one template, are joined on their rarest shingles, which misses no pair that is
similar enough. Identical texts are merged before all of this.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.llm.components import connected_components
from airstate.llm.storage import stored, temporary_tables
from airstate.llm.text import let, text_or_empty

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 20
ROWS = 4
#: Texts whose darts are thrown together; bounds a task's memory.
TEXTS_AT_ONCE = 500
#: Passes that compare the texts of a bucket with centres before the exact join.
CENTRE_PASSES = 2
#: Counters that tell rare shingles from common ones.
COUNTERS = 1 << 18
#: 64-bit words of the parity marks that tell different texts apart.
MARKS = 8
_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from hashes."""
    return ((x >> _U(11)).astype(np.float64) + 1) / 2.0**53


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, n_sets: int, size: int = BANDS * ROWS) -> np.ndarray:
    """Signatures of ``n_sets`` weighted sets, thrown for all of them at once:
    ``size`` 64-bit values a row, 0 where a set is empty. ``owner`` is the row of
    each element.

    Each element's weight is covered by layers [0, 1), [1, 2), [2, 4), [4, 8)
    and so on. Darts arrive in each layer in order of rank, at a rate in
    proportion to its width, until the rank at which every coordinate of the set
    is likely to be hit; where one is not, the throw is repeated up to twice that
    rank.
    """
    signatures = np.zeros((n_sets, size), dtype=np.uint64)
    some = weights > 0
    elements, weights, owner = elements[some].astype(np.uint64), weights[some].astype(np.float64), owner[some]
    totals = np.bincount(owner, weights, n_sets)
    reach = (math.log(size) + 4) / np.where(totals > 0, totals, 1)
    while len(elements):
        ranks, places, prints = [], [], []
        low, high = 0.0, 1.0
        while (inside := weights > low).any():
            key, weight, row = _mix(elements[inside] + _U(int(high) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)), weights[inside], owner[inside]
            rank = np.zeros(len(key))
            while len(key):
                key = _mix(key + _U(0x9E3779B97F4A7C15))
                rank = rank - np.log(_uniform(key)) / (size * (high - low))
                near = rank < reach[row]
                key, rank, weight, row = key[near], rank[near], weight[near], row[near]
                dart = _mix(key ^ _U(0xD1B54A32D192ED03))
                hit = low + _uniform(_mix(dart)) * (high - low) <= weight
                ranks.append(rank[hit])
                places.append(row[hit] * size + (dart[hit] % _U(size)).astype(np.int64))
                prints.append(dart[hit] | _U(1))
            low, high = high, 2 * high
        rank, place, dart = np.concatenate(ranks), np.concatenate(places), np.concatenate(prints)
        order = np.argsort(-rank, kind="stable")
        signatures.reshape(-1)[place[order]] = dart[order]
        again = (signatures == 0).any(axis=1)[owner]
        elements, weights, owner, reach = elements[again], weights[again], owner[again], 2 * reach
    return signatures


def _bands(sets: list[np.ndarray]) -> list[np.ndarray | None]:
    sizes = [len(s) for s in sets]
    if not sum(sizes):
        return [None] * len(sets)
    elements = np.concatenate(sets).astype(np.int64).view(np.uint64)
    signatures = dart_signatures(elements, np.ones(len(elements)), np.repeat(np.arange(len(sets)), sizes), len(sets))
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
    for k in range(ROWS):
        keys = _mix(keys * _U(0x9E3779B97F4A7C15) + signatures[:, k::ROWS])
    return [own if n else None for own, n in zip(keys.view(np.int64), sizes)]


def band_keys(shingles: Column) -> Column:
    """One key per band of the signature of a set of shingles; null for no shingles."""
    @F.pandas_udf("array<bigint>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = []
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                found += _bands([() if s is None else s for s in batch[i:i + TEXTS_AT_ONCE]])
            yield pd.Series(found, dtype=object)

    return keys(shingles)


def plain_words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def shingles(words: Column) -> Column:
    """Distinct hashes of all runs of five words; of all words where a text has
    fewer; none without words."""
    def runs(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - (SHINGLE_WORDS - 1), F.lit(1))
        return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(hashes, i, SHINGLE_WORDS))))

    return F.when(F.size(words) > 0, let(F.transform(words, lambda w: F.xxhash64(w)), runs)).otherwise(
        F.array().cast("array<bigint>"))


def _candidates(buckets: DataFrame, turn: int) -> DataFrame:
    """Pairs of a text and a centre of its bucket that belong to different
    classes. Each bucket has two centres: the text that meets most others in all
    its buckets, since changed copies are closer to their original than to each
    other, and one of a class drawn anew every turn."""
    text = F.struct("class", "id")
    centres = (buckets.groupBy("band", "key").agg(
        F.max_by(text, F.struct("met", "id")).alias("middle"), F.max_by(text, F.struct(F.xxhash64("class", F.lit(turn)), "met", "id")).alias("drawn"),
        F.min("class").alias("low"), F.max("class").alias("high")).where("low != high"))
    met = buckets.join(centres, ["band", "key"]).select(
        "id", "class", F.explode(F.array("middle", "drawn")).alias("centre")).where(F.col("class") != F.col("centre.class"))
    return met.select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct()


def parity_marks(shingles: np.ndarray) -> np.ndarray:
    """``MARKS`` 64-bit words in which every shingle flips one bit. The marks of two
    sets differ in no more bits than there are shingles in only one of the sets."""
    flips = np.bincount((shingles.view(_U) >> _U(32)).astype(np.int64) % (64 * MARKS), minlength=64 * MARKS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _rare_shingles(texts: DataFrame, min_similarity: float) -> DataFrame:
    """The rarest shingles of every text, as many as make sure that two similar
    texts share one.

    All texts sort their shingles in one order, by how often the shingle's counter
    was hit. ``left`` is how many shingles of the text are not before this one: two
    texts whose first common shingle is this one share at most the smaller
    ``left``. Shingles that no other text has are left out.
    """
    counter = F.explode(F.transform("shingles", lambda h: F.pmod(h, F.lit(COUNTERS)).cast("int")))
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for row in texts.select(counter.alias("counter")).groupBy("counter").count().where("count > 1").collect():
        counts[row["counter"]] = row["count"]

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, group, own in zip(batch["id"], batch["class"], batch["shingles"]):
                own = np.asarray(own)
                often, n = counts[own % COUNTERS], len(own)
                order, left = np.lexsort((own, often)), np.arange(n, 0, -1)
                use = (left >= min_similarity * n) & (often[order] > 0)
                parts.append(pd.DataFrame({"id": doc, "class": group, "n": n, "left": left[use], "shingle": own[order][use],
                                           "marks": [parity_marks(own)] * int(use.sum())}))
            if parts:
                yield pd.concat(parts)

    return texts.select("id", "class", "shingles").mapInPandas(pick, "id bigint, class bigint, n int, left int, shingle bigint, marks array<bigint>")


def _remaining(labelled: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """All pairs that may be similar enough, of texts of different classes from
    buckets with several classes.

    A pair's texts are not both in the main class of a shingle, the class of a
    text drawn by chance, so a large class is not compared with itself. Pairs whose
    parity marks differ in too many bits cannot be similar enough.
    """
    mixed = labelled.groupBy("band", "key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
    open_texts = labelled.join(mixed, ["band", "key"], "left_semi").select("id", "class").distinct()
    rare = stored(_rare_shingles(sets.join(open_texts, "id"), min_similarity), "near-rare")
    # The smaller text of a similar pair has so many shingles left.
    enough = F.col("left") >= min_similarity * (2 * F.col("n") - F.col("left"))
    shared = rare.groupBy("shingle").agg(
        F.min_by("class", F.xxhash64("id")).alias("main"), F.min("class").alias("low"), F.max("class").alias("high"),
        F.bool_or(enough).alias("enough")).where("low != high and enough").select("shingle", "main")
    known = rare.join(shared, "shingle").withColumn("in_main", F.col("class") == F.col("main"))
    # The smaller text of a pair stands on the left; one of the main class meets only texts of other classes.
    small = known.where(enough).withColumn("other", F.explode(
        F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    x, y = small.alias("x"), known.alias("y")
    most = F.least("x.left", "y.left")
    total = F.col("x.n") + F.col("y.n")
    apart = sum(F.bit_count(F.col("x.marks")[i].bitwiseXOR(F.col("y.marks")[i])) for i in range(MARKS))
    return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.other") == F.col("y.in_main"))
                  & (F.col("x.class") != F.col("y.class")) & (F.struct("x.n", "x.id") < F.struct("y.n", "y.id"))
                  & (most >= min_similarity * (total - most)) & (total - apart >= min_similarity * (total + apart))).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def _linked(pairs: DataFrame, sets: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs whose shingle sets are similar enough."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"))
    shared = both.select("a", "b", F.size(F.array_intersect("x", "y")).alias("n"), (F.size("x") + F.size("y")).alias("sum"))
    return shared.where(F.col("n") >= min_similarity * (F.col("sum") - F.col("n"))).select("a", "b")


def _classes(docs: DataFrame, min_similarity: float) -> DataFrame:
    """What ``near_duplicates`` returns, read from tables stored on the way."""
    text = text_or_empty()
    parsed = docs.select("doc_id", text.alias("text"), plain_words(text).alias("words"))
    content = F.when(F.size("words") > 0, F.array_join("words", " ")).otherwise(F.concat(F.lit("="), "text"))
    prepared = parsed.select("doc_id", F.unhex(F.md5(content)).alias("content"), shingles(F.col("words")).alias("shingles"))
    signed = stored(prepared.select("doc_id", "content", F.size("shingles").alias("n_shingles"),
                                    band_keys(F.col("shingles")).alias("bands")), "near-signatures")
    texts = signed.groupBy("content").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    every = texts.where(F.col("id").isNotNull()).select("id", F.posexplode("bands").alias("band", "key"))
    shared = every.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = stored(every.join(shared, ["band", "key"]), "near-buckets")
    spread = buckets.groupBy("id").agg(F.sum("n").alias("met"))
    met = spread.select("id")
    sets = stored(docs.select("doc_id", "text").join(met, F.col("doc_id") == F.col("id"), "left_semi")
                  .select(F.col("doc_id").alias("id"), shingles(plain_words(text_or_empty())).alias("shingles"))
                  .dropDuplicates(["id"]), "near-shingles")

    classes = met.select("id", F.col("id").alias("class"))
    for turn in range(CENTRE_PASSES + 1):
        labelled = buckets.drop("n").join(classes, "id")
        pairs = _candidates(labelled.join(spread, "id"), turn) if turn < CENTRE_PASSES else _remaining(labelled, sets, min_similarity)
        x, y = classes.select(F.col("id").alias("a"), F.col("class").alias("x")), classes.select(F.col("id").alias("b"), F.col("class").alias("y"))
        found = stored(_linked(pairs, sets, min_similarity).join(x, "a").join(y, "b")
                       .select(F.col("x").alias("a"), F.col("y").alias("b")).where("a != b").distinct(), "near-links")
        if not found.isEmpty():
            joined = connected_components(found)
            classes = stored(classes.join(joined, F.col("class") == F.col("node"), "left")
                             .select("id", F.coalesce("component", "class").alias("class")), "near-classes")
    members = signed.select("doc_id", "content").join(texts.select("content", "id"), "content")
    members = members.join(classes, "id", "left").withColumn("class_id", F.coalesce("class", "id"))
    return members.select("doc_id", "class_id", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The class of near-duplicates of every document.

    Returns ``doc_id``, ``class_id`` (smallest id of the class) and ``kept``
    (true for that document). Two texts are linked if the Jaccard similarity of
    their shingle sets is at least ``min_similarity``; a class is a connected
    group of links and of texts with equal words. Texts without words belong
    together only if they are equal. Rows that repeat an id share its class.
    Rows without an id join the class of an equal text that has one, else their
    class is null. An empty table gives no rows.
    """
    with temporary_tables(docs.sparkSession):
        return stored(_classes(docs, min_similarity), "near-members", lasting=True)
