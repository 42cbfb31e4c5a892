"""Quality rules: heuristics on words and lines, and a hashed n-gram
log-likelihood ratio.

Words and pairs of neighbouring words are hashed into a fixed number of buckets.
Two multinomials over the buckets are counted, one over trusted documents and one
over the whole corpus. A document's score is the mean over its n-grams of
``log(p_trusted / p_corpus)``: about 0 for text like the trusted documents,
clearly negative for text that the corpus has and they lack. Every document is
held against the same threshold, so its verdict never depends on chance.

Spark counts the n-grams of the whole corpus; the table of bucket weights, whose
size is the number of buckets, is a literal of the scoring pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.llm.text import let, text_or_empty, words

N_BUCKETS = 10_000
#: Documents labelled as good that the trusted side holds at most. Their ids, under
#: half a megabyte, are broadcast, so no text is shuffled to find them.
TRUSTED_ROWS = 50_000
#: The threshold with the fewest wrong verdicts on labelled documents that the
#: trusted side did not hold; of equal ones, the middle of the widest gap.
MIN_SCORE = -0.0525
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8


def _bucket(value: Column, n_buckets: int) -> Column:
    return F.pmod(value, F.lit(n_buckets)).cast("int")


def _bucket_counts(docs: DataFrame, n_buckets: int, name: str) -> DataFrame:
    """How often each bucket's n-grams occur in the documents."""
    pairs = (docs.select(words(text_or_empty()).alias("word"))
             .select("word", F.slice("word", 2, F.greatest(F.size("word") - 1, F.lit(0))).alias("next"))
             .select(F.explode(F.arrays_zip("word", "next")).alias("pair"))
             .select(F.xxhash64("pair.word").alias("first"), F.xxhash64("pair.next").alias("second"),
                     F.col("pair.next").isNotNull().alias("paired")))
    buckets = pairs.select(F.explode(F.array(
        _bucket(F.col("first"), n_buckets),
        F.when(F.col("paired"), _bucket(F.xxhash64("first", "second"), n_buckets)))).alias("bucket"))
    return buckets.where(F.col("bucket").isNotNull()).groupBy("bucket").agg(F.count(F.lit(1)).alias(name))


def bucket_weights(corpus: DataFrame, trusted: DataFrame, n_buckets: int = N_BUCKETS) -> list[float]:
    """Per bucket, the log of its share among the trusted documents' n-grams
    over its share in the corpus. Counts start at 1, so buckets that one side
    lacks keep a finite weight. Only the counted buckets, ``n_buckets`` rows at
    most, reach the driver."""
    raw = _bucket_counts(corpus, n_buckets, "raw")
    target = _bucket_counts(trusted, n_buckets, "target")
    counts = {r.bucket: (r.raw or 0, r.target or 0) for r in raw.join(target, "bucket", "full").collect()}
    n_raw, n_target = (n_buckets + sum(c[side] for c in counts.values()) for side in (0, 1))
    pairs = (counts.get(b, (0, 0)) for b in range(n_buckets))
    return [math.log((target + 1) / n_target) - math.log((raw + 1) / n_raw) for raw, target in pairs]


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows of eight words that occur at least twice in the
    text. Only texts with a repeated window pay for finding where they are."""
    def next_gram(step: int) -> Callable[[Column], Column]:
        return lambda grams: F.transform(
            F.slice(grams, 1, F.size(grams) - step), lambda h, i: F.xxhash64(h, F.get(grams, i + step)))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated_starts(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, i: (F.get(ordered, i + 1)["hash"] == x["hash"]).eqNullSafe(F.lit(True))
                        | ((i > 0) & (F.get(ordered, F.greatest(i - 1, F.lit(0)))["hash"] == x["hash"])))
        return F.sort_array(F.transform(same, lambda x: x["start"]))

    def count(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows),
                      let(let(placed, repeated_starts), covered)).otherwise(F.lit(0).cast("long"))

    pairs_fours_eights = let(let(let(hashes, next_gram(1)), next_gram(2)), next_gram(4))
    return F.when(F.size(hashes) > WINDOW, let(pairs_fours_eights, count)).otherwise(F.lit(0).cast("long"))


def quality_rules(docs: DataFrame, weights: list[float], min_score: float = MIN_SCORE) -> DataFrame:
    """Judge every document by the base rules and by its score.

    ``weights`` has one number per bucket, from ``bucket_weights``. Returns
    ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in repeated windows of eight words),
    ``base_failed`` (under 20 words, or over 30 % of them repeated), ``kept``
    and ``score``. A text without words has score null and fails the base
    rules. Repeated rows are judged alike; an empty table gives no rows.
    """
    text = text_or_empty()
    table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def mean_weight(hashes: Column) -> Column:
        def weigh(h: Column, i: Column) -> Column:
            pair = F.xxhash64(F.get(hashes, F.greatest(i - 1, F.lit(0))), h)
            alone = F.get(table, _bucket(h, len(weights)))
            return F.when(i > 0, alone + F.get(table, _bucket(pair, len(weights)))).otherwise(alone)

        total = F.aggregate(F.transform(hashes, weigh), F.lit(0.0), lambda s, w: s + w)
        return F.when(F.size(hashes) > 0, total / (2 * F.size(hashes) - 1))

    judged = docs.select(
        "doc_id", words(text).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols", "n_dup_lines",
        let(F.transform("words", lambda w: F.xxhash64(w)), lambda h: F.struct(
            _repeated_words(h).alias("repeated"), mean_weight(h).alias("score"))).alias("found"))
    repeated = F.col("found.repeated")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", repeated.alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & (F.col("found.score") >= min_score)).alias("kept"),
        F.col("found.score").alias("score"))
