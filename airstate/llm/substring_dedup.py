"""Removal of passages that earlier documents already have, by suffix array.

A byte goes if a string of ``MIN_BYTES`` bytes that covers it also starts in a
document with a smaller id. Three steps find these strings without comparing
documents with each other:

1. Anchors. Of every ``MIN_BYTES``-byte string, the short gram with the smallest
   hash is its anchor, so equal strings have equal anchors. Anchors that only one
   document has are dropped, and with them nearly all text.
2. Slices. What is left of a document is cut where the first owner of its anchors
   changes. Strings that are equal have the same first owner, so they meet in one
   block. Identical slices are merged before that.
3. Repeats. Each block gets a suffix array. A scan with a stack walks the tree of
   its common-prefix intervals; those whose occurrences continue differently to
   the left are the maximal repeats, reported with all occurrences.

A passage that very many documents set in different surroundings makes more slices
than one block should hold. Those are dealt over several blocks, and the strings
that are still the first in their block meet again by their digest.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.storage import stored, temporary_tables
from airstate.llm.text import text_or_empty
from airstate.operators.intervals import broadcast_if_small

MIN_BYTES = 50
_GRAM = 20
#: Bytes of slices that one block should hold.
BLOCK_BYTES = 2_000_000
#: Bytes of text whose anchors make one bucket.
BUCKET_BYTES = 16_000_000
#: Parts in which texts are shuffled one after another, so that one part is on disk at a time.
TEXT_PARTS = 4
_U = np.uint64


def anchors(data: bytes, min_bytes: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of a text. Among equal hashes in one
    string all places count, so the choice depends on the string alone."""
    size = len(data) - _GRAM + 1
    window = min_bytes - _GRAM + 1
    if size < window:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = (np.frombuffer(data, np.uint8).astype(np.uint64) + _U(1)) * _U(0x9E3779B97F4A7C15)
    four = codes[:-3] + codes[1:-2] * _U(3) + codes[2:-1] * _U(9) + codes[3:] * _U(27)
    four = (four ^ (four >> _U(29))) * _U(0xBF58476D1CE4E5B9)
    grams = sum(four[4 * k:4 * k + size] * _U(0x94D049BB133111EB * (2 * k + 1) & (1 << 64) - 1) for k in range(_GRAM // 4))
    grams = (grams ^ (grams >> _U(32))) * _U(0xD6E8FEB86659FD93)
    lowest, span = grams, 1
    while span < window:
        step = min(span, window - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    chosen = np.zeros(size, dtype=bool)
    for k in range(window):
        chosen[k:k + len(lowest)] |= grams[k:k + len(lowest)] == lowest
    places = np.flatnonzero(chosen)
    return places, grams[places].view(np.int64)


def _common(data: bytes, a: int, b: int, most: int) -> int:
    """Length of the common prefix of the suffixes at ``a`` and ``b``."""
    low, step = 0, 64
    while low < most and data[a + low:a + low + step] == data[b + low:b + low + step] and low + step <= most:
        low, step = low + step, 2 * step
    high = min(most, low + step)
    while low < high:
        middle = (low + high + 1) // 2
        if data[a + low:a + middle] == data[b + low:b + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _by_prefix(codes: np.ndarray, places: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """The places with those of equal prefixes of ``min_bytes`` bytes next to each
    other, and where each new prefix starts."""
    # Hashes of prefixes of 1, 2, 4 bytes and so on, up to min_bytes, put equal
    # prefixes together; their order among each other does not matter.
    prefix_hash, length = (codes.astype(np.uint64) + _U(1)) * _U(0x9E3779B97F4A7C15), 1
    while length < min_bytes:
        step = min(length, min_bytes - length)
        mixed = (prefix_hash ^ (prefix_hash >> _U(31))) * _U(0xBF58476D1CE4E5B9 + 2 * length)
        prefix_hash = mixed[:-step] + prefix_hash[step:]
        length += step
    known = prefix_hash[places]
    sequence = np.argsort(known, kind="stable")
    known = known[sequence]
    return places[sequence], np.flatnonzero(np.append(True, known[1:] != known[:-1]))


def prefix_intervals(slices: list[bytes], min_bytes: int = MIN_BYTES,
                     documents: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, int, int, int, bool]]:
    """The common-prefix intervals of the suffix array of the slices, inner ones
    first: the sorted places around the interval, its bounds in them, the length
    of the common prefix, and whether the places continue differently to the
    left. Parts of the tree where no interval does are left out. With
    ``documents``, the document of each slice, so are parts of one document."""
    # Arrays with an entry per byte are most of a task's memory, so places take 32 bits.
    data = b"".join(slices)
    ends = np.repeat(np.cumsum([len(s) for s in slices]).astype(np.int32), [len(s) for s in slices])
    places = np.flatnonzero(ends - np.arange(len(data), dtype=np.int32) >= min_bytes).astype(np.int32)
    if len(places) < 2:
        return
    codes = np.frombuffer(data, np.uint8)
    order, starts = _by_prefix(codes, places, min_bytes)
    # The byte before each place; the start of a slice differs from everything.
    before = np.where((order == 0) | (ends[order - 1] != ends[order]), -1 - order, codes[order - 1].astype(np.int32))
    varied = np.maximum.reduceat(before, starts) != np.minimum.reduceat(before, starts)
    if documents is not None:
        owner = np.repeat(documents, [len(s) for s in slices])[order]
        varied &= np.maximum.reduceat(owner, starts) != np.minimum.reduceat(owner, starts)
    bounds = np.append(starts, len(order))
    for i in np.flatnonzero(varied):
        members, left = order[bounds[i]:bounds[i + 1]].tolist(), before[bounds[i]:bounds[i + 1]].tolist()
        sequence = sorted(range(len(members)), key=lambda k: data[members[k]:ends[members[k]]])
        run, left = [members[k] for k in sequence], [left[k] for k in sequence]
        sorted_places = np.array(run)
        stack: list[list] = []  # of open intervals: common prefix, first member, byte to the left or None if it varies
        for k in range(1, len(run) + 1):
            shared = 0
            if k < len(run):
                a, b = run[k - 1], run[k]
                shared = _common(data, a, b, int(min(ends[a] - a, ends[b] - b)))
            first, byte = k - 1, left[k - 1]
            while stack and stack[-1][0] >= shared:
                prefix, first, own = stack[-1]
                byte = own if own == byte else None
                if prefix == shared:
                    stack[-1][2] = byte
                    break
                stack.pop()
                if prefix >= min_bytes:  # fewer only if two hashes collide
                    yield sorted_places, first, k, prefix, byte is None
            if shared and (not stack or stack[-1][0] < shared):
                stack.append([shared, first, byte])


def maximal_repeats(slices: list[bytes], min_bytes: int = MIN_BYTES) -> Iterator[tuple[int, np.ndarray]]:
    """Every string of at least ``min_bytes`` bytes that occurs twice or more in
    the slices and cannot grow on either side without losing an occurrence: its
    length and all its places in the concatenated slices."""
    for places, first, end, prefix, varied in prefix_intervals(slices, min_bytes):
        if varied:
            yield prefix, places[first:end]


def _packed_anchors(batches: Iterator[pd.DataFrame], buckets: int) -> Iterator[pd.DataFrame]:
    """The anchors of each batch, one row per bucket of hashes. An anchor takes 17
    bytes: 5 of its hash, 8 of the distance to the document before and 4 of its place.
    They are laid out byte by byte, so the many zeros lie together and compress."""
    def packed(batch: pd.DataFrame) -> pd.DataFrame:
        found = [anchors(t.encode("utf-8", "replace")) for t in batch["text"]]
        hashes = np.concatenate([h for _, h in found]).view(np.uint64)
        bucket = (hashes & _U(0xFFFFFF)).astype(np.int64) % buckets
        order = np.argsort(bucket, kind="stable")
        hashes, places = hashes[order] >> _U(24), np.concatenate([p for p, _ in found])[order].astype("<i4")
        docs = np.repeat(batch["doc_id"].to_numpy(np.int64), [len(p) for p, _ in found])[order]
        names, starts = np.unique(bucket[order], return_index=True)
        rows = []
        for low, high in zip(starts, [*starts[1:], len(order)]):
            parts = ((hashes[low:high], 5), (np.diff(docs[low:high], prepend=0), 8), (places[low:high], 4))
            rows.append(b"".join(part.view(np.uint8).reshape(high - low, -1)[:, :width].T.tobytes() for part, width in parts))
        return pd.DataFrame({"bucket": names, "packed": rows})

    return map(packed, batches)  # which keeps nothing of a batch while the next one is read


def _unpacked(rows: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, documents and places of packed anchors."""
    hashes, docs, places = [], [], []
    for row in rows:
        table = np.frombuffer(row, np.uint8).reshape(17, -1).T
        wide = np.zeros((len(table), 8), np.uint8)
        wide[:, :5] = table[:, :5]
        hashes.append(wide.view("<u8").ravel())
        docs.append(np.cumsum(np.ascontiguousarray(table[:, 5:13]).view("<i8").ravel()))
        places.append(np.ascontiguousarray(table[:, 13:]).view("<i4").ravel())
    return np.concatenate(hashes), np.concatenate(docs), np.concatenate(places)


def _shared_anchors(bucket: pd.DataFrame) -> pd.DataFrame:
    """The anchors of a bucket that several documents have, with the smallest of these as owner."""
    hashes, docs, places = _unpacked(bucket["packed"])
    order = np.argsort(hashes, kind="stable")
    hashes, docs, places = hashes[order], docs[order], places[order]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    sizes = np.diff(np.append(starts, len(hashes)))
    owner = np.minimum.reduceat(docs, starts)
    shared = np.repeat(owner < np.maximum.reduceat(docs, starts), sizes)
    return pd.DataFrame({"doc_id": docs[shared], "owner": np.repeat(owner, sizes)[shared], "place": places[shared]})


def _cut_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    reach = MIN_BYTES - _GRAM
    for batch in batches:
        rows = []
        for doc_id, text, shared in zip(batch["doc_id"], batch["text"], batch["shared"]):
            data = text.encode("utf-8", "replace")
            marks = sorted((s["owner"], s["place"]) for s in shared)
            start = None
            for k, (owner, place) in enumerate(marks):
                start = place if start is None else start
                following = marks[k + 1] if k + 1 < len(marks) else (None, 0)
                if following[0] != owner or following[1] - place > 2 * reach + _GRAM:
                    low = max(0, start - reach)
                    rows.append((owner, doc_id, low, data[low:place + MIN_BYTES]))
                    start = None
        yield pd.DataFrame(rows, columns=["owner", "doc_id", "start", "content"])


def _open_strings(slices: list[bytes], chosen: np.ndarray, spans: pd.DataFrame) -> pd.DataFrame:
    """The strings of ``MIN_BYTES`` bytes in the chosen slices that lie in no span."""
    rows, covered = [], {k: found for k, found in spans.groupby("k")} if len(chosen) else {}
    for k in chosen.tolist():
        starts = np.zeros(max(0, len(slices[k]) - MIN_BYTES + 1) + 1, dtype=np.int64)
        if k in covered:
            np.add.at(starts, covered[k]["low"].to_numpy(), 1)
            np.add.at(starts, covered[k]["high"].to_numpy() - MIN_BYTES + 1, -1)
        rows += [(k, i, i + MIN_BYTES, hashlib.md5(slices[k][i:i + MIN_BYTES]).digest())
                 for i in np.flatnonzero(np.cumsum(starts)[:-1] == 0).tolist()]
    return pd.DataFrame(rows, columns=["k", "low", "high", "string"])


def _repeat_spans(block: pd.DataFrame) -> pd.DataFrame:
    """Parts of slices that repeat what a smaller document of the block has.

    Inner intervals come first, so a place is settled by the longest repeat that
    a smaller document shares; only places of an interval's smallest document
    wait for the next one. Where all places continue alike to the left, the
    repeat one byte earlier covers them.

    Slices with ``cuts`` have relatives in other blocks: each of their strings
    that no span covers is returned as well, with its digest in ``string``."""
    slices = list(block["content"])
    edges = np.cumsum([0, *map(len, slices)])
    doc_ids, spans = block["doc_id"].to_numpy(), []
    run, waiting, seen, docs = None, [], 0, []
    for places, first, end, prefix, varied in prefix_intervals(slices, MIN_BYTES, doc_ids):
        if places is not run:
            run, waiting, seen = places, [], 0
            inside = np.searchsorted(edges, places, side="right") - 1
            docs, offsets = doc_ids[inside].tolist(), (places - edges[inside]).tolist()
        waiting += range(seen, end)
        seen = end
        cut = bisect_left(waiting, first)
        open_places = waiting[cut:]
        smallest = min(docs[k] for k in open_places)
        if varied:
            spans += [(inside[k], offsets[k], offsets[k] + prefix) for k in open_places if docs[k] > smallest]
        waiting[cut:] = [k for k in open_places if docs[k] == smallest]
    found = pd.DataFrame(spans, columns=["k", "low", "high"], dtype="int64")
    digests = np.array([hashlib.md5(s).digest() for s in slices], dtype=object)
    found["string"] = None
    open_strings = _open_strings(slices, np.flatnonzero(block["cuts"].notna()), found)
    found = pd.concat([found, open_strings]) if len(open_strings) else found
    k = found["k"].to_numpy(dtype=np.int64)
    return pd.DataFrame({"owner": block["owner"].to_numpy()[k], "digest": digests[k], "doc_id": doc_ids[k],
                         "low": found["low"].to_numpy(), "high": found["high"].to_numpy(), "string": found["string"].to_numpy()})


def _spans_of_slices(distinct: DataFrame, block_bytes: int) -> DataFrame:
    """``owner``, ``digest``, ``low`` and ``high`` of the parts of distinct slices
    that a document with a smaller id also has. Blocks hold about ``block_bytes``."""
    size = distinct.agg(F.sum(F.length("content"))).first()[0] or 0
    large = (distinct.groupBy("owner").agg(F.floor(F.sum(F.length("content")) / block_bytes).alias("cuts"))
             .where("cuts > 0"))
    part = F.coalesce(F.pmod(F.xxhash64("content"), F.col("cuts") + 1), F.lit(0))
    # Few owners have so many bytes; broadcast, they do not gather their slices in one task.
    blocks = distinct.join(broadcast_if_small(large), "owner", "left").groupBy(
        F.pmod(F.xxhash64("owner", part), F.lit(size // block_bytes + 1)).alias("block"))
    found = stored(blocks.applyInPandas(
        _repeat_spans, "owner bigint, digest binary, doc_id bigint, low int, high int, string binary"), "repeat-blocks")
    strings = found.where(F.col("string").isNotNull())
    first = strings.groupBy("string").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    later = strings.join(first.where("first_id < last_id"), "string").where("doc_id > first_id")
    spans = ["owner", "digest", "low", "high"]
    return found.where(F.col("string").isNull()).select(*spans).unionByName(later.select(*spans))


def repeated_spans(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``low`` and ``high`` (bytes) of passages that a document with a
    smaller id also has; they may overlap."""
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", text_or_empty().alias("text"))
    buckets = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1
    packed = texts.mapInPandas(lambda batches: _packed_anchors(batches, buckets), "bucket bigint, packed binary")
    keys = ["owner", "digest"]
    digest = F.unhex(F.md5("content")).alias("digest")
    with temporary_tables(docs.sparkSession):
        # Stored, so that the shuffled anchors are gone before the texts are shuffled.
        shared = stored(packed.groupBy("bucket").applyInPandas(_shared_anchors, "doc_id bigint, owner bigint, place int").groupBy("doc_id").agg(
            F.collect_list(F.struct("owner", "place")).alias("shared")), "repeat-shared")
        parts = [texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(TEXT_PARTS)) == k).join(shared, "doc_id") for k in range(TEXT_PARTS)]
        slices = reduce(DataFrame.unionByName, [stored(part.select("doc_id", "text", "shared").mapInPandas(
            _cut_slices, "owner bigint, doc_id bigint, start int, content binary"), "repeat-slices") for part in parts])
        distinct = stored(slices.groupBy("owner", "content").agg(F.min("doc_id").alias("doc_id")), "repeat-distinct", lasting=True)
        placed = stored(slices.select("owner", digest, "doc_id", "start", F.length("content").alias("length")), "repeat-places", lasting=True)
    inner = _spans_of_slices(distinct, block_bytes)
    first = distinct.select("owner", digest, F.col("doc_id").alias("first_id"))
    known = placed.join(first, keys)
    copies = known.where((F.col("doc_id") > F.col("first_id")) & (F.col("length") >= MIN_BYTES)).select(
        "doc_id", F.col("start").alias("low"), (F.col("start") + F.col("length")).alias("high"))
    partial = known.where(F.col("doc_id") == F.col("first_id")).join(inner, keys).select(
        "doc_id", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    return copies.unionByName(partial)


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """What is left of texts without their spans, given as low and high in turn and sorted."""
    rows = []
    for text, found in zip(texts, spans):
        data, kept, end, runs, removed = text.encode("utf-8", "replace"), [], 0, 0, 0
        bounds = found.tolist() if found is not None else []
        for low, high in zip(bounds[::2], bounds[1::2]):
            if high <= end and runs:
                continue
            if low > end or not runs:
                kept.append(data[end:low])
                runs += 1
                removed += high - low
            else:
                removed += high - end
            end = high
        rows.append((len(data), removed, runs, b"".join([*kept, data[end:]])))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_bytes"])


def with_cuts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All columns of ``docs`` and ``cut``, a struct of what ``remove_repeats`` returns for the row."""
    with temporary_tables(docs.sparkSession):
        found = stored(repeated_spans(docs, block_bytes), "repeat-spans", lasting=True)
    spans = found.groupBy("doc_id").agg(
        F.flatten(F.transform(F.sort_array(F.collect_set(F.struct("low", "high"))), lambda s: F.array(s.low, s.high))).alias("_spans"))
    # Were it deterministic, a condition on the result would make Spark cut every text once more.
    cut = F.pandas_udf(_cut, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_bytes binary").asNondeterministic()
    return docs.join(spans, "doc_id", "left").select(
        *[F.col(f"`{c}`") for c in docs.columns], cut(text_or_empty(), F.col("_spans")).alias("cut"))


def remove_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document without the passages that documents with smaller ids have.

    Returns ``doc_id``, ``n_bytes`` (of the whole text in UTF-8), ``n_removed``,
    ``n_spans`` (removed runs) and ``kept_bytes``. Matches never cross documents
    and are judged on the texts as given. Texts under 50 bytes, and rows without
    an id, stay whole. Rows that repeat an id are one document that loses the
    same bytes in each. An empty table gives no rows.
    """
    return with_cuts(docs.select("doc_id", "text"), block_bytes).select("doc_id", "cut.*")
