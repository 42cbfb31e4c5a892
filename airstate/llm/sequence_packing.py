"""Packing tokenised documents into training sequences of fixed length.

Documents longer than a sequence are cut into full pieces and one shorter first
piece. Pieces are spread over blocks of bounded size, and each block is packed
on its own: best fit gives a first packing, then a local search exchanges pieces
between underfull sequences, one for one or two for one, or moves them. Every
step makes a fuller sequence fuller at the cost of an emptier one, so the sum of
squared fills rises, until sequences run empty. Only lengths take part; the
tokens stay where they are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.byte_bpe import SPLIT_PATTERN
from airstate.llm.storage import stored
from airstate.llm.text import text_or_empty

SEQUENCE_TOKENS = 1024
#: Ends every document.
END_TOKEN = 2
#: Pieces packed together; a block leaves about one sequence underfull.
BLOCK_PIECES = 20_000
_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item numbers: from the largest item on, each goes to the fullest
    bin that has room for it."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has exactly r left
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        with_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins


def _returns(items: list[int], sizes: np.ndarray) -> np.ndarray:
    """Tokens that a bin can hand back: none, those of one piece, those of two."""
    own = sizes[items]
    first, second = np.triu_indices(len(own), 1)
    return np.concatenate([[0], own, own[first] + own[second]])


def _returned(items: list[int], k: int) -> list[int]:
    """The pieces behind entry ``k`` of what a bin can hand back."""
    if k <= len(items):
        return items[k - 1:k] if k else []
    first, second = np.triu_indices(len(items), 1)
    k -= len(items) + 1
    return [items[first[k]], items[second[k]]]


def local_search(bins: list[list[int]], sizes: np.ndarray, capacity: int, passes: int = 2) -> list[list[int]]:
    """Empty as many bins as exchanges with other underfull bins can, from the
    emptiest bin on. Each pass lets every underfull bin give until no exchange
    raises the sum of squared fills. Stops early at the fewest bins that could
    hold everything."""
    fills = np.array([sizes[b].sum() for b in bins], dtype=np.int64)
    fewest = -(-int(fills.sum()) // capacity)
    bins, left = [list(b) for b in bins], len(bins)
    emptiest = np.argsort(fills, kind="stable")
    emptiest = emptiest[fills[emptiest] < capacity]  # full bins take no part
    returns = {int(i): _returns(bins[i], sizes) for i in emptiest}
    for giver in emptiest.tolist() * passes:
        if left <= fewest:
            break
        while 0 < fills[giver] < capacity:
            takers = emptiest[(fills[emptiest] > 0) & (fills[emptiest] < capacity) & (emptiest != giver)]
            if not len(takers):
                break
            options = [returns[t] for t in takers.tolist()]
            lengths = np.array([len(o) for o in options])
            back = np.concatenate(options)
            most = np.repeat(capacity - fills[takers], lengths)
            least = np.repeat(np.maximum(fills[giver] - fills[takers], 0), lengths)
            best = (0, None, None)
            for size, item in {int(sizes[x]): x for x in bins[giver]}.items():
                gain = size - back
                gain[(gain <= least) | (gain > most)] = 0
                k = int(gain.argmax())
                best = max(best, (int(gain[k]), item, k), key=lambda b: b[0])
            gain, item, k = best
            if not gain:
                break
            ends = np.cumsum(lengths)
            which = int(np.searchsorted(ends, k, side="right"))
            taker = int(takers[which])
            given = _returned(bins[taker], k - int(ends[which] - lengths[which]))
            bins[giver] = [x for x in bins[giver] if x != item] + given
            bins[taker] = [x for x in bins[taker] if x not in given] + [item]
            fills[giver] -= gain
            fills[taker] += gain
            returns[giver], returns[taker] = _returns(bins[giver], sizes), _returns(bins[taker], sizes)
            left -= not bins[giver]
    return [b for b in bins if b]


def document_pieces(docs: DataFrame, ranks: dict[bytes, int], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of every document: its number, the tokens before it, its
    length and the CRC-32 of its ids as little-endian 32-bit integers."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*tokenizer.encode_ordinary(text), END_TOKEN], dtype="<u4")
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text")).mapInPandas(cut, _PIECES)


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there, without
    gaps). An empty text is a piece of one token. Repeated rows are packed each
    on their own, as are rows without an id; an empty table gives no rows.
    """
    pieces = stored(document_pieces(docs, ranks, capacity), "packing-pieces")
    n_blocks = max(1, -(-pieces.count() // BLOCK_PIECES))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        sizes = block["length"].to_numpy()
        bins = local_search(best_fit(sizes, capacity), sizes, capacity)
        order = np.concatenate([np.array(b, dtype=np.int64) for b in bins])
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        packed = block.iloc[order].reset_index(drop=True)
        ends = packed["length"].groupby(number).cumsum()
        packed["sequence_id"] = packed["block"] + number * n_blocks
        packed["offset"] = ends - packed["length"]
        return packed.drop(columns="block").astype({"doc_id": "Int64"})

    blocks = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(n_blocks)))
    return blocks.groupBy("block").applyInPandas(pack, f"{_PIECES}, sequence_id bigint, offset bigint")
