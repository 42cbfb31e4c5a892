"""Byte-level BPE: encoding whole texts to token ids and decoding them.

A text is split into words by the vocabulary's pattern. Each distinct word is
encoded once: starting from single bytes, the neighbouring pieces whose
concatenation has the lowest rank are merged, the leftmost first, until no
concatenation is in the vocabulary. The ids of a text are those of its words in
order. Decoding concatenates the byte strings of the ids.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the vocabulary splits a text: English clitics, then letters, numbers and
#: other signs with at most one blank before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Distinct words that a task remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 200_000
#: Bytes from which a word is merged with a queue.
LONG_WORD = 200


def read_ranks(tokenizer_dir: str | None = None, name: str = VOCABULARY) -> dict[bytes, int]:
    """The vocabulary's byte strings and their ranks, which are also their ids.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Ids of one word."""
    if word in ranks:
        return (ranks[word],)
    if len(word) > LONG_WORD:
        return _merge_long_word(word, ranks)
    known, none = ranks.get, len(ranks)
    parts = [word[i:i + 1] for i in range(len(word))]
    costs = [known(a + b, none) for a, b in zip(parts, parts[1:])]
    while costs and (lowest := min(costs)) < none:
        i = costs.index(lowest)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del costs[i]
        if i:
            costs[i - 1] = known(parts[i - 1] + parts[i], none)
        if i < len(costs):
            costs[i] = known(parts[i] + parts[i + 1], none)
    return tuple([ranks[p] for p in parts])


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The same merges with a queue, in time in proportion to n log n of the length."""
    size = len(word)
    ends = list(range(1, size + 1)) + [size]  # of the piece that starts here; 0 once it is merged away
    before = list(range(-1, size))
    waiting = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapify(waiting)
    while waiting:
        _, start, end = heappop(waiting)
        middle = ends[start]
        if not middle or middle >= size or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        before[end] = start
        if start and (rank := ranks.get(word[before[start]:end])) is not None:
            heappush(waiting, (rank, before[start], end))
        if end < size and (rank := ranks.get(word[start:ends[end]])) is not None:
            heappush(waiting, (rank, start, ends[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start:ends[start]]])
        start = ends[start]
    return tuple(ids)


class Encoder(dict):
    """Encodes texts; as a dictionary, maps the words seen so far to their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self[word] = merge_word(word.encode("utf-8", "replace"), self.ranks)
        return ids

    def encode(self, text: str) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(chain.from_iterable(map(self.__getitem__, self.split(text))), dtype=np.int32)


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of every whole text; none for an empty one."""
    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks)
        for texts in batches:
            found, ends = array("i"), [0]
            for text in texts:
                found.frombytes(encoder.encode(text.as_py() or "").tobytes())
                ends.append(len(found))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(found, np.int32)))

    return ids(text)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that the ids stand for: their pieces, looked up in a literal array
    and joined in hexadecimal."""
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.hex()
    table = F.split(F.lit(",".join(pieces)), ",")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))
