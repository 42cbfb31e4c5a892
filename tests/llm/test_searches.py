"""Lexical search, the conversation tree and near-duplicate vectors against brute
force, on small tables with nulls, empty and repeated rows, ties and extra columns.
All texts, chat turns and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from airstate.llm.conversation_tree import conversation_tree
from airstate.llm.embedding_dedup import _walk, _with_orphans, build_layers, near_vectors, search
from airstate.llm.lexical_search import rank_documents


def terms(text: str | None) -> Counter:
    lower = re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def test_ranks_and_scores_are_those_of_brute_force(spark):
    draw = random.Random(3)
    words = ["".join(draw.choice("abC\u00e9\u00c91") for _ in range(draw.randint(1, 3))) for _ in range(60)]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 40))) for _ in range(150)] + [None, "", "-- !", "\u6771\u4eac_zoo\u00a0x"] * 2
    texts += [texts[0]] * 15
    items = [" ".join(draw.choices(words, k=9)) for _ in range(8)] + [None, "", "zoo Zoo", "absent"]
    docs = spark.createDataFrame([(i, t, i, 0) for i, t in enumerate(texts)] + [(None, "zoo", 0, 0)], "doc_id long, text string, term int, place int")
    asked = spark.createDataFrame([(i, t, 1) for i, t in enumerate(items)], "item_id long, text string, doc_id int")
    held = [(i, c) for i, c in enumerate(map(terms, texts)) if c]
    n_docs, n_terms, df = len(held), sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    expected = []
    for item, text in enumerate(items):
        scores = []
        for doc_id, own in held:
            norm = 25 + 75 * own.total() * n_docs // n_terms
            scores.append((-sum(k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * norm))
                                for t, k in terms(text).items() if t in own), doc_id))
        expected += [(item, k + 1, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:10])]
    assert sorted(map(tuple, rank_documents(docs, asked).collect())) == expected
    assert rank_documents(docs.limit(0), asked).count() == rank_documents(docs, asked.limit(0)).count() == 0


def test_tree_of_conversations(spark):
    rows = [(1, 0, "user", "hello"), (1, 1, "assistant", "yes"), (2, 1, "assistant", "yes"), (2, 0, "user", "hello"), (3, None, "user", "hello"),
            (4, 0, None, None), (5, 0, "user", "hello"), (5, 1, "assistant", "yes"), (5, 2, "user", "more"), (None, 0, "user", "hello")]
    turns = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(i,) for i in (1, 6, None)], "conv_id long")

    def ends(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert sorted(map(tuple, conversation_tree(turns, ids).collect())) == [
        (1, 0, None, 6, 2, 2, 21, ends("6")), (1, 1, 1, 4, 1, 1, 21, ends("3")), (1, 2, 1, 3, 1, 1, 6, ends("1,2")),
        (4, 1, 1, 1, 0, 1, 0, ends("4")), (5, 3, 1, 1, 0, 1, 0, ends("5"))]
    assert conversation_tree(turns.limit(0)).count() == 0


def clusters(seed: int, n: int, group: int) -> np.ndarray:
    """Random vectors, the first ``group`` of them close to one another."""
    draw = np.random.default_rng(seed)
    vectors = draw.normal(size=(n, 24))
    vectors[:group] = vectors[0] + 0.2 * draw.normal(size=(group, 24))
    return vectors


def test_links_and_groups_are_those_of_brute_force(spark):
    table = clusters(1, 500, 120)
    table[200:230] = 2 * table[199]  # scaled and repeated copies
    for k in range(300, 330):  # a chain of neighbours
        table[k + 1] = table[k] + 0.35 * np.linalg.norm(table[k]) / 5 * np.random.default_rng(k).normal(size=24)
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(table))
    while (lower := np.where(linked, group, len(table)).min(axis=1)).tolist() != group.tolist():
        group = lower
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], [1.0, 2.1]]
    rows = [(i, v.tolist(), 1, 1) for i, v in enumerate(table)] + [(1000 + i, v, 1, 1) for i, v in enumerate(odd)] + [(None, [1.0], 1, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int, copies int")
    found = {r.vec_id: tuple(r)[1:] for r in near_vectors(vectors, min_shards=3).collect()}
    assert all(found[i] == (linked[i].sum() - 1, group[i], group[i] == i) for i in range(len(table)))
    assert all(found[1000 + i] == (0, 1000 + i, True) for i in range(6))
    assert found[1006] == (1, 1006, True) and found[1007] == (1, 1006, False) and found[None][:2] == (0, None)
    assert near_vectors(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("group", [1, 900])
def test_searches_find_the_neighbours(group):
    table = clusters(2, 6000, group)
    table[3000:4000] = table[2000:3000] + 0.25 * np.random.default_rng(3).normal(size=(1000, 24))
    table = np.random.default_rng(4).permutation(table / np.linalg.norm(table, axis=1, keepdims=True)).astype(np.float32)
    found = np.zeros((len(table), len(table)), bool)
    for query, node in search(table, build_layers(table), table, 32, 0.9):
        found[query, node] = True
    expected = table @ table.T >= 0.9
    assert (found & expected).sum() > 0.98 * expected.sum() > 7000 * 0.98


def test_walks_reach_vectors_that_no_other_links_to():
    angles = np.array([0, 0.1, 0.2, 0.05, 0.06, 1.5])
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1).astype(np.float32)
    # Nobody links to the fourth and fifth vector, whose nearest is the first.
    links = np.array([[1, 2], [0, 2], [1, 0], [0, 1], [0, 1], [2, 1]])
    _, _, found = _walk(vectors, _with_orphans(links), vectors[:1], np.array([[2]]), 2, 0.9)
    assert sorted(found.tolist()) == [0, 1, 2, 3, 4]
