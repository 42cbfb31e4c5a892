"""Near-duplicates among embedding vectors, by small-world graphs.

The vectors are dealt to shards, and each shard gets a hierarchical navigable
small-world graph: every vector is linked to near ones in different directions, upper
layers hold ever fewer vectors, and a search walks from the top layer down towards its
query. Every vector queries every shard. A search follows all links inside the wanted
similarity, so it finds whole groups of near-copies, however large.

Each graph is audited when it is built: from points at the edge of the wanted
similarity of known vectors, the search must find those vectors. The beam, the number
of best vectors that a search keeps in view, doubles until it does. Each pair that a
search finds is verified in double precision. Tasks return counts and the groups that
their links join, never pairs; connected groups then become components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.components import connected_components
from airstate.llm.storage import stored

MIN_COSINE = 0.9
#: Links per vector and layer, and how many times smaller each next layer is.
LINKS = 16
SHRINK = 16
#: Vectors of the top layer at most, where it is not the only one above the bottom.
TOP = 8192
#: Start points of a walk, and how far below the wanted similarity it still follows links.
STARTS = 8
SLACK = 0.05
#: The beam at first, and the share of audited vectors that searches must find.
BEAM = 8
RECALL = 0.98
AUDITED = 512
#: Shards at least, and vectors that one holds at most on average.
MIN_SHARDS = 8
SHARD_VECTORS = 250_000
#: Queries that walk a graph together.
_TOGETHER = 256


def _best(ids: np.ndarray, sims: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` most similar entries of every row, best first."""
    order = np.argsort(-sims, axis=1, kind="stable")[:, :width]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)


def _nearest(sims: np.ndarray, width: int) -> np.ndarray:
    """The columns of the ``width`` highest similarities of every row, in any order."""
    return np.argpartition(-sims, min(width, sims.shape[1]) - 1, axis=1)[:, :width]


def _rows(owner: np.ndarray, ids: np.ndarray, sims: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Entries in order of their owner as a table with one row per owner."""
    counts = np.bincount(owner, minlength=n)
    column = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    table, near = np.full((n, counts.max(initial=0)), -1), np.full((n, counts.max(initial=0)), -np.inf, np.float32)
    table[owner, column], near[owner, column] = ids, sims
    return table, near


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, ids: np.ndarray, beam: int,
          reach: float = np.inf) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Walks one layer from the start points ``ids`` (a row per query). Returns the
    ``beam`` best vectors of each query, and all pairs of query and vector whose
    similarity is ``reach`` or more."""
    size, n = len(links), len(queries)
    seen = np.zeros(n * size, bool)
    query, node = np.repeat(np.arange(n), ids.shape[1]), ids.ravel()
    query, node = query[node >= 0], node[node >= 0]
    best, near, found = np.full((n, beam), -1), np.full((n, beam), -np.inf, np.float32), []
    while len(node):
        codes = np.unique(query * size + node)
        codes = codes[~seen[codes]]
        seen[codes] = True
        query, node = codes // size, codes % size
        sims = np.einsum("ij,ij->i", queries[query], vectors[node])
        within = sims >= reach
        found.append(codes[within])
        more, more_sims = _rows(query, node, sims, n)
        best, near = _best(np.hstack([best, more]), np.hstack([near, more_sims]), beam)
        going = (sims >= reach - SLACK) | (sims >= near[query, -1])
        query, node = np.repeat(query[going], links.shape[1]), links[node[going]].ravel()
        query, node = query[node >= 0], node[node >= 0]
    codes = np.concatenate(found)
    return best, codes // size, codes % size


def _descend(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Start points for the layer below ``layers`` (the top one first)."""
    starts = _nearest(queries @ vectors[:len(layers[0])].T, STARTS)
    for links in layers[1:]:
        starts = _walk(vectors, links, queries, starts, STARTS)[0]
    return starts


def _diverse(vectors: np.ndarray, own: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The links of the vectors ``own`` out of the candidates ``ids``: first those
    nearer to the vector than to any link already taken, then the nearest others."""
    sims = np.where((ids >= 0) & (ids != own[:, None]), np.einsum("id,ijd->ij", vectors[own], vectors[ids]), -np.inf)
    ids, sims = _best(ids, sims, ids.shape[1])
    sims[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
    near = vectors[ids]
    between = near @ near.transpose(0, 2, 1)
    taken = np.zeros(ids.shape, bool)
    for k in range(ids.shape[1]):
        taken[:, k] = np.where(taken, between[:, k], -np.inf).max(axis=1) < sims[:, k]
    order = np.argsort(~taken, axis=1, kind="stable")[:, :LINKS]
    return np.where(np.take_along_axis(sims, order, 1) > -np.inf, np.take_along_axis(ids, order, 1), -1)


def _insert(vectors: np.ndarray, links: np.ndarray, new: np.ndarray, near: np.ndarray) -> None:
    """Links new vectors to the best of the candidates ``near``, in both directions."""
    links[new] = _diverse(vectors, new, near)
    to, back = links[new].ravel(), np.repeat(new, LINKS)
    order = np.argsort(to, kind="stable")
    to, back = to[order], back[order]
    to, back = to[to >= 0], back[to >= 0]
    targets, owner = np.unique(to, return_inverse=True)
    more, sims = _rows(owner, back, np.einsum("ij,ij->i", vectors[to], vectors[back]), len(targets))
    links[targets] = _diverse(vectors, targets, np.hstack([links[targets], _best(more, sims, LINKS)[0]]))


def _with_orphans(links: np.ndarray) -> np.ndarray:
    """The links and two more columns, by which walks also reach vectors that no other
    links to: each vector leads to the first of those nearest to it, and that to the next."""
    orphans = np.flatnonzero(np.bincount(links[links >= 0], minlength=len(links)) == 0)
    orphans = orphans[links[orphans, 0] >= 0]
    orphans = orphans[np.argsort(links[orphans, 0], kind="stable")]
    parents, more = links[orphans, 0], np.full((len(links), 2), -1)
    first = np.append(True, parents[1:] != parents[:-1])[:len(orphans)]
    more[parents[first], 0] = orphans[first]
    more[orphans[:-1][~first[1:]], 1] = orphans[1:][~first[1:]]
    return np.hstack([links, more])


def build_layers(vectors: np.ndarray) -> list[np.ndarray]:
    """The graph of unit vectors in random order: a table of links per layer, the top
    one first. A layer holds the first vectors, ``SHRINK`` times fewer than the one
    below. Vectors that the layer above has are linked first, by comparing them all;
    the others follow in batches, each by a search and a comparison within the batch."""
    sizes = [len(vectors)]
    while sizes[0] > (TOP if len(sizes) > 1 else 256):
        sizes.insert(0, sizes[0] // SHRINK)
    layers: list[np.ndarray] = []
    for size in sizes:
        links, first = np.full((size, LINKS), -1), len(layers[-1]) if layers else size
        for low in [*range(0, first, 1024), *range(first, size, 1024)]:
            new = np.arange(low, min(low + 1024, first if low < first else size))
            among = np.arange(first) if low < first else new
            sims = vectors[new] @ vectors[among].T
            sims[new[:, None] == among] = -np.inf
            near = among[_nearest(sims, 2 * LINKS)]
            if low >= first:
                parts = np.split(vectors[new], range(_TOGETHER, len(new), _TOGETHER))
                known = [_walk(vectors, links[:low], part, _descend(vectors, layers, part), 2 * LINKS)[0] for part in parts]
                near = np.hstack([near, np.vstack(known)])
            _insert(vectors, links, new, near)
        layers.append(_with_orphans(links))
    return layers


def search(vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int,
           min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a query and a vector with about ``min_cosine`` or more, some queries at a time."""
    for i in range(0, len(queries), _TOGETHER):
        part = queries[i:i + _TOGETHER]
        starts = _descend(vectors, layers[:-1], part) if len(layers) > 1 else np.zeros((len(part), 1), np.int64)
        _, query, node = _walk(vectors, layers[-1], part, starts, beam, min_cosine - 1e-4)
        yield query + i, node


def audited_beam(vectors: np.ndarray, layers: list[np.ndarray], min_cosine: float) -> int:
    """The smallest tried beam whose searches find ``RECALL`` of the audited vectors,
    from points that have just ``min_cosine`` with them."""
    draw = np.random.default_rng(1)
    picked = draw.permutation(len(vectors))[:AUDITED]
    away = draw.normal(size=(len(picked), vectors.shape[1]))
    away -= (away * vectors[picked]).sum(axis=1, keepdims=True) * vectors[picked]
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-9)
    points = (min_cosine * vectors[picked] + np.sqrt(max(0.0, 1 - min_cosine**2)) * away).astype(np.float32)
    beam = BEAM
    while beam < len(vectors):
        if sum((node == picked[query]).sum() for query, node in search(vectors, layers, points, beam, min_cosine)) >= RECALL * len(picked):
            break
        beam *= 2
    return beam


def _stacked(column: pd.Series) -> np.ndarray:
    """Vectors as rows of length 1, in double precision."""
    table = np.array(column.tolist(), dtype=np.float64)
    table /= np.abs(table).max(axis=1, keepdims=True)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def _graph(shard: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """The vectors of a shard in the order of its graph, with their links by layer, the bottom one first."""
    shard = shard.sort_values("id").sample(frac=1, random_state=0).reset_index(drop=True)
    vectors = _stacked(shard["vector"]).astype(np.float32)
    layers = build_layers(vectors)
    links = [[layer[i].tolist() for layer in reversed(layers) if i < len(layer)] for i in range(len(shard))]
    return shard.assign(place=range(len(shard)), links=links, beam=audited_beam(vectors, layers, min_cosine))


def _joined(graph: pd.DataFrame, queries: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """For every query with links into the graph, how many vectors it is linked to
    (``links``); for these and the queries, the smallest of a group that the links
    join (``joined``)."""
    if graph.empty or queries.empty:
        return pd.DataFrame({"id": [], "links": [], "joined": []}, dtype="int64")
    graph = graph.sort_values("place")
    vectors, own = _stacked(graph["vector"]), _stacked(queries["vector"])
    depth = max(map(len, graph["links"]))
    layers = [np.array([[*layers[k]] for layers in graph["links"] if len(layers) > k]) for k in reversed(range(depth))]
    ids, copies, asking = graph["id"].to_numpy(), graph["copies"].to_numpy(), queries["id"].to_numpy()
    names, group = np.unique(np.concatenate([ids, asking]), return_inverse=True)
    in_graph, in_queries = group[:len(ids)], group[len(ids):]
    parent, count = np.arange(len(names)), np.zeros(len(names), np.int64)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for query, node in search(vectors.astype(np.float32), layers, own.astype(np.float32), int(graph["beam"].iloc[0]), min_cosine):
        linked = (np.einsum("ij,ij->i", own[query], vectors[node]) >= min_cosine) & (asking[query] != ids[node])
        query, node = in_queries[query[linked]], node[linked]
        np.add.at(count, query, copies[node])
        # Within a query, vectors that already share a root count once.
        for a, b in np.unique(np.stack([query, parent[in_graph[node]]]), axis=1).T.tolist():
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    joined = np.array([root(i) for i in range(len(names))])
    used = (count > 0) | (joined != np.arange(len(names)))
    return pd.DataFrame({"id": names[used], "links": count[used], "joined": names[joined[used]]})


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, min_shards: int = MIN_SHARDS) -> DataFrame:
    """Links and groups of near-duplicates among ``vectors`` (``vec_id``, ``embedding``).

    Two vectors are linked if their cosine is ``min_cosine`` or more. Returns
    ``vec_id``, ``n_links`` (other vectors linked to it), ``component_id`` (smallest
    id that links lead to, its own included) and ``kept`` (true for that vector).
    Vectors that are null, empty or all zero, or hold a null, NaN or infinity, link
    with nothing, and neither do vectors of different lengths. Rows without an id
    link with nothing and have no component. An empty table gives no rows.
    """
    whole = F.col("embedding").cast("array<double>")
    usable = F.exists(whole, lambda x: x != 0) & F.forall(whole, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable & F.col("vec_id").isNotNull(), whole).alias("vector"))
    distinct = stored(rows.where(F.col("vector").isNotNull()).groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors-distinct")
    shards = max(min_shards, distinct.count() // SHARD_VECTORS + 1)
    dealt = distinct.select("id", "copies", "vector", F.size("vector").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    graphs = stored(dealt.groupBy("dims", "shard").applyInPandas(
        lambda shard: _graph(shard, min_cosine),
        "id long, copies long, vector array<double>, dims int, shard long, place int, links array<array<int>>, beam int"), "vectors-graphs")
    asking = dealt.select("id", "vector", "dims", F.col("shard").alias("block"), every.alias("shard"))
    keys = ["dims", "shard", "block"]
    found = stored(graphs.withColumn("block", every).groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInPandas(
        lambda graph, queries: _joined(graph, queries, min_cosine), "id long, links long, joined long"), "vectors-links")

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("id != joined").select(F.col("id").alias("a"), F.col("joined").alias("b")))
    first = distinct.where("copies > 1").select("vector", F.col("id").alias("first_id"), "copies")
    known = rows.join(first, "vector", "left").select("vec_id", F.coalesce("first_id", "vec_id").alias("id"), F.coalesce("copies", F.lit(1)).alias("copies"))
    return known.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), F.col("vec_id").eqNullSafe(F.coalesce("component", "id")).alias("kept"))
