"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

Vectors are dealt to shards of a fixed target size. Each shard builds one graph:
the bottom layer holds all its vectors, every layer above a sixteenth of the one
below, and a node's neighbours lie in one row of a flat array per layer. A search
descends greedily from the top layer and ends with a beam search at the bottom.
A task loads the graph of its shard once and lets all blocks of queries stream past
it; the shards' nearest rows are merged. Larger shards mean fewer copies of the
queries, so ``shard_rows`` should grow with the memory of a task, at about 1 KB a row
for vectors of 64 parts.

Equal vectors share one node, so a vector that fills a third of the table cannot
crowd out a graph's links. Whole blocks of points are inserted and searched at
once with numpy; points of a block are also compared with each other.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import materialize

SHARD_ROWS = 25_000
QUERY_BLOCK = 1024
#: Links per node in the bottom layer, beam widths for building and searching, shrinkage per layer.
LINKS, BUILD_BEAM, SEARCH_BEAM, SHRINK = 24, 48, 512, 16
SEED = 7


@dataclass
class Graph:
    """Unit vectors, and for each layer (bottom first) every node's neighbours; -1 marks free places."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, beam: int, down_to: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` closest nodes found for each query in layer ``down_to``, closest first, and their cosines."""
        found = np.zeros((len(queries), 1), dtype=np.int64)
        for layer in range(len(self.layers) - 1, down_to, -1):
            found = self._beam(queries, found[:, :1], self.layers[layer], 4)[0]
        return self._beam(queries, found[:, :4], self.layers[down_to], beam)

    def _beam(self, queries: np.ndarray, entry: np.ndarray, links: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(links) + 1), dtype=bool)
        seen[:, -1] = True
        pool = np.full((len(queries), beam), -1)
        near = np.full((len(queries), beam), -np.inf, dtype=np.float32)
        opened = np.ones((len(queries), beam), dtype=bool)
        fresh = entry
        while True:
            seen[rows, fresh] = True
            cosine = np.einsum("qnd,qd->qn", self.vectors[fresh], queries)
            cosine[fresh < 0] = -np.inf
            pool, near = np.concatenate([pool, fresh], axis=1), np.concatenate([near, cosine], axis=1)
            opened = np.concatenate([opened, fresh < 0], axis=1)
            best = np.argsort(-near, axis=1, kind="stable")[:, :beam]
            pool, near, opened = pool[rows, best], near[rows, best], opened[rows, best]
            if opened.all():
                return pool, near
            # Open the two closest nodes of each query that are still unopened.
            order = np.argsort(opened, axis=1, kind="stable")[:, :2]
            nodes = np.where(opened[rows, order], -1, pool[rows, order])
            opened[rows, order] = True
            fresh = np.where(nodes[:, :, None] < 0, -1, links[nodes]).reshape(len(queries), -1)
            fresh = np.where(seen[rows, fresh], -1, fresh)
            fresh = np.sort(fresh, axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1


def build(vectors: np.ndarray) -> Graph:
    """The graph of distinct unit vectors; their order should be random."""
    sizes = [len(vectors)]
    while sizes[-1] > 4 * SHRINK:
        sizes.append(sizes[-1] // SHRINK)
    graph = Graph(vectors, [np.full((size, LINKS), -1) for size in sizes])
    for layer in range(len(sizes) - 1, -1, -1):
        done, links = 1, graph.layers[layer]
        while done < sizes[layer]:
            new = np.arange(done, min(done + max(16, min(done // 2, 1024)), sizes[layer]))
            pool, near = graph.search(vectors[new], BUILD_BEAM, layer)
            among = np.einsum("nd,md->nm", vectors[new], vectors[new])
            np.fill_diagonal(among, -np.inf)
            mates = np.argsort(-among, axis=1)[:, : LINKS // 2]
            pool = np.concatenate([pool, new[mates]], axis=1)
            near = np.concatenate([near, np.take_along_axis(among, mates, axis=1)], axis=1)
            near[pool == new[:, None]] = -np.inf
            links[new] = _choose(vectors, pool, near, LINKS // 2)
            _link_back(vectors, links, new)
            done = int(new[-1]) + 1
    return graph


def _choose(vectors: np.ndarray, pool: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Neighbours for each row of candidates: close ones that are not closer to an
    already chosen neighbour, then the closest of the rest."""
    order = np.argsort(-near, axis=1, kind="stable")[:, : 3 * LINKS]
    pool, near = np.take_along_axis(pool, order, axis=1), np.take_along_axis(near, order, axis=1)
    pool = np.where(np.isfinite(near), pool, -1)
    points = vectors[pool]
    between = np.einsum("qnd,qmd->qnm", points, points)
    chosen = np.zeros(pool.shape, dtype=bool)
    for i in range(pool.shape[1]):
        blocked = (chosen & (between[:, i] > near[:, i, None])).any(axis=1)
        chosen[:, i] = ~blocked & (pool[:, i] >= 0)
    rank = np.argsort(~chosen * 2 + (pool < 0), axis=1, kind="stable")[:, :most]
    out = np.full((len(pool), LINKS), -1)
    out[:, : rank.shape[1]] = np.take_along_axis(pool, rank, axis=1)
    return out


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Add links from the chosen neighbours back to the new nodes, and choose anew where a node has too many."""
    source, target = np.repeat(new, LINKS), links[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
    width = int(counts.max())
    incoming = np.full((len(nodes), width), -1)
    incoming[np.repeat(np.arange(len(nodes)), counts), np.arange(len(target)) - np.repeat(first, counts)] = source
    pool = np.sort(np.concatenate([links[nodes], incoming], axis=1), axis=1)
    pool[:, 1:][pool[:, 1:] == pool[:, :-1]] = -1
    few = (pool >= 0).sum(axis=1) <= LINKS
    links[nodes[few]] = -np.sort(-pool[few], axis=1)[:, :LINKS]
    for at in range(0, (~few).sum(), 512):
        rows = np.flatnonzero(~few)[at : at + 512]
        near = np.einsum("qnd,qd->qn", vectors[pool[rows]], vectors[nodes[rows]])
        near[pool[rows] < 0] = -np.inf
        links[nodes[rows]] = _choose(vectors, pool[rows], near, LINKS)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one; scaling by the largest part first keeps extreme ones finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))).astype(np.float32)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise cosine in double precision."""
    a, b = a / np.abs(a).max(axis=1, keepdims=True), b / np.abs(b).max(axis=1, keepdims=True)
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _index(shard: pd.DataFrame) -> bytes:
    """A shard's graph, distinct original vectors, and each one's ids."""
    vectors = np.array(shard["vector"].tolist(), dtype=np.float64)
    distinct, node = np.unique(vectors, axis=0, return_inverse=True)
    order = np.random.default_rng(SEED).permutation(len(distinct))
    place = np.argsort(order)[node.ravel()]
    members = np.unique(np.stack([place, shard["vec_id"].to_numpy()], axis=1), axis=0)
    starts = np.searchsorted(members[:, 0], np.arange(len(distinct) + 1))
    return pickle.dumps((build(unit(distinct[order])), distinct[order], members[:, 1], starts), protocol=5)


def _nearest(index: tuple, ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of one shard for each query of a block."""
    graph, originals, members, starts = index
    pool, _ = graph.search(unit(queries), max(SEARCH_BEAM, 4 * k))
    row, column = np.nonzero(pool >= 0)
    node = pool[row, column]
    score = cosine(queries[row], originals[node])
    # A node stands for all ids of its vector; the k smallest besides the query's own can matter.
    size = np.minimum(np.diff(starts)[node], k + 1)
    pick = np.repeat(np.arange(len(node)), size)
    ids_found = members[starts[node][pick] + np.arange(len(pick)) - np.repeat(np.cumsum(size) - size, size)]
    found = pd.DataFrame({"query_id": ids[row[pick]], "vec_id": ids_found, "score": score[pick]})
    found = found[found["query_id"] != found["vec_id"]].drop_duplicates(["query_id", "vec_id"])
    return found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` nearest rows by cosine.

    ``is_query`` marks the query rows by their id column. A query's own id is no
    candidate for it. Ties go to the smaller id. Rows with a null id, and vectors
    that are null, empty, zero or hold null or non-finite parts, take no part;
    vectors are compared only with those of the same length. Of repeated ids the
    closest vector counts.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(F.col(id_col).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"), F.size(vector).alias("width"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    rows = materialize(rows, "usable-vectors")
    shards = max(1, round(rows.count() / shard_rows))
    blocks = max(1, -(-rows.where("is_query").count() // QUERY_BLOCK))

    def index(shard: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"width": shard["width"][:1], "shard": shard["shard"][:1], "data": [_index(shard)]})

    def bundle(block: pd.DataFrame) -> pd.DataFrame:
        ids, parts = block["vec_id"].to_numpy(), np.array(block["vector"].tolist(), dtype=np.float64)
        return pd.DataFrame({"width": block["width"][:1], "data": [pickle.dumps((ids, parts), protocol=5)]})

    def search(batches):
        index, place = None, None
        for batch in batches:
            for width, shard, is_block, data in batch.itertuples(index=False):
                if not is_block:
                    index, place = pickle.loads(data), (width, shard)
                elif place == (width, shard):
                    yield _nearest(index, *pickle.loads(data), k)

    graphs = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    graphs = materialize(graphs.groupBy("width", "shard").applyInPandas(index, "width int, shard int, data binary"), "graphs")
    queries = rows.where("is_query").withColumn("block", F.pmod(F.xxhash64(F.lit(SEED), "vec_id"), F.lit(blocks)).cast("int"))
    queries = queries.groupBy("width", "block").applyInPandas(bundle, "width int, data binary")
    sent = queries.select("width", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_block"), "data")
    # A shard's task meets its graph first, then the blocks.
    stream = graphs.select("width", "shard", F.lit(False).alias("is_block"), "data").unionByName(sent)
    stream = stream.repartitionById(shards, F.col("shard")).sortWithinPartitions("width", "is_block")
    found = stream.mapInPandas(search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
