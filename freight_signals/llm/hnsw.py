"""Approximate nearest neighbours by inner product: one small-world graph per shard.

The vectors of a shard form a hierarchical navigable small-world graph (Malkov
and Yashunin, 2018), kept as flat arrays of neighbour numbers.  Many queries
walk a graph in step with numpy.  Queries are dealt in blocks to all shards and
their results are merged, so no task holds more than one graph and one block.

Each vector gets one more component that makes all of them equally long; with
a zero there, a query ranks them by the original inner product.

How widely a graph must be searched depends on its vectors, so each graph is
asked for the neighbours of a sample of its own vectors and keeps the width
that finds enough of those that brute force finds.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freight_signals.llm.common import stored

NEIGHBOURS = 16
BUILD_WIDTH = 64
SEARCH_WIDTH = 160
RECALL = 0.95
RECALL_SAMPLE = 128
SHARD_VECTORS = 16_384
QUERY_BLOCK = 16_384
STEP_QUERIES = 256


@dataclass
class Graph:
    """Vectors in order of falling level, and for each layer the neighbours of its nodes (-1: none)."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, width: int, layers: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes found for each query and their inner products, nearest first."""
        layers = layers or self.layers
        entry = np.zeros((len(queries), 1), np.int64)
        for links in layers[:0:-1]:
            entry = self._walk(queries, links, entry, 1)[0]
        return self._walk(queries, layers[0], entry, width)

    def _walk(self, queries: np.ndarray, links: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of one layer: expand the nearest node not yet expanded until none is left among the best."""
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(links) + 1), bool)
        # The last column stands for missing neighbours.
        seen[:, -1] = True
        nodes = np.full((len(queries), width), -1)
        near = np.full((len(queries), width), -np.inf, np.float32)
        nodes[:, 0] = entry[:, 0]
        near[:, 0] = np.einsum("qd,qd->q", self.vectors[entry[:, 0]], queries)
        seen[rows, entry[:, 0]] = True
        waiting = near.copy()
        while len(rows):
            best = waiting[rows].argmax(axis=1)
            open_ = waiting[rows, best] > -np.inf
            rows, best = rows[open_], best[open_]
            if not len(rows):
                break
            waiting[rows, best] = -np.inf
            found = links[nodes[rows, best]]
            new = ~seen[rows[:, None], found]
            seen[rows[:, None], found] = True
            products = np.matmul(self.vectors[found], queries[rows][:, :, None])[:, :, 0]
            products[~new] = -np.inf
            all_near = np.hstack([near[rows], products])
            top = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
            near[rows] = np.take_along_axis(all_near, top, 1)
            nodes[rows] = np.take_along_axis(np.hstack([nodes[rows], found]), top, 1)
            waiting[rows] = np.take_along_axis(np.hstack([waiting[rows], products]), top, 1)
        order = np.argsort(-near, axis=1, kind="stable")
        near = np.take_along_axis(near, order, 1)
        return np.where(near > -np.inf, np.take_along_axis(nodes, order, 1), -1), near


def _spread(vectors: np.ndarray, candidates: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Choose up to ``most`` neighbours for each row: near ones that aren't nearer to one already chosen."""
    order = np.argsort(-near, axis=1, kind="stable")
    candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
    points = vectors[candidates]
    between = points @ points.transpose(0, 2, 1)
    chosen = np.zeros(candidates.shape, bool)
    for i in range(candidates.shape[1]):
        crowded = (chosen & (between[:, i] > near[:, i, None])).any(axis=1)
        chosen[:, i] = ~crowded & (near[:, i] > -np.inf) & (chosen.sum(axis=1) < most)
    # Places left over go to the nearest of the others, which keeps every node within reach.
    picked = np.argsort(~chosen, axis=1, kind="stable")[:, :most]
    return np.where(np.take_along_axis(near, picked, 1) > -np.inf, np.take_along_axis(candidates, picked, 1), -1)


def _link(graph: Graph, links: np.ndarray, new: np.ndarray, candidates: np.ndarray, near: np.ndarray) -> None:
    """Link new nodes to chosen candidates, and those back to them, choosing again where a list is full."""
    most = links.shape[1]
    links[new] = _padded(_spread(graph.vectors, candidates, near, most // 2), most)
    sources, targets = np.repeat(new, most), links[new].ravel()
    sources, targets = sources[targets >= 0], targets[targets >= 0]
    products = np.einsum("nd,nd->n", graph.vectors[sources], graph.vectors[targets])
    order = np.lexsort((-products, targets))
    sources, targets = sources[order], targets[order]
    owners, first, counts = np.unique(targets, return_index=True, return_counts=True)
    nth = np.arange(len(targets)) - np.repeat(first, counts)
    back = np.full((len(owners), most), -1)
    fits = nth < most
    back[np.repeat(np.arange(len(owners)), counts)[fits], nth[fits]] = sources[fits]
    both = np.hstack([links[owners], back])
    # A node may already be linked back.
    both.sort(axis=1)
    both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
    near_both = np.matmul(graph.vectors[both], graph.vectors[owners][:, :, None])[:, :, 0]
    near_both[both < 0] = -np.inf
    crowded = (both >= 0).sum(axis=1) > most
    simple = np.take_along_axis(both, np.argsort(-near_both, axis=1, kind="stable")[:, :most], 1)
    links[owners] = simple
    if crowded.any():
        links[owners[crowded]] = _spread(graph.vectors, both[crowded], near_both[crowded], most)


def _padded(chosen: np.ndarray, width: int) -> np.ndarray:
    return np.pad(chosen, ((0, 0), (0, width - chosen.shape[1])), constant_values=-1)


def build_graph(vectors: np.ndarray, seed: int = 5) -> tuple[Graph, np.ndarray]:
    """Graph over ``vectors`` and the row of ``vectors`` that each node stands for.

    Nodes enter in groups that grow with the graph: a group searches what is
    there and sees its own members directly.
    """
    levels = np.sort(np.random.default_rng(seed).geometric(1 - 1 / NEIGHBOURS, len(vectors)) - 1)[::-1]
    rows = np.random.default_rng(seed + 1).permutation(len(vectors))
    lengths = np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64)
    extra = np.sqrt(np.maximum(lengths.max() - lengths, 0))
    ordered = np.hstack([vectors, extra[:, None]]).astype(np.float32)[rows]
    sizes = [int((levels >= level).sum()) for level in range(int(levels[0]) + 1)]
    layers = [np.full((size, NEIGHBOURS * (1 if level else 2)), -1) for level, size in enumerate(sizes)]
    graph = Graph(ordered, layers)
    done = 1
    while done < len(ordered):
        group = np.arange(done, min(len(ordered), done + max(1, min(done, STEP_QUERIES))))
        points = ordered[group]
        own = points @ points.T
        np.fill_diagonal(own, -np.inf)
        entry = np.zeros((len(group), 1), np.int64)
        for level in range(len(layers) - 1, -1, -1):
            nodes, near = graph._walk(points, layers[level], entry, BUILD_WIDTH if level == 0 or group[0] < sizes[level] else 1)
            entry = nodes[:, :1]
            members = group < sizes[level]
            if members.any():
                n = int(members.sum())
                beside = np.argsort(-own[:n, :n], axis=1)[:, :NEIGHBOURS]
                candidates = np.hstack([nodes[:n], group[beside]])
                _link(graph, layers[level], group[:n], candidates, np.hstack([near[:n], np.take_along_axis(own[:n, :n], beside, 1)]))
        done += len(group)
    return graph, rows


def fit_width(graph: Graph, nearest: int) -> int:
    """Search width that finds the share ``RECALL`` of the true ``nearest`` nodes of sampled vectors.

    Doubled until it does; once it covers the whole graph, the search is exhaustive.
    """
    asked = graph.vectors[np.linspace(0, len(graph.vectors) - 1, RECALL_SAMPLE).astype(int)].copy()
    asked[:, -1] = 0
    width = max(SEARCH_WIDTH, 2 * nearest)
    if width < len(graph.vectors):
        # Equally near nodes count as found, whichever of them the search returns.
        last = np.partition(asked @ graph.vectors.T, -nearest, axis=1)[:, -nearest, None]
        slack = 1e-5 * np.abs(last)
        while width < len(graph.vectors) and (graph.search(asked, width)[1][:, :nearest] >= last - slack).mean() < RECALL:
            width *= 2
    return width


def _usable(vector: Column) -> Column:
    """Not null or zero, and all components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, nearest: int) -> DataFrame:
    """One row per shard: its dimension, number and graph.

    Equal vectors share a node that keeps their ``nearest`` + 1 smallest ids;
    more can't appear in one result.  That limit applies before the shuffle.
    """
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
    ranked = dealt.withColumn("nth", F.dense_rank().over(Window.partitionBy("shard", "vector").orderBy("vec_id")))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(group["vector"]).astype(np.float64)
        distinct, node = np.unique(values, axis=0, return_inverse=True)
        graph, rows = build_graph(distinct)
        owners = pd.DataFrame({"node": np.argsort(rows)[node.ravel()], "vec_id": group["vec_id"]}).drop_duplicates().sort_values(["node", "vec_id"])
        packed = io.BytesIO()
        np.savez(packed, *graph.layers, values=distinct[rows], vectors=graph.vectors, ids=owners["vec_id"], nodes=owners["node"],
                 width=fit_width(graph, nearest + 1))
        return pd.DataFrame({"dims": [group["dims"].iloc[0]], "shard": [group["shard"].iloc[0]], "graph": [packed.getvalue()]})

    return ranked.where(F.col("nth") <= nearest + 1).groupBy("dims", "shard").applyInPandas(
        build, "dims int, shard long, graph binary")


def search_graph(packed: bytes, query_ids: np.ndarray, queries: np.ndarray, nearest: int) -> pd.DataFrame:
    """The nearest vectors of one shard for a block of queries, scored in double precision."""
    with np.load(io.BytesIO(packed)) as file:
        graph = Graph(file["vectors"], [file[f"arr_{i}"] for i in range(sum(name.startswith("arr_") for name in file.files))])
        values, ids, nodes, width = file["values"], file["ids"], file["nodes"], int(file["width"])
    first = np.searchsorted(nodes, np.arange(len(values) + 1))
    results = []
    for at in range(0, len(queries), STEP_QUERIES):
        asked = queries[at:at + STEP_QUERIES]
        if len(values) <= width:
            found = np.broadcast_to(np.arange(len(values)), (len(asked), len(values)))
        else:
            found, _ = graph.search(np.hstack([asked, np.zeros((len(asked), 1))]).astype(np.float32), width)
        for query_id, query, near in zip(query_ids[at:at + STEP_QUERIES], asked, found, strict=True):
            score = np.where(near >= 0, (values[near] * query).sum(axis=1), -np.inf)
            top = np.argsort(-score, kind="stable")
            # Ties at the end may go to smaller ids.
            top = top[(score[top] > -np.inf) & (score[top] >= score[top[min(nearest, len(top) - 1)]])]
            counts = first[near[top] + 1] - first[near[top]]
            vec_ids = np.concatenate([ids[first[node]:first[node + 1]] for node in near[top]])
            result = pd.DataFrame({"query_id": query_id, "vec_id": vec_ids, "score": np.repeat(score[top], counts)})
            result = result[result["vec_id"] != query_id]
            results.append(result.iloc[np.lexsort((result["vec_id"], -result["score"]))[:nearest]])
    return pd.concat(results)


def nearest_neighbours(embeddings: DataFrame, is_query: Column, nearest: int = 20) -> DataFrame:
    """The ``nearest`` other vectors with the largest inner product for each query row.

    ``embeddings`` needs ``vec_id`` and ``embedding``; other columns are
    ignored.  Returns query_id, rank (from 1), vec_id and score, ties going to
    the smaller vec_id.  Rows with a null vec_id take no part, nor do vectors
    that are null, empty or zero or hold null or non-finite components.
    Repeated rows count once, and vectors of different lengths are never compared.
    """
    vectors = stored(embeddings.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
        F.size("embedding").alias("dims"), is_query.alias("asks")))
    index = stored(build_index(vectors, nearest))
    queries = vectors.where("asks").select(F.col("vec_id").alias("query_id"), "vector", "dims").dropDuplicates(["query_id", "dims"])
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    # New names, as the graphs themselves meet these rows again below.
    places = index.select(F.col("dims").alias("dims"), F.col("shard").alias("shard"))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).join(places, "dims")
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(graph: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if graph.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        return search_graph(graph["graph"].iloc[0], block["query_id"].to_numpy(), np.stack(block["vector"]), nearest)

    key = ["dims", "shard", "block"]
    found = graphs.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score")
