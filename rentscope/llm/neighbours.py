"""Approximate nearest neighbours by largest inner product.

Vectors are dealt to shards of bounded size.  Each shard gets a hierarchical
navigable small-world graph: every layer links a vector to a few near ones in
different directions, and higher layers hold ever fewer vectors, for long
jumps.  Graphs are stored as flat arrays of neighbour numbers.  Queries walk
the graph of every shard, in blocks, and the shards' results are merged.

Equal vectors are stored once with their ids, so that they neither cut off a
part of the graph nor hide one another.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.corpus import read_table, written

NEAREST = 20
QUERY_STEP = 20
SHARD_VECTORS = 20_000
QUERY_BLOCK = 5_000

LINKS = 16
BREADTH = 96
BATCH = 512
# Vectors whose links are followed in one step of a search.
AT_ONCE = 4
NONE = -1


def _search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, breadth: int
            ) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one layer for many queries at once: numbers and likeness, best first."""
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors)), bool)
    found = np.full((len(queries), breadth), NONE)
    likeness = np.full((len(queries), breadth), -np.inf, np.float32)
    found[:, 0], seen[rows, entries] = entries, True
    likeness[:, 0] = np.einsum("qd,qd->q", vectors[entries], queries)
    followed = found == NONE
    while len(rows):
        # The best vectors not followed yet; lists are in order, so these are the first ones.
        next_ones = np.argsort(followed[rows], axis=1, kind="stable")[:, :AT_ONCE]
        fresh = ~followed[rows[:, None], next_ones]
        followed[rows[:, None], next_ones] = True
        reached = np.where(fresh[..., None], links[found[rows[:, None], next_ones]], NONE).reshape(len(rows), -1)
        reached = np.sort(reached, axis=1)
        reached[:, 1:][reached[:, 1:] == reached[:, :-1]] = NONE
        reached[seen[rows[:, None], reached]] = NONE
        at, column = np.nonzero(reached != NONE)
        seen[rows[at], reached[at, column]] = True
        near = np.full(reached.shape, -np.inf, np.float32)
        near[at, column] = np.einsum("pd,pd->p", vectors[reached[at, column]], queries[rows[at]])
        everything = np.concatenate([likeness[rows], near], axis=1)
        best = np.argsort(-everything, axis=1, kind="stable")[:, :breadth]
        take = lambda old, new: np.take_along_axis(np.concatenate([old, new], axis=1), best, 1)
        likeness[rows] = np.take_along_axis(everything, best, 1)
        followed[rows] = take(followed[rows], reached == NONE)
        found[rows] = take(found[rows], reached)
        rows = rows[~followed[rows].all(1)]
    return found, likeness


def _spread(vectors: np.ndarray, near: np.ndarray, likeness: np.ndarray, count: int) -> np.ndarray:
    """From candidates, best first, those nearer to the vector than to any chosen before; then the best of the rest."""
    candidates = vectors[near]
    between = candidates @ candidates.transpose(0, 2, 1)
    chosen = np.zeros(near.shape, bool)
    closest = np.full(near.shape, -np.inf, np.float32)
    for i in range(near.shape[1]):
        chosen[:, i] = (near[:, i] != NONE) & (closest[:, i] < likeness[:, i]) & (chosen.sum(1) < count)
        closest = np.where(chosen[:, i, None], np.maximum(closest, between[:, i]), closest)
    order = np.argsort(np.where(chosen, 0, np.where(near != NONE, 1, 2)), axis=1, kind="stable")[:, :count]
    kept = np.take_along_axis(near, order, 1)
    return np.pad(kept, ((0, 0), (0, count - kept.shape[1])), constant_values=NONE)


def _best_first(near: np.ndarray, likeness: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-likeness, axis=1, kind="stable")[:, :count]
    return np.take_along_axis(near, order, 1), np.take_along_axis(likeness, order, 1)


class Graph:
    """Vectors of one shard, in the order of their layers: a layer holds the first so many of them."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> tuple[Graph, np.ndarray]:
        """The graph, and the old numbers of its vectors."""
        rng = np.random.default_rng(len(vectors))
        level = np.floor(-np.log(1 - rng.random(len(vectors))) / math.log(LINKS)).astype(int)
        order = np.argsort(-level, kind="stable")
        # A last coordinate gives all vectors one length: the largest product is then the nearest vector.
        squares = np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64)
        rest = np.sqrt(np.maximum(squares.max() - squares, 0)).astype(np.float32)
        graph = cls(np.column_stack([vectors, rest])[order], [])
        for floor in range(level.max(), -1, -1):
            graph._add_layer(int((level >= floor).sum()), LINKS if floor else 2 * LINKS)
        return graph, order

    def _add_layer(self, size: int, count: int) -> None:
        links, done = np.full((size, count), NONE), 0
        while done < size:
            new = np.arange(done, min(size, done + BATCH))
            queries = self.vectors[new]
            mates = queries @ queries.T
            np.fill_diagonal(mates, -np.inf)
            near, likeness = np.broadcast_to(new, mates.shape), mates
            if done:
                found, scores = _search(self.vectors[:done], links[:done], queries, self._entries(queries, done), BREADTH)
                near, likeness = np.concatenate([found, near], 1), np.concatenate([scores, likeness], 1)
            near, likeness = _best_first(near, likeness, BREADTH)
            near = np.where(np.isfinite(likeness), near, NONE)
            links[new, :count // 2] = _spread(self.vectors, near, likeness, count // 2)
            done = new[-1] + 1
            self._link_back(links, new)
        self.layers.append(links)

    def _entries(self, queries: np.ndarray, limit: int) -> np.ndarray:
        """For each query a near vector among the first ``limit``, found on the layers above."""
        at = np.zeros(len(queries), int)
        for links in self.layers:
            if len(links) > limit:
                break
            at = _search(self.vectors[:len(links)], links, queries, at, AT_ONCE)[0][:, 0]
        return at

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        """Link the new vectors' neighbours to them; where there are too many links, keep a spread of the nearest."""
        count = links.shape[1]
        source, target = np.repeat(new, count), links[new].reshape(-1)
        source, target = source[target != NONE], target[target != NONE]
        scores = np.einsum("pd,pd->p", self.vectors[source], self.vectors[target])
        order = np.lexsort((-scores, target))
        source, target = source[order], target[order]
        nodes, starts, sizes = np.unique(target, return_index=True, return_counts=True)
        turn = np.arange(len(target)) - np.repeat(starts, sizes)
        kept = turn < count
        incoming = np.full((len(nodes), count), NONE)
        incoming[np.repeat(np.arange(len(nodes)), sizes)[kept], turn[kept]] = source[kept]
        incoming[(incoming[:, :, None] == links[nodes][:, None, :]).any(2)] = NONE
        near = np.concatenate([links[nodes], incoming], 1)
        for i in range(0, len(nodes), BATCH):
            part = near[i:i + BATCH]
            likeness = np.einsum("ncd,nd->nc", self.vectors[part], self.vectors[nodes[i:i + BATCH]])
            part, likeness = _best_first(part, np.where(part == NONE, -np.inf, likeness), part.shape[1])
            crowded = part[:, count] != NONE
            part[crowded, :count] = _spread(self.vectors, part[crowded], likeness[crowded], count)
            links[nodes[i:i + BATCH]] = part[:, :count]

    def nearest(self, queries: np.ndarray, breadth: int = BREADTH) -> np.ndarray:
        """Numbers of about the ``breadth`` nearest vectors of each query, NONE where there are fewer."""
        queries = np.column_stack([queries, np.zeros(len(queries), np.float32)])
        parts = [queries[i:i + BATCH] for i in range(0, len(queries), BATCH)]
        bottom = self.layers[-1]
        entries = [self._entries(part, len(self.vectors) - 1) for part in parts]
        return np.concatenate([_search(self.vectors, bottom, part, at, breadth)[0] for part, at in zip(parts, entries)])


def _matrix(column: pa.ChunkedArray, kind: type = np.float32) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind)
    return values.reshape(len(column), -1)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and embedding, without vectors that are null, empty, zero or hold null or non-finite components."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return (rows.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
            .filter(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))


def build_graphs(rows: DataFrame, nearest: int = NEAREST, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """A row per shard: its vectors, their ids and the layers' neighbour arrays, written to the shared folder.

    Of the ids of equal vectors, the smallest ``nearest`` + 1 are kept: no query can return more.  Vectors of
    different lengths go to different shards.
    """
    order = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = written(rows.distinct().withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= nearest + 1)
                       .groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = max(1, math.ceil(distinct.count() / shard_vectors))

    def build(table: pa.Table) -> pa.Table:
        vectors = _matrix(table["embedding"])
        graph, numbers = Graph.build(vectors)
        return pa.table({"length": [vectors.shape[1]], "shard": table["shard"][:1].cast(pa.int64()),
                         "vectors": [vectors[numbers].tobytes()],
                         "ids": pa.array([table["ids"].take(pa.array(numbers)).to_pylist()], pa.list_(pa.list_(pa.int64()))),
                         "layers": [[layer.astype(np.int32).tobytes() for layer in graph.layers]]})

    placed = distinct.withColumns({"length": F.size("embedding").cast("long"),
                                   "shard": F.pmod(F.xxhash64("embedding"), F.lit(shards))})
    return written(placed.groupBy("length", "shard").applyInArrow(
        build, "length long, shard long, vectors binary, ids array<array<long>>, layers array<binary>"), "graphs")


def _load(row: dict) -> Graph:
    vectors = np.frombuffer(row["vectors"], np.float32).reshape(len(row["ids"]), -1)
    squares = np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64)
    rest = np.sqrt(np.maximum(squares.max() - squares, 0)).astype(np.float32)
    layers = [np.frombuffer(layer, np.int32) for layer in row["layers"]]
    counts = [LINKS] * (len(layers) - 1) + [2 * LINKS]
    return Graph(np.column_stack([vectors, rest]), [x.reshape(-1, n) for x, n in zip(layers, counts)])


def search_graphs(graphs: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """For each query its ``nearest`` vectors but itself: query_id, rank, vec_id and score, the inner product.

    Scores are exact; equal ones are in the order of vec_id.
    """
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    places = graphs.select("length", "shard").toDF("length", "shard")
    dealt = (queries.select(F.col("vec_id").alias("query_id"), "embedding", F.size("embedding").cast("long").alias("length"),
                            F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
             .join(places, "length"))
    copies = graphs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(stored):
            row = stored.to_pylist()[0]
            graph, vectors = _load(row), _matrix(asked["embedding"])
            exact = graph.vectors[:, :-1].astype(np.float64)
            near = graph.nearest(vectors, max(BREADTH, nearest + 1))  # the query itself is among them
            for query, vector, numbers in zip(asked["query_id"].to_pylist(), vectors.astype(np.float64), near):
                numbers = numbers[numbers != NONE]
                scores = (exact[numbers] * vector).sum(1).tolist()
                best = sorted((-score, i) for number, score in zip(numbers, scores) for i in row["ids"][number] if i != query)
                for score, i in best[:nearest]:
                    found["query_id"].append(query)
                    found["vec_id"].append(i)
                    found["score"].append(-score)
        return pa.table([pa.array(found["query_id"], pa.int64()), pa.array(found["vec_id"], pa.int64()),
                         pa.array(found["score"], pa.float64())], names=list(found))

    keys = ["length", "shard", "block"]
    results = dealt.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (results.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding, among all others."""
    rows = usable_vectors(read_table(spark, folder, "embeddings"))
    return search_graphs(build_graphs(rows), rows.filter(F.col("vec_id") % QUERY_STEP == 0).distinct())
