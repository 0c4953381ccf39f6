"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

The trees are fitted on a bounded sample and every vector is then filed under one leaf of each tree.
A query walks all trees at once through one priority queue: it always opens the branch, of any tree,
that it is closest to having taken. The vectors of the leaves it reaches are compared with it exactly.

The walk ends early where the vectors have structure. The k-th nearest vector of the sample is at least
as far as the k-th nearest of all, and nothing behind a cut is nearer than the cut. So once a tree has
no unopened branch within that distance, its opened leaves hold every neighbour, and no other leaf is
read. Otherwise the walk ends at its share of leaves.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from bistro.llm.top_k import SHARD_ROWS, best_per_query, matrix_of, search, usable

TREES = 8
SAMPLE = 16_384
SAMPLE_PER_LEAF = 256
SEARCHED = 0.2
QUERIES_AT_ONCE = 256
ROUNDING = 1e-5  # more than single precision can be wrong by in a squared distance of unit vectors


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt((vectors * vectors).sum(1, keepdims=True)), np.finfo(float).tiny)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


class Forest:
    """Complete trees: node n of a tree has the children 2n + 1 and 2n + 2."""

    def __init__(self, sample: np.ndarray, trees: int, per_leaf: int, seed: int = 5) -> None:
        sample = unit(sample)
        self.sample = sample.astype(np.float32)
        self.depth = max(0, int(np.log2(max(1, len(sample) / per_leaf))))
        self.nodes, self.trees = 2**self.depth - 1, trees
        normals = np.random.default_rng(seed).normal(size=(trees, self.nodes, sample.shape[1]))
        self.normals = normals / np.linalg.norm(normals, axis=2, keepdims=True)
        self.cuts = np.zeros((trees, self.nodes))
        for tree in range(trees):
            node = np.zeros(len(sample), np.int64)
            for n in range(self.nodes):
                side = sample[node == n] @ self.normals[tree, n]
                self.cuts[tree, n] = np.median(side) if len(side) else 0.0
                node[node == n] = 2 * n + 1 + (side > self.cuts[tree, n])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        vectors, node = unit(vectors), np.zeros((len(vectors), self.trees), np.int64)
        for tree in range(self.trees):
            at = node[:, tree]
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", vectors, self.normals[tree, at])
                at = 2 * at + 1 + (side > self.cuts[tree, at])
            node[:, tree] = at - self.nodes
        return node

    def reach(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """A distance, between unit vectors, within which each vector has ``k`` neighbours; its own copy in
        the sample doesn't count."""
        if len(self.sample) <= k:
            return np.full(len(vectors), np.inf)
        vectors, out = unit(vectors).astype(np.float32), [np.empty(0)]
        for at in range(0, len(vectors), QUERIES_AT_ONCE):
            products = vectors[at : at + QUERIES_AT_ONCE] @ self.sample.T
            nearest = np.partition(products, len(self.sample) - k - 1, axis=1)[:, len(self.sample) - k - 1]
            out.append(np.sqrt(np.maximum(0, 2 - 2 * nearest.astype(float)) + ROUNDING))
        return np.concatenate(out)

    def search(self, vectors: np.ndarray, leaves: int, k: int) -> list[list[tuple[int, int]]]:
        """For each vector the (tree, leaf) pairs to look in for its ``k`` nearest: all those within reach in
        one tree, or else the first ``leaves`` of a best-first walk over all trees."""
        sides = np.einsum("qd,tnd->qtn", unit(vectors), self.normals) - self.cuts
        found = []
        for margins, reach in zip(sides.tolist(), self.reach(vectors, k).tolist()):
            # An entry is the largest margin by which the vector is on the other side of a cut.
            queue, seen, unopened = [(0.0, tree, 0) for tree in range(self.trees)], [], [1] * self.trees
            while queue and len(seen) < leaves:
                missed, tree, node = heapq.heappop(queue)
                unopened[tree] -= 1
                while node < self.nodes:
                    margin = margins[tree][node]
                    if max(missed, abs(margin)) <= reach:
                        heapq.heappush(queue, (max(missed, abs(margin)), tree, 2 * node + 1 + (margin <= 0)))
                        unopened[tree] += 1
                    node = 2 * node + 1 + (margin > 0)
                seen.append((tree, node - self.nodes))
                if not unopened[tree]:
                    seen = [place for place in seen if place[0] == tree]
                    break
            found.append(seen)
        return found


def nearest_neighbours(queries: DataFrame, rows: DataFrame, k: int, id_col: str, vector_col: str, trees: int = TREES, searched: float = SEARCHED, sample: int = SAMPLE) -> DataFrame:
    """(query_id, rank, id, score): for each query the ``k`` nearest rows found, all if there are fewer
    to find, score being the exact cosine and ties going to the smaller id.

    ``searched`` is the largest share of all leaves a query opens. Vectors without any structure need about
    a fifth for a recall over 0.95; clustered ones stop long before, with every neighbour found. At most ``sample`` vectors fit the trees.
    Zero vectors, null ones and those that hold a null or non-finite component take no part, nor
    does the row with the query's own id. Leaves that hold many vectors are split over several tasks.
    """
    takes_part = usable(vector_col) & F.exists(vector_col, lambda x: x != 0)
    # Single-precision vectors are moved as such and compared in double precision.
    single = all(isinstance(df.schema[vector_col].dataType.elementType, FloatType) for df in (queries, rows))
    vector = F.col(vector_col).cast("array<float>" if single else "array<double>")
    sides = [df.where(takes_part).select(F.col(id_col).alias("id"), vector.alias("vector")) for df in (queries, rows)]
    drawn = sides[1].orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()
    forest = Forest(matrix_of(drawn["vector"]), trees, SAMPLE_PER_LEAF)
    width = forest.normals.shape[2]
    shared = rows.sparkSession.sparkContext.broadcast(pickle.dumps(forest))
    budget = trees if forest.depth == 0 else max(trees, round(searched * trees * 2**forest.depth))
    place = "array<struct<tree:int,leaf:int>>"
    kind = pa.list_(pa.struct([("tree", pa.int32()), ("leaf", pa.int32())]))

    @F.arrow_udf(place)
    def file_under(vectors: pa.Array) -> pa.Array:
        found = pickle.loads(shared.value).leaves(matrix_of(vectors, width)[:, :width])
        return pa.array([[{"tree": t, "leaf": leaf} for t, leaf in enumerate(row)] for row in found.tolist()], kind)

    @F.arrow_udf(place)
    def look_under(vectors: pa.Array) -> pa.Array:
        found = pickle.loads(shared.value).search(matrix_of(vectors, width)[:, :width], budget, k)
        return pa.array([[{"tree": t, "leaf": leaf} for t, leaf in row] for row in found], kind)

    filed = sides[1].select("id", "vector", F.explode(file_under("vector")).alias("at")).select("id", "vector", "at.*")
    # One row per leaf, of which the sample allows a fixed number.
    sizes = F.broadcast(filed.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards")))
    right = filed.join(sizes, ["tree", "leaf"]).select("tree", "leaf", F.pmod(F.xxhash64("id"), "shards").alias("shard"), "id", "vector")
    left = sides[0].select("id", "vector", F.explode(look_under("vector")).alias("at")).select("id", "vector", "at.*")
    left = left.join(sizes, ["tree", "leaf"]).select("tree", "leaf", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"), "id", "vector")

    def meet(q: pa.Table, r: pa.Table) -> pa.Table:
        return search(q, r, k, cosine, unit)

    keys = ("tree", "leaf", "shard")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, "query_id bigint, id bigint, score double")
    return best_per_query(found.groupBy("query_id", "id").agg(F.max("score").alias("score")), k)
