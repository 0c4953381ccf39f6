"""Exact top-k search by inner product, as products of tiles.

Candidates are dealt into shards and queries into blocks, and every block meets every shard once, so
a task holds one of each whatever the size of the tables. There, tiles of both are multiplied; each
tile keeps its best candidates per query, and lists are merged from tile to shard to table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

SHARD_ROWS = 16_384
TILE_QUERIES, TILE_ROWS = 512, 4096
SLACK = 1e-11


def usable(vector: Column | str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def matrix_of(vectors: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows; missing last components are 0."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(flat.offsets.to_numpy())
    width = max(width, int(lengths.max(initial=0)))
    values = flat.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), np.int64 if values.dtype.kind == "i" else np.float64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def inner_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(1)


class TopLists:
    """For each query its best ``k`` candidates so far: highest score first, ties to the smaller id."""

    def __init__(self, k: int, score_type) -> None:
        self.k = k
        self.query, self.id, self.score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_type)

    def merge(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = np.append(self.query, query), np.append(self.id, ids), np.append(self.score, score)
        order = np.lexsort((ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.query, self.id, self.score = query[kept], ids[order][kept], score[order][kept]


def search(queries: pa.Table, rows: pa.Table, k: int, exact: Callable, scaled: Callable = lambda m: m) -> pa.Table:
    """The best ``k`` of ``rows`` for each of ``queries`` (both id, vector), a row's own id excepted.

    Products of tiles of ``scaled`` vectors select; whatever is within rounding of the k-th place is
    scored by ``exact``, which decides.
    """
    left, right = matrix_of(queries["vector"]), matrix_of(rows["vector"])
    left, right = matrix_of(queries["vector"], right.shape[1]), matrix_of(rows["vector"], left.shape[1])
    left_ids, right_ids = queries["id"].to_numpy(), rows["id"].to_numpy()
    left_scaled, right_scaled = scaled(left).astype(np.float64), scaled(right).astype(np.float64)
    found = [pa.table({"query_id": left_ids[:0], "id": right_ids[:0], "score": np.empty(0, left.dtype)})]
    for a in range(0, len(left), TILE_QUERIES):
        part = slice(a, a + TILE_QUERIES)
        best = TopLists(k, left.dtype)
        for b in range(0, len(right), TILE_ROWS):
            scores = left_scaled[part] @ right_scaled[b : b + TILE_ROWS].T
            scores[left_ids[part, None] == right_ids[None, b : b + TILE_ROWS]] = -np.inf
            place = max(0, scores.shape[1] - k)
            least = np.partition(scores, place, axis=1)[:, place : place + 1]
            near = (scores >= least - SLACK * np.abs(least).clip(1)) & (scores > -np.inf) if np.isfinite(least).all() else scores > -np.inf
            q, r = np.nonzero(near)
            best.merge(q, right_ids[b + r], exact(left[a + q], right[b + r]))
        found.append(pa.table({"query_id": left_ids[a + best.query], "id": best.id, "score": best.score}))
    return pa.concat_tables(found)


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, id, score): the k best rows of each query, ranked from 1. Spark cuts the lists
    to k before it shuffles them."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def exact_top_k(queries: DataFrame, rows: DataFrame, k: int, id_col: str, vector_col: str) -> DataFrame:
    """(query_id, rank, id, score): for each query the ``k`` rows of highest inner product, all if there
    are fewer, ties going to the smaller id. Integer vectors give exact integer scores.

    Vectors that are null or hold a null or non-finite component take no part, nor does the row with
    the query's own id.
    """
    whole = isinstance(rows.schema[vector_col].dataType.elementType, IntegralType)
    score_type = "bigint" if whole else "double"
    vector = F.col(vector_col).cast(f"array<{score_type}>")
    sides = [df.where(usable(vector_col)).select(F.col(id_col).alias("id"), vector.alias("vector")) for df in (queries, rows)]
    blocks, shards = (max(1, -(-df.count() // SHARD_ROWS)) for df in sides)
    dealt = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = sides[0].withColumn("block", dealt(blocks, "block")).withColumn("shard", every(shards))
    right = sides[1].withColumn("shard", dealt(shards, "shard")).withColumn("block", every(blocks))

    def meet(q: pa.Table, r: pa.Table) -> pa.Table:
        return search(q, r, k, inner_product)

    keys = ("block", "shard")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, f"query_id bigint, id bigint, score {score_type}")
    return best_per_query(found, k)
