"""Sorting, ranking, top-k, quantile bins and sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bistro.operators.quantiles import quantile_table
from bistro.session import cut_lineage

_POSITION_BITS = 33  # monotonically_increasing_id keeps the record position in the low 33 bits


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in cols]


def sort_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Sorts on one or more keys; plain names sort ascending with nulls last."""
    return df.orderBy(*_order(keys))


def head(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """First ``n`` rows, in ``order_by`` order when given (a top-k, never a full sort)."""
    return (df.orderBy(*_order(order_by)) if order_by else df).limit(n)


def rank_first(df: DataFrame, order_by: Sequence[str | Column], rank_col: str = "rank",
               partitions: int | None = None) -> DataFrame:
    """Ranks rows 1..n in ``order_by`` order, which must be a total order (end with a unique key).

    A global ``row_number`` would pull every row into one task. Instead rows are range-partitioned
    on the sort key (boundaries sampled from the data, so skew in the leading key is split),
    sorted within partitions, numbered by position and shifted by the sizes of earlier partitions.
    The numbered rows are checkpointed so the partition sizes and the final numbers come from the
    same materialised data.
    """
    spark = df.sparkSession
    order = _order(order_by)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    numbered = cut_lineage(numbered)
    sizes = {r["_pid"]: r["_cnt"] for r in numbered.groupBy("_pid").agg(F.count("*").alias("_cnt")).collect()}
    offsets, total = [], 0
    for pid in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(pid, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]).cast("array<bigint>"), F.col("_pid") + 1)
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _POSITION_BITS)
    return numbered.withColumn(rank_col, (offset + position + 1).cast("long")).drop("_pid", "_mid")


def quantile_edges(df: DataFrame, col: str, q: int = 4, by: Sequence[str] = ()) -> DataFrame:
    """The q - 1 inner quantile edges of ``col`` (interpolated), one row per group: e1..e{q-1}."""
    probs = [i / q for i in range(1, q)]
    return quantile_table(df, [col], probs, [f"e{i}" for i in range(1, q)], by).drop("column_name")


def bin_by_edges(value: str | Column, edges: Sequence[str | Column]) -> Column:
    """1 + number of edges strictly below the value: right-closed bins, minimum in bin 1,
    equal values in one bin, a collapsed bin left empty. Null stays null."""
    v = F.col(value) if isinstance(value, str) else value
    below = [F.when(v > (F.col(e) if isinstance(e, str) else e), 1).otherwise(0) for e in edges]
    total = below[0]
    for b in below[1:]:
        total = total + b
    return F.when(v.isNotNull(), (F.lit(1) + total).cast("int"))


def quantile_bucket(df: DataFrame, col: str, q: int = 4, out: str | None = None) -> DataFrame:
    """Bins ``col`` at its interpolated quantiles (not ``ntile``: equal values share a bin)."""
    edges = quantile_edges(df, col, q).first()
    if edges is None:  # no value at all
        return df.withColumn(out or f"{col}_bin", F.lit(None).cast("int"))
    cols = [F.lit(edges[f"e{i}"]) for i in range(1, q)]
    return df.withColumn(out or f"{col}_bin", bin_by_edges(col, cols))


def top_groups(df: DataFrame, by: Sequence[str], metric: str, n: int = 10, name: str = "total") -> DataFrame:
    """The ``n`` groups with the largest sums of ``metric``, ties by key ascending."""
    agg = df.groupBy(*by).agg(F.sum(metric).alias(name))
    return agg.orderBy(F.col(name).desc_nulls_last(), *[F.col(b).asc_nulls_last() for b in by]).limit(n)


def top_rows(df: DataFrame, col: str, n: int, key: str) -> DataFrame:
    """The ``n`` rows with the largest ``col``, ties by ``key`` ascending; nulls never picked."""
    return df.where(F.col(col).isNotNull()).orderBy(F.col(col).desc(), F.col(key).asc()).limit(n)


def ranked_top(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Top ``n`` rows by ``order`` with their rank 1..n.

    The top-k is taken first (each task keeps only its ``n`` best rows), so the numbering window
    only ever sees ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, ranked 1..n within the group.

    Spark plans the rank filter as a per-partition group limit before the shuffle, so each task
    sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def argmax_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """The row with the largest ``value``, ties by the smaller ``key``."""
    return df.orderBy(F.col(value).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(1)


def sample_rows(df: DataFrame, n: int, key: str | Sequence[str], seed: int = 42) -> DataFrame:
    """A repeatable sample of min(n, rows) rows without replacement.

    Rows are ordered by a hash of the seed and the row's key, so the same input and seed pick the
    same rows whatever the partitioning, and every row has a chance.
    """
    keys = [key] if isinstance(key, str) else list(key)
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return df.withColumn("_h", h).orderBy("_h", *keys).limit(n).drop("_h")
