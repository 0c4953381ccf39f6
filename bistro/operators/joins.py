"""Joins: attaching labels, suffixing clashing names, fixed domains and parent/child totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join(left: DataFrame, right: DataFrame, on: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Keeps every left row and attaches matching right columns (null when unmatched).

    With ``null_safe`` a null key matches a null key, as in pandas merges.
    """
    if not null_safe:
        return left.join(right, on=list(on), how="left")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in on], *[c for c in right.columns if c not in on])
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in on]
    return left.join(r, on=cond, how="left").drop(*[f"__r_{k}" for k in on])


def inner_join(left: DataFrame, right: DataFrame, on: Sequence[str], suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Equi-join; non-key columns present on both sides get the suffixes."""
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lcols = [F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in left.columns]
    rcols = [F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in right.columns]
    return left.select(*lcols).join(right.select(*rcols), on=list(on), how="inner")


def complete_categories(counts: DataFrame, col: str, domain: Sequence, by_domain: Sequence[tuple] = (),
                        by: Sequence[str] = (), value: str = "count") -> DataFrame:
    """Counts over a fixed, ordered domain: absent values get 0, values outside it are dropped.

    ``counts`` holds (by..., col, value). The domain table (the cross product of ``by_domain`` and
    ``domain``) is a literal; it is the preserved side of the join and the counts are looked up
    against it.
    """
    spark = counts.sparkSession
    by = list(by)
    rows = [(*b, d, i) for b in (by_domain or [()]) for i, d in enumerate(domain)]
    schema_types = [counts.schema[c].dataType.simpleString() for c in [*by, col]]
    ddl = ", ".join(f"`{c}` {t}" for c, t in zip([*by, col], schema_types)) + ", _order int"
    dom = spark.createDataFrame(rows, ddl)
    joined = dom.join(counts, on=[*by, col], how="left")
    return joined.select(*by, col, F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value), "_order") \
        .orderBy(*by, "_order").drop("_order")


def child_totals(parents: DataFrame, children: DataFrame, parent_key: str, child_key: str,
                 sums: Sequence[str], counts: dict | None = None) -> DataFrame:
    """Sums (and conditional counts) of child rows per parent; 0 for parents without children.

    Children are aggregated first (partial aggregation before the shuffle), then left-joined to
    the parents, so the join sees one row per parent key.
    """
    aggs = [F.sum(c).cast("long").alias(c) for c in sums]
    aggs += [F.count_if(cond).cast("long").alias(name) for name, cond in (counts or {}).items()]
    per_parent = children.groupBy(F.col(child_key).alias(parent_key)).agg(*aggs)
    joined = parents.join(per_parent, on=parent_key, how="left")
    names = [*sums, *(counts or {}).keys()]
    return joined.withColumns({n: F.coalesce(F.col(n), F.lit(0)).cast("long") for n in names})


def with_global_stats(df: DataFrame, aggs: dict) -> DataFrame:
    """Attaches table-wide scalars (one aggregate row) to every row.

    The aggregate is one row, so it is computed once and applied as literals; no join is needed.
    """
    row = df.agg(*[expr.alias(name) for name, expr in aggs.items()]).first()
    return df.withColumns({name: F.lit(row[name]) for name in aggs})


# Per-group statistics of up to this many groups are broadcast.
MAX_BROADCAST_GROUPS = 100_000


def same_group(df: DataFrame, groups: DataFrame, by: Sequence[str], how: str = "left") -> DataFrame:
    """Joins rows to their group's row in ``groups``; null keys match null keys."""
    renamed = groups.select(*[F.col(k).alias(f"_group{i}") for i, k in enumerate(by)], *[c for c in groups.columns if c not in by])
    match = [F.col(k).eqNullSafe(F.col(f"_group{i}")) for i, k in enumerate(by)]
    return df.join(renamed, match, how).drop(*[f"_group{i}" for i in range(len(by))])


def held_if_few(groups: DataFrame) -> tuple[DataFrame, bool]:
    """The same rows, and whether there are at most ``MAX_BROADCAST_GROUPS``. So few are worked out at once and held by the driver."""
    rows = groups.limit(MAX_BROADCAST_GROUPS + 1).collect()
    few = len(rows) <= MAX_BROADCAST_GROUPS
    return (groups.sparkSession.createDataFrame([tuple(r) for r in rows], groups.schema) if few else groups), few


def with_group_stats(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Adds the columns of ``stats``, which has one row per group, to the group's rows.

    Up to ``MAX_BROADCAST_GROUPS`` groups are broadcast, so rows are not shuffled on a few hot keys.
    More groups than that are joined by a shuffle.
    """
    stats, few = held_if_few(stats)
    return same_group(df, F.broadcast(stats) if few else stats, by)
