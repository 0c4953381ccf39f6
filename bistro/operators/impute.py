"""Imputation and recoding.

Statistics are computed by aggregation (one row, or one row per group) and attached to the rows
by a join on the group key or as literals when there is a single row; no row-at-a-time code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bistro.operators.joins import with_group_stats
from bistro.operators.quantiles import quantile_table


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fills nulls per column with a constant (same type as the column)."""
    return df.na.fill({k: v for k, v in values.items() if k in df.columns})


def modes(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Most frequent non-null value per column and group (smallest value on ties): (by..., col...).

    Counted per (group, value) with partial aggregation, then the best value per group is
    picked with ``min_by`` on (-count, value), so no group is ever collected into a list.
    """
    out = None
    for c in cols:
        counts = df.where(F.col(c).isNotNull()).groupBy(*by, c).agg(F.count("*").alias("_n"))
        best = counts.groupBy(*by).agg(
            F.min_by(F.col(c), F.struct((-F.col("_n")).alias("n"), F.col(c).alias("v"))).alias(c))
        out = best if out is None else out.join(best, on=list(by), how="full")
    return out


def mode_values(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Most frequent non-null value of each column over the whole table, smallest on ties."""
    out = {}
    for c in cols:
        counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count("*").alias("_n"))
        row = counts.agg(F.min_by(F.col(c), F.struct((-F.col("_n")).alias("n"), F.col(c).alias("v"))).alias("m")).first()
        out[c] = row["m"]
    return out


def median_values(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Interpolated median of each column over the whole table."""
    rows = quantile_table(df, cols, [0.5], ["median"]).collect()
    found = {r["column_name"]: r["median"] for r in rows}
    return {c: found.get(c) for c in cols}


def _fill_with(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in values.items() if v is not None})


def fill_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fills nulls with the column's own interpolated median (2.5 for 1..4)."""
    return fill_from(df, df, {c: "median" for c in cols})


def fill_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fills nulls with the column's most frequent value, smallest on ties."""
    return fill_from(df, df, {c: "mode" for c in cols})


def fill_from(df: DataFrame, fit_df: DataFrame, strategies: Mapping[str, str]) -> DataFrame:
    """Fills ``df`` with statistics computed on ``fit_df`` (test from train).

    The statistics are one row, so they are collected and applied as literals.
    """
    med = [c for c, s in strategies.items() if s == "median"]
    mod = [c for c, s in strategies.items() if s == "mode"]
    values: dict[str, object] = {}
    if med:
        values.update(median_values(fit_df, med))
    if mod:
        values.update(mode_values(fit_df, mod))
    return _fill_with(df, values)


def fill_group_median(df: DataFrame, col: str, by: Sequence[str], out: str | None = None,
                      flag: str | None = None) -> DataFrame:
    """Fills nulls of ``col`` with the median of its group; null keys form no group.

    The per-group medians are broadcast if groups are few, so no row is shuffled on its key.
    """
    target = out or col
    med = quantile_table(df.na.drop(subset=list(by)), [col], [0.5], ["_group_median"], by).drop("column_name")
    joined = with_group_stats(df, med, by)
    filled = F.coalesce(F.col(col), F.col("_group_median"))
    res = joined.withColumn(target, filled)
    if flag:
        res = res.withColumn(flag, F.col(col).isNull() & F.col("_group_median").isNotNull())
    return res.drop("_group_median")


def presence_flag(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """1 when the value is present (an empty string counts as present), else 0."""
    return df.withColumn(name or f"has_{col.lower()}", F.col(col).isNotNull().cast("int"))


def encode_values(df: DataFrame, col: str, mapping: Mapping[object, int]) -> DataFrame:
    """Replaces values by fixed codes; unmapped values and null become null."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(col, F.try_element_at(m, F.col(col)))


def canonicalize_values(df: DataFrame, col: str, mapping: Mapping[str, str], key=None) -> DataFrame:
    """Looks up a normalised form of the value; unmapped values keep their value."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    k = key if key is not None else F.lower(F.col(col))
    return df.withColumn(col, F.coalesce(F.try_element_at(m, k), F.col(col)))


def nullify_out_of_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Nulls impossible values but keeps the row."""
    return df.withColumn(col, F.when(F.col(col).between(lo, hi), F.col(col)))


def nullify_sentinel(df: DataFrame, col: str, value=0) -> DataFrame:
    """Casts to integer and turns the sentinel value into null."""
    return df.withColumn(col, F.nullif(F.col(col).try_cast("int"), F.lit(value)))
