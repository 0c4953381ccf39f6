"""Grouped aggregates and frequency tables.

Every aggregate is a Spark partial + final aggregation; shares over a total use a window over a
small aggregated table, never over raw rows. Money totals are exact decimal sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bistro.functions.numeric import exact_mean, exact_sum
from bistro.session import cut_lineage


def _drop_null_keys(df: DataFrame, by: Sequence[str], dropna: bool) -> DataFrame:
    return df.na.drop(subset=list(by)) if dropna and by else df


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def value_counts(df: DataFrame, col: str, order: str = "count", k: int | None = None, dropna: bool = True,
                 name: str = "count") -> DataFrame:
    """Frequency table ordered by count (ties by value) or by value."""
    counts = _drop_null_keys(df, [col], dropna).groupBy(col).agg(F.count("*").alias(name))
    ordered = counts.orderBy(F.col(name).desc(), F.col(col).asc()) if order == "count" else counts.orderBy(F.col(col).asc())
    return ordered.limit(k) if k else ordered


def value_shares(df: DataFrame, col: str, by: Sequence[str] = (), dropna: bool = True) -> DataFrame:
    """Count and relative frequency of each value, overall or within each group of ``by``."""
    by = list(by)
    counts = _drop_null_keys(df, [*by, col], dropna).groupBy(*by, col).agg(F.count("*").alias("count"))
    if by:
        total = F.sum("count").over(Window.partitionBy(*by))
    else:
        counts = cut_lineage(counts)
        total = F.lit(counts.agg(F.sum("count")).first()[0])
    return counts.withColumn("share", F.col("count") / total)


def cross_counts(df: DataFrame, col: str, hue: str, dropna: bool = True) -> DataFrame:
    """Two-way frequencies."""
    return _drop_null_keys(df, [col, hue], dropna).groupBy(col, hue).agg(F.count("*").alias("count"))


def group_sum(df: DataFrame, by: Sequence[str], cols: Sequence[str], dropna: bool = True) -> DataFrame:
    """Exact sums of one or more measures per group."""
    return _drop_null_keys(df, by, dropna).groupBy(*by).agg(*[exact_sum(c).alias(c) for c in cols])


def group_summary(df: DataFrame, by: Sequence[str], specs: Sequence[tuple[str, str, str]], dropna: bool = True) -> DataFrame:
    """Several aggregates at once; ``specs`` holds (output, function, column) with function one of
    sum, mean, count, min, max, distinct."""
    fns = {
        "sum": exact_sum,
        "mean": exact_mean,
        "count": lambda c: F.count(F.lit(1)) if c == "*" else F.count(c),
        "min": F.min,
        "max": F.max,
        "distinct": F.count_distinct,
    }
    return _drop_null_keys(df, by, dropna).groupBy(*by).agg(*[fns[f](c).alias(o) for o, f, c in specs])


def group_distinct(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Exact distinct counts per group."""
    return df.groupBy(*by).agg(*[F.count_distinct(c).alias(c) for c in cols])


def target_rate(df: DataFrame, target: str) -> DataFrame:
    """Rows with a known 0/1 target and 100 x its mean."""
    known = df.where(F.col(target).isNotNull())
    return known.agg(F.count("*").alias("passengers"), (F.avg(F.col(target).cast("double")) * 100).alias("rate_pct"))


def target_rate_by(df: DataFrame, target: str, by: str) -> DataFrame:
    """Mean of a 0/1 target per group (null groups left out), highest first."""
    known = df.where(F.col(target).isNotNull() & F.col(by).isNotNull())
    out = known.groupBy(by).agg(F.count("*").alias("passengers"), F.avg(F.col(target).cast("double")).alias("rate"))
    return out.orderBy(F.col("rate").desc(), F.col(by).asc())


def share_of_total(df: DataFrame, by: str, col: str, name: str = "total", pct: str = "share_pct") -> DataFrame:
    """Each group's sum and its percentage of the grand total.

    The aggregated table (one row per group) is checkpointed, and the grand total is read from it
    and applied as a literal, so the input is aggregated once.
    """
    sums = cut_lineage(df.groupBy(by).agg(F.sum(F.col(col).cast("decimal(38,10)")).alias("_s")))
    total = sums.agg(F.sum("_s").cast("double")).first()[0]
    return sums.select(by, F.col("_s").cast("double").alias(name),
                       F.try_divide(F.col("_s").cast("double") * 100.0, F.lit(total).cast("double")).alias(pct))


def mean_of_group_sums(df: DataFrame, key: str, col: str) -> DataFrame:
    """Number of groups and the mean of the per-group sums (average order value)."""
    per = df.groupBy(key).agg(F.sum(F.col(col).cast("decimal(38,10)")).alias("_s"))
    return per.agg(F.count("*").alias("groups"),
                   F.try_divide(F.sum("_s").cast("double"), F.count("*").cast("double")).alias("mean"))


def pivot_sum(df: DataFrame, index: str, columns: str, col: str, values: Sequence | None = None) -> DataFrame:
    """Wide sum matrix, empty cells 0; pivot values are discovered with one small distinct query
    when not given, and nulls form no column."""
    vals = list(values) if values is not None else [r[0] for r in df.select(columns).distinct().orderBy(columns).collect()]
    vals = [v for v in vals if v is not None]
    wide = df.groupBy(index).pivot(columns, vals).agg(exact_sum(col)).toDF(index, *map(str, vals))
    return wide.na.fill(0.0, subset=[f"`{v}`" for v in vals])


def long_matrix_sum(df: DataFrame, row: str, column: str, col: str, name: str = "total") -> DataFrame:
    """Sum for every pair of an observed ``row`` value and an observed ``column`` value, 0 for empty
    cells, in long form.

    The grid is the result itself: every row value beside every column value, with the grouped sums
    joined to it. Null values form no row or column.
    """
    base = df.where(F.col(row).isNotNull() & F.col(column).isNotNull())
    grid = base.select(row).distinct().crossJoin(base.select(column).distinct())
    sums = base.groupBy(row, column).agg(exact_sum(col).alias(name))
    return grid.join(sums, [row, column], "left").na.fill(0.0, subset=[name])


def period_sums(df: DataFrame, keys: dict[str, Column], measures: dict[str, Column]) -> DataFrame:
    """Aggregates per derived period keys, e.g. {'month': trunc(ts, 'month')}."""
    return df.groupBy(*[v.alias(k) for k, v in keys.items()]).agg(*[v.alias(k) for k, v in measures.items()])


def conditional_counts(df: DataFrame, by: Sequence[str], conditions: dict[str, Column]) -> DataFrame:
    """Counts of rows meeting each condition per group, in one aggregate."""
    return df.groupBy(*by).agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in conditions.items()])


def first_last(df: DataFrame, by: Sequence[str], order_by: Sequence[str], cols: Sequence[str],
               prefix: tuple[str, str] = ("first_", "last_")) -> DataFrame:
    """Oldest and newest record per group by an explicit ordering, plus the row count.

    ``min_by`` / ``max_by`` over a struct of the ordering keys keep one candidate per group in the
    aggregation buffer, so a hot group costs no more memory than a small one.
    """
    key = F.struct(*[F.col(c) for c in order_by])
    payload = F.struct(*[F.col(c) for c in cols])
    agg = df.groupBy(*by).agg(F.min_by(payload, key).alias("_f"), F.max_by(payload, key).alias("_l"),
                              F.count("*").alias("count"))
    return agg.select(*by, *[F.col(f"_f.{c}").alias(prefix[0] + c) for c in cols],
                      *[F.col(f"_l.{c}").alias(prefix[1] + c) for c in cols], "count")


def monthly_trend(df: DataFrame, ts: str, cols: Sequence[str]) -> DataFrame:
    """Exact sums and the row count per calendar month (first day of the month); empty months are
    absent."""
    month = F.trunc(F.to_date(ts), "month").alias("month")
    return df.groupBy(month).agg(*[exact_sum(c).alias(c) for c in cols], F.count(F.lit(1)).alias("rows")).orderBy("month")


def period_totals(df: DataFrame, ts: str, col: str, grain: str = "quarter") -> DataFrame:
    """Exact sums per year, or per year and quarter."""
    names = ["year", "quarter"] if grain == "quarter" else ["year"]
    keys = [F.year(ts).alias("year"), F.quarter(ts).alias("quarter")][:len(names)]
    return df.groupBy(*keys).agg(exact_sum(col).alias(col)).orderBy(*names)


def month_seasonality(df: DataFrame, ts: str, col: str) -> DataFrame:
    """Sum, count and mean per month of the year, years pooled."""
    return df.groupBy(F.month(ts).alias("month")).agg(
        exact_sum(col).alias("total"), F.count(F.lit(1)).alias("rows"), exact_mean(col).alias("mean")).orderBy("month")


def weekday_seasonality(df: DataFrame, ts: str, col: str) -> DataFrame:
    """Sum per weekday, Monday 0."""
    return df.groupBy(F.weekday(ts).alias("weekday")).agg(exact_sum(col).alias("total")).orderBy("weekday")
