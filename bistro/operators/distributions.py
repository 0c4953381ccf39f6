"""Distributions: correlation, histograms, kernel density, box-plot numbers and split comparison.

These are the tables behind charts. Only scalars (min, max, counts, standard deviation) reach
the driver; bins, grids and sums are Spark aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bistro.operators.joins import with_group_stats
from bistro.operators.quantiles import narrow, quantile_table
from bistro.session import cut_lineage

# The density's series: cells per bandwidth, terms, and the distance in bandwidths at which exp(-t^2 / 2) is zero.
CELLS_PER_BANDWIDTH = 8
KERNEL_TERMS = 24
KERNEL_REACH = 39


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns (diagonal included), each pair over the rows
    where both values are present; null when either side is constant there or fewer than two
    rows remain. Every row is unfolded into its unordered pairs, so that one short aggregate serves them
    all, however many columns there are."""
    x = [F.col(c).cast("double") for c in cols]
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    each = F.array(*[F.struct(F.lit(k).alias("pair"), x[i].alias("a"), x[j].alias("b")) for k, (i, j) in enumerate(pairs)])
    stats = df.select(F.inline(each)).where("a IS NOT NULL AND b IS NOT NULL").groupBy("pair").agg(
        F.count("*").alias("n"), F.regr_sxy("b", "a").alias("sxy"), F.regr_sxx("b", "a").alias("sxx"), F.regr_syy("b", "a").alias("syy"))
    r = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    r = F.when(F.col("pair").isin([k for k, (i, j) in enumerate(pairs) if i == j]), F.lit(1.0)).otherwise(r)
    varied = stats.where("n >= 2 AND sxx > 0 AND syy > 0").select("pair", r.alias("r"))
    found = varied.agg(*[F.max(F.when(F.col("pair") == k, F.col("r"))).alias(f"r{k}") for k in range(len(pairs))])
    rows = [F.struct(F.lit(cols[a]).alias("col_a"), F.lit(cols[b]).alias("col_b"), F.col(f"r{k}").alias("r"))
            for k, (i, j) in enumerate(pairs) for a, b in dict.fromkeys([(i, j), (j, i)])]
    return found.select(F.inline(F.array(*rows)))


def bin_edges(lo: float, hi: float, bins: int) -> tuple[float, float, float]:
    """(first edge, last edge, width) of equal-width bins; a zero range is widened by 0.5 each way."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi, (hi - lo) / bins


def bin_index(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin 1..bins of x on equal-width edges lo + i x width; bins are [lower, upper), the last also
    holds the maximum. The first guess from the division is corrected against the edges, so a
    value sitting on an edge lands in the bin that edge opens."""
    width = (hi - lo) / bins
    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(1)), F.lit(bins))
    lower = F.lit(lo) + (guess - 1) * F.lit(width)
    upper = F.when(guess == bins, F.lit(hi)).otherwise(F.lit(lo) + guess * F.lit(width))
    down = F.when((x < lower) & (guess > 1), guess - 1)
    up = F.when((x >= upper) & (guess < bins), guess + 1)
    return F.coalesce(down, up, guess)


def _bins_frame(spark, lo: float, hi: float, width: float, bins: int) -> DataFrame:
    b = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return b.select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"))


def value_bounds(df: DataFrame, col: str) -> tuple[float | None, float | None, int]:
    """(min, max, count) of the non-null, non-NaN values of a column."""
    x = F.col(col).cast("double")
    r = df.where(x.isNotNull() & ~F.isnan(x)).agg(F.min(x), F.max(x), F.count(x)).first()
    return r[0], r[1], r[2]


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram from min to max of the non-null values, empty bins kept with 0."""
    lo, hi, n = value_bounds(df, col)
    spark = df.sparkSession
    if n == 0:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi, width = bin_edges(lo, hi, bins)
    x = F.col(col).cast("double")
    counts = df.where(x.isNotNull() & ~F.isnan(x)).groupBy(bin_index(x, lo, hi, bins).alias("bin")).agg(F.count("*").alias("count"))
    frame = _bins_frame(spark, lo, hi, width, bins)
    return frame.join(counts, on="bin", how="left").select("bin", "lower", "upper",
                                                           F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def whole_number_histograms(values: DataFrame, bins: int = 30) -> DataFrame:
    """(measure, bin, lower, upper, count) of the whole numbers ``value`` of each ``measure``, in bins of equal
    width from its smallest to its largest one; nulls are left out.

    Bins are worked out in whole numbers, so a value on an edge is always in the bin above. One pass
    counts the distinct values of all measures; the rest reads these counts.
    """
    counts = values.where(F.col("value").isNotNull()).groupBy("measure", "value").agg(F.count("*").alias("_rows"))
    # Twice the edges, as those of a single value are half numbers.
    ends = counts.groupBy("measure").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    one = (F.col("_min") == F.col("_max")).cast("long")
    ends = ends.select("measure", (2 * F.col("_min") - one).alias("_low"), (2 * F.col("_max") + one).alias("_high"))
    place = F.least(F.expr(f"(2 * value - _low) * {bins} div (_high - _low) + 1"), F.lit(bins)).cast("int")
    filled = counts.join(ends, "measure").groupBy("measure", place.alias("bin")).agg(F.sum("_rows").alias("count"))
    edge = lambda n: (F.col("_low") * bins + n * (F.col("_high") - F.col("_low"))) / (2.0 * bins)
    frame = ends.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    frame = frame.select("measure", "bin", edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"))
    return frame.join(filled, ["measure", "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)))


def grouped_histogram(df: DataFrame, col: str, by: Sequence[str], bins: int = 30) -> DataFrame:
    """Per-group counts on edges shared by all groups; every group gets every bin (0 when empty).

    The (group, bin) grid is made by exploding the bin numbers on each group's row.
    """
    by = list(by)
    x = F.col(col).cast("double")
    base = df.where(x.isNotNull() & ~F.isnan(x))
    lo, hi, n = value_bounds(base, col)
    if n == 0:
        return df.sparkSession.createDataFrame([], ", ".join([f"`{b}` {df.schema[b].dataType.simpleString()}" for b in by]
                                                              + ["bin int", "lower double", "upper double", "count bigint"]))
    lo, hi, width = bin_edges(lo, hi, bins)
    counts = base.groupBy(*by, bin_index(x, lo, hi, bins).alias("bin")).agg(F.count("*").alias("count"))
    grid = base.select(*by).distinct().select(*by, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.withColumns({
        "lower": F.lit(lo) + (F.col("bin") - 1) * F.lit(width),
        "upper": F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)),
    })
    cond = [grid[b].eqNullSafe(counts[b]) for b in by] + [grid["bin"] == counts["bin"]]
    out = grid.join(counts, on=cond, how="left")
    return out.select(*[grid[b] for b in by], grid["bin"], "lower", "upper",
                      F.coalesce(counts["count"], F.lit(0)).cast("long").alias("count"))


def density_curve(df: DataFrame, col: str, points: int = 200, hist_bins: int = 30) -> DataFrame:
    """Gaussian kernel density on a grid of ``points`` from min to max, bandwidth s x n^(-1/5) with
    s the sample standard deviation, and the curve scaled by n x (max - min) / hist_bins to overlay
    a histogram. Null when n < 2 or s = 0.

    A fast Gauss transform: values in a cell a fraction of the bandwidth wide are summed up as moments
    around its middle, and the grid is worked out from the cells alone. With u a value's and t a grid
    point's distance from the middle in bandwidths, exp(-(t - u)^2 / 2) is exp(-t^2 / 2) exp(-u^2 / 2)
    times the series of exp(t u). As |t u| stays below 2.5, the terms left out are less than 1e-12 of
    the value, in the thinnest tail too; beyond ``KERNEL_REACH`` the kernel is zero in double precision.
    """
    x = F.col(col).cast("double")
    base = df.where(x.isNotNull() & ~F.isnan(x)).select(x.alias("v"))
    st = base.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    spark = df.sparkSession
    grid = spark.range(0, points).select(F.col("id").cast("int").alias("k"))
    if not n or n < 2 or s is None or s == 0:
        return grid.select("k", F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("density"),
                           F.lit(None).cast("double").alias("scaled"))
    h = s * n ** (-1 / 5)
    width, step = h / CELLS_PER_BANDWIDTH, (hi - lo) / (points - 1)
    cell = F.floor((F.col("v") - F.lit(lo)) / F.lit(width))
    middle = F.lit(lo) + (F.col("cell") + 0.5) * F.lit(width)
    values = base.select("v", cell.alias("cell")).select("cell", ((F.col("v") - middle) / F.lit(h)).alias("u"))
    values = values.withColumn("e", F.exp(-F.col("u") * F.col("u") / 2))
    cells = values.groupBy("cell").agg(*[F.sum(F.col("e") * F.pow("u", F.lit(j))).alias(f"m{j}") for j in range(KERNEL_TERMS)])

    place = lambda reach: F.least(F.greatest(F.floor((middle - F.lit(lo) + F.lit(reach * h)) / F.lit(step)), F.lit(0)), F.lit(points - 1))
    near = cells.withColumn("k", F.explode(F.sequence(place(-KERNEL_REACH), place(KERNEL_REACH))))
    xk = F.lit(lo) + F.col("k") * F.lit(hi - lo) / F.lit(points - 1)
    near = near.withColumn("t", (xk - middle) / F.lit(h))
    series = F.col(f"m{KERNEL_TERMS - 1}")
    for j in range(KERNEL_TERMS - 1, 0, -1):
        series = F.col(f"m{j - 1}") + series * F.col("t") / j
    kern = near.groupBy(F.col("k").cast("int").alias("k")).agg(F.sum(F.exp(-F.col("t") * F.col("t") / 2) * series).alias("_s"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    scale = n * (hi - lo) / hist_bins
    out = grid.join(kern, on="k", how="left")
    dens = F.coalesce(F.col("_s"), F.lit(0.0)) * F.lit(norm)
    return out.select("k", xk.alias("x"), dens.alias("density"),
                      (dens * F.lit(scale)).alias("scaled"))


def box_stats(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR of the box, and outlier counts per group.

    The per-group quartiles are broadcast to the rows if groups are few, then one aggregate finds the
    whiskers and counts the outliers. ``df`` is worked out once.
    """
    by = list(by)
    df = narrow(df, [col], by)
    q = quantile_table(df, [col], [0.25, 0.5, 0.75], ["q1", "median", "q3"], by, narrowed=True).drop("column_name")
    x = F.col(col).cast("double")
    vals = df.where(x.isNotNull() & ~F.isnan(x))
    if by:
        joined = with_group_stats(vals, q, by)
    else:
        r = q.first()
        if r is None:
            return df.sparkSession.createDataFrame([], "q1 double, median double, q3 double, whisker_low double, "
                                                       "whisker_high double, outliers bigint")
        joined = vals.withColumns({k: F.lit(r[k]) for k in ("q1", "median", "q3")})
    iqr = F.col("q3") - F.col("q1")
    lo_f, hi_f = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    agg = joined.groupBy(*by, "q1", "median", "q3").agg(
        F.min(F.when(x >= lo_f, x)).alias("whisker_low"), F.max(F.when(x <= hi_f, x)).alias("whisker_high"),
        F.count_if((x < lo_f) | (x > hi_f)).alias("outliers"))
    return agg.select(*by, "q1", "median", "q3", "whisker_low", "whisker_high", F.col("outliers").cast("long"))


def compare_distributions(df: DataFrame, split: str, numeric: Sequence[str], categorical: Sequence[str],
                          bins: int = 30) -> DataFrame:
    """Split against split, column by column: numeric columns on bins shared by both splits,
    categorical columns by value; share = count / non-null values of that column in that split.

    ``df`` is read twice however many columns there are: once for the ends of the bins, once to count
    all columns' buckets together.
    """
    given = {}
    for c in numeric:
        x = F.col(c).cast("double")
        given[c] = F.when(~F.isnan(x), x)
    ends = df.agg(F.count("*"), *[end(x) for x in given.values() for end in (F.min, F.max)]).first()[1:]
    buckets = {c: F.col(c).cast("string") for c in categorical}
    for i, (c, x) in enumerate(given.items()):
        if ends[2 * i] is not None:
            lo, hi, _ = bin_edges(ends[2 * i], ends[2 * i + 1], bins)
            buckets[c] = F.when(x.isNotNull(), bin_index(x, lo, hi, bins)).cast("string")
    pieces = [F.struct(F.lit(c).alias("column_name"), b.alias("bucket")) for c, b in buckets.items()]
    pieces = pieces or [F.struct(F.lit("").alias("column_name"), F.lit(None).cast("string").alias("bucket"))]
    keys = ["column_name", split, "bucket"]
    counts = df.select(split, F.inline(F.array(*pieces))).where("bucket IS NOT NULL").groupBy(*keys).agg(F.count("*").alias("count"))
    counts = cut_lineage(counts)
    totals = counts.groupBy("column_name", split).agg(F.sum("count").alias("_t"))
    number = F.explode(F.sequence(F.lit(1), F.lit(bins)).cast("array<string>"))
    empty = totals.where(F.col("column_name").isin(*given)).select("column_name", split, number.alias("bucket"), F.lit(0).alias("count"))
    out = counts.unionByName(empty).groupBy(*keys).agg(F.sum("count").alias("count"))
    return out.join(totals, on=["column_name", split], how="inner").select(
        "column_name", split, "bucket", "count", F.try_divide(F.col("count").cast("double"), F.col("_t")).alias("share"))
