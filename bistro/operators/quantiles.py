"""Exact and estimated quantiles, by one method whatever the number of values or groups.

The exact form selects by radix. A first pass counts the values of each group by sign and size, in 4,096
cells for each power of two. The next ones count the cells that hold a wanted position in 65,536 parts,
or by value if they have no more rows than that. A double has 52 bits below its power of two, so three
such passes are enough at any size, and mostly one is. Only counts are shuffled, never all values, and
no group is held by one task.

Quantiles interpolate linearly between closest ranks: position ``p x (n - 1)`` in sorted order,
0-based, as pandas and NumPy do by default.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bistro.operators.joins import held_if_few, same_group
from bistro.session import cut_lineage

DEFAULT_ACCURACY = 10_000
PARTS = 65_536


def long_values(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by..., column_name, _x) with the non-null values of ``cols`` as double; NaN counts as missing."""
    by = list(by)
    if len(cols) == 1:
        out = df.select(*by, F.lit(cols[0]).alias("column_name"), F.col(cols[0]).cast("double").alias("_x"))
    else:
        casted = df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols])
        out = casted.unpivot(by, list(cols), "column_name", "_x")
    return out.where(F.col("_x").isNotNull() & ~F.isnan("_x"))


def _cell(x: Column) -> Column:
    """A number that never falls as ``x`` rises, with 4,096 steps from one power of two to the next."""
    size = F.when(F.abs(x) == float("inf"), 2.0**30).otherwise(F.floor(F.log2(F.abs(x)) * 4096) + 2.0**24)
    return F.when(x == 0, 0.0).otherwise(F.signum(x) * size)


def _part(x: Column, low: Column, high: Column, rows: Column) -> Column:
    """``x`` itself in a cell of few rows, else which of ``PARTS`` equal parts of the cell it is in. The
    ends are in different parts, so a cell always shrinks."""
    return F.when(rows <= PARTS, x).otherwise(F.least(F.floor((x - low) / (high - low) * PARTS), F.lit(PARTS - 1)))


def _counted(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds to each cell of (keys..., _digit, _x) its rows, its ends, and how many rows of ``keys`` come before it."""
    counts = cells.groupBy(*keys, "_digit").agg(F.count(F.lit(1)).alias("_rows"), F.min("_x").alias("_from"), F.max("_x").alias("_to"))
    return counts.withColumn("_before", F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_digit")) - F.col("_rows"))


def _settled(targets: DataFrame) -> DataFrame:
    """Worked out once, as the next pass and the result read them: held by the driver if few, else written."""
    held, few = held_if_few(targets)
    return held if few else cut_lineage(targets)


def _exact_quantiles(values: DataFrame, keys: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """(keys..., p, value) of the grouped values ``_x``, which are read in each pass."""
    keys = list(keys)
    counts = _counted(values.withColumn("_digit", _cell(F.col("_x"))), keys)
    counts = counts.withColumn("_n", F.sum("_rows").over(Window.partitionBy(*keys)))

    def neighbours(p: float) -> list[Column]:
        position = F.lit(p) * (F.col("_n") - 1)
        lower, part = F.floor(position), position - F.floor(position)
        return [F.struct(F.lit(p).alias("p"), F.lit(upper).alias("_upper"), part.alias("_between"), (lower + int(upper)).alias("_at")) for upper in (False, True)]

    inside = (F.col("_at") >= F.col("_before")) & (F.col("_at") < F.col("_before") + F.col("_rows"))
    place = [*keys, "p", "_upper", "_between", (F.col("_at") - F.col("_before")).alias("_at"), F.col("_from").alias("_low"), F.col("_to").alias("_high"), F.col("_rows").alias("_in_cell")]
    wanted = F.array(*[n for p in dict.fromkeys(probs) for n in neighbours(p)])
    targets = _settled(counts.select("*", F.inline(wanted)).where(inside).select(*place))
    while not (wide := targets.where("_low < _high")).isEmpty():
        cells, few = held_if_few(wide.select(*keys, "_low", "_high", "_in_cell").distinct())
        held = same_group(values, F.broadcast(cells) if few else cells, keys, "inner").where("_x BETWEEN _low AND _high")
        counts = _counted(held.withColumn("_digit", _part(*map(F.col, ("_x", "_low", "_high", "_in_cell")))), [*keys, "_low"])
        narrower = same_group(wide, counts, [*keys, "_low"], "inner").where(inside).select(*place)
        targets = _settled(targets.where("_low = _high").unionByName(narrower))
    pairs = targets.groupBy(*keys, "p").agg(
        F.max(F.when(~F.col("_upper"), F.col("_low"))).alias("_lower"), F.max(F.when(F.col("_upper"), F.col("_low"))).alias("_next"),
        F.max("_between").alias("_between"))
    between = F.col("_lower") + F.col("_between") * (F.col("_next") - F.col("_lower"))
    return pairs.select(*keys, "p", F.when(F.col("_between") > 0, between).otherwise(F.col("_lower")).alias("value"))


def narrow(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """The few columns that a statistic of several passes needs, written once, so that no pass repeats the
    work behind ``df``."""
    return cut_lineage(df.select(*dict.fromkeys([*by, *cols])))


def quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: Sequence[str] = (),
              exact: bool = True, accuracy: int = DEFAULT_ACCURACY, narrowed: bool = False) -> DataFrame:
    """Quantiles of numeric columns, one row per (by..., column_name, p) with ``value``.

    Groups whose column has no non-null value give no row. ``exact=False`` returns a sketch's values:
    input values whose rank is within ``n / accuracy`` of the target. Exact quantiles read their input
    several times, so they write its columns first, unless it is ``narrowed`` already.
    """
    keys = [*by, "column_name"]
    probs = [float(p) for p in probs]
    if exact:
        return _exact_quantiles(long_values(df if narrowed else narrow(df, cols, by), cols, by), keys, probs)
    values = long_values(df, cols, by)
    levels = F.array(*[F.lit(p) for p in probs])
    estimates = values.groupBy(*keys).agg(F.percentile_approx("_x", levels, accuracy).alias("_q"))
    return estimates.select(*keys, F.inline(F.arrays_zip(levels.alias("p"), F.col("_q").alias("value"))))


def quantiles_with(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: Sequence[str] = (),
                   extra: Mapping[str, Callable[[Column], Column]] | None = None) -> tuple[DataFrame, DataFrame]:
    """``quantiles``, and other aggregates of the same values with one row per (by..., column_name).

    ``extra`` maps output names to functions of the value column (``F.avg``, ``F.stddev_samp`` ...).
    """
    df = narrow(df, cols, by)
    stats = long_values(df, cols, by).groupBy(*by, "column_name").agg(
        *[of(F.col("_x")).alias(name) for name, of in (extra or {}).items()])
    return quantiles(df, cols, probs, by, narrowed=True), stats


def quantile_table(df: DataFrame, cols: Sequence[str], probs: Sequence[float], names: Sequence[str],
                   by: Sequence[str] = (), exact: bool = True, accuracy: int = DEFAULT_ACCURACY,
                   narrowed: bool = False) -> DataFrame:
    """Quantiles in wide form: one row per (by..., column_name) with one column per name."""
    q = quantiles(df, cols, probs, by, exact, accuracy, narrowed)
    keys = [*by, "column_name"]
    return q.groupBy(*keys).agg(*[
        F.max(F.when(F.col("p") == F.lit(float(p)), F.col("value"))).alias(name) for p, name in zip(probs, names)
    ])


def median_by(df: DataFrame, col: str, by: Sequence[str] = (), name: str = "median") -> DataFrame:
    """Interpolated median of one column per group: (by..., name)."""
    return quantile_table(df, [col], [0.5], [name], by).drop("column_name")
