"""Standardisation and k-means clustering with several starts.

All starts advance together: one aggregate keyed by start and cluster gives every start's new centres.
The best start (lowest within-cluster sum of squares) is then refined until the assignment is a fixed
point: every row is nearest to the mean of its own cluster. Only centres travel to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bistro.session import cut_lineage

SETTLED = 1e-4  # a start whose centres all move less than this waits for the final refinement


def standardize(df: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """z-scores with the population standard deviation (divisor n); 0 for a constant column."""
    st = df.agg(*[e for c in cols for e in (F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                                             F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}"))]).first()
    out = {}
    for c in cols:
        m, s = st[f"m_{c}"], st[f"s_{c}"]
        out[f"{c}{suffix}"] = F.lit(0.0) if not s else (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
    return df.withColumns(out)


def _sq_dist(cols: Sequence[str], centre: Sequence[float]) -> Column:
    total = F.lit(0.0)
    for c, v in zip(cols, centre):
        d = F.col(c) - F.lit(float(v))
        total = total + d * d
    return total


def nearest(cols: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre (smallest index on ties)."""
    cands = [F.struct(_sq_dist(cols, c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)]
    return (F.least(*cands) if len(cands) > 1 else cands[0]).getField("i")


def lloyd_fixed_point(df: DataFrame, cols: Sequence[str], centres: list[list[float]], max_steps: int = 10_000,
                      label: str = "cluster") -> tuple[DataFrame, list[list[float]]]:
    """Alternates assignment and mean updates until no row changes cluster, in one pass per step.

    An empty cluster keeps its previous centre. Returns the labelled rows and the member means. Labels
    that are still moving after ``max_steps`` raise an error and are never returned.
    """
    before, current = None, [list(c) for c in centres]
    for _ in range(max_steps):
        labelled = df.withColumn(label, nearest(cols, current))
        moved = F.lit(True) if before is None else nearest(cols, before) != F.col(label)
        rows = labelled.groupBy(label).agg(F.count_if(moved).alias("_moved"), *[F.avg(c).alias(c) for c in cols]).collect()
        if not any(r["_moved"] for r in rows):
            return labelled, current
        means = {r[label]: [r[c] for c in cols] for r in rows}
        before, current = current, [means.get(i, c) for i, c in enumerate(current)]
    raise RuntimeError(f"clusters still changed after {max_steps} steps")


def _each_start(df: DataFrame, cols: Sequence[str], starts: dict[int, list[list[float]]]) -> DataFrame:
    """Every row once per start, with the column ``start`` and ``near``: struct(d, i) of the start's nearest
    centre, null if it has none. The centres are data, not code, so every step runs the same compiled code."""
    numbers = lambda centres: ", ".join(f"{float(v)!r}D" for centre in centres for v in centre)
    table = ", ".join(f"struct({s} AS start, CAST(array({numbers(centres)}) AS array<double>) AS centres)" for s, centres in starts.items())
    rows = df.select(*[F.col(c).alias(f"x{j}") for j, c in enumerate(cols)], F.expr(f"inline(array({table}))"))

    def distance(i: int) -> Column:
        away = [F.col(f"x{j}") - F.col("centres")[i * len(cols) + j] for j in range(len(cols))]
        return sum((d * d for d in away), F.lit(0.0))

    # Starts with fewer centres than others have null distances there, which count as infinitely far.
    most = max(map(len, starts.values()))
    cands = [F.struct(F.when(F.size("centres") > i * len(cols), distance(i)).otherwise(F.lit(math.inf)).alias("d"), F.lit(i).alias("i")) for i in range(most)]
    near = F.least(*cands) if most > 1 else cands[0] if most else F.lit(None).cast("struct<d:double,i:int>")
    return rows.select(*[f"x{j}" for j in range(len(cols))], "start", near.alias("near"))


def spread_centres(df: DataFrame, cols: Sequence[str], k: int, seeds: Sequence[int]) -> dict[int, list[list[float]]]:
    """First centres of every start, by k-means++: each is a row drawn with a chance in proportion to its
    squared distance from the centres drawn before. Starts are named by their seeds.

    A row's exponential random number divided by that distance is least for the row drawn, so one
    aggregate draws for all starts. The numbers come from the row's values: reruns agree, and equal
    rows count once. There are fewer than ``k`` centres if there are fewer different rows.
    """
    starts: dict[int, list[list[float]]] = {seed: [] for seed in seeds}
    values = [f"x{j}" for j in range(len(cols))]
    for i in range(k):
        uniform = (F.shiftrightunsigned(F.xxhash64("start", F.lit(i), *values), 11) + F.lit(0.5)) / F.lit(float(2**53))
        away = F.nullif(F.col("near.d"), F.lit(0.0)) if i else F.lit(1.0)
        drawn = _each_start(df, cols, starts).groupBy("start").agg(F.min_by(F.array(*values), -F.log(uniform) / away).alias("row"))
        for r in drawn.where("row IS NOT NULL").collect():
            starts[r["start"]].append(r["row"])
    return starts


def advance_starts(df: DataFrame, cols: Sequence[str], starts: dict[int, list[list[float]]]) -> dict[int, tuple[float, list[list[float]]]]:
    """One step of every start in a single pass: its sum of squared distances and its clusters' means."""
    means = F.array(*[F.avg(f"x{j}") for j in range(len(cols))])
    rows = _each_start(df, cols, starts).groupBy("start", "near.i").agg(F.sum("near.d").alias("cost"), means.alias("mean")).collect()
    out = {}
    for s, centres in starts.items():
        own = {r["i"]: r for r in rows if r["start"] == s}
        out[s] = math.fsum(r["cost"] for r in own.values()), [own[i]["mean"] if i in own else c for i, c in enumerate(centres)]
    return out


def kmeans_segments(df: DataFrame, cols: Sequence[str], k: int = 4, seed: int = 42, n_init: int = 10,
                    max_iter: int = 100, order_by: str | None = None, label: str = "cluster") -> tuple[DataFrame, DataFrame]:
    """Best of ``n_init`` k-means runs (seeds seed, seed + 1, ...) on ``cols``.

    The rows are checkpointed once and every pass serves all runs. Clusters are renumbered by the
    ascending mean of ``order_by`` (default: the first column). Returns the labelled rows and a
    table of centres (cluster, one column per feature); both are empty if ``df`` is.
    """
    df = cut_lineage(df)
    centre_type = ", ".join([f"{label} int"] + [f"`{c}` double" for c in cols])
    if df.isEmpty():
        return df.withColumn(label, F.lit(None).cast("int")), df.sparkSession.createDataFrame([], centre_type)
    starts = spread_centres(df, cols, k, range(seed, seed + n_init))
    costs: dict[int, float] = {}
    moving = dict(starts)
    for _ in range(max_iter):
        for s, (cost, means) in advance_starts(df, cols, moving).items():
            costs[s], starts[s] = cost, means
            if max(map(math.dist, moving[s], means)) < SETTLED:
                del moving[s]
            else:
                moving[s] = means
        if not moving:
            break
    best = min(costs, key=lambda s: (costs[s], s))
    labelled, means = lloyd_fixed_point(df, cols, starts[best], label="_raw")
    key = cols.index(order_by) if order_by else 0
    order = sorted(range(len(means)), key=lambda j: (means[j][key], j))
    renumber = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    out = labelled.withColumn(label, F.element_at(renumber, F.col("_raw")).cast("int")).drop("_raw")
    centre_rows = [(new, *[float(v) for v in means[old]]) for new, old in enumerate(order)]
    return out, df.sparkSession.createDataFrame(centre_rows, centre_type)
