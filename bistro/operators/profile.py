"""Table profiles: one row per column, computed with a fixed number of scans however wide the table.

Per-column statistics are evaluated side by side in one aggregate and turned into rows with
``inline``; value frequencies go through one ``unpivot`` into (column_name, value) pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bistro.functions.text import PADDED_PLAIN_NUMBER, strip_lower
from bistro.operators.columns import columns_of_kind
from bistro.operators.quantiles import narrow, quantile_table, quantiles_with
from bistro.operators.ranking import top_per_group


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def table_overview(df: DataFrame) -> DataFrame:
    """Per column in table order: position, name, SQL type, non-null count, plus the table's row and
    column counts on every row."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(_c(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_nn{i}").alias("non_null_count"))
            for i, f in enumerate(df.schema.fields)]
    return agg.select(F.inline(F.array(*rows)), F.col("_rows").alias("row_count"),
                      F.lit(len(df.columns)).alias("column_count"))


def null_profile(df: DataFrame, only_missing: bool = False) -> DataFrame:
    """Null count and percentage per column (empty text is not null), worst first; ``only_missing``
    keeps the columns with at least one null."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_c(c).isNull()).alias(f"_nc{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_nc{i}").alias("null_count")) for i, c in enumerate(df.columns)]
    out = agg.select("_rows", F.inline(F.array(*rows)))
    pct = F.round(F.try_divide(F.col("null_count") * 100.0, F.col("_rows")), 2)
    if only_missing:
        out = out.where(F.col("null_count") > 0)
    return out.select("column_name", "null_count", pct.alias("null_pct")).orderBy(
        F.col("null_count").desc(), F.col("column_name").asc())


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each numeric column.

    Booleans are not numeric; NaN counts as missing. All statistics are null for a column
    without values, std is null below two values. ``df`` is worked out once.
    """
    cols = list(cols) if cols is not None else columns_of_kind(df, "numeric")
    if not cols:
        raise ValueError("no numeric columns")
    extra = {"count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    long, stats = quantiles_with(df, cols, [0.25, 0.5, 0.75], extra=extra)
    quart = long.groupBy("column_name").agg(*[
        F.max(F.when(F.col("p") == p, F.col("value"))).alias(n) for p, n in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    base = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    joined = base.join(stats, on="column_name", how="left").join(quart, on="column_name", how="left")
    return joined.select("column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "mean", "std",
                         "min", "q25", "q50", "q75", "max")


def describe_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, distinct count, commonest value (smallest on ties) and its frequency per text column."""
    long = df.select(*[_c(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "value") \
        .where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count("*").alias("_f"))
    per = counts.groupBy("column_name").agg(
        F.sum("_f").alias("count"), F.count("*").alias("unique"),
        F.min_by(F.struct(F.col("value"), F.col("_f")), F.struct((-F.col("_f")).alias("n"), F.col("value").alias("v"))).alias("_top"),
    )
    base = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = base.join(per, on="column_name", how="left")
    return out.select("column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                      F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
                      F.col("_top.value").alias("top"), F.col("_top._f").alias("freq"))


def describe_all(df: DataFrame) -> DataFrame:
    """Numeric statistics for number columns and distinct/top/freq for text columns, one row each."""
    num = columns_of_kind(df, "numeric")
    txt = [c for c in df.columns if c not in num]
    parts = []
    if num:
        parts.append(describe_numeric(df, num).select(
            "column_name", "count", F.lit(None).cast("long").alias("unique"), F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("long").alias("freq"), "mean", "std", "min", "q25", "q50", "q75", "max"))
    if txt:
        t = describe_text(df, txt)
        parts.append(t.select("column_name", "count", "unique", "top", "freq",
                              *[F.lit(None).cast("double").alias(n) for n in ("mean", "std", "min", "q25", "q50", "q75", "max")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_count(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Rows, distinct rows (nulls equal) and rows beyond the first copy of each. If rows that are equal in
    ``key`` are copies of one row, only these columns are read."""
    per_row = df.groupBy(*[_c(c) for c in key or df.columns]).agg(F.count("*").alias("_n"))
    agg = per_row.agg(F.sum("_n").alias("row_count"), F.count("*").alias("distinct_rows"))
    return agg.select(F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                      F.col("distinct_rows").cast("long").alias("distinct_rows"),
                      (F.coalesce("row_count", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("duplicate_rows"))


def cardinality(df: DataFrame, cols: Sequence[str] | None = None, approximate: bool = False,
                rsd: float = 0.01) -> DataFrame:
    """Distinct non-null values per column, exact by default.

    ``approximate`` uses HyperLogLog++ with relative standard deviation ``rsd``. Values are hashed
    to 64 bits and unpivoted into (column_name, hash) so one sketch per column is updated in a
    grouped aggregate; a single aggregate of many wide sketches is much slower.
    """
    cols = list(cols) if cols is not None else df.columns
    if approximate:
        hashed = df.select(*[F.when(_c(c).isNotNull(), F.xxhash64(_c(c))).alias(f"_h{i}") for i, c in enumerate(cols)])
        long = hashed.unpivot([], [f"_h{i}" for i in range(len(cols))], "_idx", "_hash")
        est = long.groupBy("_idx").agg(F.approx_count_distinct("_hash", rsd).cast("long").alias("distinct_count"))
        names = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(f"_h{i}"), F.lit(c))])
        return est.select(F.element_at(names, F.col("_idx")).alias("column_name"), "distinct_count")
    agg = df.agg(*[F.count_distinct(_c(c)).alias(f"_d{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("long").alias("distinct_count"))
            for i, c in enumerate(cols)]
    return agg.select(F.inline(F.array(*rows)))


def value_frequencies(df: DataFrame, cols: Sequence[str], normalize: bool = False) -> DataFrame:
    """(column_name, value, count) of the non-null values of each column, as text."""
    def val(c):
        v = _c(c).cast("string")
        return strip_lower(v) if normalize else v
    long = df.select(*[val(c).alias(c) for c in cols]).unpivot([], list(cols), "column_name", "value")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("count"))


def top_values(df: DataFrame, cols: Sequence[str], k: int = 10, normalize: bool = False) -> DataFrame:
    """The k commonest values per column ranked 1..k, ties by value ascending (code-point order)."""
    freq = value_frequencies(df, cols, normalize)
    ranked = top_per_group(freq, ["column_name"], [F.col("count").desc(), F.col("value").asc()], k)
    return ranked.select("column_name", F.col("rank").cast("int"), "value", "count")


def rare_values(df: DataFrame, cols: Sequence[str], k: int = 3) -> DataFrame:
    """The k rarest values per column ranked 1..k, ties by value ascending."""
    freq = value_frequencies(df, cols)
    ranked = top_per_group(freq, ["column_name"], [F.col("count").asc(), F.col("value").asc()], k)
    return ranked.select("column_name", F.col("rank").cast("int"), "value", "count")


def numeric_like_columns(df: DataFrame, threshold: float = 0.7, cols: Sequence[str] | None = None) -> DataFrame:
    """Text columns whose values read as plain decimal numbers (decimal comma accepted) in more than
    ``threshold`` of all rows; nulls count as failures."""
    cols = list(cols) if cols is not None else columns_of_kind(df, "text")

    def parses(c):
        return F.coalesce(F.translate(_c(c), ",", ".").rlike(PADDED_PLAIN_NUMBER), F.lit(False))
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(parses(c)).alias(f"_p{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_p{i}").alias("_ok")) for i, c in enumerate(cols)]
    out = agg.select("_rows", F.inline(F.array(*rows)))
    share = F.try_divide(F.col("_ok").cast("double"), F.col("_rows"))
    return out.select("column_name", share.alias("parse_share"), (share > threshold).alias("numeric_like"))


def date_parse_rates(df: DataFrame, parse, table_name: str, cols: Sequence[str] | None = None) -> DataFrame:
    """For columns whose name contains 'date' or 'fecha': share of all rows whose text parses."""
    cols = list(cols) if cols is not None else [c for c in df.columns if "date" in c.lower() or "fecha" in c.lower()]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(parse(_c(c)).isNotNull()).alias(f"_p{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_p{i}").alias("_ok")) for i, c in enumerate(cols)]
    out = agg.select("_rows", F.inline(F.array(*rows)))
    return out.select(F.lit(table_name).alias("table_name"), "column_name",
                      F.try_divide(F.col("_ok").cast("double"), F.col("_rows")).alias("parse_share"))


def iqr_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5, by: Sequence[str] = (),
               narrowed: bool = False) -> DataFrame:
    """Q1, Q3 and the fences Q1 - k IQR, Q3 + k IQR per column (and group)."""
    q = quantile_table(df, cols, [0.25, 0.75], ["q1", "q3"], by, narrowed=narrowed)
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({"lower": F.col("q1") - k * iqr, "upper": F.col("q3") + k * iqr})


def iqr_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows strictly outside the fences, with the fences; nulls are never outliers."""
    f = iqr_fences(df, [col], k).first()
    if f is None:
        return df.limit(0).withColumns({"lower": F.lit(None).cast("double"), "upper": F.lit(None).cast("double")})
    lo, hi = f["lower"], f["upper"]
    return df.where((F.col(col) < lo) | (F.col(col) > hi)).withColumns({"lower": F.lit(lo), "upper": F.lit(hi)})


def iqr_outlier_rate(df: DataFrame, cols: Sequence[str], k: float = 1.5, skip_zero_iqr: bool = False) -> DataFrame:
    """Per column: quartiles, fences, count of values strictly outside them and their share of all rows.

    The counts come from a last pass with the fences as literals; ``df`` is worked out once.
    """
    df = narrow(df, cols)
    fences = {r["column_name"]: r for r in iqr_fences(df, cols, k, narrowed=True).collect()}

    def outside(c):
        f = fences.get(c)
        if f is None or (skip_zero_iqr and f["q3"] == f["q1"]):
            return F.lit(0)
        return F.count_if((_c(c) < f["lower"]) | (_c(c) > f["upper"]))
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[outside(c).alias(f"_o{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.lit(fences[c]["q1"] if c in fences else None).cast("double").alias("q1"),
                     F.lit(fences[c]["q3"] if c in fences else None).cast("double").alias("q3"),
                     F.lit(fences[c]["lower"] if c in fences else None).cast("double").alias("lower"),
                     F.lit(fences[c]["upper"] if c in fences else None).cast("double").alias("upper"),
                     F.col(f"_o{i}").cast("long").alias("outlier_count")) for i, c in enumerate(cols)]
    out = agg.select("_rows", F.inline(F.array(*rows)))
    return out.select("column_name", "q1", "q3", "lower", "upper", "outlier_count",
                      F.try_divide(F.col("outlier_count") * 100.0, F.col("_rows")).alias("outlier_pct"))


def value_range(df: DataFrame, cols: Sequence[str] | None = None, extra: dict[str, Column] | None = None) -> DataFrame:
    """Observed minimum and maximum (as double) of numeric columns, plus any extra expressions."""
    cols = list(cols) if cols is not None else columns_of_kind(df, "numeric")
    exprs = {c: _c(c).cast("double") for c in cols}
    exprs.update(extra or {})
    agg = df.agg(*[e for i, (n, x) in enumerate(exprs.items()) for e in (F.min(x).alias(f"_a{i}"), F.max(x).alias(f"_b{i}"))])
    rows = [F.struct(F.lit(n).alias("column_name"), F.col(f"_a{i}").cast("double").alias("min_value"),
                     F.col(f"_b{i}").cast("double").alias("max_value")) for i, n in enumerate(exprs)]
    return agg.select(F.inline(F.array(*rows)))
