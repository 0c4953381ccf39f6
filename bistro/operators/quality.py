"""Data-quality checks: logical duplicates, unreadable values, key and domain checks, rule counts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bistro.operators.profile import top_values


def with_key(df: DataFrame, col: str, key: Callable[[Column], Column], name: str) -> DataFrame:
    """Adds a matching key computed from ``col``."""
    return df.withColumn(name, key(F.col(col)))


def logical_duplicates(df: DataFrame, key_col: str, skip_empty: bool = True) -> DataFrame:
    """Every row (not only the later copies) whose key occurs in two or more rows.

    Keys are counted with partial aggregation; repeated keys are attached back with a semi join,
    which adaptive execution splits when one key is hot.
    """
    keyed = df.where(F.col(key_col).isNotNull() & ((F.col(key_col) != "") if skip_empty else F.lit(True)))
    repeated = keyed.groupBy(key_col).agg(F.count("*").alias("_n")).where("_n > 1").select(key_col)
    return keyed.join(repeated, on=key_col, how="left_semi")


def top_duplicate_keys(df: DataFrame, key_col: str, k: int = 10, skip_empty: bool = True) -> DataFrame:
    """The k most repeated keys (count > 1), ties by key ascending."""
    keyed = df.where(F.col(key_col).isNotNull() & ((F.col(key_col) != "") if skip_empty else F.lit(True)))
    counts = keyed.groupBy(key_col).agg(F.count("*").alias("count")).where("count > 1")
    return counts.orderBy(F.col("count").desc(), F.col(key_col).asc()).limit(k)


def unparseable_values(df: DataFrame, col: str, parse: Callable[[Column], Column]) -> DataFrame:
    """Rows whose value is present but does not parse."""
    return df.where(F.col(col).isNotNull() & parse(F.col(col)).isNull())


def commonest_values(df: DataFrame, col: str, k: int = 20) -> DataFrame:
    """The k commonest exact values of ``col`` with their counts, ties by value ascending."""
    counts = df.groupBy(col).agg(F.count("*").alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col(col).asc()).limit(k)


def casing_report(df: DataFrame, cols: Sequence[str], k: int = 10) -> DataFrame:
    """Top raw values beside top normalised (stripped, lower-cased) values, tagged by form."""
    raw = top_values(df, cols, k).withColumn("form", F.lit("raw"))
    norm = top_values(df, cols, k, normalize=True).withColumn("form", F.lit("normalized"))
    return raw.unionByName(norm).select("column_name", "form", "rank", "value", "count")


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Whether ``cols`` form a unique key: row count, rows beyond the first per key value (a null
    key counts as one value) and the verdict (no duplicates and no null key)."""
    per_key = df.groupBy(*cols).agg(F.count("*").alias("_n"),
                                    F.max(F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1
                                          else F.col(cols[0]).isNull()).alias("_null"))
    agg = per_key.agg(F.sum("_n").alias("row_count"), F.count("*").alias("_keys"),
                      F.coalesce(F.max("_null"), F.lit(False)).alias("_any_null"))
    dup = (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("_keys")).cast("long")
    return agg.select(F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
                      dup.alias("duplicate_ids"), ((dup == 0) & ~F.col("_any_null")).alias("id_unique"))


def check_domain(df: DataFrame, col: str, allowed: Sequence) -> DataFrame:
    """Rows whose value is null or outside ``allowed``, and whether there are none."""
    bad = F.count_if(F.col(col).isNull() | ~F.col(col).isin(*allowed))
    return df.agg(bad.alias("domain_violations")).withColumn("domain_ok", F.col("domain_violations") == 0)


def rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows breaking each rule (a null value does not count) and their share of all rows; one scan."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.coalesce(r, F.lit(False))).alias(f"_v{i}") for i, r in enumerate(rules.values())])
    rows = [F.struct(F.lit(n).alias("column_name"), F.col(f"_v{i}").cast("long").alias("violations"))
            for i, n in enumerate(rules)]
    out = agg.select("_rows", F.inline(F.array(*rows)))
    return out.select("column_name", "violations",
                      F.try_divide(F.col("violations") * 100.0, F.col("_rows")).alias("violation_pct"))


def null_cells(df: DataFrame) -> Column:
    """Aggregate expression: total null cells over all columns."""
    total = F.lit(0).cast("long")
    for c in df.columns:
        total = total + F.count_if(F.col(f"`{c}`").isNull())
    return total


def retention_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows in, out and removed, retention percentage (half up, 2 places) and nulls left after."""
    b = before.agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"), null_cells(after).alias("null_cells_after"))
    rb, ra = b.first()["rows_before"], a.first()
    spark = before.sparkSession
    out = spark.createDataFrame([(rb, ra["rows_after"], ra["null_cells_after"])],
                                "rows_before long, rows_after long, null_cells_after long")
    return out.select("rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
                      F.round(F.try_divide(F.col("rows_after") * 100.0, F.col("rows_before")), 2).alias("retention_pct"),
                      "null_cells_after")
