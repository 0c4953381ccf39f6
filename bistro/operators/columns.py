"""Column-level operators: projection, renaming, typing and row filters."""

from __future__ import annotations

import functools
import operator
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from bistro.functions.text import is_null_like


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Projects named columns (Catalyst prunes the rest from the scan)."""
    return df.select(*[F.col(f"`{c}`") for c in cols])


def columns_of_kind(df: DataFrame, kind: str) -> list[str]:
    """Names of the numeric or text columns, in table order. Booleans are not numeric."""
    if kind == "numeric":
        return [f.name for f in df.schema.fields
                if isinstance(f.dataType, NumericType) and not isinstance(f.dataType, BooleanType)]
    if kind == "text":
        return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    raise ValueError(f"unknown column kind {kind!r}")


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keeps only the numeric or only the text columns."""
    return select_columns(df, columns_of_kind(df, kind))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames in bulk; names absent from the table are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def normalized_name(name: str, hyphens: bool = True) -> str:
    """Header normal form: stripped, spaces (and hyphens) to '_', lower case."""
    out = name.strip().replace(" ", "_")
    if hyphens:
        out = out.replace("-", "_")
    return out.lower()


def normalize_column_names(df: DataFrame, hyphens: bool = True) -> DataFrame:
    """Renames every column to its normal form; refuses names that would collide."""
    names = [normalized_name(c, hyphens) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalised column names collide: {names}")
    return df.toDF(*names)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Removes columns when present."""
    return df.drop(*[c for c in cols if c in df.columns])


def non_null_counts(df: DataFrame) -> DataFrame:
    """One row: ``_rows`` and, per column, its non-null count; a single scan for all columns."""
    return df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(df.columns)])


def sparse_column_decisions(df: DataFrame, max_null: float = 0.5) -> DataFrame:
    """One row per column: non-null count and whether it is kept.

    A column is kept when its non-null count is at least rows x (1 - max_null), so a column that
    is exactly half null survives the default threshold.
    """
    counts = non_null_counts(df)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_nn{i}").alias("non_null_count"))
            for i, c in enumerate(df.columns)]
    out = counts.select(F.col("_rows"), F.inline(F.array(*rows)))
    keep = F.col("non_null_count") >= F.col("_rows") * F.lit(1.0 - max_null)
    return out.select("column_name", "non_null_count", keep.alias("kept"))


def drop_sparse_columns(df: DataFrame, max_null: float = 0.5) -> DataFrame:
    """Keeps the columns that pass ``sparse_column_decisions`` (one aggregate, then a select)."""
    kept = [r["column_name"] for r in sparse_column_decisions(df, max_null).where("kept").collect()]
    return select_columns(df, [c for c in df.columns if c in kept])


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Converts column types; ``strict`` fails on bad values, otherwise they become null."""
    conv = {c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items() if c in df.columns}
    return df.withColumns(conv)


def filter_rows(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Keeps rows where the predicate is true; a null comparison drops the row."""
    return df.where(predicate)


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drops rows missing any of the critical columns."""
    return df.na.drop(how="any", subset=list(subset))


def complete_cases(df: DataFrame) -> DataFrame:
    """Drops rows with a null in any column. NaN and empty text are values."""
    return df.where(functools.reduce(operator.and_, [F.col(f"`{c}`").isNotNull() for c in df.columns]))


def keep_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keeps rows where every listed measure is > 0 (null is not > 0, so it is dropped)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) > 0)
    return df.where(F.coalesce(cond, F.lit(False)))


def out_of_range_rows(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows strictly outside [lo, hi]; nulls are not flagged."""
    return df.where(~F.col(col).between(lo, hi))


def null_like_rows(df: DataFrame, col: str, tokens: Sequence[str] = ("nan", "none", "unknown")) -> DataFrame:
    """Rows whose value is null or, stripped and lower-cased, one of the tokens."""
    return df.where(is_null_like(col, tuple(tokens)))


def drop_duplicate_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Removes exact duplicate rows (nulls compare equal); one shuffle on all columns."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def derive_columns(df: DataFrame, exprs: Mapping[str, Column | str]) -> DataFrame:
    """Adds or replaces columns from row expressions, in one projection."""
    return df.withColumns({k: (F.expr(v) if isinstance(v, str) else v) for k, v in exprs.items()})


_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def sql_ident(name: str) -> str:
    """A column name usable inside SQL text."""
    return name if _IDENT.match(name) else "`" + name.replace("`", "``") + "`"
