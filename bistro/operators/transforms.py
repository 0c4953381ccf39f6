"""Table-level forms of the column transforms: each takes a DataFrame and column names and returns
the DataFrame with those columns rewritten or added, in one projection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bistro.functions import dates as D
from bistro.functions import numeric as N
from bistro.functions import text as T


def strip_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Surrounding white space of any kind removed."""
    return df.withColumns({c: T.strip(c) for c in cols})


def lower_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Stripped and lower-cased."""
    return df.withColumns({c: T.strip_lower(c) for c in cols})


def fold_text(df: DataFrame, cols: Sequence[str], suffix: str = "_key") -> DataFrame:
    """Adds matching keys (NFKD, non-ASCII removed, stripped, lower-cased) as ``<col><suffix>``."""
    return df.withColumns({f"{c}{suffix}": T.fold_key(c) for c in cols})


def with_fold_key(df: DataFrame, col: str, out: str) -> DataFrame:
    """Adds the matching key of ``col`` as ``out``, computing it in Python only where needed.

    For text made of ASCII characters only, decomposition changes nothing and the key is the
    stripped, lower-cased text, computed in the JVM. Spark evaluates a Python function on every
    row that reaches it, so those rows are split off first and only the others (and nulls) go
    through the Arrow-batched fold; the two parts are then put back together.
    """
    plain = F.coalesce(F.col(col).rlike(r"\A[\x00-\x7F]*\z"), F.lit(False))
    fast = df.where(plain).withColumn(out, T.strip_lower(col))
    slow = df.where(~plain).withColumn(out, T.fold_key(col))
    return fast.unionByName(slow)


def parse_numbers(df: DataFrame, cols: Sequence[str], decimal_comma: bool = True) -> DataFrame:
    """Text to double when it is a plain decimal number (decimal comma accepted), else null."""
    return df.withColumns({c: T.parse_plain_number(c, decimal_comma=decimal_comma, strip_first=True) for c in cols})


def coerce_amount(df: DataFrame, col: str, numeric: str = "amount_numeric") -> DataFrame:
    """``numeric`` keeps null for text that is not a plain number; ``col`` becomes that value or 0.0."""
    value = T.parse_plain_number(col)
    return df.withColumns({numeric: value, col: F.coalesce(value, F.lit(0.0))})


def split_duration(df: DataFrame, col: str, minutes: str = "duration_minutes", seasons: str = "seasons") -> DataFrame:
    """Minutes or seasons from a running-time text ('90 min', '2 Seasons')."""
    m, s = T.duration_parts(col)
    return df.withColumns({minutes: m, seasons: s})


def leading_integer(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """First token as an integer, whatever the unit."""
    return df.withColumn(out or f"{col}_value", T.leading_integer(col))


def explode_list(df: DataFrame, col: str, sep: str = ",", out: str | None = None, position: str | None = None) -> DataFrame:
    """One row per stripped, non-empty list item; a null or empty list keeps one row with null."""
    name = out or col
    items = T.split_list(col, sep)
    if position:
        ex = df.select(*[c for c in df.columns if c != name], F.posexplode_outer(items).alias("_p", name))
        return ex.withColumn(position, (F.col("_p") + 1).cast("int")).drop("_p")
    return df.select(*[c for c in df.columns if c != name], F.explode_outer(items).alias(name))


def list_item_counts(df: DataFrame, col: str, sep: str = ",", k: int | None = None, fold: bool = False,
                     name: str = "item") -> DataFrame:
    """The commonest list items with their counts, ties by item ascending; ``fold`` compares the
    items' matching keys instead of their text."""
    item = F.explode(T.split_list(col, sep))
    items = df.select(item.alias(name))
    if fold:
        items = items.select(T.fold_key(name).alias(name)).where(F.col(name) != "")
    counts = items.groupBy(name).agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("count").desc(), F.col(name).asc())
    return counts.limit(k) if k else counts


def parse_dates(df: DataFrame, col: str, formats: Sequence[str], out: str | None = None, strip_first: bool = True
                ) -> DataFrame:
    """The date read by the first matching format, else null."""
    return df.withColumn(out or col, D.parse_date(col, formats, strip_first=strip_first))


def parse_timestamps(df: DataFrame, col: str, formats: Sequence[str], errors: str = "null", out: str | None = None
                     ) -> DataFrame:
    """Text to timestamp without zone; ``errors='raise'`` fails the job on a present value that does
    not read, ``'null'`` leaves it null."""
    ts = D.parse_timestamp_any(col, formats)
    if errors == "raise":
        ts = F.when(F.col(col).isNotNull() & ts.isNull(),
                    F.raise_error(F.concat(F.lit("unreadable timestamp: "), F.col(col)))).otherwise(ts)
    elif errors != "null":
        raise ValueError(f"errors must be 'null' or 'raise', not {errors!r}")
    return df.withColumn(out or col, ts)


def date_parts(df: DataFrame, col: str, prefix: str | None = None) -> DataFrame:
    """Year, month, day, weekday (Monday 0) and quarter."""
    return df.withColumns(D.date_parts(prefix or col.upper(), col))


def partition_keys(df: DataFrame, col: str) -> DataFrame:
    """Integer ``anio`` and two-digit text ``mes`` from a date."""
    return df.withColumns(D.partition_keys(col))


def elapsed_days(df: DataFrame, col: str, as_of, out: str = "elapsed_days") -> DataFrame:
    """Whole 24-hour periods from ``col`` to ``as_of`` (a column or a timestamp text)."""
    end = as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("timestamp_ntz")
    return df.withColumn(out, D.elapsed_days(col, end))


def calendar_labels(df: DataFrame, col: str) -> DataFrame:
    """Three-letter English month and weekday names of a date."""
    return df.withColumns({f"{col}_month_name": D.month_name(F.month(col)),
                           f"{col}_weekday_name": D.weekday_name(F.weekday(col))})


def row_margin(df: DataFrame, profit: str, sales: str, rule: str = "unit", out: str = "margen") -> DataFrame:
    """Row margin under the 'unit' (divide by 1 when sales is 0 or null, 3 places) or 'zero'
    (0 unless sales > 0, unrounded) guard."""
    return df.withColumn(out, N.row_margin(profit, sales, rule))


def round_columns(df: DataFrame, cols: Sequence[str], scale: int = 2, mode: str = "half_up") -> DataFrame:
    """Rounds measures half up or half to even."""
    fn = N.round_half_up if mode == "half_up" else N.round_half_even
    return df.withColumns({c: fn(c, scale) for c in cols})


def concat_columns(df: DataFrame, cols: Sequence[str], out: str, sep: str = "") -> DataFrame:
    """Joins values as text; a null part gives null."""
    return df.withColumn(out, N.concat_text(*cols, sep=sep))


def flatten_fields(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Lifts nested fields to top-level columns: {'author': 'commit.author.name', ...}."""
    return df.withColumns({name: F.col(path) for name, path in paths.items()})
