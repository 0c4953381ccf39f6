"""Text column expressions: stripping, case folding, matching keys, number and token parsing."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Every character Python's str.strip() removes: ASCII white space, the separators 0x1C-0x1F and
# the Unicode space characters. Written so both the JVM regex engine and RE2 accept it.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_WHITESPACE = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"

# A plain decimal number: optional sign, digits, optionally a point followed by digits.
PLAIN_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# The same, allowing surrounding white space of any kind (a test equal to stripping first).
PADDED_PLAIN_NUMBER = rf"\A{WHITESPACE_CLASS}*[+-]?[0-9]+(\.[0-9]+)?{WHITESPACE_CLASS}*\z"
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"

# Texts that stand for a missing value once stripped and lower-cased.
NULL_LIKE_TOKENS = ("nan", "none", "unknown")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Removes surrounding white space of any kind (tabs and Unicode spaces too); null stays null."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def strip_lower(c: str | Column) -> Column:
    """Stripped and lower-cased."""
    return F.lower(strip(c))


def _make_fold_udf():
    # Built inside a function so the UDF is pickled by value: executors need no copy of this package.
    def fold_one(value: str) -> str:
        decomposed = unicodedata.normalize("NFKD", value)
        return decomposed.encode("ascii", "ignore").decode("ascii").strip().lower()

    def fold_series(values: pd.Series) -> pd.Series:
        return values.map(fold_one, na_action="ignore")

    return F.pandas_udf(fold_series, StringType())


_fold_series = _make_fold_udf()


def fold_key(c: str | Column) -> Column:
    """Matching key: compatibility decomposition, characters without an ASCII form removed,
    stripped and lower-cased ('Ñandú' -> 'nandu', 'Straße' -> 'strae', 'ﬁn' -> 'fin').

    Spark SQL has no Unicode normalisation function, so this one expression runs as an
    Arrow-batched pandas UDF; everything around it stays in the JVM.
    """
    return _fold_series(_col(c))


def parse_plain_number(c: str | Column, decimal_comma: bool = False, strip_first: bool = False) -> Column:
    """Text to double when it is a plain decimal number, else null ('1d', 'nan', '1,234.5' fail).

    ``decimal_comma`` turns every comma into a point first; ``strip_first`` removes surrounding
    white space first.
    """
    text = _col(c).cast("string")
    if strip_first:
        text = strip(text)
    if decimal_comma:
        text = F.translate(text, ",", ".")
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def whole_number(c: str | Column) -> Column:
    """Text to int when it is a whole number (optional sign, digits), else null."""
    text = _col(c)
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("int"))


def first_token(c: str | Column) -> Column:
    """First white-space separated token of the stripped text."""
    return F.get(F.split(strip(c), f"{WHITESPACE_CLASS}+"), 0)


def duration_parts(c: str | Column) -> tuple[Column, Column]:
    """(minutes, seasons) from a running-time text such as '90 min' or '2 Seasons'.

    Lower-cased text containing 'min' gives its first token as whole minutes; otherwise text
    containing 'season' gives the token as seasons. A token that is not a whole number gives
    nothing, so '90min', '1.5 min' and 'two seasons' yield two nulls.
    """
    low = strip_lower(c)
    token = whole_number(first_token(c))
    is_min = low.contains("min")
    minutes = F.when(is_min, token)
    seasons = F.when(~is_min & low.contains("season"), token)
    return minutes, seasons


def leading_integer(c: str | Column) -> Column:
    """First token as an integer whatever its unit ('90 min' -> 90, '2 Seasons' -> 2), if it is digits only."""
    token = first_token(c)
    return F.when(token.rlike("^[0-9]+$"), token.try_cast("bigint"))


def split_list(c: str | Column, sep: str = ",") -> Column:
    """Splits a delimited list, strips every item and drops empty items."""
    items = F.split(_col(c), _regex_literal(sep))
    return F.filter(F.transform(items, lambda s: strip(s)), lambda s: s != F.lit(""))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


def is_null_like(c: str | Column, tokens: tuple[str, ...] = NULL_LIKE_TOKENS) -> Column:
    """True when the value is null or, stripped and lower-cased, one of ``tokens``."""
    return _col(c).isNull() | strip_lower(c).isin(*tokens)


def sql_strip(expr: str) -> str:
    """The same stripping as ``strip`` written as DuckDB SQL text, for reference queries."""
    return f"regexp_replace({expr}, '{_EDGE_WHITESPACE}', '', 'g')"
