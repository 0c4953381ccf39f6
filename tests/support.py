"""Helpers for comparing Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

SPARK_TO_DUCKDB = {
    "int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR", "date": "DATE",
    "timestamp_ntz": "TIMESTAMP", "boolean": "BOOLEAN",
}


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per landed table of ``data_dir``."""
    con = duckdb.connect()
    for f in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def rows_match(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, decimal.Decimal):
                u = float(u)
            if isinstance(v, decimal.Decimal):
                v = float(v)
            if isinstance(u, dt.datetime) and isinstance(v, dt.datetime):
                u, v = u.replace(tzinfo=None), v.replace(tzinfo=None)
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False
                    continue
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return False
            elif u != v:
                return False
    return True


def compare(df, sql: str, data_dir: str) -> list[str]:
    """Problems found between a Spark result and the reference SQL; empty when they agree."""
    con = duckdb_over(data_dir)
    rel = con.sql(sql)
    names = list(rel.columns)
    duck_types = [str(t) for t in rel.types]
    theirs = [tuple(r) for r in rel.fetchall()]
    ours = [tuple(r) for r in df.collect()]
    problems = []
    if names != df.columns:
        problems.append(f"columns {df.columns} != {names}")
    spark_types = [SPARK_TO_DUCKDB.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in df.schema.fields]
    if duck_types != spark_types:
        problems.append(f"types {spark_types} != {duck_types}")
    if len(ours) != len(theirs):
        problems.append(f"rows {len(ours)} != {len(theirs)}")
    # Rounded values only order the rows; the comparison uses the values themselves, so a last-bit
    # difference near a rounding boundary cannot grow into a visible one.
    a = sorted((list(r) for r in ours), key=lambda row: _key([_norm(v) for v in row]))
    b = sorted((list(r) for r in theirs), key=lambda row: _key([_norm(v) for v in row]))
    if not problems and not rows_match(a, b):
        diff = [(x, y) for x, y in zip(a, b) if not rows_match([x], [y])][:3]
        problems.append(f"values differ, e.g. {diff}")
    return problems
