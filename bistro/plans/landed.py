"""Checks that span several landed order tables: repeated rows and date readability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bistro.functions.dates import MARKET_DATE_FORMATS, parse_date
from bistro.operators.profile import date_parse_rates, duplicate_count
from bistro.session import table_path
from bistro.sources.files import read_parquet

# The landed order tables; rows that are equal in these columns are copies of one row.
ORDER_TABLES = {"order_lines": ("ORDERNUMBER", "ORDERLINENUMBER"), "store_orders": ("row_id",), "market_orders": ("index",)}
DATE_CHECK_TABLES = ("market_orders", "store_orders")


def duplicate_row_count(spark: SparkSession, data_dir: str, tables=ORDER_TABLES) -> DataFrame:
    """Rows, distinct rows and repeated rows of each landed order table."""
    parts = [duplicate_count(read_parquet(spark, table_path(data_dir, t)), key).select(F.lit(t).alias("table_name"), "*")
             for t, key in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_parse_rates_all(spark: SparkSession, data_dir: str, tables=DATE_CHECK_TABLES,
                         formats=MARKET_DATE_FORMATS) -> DataFrame:
    """Share of all rows whose stripped date text reads in one of ``formats``, per date-like column."""
    parts = [date_parse_rates(read_parquet(spark, table_path(data_dir, t)),
                              lambda c: parse_date(c, formats, strip_first=True), t) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) -------------------------------------------------------------------------

DUPLICATE_ROW_COUNT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS row_count, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows" for t in ORDER_TABLES)


def _date_rates_sql() -> str:
    from bistro.functions.text import sql_strip
    parts = []
    for t, c in (("market_orders", "date"), ("store_orders", "order_date"), ("store_orders", "ship_date")):
        s = sql_strip(f'"{c}"')
        ok = (f"(regexp_full_match({s}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}') AND "
              f"try_strptime(substr({s}, 1, 6) || '20' || substr({s}, 7, 2), '%m-%d-%Y') IS NOT NULL) OR "
              f"(regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime({s}, '%m/%d/%Y') IS NOT NULL)")
        parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                     f"COUNT(*) FILTER (WHERE {ok}) / COUNT(*) AS parse_share FROM {t}")
    return "\nUNION ALL ".join(parts)


DATE_PARSE_RATES_SQL = _date_rates_sql()
