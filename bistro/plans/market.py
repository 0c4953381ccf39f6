"""Marketplace orders: curation, catalog tables, amount parsing and the incremental rerun.

Curation renames the export's columns, reads the order date in three formats, drops rows whose
date reads in none, derives the ``anio``/``mes`` partition keys and turns the amount text into
numbers. The incremental form rewrites only the year-month partitions a batch touches and keeps
a commit log so a stopped run restarts without losing or doubling rows.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bistro.functions.dates import MARKET_DATE_FORMATS, parse_date, partition_keys
from bistro.functions.text import parse_plain_number
from bistro.operators.columns import rename_columns
from bistro.operators.profile import numeric_like_columns
from bistro.session import scratch_path, table_path
from bistro.sources import catalog
from bistro.sources.files import read_csv_as, read_parquet, write_parquet, write_partitioned

log = logging.getLogger(__name__)

# Landed name -> curated name; other columns keep their names.
CURATED_NAMES = {
    "index": "index_id", "date": "order_date_raw", "status": "order_status", "fulfilment": "fulfilment_type",
    "qty": "quantity", "currency": "currency_code", "b2b": "is_b2b",
}
CURATED_ORDER = (
    "index_id", "order_id", "order_date_raw", "order_date", "order_status", "fulfilment_type", "sales_channel",
    "ship_service_level", "style", "sku", "category", "size", "asin", "courier_status", "quantity", "currency_code",
    "amount", "ship_city", "ship_state", "ship_postal_code", "ship_country", "promotion_ids", "is_b2b", "fulfilled_by",
    "amount_numeric", "anio", "mes",
)
# Columns of the raw export as landed, declared so that no reader guesses types from values.
MARKET_RAW_SCHEMA = (
    "index bigint, order_id string, date string, status string, fulfilment string, sales_channel string, "
    "ship_service_level string, style string, sku string, category string, size string, asin string, "
    "courier_status string, qty int, currency string, amount string, ship_city string, ship_state string, "
    "ship_postal_code double, ship_country string, promotion_ids string, b2b boolean, fulfilled_by string"
)
ORDERS_TABLE = "orders_curated"
RAW_TABLE = "orders_raw"
LATE_TABLE = "orders_incremental"
COMMITS = "_commits"
COMMIT_SCHEMA = "batch int, folder string, months array<struct<anio:int,mes:string>>"


def load_market_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed marketplace table of ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, "market_orders"))


def load_market_csv(spark: SparkSession, path: str) -> DataFrame:
    """A raw marketplace CSV export; headers such as 'Order ID' or 'ship-city' are normalised to
    the landed names (order_id, ship_city) before curation."""
    return read_csv_as(spark, path, MARKET_RAW_SCHEMA)


def curate_market_orders(raw: DataFrame) -> DataFrame:
    """Curated order lines: renamed, dated (rows without a readable date dropped), keyed by year
    and two-digit month, with ``amount_numeric`` (plain decimal text, else null) and ``amount``
    (0.0 where that is null). Repeated input rows stay repeated."""
    df = rename_columns(raw, CURATED_NAMES)
    df = df.withColumn("order_date", parse_date("order_date_raw", MARKET_DATE_FORMATS)).where(F.col("order_date").isNotNull())
    numeric = parse_plain_number("amount")
    df = df.withColumns({"amount_numeric": numeric, "amount": F.coalesce(numeric, F.lit(0.0)),
                         **partition_keys("order_date")})
    return df.select(*CURATED_ORDER)


def curate_market_orders_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             csv_path: str | None = None) -> DataFrame:
    """Curates the landed export (or a raw CSV export) and replaces the whole target, partitioned by
    anio and mes."""
    raw = load_market_csv(spark, csv_path) if csv_path else load_market_orders(spark, data_dir)
    log.info("marketplace rows in: %d", raw.count())
    curated = curate_market_orders(raw)
    target = out_dir or scratch_path(spark, "orders-curated")
    write_partitioned(curated, target, ["anio", "mes"])
    out = read_parquet(spark, target, curated.schema).select(*CURATED_ORDER)
    out.location = target
    return out


def register_orders_table(spark: SparkSession, location: str, name: str = ORDERS_TABLE) -> DataFrame:
    """Re-declares the curated folder as a typed partitioned table and registers its partitions.

    The raw date text stays in the files but is not exposed.
    """
    catalog.drop_table(spark, name)
    schema = read_parquet(spark, location).schema
    cols = [(c, schema[c].dataType.simpleString()) for c in CURATED_ORDER
            if c not in ("order_date_raw", "anio", "mes")]
    catalog.create_external_table(spark, name, cols, [("anio", "int"), ("mes", "string")], location)
    catalog.repair_partitions(spark, name)
    return spark.table(name)


def register_orders_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curates the marketplace export, then declares it as a catalog table."""
    curated = curate_market_orders_job(spark, data_dir)
    return register_orders_table(spark, curated.location)


def register_raw_orders(spark: SparkSession, data_dir: str, name: str = RAW_TABLE) -> DataFrame:
    """Declares the landed export as a raw table with the schema the files carry, replacing any
    earlier definition; the files are not touched."""
    return catalog.register_raw_table(spark, name, table_path(data_dir, "market_orders"), source="parquet")


def parse_market_amounts(raw: DataFrame) -> DataFrame:
    """Amount text beside its value: stripped, decimal comma accepted, anything else null."""
    value = parse_plain_number("amount", decimal_comma=True, strip_first=True)
    return raw.select("index", F.col("amount").alias("amount_text"), value.alias("amount_value"),
                      value.isNotNull().alias("parsed"))


def market_numeric_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns of the marketplace table that mostly read as numbers."""
    return numeric_like_columns(load_market_orders(spark, data_dir))


# Incremental rerun ------------------------------------------------------------------------------

def _commits(spark: SparkSession, target: str) -> list[Row]:
    """One row per committed batch, in order: its number, its folder and the months it wrote."""
    try:
        return read_parquet(spark, f"{target}/{COMMITS}", COMMIT_SCHEMA).orderBy("batch").collect()
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _remove_folder(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def index_batches(raw: DataFrame, batches: int, key: str = "index") -> list[tuple[int, int]]:
    """Splits the arrival positions into ``batches`` contiguous [lo, hi) ranges of ``key``."""
    lo, hi = raw.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return []
    width = max(1, -(-(hi - lo + 1) // batches))
    return [(lo + i * width, min(hi + 1, lo + (i + 1) * width)) for i in range(batches) if lo + i * width <= hi]


def recurate_late_partitions(spark: SparkSession, raw: DataFrame, target: str, ranges: Sequence[tuple[int, int]],
                             key: str = "index", table: str = LATE_TABLE, stop_after: tuple[int, str] | None = None) -> DataFrame:
    """Processes ``raw`` in arrival batches (``key`` in [lo, hi)), rewriting only touched months, each once.

    Per batch: (1) the months it touches are rebuilt from the table's current rows plus the batch's
    curated rows, in a new folder of the batch under ``target``; (2) one row in the commit log names
    that folder and its months; (3) the catalog partitions of those months are pointed at it. The log
    decides: a restart skips the batches it names, points the partitions as it says, also in a catalog
    that has lost them, and does the others anew, so no row is lost or doubled.

    Months that a later batch of the same run replaced are removed; folders of earlier runs, or of a
    batch that was stopped before its commit, stay. ``stop_after`` = (batch, "staged" or "committed")
    interrupts the run right after that step, for exercising restarts. Returns the table's rows.
    """
    target = target.rstrip("/")
    schema = curate_market_orders(raw).schema
    catalog.drop_table_elsewhere(spark, table, target)
    columns = [(c, schema[c].dataType.simpleString()) for c in CURATED_ORDER if c not in ("anio", "mes")]
    catalog.create_external_table(spark, table, columns, [("anio", "int"), ("mes", "string")], target)
    folder_of: dict[tuple[int, str], str] = {}

    def point(months: Sequence[tuple[int, str]]) -> None:
        catalog.point_partitions(spark, table, [({"anio": m[0], "mes": m[1]}, folder_of[m]) for m in months])

    def commit(folder: str, months: Sequence[tuple[int, str]]) -> None:
        folder_of.update({(anio, mes): f"{target}/{folder}/anio={anio}/mes={mes}" for anio, mes in months})

    committed = _commits(spark, target)
    for c in committed:
        commit(c["folder"], [tuple(m) for m in c["months"]])
    point(list(folder_of))
    done, own = {c["batch"] for c in committed}, set()
    for i, (lo, hi) in enumerate(ranges):
        if i in done:
            continue
        rows = curate_market_orders(raw.where((F.col(key) >= lo) & (F.col(key) < hi)))
        months = [tuple(r) for r in rows.select("anio", "mes").distinct().collect()]
        replaced = [m for m in months if m in folder_of]
        if replaced:
            # At most one condition per calendar month; only those partitions are read.
            only = reduce(or_, [(F.col("anio") == anio) & (F.col("mes") == mes) for anio, mes in replaced])
            rows = spark.table(table).where(only).select(*CURATED_ORDER).unionByName(rows)
        folder = f"batch-{i:06d}-{uuid.uuid4().hex[:12]}"
        if months:
            write_partitioned(rows, f"{target}/{folder}", ["anio", "mes"])
        if stop_after == (i, "staged"):
            raise RuntimeError(f"stopped after staging batch {i}")
        spark.createDataFrame([(i, folder, months)], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/{COMMITS}")
        if stop_after == (i, "committed"):
            raise RuntimeError(f"stopped after committing batch {i}")
        superseded = own & {folder_of[m] for m in replaced}
        commit(folder, months)
        point(months)
        own |= {folder_of[m] for m in months}
        for path in superseded:
            _remove_folder(spark, path)
    return spark.table(table).select(*CURATED_ORDER)


def recurate_late_partitions_job(spark: SparkSession, data_dir: str, batches: int = 4, out_dir: str | None = None
                                 ) -> DataFrame:
    """The incremental curation over the landed table in ``batches`` arrival batches."""
    raw = load_market_orders(spark, data_dir)
    target = out_dir or scratch_path(spark, "orders-incremental")
    return recurate_late_partitions(spark, raw, target, index_batches(raw, batches))


# Reference SQL (DuckDB) -------------------------------------------------------------------------

_MARKET_DATE = """COALESCE(
  CASE WHEN regexp_full_match("date", '[0-9]{2}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(substr("date", 1, 6) || '20' || substr("date", 7, 2), '%m-%d-%Y') AS DATE) END,
  CASE WHEN regexp_full_match("date", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime("date", '%m/%d/%Y') AS DATE) END)"""
_PLAIN = r"[+-]?[0-9]+(\.[0-9]+)?"

CURATE_MARKET_ORDERS_SQL = f"""
SELECT "index" AS index_id, order_id, "date" AS order_date_raw, d AS order_date, status AS order_status,
       fulfilment AS fulfilment_type, sales_channel, ship_service_level, style, sku, category, size, asin, courier_status,
       qty AS quantity, currency AS currency_code, COALESCE(n, 0.0) AS amount, ship_city, ship_state, ship_postal_code,
       ship_country, promotion_ids, b2b AS is_b2b, fulfilled_by, n AS amount_numeric, CAST(year(d) AS INTEGER) AS anio,
       strftime(d, '%m') AS mes
FROM (SELECT *, {_MARKET_DATE} AS d,
             CASE WHEN regexp_full_match(amount, '{_PLAIN}') THEN CAST(amount AS DOUBLE) END AS n FROM market_orders)
WHERE d IS NOT NULL"""

REGISTER_ORDERS_TABLE_SQL = f"SELECT * EXCLUDE (order_date_raw) FROM ({CURATE_MARKET_ORDERS_SQL})"

REGISTER_RAW_ORDERS_SQL = "SELECT * FROM market_orders"


def _amount_text_sql() -> str:
    from bistro.functions.text import sql_strip
    return f"replace({sql_strip('amount')}, ',', '.')"


PARSE_MARKET_AMOUNTS_SQL = f"""
SELECT "index", amount AS amount_text, CASE WHEN regexp_full_match(t, '{_PLAIN}') THEN CAST(t AS DOUBLE) END AS amount_value,
       COALESCE(regexp_full_match(t, '{_PLAIN}'), false) AS parsed
FROM (SELECT *, {_amount_text_sql()} AS t FROM market_orders)"""

_MARKET_TEXT = ("order_id", "date", "status", "fulfilment", "sales_channel", "ship_service_level", "style", "sku", "category",
                "size", "asin", "courier_status", "currency", "amount", "ship_city", "ship_state", "ship_country",
                "promotion_ids", "fulfilled_by")


def _numeric_like_sql() -> str:
    from bistro.functions.text import sql_strip
    parts = []
    for c in _MARKET_TEXT:
        t = sql_strip(f"""replace("{c}", ',', '.')""")
        share = f"""COUNT(*) FILTER (WHERE regexp_full_match({t}, '{_PLAIN}')) / COUNT(*)"""
        parts.append(f"SELECT '{c}' AS column_name, {share} AS parse_share, {share} > 0.7 AS numeric_like FROM market_orders")
    return "\nUNION ALL ".join(parts)


NUMERIC_LIKE_COLUMNS_SQL = _numeric_like_sql()
