"""E-commerce sales: curation into a month-partitioned table, catalog publication and the margin KPI.

The dashboard path is raw export -> curated Parquet partitioned by ``anio``/``mes`` -> catalog
table -> KPI. Dates that do not read as ``MM/dd/yyyy`` keep their row and land in the null
partition.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bistro.functions.dates import STORE_DATE_FORMATS, parse_date, parse_timestamp_any
from bistro.functions.numeric import exact_sum, kpi_margin_pct, row_margin
from bistro.operators.distributions import correlation_matrix
from bistro.operators.columns import normalize_column_names
from bistro.session import scratch_path, table_path
from bistro.sources import catalog
from bistro.sources.files import read_csv, read_csv_as, read_parquet, write_csv, write_parquet, write_partitioned

log = logging.getLogger(__name__)

CURATED_DATE_FORMAT = "MM/dd/yyyy"
PARTITION_COLUMNS = (("anio", "int"), ("mes", "string"))
# Columns the curated sales table exposes, in declaration order.
CURATED_TABLE_COLUMNS = (
    ("order_id", "string"), ("order_date", "string"), ("ship_date", "string"), ("customer_id", "string"),
    ("customer_name", "string"), ("segment", "string"), ("country", "string"), ("city", "string"),
    ("state", "string"), ("product_id", "string"), ("category", "string"), ("sub_category", "string"),
    ("product_name", "string"), ("sales", "double"), ("quantity", "int"), ("discount", "double"),
    ("profit", "double"), ("margen", "double"),
)
# Columns of the raw export as landed, declared so that no reader guesses types from values.
STORE_RAW_SCHEMA = (
    "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, customer_id string, "
    "customer_name string, segment string, country string, city string, state string, postal_code string, "
    "region string, product_id string, category string, sub_category string, product_name string, sales double, "
    "quantity int, discount double, profit double"
)
ANALYTICS_DB = "analytics_db"
SALES_TABLE = "sales_curated"


def load_store_orders(spark: SparkSession, path_or_dir: str, csv: bool = False) -> DataFrame:
    """The landed export: Parquet by default, or a CSV file or folder with its header row, whose
    headers ('Order ID', 'Sub-Category') are normalised to the landed names."""
    if csv:
        return read_csv_as(spark, path_or_dir, STORE_RAW_SCHEMA)
    return read_parquet(spark, table_path(path_or_dir, "store_orders"))


def curate_store_sales(raw: DataFrame) -> DataFrame:
    """Curated rows: one per input row, text untouched, plus the row margin and partition keys.

    ``anio``/``mes`` come from ``order_date`` read strictly as ``MM/dd/yyyy``; any other form
    gives null keys and the row is kept. ``margen`` = profit / sales rounded half up to 3 places,
    dividing by 1 when sales is null or 0.
    """
    d = parse_date("order_date", [CURATED_DATE_FORMAT])
    return raw.withColumns({
        "margen": row_margin("profit", "sales", rule="unit"),
        "anio": F.year(d),
        "mes": F.date_format(d, "MM"),
    })


def curated_schema(raw: DataFrame) -> StructType:
    """The schema of the curated rows for a given raw table."""
    return curate_store_sales(raw).schema


def curate_store_sales_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, csv_path: str | None = None
                           ) -> DataFrame:
    """Curates the landed export and replaces the target folder, partitioned by anio and mes.

    Returns the rows read back from the written table (partition columns typed as declared).
    """
    raw = load_store_orders(spark, csv_path, csv=True) if csv_path else load_store_orders(spark, data_dir)
    log.info("store export rows in: %d", raw.count())
    curated = curate_store_sales(raw)
    target = out_dir or scratch_path(spark, "sales-curated")
    write_partitioned(curated, target, [c for c, _ in PARTITION_COLUMNS])
    out = read_parquet(spark, target, curated.schema)
    out.location = target
    return out


def curate_store_sales_flat(raw: DataFrame) -> DataFrame:
    """Local variant: order date parsed to a timestamp (several formats), integer year and month,
    unrounded margin that is 0 unless sales > 0. Headers are normalised first (a no-op on the landed
    names)."""
    raw = normalize_column_names(raw)
    ts = parse_timestamp_any("order_date", STORE_DATE_FORMATS)
    cols = [c for c in raw.columns]
    return raw.withColumn("order_date", ts).select(
        *cols, F.year("order_date").alias("anio"), F.month("order_date").alias("mes"),
        row_margin("profit", "sales", rule="zero").alias("margen"))


def curate_store_sales_flat_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the flat variant as one unpartitioned Parquet output (replacing it) and reads it back."""
    target = out_dir or scratch_path(spark, "sales-flat")
    write_parquet(curate_store_sales_flat(load_store_orders(spark, data_dir)), target)
    return read_parquet(spark, target)


def register_sales_table(spark: SparkSession, location: str, database: str = ANALYTICS_DB, table: str = SALES_TABLE,
                         database_location: str | None = None) -> DataFrame:
    """Publishes a curated folder as a typed, partitioned catalog table and registers its partitions.

    The namespace and table are created when absent; a table already declared over another folder
    is re-declared over this one (dropping a definition never removes files).
    """
    if database_location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {catalog.quote_ident(database)} LOCATION '{database_location}'")
    else:
        catalog.create_database(spark, database)
    name = f"{database}.{table}"
    catalog.drop_table_elsewhere(spark, name, location)
    catalog.create_external_table(spark, name, CURATED_TABLE_COLUMNS, PARTITION_COLUMNS, location)
    catalog.repair_partitions(spark, name)
    return spark.table(name)


def register_sales_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curates the export, then publishes it through the catalog."""
    curated = curate_store_sales_job(spark, data_dir)
    return register_sales_table(spark, curated.location, database_location=scratch_path(spark, "analytics-db"))


def margin_kpi(curated: DataFrame, by: tuple[str, ...] = ("category",)) -> DataFrame:
    """Total sales, total profit and margin % = round(Σprofit / Σsales x 100, 2) per group,
    largest profit first (ties by category). Null keys form their own group."""
    out = curated.groupBy(*by).agg(exact_sum("sales").alias("total_sales"), exact_sum("profit").alias("total_profit"))
    out = out.withColumn("margen_pct", kpi_margin_pct("total_profit", "total_sales"))
    lead = [F.col(c).asc_nulls_last() for c in by if c != "category"]
    return out.orderBy(*lead, F.col("total_profit").desc_nulls_last(), F.col("category").asc_nulls_last())


def margin_kpi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The margin KPI per category over the curated landed export."""
    return margin_kpi(curate_store_sales(load_store_orders(spark, data_dir)))


def margin_kpi_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The margin KPI per curated year, month and category."""
    kpi = margin_kpi(curate_store_sales(load_store_orders(spark, data_dir)), ("anio", "mes", "category"))
    return kpi.select("anio", "mes", "category", "total_sales", "total_profit", "margen_pct")


def margin_kpi_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole dashboard path: curate and write, publish through the catalog, then the KPI as SQL
    over the published table."""
    table = register_sales_table_job(spark, data_dir)
    table.createOrReplaceTempView("_sales_curated_kpi")
    return spark.sql(
        "SELECT category, CAST(SUM(CAST(sales AS DECIMAL(38,10))) AS DOUBLE) AS total_sales, "
        "CAST(SUM(CAST(profit AS DECIMAL(38,10))) AS DOUBLE) AS total_profit, "
        "ROUND(try_divide(CAST(SUM(CAST(profit AS DECIMAL(38,10))) AS DOUBLE), "
        "CAST(SUM(CAST(sales AS DECIMAL(38,10))) AS DOUBLE)) * 100, 2) AS margen_pct "
        "FROM _sales_curated_kpi GROUP BY category ORDER BY total_profit DESC NULLS LAST, category")


def prepare_store_csv(raw: DataFrame) -> DataFrame:
    """Exploration hand-off rows: headers normalised (a no-op on the landed names), exact duplicates
    removed, order date parsed (null when unreadable)."""
    return normalize_column_names(raw).dropDuplicates().withColumn("order_date", parse_date("order_date", STORE_DATE_FORMATS))


def prepare_store_csv_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the hand-off as UTF-8 CSV with a header (replacing it) and reads it back typed."""
    prepared = prepare_store_csv(load_store_orders(spark, data_dir))
    target = out_dir or scratch_path(spark, "store-csv")
    write_csv(prepared, target)
    return read_csv(spark, target, schema=prepared.schema, multiline=True)


STORE_MEASURES = ("sales", "quantity", "discount", "profit")


def distinct_lines(raw: DataFrame) -> DataFrame:
    """The e-commerce lines with exact repeats removed (nulls compare equal)."""
    return normalize_column_names(raw).dropDuplicates()


def category_summary(lines: DataFrame, by: str = "category", order_by: str = "total_sales") -> DataFrame:
    """Exact sales and profit totals per value of ``by`` (null keys left out), largest first."""
    out = lines.where(F.col(by).isNotNull()).groupBy(by).agg(
        exact_sum("sales").alias("total_sales"), exact_sum("profit").alias("total_profit"))
    return out.orderBy(F.col(order_by).desc_nulls_last(), F.col(by).asc())


def store_monthly_trend(lines: DataFrame) -> DataFrame:
    """Sales and profit per calendar month of the order date (read in any of the export's formats);
    lines whose date does not read are left out, months without lines are absent."""
    month = F.trunc(parse_date("order_date", STORE_DATE_FORMATS), "month")
    out = lines.where(month.isNotNull()).groupBy(month.alias("month")).agg(
        exact_sum("sales").alias("total_sales"), exact_sum("profit").alias("total_profit"), F.count(F.lit(1)).alias("lines"))
    return out.orderBy("month")


def top_by_profit(lines: DataFrame, by: str = "sub_category", n: int = 10) -> DataFrame:
    """The ``n`` values of ``by`` with the largest profit totals, ties by value."""
    sums = lines.where(F.col(by).isNotNull()).groupBy(by).agg(exact_sum("profit").alias("total_profit"))
    return sums.orderBy(F.col("total_profit").desc_nulls_last(), F.col(by).asc()).limit(n)


def store_measure_correlations(lines: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of the e-commerce measures."""
    return correlation_matrix(lines, STORE_MEASURES)


def top_subcategories(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sub-categories with the largest sales, null sub-category left out."""
    sums = raw.where(F.col("sub_category").isNotNull()).groupBy("sub_category").agg(exact_sum("sales").alias("total_sales"))
    return sums.orderBy(F.col("total_sales").desc_nulls_last(), F.col("sub_category").asc()).limit(n)


# Reference SQL (DuckDB) -------------------------------------------------------------------------

_STORE_COLUMNS = ("row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, "
                  "state, postal_code, region, product_id, category, sub_category, product_name, sales, quantity, discount, "
                  "profit")
_STRICT_DATE = ("CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
                "THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END")
_ANY_DATE = ("COALESCE(CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
             "THEN try_strptime(order_date, '%m/%d/%Y') END, "
             "CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d') END)")

CURATE_STORE_SALES_SQL = f"""
SELECT {_STORE_COLUMNS}, ROUND(profit / CASE WHEN sales IS NULL OR sales = 0 THEN 1 ELSE sales END, 3) AS margen,
       CAST(year(d) AS INTEGER) AS anio, strftime(d, '%m') AS mes
FROM (SELECT *, {_STRICT_DATE} AS d FROM store_orders)"""

REGISTER_SALES_TABLE_SQL = f"SELECT {', '.join(c for c, _ in CURATED_TABLE_COLUMNS)}, anio, mes FROM ({CURATE_STORE_SALES_SQL})"

CURATE_STORE_SALES_FLAT_SQL = f"""
SELECT row_id, order_id, ts AS order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state,
       postal_code, region, product_id, category, sub_category, product_name, sales, quantity, discount, profit,
       CAST(year(ts) AS INTEGER) AS anio, CAST(month(ts) AS INTEGER) AS mes,
       CASE WHEN sales > 0 THEN profit / sales ELSE 0.0 END AS margen
FROM (SELECT *, {_ANY_DATE} AS ts FROM store_orders)"""

_KPI = ("SUM(sales) AS total_sales, SUM(profit) AS total_profit, "
        "ROUND(SUM(profit) / NULLIF(SUM(sales), 0) * 100, 2) AS margen_pct")

MARGIN_KPI_SQL = f"""
SELECT category, {_KPI} FROM ({CURATE_STORE_SALES_SQL}) GROUP BY category ORDER BY total_profit DESC, category"""

MARGIN_KPI_MONTHLY_SQL = f"""
SELECT anio, mes, category, {_KPI} FROM ({CURATE_STORE_SALES_SQL}) GROUP BY anio, mes, category
ORDER BY anio NULLS LAST, mes NULLS LAST, total_profit DESC, category"""

PREPARE_STORE_CSV_SQL = f"""
SELECT * REPLACE (CAST({_ANY_DATE} AS DATE) AS order_date) FROM (SELECT DISTINCT * FROM store_orders)"""

_DISTINCT = "(SELECT DISTINCT * FROM store_orders)"

STORE_CATEGORY_SUMMARY_SQL = f"""
SELECT category, SUM(sales) AS total_sales, SUM(profit) AS total_profit FROM {_DISTINCT}
WHERE category IS NOT NULL GROUP BY 1 ORDER BY total_sales DESC NULLS LAST, category"""

STORE_SEGMENT_PROFIT_SQL = f"""
SELECT segment, SUM(sales) AS total_sales, SUM(profit) AS total_profit FROM {_DISTINCT}
WHERE segment IS NOT NULL GROUP BY 1 ORDER BY total_profit DESC NULLS LAST, segment"""

STORE_MONTHLY_TREND_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS month, SUM(sales) AS total_sales, SUM(profit) AS total_profit,
       COUNT(*) AS lines
FROM (SELECT *, {_ANY_DATE} AS d FROM {_DISTINCT}) WHERE d IS NOT NULL GROUP BY 1 ORDER BY 1"""

TOP_SUBCATEGORIES_BY_PROFIT_SQL = f"""
SELECT sub_category, SUM(profit) AS total_profit FROM {_DISTINCT} WHERE sub_category IS NOT NULL
GROUP BY 1 ORDER BY total_profit DESC NULLS LAST, sub_category LIMIT 10"""


def _store_correlation_sql() -> str:
    parts = []
    for a in STORE_MEASURES:
        for b in STORE_MEASURES:
            ok = f"regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0"
            r = "1.0" if a == b else (f"greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / "
                                      f"sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))))")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN {ok} THEN {r} END AS r FROM {_DISTINCT}")
    return "\nUNION ALL ".join(parts)


STORE_MEASURE_CORRELATIONS_SQL = _store_correlation_sql()

TOP_SUBCATEGORIES_SQL = """
SELECT sub_category, SUM(sales) AS total_sales FROM store_orders WHERE sub_category IS NOT NULL
GROUP BY 1 ORDER BY total_sales DESC NULLS LAST, sub_category LIMIT 10"""
