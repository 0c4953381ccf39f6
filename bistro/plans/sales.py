"""Sales order lines: cleaning into the analysis table, and the reports built on it.

The raw lines carry missing locations, incomplete and repeated lines, unreadable order dates
and non-positive amounts. ``clean_order_lines`` removes them in a fixed order and adds date parts;
every report below reads the cleaned lines (or, for the raw profiles, the landed table).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bistro.functions.dates import ORDER_LINE_TS_FORMAT, date_parts, month_name, parse_timestamp, weekday_name
from bistro.functions.numeric import exact_mean, exact_sum, round_half_even
from bistro.operators import aggregate as A
from bistro.operators.columns import complete_cases
from bistro.operators.distributions import box_stats, correlation_matrix, histogram
from bistro.operators.profile import cardinality, describe_numeric, iqr_outlier_rate, null_profile, top_values, value_range
from bistro.operators.quality import retention_report, rule_violations
from bistro.operators.quantiles import narrow, quantiles
from bistro.operators.ranking import ranked_top
from bistro.session import cut_lineage, scratch_path, table_path
from bistro.sources.files import read_csv, read_parquet, write_csv, write_parquet

CRITICAL_COLUMNS = ("ORDERNUMBER", "SALES", "ORDERDATE", "CUSTOMERNAME")
POSITIVE_COLUMNS = ("QUANTITYORDERED", "PRICEEACH", "SALES")
LOCATION_FILL = {"STATE": "Unknown", "POSTALCODE": "Unknown"}
CORRELATED_MEASURES = ("QUANTITYORDERED", "PRICEEACH", "SALES", "MSRP", "REVENUE_PER_UNIT")
QUANTILE_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed sales-lines table of ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, "order_lines"))


# Lines that are equal in these are copies of one line.
LINE_KEY = ("ORDERNUMBER", "ORDERLINENUMBER")


def _order_ts(df: DataFrame) -> Column:
    if df.schema["ORDERDATE"].dataType.simpleString().startswith("timestamp"):
        return F.col("ORDERDATE").cast("timestamp_ntz")
    return parse_timestamp("ORDERDATE", ORDER_LINE_TS_FORMAT)


def _complete() -> Column:
    present = F.lit(True)
    for c in CRITICAL_COLUMNS:
        present = present & F.col(c).isNotNull()
    return present


def _positive() -> Column:
    """True when quantity, price and amount are above zero, else false."""
    above = F.lit(True)
    for c in POSITIVE_COLUMNS:
        above = above & (F.col(c) > 0)
    return F.coalesce(above, F.lit(False))


def _first_copies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One line of those equal in ``key``, one with a date if any has one.

    Lines are numbered, not aggregated, as an aggregate that carries text sorts whole lines twice. Undated
    lines are left to the caller: a filter in front of this would read every date's text once more.
    """
    latest = Window.partitionBy(*key).orderBy(F.col("ORDERDATE").desc_nulls_last())
    return df.withColumn("_copy", F.row_number().over(latest)).where("_copy = 1").drop("_copy")


def clean_order_lines(raw: DataFrame, copies: Sequence[str] | None = LINE_KEY) -> DataFrame:
    """The analysis table from raw lines, one row per surviving distinct line.

    In order: null STATE and POSTALCODE become 'Unknown'; lines missing the order number, amount,
    date or customer are dropped; the order date is read as ``M/d/yyyy H:mm`` and unreadable
    lines dropped; exact duplicates reduced to one; only lines with positive quantity, price and
    amount kept. Date parts and revenue per unit are added; text is left as it is. Cleaning an
    already cleaned table changes nothing. Lines equal in the columns ``copies`` are duplicates; None
    compares all columns, for lines of several deliveries that may reuse a number.
    """
    df = raw.na.fill(LOCATION_FILL).where(_complete())
    df = df.withColumn("ORDERDATE", _order_ts(df))
    df = _first_copies(df, copies) if copies else df.dropDuplicates()
    df = df.where(F.col("ORDERDATE").isNotNull() & _positive())
    return df.withColumns({
        **date_parts("ORDER", "ORDERDATE"),
        "REVENUE_PER_UNIT": F.try_divide(F.col("SALES").cast("double"), F.col("QUANTITYORDERED").cast("double")),
    })


def dropped_lines(raw: DataFrame) -> DataFrame:
    """The lines each cleaning stage removes, for review: (stage, removed, raw columns...).

    Stages follow ``clean_order_lines``: 'complete' (a critical value missing), 'dated' (order date
    unreadable), 'distinct' (exact repeats: one row per repeated line, ``removed`` = copies beyond
    the first) and 'positive' (quantity, price or amount not above zero). Location gaps are filled
    first, as cleaning does, and the order date keeps its raw text in the first two stages. Summed per
    stage, ``removed`` equals the rows that stage drops.
    """
    cols = raw.columns
    filled = raw.na.fill(LOCATION_FILL).withColumn("_ts", _order_ts(raw))
    readable = _complete() & F.col("_ts").isNotNull()
    unread = filled.where(~readable).select(F.when(_complete(), "dated").otherwise("complete").alias("stage"),
                                            F.lit(1).cast("long").alias("removed"), *cols)
    lines = filled.where(readable).withColumn("ORDERDATE", F.col("_ts").cast("string"))
    distinct = lines.groupBy(*[F.col(c).alias(f"_{c}") for c in LINE_KEY]).agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.struct(*cols)).alias("_line")).select("_n", "_line.*")
    drops = F.array(F.struct(F.lit("distinct").alias("stage"), (F.col("_n") - 1).alias("removed")),
                    F.struct(F.lit("positive").alias("stage"), F.when(_positive(), 0).otherwise(1).cast("long").alias("removed")))
    return unread.unionByName(distinct.select(F.inline(F.filter(drops, lambda d: d["removed"] > 0)), *cols))


def cleaning_stages(raw: DataFrame) -> list[tuple[str, int, int]]:
    """(stage, rows after it, rows dropped by it) for the stages of ``clean_order_lines``, from one
    aggregate over the few columns that decide."""
    dated = _complete() & _order_ts(raw).isNotNull()
    per_line = raw.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("input"), F.count_if(_complete()).alias("complete"), F.count_if(dated).alias("dated"),
        F.count_if(dated & _positive()).alias("positive"))
    found = per_line.agg(F.sum("input"), F.sum("complete"), F.sum("dated"), F.count_if(F.col("dated") > 0),
                         F.count_if(F.col("positive") > 0)).first()
    rows = [n or 0 for n in found]
    return [(stage, n, before - n) for stage, n, before in
            zip(("input", "complete", "dated", "distinct", "positive"), rows, [rows[0], *rows])]


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned lines of a landed folder. A report reads only the columns it uses."""
    return clean_order_lines(load_order_lines(spark, data_dir))


def clean_order_lines_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleans the landed lines once, writes the typed table (replacing it) and reads it back. The rows
    dropped at each stage are attached to the result as ``stage_report``."""
    raw = load_order_lines(spark, data_dir)
    target = out_dir or scratch_path(spark, "clean-order-lines")
    write_parquet(clean_order_lines(raw), target)
    out = read_parquet(spark, target)
    out.stage_report = cleaning_stages(raw)
    return out


def dropped_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines each cleaning stage removes from the landed table."""
    return dropped_lines(load_order_lines(spark, data_dir))


def cleaning_stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(step, stage, rows, dropped) for the cleaning stages."""
    stages = cleaning_stages(load_order_lines(spark, data_dir))
    return spark.createDataFrame([(i, *stage) for i, stage in enumerate(stages, 1)], "step int, stage string, rows bigint, dropped bigint")


# Raw-table profiles -------------------------------------------------------------------------

def describe_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the raw sales lines' numeric columns."""
    return describe_numeric(load_order_lines(spark, data_dir))


def null_profile_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per column of the raw sales lines, worst first."""
    return null_profile(load_order_lines(spark, data_dir))


def positivity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines breaking each positivity rule (nulls not counted)."""
    raw = load_order_lines(spark, data_dir)
    return rule_violations(raw, {c: F.col(c) <= 0 for c in POSITIVE_COLUMNS})


def raw_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max of each numeric column, plus the order-date range as day numbers."""
    raw = load_order_lines(spark, data_dir)
    day = F.unix_date(F.to_date(parse_timestamp("ORDERDATE", ORDER_LINE_TS_FORMAT)))
    return value_range(raw, extra={"ORDERDATE": day})


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null values of every column (HyperLogLog++, ~1% relative error)."""
    out = cardinality(load_order_lines(spark, data_dir), approximate=True, rsd=0.01)
    return out.withColumnRenamed("distinct_count", "estimate")


def cleaning_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after cleaning, retention and nulls left."""
    raw = load_order_lines(spark, data_dir)
    return retention_report(raw, clean_order_lines(raw))


# Reports over the cleaned lines ---------------------------------------------------------------

def productline_summary(lines: DataFrame) -> DataFrame:
    """Sales total, mean and line count per product line, largest first."""
    out = lines.groupBy("PRODUCTLINE").agg(exact_sum("SALES").alias("total_sales"), exact_mean("SALES").alias("mean_sales"),
                                           F.count(F.lit(1)).alias("line_count"))
    return out.orderBy(F.col("total_sales").desc(), F.col("PRODUCTLINE").asc())


def territory_share(lines: DataFrame) -> DataFrame:
    """Each territory's sales and percentage of all sales."""
    return A.share_of_total(lines, "TERRITORY", "SALES", name="total_sales", pct="share_pct")


def average_order_value(lines: DataFrame) -> DataFrame:
    """Number of orders and the mean of the order totals."""
    m = A.mean_of_group_sums(lines, "ORDERNUMBER", "SALES")
    return m.select(F.col("groups").alias("orders"), F.col("mean").alias("average_order_value"))


def territory_productline_matrix(lines: DataFrame) -> DataFrame:
    """Sales for every observed territory and product line pair, 0 when empty."""
    return A.long_matrix_sum(lines, "TERRITORY", "PRODUCTLINE", "SALES", name="total_sales")


def monthly_sales_trend(lines: DataFrame) -> DataFrame:
    """Sales and lines per calendar month (first day of the month)."""
    month = F.trunc(F.to_date("ORDERDATE"), "month")
    out = lines.groupBy(month.alias("month")).agg(exact_sum("SALES").alias("total_sales"), F.count(F.lit(1)).alias("line_count"))
    return out.orderBy("month")


def quarterly_totals(lines: DataFrame) -> DataFrame:
    """Sales per year and quarter of the order date."""
    out = lines.groupBy(F.year("ORDERDATE").alias("year"), F.quarter("ORDERDATE").alias("quarter")).agg(
        exact_sum("SALES").alias("total_sales"))
    return out.orderBy("year", "quarter")


def month_seasonality(lines: DataFrame) -> DataFrame:
    """Sales sum, line count and mean per month of the year."""
    out = lines.groupBy(F.month("ORDERDATE").alias("month")).agg(
        exact_sum("SALES").alias("total_sales"), F.count(F.lit(1)).alias("line_count"), exact_mean("SALES").alias("mean_sales"))
    return out.select("month", month_name("month").alias("month_name"), "total_sales", "line_count", "mean_sales").orderBy("month")


def weekday_seasonality(lines: DataFrame) -> DataFrame:
    """Sales per weekday, Monday 0."""
    out = lines.groupBy(F.weekday("ORDERDATE").alias("weekday")).agg(exact_sum("SALES").alias("total_sales"))
    return out.select("weekday", weekday_name("weekday").alias("weekday_name"), "total_sales").orderBy("weekday")


def measure_correlations(lines: DataFrame) -> DataFrame:
    """Pearson correlations of quantity, price, sales, MSRP and revenue per unit."""
    return correlation_matrix(lines, CORRELATED_MEASURES)


def sales_histogram(lines: DataFrame, bins: int = 30) -> DataFrame:
    """Line sales amounts in equal bins. The amounts are written once, as their range is needed first."""
    return histogram(narrow(lines, ["SALES"]), "SALES", bins)


def sales_box_stats(lines: DataFrame) -> DataFrame:
    """Box-plot numbers of line sales per product line."""
    return box_stats(lines, "SALES", ["PRODUCTLINE"])


def outlier_rates(lines: DataFrame) -> DataFrame:
    """Outliers of the key measures by the 1.5 IQR rule."""
    return iqr_outlier_rate(lines, list(POSITIVE_COLUMNS))


def product_performance(lines: DataFrame) -> DataFrame:
    """Per product: sales, lines, quantity, mean price and sales per line."""
    out = lines.groupBy("PRODUCTCODE", "PRODUCTLINE").agg(
        exact_sum("SALES").alias("total_sales"), F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("QUANTITYORDERED").cast("long")).alias("total_quantity"), exact_mean("PRICEEACH").alias("mean_price"))
    out = out.withColumn("sales_per_line", F.col("total_sales") / F.col("line_count"))
    return out.orderBy(F.col("total_sales").desc(), "PRODUCTCODE", "PRODUCTLINE")


def geo_performance(lines: DataFrame) -> DataFrame:
    """Sales, orders, customers and sales per customer per country and territory."""
    out = lines.groupBy("COUNTRY", "TERRITORY").agg(
        exact_sum("SALES").alias("total_sales"), F.count_distinct("ORDERNUMBER").alias("orders"),
        F.count_distinct("CUSTOMERNAME").alias("customers"))
    out = out.withColumn("sales_per_customer", F.try_divide(F.col("total_sales"), F.col("customers").cast("double")))
    return out.orderBy(F.col("total_sales").desc(), "COUNTRY", "TERRITORY")


def territory_summary(lines: DataFrame) -> DataFrame:
    """Sales, customers, product lines and sales per customer per territory."""
    out = lines.groupBy("TERRITORY").agg(
        exact_sum("SALES").alias("total_sales"), F.count_distinct("CUSTOMERNAME").alias("customers"),
        F.count_distinct("PRODUCTLINE").alias("product_lines"))
    out = out.withColumn("sales_per_customer", F.try_divide(F.col("total_sales"), F.col("customers").cast("double")))
    return out.orderBy(F.col("total_sales").desc(), "TERRITORY")


def deal_size_summary(lines: DataFrame) -> DataFrame:
    """Sales sum, mean and count and mean quantity per deal size, half to even."""
    out = lines.groupBy("DEALSIZE").agg(
        exact_sum("SALES").alias("total_sales"), exact_mean("SALES").alias("mean_sales"),
        F.count(F.lit(1)).alias("line_count"), exact_mean("QUANTITYORDERED").alias("mean_quantity"))
    return out.select("DEALSIZE", round_half_even("total_sales", 2).alias("total_sales"),
                      round_half_even("mean_sales", 2).alias("mean_sales"), "line_count",
                      round_half_even("mean_quantity", 2).alias("mean_quantity"))


def status_summary(lines: DataFrame) -> DataFrame:
    """Lines, sales sum and mean per order status, half to even."""
    out = lines.groupBy("STATUS").agg(F.count(F.lit(1)).alias("line_count"), exact_sum("SALES").alias("total_sales"),
                                      exact_mean("SALES").alias("mean_sales"))
    return out.select("STATUS", "line_count", round_half_even("total_sales", 2).alias("total_sales"),
                      round_half_even("mean_sales", 2).alias("mean_sales"))


def customer_totals(lines: DataFrame) -> DataFrame:
    """Exact sales and distinct orders per customer."""
    return lines.groupBy("CUSTOMERNAME").agg(exact_sum("SALES").alias("total_sales"),
                                             F.count_distinct("ORDERNUMBER").alias("orders"))


def top_customers(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest customers by sales, ranked, with their distinct orders."""
    top = ranked_top(customer_totals(lines), [F.col("total_sales").desc(), F.col("CUSTOMERNAME").asc()], n)
    return top.select(F.col("rank").cast("int"), "CUSTOMERNAME", "total_sales", "orders")


def customer_concentration(lines: DataFrame, n: int = 20) -> DataFrame:
    """Share of all sales from the ``n`` largest customers. The per-customer totals are checkpointed
    once; the top ``n`` and the grand total both come from them."""
    totals = cut_lineage(customer_totals(lines).select("CUSTOMERNAME", F.col("total_sales").cast("decimal(38,10)").alias("_s")))
    top = totals.orderBy(F.col("_s").desc_nulls_last(), F.col("CUSTOMERNAME").asc()).limit(n) \
        .agg(F.sum("_s").cast("double")).first()[0]
    total = totals.agg(F.sum("_s").cast("double")).first()[0]
    spark = lines.sparkSession
    out = spark.createDataFrame([(top, total)], "top20_sales double, total_sales double")
    return out.withColumn("top20_pct", F.try_divide(F.col("top20_sales") * 100.0, F.col("total_sales")))


def approx_sales_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch percentiles of line amounts: each value is an input value within n / accuracy ranks."""
    q = quantiles(lines, ["SALES"], QUANTILE_LEVELS, exact=False, accuracy=accuracy)
    return q.select("p", "value").orderBy("p")


CATEGORICAL_COLUMNS = ("STATUS", "PRODUCTLINE", "DEALSIZE", "COUNTRY", "TERRITORY")


def categorical_top_values(lines: DataFrame, cols=CATEGORICAL_COLUMNS, k: int = 10) -> DataFrame:
    """The ``k`` commonest values of each categorical column (ties by value) with the column's number
    of distinct values."""
    top = top_values(lines, list(cols), k)
    unique = cardinality(lines, list(cols)).withColumnRenamed("distinct_count", "unique")
    return top.join(unique, on="column_name", how="left").select("column_name", "unique", "rank", "value", "count")


def top_countries_by_sales(lines: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` countries (text as given) with the largest sales, ties by country."""
    sums = lines.groupBy("COUNTRY").agg(exact_sum("SALES").alias("total_sales"))
    return sums.orderBy(F.col("total_sales").desc_nulls_last(), F.col("COUNTRY").asc()).limit(n)


def annual_sales(lines: DataFrame) -> DataFrame:
    """Sales per year of the export's year column, in year order."""
    return lines.groupBy("YEAR_ID").agg(exact_sum("SALES").alias("total_sales")).orderBy("YEAR_ID")


def _two_decimals(c: Column) -> Column:
    return F.round(c, 2).cast("decimal(38,2)").cast("string")


def sales_summary(lines: DataFrame) -> DataFrame:
    """Headline figures as (metric, value) text rows."""
    agg = lines.agg(
        exact_sum("SALES").alias("total_sales"), F.count_distinct("ORDERNUMBER").alias("orders"),
        F.count_distinct("CUSTOMERNAME").alias("customers"), F.count_distinct("PRODUCTCODE").alias("products"),
        F.count_distinct("COUNTRY").alias("countries"), F.min("ORDERDATE").alias("first"), F.max("ORDERDATE").alias("last"))
    # The mean of the order totals is the exact total over the number of orders: one pass.
    aov = F.try_divide(F.col("total_sales"), F.col("orders").cast("double"))
    rows = [
        ("total_sales", _two_decimals(F.col("total_sales"))),
        ("orders", F.col("orders").cast("string")),
        ("customers", F.col("customers").cast("string")),
        ("products", F.col("products").cast("string")),
        ("countries", F.col("countries").cast("string")),
        ("average_order_value", _two_decimals(aov)),
        ("first_date", F.date_format("first", "yyyy-MM-dd")),
        ("last_date", F.date_format("last", "yyyy-MM-dd")),
    ]
    return agg.select(F.inline(F.array(*[F.struct(F.lit(k).alias("metric"), v.alias("value")) for k, v in rows])))


def _leader(df: DataFrame, key: str, value: str) -> object:
    r = df.where(F.col(key).isNotNull()).orderBy(F.col(value).desc_nulls_last(), F.col(key).asc()).first()
    return None if r is None else r[key]


def key_insights(lines: DataFrame, top_n: int = 20) -> DataFrame:
    """One-row digest; each argmax breaks ties by the smaller key.

    A single grouping-sets aggregate computes the sums and line counts per customer, per order and per
    combination of product line, month, territory and deal size, in one pass over the lines. That table
    is checkpointed and every figure is read from it. The average order value is the exact total over
    the number of distinct orders, which equals the mean of the order totals.
    """
    keyed = lines.select("PRODUCTLINE", F.month("ORDERDATE").alias("month"), "TERRITORY", "DEALSIZE", "CUSTOMERNAME",
                         "ORDERNUMBER", F.col("SALES").cast("decimal(38,10)").alias("_s"))
    kinds = ["PRODUCTLINE", "month", "TERRITORY", "DEALSIZE"]
    sets = [[F.col(k) for k in kinds], [F.col("CUSTOMERNAME")], [F.col("ORDERNUMBER")]]
    grouped = cut_lineage(keyed.groupingSets(sets, *kinds, "CUSTOMERNAME", "ORDERNUMBER").agg(
        (F.grouping("CUSTOMERNAME") == 0).alias("_customer"), (F.grouping("ORDERNUMBER") == 0).alias("_order"),
        F.sum("_s").alias("_sum"), F.count(F.lit(1)).alias("_lines")))
    combined = grouped.where(~F.col("_customer") & ~F.col("_order"))

    def level(kind: str) -> DataFrame:
        return combined.groupBy(kind).agg(F.sum("_sum").alias("_sum"), F.sum("_lines").alias("_lines"))

    total = combined.agg(F.sum("_sum")).first()[0]
    orders = grouped.where("_order").count()
    top = grouped.where("_customer").orderBy(F.col("_sum").desc_nulls_last(), F.col("CUSTOMERNAME").asc()).limit(top_n) \
        .agg(F.sum("_sum")).first()[0]
    aov = float(total) / orders if total is not None and orders else None
    pct = float(top) * 100.0 / float(total) if top is not None and total else None
    spark = lines.sparkSession
    out = spark.createDataFrame(
        [(_leader(level("PRODUCTLINE"), "PRODUCTLINE", "_sum"), _leader(level("month"), "month", "_sum"),
          _leader(level("TERRITORY"), "TERRITORY", "_sum"), aov, pct, _leader(level("DEALSIZE"), "DEALSIZE", "_lines"))],
        "top_product_line string, best_month int, top_territory string, average_order_value double, top20_pct double, "
        "common_deal_size string")
    return out.select("top_product_line", "best_month", month_name("best_month").alias("best_month_name"),
                      "top_territory", "average_order_value", "top20_pct", "common_deal_size")


def complete_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw sales lines with a value in every column, written as UTF-8 CSV with a header row and read back.

    Only null is missing: 'NA', blank text and zeros are values. Nothing else changes, so repeated
    lines stay, and lines that went through once all go through again.
    """
    lines = complete_cases(load_order_lines(spark, data_dir))
    target = out_dir or scratch_path(spark, "complete-lines")
    write_csv(lines, target)
    return read_csv(spark, target, schema=lines.schema, multiline=True, line_sep="\n")


# Reference SQL (DuckDB, over the landed tables as views named after them) -----------------------

_LINE_COLUMNS = ("ORDERNUMBER, QUANTITYORDERED, PRICEEACH, ORDERLINENUMBER, SALES, ORDERDATE, STATUS, QTR_ID, MONTH_ID, "
                 "YEAR_ID, PRODUCTLINE, MSRP, PRODUCTCODE, CUSTOMERNAME, PHONE, ADDRESSLINE1, ADDRESSLINE2, CITY, STATE, "
                 "POSTALCODE, COUNTRY, TERRITORY, CONTACTLASTNAME, CONTACTFIRSTNAME, DEALSIZE")
_PARSED_ORDERDATE = ("CASE WHEN regexp_full_match(ORDERDATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') "
                     "THEN try_strptime(ORDERDATE, '%m/%d/%Y %H:%M') END")

CLEAN_ORDER_LINES_SQL = f"""
SELECT {_LINE_COLUMNS},
       CAST(year(ORDERDATE) AS INTEGER) AS ORDER_YEAR, CAST(month(ORDERDATE) AS INTEGER) AS ORDER_MONTH,
       CAST(day(ORDERDATE) AS INTEGER) AS ORDER_DAY, CAST(isodow(ORDERDATE) - 1 AS INTEGER) AS ORDER_DAYOFWEEK,
       CAST(quarter(ORDERDATE) AS INTEGER) AS ORDER_QUARTER, SALES / QUANTITYORDERED AS REVENUE_PER_UNIT
FROM (
  SELECT DISTINCT * REPLACE (COALESCE(STATE, 'Unknown') AS STATE, COALESCE(POSTALCODE, 'Unknown') AS POSTALCODE,
                             {_PARSED_ORDERDATE} AS ORDERDATE)
  FROM order_lines
  WHERE ORDERNUMBER IS NOT NULL AND SALES IS NOT NULL AND ORDERDATE IS NOT NULL AND CUSTOMERNAME IS NOT NULL
) d
WHERE ORDERDATE IS NOT NULL AND QUANTITYORDERED > 0 AND PRICEEACH > 0 AND SALES > 0
"""


def _over_clean(select: str) -> str:
    return f"WITH c AS ({CLEAN_ORDER_LINES_SQL})\n{select}"


PRODUCTLINE_SUMMARY_SQL = _over_clean("""
SELECT PRODUCTLINE, SUM(SALES) AS total_sales, AVG(SALES) AS mean_sales, COUNT(*) AS line_count
FROM c GROUP BY PRODUCTLINE ORDER BY total_sales DESC, PRODUCTLINE""")

TERRITORY_SHARE_SQL = _over_clean("""
SELECT TERRITORY, SUM(SALES) AS total_sales, 100.0 * SUM(SALES) / (SELECT SUM(SALES) FROM c) AS share_pct
FROM c GROUP BY TERRITORY""")

AVERAGE_ORDER_VALUE_SQL = _over_clean("""
SELECT COUNT(*) AS orders, AVG(t) AS average_order_value FROM (SELECT ORDERNUMBER, SUM(SALES) AS t FROM c GROUP BY 1)""")

TERRITORY_PRODUCTLINE_MATRIX_SQL = _over_clean("""
SELECT t.TERRITORY, p.PRODUCTLINE, COALESCE(s.total_sales, 0.0) AS total_sales
FROM (SELECT DISTINCT TERRITORY FROM c) t CROSS JOIN (SELECT DISTINCT PRODUCTLINE FROM c) p
LEFT JOIN (SELECT TERRITORY, PRODUCTLINE, SUM(SALES) AS total_sales FROM c GROUP BY 1, 2) s
  ON s.TERRITORY = t.TERRITORY AND s.PRODUCTLINE = p.PRODUCTLINE""")

MONTHLY_SALES_TREND_SQL = _over_clean("""
SELECT CAST(date_trunc('month', ORDERDATE) AS DATE) AS month, SUM(SALES) AS total_sales, COUNT(*) AS line_count
FROM c GROUP BY 1 ORDER BY 1""")

QUARTERLY_TOTALS_SQL = _over_clean("""
SELECT CAST(year(ORDERDATE) AS INTEGER) AS year, CAST(quarter(ORDERDATE) AS INTEGER) AS quarter, SUM(SALES) AS total_sales
FROM c GROUP BY 1, 2 ORDER BY 1, 2""")

_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"
_DAYS = "['Mon','Tue','Wed','Thu','Fri','Sat','Sun']"

MONTH_SEASONALITY_SQL = _over_clean(f"""
SELECT m AS month, {_MONTHS}[m] AS month_name, total_sales, line_count, mean_sales FROM (
  SELECT CAST(month(ORDERDATE) AS INTEGER) AS m, SUM(SALES) AS total_sales, COUNT(*) AS line_count, AVG(SALES) AS mean_sales
  FROM c GROUP BY 1) ORDER BY 1""")

WEEKDAY_SEASONALITY_SQL = _over_clean(f"""
SELECT w AS weekday, {_DAYS}[w + 1] AS weekday_name, total_sales FROM (
  SELECT CAST(isodow(ORDERDATE) - 1 AS INTEGER) AS w, SUM(SALES) AS total_sales FROM c GROUP BY 1) ORDER BY 1""")


def _correlation_sql(cols) -> str:
    parts = []
    for a in cols:
        for b in cols:
            ok = f"regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0"
            r = "1.0" if a == b else (f"greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / "
                                      f"sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))))")
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN {ok} THEN {r} END AS r FROM c")
    return _over_clean("\nUNION ALL ".join(parts))


CORRELATION_MATRIX_SQL = _correlation_sql(CORRELATED_MEASURES)


def histogram_sql(values: str, bins: int = 30, groups: str = "") -> str:
    """Equal-width bins over ``values`` (a query yielding ``x`` and the ``groups`` columns), every
    group with every bin; bins are [lower, upper) and the last one also holds the maximum."""
    g = f"{groups}, " if groups else ""
    sel = "".join(f"bins.{x.strip()}, " for x in groups.split(",")) if groups else ""
    grid_groups = f"(SELECT DISTINCT {groups} FROM v) gr CROSS JOIN " if groups else ""
    on_groups = "".join(f" AND v.{x.strip()} IS NOT DISTINCT FROM bins.{x.strip()}" for x in groups.split(",")) if groups else ""
    return f"""
v AS ({values}),
b AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
             CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi FROM v),
bins AS (SELECT {g}CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / {bins}) AS lower,
                CASE WHEN i = {bins} THEN hi ELSE lo + i * ((hi - lo) / {bins}) END AS upper
         FROM {grid_groups}b CROSS JOIN range(1, {bins + 1}) r(i))
SELECT {sel}bins.bin, bins.lower, bins.upper, COUNT(v.x) AS count
FROM bins LEFT JOIN v ON v.x >= bins.lower AND (v.x < bins.upper OR (bins.bin = {bins} AND v.x <= bins.upper)){on_groups}
GROUP BY ALL"""


SALES_HISTOGRAM_SQL = _over_clean(", " + histogram_sql("SELECT SALES AS x FROM c WHERE SALES IS NOT NULL"))

SALES_BOX_STATS_SQL = _over_clean("""
, q AS (SELECT PRODUCTLINE, quantile_cont(SALES, 0.25) AS q1, quantile_cont(SALES, 0.5) AS median,
               quantile_cont(SALES, 0.75) AS q3 FROM c GROUP BY 1)
SELECT q.PRODUCTLINE, q1, median, q3,
       MIN(SALES) FILTER (WHERE SALES >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       MAX(SALES) FILTER (WHERE SALES <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       COUNT(*) FILTER (WHERE SALES < q1 - 1.5 * (q3 - q1) OR SALES > q3 + 1.5 * (q3 - q1)) AS outliers
FROM c JOIN q USING (PRODUCTLINE) GROUP BY q.PRODUCTLINE, q1, median, q3""")

OUTLIER_RATES_SQL = _over_clean("\nUNION ALL ".join(f"""
SELECT '{m}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT COUNT(*) FROM c WHERE {m} < q1 - 1.5 * (q3 - q1) OR {m} > q3 + 1.5 * (q3 - q1)) AS outlier_count,
       100.0 * (SELECT COUNT(*) FROM c WHERE {m} < q1 - 1.5 * (q3 - q1) OR {m} > q3 + 1.5 * (q3 - q1)) / (SELECT COUNT(*) FROM c)
         AS outlier_pct
FROM (SELECT quantile_cont(CAST({m} AS DOUBLE), 0.25) AS q1, quantile_cont(CAST({m} AS DOUBLE), 0.75) AS q3 FROM c)"""
                                                    for m in POSITIVE_COLUMNS))

PRODUCT_PERFORMANCE_SQL = _over_clean("""
SELECT PRODUCTCODE, PRODUCTLINE, SUM(SALES) AS total_sales, COUNT(*) AS line_count,
       CAST(SUM(QUANTITYORDERED) AS BIGINT) AS total_quantity, AVG(PRICEEACH) AS mean_price,
       SUM(SALES) / COUNT(*) AS sales_per_line
FROM c GROUP BY 1, 2 ORDER BY total_sales DESC, 1, 2""")

GEO_PERFORMANCE_SQL = _over_clean("""
SELECT COUNTRY, TERRITORY, SUM(SALES) AS total_sales, COUNT(DISTINCT ORDERNUMBER) AS orders,
       COUNT(DISTINCT CUSTOMERNAME) AS customers, SUM(SALES) / COUNT(DISTINCT CUSTOMERNAME) AS sales_per_customer
FROM c GROUP BY 1, 2 ORDER BY total_sales DESC""")

TERRITORY_SUMMARY_SQL = _over_clean("""
SELECT TERRITORY, SUM(SALES) AS total_sales, COUNT(DISTINCT CUSTOMERNAME) AS customers,
       COUNT(DISTINCT PRODUCTLINE) AS product_lines, SUM(SALES) / COUNT(DISTINCT CUSTOMERNAME) AS sales_per_customer
FROM c GROUP BY 1 ORDER BY total_sales DESC""")

DEAL_SIZE_SUMMARY_SQL = _over_clean("""
SELECT DEALSIZE, round_even(SUM(SALES), 2) AS total_sales, round_even(AVG(SALES), 2) AS mean_sales,
       COUNT(*) AS line_count, round_even(AVG(QUANTITYORDERED), 2) AS mean_quantity
FROM c GROUP BY 1""")

STATUS_SUMMARY_SQL = _over_clean("""
SELECT STATUS, COUNT(*) AS line_count, round_even(SUM(SALES), 2) AS total_sales, round_even(AVG(SALES), 2) AS mean_sales
FROM c GROUP BY 1""")

_TOP20 = """(SELECT CUSTOMERNAME, SUM(SALES) AS total_sales, COUNT(DISTINCT ORDERNUMBER) AS orders
             FROM c GROUP BY 1 ORDER BY total_sales DESC, CUSTOMERNAME LIMIT 20)"""

TOP_CUSTOMERS_SQL = _over_clean(f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_sales DESC, CUSTOMERNAME) AS INTEGER) AS rank, CUSTOMERNAME, total_sales, orders
FROM {_TOP20} t""")

CUSTOMER_CONCENTRATION_SQL = _over_clean(f"""
SELECT (SELECT SUM(total_sales) FROM {_TOP20} t) AS top20_sales, (SELECT SUM(SALES) FROM c) AS total_sales,
       100.0 * (SELECT SUM(total_sales) FROM {_TOP20} t) / (SELECT SUM(SALES) FROM c) AS top20_pct""")

SALES_SUMMARY_SQL = _over_clean("""
SELECT * FROM (VALUES
  ('total_sales', (SELECT CAST(CAST(ROUND(SUM(SALES), 2) AS DECIMAL(38, 2)) AS VARCHAR) FROM c)),
  ('orders', (SELECT CAST(COUNT(DISTINCT ORDERNUMBER) AS VARCHAR) FROM c)),
  ('customers', (SELECT CAST(COUNT(DISTINCT CUSTOMERNAME) AS VARCHAR) FROM c)),
  ('products', (SELECT CAST(COUNT(DISTINCT PRODUCTCODE) AS VARCHAR) FROM c)),
  ('countries', (SELECT CAST(COUNT(DISTINCT COUNTRY) AS VARCHAR) FROM c)),
  ('average_order_value', (SELECT CAST(CAST(ROUND(AVG(t), 2) AS DECIMAL(38, 2)) AS VARCHAR)
                           FROM (SELECT SUM(SALES) AS t FROM c GROUP BY ORDERNUMBER))),
  ('first_date', (SELECT strftime(MIN(ORDERDATE), '%Y-%m-%d') FROM c)),
  ('last_date', (SELECT strftime(MAX(ORDERDATE), '%Y-%m-%d') FROM c))
) v(metric, value)""")

KEY_INSIGHTS_SQL = _over_clean(f"""
, bm AS (SELECT CAST(month(ORDERDATE) AS INTEGER) AS m FROM c GROUP BY 1 ORDER BY SUM(SALES) DESC, 1 LIMIT 1)
SELECT (SELECT PRODUCTLINE FROM c GROUP BY 1 ORDER BY SUM(SALES) DESC, 1 LIMIT 1) AS top_product_line,
       (SELECT m FROM bm) AS best_month, (SELECT {_MONTHS}[m] FROM bm) AS best_month_name,
       (SELECT TERRITORY FROM c GROUP BY 1 ORDER BY SUM(SALES) DESC, 1 LIMIT 1) AS top_territory,
       (SELECT AVG(t) FROM (SELECT SUM(SALES) AS t FROM c GROUP BY ORDERNUMBER)) AS average_order_value,
       100.0 * (SELECT SUM(total_sales) FROM {_TOP20} t) / (SELECT SUM(SALES) FROM c) AS top20_pct,
       (SELECT DEALSIZE FROM c GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1) AS common_deal_size""")

_RAW_NUMERIC = ("ORDERNUMBER", "QUANTITYORDERED", "PRICEEACH", "ORDERLINENUMBER", "SALES", "QTR_ID", "MONTH_ID", "YEAR_ID",
                "MSRP")
_RAW_ALL = [c.strip() for c in _LINE_COLUMNS.split(",")]

DESCRIBE_NUMERIC_SQL = "\nUNION ALL ".join(f"""
SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG(CAST({c} AS DOUBLE)) AS mean, STDDEV_SAMP(CAST({c} AS DOUBLE)) AS std,
       CAST(MIN({c}) AS DOUBLE) AS min, quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25,
       quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50, quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75,
       CAST(MAX({c}) AS DOUBLE) AS max FROM order_lines""" for c in _RAW_NUMERIC)

NULL_PROFILE_SQL = "SELECT * FROM (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"ROUND(100.0 * COUNT(*) FILTER (WHERE {c} IS NULL) / COUNT(*), 2) AS null_pct FROM order_lines" for c in _RAW_ALL
) + ") ORDER BY null_count DESC, column_name"

RULE_VIOLATIONS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} <= 0) AS violations, "
    f"100.0 * COUNT(*) FILTER (WHERE {c} <= 0) / COUNT(*) AS violation_pct FROM order_lines" for c in POSITIVE_COLUMNS)

VALUE_RANGES_SQL = "\nUNION ALL ".join(
    [f"SELECT '{c}' AS column_name, CAST(MIN({c}) AS DOUBLE) AS min_value, CAST(MAX({c}) AS DOUBLE) AS max_value "
     f"FROM order_lines" for c in _RAW_NUMERIC]
    + [f"SELECT 'ORDERDATE', CAST(MIN(d) AS DOUBLE), CAST(MAX(d) AS DOUBLE) FROM (SELECT "
       f"date_diff('day', DATE '1970-01-01', CAST({_PARSED_ORDERDATE} AS DATE)) AS d FROM order_lines)"])

CLEANING_RETENTION_SQL = _over_clean(f"""
SELECT b AS rows_before, a AS rows_after, b - a AS rows_removed, ROUND(100.0 * a / b, 2) AS retention_pct,
       n AS null_cells_after
FROM (SELECT (SELECT COUNT(*) FROM order_lines) AS b, (SELECT COUNT(*) FROM c) AS a,
             (SELECT CAST({' + '.join(f'COUNT(*) FILTER (WHERE {x} IS NULL)' for x in _RAW_ALL)} AS BIGINT) FROM c) AS n)""")

CLEANING_STAGE_REPORT_SQL = f"""
WITH f AS (SELECT * REPLACE (COALESCE(STATE, 'Unknown') AS STATE, COALESCE(POSTALCODE, 'Unknown') AS POSTALCODE)
           FROM order_lines
           WHERE ORDERNUMBER IS NOT NULL AND SALES IS NOT NULL AND ORDERDATE IS NOT NULL AND CUSTOMERNAME IS NOT NULL),
d AS (SELECT * REPLACE ({_PARSED_ORDERDATE} AS ORDERDATE) FROM f),
dd AS (SELECT * FROM d WHERE ORDERDATE IS NOT NULL),
u AS (SELECT DISTINCT * FROM dd),
p AS (SELECT * FROM u WHERE QUANTITYORDERED > 0 AND PRICEEACH > 0 AND SALES > 0),
s AS (SELECT 1 AS step, 'input' AS stage, (SELECT COUNT(*) FROM order_lines) AS rows
      UNION ALL SELECT 2, 'complete', (SELECT COUNT(*) FROM f)
      UNION ALL SELECT 3, 'dated', (SELECT COUNT(*) FROM dd)
      UNION ALL SELECT 4, 'distinct', (SELECT COUNT(*) FROM u)
      UNION ALL SELECT 5, 'positive', (SELECT COUNT(*) FROM p))
SELECT CAST(step AS INTEGER) AS step, stage, rows, COALESCE(LAG(rows) OVER (ORDER BY step) - rows, 0) AS dropped FROM s"""

_CRITICAL_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in CRITICAL_COLUMNS)
_DATED_COLUMNS = _LINE_COLUMNS.replace("SALES, ORDERDATE,", "SALES, CAST(_ts AS VARCHAR) AS ORDERDATE,")

ORDER_LINES_DROPPED_ROWS_SQL = f"""
WITH f AS (SELECT *, {_PARSED_ORDERDATE} AS _ts
           FROM (SELECT * REPLACE (COALESCE(STATE, 'Unknown') AS STATE, COALESCE(POSTALCODE, 'Unknown') AS POSTALCODE)
                 FROM order_lines)),
c AS (SELECT * FROM f WHERE {_CRITICAL_PRESENT}),
u AS (SELECT {_DATED_COLUMNS}, COUNT(*) AS n FROM c WHERE _ts IS NOT NULL GROUP BY ALL)
SELECT 'complete' AS stage, CAST(1 AS BIGINT) AS removed, {_LINE_COLUMNS} FROM f WHERE NOT ({_CRITICAL_PRESENT})
UNION ALL SELECT 'dated', 1, {_LINE_COLUMNS} FROM c WHERE _ts IS NULL
UNION ALL SELECT 'distinct', n - 1, {_LINE_COLUMNS} FROM u WHERE n > 1
UNION ALL SELECT 'positive', 1, {_LINE_COLUMNS} FROM u
          WHERE NOT COALESCE(QUANTITYORDERED > 0 AND PRICEEACH > 0 AND SALES > 0, false)"""

CATEGORICAL_TOP_VALUES_SQL = _over_clean("""
, f AS (""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, COUNT(*) AS count FROM c WHERE {c} IS NOT NULL GROUP BY 2" for c in CATEGORICAL_COLUMNS) + """),
u AS (""" + "\nUNION ALL ".join(f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) AS \"unique\" FROM c" for c in CATEGORICAL_COLUMNS) + """)
SELECT column_name, "unique", CAST(rank AS INTEGER) AS rank, value, count FROM (
  SELECT f.*, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rank FROM f) JOIN u USING (column_name)
WHERE rank <= 10""")

TOP_COUNTRIES_BY_SALES_SQL = _over_clean("""
SELECT COUNTRY, SUM(SALES) AS total_sales FROM c GROUP BY 1 ORDER BY total_sales DESC, COUNTRY LIMIT 15""")

ANNUAL_SALES_SQL = _over_clean("SELECT YEAR_ID, SUM(SALES) AS total_sales FROM c GROUP BY 1 ORDER BY 1")

COMPLETE_ORDER_LINES_SQL = "SELECT * FROM order_lines WHERE NOT (" + " OR ".join(f"{c} IS NULL" for c in (
    "ORDERNUMBER QUANTITYORDERED PRICEEACH ORDERLINENUMBER SALES ORDERDATE STATUS QTR_ID MONTH_ID YEAR_ID PRODUCTLINE MSRP PRODUCTCODE "
    "CUSTOMERNAME PHONE ADDRESSLINE1 ADDRESSLINE2 CITY STATE POSTALCODE COUNTRY TERRITORY CONTACTLASTNAME CONTACTFIRSTNAME DEALSIZE").split()) + ")"
