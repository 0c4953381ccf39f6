"""Sales mart: the star schema of the cleaned order lines and the multidimensional reports for dashboards.

Every job reads the landed sales lines, cleans them and keeps only the columns it needs. Names and
codes are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bistro.functions.numeric import MONEY, exact_sum
from bistro.functions.text import strip_lower
from bistro.operators.ranking import rank_first
from bistro.plans.sales import CLEAN_ORDER_LINES_SQL, cleaned_lines
from bistro.session import cut_lineage, scratch_path
from bistro.sources.files import read_parquet, write_parquet, write_partitioned

CUBE_DIMENSIONS = ("TERRITORY", "PRODUCTLINE", "ORDER_YEAR")
PROBLEM_STATUSES = ("cancelled", "disputed")
PROBLEM_FACTORS = ("PRODUCTLINE", "TERRITORY", "DEALSIZE")


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, lines and distinct orders for every combination of territory, product line and year, with
    all subtotals; a null dimension covers all its values.

    Lines are first summed per order, so the cube expands one row per order and combination, not one
    per line, and the distinct orders of a hot territory are counted by many tasks.
    """
    per_order = cleaned_lines(spark, data_dir).groupBy(*CUBE_DIMENSIONS, "ORDERNUMBER").agg(
        F.sum(F.col("SALES").cast(MONEY)).alias("_sales"), F.count(F.lit(1)).alias("_lines"))
    return per_order.cube(*CUBE_DIMENSIONS).agg(
        exact_sum("_sales").alias("sales"), F.sum("_lines").alias("line_count"),
        F.count_distinct("ORDERNUMBER").alias("order_count"))


def problem_order_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cancelled and disputed lines per product line, territory and deal size, and its ratio to
    the share among all lines (null without any problem line).

    One aggregate over the lines serves all three factors.
    """
    problem = strip_lower("STATUS").isin(*PROBLEM_STATUSES)
    combined = cleaned_lines(spark, data_dir).groupBy(*PROBLEM_FACTORS).agg(
        F.count(F.lit(1)).alias("_lines"), F.count_if(problem).alias("_problems"),
        F.sum(F.when(problem, F.col("SALES").cast(MONEY))).alias("_sales"))
    per_value = combined.unpivot(["_lines", "_problems", "_sales"], list(PROBLEM_FACTORS), "factor", "value") \
        .groupBy("factor", "value").agg(
            F.sum("_lines").alias("line_count"), F.sum("_problems").alias("problem_lines"),
            F.coalesce(exact_sum("_sales"), F.lit(0.0)).alias("problem_sales"))
    pct = F.col("problem_lines") * 100.0 / F.col("line_count")
    # The values of a factor cover all lines, so their totals are those of the table.
    whole = Window.partitionBy("factor")
    overall = F.sum("problem_lines").over(whole) * 100.0 / F.sum("line_count").over(whole)
    return per_value.select("factor", "value", "line_count", "problem_lines", "problem_sales", pct.alias("problem_pct"),
                            F.try_divide(pct, overall).alias("ratio"))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each later month.

    After the distinct step a customer has at most one row per calendar month, however many lines.
    """
    months = cleaned_lines(spark, data_dir).select(
        "CUSTOMERNAME", F.trunc(F.to_date("ORDERDATE"), "month").alias("_month")).distinct()
    first = F.min("_month").over(Window.partitionBy("CUSTOMERNAME"))
    number = (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", number.cast("int").alias("month_number")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    # All customers of a cohort are active in its month 0.
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "month_number", "cohort_size", "active_customers",
        (F.col("active_customers") * 100.0 / F.col("cohort_size")).alias("retention_pct"))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share an order, with the orders holding both, support and lift.

    Products count once per order. The distinct (order, product) rows are checkpointed, since the
    pairs, the orders per product and the number of orders all come from them.
    """
    baskets = cut_lineage(cleaned_lines(spark, data_dir).select("ORDERNUMBER", "PRODUCTCODE").distinct())
    orders = baskets.agg(F.count_distinct("ORDERNUMBER")).first()[0]
    per_product = baskets.groupBy("PRODUCTCODE").agg(F.count(F.lit(1)).alias("_orders"))

    def side(name: str) -> DataFrame:
        return baskets.withColumnRenamed("PRODUCTCODE", name)

    def orders_of(name: str) -> DataFrame:
        return per_product.select(F.col("PRODUCTCODE").alias(name), F.col("_orders").alias(f"_{name}"))

    pairs = side("product_a").join(side("product_b"), "ORDERNUMBER").where("product_a < product_b") \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count"))
    lift = F.col("order_count").cast("double") * F.lit(orders) / (F.col("_product_a").cast("double") * F.col("_product_b"))
    return pairs.join(orders_of("product_a"), "product_a").join(orders_of("product_b"), "product_b").select(
        "product_a", "product_b", "order_count", (F.col("order_count") / F.lit(orders)).alias("support"), lift.alias("lift"))


def _latest(lines: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per ``key`` with the attributes of its latest line (by date, then order and line number)."""
    newest = F.max_by(F.struct(*attributes), F.struct("ORDERDATE", "ORDERNUMBER", "ORDERLINENUMBER"))
    return lines.groupBy(key).agg(newest.alias("_latest")).select(key, "_latest.*")


def _check_dimension(facts: DataFrame, dimension: DataFrame, key: str) -> None:
    if not dimension.groupBy(key).count().where("count > 1").isEmpty():
        raise ValueError(f"{key} is not unique in its dimension")
    if not facts.join(dimension, key, "left_anti").isEmpty():
        raise ValueError(f"a fact row has no dimension row for its {key}")


def load_sales_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the star schema and returns every fact row with its dimensions' columns.

    Four tables go to ``out_dir`` (a new folder by default): ``customers``, ``products`` and ``days``
    with one row per key, and ``facts`` with one row per cleaned line, partitioned by year and month.
    Customers and products carry the attributes of their latest line. The load fails if a dimension
    key repeats or a fact lacks its dimension row.
    """
    day = F.to_date("ORDERDATE")
    lines = cut_lineage(cleaned_lines(spark, data_dir).select(
        "ORDERNUMBER", "ORDERLINENUMBER", "ORDERDATE", "CUSTOMERNAME", "CITY", "COUNTRY", "TERRITORY", "PRODUCTCODE",
        "PRODUCTLINE", "MSRP", "QUANTITYORDERED", "PRICEEACH", "SALES", day.alias("order_day")))
    target = out_dir or scratch_path(spark, "sales-warehouse")

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_parquet(df, f"{target}/{name}")
        return read_parquet(spark, f"{target}/{name}")

    customers = stored(rank_first(_latest(lines, "CUSTOMERNAME", ["CITY", "COUNTRY", "TERRITORY"]), ["CUSTOMERNAME"],
                                  "customer_key"), "customers")
    products = stored(rank_first(_latest(lines, "PRODUCTCODE", ["PRODUCTLINE", "MSRP"]), ["PRODUCTCODE"], "product_key"),
                      "products")
    calendar = {"order_year": F.year("order_day"), "order_quarter": F.quarter("order_day"), "order_month": F.month("order_day")}
    days = stored(lines.select("order_day").distinct().withColumns(calendar), "days")

    keyed = lines.join(customers.select("CUSTOMERNAME", "customer_key"), "CUSTOMERNAME", "left") \
        .join(products.select("PRODUCTCODE", "product_key"), "PRODUCTCODE", "left")
    measures = keyed.select("ORDERNUMBER", "ORDERLINENUMBER", "order_day", "customer_key", "product_key", "QUANTITYORDERED",
                            "PRICEEACH", "SALES", calendar["order_year"].alias("order_year"),
                            calendar["order_month"].alias("order_month"))
    write_partitioned(measures, f"{target}/facts", ["order_year", "order_month"])
    facts = read_parquet(spark, f"{target}/facts", measures.schema)
    for dimension, key in ((customers, "customer_key"), (products, "product_key"), (days, "order_day")):
        _check_dimension(facts, dimension, key)

    star = facts.join(days, ["order_day", "order_year", "order_month"]).join(customers, "customer_key").join(products, "product_key")
    return star.select("ORDERNUMBER", "ORDERLINENUMBER", "order_day", "order_year", "order_quarter", "order_month",
                       "customer_key", "CUSTOMERNAME", "CITY", "COUNTRY", "TERRITORY", "product_key", "PRODUCTCODE",
                       "PRODUCTLINE", "MSRP", "QUANTITYORDERED", "PRICEEACH", "SALES")


# Reference SQL (DuckDB) -------------------------------------------------------------------------

SALES_CUBE_SQL = f"""
SELECT TERRITORY, PRODUCTLINE, ORDER_YEAR, SUM(SALES) AS sales, COUNT(*) AS line_count,
       COUNT(DISTINCT ORDERNUMBER) AS order_count
FROM ({CLEAN_ORDER_LINES_SQL}) GROUP BY CUBE (TERRITORY, PRODUCTLINE, ORDER_YEAR)"""

PROBLEM_ORDER_FACTORS_SQL = f"""
WITH c AS (SELECT *, lower(trim(STATUS)) IN ('cancelled', 'disputed') AS problem FROM ({CLEAN_ORDER_LINES_SQL})),
f AS ({" UNION ALL ".join(f"SELECT '{c}' AS factor, {c} AS value, SALES, problem FROM c" for c in PROBLEM_FACTORS)})
SELECT factor, value, COUNT(*) AS line_count, COUNT(*) FILTER (WHERE problem) AS problem_lines,
       COALESCE(SUM(SALES) FILTER (WHERE problem), 0) AS problem_sales,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE problem) / COUNT(*) AS problem_pct,
       (COUNT(*) FILTER (WHERE problem) / COUNT(*))
           / NULLIF((SELECT COUNT(*) FILTER (WHERE problem) / COUNT(*) FROM c), 0) AS ratio
FROM f GROUP BY factor, value"""

CUSTOMER_COHORTS_SQL = f"""
WITH m AS (SELECT DISTINCT CUSTOMERNAME, CAST(date_trunc('month', ORDERDATE) AS DATE) AS mon FROM ({CLEAN_ORDER_LINES_SQL})),
f AS (SELECT CUSTOMERNAME, MIN(mon) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, mon) AS INTEGER) AS month_number, cohort_size,
       COUNT(*) AS active_customers, 100.0::DOUBLE * COUNT(*) / cohort_size AS retention_pct
FROM m JOIN f USING (CUSTOMERNAME) JOIN s USING (cohort_month) GROUP BY 1, 2, 3"""

PRODUCT_AFFINITY_SQL = f"""
WITH b AS (SELECT DISTINCT ORDERNUMBER, PRODUCTCODE AS p FROM ({CLEAN_ORDER_LINES_SQL})),
n AS (SELECT p, COUNT(*) AS orders FROM b GROUP BY 1),
t AS (SELECT COUNT(DISTINCT ORDERNUMBER) AS orders FROM b),
q AS (SELECT x.p AS product_a, y.p AS product_b, COUNT(*) AS order_count
      FROM b x JOIN b y ON x.ORDERNUMBER = y.ORDERNUMBER AND x.p < y.p GROUP BY 1, 2)
SELECT product_a, product_b, order_count, order_count / t.orders AS support,
       order_count * t.orders / (CAST(na.orders AS DOUBLE) * nb.orders) AS lift
FROM q JOIN n na ON na.p = product_a JOIN n nb ON nb.p = product_b, t"""

# Keys number the names and codes in code-point order.
LOAD_SALES_WAREHOUSE_SQL = f"""
WITH c AS ({CLEAN_ORDER_LINES_SQL}),
latest AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY CUSTOMERNAME ORDER BY ORDERDATE DESC, ORDERNUMBER DESC, ORDERLINENUMBER DESC) AS rc,
                  ROW_NUMBER() OVER (PARTITION BY PRODUCTCODE ORDER BY ORDERDATE DESC, ORDERNUMBER DESC, ORDERLINENUMBER DESC) AS rp FROM c),
cu AS (SELECT ROW_NUMBER() OVER (ORDER BY CUSTOMERNAME) AS customer_key, CUSTOMERNAME, CITY, COUNTRY, TERRITORY FROM latest WHERE rc = 1),
pr AS (SELECT ROW_NUMBER() OVER (ORDER BY PRODUCTCODE) AS product_key, PRODUCTCODE, PRODUCTLINE, MSRP FROM latest WHERE rp = 1)
SELECT ORDERNUMBER, ORDERLINENUMBER, CAST(ORDERDATE AS DATE) AS order_day, CAST(year(ORDERDATE) AS INTEGER) AS order_year,
       CAST(quarter(ORDERDATE) AS INTEGER) AS order_quarter, CAST(month(ORDERDATE) AS INTEGER) AS order_month,
       customer_key, cu.CUSTOMERNAME, cu.CITY, cu.COUNTRY, cu.TERRITORY, product_key, pr.PRODUCTCODE, pr.PRODUCTLINE, pr.MSRP,
       QUANTITYORDERED, PRICEEACH, SALES
FROM c JOIN cu ON c.CUSTOMERNAME = cu.CUSTOMERNAME JOIN pr ON c.PRODUCTCODE = pr.PRODUCTCODE"""
