"""Customer analytics on the cleaned sales lines: RFM metrics, quartile scores, named segments and
k-means clusters.

The per-customer table is small next to the lines, but it still grows with the data, so every
step is a distributed job: ranking uses range partitioning instead of a global window, quartile
edges come from the exact distributed quantiles, and only edges and cluster centres reach the
driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bistro.functions.dates import elapsed_days
from bistro.functions.numeric import concat_text, exact_sum
from bistro.operators.clustering import kmeans_segments as fit_kmeans
from bistro.operators.clustering import standardize
from bistro.operators.quantiles import quantile_table
from bistro.operators.ranking import bin_by_edges, rank_first
from bistro.plans.sales import clean_order_lines, cleaned_lines, load_order_lines
from bistro.session import cut_lineage, scratch_path, table_path
from bistro.sources.files import read_parquet, write_parquet

QUARTILES = (0.25, 0.5, 0.75)
RFM_FEATURES = ("recency_z", "frequency_z", "monetary_z")

# Segment rules on (r, f, m) scores, first match wins.
SEGMENT_RULES = (
    ("Champions", lambda r, f, m: (r >= 3) & (f >= 3) & (m >= 3)),
    ("Loyal Customers", lambda r, f, m: (r >= 3) & (f >= 2)),
    ("Potential Loyalists", lambda r, f, m: r >= 3),
    ("At Risk", lambda r, f, m: (f >= 3) & (m >= 3)),
    ("Lost", lambda r, f, m: (r <= 2) & (f <= 2)),
)
OTHER_SEGMENT = "Others"


def rfm_metrics(lines: DataFrame) -> DataFrame:
    """Per customer: whole days from the last order to the snapshot (latest order + 1 day),
    distinct orders and total sales.

    The distinct count is planned as a two-level aggregate keyed by (customer, order), so a
    customer holding a large share of the lines is spread over many tasks. The per-customer
    aggregate is checkpointed once; the snapshot and every later step (ranks, quartile edges,
    clustering) read it instead of the lines.
    """
    per = lines.groupBy("CUSTOMERNAME").agg(
        F.max("ORDERDATE").alias("_last"), F.count_distinct("ORDERNUMBER").cast("long").alias("frequency"),
        exact_sum("SALES").alias("monetary"))
    per = cut_lineage(per)
    latest = per.agg(F.max("_last")).first()[0]
    if latest is None:
        snapshot = F.lit(None).cast("timestamp_ntz")
    else:
        snapshot = F.lit((latest + dt.timedelta(days=1)).isoformat(sep=" ")).cast("timestamp_ntz")
    return per.select("CUSTOMERNAME", elapsed_days("_last", snapshot).alias("recency"), "frequency", "monetary")


def _exact_edges(metrics: DataFrame, cols: list[str]) -> dict[str, list[float | None]]:
    rows = {r["column_name"]: r for r in quantile_table(metrics, cols, QUARTILES, ["e1", "e2", "e3"]).collect()}
    return {c: [rows[c][e] if c in rows else None for e in ("e1", "e2", "e3")] for c in cols}


def _approx_edges(metrics: DataFrame, cols: list[str], accuracy: int) -> dict[str, list[float | None]]:
    rows = {r["column_name"]: r for r in
            quantile_table(metrics, cols, QUARTILES, ["e1", "e2", "e3"], exact=False, accuracy=accuracy).collect()}
    return {c: [rows[c][e] if c in rows else None for e in ("e1", "e2", "e3")] for c in cols}


def frequency_rank(metrics: DataFrame) -> DataFrame:
    """Adds ``f_rank``: 1..n by frequency ascending, ties by customer name."""
    return rank_first(metrics, ["frequency", "CUSTOMERNAME"], rank_col="f_rank")


def _scores(ranked: DataFrame, edges: dict[str, list]) -> DataFrame:
    lit = {k: [F.lit(v).cast("double") for v in vs] for k, vs in edges.items()}
    return ranked.withColumns({
        "r_score": (F.lit(5) - bin_by_edges("recency", lit["recency"])).cast("int"),
        "f_score": bin_by_edges("f_rank", lit["f_rank"]),
        "m_score": bin_by_edges("monetary", lit["monetary"]),
    })


def rfm_scores(metrics: DataFrame) -> DataFrame:
    """Quartile scores 1..4 and the three-digit code.

    Edges are the interpolated 25th, 50th and 75th percentiles; a value's bin is 1 + edges strictly
    below it. Recency is reversed (5 - bin). Frequency is scored on its rank, whose quartiles are
    known from the customer count alone: 1 + p (n - 1).
    """
    ranked = frequency_rank(metrics)
    n = metrics.count()
    edges = _exact_edges(metrics, ["recency", "monetary"])
    edges["f_rank"] = [1 + p * (n - 1) for p in QUARTILES] if n else [None] * 3
    scored = _scores(ranked, edges)
    return scored.select("CUSTOMERNAME", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
                         concat_text("r_score", "f_score", "m_score").alias("rfm_code"))


def approx_rfm_scores(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As ``rfm_scores`` with sketch edges (input values within n / accuracy ranks of the exact
    quartile positions), for customer bases too large for exact percentiles. The edges used are
    returned on every row."""
    ranked = frequency_rank(metrics)
    edges = _approx_edges(ranked, ["recency", "f_rank", "monetary"], accuracy)
    scored = _scores(ranked, edges)
    edge_cols = {f"{p}_edge{i + 1}": F.lit(edges[c][i]).cast("double")
                 for p, c in (("r", "recency"), ("f", "f_rank"), ("m", "monetary")) for i in range(3)}
    return scored.select("CUSTOMERNAME", *[v.alias(k) for k, v in edge_cols.items()], "r_score", "f_score", "m_score")


def segment_of(r, f, m):
    """Segment name from score columns by the fixed rules."""
    expr = None
    for name, rule in SEGMENT_RULES:
        cond = rule(r, f, m)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER_SEGMENT))


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Adds the named segment from the three scores."""
    return scores.withColumn("segment", segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers, their share of all customers and their total monetary value per segment."""
    total = segments.count()
    out = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"),
                                          exact_sum("monetary").alias("monetary"))
    return out.select("segment", "customers", (F.col("customers") * 100.0 / F.lit(total)).alias("share_pct"),
                      "monetary").orderBy(F.col("monetary").desc(), "segment")


def standardize_rfm(metrics: DataFrame) -> DataFrame:
    """Population z-scores of recency, frequency and monetary value per customer."""
    z = standardize(metrics, ["recency", "frequency", "monetary"])
    return z.select("CUSTOMERNAME", *RFM_FEATURES)


def kmeans_customer_segments(metrics: DataFrame, k: int = 4, seed: int = 42, n_init: int = 10,
                             centres_path: str | None = None) -> DataFrame:
    """Customers in k clusters on standardised RFM, best of ``n_init`` starts, numbered by ascending
    mean recency z-score. The fitted centres are written to ``centres_path`` (a new folder under the
    shared folder by default)."""
    feats = standardize_rfm(metrics)
    labelled, centres = fit_kmeans(feats, list(RFM_FEATURES), k=k, seed=seed, n_init=n_init, order_by="recency_z")
    target = centres_path or scratch_path(metrics.sparkSession, "kmeans-centres")
    write_parquet(centres, target)
    out = labelled.select("CUSTOMERNAME", "cluster")
    out.centres_path = target
    return out


def cluster_profile(labels: DataFrame, metrics: DataFrame) -> DataFrame:
    """Size and unscaled mean recency, frequency and monetary value per cluster (2 places, half up)."""
    joined = labels.join(metrics, on="CUSTOMERNAME", how="inner")
    out = joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("recency").alias("r"), F.avg("frequency").alias("f"),
        F.avg("monetary").alias("m"))
    return out.select("cluster", "customers", F.round("r", 2).alias("recency_mean"), F.round("f", 2).alias("frequency_mean"),
                      F.round("m", 2).alias("monetary_mean")).orderBy("cluster")


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM metrics of the cleaned sales lines of ``data_dir``."""
    return rfm_metrics(cleaned_lines(spark, data_dir))


def rfm_from_raw(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily segmentation run: clean the raw lines once (written and read back), compute metrics,
    scores and segments, and publish the per-customer table, replacing it."""
    return _publish_segments(clean_order_lines(load_order_lines(spark, data_dir)), out_dir)


def _publish_segments(cleaned: DataFrame, out_dir: str | None = None) -> DataFrame:
    spark = cleaned.sparkSession
    cleaned_path = scratch_path(spark, "cleaned-lines")
    write_parquet(cleaned, cleaned_path)
    lines = read_parquet(spark, cleaned_path)
    segments = rfm_segments(rfm_scores(rfm_metrics(lines)))
    target = out_dir or scratch_path(spark, "customer-segments")
    write_parquet(segments, target)
    return read_parquet(spark, target)


def customer_segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's segment before and after the next delivery of sales lines, and whether it changed.

    The first segmentation covers the landed lines, the second also those of the next delivery; each
    publishes its own table. Lines delivered twice count once. A new customer has no previous segment
    and counts as changed.
    """
    before = rfm_from_raw(spark, data_dir)
    following = read_parquet(spark, table_path(data_dir, "order_lines_next"))
    after = _publish_segments(clean_order_lines(load_order_lines(spark, data_dir).unionByName(following), copies=None))
    previous = before.select("CUSTOMERNAME", F.col("segment").alias("previous_segment"))
    moved = after.select("CUSTOMERNAME", F.col("segment").alias("current_segment")).join(previous, "CUSTOMERNAME", "left")
    return moved.select("CUSTOMERNAME", "previous_segment", "current_segment",
                        (~F.col("previous_segment").eqNullSafe(F.col("current_segment"))).alias("changed"))


# Reference SQL (DuckDB) -------------------------------------------------------------------------

def _over_metrics(select: str) -> str:
    from bistro.plans.sales import CLEAN_ORDER_LINES_SQL
    return f"""WITH c AS ({CLEAN_ORDER_LINES_SQL}),
m0 AS (SELECT CUSTOMERNAME, MAX(ORDERDATE) AS last, COUNT(DISTINCT ORDERNUMBER) AS frequency, SUM(SALES) AS monetary
       FROM c GROUP BY 1),
m AS (SELECT CUSTOMERNAME,
             CAST((epoch_us((SELECT MAX(ORDERDATE) FROM c) + INTERVAL 1 DAY) - epoch_us(last)) // 86400000000 AS INTEGER)
               AS recency, frequency, monetary FROM m0),
e AS (SELECT quantile_cont(CAST(recency AS DOUBLE), [0.25, 0.5, 0.75]) AS r,
             quantile_cont(monetary, [0.25, 0.5, 0.75]) AS mo, COUNT(*) AS n FROM m),
s AS (SELECT m.*, CAST(5 - (1 + (recency > r[1])::INT + (recency > r[2])::INT + (recency > r[3])::INT) AS INTEGER) AS r_score,
             CAST(1 + (rk > 1 + 0.25 * (n - 1))::INT + (rk > 1 + 0.5 * (n - 1))::INT + (rk > 1 + 0.75 * (n - 1))::INT
                  AS INTEGER) AS f_score,
             CAST(1 + (monetary > mo[1])::INT + (monetary > mo[2])::INT + (monetary > mo[3])::INT AS INTEGER) AS m_score
      FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY frequency, CUSTOMERNAME) AS rk FROM m) m, e),
g AS (SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
             CASE WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Champions'
                  WHEN r_score >= 3 AND f_score >= 2 THEN 'Loyal Customers'
                  WHEN r_score >= 3 THEN 'Potential Loyalists'
                  WHEN f_score >= 3 AND m_score >= 3 THEN 'At Risk'
                  WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost'
                  ELSE 'Others' END AS segment FROM s)
{select}"""


RFM_METRICS_SQL = _over_metrics("SELECT CUSTOMERNAME, recency, frequency, monetary FROM m")
RFM_SCORES_SQL = _over_metrics(
    "SELECT CUSTOMERNAME, recency, frequency, monetary, r_score, f_score, m_score, rfm_code FROM g")
RFM_SEGMENTS_SQL = _over_metrics("SELECT CUSTOMERNAME, r_score, f_score, m_score, rfm_code, segment FROM g")
RFM_FROM_RAW_SQL = _over_metrics(
    "SELECT CUSTOMERNAME, recency, frequency, monetary, r_score, f_score, m_score, rfm_code, segment FROM g")
SEGMENT_SUMMARY_SQL = _over_metrics("""
SELECT segment, COUNT(*) AS customers, 100.0 * COUNT(*) / (SELECT COUNT(*) FROM g) AS share_pct, SUM(monetary) AS monetary
FROM g GROUP BY 1 ORDER BY monetary DESC""")
CUSTOMER_SEGMENT_MOVES_SQL = f"""
WITH all_lines AS (SELECT * FROM order_lines UNION ALL SELECT * FROM order_lines_next)
SELECT CUSTOMERNAME, b.segment AS previous_segment, a.segment AS current_segment, b.segment IS DISTINCT FROM a.segment AS changed
FROM ({RFM_FROM_RAW_SQL.replace("FROM order_lines", "FROM all_lines")}) a LEFT JOIN ({RFM_FROM_RAW_SQL}) b USING (CUSTOMERNAME)"""
STANDARDIZE_RFM_SQL = _over_metrics("SELECT CUSTOMERNAME, " + ", ".join(
    f"CASE WHEN stddev_pop(CAST({x} AS DOUBLE)) OVER () = 0 THEN 0.0 ELSE (CAST({x} AS DOUBLE) - AVG(CAST({x} AS DOUBLE)) OVER ()) "
    f"/ stddev_pop(CAST({x} AS DOUBLE)) OVER () END AS {x}_z" for x in ("recency", "frequency", "monetary")) + " FROM m")
