"""The sales analysis run: cleaning, then exploration reports, then insight reports.

Each stage writes its tables under one output folder. The cleaned lines are written once and every
later report reads them, so the raw table is scanned a single time. A failing step stops the run
at its stage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from bistro.plans import customers as C
from bistro.plans import sales as S
from bistro.session import scratch_path
from bistro.sources.files import read_parquet, write_parquet

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a step of the run fails; names the stage and step."""


def exploration_reports(lines: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The exploration stage: report name to a builder over the cleaned lines."""
    return {
        "productline_summary": lambda: S.productline_summary(lines),
        "monthly_sales_trend": lambda: S.monthly_sales_trend(lines),
        "quarterly_totals": lambda: S.quarterly_totals(lines),
        "territory_share": lambda: S.territory_share(lines),
        "territory_productline_matrix": lambda: S.territory_productline_matrix(lines),
        "deal_size_summary": lambda: S.deal_size_summary(lines),
        "status_summary": lambda: S.status_summary(lines),
        "correlation_matrix": lambda: S.measure_correlations(lines),
        "sales_histogram": lambda: S.sales_histogram(lines),
        "sales_box_stats": lambda: S.sales_box_stats(lines),
        "top_customers": lambda: S.top_customers(lines),
        "sales_summary": lambda: S.sales_summary(lines),
    }


def insight_reports(lines: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The insight stage: report name to a builder over the cleaned lines. Customers are segmented once for
    both reports on segments."""
    @cache
    def segments() -> DataFrame:
        return C.rfm_segments(C.rfm_scores(C.rfm_metrics(lines)))
    return {
        "rfm_segments": segments,
        "segment_summary": lambda: C.segment_summary(segments()),
        "month_seasonality": lambda: S.month_seasonality(lines),
        "weekday_seasonality": lambda: S.weekday_seasonality(lines),
        "product_performance": lambda: S.product_performance(lines),
        "geo_performance": lambda: S.geo_performance(lines),
        "territory_summary": lambda: S.territory_summary(lines),
        "customer_concentration": lambda: S.customer_concentration(lines),
        "key_insights": lambda: S.key_insights(lines),
    }


def run_sales_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the three stages in order and returns (stage, report, rows, path) for every table written."""
    base = (out_dir or scratch_path(spark, "sales-analysis")).rstrip("/")
    written: list[tuple[str, str, int, str]] = []

    def emit(stage: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = f"{base}/{stage}/{name}"
        try:
            write_parquet(build(), path)
            out = read_parquet(spark, path)
            written.append((stage, name, out.count(), path))
        except Exception as exc:
            raise StageFailed(f"stage {stage!r} failed at {name!r}") from exc
        log.info("%s/%s written", stage, name)
        return out

    lines = emit("cleaning", "clean_order_lines", lambda: S.clean_order_lines(S.load_order_lines(spark, data_dir)))
    for name, build in exploration_reports(lines).items():
        emit("exploration", name, build)
    for name, build in insight_reports(lines).items():
        emit("insights", name, build)
    return spark.createDataFrame(written, "stage string, report string, rows bigint, path string")
