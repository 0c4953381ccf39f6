"""Pipelines: cleaning, sketches, the staged sales run, incremental and streaming curation."""

from __future__ import annotations

import glob
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from bistro import jobs
from bistro.plans import customers, market, run, sales
from bistro.streaming import curation


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, str(v)) for v in t))


def test_cleaning_is_idempotent_and_reports_each_stage(spark, odd):
    out = jobs.clean_order_lines(spark, odd)
    again = sales.clean_order_lines(out)
    assert _multiset(again.select(*out.columns)) == _multiset(out)
    report = out.stage_report
    assert [s for s, _, _ in report] == ["input", "complete", "dated", "distinct", "positive"]
    assert report[0][1] == sales.load_order_lines(spark, odd).count()
    assert report[-1][1] == out.count()
    assert all(dropped >= 0 for _, _, dropped in report)


def test_cleaning_does_not_depend_on_partitioning(spark, odd):
    raw = sales.load_order_lines(spark, odd)
    a = _multiset(sales.clean_order_lines(raw))
    b = _multiset(sales.clean_order_lines(raw.repartition(11, "CUSTOMERNAME")))
    assert a == b


def test_approx_distinct_counts_within_bounds(spark, sf001):
    raw = sales.load_order_lines(spark, sf001)
    exact = {c: raw.select(c).where(F.col(c).isNotNull()).distinct().count() for c in raw.columns}
    for r in jobs.approx_distinct_counts(spark, sf001).collect():
        e = exact[r.column_name]
        assert abs(r.estimate - e) <= (2 if e <= 100 else 0.05 * e), (r.column_name, r.estimate, e)


def test_approx_sales_quantiles_rank_guarantee(spark, sf001):
    values = np.sort(np.array([r.SALES for r in sales.cleaned_lines(spark, sf001).select("SALES").collect()]))
    n = len(values)
    got = jobs.approx_sales_quantiles(spark, sf001).collect()
    assert [r.p for r in got] == list(sales.QUANTILE_LEVELS)
    assert [r.value for r in got] == sorted(r.value for r in got)
    for r in got:
        assert r.value in set(values)
        assert np.searchsorted(values, r.value, "left") <= (r.p + 0.01) * n
        assert np.searchsorted(values, r.value, "right") >= (r.p - 0.01) * n


def test_sales_run_writes_every_stage_in_order(spark, sf001):
    out = jobs.run_sales_analysis(spark, sf001).collect()
    stages = [r.stage for r in out]
    assert stages[0] == "cleaning" and stages.index("insights") > stages.index("exploration")
    assert all(r.rows > 0 for r in out)
    cleaned = [r for r in out if r.report == "clean_order_lines"][0]
    assert cleaned.rows == sales.cleaned_lines(spark, sf001).count()


def test_sales_run_segments_customers_once(spark, sf001, monkeypatch):
    metrics, calls = customers.rfm_metrics, []
    monkeypatch.setattr(customers, "rfm_metrics", lambda lines: calls.append(lines) or metrics(lines))
    reports = run.insight_reports(sales.cleaned_lines(spark, sf001))
    assert reports["rfm_segments"]().count() == sum(r.customers for r in reports["segment_summary"]().collect())
    assert len(calls) == 1


def test_cleaning_sorts_no_lines_to_aggregate_them(spark, sf001):
    cleaned = sales.cleaned_lines(spark, sf001)
    assert "SortAggregate" not in cleaned._jdf.queryExecution().executedPlan().toString()


def test_a_readable_copy_of_a_line_is_kept(spark, sf001):
    raw = sales.load_order_lines(spark, sf001)
    line = sales.clean_order_lines(raw).select("ORDERNUMBER", "ORDERLINENUMBER").limit(1)
    copies = raw.join(line, ["ORDERNUMBER", "ORDERLINENUMBER"], "left_semi").select(raw.columns)
    copies = copies.withColumn("ORDERDATE", F.lit("no date")).union(copies)
    assert sales.clean_order_lines(copies).count() == 1


def test_incremental_curation_survives_stops(spark, odd):
    raw = market.load_market_orders(spark, odd)
    expected = _multiset(market.curate_market_orders(raw))
    target = tempfile.mkdtemp(prefix="bistro-incr-")
    ranges = market.index_batches(raw, 5)
    with pytest.raises(RuntimeError):
        market.recurate_late_partitions(spark, raw, target, ranges, stop_after=(1, "staged"))
    with pytest.raises(RuntimeError):
        market.recurate_late_partitions(spark, raw, target, ranges, stop_after=(3, "committed"))
    final = market.recurate_late_partitions(spark, raw, target, ranges)
    assert _multiset(final) == expected
    spark.sql(f"DROP TABLE {market.LATE_TABLE}")  # a catalog that lost the table gets it back from the commit log
    again = market.recurate_late_partitions(spark, raw, target, ranges)
    assert _multiset(again) == expected


def _files_by_month(df):
    """Each month's files, with the times they were written at."""
    months = {}
    for path in df.inputFiles():
        path = path.removeprefix("file:").replace("///", "/")
        months.setdefault(tuple(path.split("/")[-3:-1]), set()).add((path, os.path.getmtime(path)))
    return months


def test_incremental_batch_leaves_untouched_partitions(spark, sf001):
    raw = market.load_market_orders(spark, sf001)
    target = tempfile.mkdtemp(prefix="bistro-incr-")
    lo, hi = raw.agg(F.min("index"), F.max("index")).first()
    before = _files_by_month(market.recurate_late_partitions(spark, raw, target, [(lo, hi + 1)]))
    late = raw.where(F.col("index") == lo).withColumn("index", F.lit(hi + 10).cast("long"))
    touched = {(f"anio={r.anio}", f"mes={r.mes}") for r in market.curate_market_orders(late).select("anio", "mes").distinct().collect()}
    final = market.recurate_late_partitions(spark, raw.unionByName(late), target, [(lo, hi + 1), (hi + 1, hi + 11)])
    after = _files_by_month(final)
    assert touched and len(before) > len(touched) and before.keys() == after.keys()
    assert {m for m in before if before[m] != after[m]} == touched
    assert final.count() == market.curate_market_orders(raw).count() + late.count()


def test_months_replaced_in_a_run_are_removed(spark, odd):
    raw = market.load_market_orders(spark, odd)
    target = tempfile.mkdtemp(prefix="bistro-incr-")
    final = market.recurate_late_partitions(spark, raw, target, market.index_batches(raw, 3))
    read = {p.removeprefix("file:").replace("///", "/") for p in final.inputFiles()}
    assert read == set(glob.glob(f"{target}/batch-*/anio=*/mes=*/*.parquet"))


def test_an_empty_export_gives_an_empty_table(spark, odd):
    raw = market.load_market_orders(spark, odd)
    target = tempfile.mkdtemp(prefix="bistro-incr-")
    none = market.recurate_late_partitions(spark, raw.limit(0), target, [(0, 10)])
    assert none.schema.names == list(market.CURATED_ORDER) and none.count() == 0


def test_streaming_curation_resumes_without_loss_or_doubling(spark, sf001):
    raw = market.load_market_orders(spark, sf001)
    landing = tempfile.mkdtemp(prefix="bistro-landing-")
    target, ckpt = tempfile.mkdtemp(prefix="bistro-stream-"), tempfile.mkdtemp(prefix="bistro-ckpt-")
    parts = raw.withColumn("_b", F.col("index") % 4)
    for b in range(2):
        parts.where(F.col("_b") == b).drop("_b").write.mode("overwrite").parquet(f"{landing}/batch{b}")
    q = curation.stream_curate_market_orders(spark, f"{landing}/*", target, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    for b in range(2, 4):
        parts.where(F.col("_b") == b).drop("_b").write.mode("overwrite").parquet(f"{landing}/batch{b}")
    q = curation.stream_curate_market_orders(spark, f"{landing}/*", target, ckpt)
    q.awaitTermination()
    q = curation.stream_curate_market_orders(spark, f"{landing}/*", target, ckpt)
    q.awaitTermination()
    assert _multiset(curation.read_stream_target(spark, target)) == _multiset(market.curate_market_orders(raw))


def test_streaming_margin_counts_late_rows_once(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/store_orders.parquet")
    landing = tempfile.mkdtemp(prefix="bistro-landing-")
    kpi, ckpt = tempfile.mkdtemp(prefix="bistro-kpi-"), tempfile.mkdtemp(prefix="bistro-ckpt-")
    parts = raw.withColumn("_b", F.col("row_id") % 3)
    parts.where("_b = 0").drop("_b").write.parquet(f"{landing}/b0")
    curation.stream_margin_monthly(spark, f"{landing}/*", kpi, ckpt).awaitTermination()
    before = curation.read_margin_monthly(spark, kpi)
    shown = _multiset(before)
    # A result that a stopped run left half written has no row among the published ones.
    spark.range(3).write.parquet(f"{kpi}/000000000009-half")
    assert _multiset(curation.read_margin_monthly(spark, kpi)) == shown
    parts.where("_b > 0").drop("_b").write.parquet(f"{landing}/b1")
    curation.stream_margin_monthly(spark, f"{landing}/*", kpi, ckpt).awaitTermination()
    got = _multiset(curation.read_margin_monthly(spark, kpi))
    assert got == _multiset(jobs.margin_kpi_monthly(spark, sf001)) != shown
    assert _multiset(before) == shown  # a reader that began before the last commit still finds its rows


def test_dropped_rows_reconcile_with_the_stage_report(spark, odd):
    dropped = jobs.order_lines_dropped_rows(spark, odd)
    per_stage = {r.stage: r.n for r in dropped.groupBy("stage").agg(F.sum("removed").alias("n")).collect()}
    report = {stage: removed for stage, _, removed in jobs.clean_order_lines(spark, odd).stage_report}
    for stage in ("complete", "dated", "distinct", "positive"):
        assert per_stage.get(stage, 0) == report[stage], stage
    assert dropped.columns[:2] == ["stage", "removed"]
