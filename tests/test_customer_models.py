"""Clustering and sketch-based RFM: properties instead of fixed labels."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bistro import jobs
from bistro.operators.clustering import kmeans_segments
from bistro.plans import customers


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    metrics = customers.customer_metrics(spark, sf001)
    labels = customers.kmeans_customer_segments(metrics)
    z = customers.standardize_rfm(metrics)
    return labels.join(z, "CUSTOMERNAME").toPandas(), labels, metrics


def test_kmeans_is_a_fixed_point_with_four_ordered_clusters(labelled):
    pdf, _, _ = labelled
    feats = list(customers.RFM_FEATURES)
    assert sorted(pdf.cluster.unique()) == [0, 1, 2, 3]
    means = pdf.groupby("cluster")[feats].mean()
    assert list(means.index) == [0, 1, 2, 3]
    assert means["recency_z"].is_monotonic_increasing
    x = pdf[feats].to_numpy()
    d = ((x[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pdf)), pdf.cluster.to_numpy()]
    assert (own <= d.min(axis=1) + 1e-9).all()


def test_cluster_profile_follows_the_labels(spark, labelled):
    pdf, labels, metrics = labelled
    prof = customers.cluster_profile(labels, metrics).toPandas().set_index("cluster")
    m = metrics.toPandas().merge(pdf[["CUSTOMERNAME", "cluster"]], on="CUSTOMERNAME")
    assert prof.customers.to_dict() == m.groupby("cluster").size().to_dict()
    assert prof.recency_mean.to_dict() == pytest.approx(m.groupby("cluster").recency.mean().round(2).to_dict())


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(11)
    centres = np.array([[0, 0], [10, 0], [0, 10], [10, 10]], dtype=float)
    truth = rng.integers(0, 4, 400)
    pts = centres[truth] + rng.normal(0, 0.5, (400, 2))
    df = spark.createDataFrame(pd.DataFrame({"id": range(400), "a": pts[:, 0], "b": pts[:, 1], "t": truth}))
    out, centre_df = kmeans_segments(df, ["a", "b"], k=4, seed=42, n_init=5)
    pairs = out.select("t", "cluster").distinct().collect()
    assert len(pairs) == 4 and len({r.t for r in pairs}) == 4 and len({r.cluster for r in pairs}) == 4
    assert centre_df.count() == 4


def test_sketch_rfm_edges_are_close_to_exact_ranks(spark, sf001):
    metrics = customers.customer_metrics(spark, sf001)
    approx = jobs.approx_rfm_scores(spark, sf001).toPandas()
    exact = jobs.rfm_scores(spark, sf001).toPandas()
    m = metrics.toPandas()
    n = len(m)
    assert len(approx) == n == len(exact)
    ranks = m.sort_values(["frequency", "CUSTOMERNAME"]).reset_index(drop=True)
    ranks["f_rank"] = np.arange(1, n + 1)
    for prefix, col, values in (("r", "recency", m.recency), ("m", "monetary", m.monetary), ("f", "f_rank", ranks.f_rank)):
        v = np.sort(values.to_numpy(dtype=float))
        for i, p in enumerate((0.25, 0.5, 0.75), start=1):
            e = approx[f"{prefix}_edge{i}"].iloc[0]
            assert approx[f"{prefix}_edge{i}"].nunique() == 1
            assert e in set(v)
            assert np.searchsorted(v, e, "left") <= p * (n - 1) + 0.01 * n
            assert np.searchsorted(v, e, "right") >= p * (n - 1) - 0.01 * n
    joined = approx.merge(m, on="CUSTOMERNAME")
    r_edges = [approx[f"r_edge{i}"].iloc[0] for i in (1, 2, 3)]
    assert (joined.r_score == 5 - (1 + sum((joined.recency > e).astype(int) for e in r_edges))).all()


def test_hot_customer_is_one_row(spark, sf001):
    metrics = customers.customer_metrics(spark, sf001)
    counts = metrics.groupBy("CUSTOMERNAME").count().where(F.col("count") > 1).count()
    assert counts == 0


def test_fewer_different_rows_than_clusters(spark):
    rows = spark.createDataFrame([(0.0,), (0.0,), (5.0,)], "x double")
    out, centres = kmeans_segments(rows, ["x"], k=4)
    assert sorted(map(tuple, out.collect())) == [(0.0, 0), (0.0, 0), (5.0, 1)]
    assert sorted(map(tuple, centres.collect())) == [(0, 0.0), (1, 5.0)]
    none, no_centres = kmeans_segments(rows.limit(0), ["x"], k=4)
    assert none.columns == ["x", "cluster"] and none.count() == no_centres.count() == 0
