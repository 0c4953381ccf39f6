"""Exact and sketch quantiles, distributed ranking, quantile bins and repeatable samples."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bistro.operators import quantiles as quantiles_module
from bistro.operators.quantiles import quantiles
from bistro.operators.ranking import bin_by_edges, rank_first, sample_rows


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(7)
    n = 30_000
    g = np.where(rng.random(n) < 0.34, "hot", rng.integers(0, 5, n).astype(str))
    x = np.round(rng.lognormal(3, 1, n), 2)
    x[::11] = np.nan
    x[::13] = 5.0
    pdf = pd.DataFrame({"g": g, "x": x, "k": rng.integers(0, 4, n).astype(float)})
    sdf = spark.createDataFrame(pdf).withColumn("x", F.when(~F.isnan("x"), F.col("x")))
    return pdf, sdf.repartition(6)


def test_exact_quantiles_match_numpy(skewed):
    pdf, sdf = skewed
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = quantiles(sdf, ["x", "k"], probs, by=["g"]).toPandas()
    assert len(got) == pdf.g.nunique() * 2 * len(probs)
    for _, r in got.iterrows():
        expected = pdf.loc[pdf.g == r.g, r.column_name].dropna().quantile(r.p)
        assert r.value == pytest.approx(expected, rel=1e-12, abs=1e-12)


def test_sketch_quantiles_are_input_values_within_rank_error(skewed):
    pdf, sdf = skewed
    probs = [0.05, 0.5, 0.95]
    got = quantiles(sdf, ["x"], probs, exact=False, accuracy=1000).toPandas()
    values = np.sort(pdf.x.dropna().values)
    n = len(values)
    for _, r in got.iterrows():
        assert r.value in set(values)
        below, upto = np.searchsorted(values, r.value, "left"), np.searchsorted(values, r.value, "right")
        assert below <= (r.p + 0.01) * n and upto >= (r.p - 0.01) * n


def test_rank_first_is_a_permutation_in_key_order(spark):
    rng = np.random.default_rng(3)
    names = [f"n{i:05d}" for i in rng.permutation(5000)]
    freq = np.where(rng.random(5000) < 0.6, 1, rng.integers(1, 6, 5000))
    df = spark.createDataFrame(pd.DataFrame({"name": names, "f": freq})).repartition(7)
    ranked = rank_first(df, ["f", "name"], partitions=5).toPandas()
    expected = ranked.sort_values(["f", "name"]).reset_index(drop=True)
    assert expected["rank"].tolist() == list(range(1, 5001))


def test_bins_are_right_closed_and_share_equal_values(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 4, 5, 6, 7, 8]] + [(None,)], "x double")
    got = [r[0] for r in df.select(bin_by_edges("x", [F.lit(2.0), F.lit(2.0), F.lit(6.0)])).collect()]
    assert got == [1, 1, 1, 3, 3, 3, 3, 4, 4, None]


def test_sample_is_repeatable_and_partition_independent(spark, sf001):
    titles = spark.read.parquet(f"{sf001}/titles.parquet")
    a = {r.show_id for r in sample_rows(titles, 100, "show_id", 42).collect()}
    b = {r.show_id for r in sample_rows(titles.repartition(13), 100, "show_id", 42).collect()}
    c = {r.show_id for r in sample_rows(titles, 100, "show_id", 7).collect()}
    assert a == b and len(a) == 100 and a != c
    assert sample_rows(titles, 10_000, "show_id").count() == titles.count()


@pytest.mark.parametrize("seed", range(6))
def test_random_groups_match_numpy(spark, seed):
    rng = np.random.default_rng(100 + seed)
    sizes = {"one": 1, "two": 2, "ties": int(rng.integers(50, 400)), "wide": int(rng.integers(300, 3000))}
    frames = []
    for g, n in sizes.items():
        if g == "ties":
            x = rng.integers(-3, 3, n).astype(float)
        else:
            x = np.round(rng.normal(0, 100, n), int(rng.integers(0, 3)))
        frames.append(pd.DataFrame({"g": g, "x": x}))
    pdf = pd.concat(frames, ignore_index=True)
    sdf = spark.createDataFrame(pdf).repartition(int(rng.integers(1, 7)))
    probs = sorted({0.0, 1.0, *np.round(rng.random(3), 3).tolist()})
    got = quantiles(sdf, ["x"], probs, by=["g"]).toPandas()
    assert len(got) == len(sizes) * len(probs)
    for _, r in got.iterrows():
        expected = pdf.loc[pdf.g == r.g, "x"].quantile(r.p)
        assert r.value == pytest.approx(expected, rel=1e-12, abs=1e-9), (seed, r.g, r.p)


def test_one_huge_group_and_very_many_small_ones(spark):
    n = 400_000
    df = spark.range(n).selectExpr("IF(id % 4 = 0, id div 8, -1) AS g", "CAST(pmod(xxhash64(id), 1000003) AS double) AS x").repartition(9)
    pdf = df.toPandas()
    got = quantiles(df, ["x"], [0.25, 0.5, 1.0], by=["g"]).toPandas().pivot(index="g", columns="p", values="value")
    expected = pdf.groupby("g").x.quantile([0.25, 0.5, 1.0]).unstack()
    assert len(got) == len(expected) == n // 8 + 1
    np.testing.assert_allclose(got.sort_index().values, expected.sort_index().values, rtol=1e-12)


def test_groups_with_a_null_key_have_quantiles_and_empty_tables_none(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), ("a", 5.0), ("a", None), ("b", None)], "g string, x double")
    assert {(r.g, r.value) for r in quantiles(df, ["x"], [0.5], by=["g"]).collect()} == {(None, 1.5), ("a", 5.0)}
    assert quantiles(df.limit(0), ["x"], [0.5]).collect() == []


@pytest.mark.parametrize("parts", [4, 65_536])
def test_quantiles_of_any_size_and_spread_equal_numpy(spark, monkeypatch, parts):
    """Few parts make many passes, as very many rows would."""
    monkeypatch.setattr(quantiles_module, "PARTS", parts)
    draws = np.random.default_rng(5)
    groups = {
        "spread": np.concatenate([10.0 ** draws.uniform(-300, 300, 400), -(10.0 ** draws.uniform(-300, 300, 400))]),
        "near": 1 + draws.integers(0, 1000, 500) * 2.0**-52,
        "ties": draws.integers(-3, 3, 700).astype(float),
        "tiny": np.array([5e-324, 1e-323, 0.0, -5e-324]),
        "one": np.array([7.25]),
        None: draws.normal(size=301),
    }
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("none", None), ("none", float("nan"))]
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    found = quantiles_module.quantiles(spark.createDataFrame(rows, "g string, v double"), ["v"], probs, ["g"]).collect()
    assert len(found) == len(groups) * len(probs)
    for row in found:
        assert row.value == pytest.approx(np.quantile(groups[row.g], row.p), rel=1e-12, abs=1e-323)
