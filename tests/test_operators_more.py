"""More hand-built cases: column operators, joins, frequency tables, top-k and quality checks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from bistro.operators import aggregate as A
from bistro.operators import columns as Cl
from bistro.operators import impute as I
from bistro.operators import joins as J
from bistro.operators import quality as Q
from bistro.operators import ranking as R
from bistro.operators.distributions import compare_distributions, density_curve


@pytest.fixture(scope="module")
def people(spark):
    # Made-up rows for the test, with nulls and a repeated row.
    rows = [(1, "a", 3.0, True, " x "), (2, "b", None, False, "y"), (3, None, 1.0, None, None), (3, None, 1.0, None, None),
            (5, "a", 7.0, True, "z")]
    return spark.createDataFrame(rows, "id int, g string, v double, flag boolean, t string")


def test_column_selection_and_renames(spark, people):
    assert Cl.columns_of_kind(people, "numeric") == ["id", "v"]
    assert Cl.columns_of_kind(people, "text") == ["g", "t"]
    assert Cl.rename_columns(people, {"g": "grp", "missing": "x"}).columns == ["id", "grp", "v", "flag", "t"]
    raw = spark.createDataFrame([(1, 2)], "`Order ID` int, `Sub-Category` int")
    assert Cl.normalize_column_names(raw).columns == ["order_id", "sub_category"]
    with pytest.raises(ValueError):
        Cl.normalize_column_names(spark.createDataFrame([(1, 2)], "`a b` int, `a_b` int"))
    assert Cl.drop_columns(people, ["t", "nope"]).columns == ["id", "g", "v", "flag"]


def test_row_filters(spark, people):
    assert Cl.drop_missing(people, ["g"]).count() == 3
    assert Cl.complete_cases(people).count() == 2
    assert [r.id for r in Cl.keep_positive(people, ["v"]).collect()] == [1, 3, 3, 5]
    assert [r.id for r in Cl.out_of_range_rows(people, "v", 2, 6).collect()] == [3, 3, 5]
    assert Cl.drop_duplicate_rows(people).count() == 4
    assert [r.id for r in Cl.null_like_rows(people, "t", ("x", "y")).collect()] == [1, 2, 3, 3]
    cast = Cl.cast_columns(spark.createDataFrame([("1",), ("x",)], "s string"), {"s": "int"}, strict=False)
    assert [r.s for r in cast.collect()] == [1, None]
    assert [r.w for r in Cl.derive_columns(people, {"w": "id * 2"}).collect()] == [2, 4, 6, 6, 10]


def test_presence_sentinel_and_range_nulling(spark):
    df = spark.createDataFrame([("0",), ("1999",), ("",), (None,)], "y string")
    assert [r.y for r in I.nullify_sentinel(df, "y", 0).collect()] == [None, 1999, None, None]
    assert [r.has_y for r in I.presence_flag(df, "y").collect()] == [1, 1, 1, 0]
    years = spark.createDataFrame([(1899,), (1950,), (2026,), (None,)], "y int")
    assert [r.y for r in I.nullify_out_of_range(years, "y", 1900, 2025).collect()] == [None, 1950, None, None]


def test_joins_keep_unmatched_and_suffix_clashes(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string")
    right = spark.createDataFrame([(1, "A"), (None, "N")], "k int, v string")
    got = sorted((r.k, r.v) for r in J.left_join(left, right.withColumnRenamed("v", "w"), ["k"]).select("k", "v").collect()
                 if r.k is not None)
    assert got == [(1, "a"), (2, "b")]
    safe = J.left_join(left, right.withColumnRenamed("v", "w"), ["k"], null_safe=True).where("k IS NULL").first()
    assert safe.w == "N"
    inner = J.inner_join(left, right, ["k"])
    assert inner.columns == ["k", "v_x", "v_y"] and inner.count() == 1


def test_frequency_tables(spark, people):
    assert [tuple(r) for r in A.value_counts(people, "g").collect()] == [("a", 2), ("b", 1)]
    assert [tuple(r) for r in A.value_counts(people, "g", order="value", dropna=False).collect()][0][0] is None
    assert {(r.g, r.flag): r["count"] for r in A.cross_counts(people, "g", "flag").collect()} == {("a", True): 2, ("b", False): 1}
    summ = A.group_summary(people, ["g"], [("total", "sum", "v"), ("mean", "mean", "v"), ("rows", "count", "*")]).orderBy("g")
    assert [tuple(r) for r in summ.collect()] == [("a", 10.0, 5.0, 2), ("b", None, None, 1)]
    assert {r.g: r.id for r in A.group_distinct(people, ["g"], ["id"]).collect()} == {"a": 2, "b": 1, None: 1}


def test_target_rates(spark):
    df = spark.createDataFrame([("m", 1), ("m", 0), ("f", 1), ("f", None), (None, 1)], "s string, y int")
    r = A.target_rate(df, "y").first()
    assert (r.passengers, r.rate_pct) == (4, 75.0)
    assert [(x.s, x.rate) for x in A.target_rate_by(df, "y", "s").collect()] == [("f", 1.0), ("m", 0.5)]


def test_pivot_conditional_counts_and_first_last(spark):
    df = spark.createDataFrame([("EMEA", "Cars", 1.0), ("EMEA", "Ships", 2.0), ("NA", "Cars", 4.0)], "t string, p string, s double")
    wide = {r.t: (r.Cars, r.Ships) for r in A.pivot_sum(df, "t", "p", "s").collect()}
    assert wide == {"EMEA": (1.0, 2.0), "NA": (4.0, 0.0)}
    prs = spark.createDataFrame([("main", "closed", True), ("main", "closed", False), ("dev", "open", False)],
                                "base string, state string, merged boolean")
    out = {r.base: (r.merged, r.closed) for r in A.conditional_counts(
        prs, ["base"], {"merged": F.col("merged"), "closed": (F.col("state") == "closed") & ~F.col("merged")}).collect()}
    assert out == {"main": (1, 1), "dev": (0, 0)}
    ev = spark.createDataFrame([("b", dt.datetime(2024, 1, 2), "x2", "s2"), ("b", dt.datetime(2024, 1, 1), "x1", "s1"),
                                ("b", dt.datetime(2024, 1, 1), "x0", "s0")], "g string, t timestamp_ntz, who string, id string")
    r = A.first_last(ev, ["g"], ["t", "id"], ["who"]).first()
    assert (r.first_who, r.last_who, r["count"]) == ("x0", "x2", 3)


def test_sorting_top_k_and_preview(spark, people):
    assert [r.v for r in R.sort_rows(people, ["v"]).collect()] == [1.0, 1.0, 3.0, 7.0, None]
    assert [r.id for r in R.head(people, 2, [F.col("id").desc()]).collect()] == [5, 3]
    assert [tuple(r) for r in R.top_groups(people, ["g"], "v", 1).collect()] == [("a", 10.0)]
    assert [r.id for r in R.top_rows(people, "v", 2, "id").collect()] == [5, 1]
    assert R.argmax_key(people.groupBy("g").count().where("g IS NOT NULL"), "g", "count").first().g == "a"


def test_key_checks_rules_and_retention(spark, people):
    u = Q.check_unique(people, ["id"]).first()
    assert (u.row_count, u.duplicate_ids, u.id_unique) == (5, 1, False)
    nulls = Q.check_unique(spark.createDataFrame([(1,), (None,)], "k int"), ["k"]).first()
    assert (nulls.duplicate_ids, nulls.id_unique) == (0, False)
    v = {r.column_name: r.violations for r in Q.rule_violations(people, {"v": F.col("v") <= 1, "id": F.col("id") > 4}).collect()}
    assert v == {"v": 2, "id": 1}
    ret = Q.retention_report(people, Cl.complete_cases(people)).first()
    assert (ret.rows_before, ret.rows_after, ret.rows_removed, ret.retention_pct, ret.null_cells_after) == (5, 2, 3, 40.0, 0)


def test_density_equals_the_direct_sum_in_thin_tails_too(spark):
    rng = np.random.default_rng(5)
    v = np.concatenate([rng.lognormal(2, 1, 3000), [900.0, 900.0]])  # a wide gap before the last values
    rows = spark.createDataFrame([(float(x),) for x in v] + [(None,), (float("nan"),)], "v double")
    got = density_curve(rows, "v", 200, 30).orderBy("k").collect()
    h = v.std(ddof=1) * len(v) ** -0.2
    grid = v.min() + np.arange(200) * (v.max() - v.min()) / 199
    direct = np.exp(-(((grid[:, None] - v) / h) ** 2) / 2).sum(1) / (len(v) * h * np.sqrt(2 * np.pi))
    kept = direct > 1e-290  # below that, double precision itself has fewer digits
    assert kept.sum() > 40 and direct[kept].min() < 1e-30
    np.testing.assert_allclose(np.array([r.density for r in got])[kept], direct[kept], rtol=1e-10)
    np.testing.assert_allclose([r.density for r in got], direct, rtol=0, atol=1e-15)


def test_splits_are_compared_in_two_passes_whatever_the_columns(spark):
    rows = spark.createDataFrame([("a", 0.0, None, "x"), ("a", 10.0, None, None), ("b", 10.0, None, "x"), ("b", None, None, "y")],
                                 "split string, n double, none double, c string")
    got = {tuple(r)[:3]: (r["count"], r.share) for r in compare_distributions(rows, "split", ["n", "none"], ["c"], 2).collect()}
    assert got == {("n", "a", "1"): (1, 0.5), ("n", "a", "2"): (1, 0.5), ("n", "b", "1"): (0, 0.0), ("n", "b", "2"): (1, 1.0),
                   ("c", "a", "x"): (1, 1.0), ("c", "b", "x"): (1, 0.5), ("c", "b", "y"): (1, 0.5)}
    assert compare_distributions(rows, "split", ["none"], []).count() == 0
