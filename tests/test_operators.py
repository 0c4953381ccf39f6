"""Hand-worked edge cases of the table operators."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from bistro.operators import aggregate as A
from bistro.operators import columns as Cl
from bistro.operators import impute as I
from bistro.operators import joins as J
from bistro.operators import profile as P
from bistro.operators import quality as Q
from bistro.operators import transforms as X
from bistro.operators.distributions import correlation_matrix, histogram
from bistro.operators.ranking import quantile_bucket
from bistro.operators.clustering import standardize
from bistro.plans.customers import segment_of
from bistro.sources.files import read_csv


def test_csv_keeps_na_text_and_doubled_quotes(spark):
    path = tempfile.mkdtemp(prefix="bistro-in-") + "/t.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,territory,note\n1,NA,"a, ""b"""\n2,,x\n')
    rows = read_csv(spark, path, schema="id int, territory string, note string").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "NA", 'a, "b"'), (2, None, "x")]


def test_sparse_columns_keep_exactly_half(spark):
    df = spark.createDataFrame([(1, None, None), (2, 1, None), (None, None, None), (4, 2, 3)], "a int, b int, c int")
    assert Cl.drop_sparse_columns(df).columns == ["a", "b"]


def test_median_and_mode_fill(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "c"), (4.0, None), (None, None)], "x double, s string")
    out = I.fill_mode(I.fill_median(df, ["x"]), ["s"]).collect()
    assert [r.x for r in out] == [1.0, 2.0, 3.0, 4.0, 2.5]
    assert [r.s for r in out] == ["b", "a", "c", "a", "a"]


def test_encode_and_canonicalize_unmapped(spark):
    df = spark.createDataFrame([("male",), ("female",), ("other",)], "v string")
    assert [r.v for r in I.encode_values(df, "v", {"male": 0, "female": 1}).collect()] == [0, 1, None]
    assert [r.v for r in I.canonicalize_values(df, "v", {"male": "M"}).collect()] == ["M", "female", "other"]


def test_numeric_like_threshold_is_strict(spark):
    df = spark.createDataFrame([(str(i),) for i in range(7)] + [("x",), ("y",), (None,)], "v string")
    r = P.numeric_like_columns(df).first()
    assert r.parse_share == 0.7 and r.numeric_like is False


def test_iqr_fences(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)] + [(None,)], "x double")
    out = P.iqr_outliers(df, "x").collect()
    assert [(r.x, r.lower, r.upper) for r in out] == [(100.0, -1.0, 7.0)]


def test_logical_duplicates_on_folded_keys(spark):
    df = spark.createDataFrame([(1, "Café"), (2, " cafe "), (3, "Tea")], "id int, t string")
    keyed = X.fold_text(df, ["t"])
    assert sorted(r.id for r in Q.logical_duplicates(keyed, "t_key").collect()) == [1, 2]


def test_domain_check_counts_null(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "v int")
    r = Q.check_domain(df, "v", [0, 1]).first()
    assert (r.domain_violations, r.domain_ok) == (1, False)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("a", "b")] is None and got[("b", "b")] is None


def test_histogram_two_bins_ignores_null(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "x double")
    assert [(r.bin, r["count"]) for r in histogram(df, "x", 2).orderBy("bin").collect()] == [(1, 1), (2, 2)]
    one = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = histogram(one, "x", 2).orderBy("bin").collect()
    assert (rows[0].lower, rows[-1].upper, sum(r["count"] for r in rows)) == (2.5, 3.5, 2)


def test_quantile_bins_are_not_ntile(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 7)], "x double")
    assert [r.x_bin for r in quantile_bucket(df, "x", 4).orderBy("x").collect()] == [1, 1, 2, 3, 4, 4]


def test_explode_list_and_item_counts(spark):
    df = spark.createDataFrame([(1, "a, b,,"), (2, ","), (3, "b")], "id int, l string")
    rows = X.explode_list(df, "l").orderBy("id", "l").collect()
    assert [(r.id, r.l) for r in rows] == [(1, "a"), (1, "b"), (2, None), (3, "b")]
    assert [tuple(r) for r in X.list_item_counts(df, "l").collect()] == [("b", 2), ("a", 1)]


def test_parse_dates_and_strict_timestamps(spark):
    df = spark.createDataFrame([("04-30-22",), ("4/5/2022",), ("04/05/2022",), ("soon",)], "d string")
    got = [r.d for r in X.parse_dates(df, "d", ["MM-dd-yy", "M/d/yyyy", "MM/dd/yyyy"]).collect()]
    assert got == [dt.date(2022, 4, 30), dt.date(2022, 4, 5), dt.date(2022, 4, 5), None]
    bad = spark.createDataFrame([("4/5/2022 10:00",), ("soon",)], "t string")
    with pytest.raises(Exception):
        X.parse_timestamps(bad, "t", ["M/d/yyyy H:mm"], errors="raise").collect()
    assert X.parse_timestamps(bad, "t", ["M/d/yyyy H:mm"]).where("t IS NULL").count() == 1


def test_margins(spark):
    df = spark.createDataFrame([(5.0, 0.0), (5.0, -10.0), (5.0, None), (1.0, 3.0)], "p double, s double")
    unit = [r.margen for r in X.row_margin(df, "p", "s", "unit").collect()]
    zero = [r.margen for r in X.row_margin(df, "p", "s", "zero").collect()]
    assert unit == [5.0, -0.5, 5.0, 0.333]
    assert zero[:3] == [0.0, 0.0, 0.0] and zero[3] == pytest.approx(1 / 3)


def test_segment_rules_first_match_wins(spark):
    df = spark.createDataFrame([(3, 3, 3), (3, 2, 1), (3, 1, 4), (2, 3, 3), (2, 2, 4), (2, 3, 1)], "r int, f int, m int")
    got = [r.s for r in df.select(segment_of(F.col("r"), F.col("f"), F.col("m")).alias("s")).collect()]
    assert got == ["Champions", "Loyal Customers", "Potential Loyalists", "At Risk", "Lost", "Others"]


def test_population_z_scores(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,)], "x double")
    assert [round(r.x_z, 4) for r in standardize(df, ["x"]).collect()] == [-1.2247, 0.0, 1.2247]
    const = spark.createDataFrame([(4.0,), (4.0,)], "x double")
    assert [r.x_z for r in standardize(const, ["x"]).collect()] == [0.0, 0.0]


def test_shares_add_up_and_domain_counts(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("b", None)], "g string, v int")
    shares = A.value_shares(df, "v", ["g"]).collect()
    assert sum(r.share for r in shares if r.g == "a") == pytest.approx(1.0)
    counts = df.groupBy("v").agg(F.count(F.lit(1)).alias("count")).where("v IS NOT NULL")
    out = J.complete_categories(counts, "v", [1, 2, 3]).collect()
    assert [(r.v, r["count"]) for r in out] == [(1, 2), (2, 1), (3, 0)]


def test_global_stats_and_period_aggregates(spark):
    df = spark.createDataFrame([("2023-01-31 10:00:00", 1.5), ("2023-02-01 00:00:00", 2.5), ("2024-05-05 00:00:00", 1.0)],
                               "t string, v double").withColumn("t", F.col("t").cast("timestamp_ntz"))
    out = J.with_global_stats(df, {"total": F.sum("v")}).collect()
    assert {r.total for r in out} == {5.0}
    assert [(r.month, r.v) for r in A.monthly_trend(df, "t", ["v"]).collect()] == [
        (dt.date(2023, 1, 1), 1.5), (dt.date(2023, 2, 1), 2.5), (dt.date(2024, 5, 1), 1.0)]
    assert [tuple(r) for r in A.period_totals(df, "t", "v", "year").collect()] == [(2023, 4.0), (2024, 1.0)]
    assert [r.weekday for r in A.weekday_seasonality(df, "t", "v").collect()] == [1, 2, 6]


def test_null_profile_only_missing(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a int, b string")
    assert [r.column_name for r in P.null_profile(df, only_missing=True).collect()] == ["b"]


def test_encode_passengers_with_own_statistics(spark):
    from bistro.plans.passengers import encode_passengers
    # Made-up passengers for the test.
    rows = [(1, "train", 1, 1, "A, Mr. X", "male", 20.0, 0, 0, "t1", 10.0, None, "C"),
            (2, "train", 0, 3, "B, Mrs. Y", "female", None, 1, 0, "t2", None, None, None),
            (3, "train", 0, 3, "C, Mr. Z", "male", 40.0, 0, 0, "t3", 30.0, None, "Q"),
            (4, "test", None, 2, "D, Miss. W", "female", None, 0, 0, "t4", None, None, None),
            (5, "test", None, 2, "E, Mr. V", "other", 8.0, 0, 1, "t5", 4.0, None, "S")]
    ddl = ("PassengerId bigint, Split string, Survived int, Pclass int, Name string, Sex string, Age double, "
           "SibSp int, Parch int, Ticket string, Fare double, Cabin string, Embarked string")
    out = {r.PassengerId: r for r in encode_passengers(spark.createDataFrame(rows, ddl), stats="own").collect()}
    assert (out[2].Age, out[2].Fare, out[2].Embarked) == (30.0, 20.0, 0)
    assert (out[4].Age, out[4].Fare, out[4].Embarked) == (8.0, 4.0, 0)
    assert (out[1].Sex, out[4].Sex, out[5].Sex, out[1].Embarked, out[3].Embarked) == (0, 1, None, 1, 2)
