"""Results that must not depend on the session's time zone, checked across a clock change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bistro.functions.dates import elapsed_days
from bistro.operators.aggregate import long_matrix_sum, pivot_sum
from bistro.operators.clustering import lloyd_fixed_point
from bistro.operators.ranking import quantile_bucket
from bistro.plans.activity import branch_firsts


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_clock_changes_move_neither_days_nor_commits(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.sql("SELECT timestamp_ntz'2021-03-14 02:30:00' a, timestamp_ntz'2021-03-15 02:45:00' b, timestamp_ntz'2021-03-14 03:10:00' c")
        assert times.select(elapsed_days("a", "b")).first()[0] == 1
        commits = times.select(F.explode(F.array(F.struct(F.lit("late").alias("author"), F.col("c").alias("date")), F.struct(F.lit("early").alias("author"), F.col("a").alias("date")))).alias("x"))
        commits = commits.select("x.*", F.lit("main").alias("branch"), F.col("x.author").alias("sha"))
        assert branch_firsts(commits).first().first_author == "early"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_matrices_keep_names_apart_and_leave_out_nulls(spark):
    df = spark.createDataFrame([("n", "Cars", 1.0), ("n", "cars", 2.0), ("s", "a.b", 4.0), ("s", None, 8.0)], "t string, p string, s double")
    cells = {(r.t, r.p): r.total for r in long_matrix_sum(df, "t", "p", "s").collect()}
    assert len(cells) == 6 and cells["n", "cars"] == 2.0 and cells["s", "a.b"] == 4.0 and cells["s", "Cars"] == 0.0
    wide = pivot_sum(df.where("p IS NULL OR p != 'cars'"), "t", "p", "s")
    assert sorted(map(tuple, wide.collect())) == [("n", 1.0, 0.0), ("s", 0.0, 4.0)]


def test_a_column_of_nulls_has_no_quantile_bins(spark):
    assert quantile_bucket(spark.createDataFrame([(None,), (None,)], "x double"), "x").first().x_bin is None


def test_unfinished_clusters_are_an_error(spark):
    df = spark.createDataFrame([(float(x),) for x in (0, 1, 2, 3, 10, 11, 30, 50)], "x double")
    with pytest.raises(RuntimeError):
        lloyd_fixed_point(df, ["x"], [[0.0], [1.0]], max_steps=1)
