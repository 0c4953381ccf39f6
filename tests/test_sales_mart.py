"""The sales mart, customer moves and passenger outcomes agree with their reference SQL, and hold on small
hand-worked tables."""

from __future__ import annotations

import datetime as dt

import pytest

from bistro.plans import catalogue, customers, mart, passengers, survival
from tests.support import compare

CASES = {
    "cube": (mart.sales_cube, mart.SALES_CUBE_SQL),
    "problem factors": (mart.problem_order_factors, mart.PROBLEM_ORDER_FACTORS_SQL),
    "cohorts": (mart.customer_cohorts, mart.CUSTOMER_COHORTS_SQL),
    "affinity": (mart.product_affinity, mart.PRODUCT_AFFINITY_SQL),
    "warehouse": (mart.load_sales_warehouse, mart.LOAD_SALES_WAREHOUSE_SQL),
    "segment moves": (customers.customer_segment_moves, customers.CUSTOMER_SEGMENT_MOVES_SQL),
    "survivors by cabin": (passengers.survivors_by_cabin, passengers.SURVIVORS_BY_CABIN_SQL),
}


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    job, sql = CASES[name]
    assert compare(job(spark, data_dir), sql, data_dir) == []


LINE = ("ORDERNUMBER bigint, ORDERLINENUMBER int, ORDERDATE string, CUSTOMERNAME string, PRODUCTCODE string, SALES double, "
        "STATUS string, CITY string")


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """A folder of made-up sales lines: two customers, three products, one cancelled order."""
    rows = [
        (1, 1, "1/5/2024 9:00", "Ann", "A", 10.0, "Shipped", "Lima"), (1, 2, "1/5/2024 9:00", "Ann", "B", 20.0, "Shipped", "Lima"),
        (1, 2, "1/5/2024 9:00", "Ann", "B", 20.0, "Shipped", "Lima"), (2, 1, "3/1/2024 9:00", "Ann", "A", 30.0, " CANCELLED", "Cusco"),
        (2, 2, "3/1/2024 9:00", "Ann", "C", 40.0, " CANCELLED", "Cusco"), (3, 1, "3/2/2024 9:00", "ann", "A", 5.0, "Shipped", None),
    ]
    folder = tmp_path_factory.mktemp("shop")
    from pyspark.sql import functions as F
    spark.createDataFrame(rows, LINE).withColumns({
        "QUANTITYORDERED": F.lit(1), "PRICEEACH": F.lit(1.0), "MSRP": F.lit(2.0), "STATE": F.lit(None).cast("string"),
        "POSTALCODE": F.lit("02138"), "COUNTRY": F.lit("Peru"), "TERRITORY": F.lit("NA"), "PRODUCTLINE": F.lit("Toys"),
        "DEALSIZE": F.lit(None).cast("string")}).write.parquet(f"{folder}/order_lines.parquet")
    return str(folder)


def test_cohorts_affinity_factors_and_warehouse_by_hand(spark, shop):
    jan, mar = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert {tuple(r) for r in mart.customer_cohorts(spark, shop).collect()} == {
        (jan, 0, 1, 1, 100.0), (jan, 2, 1, 1, 100.0), (mar, 0, 1, 1, 100.0)}
    assert {tuple(r) for r in mart.product_affinity(spark, shop).collect()} == {
        ("A", "B", 1, 1 / 3, 1.0), ("A", "C", 1, 1 / 3, 1.0)}
    assert {tuple(r) for r in mart.problem_order_factors(spark, shop).collect()} == {
        ("PRODUCTLINE", "Toys", 5, 2, 70.0, 40.0, 1.0), ("TERRITORY", "NA", 5, 2, 70.0, 40.0, 1.0),
        ("DEALSIZE", None, 5, 2, 70.0, 40.0, 1.0)}
    facts = mart.load_sales_warehouse(spark, shop).collect()
    assert len(facts) == 5 and {(r.CUSTOMERNAME, r.CITY) for r in facts} == {("Ann", "Cusco"), ("ann", None)}


def test_folded_items_ignore_case_accents_and_spaces(spark, tmp_path):
    rows = [("Perú, peru ,PERU,,  ", "Drama"), (" Chile", None), (None, "drama, Comédie")]
    spark.createDataFrame(rows, "country string, listed_in string").write.parquet(f"{tmp_path}/titles.parquet")
    assert {tuple(r) for r in catalogue.top_folded_countries_genres(spark, str(tmp_path)).collect()} == {
        ("country", "peru", 3), ("country", "chile", 1), ("genre", "drama", 2), ("genre", "comedie", 1)}


def test_survival_predictions_are_whole_repeatable_and_better_than_chance(spark, sf001):
    first, second = survival.predict_survival(spark, sf001), survival.predict_survival(spark, sf001)
    rows = {tuple(r) for r in first.collect()}
    assert rows == {tuple(r) for r in second.collect()}
    people = passengers.load_voyagers(spark, sf001)
    assert len(rows) == people.where("Split = 'test'").count()
    assert all(0 <= p <= 1 and y == int(p > 0.5) for _, p, y in rows)
    by_sex = people.where((people.Split == "train") & survival.held_out()).selectExpr(
        "avg(CAST((Sex = 'female') = (Survived = 1) AS int))").first()[0]
    assert first.report["accuracy"] >= max(by_sex, 1 - by_sex) - 0.03


@pytest.mark.parametrize("outcome, expected", [(1, 1.0), (0, 0.0), (None, 0.5)])
def test_survival_with_less_than_two_outcomes_to_learn_from(spark, sf001, tmp_path, outcome, expected):
    from pyspark.sql import functions as F
    people = passengers.load_voyagers(spark, sf001).withColumn("Survived", F.lit(outcome).cast("int"))
    people.write.parquet(f"{tmp_path}/voyagers.parquet")
    assert {r.probability for r in survival.predict_survival(spark, str(tmp_path)).collect()} == {expected}
