"""Column expressions: stripping, folding, number and duration parsing, dates."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from bistro.functions import dates as D
from bistro.functions import text as T


def _one(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v")).alias("o")).collect()]


def test_strip_removes_any_white_space(spark):
    values = [" a ", "\ta\t", " a　", "a", None, "  ", "a b"]
    assert _one(spark, values, T.strip) == ["a", "a", "a", "a", None, "", "a b"]
    assert _one(spark, values, T.strip) == [None if v is None else v.strip() for v in values]


def test_fold_key_matches_python_nfkd(spark):
    values = ["Ñandú", "Straße", "ﬁn", "  Café ", "Москва", "東京", "ＡＢＣ", None, "ÉCOLE"]
    expected = [None if v is None else unicodedata.normalize("NFKD", v).encode("ascii", "ignore").decode().strip().lower()
                for v in values]
    assert _one(spark, values, T.fold_key) == expected
    assert expected[:3] == ["nandu", "strae", "fin"]


def test_plain_numbers(spark):
    values = ["12", "-1.5", "+3", "1,5", "1,234.5", "1d", "nan", "N/A", " 7 ", "1.", ".5", None, "12\n"]
    assert _one(spark, values, T.parse_plain_number) == [12.0, -1.5, 3.0, None, None, None, None, None, None, None, None,
                                                         None, None]
    comma = _one(spark, values, lambda c: T.parse_plain_number(c, decimal_comma=True, strip_first=True))
    assert comma == [12.0, -1.5, 3.0, 1.5, None, None, None, None, 7.0, None, None, None, 12.0]


def test_duration_parts(spark):
    values = ["90 min", "2 Seasons", "1 Season", "90min", "1.5 min", "two seasons", None, " 45 MIN ", "3 seasons 2 min"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    m, s = T.duration_parts("v")
    got = [(r[0], r[1]) for r in df.select(m, s).collect()]
    assert got == [(90, None), (None, 2), (None, 1), (None, None), (None, None), (None, None), (None, None), (45, None),
                   (3, None)]


def test_split_list_drops_empty_items(spark):
    values = ["Dramas, Comedies", " a ,, b ,", "", None, "x"]
    assert _one(spark, values, T.split_list) == [["Dramas", "Comedies"], ["a", "b"], [], None, ["x"]]


def test_market_date_formats(spark):
    values = ["04-05-23", "4-5-23", "4/5/2023", "04/05/2023", "13/01/2023", "02-30-23", "junk", "", None, "04-05-2023"]
    got = _one(spark, values, lambda c: D.parse_date(c, D.MARKET_DATE_FORMATS))
    assert got == [dt.date(2023, 4, 5), None, dt.date(2023, 4, 5), dt.date(2023, 4, 5), None, None, None, None, None, None]


def test_strict_curation_date_rejects_unpadded(spark):
    values = ["04/05/2023", "4/5/2023", "2023-04-05", None]
    assert _one(spark, values, lambda c: D.parse_date(c, ["MM/dd/yyyy"])) == [dt.date(2023, 4, 5), None, None, None]


def test_order_timestamp_without_zone(spark):
    values = ["4/5/2023 9:05", "12/31/2023 23:59", "2/30/2023 10:00", "TBD", None]
    got = _one(spark, values, lambda c: D.parse_timestamp(c, D.ORDER_LINE_TS_FORMAT))
    assert got == [dt.datetime(2023, 4, 5, 9, 5), dt.datetime(2023, 12, 31, 23, 59), None, None, None]


def test_elapsed_days_counts_whole_24_hour_periods(spark):
    df = spark.createDataFrame([("2023-01-01 23:00:00", "2023-01-02 01:00:00"), ("2023-01-01 01:00:00", "2023-01-03 00:59:00")],
                               "a string, b string")
    got = [r[0] for r in df.select(D.elapsed_days(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))).collect()]
    assert got == [0, 1]


def test_month_and_weekday_names(spark):
    df = spark.range(1, 13).select(D.month_name("id"))
    assert [r[0] for r in df.collect()] == list(D.MONTH_ABBREVIATIONS)
    df = spark.range(0, 7).select(D.weekday_name("id"))
    assert [r[0] for r in df.collect()] == list(D.WEEKDAY_ABBREVIATIONS)


def test_split_fold_equals_python_fold(spark, odd):
    from bistro.operators.transforms import with_fold_key
    titles = spark.read.parquet(f"{odd}/titles.parquet").select("show_id", "title")
    # Made-up titles for the test, mixing plain, accented, ligature, wide and white-space text.
    extra = spark.createDataFrame([("x1", " Plain\\t"), ("x2", "ﬁn"), ("x3", None), ("x4", "ＡＢＣ"), ("x5", "")],
                                  "show_id string, title string")
    rows = titles.unionByName(extra)
    fast = {r.show_id: r.k for r in with_fold_key(rows, "title", "k").collect()}
    slow = {r.show_id: r.k for r in rows.select("show_id", T.fold_key("title").alias("k")).collect()}
    assert fast == slow and len(fast) == rows.count()
