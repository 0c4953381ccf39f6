"""Properties: counts add up, shares sum to 100, results ignore partitioning, and the text rules
agree with plain Python on many generated strings."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from bistro import jobs
from bistro.functions import text as T
from bistro.plans import sales


def test_bins_and_shares_add_up(spark, odd):
    lines = sales.cleaned_lines(spark, odd)
    n = lines.where(F.col("SALES").isNotNull()).count()
    assert jobs.sales_histogram(spark, odd).agg(F.sum("count")).first()[0] == n
    assert jobs.territory_share(spark, odd).agg(F.sum("share_pct")).first()[0] == pytest.approx(100.0)
    shares = jobs.class_share_by_sex(spark, odd).groupBy("Sex").agg(F.sum("share").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in shares)
    per_split = jobs.compare_train_test(spark, odd).groupBy("column_name", "Split").agg(F.sum("share").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in per_split)


@pytest.mark.parametrize("report", ["productline_summary", "geo_performance", "sales_box_stats", "correlation_matrix",
                                    "monthly_sales_trend", "top_customers"])
def test_reports_ignore_partitioning(spark, odd, report):
    lines = sales.cleaned_lines(spark, odd)
    fn = {"productline_summary": sales.productline_summary, "geo_performance": sales.geo_performance,
          "sales_box_stats": sales.sales_box_stats, "correlation_matrix": sales.measure_correlations,
          "monthly_sales_trend": sales.monthly_sales_trend, "top_customers": sales.top_customers}[report]
    a = sorted(tuple(r) for r in fn(lines).collect())
    b = sorted(tuple(r) for r in fn(lines.repartition(13, "CUSTOMERNAME")).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-12, abs=1e-12), (report, x, y)
            else:
                assert u == v, (report, x, y)


def _random_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    alphabet = list("0123456789+-.,") + [" ", "\t", " ", "　", "a", "d", "e", "n", "min", "Season", "s", "\n"]
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(n)]


def _plain_number(t: str, comma: bool, strip: bool):
    if strip:
        t = t.strip()
    if comma:
        t = t.replace(",", ".")
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


def _duration(t: str):
    low, toks = t.strip().lower(), t.strip().split()
    tok = toks[0] if toks else ""
    whole = int(tok) if re.fullmatch(r"[+-]?[0-9]+", tok) and -2**31 <= int(tok) < 2**31 else None
    if "min" in low:
        return whole, None
    if "season" in low:
        return None, whole
    return None, None


def test_text_rules_agree_with_python(spark):
    texts = _random_texts(5, 3000)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    m, s = T.duration_parts("t")
    out = df.select("i", T.strip("t").alias("st"), T.parse_plain_number("t").alias("a"),
                    T.parse_plain_number("t", decimal_comma=True, strip_first=True).alias("b"), m.alias("m"), s.alias("s")) \
        .orderBy("i").collect()
    for r, t in zip(out, texts):
        assert r.st == t.strip(), repr(t)
        assert r.a == _plain_number(t, False, False), repr(t)
        assert r.b == _plain_number(t, True, True), repr(t)
        assert (r.m, r.s) == _duration(t), repr(t)


def _market_date(t: str):
    import datetime as dt
    m = re.fullmatch(r"([0-9]{2})-([0-9]{2})-([0-9]{2})", t)
    if m:
        try:
            return dt.date(2000 + int(m[3]), int(m[1]), int(m[2]))
        except ValueError:
            pass
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
    if m:
        try:
            return dt.date(int(m[3]), int(m[1]), int(m[2]))
        except ValueError:
            return None
    return None


def test_market_dates_agree_with_python(spark):
    from bistro.functions.dates import MARKET_DATE_FORMATS, parse_date
    rng = random.Random(9)
    texts = []
    for _ in range(3000):
        m, d, y = rng.randint(0, 13), rng.randint(0, 32), rng.choice([23, 24, 2023, 2024, 1999, 99])
        pad = rng.random() < 0.5
        sep = rng.choice(["/", "-", "."])
        ms, ds = (f"{m:02d}", f"{d:02d}") if pad else (str(m), str(d))
        texts.append(f"{ms}{sep}{ds}{sep}{y}" if rng.random() < 0.95 else rng.choice(["", "soon", "N/A", " 04/05/2023"]))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.d for r in df.select("i", parse_date("t", MARKET_DATE_FORMATS).alias("d")).orderBy("i").collect()]
    assert got == [_market_date(t) for t in texts]
