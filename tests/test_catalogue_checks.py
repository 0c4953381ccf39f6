"""Catalogue checks without reference SQL, against brute-force Python over the same rows."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from datetime import datetime

import pytest

from bistro import jobs
from bistro.plans import catalogue


def fold(title):
    return None if title is None else unicodedata.normalize("NFKD", title).encode("ascii", "ignore").decode().strip().lower()


def readable_date(text):
    if text is None:
        return False
    t = text.strip()
    if not re.fullmatch(r"[A-Za-z]+ \d{1,2}, \d{4}", t):
        return False
    try:
        datetime.strptime(t, "%B %d, %Y")
        return True
    except ValueError:
        return False


def minutes_or_seasons(duration):
    if duration is None:
        return None, None
    low = duration.strip().lower()
    tokens = duration.strip().split()
    tok = tokens[0] if tokens else ""
    whole = int(tok) if re.fullmatch(r"[+-]?\d+", tok) else None
    if "min" in low:
        return whole, None
    if "season" in low:
        return None, whole
    return None, None


def brute_audit(rows):
    keys = Counter(k for k in (fold(r.title) for r in rows) if k)
    out = set()
    for r in rows:
        k = fold(r.title)
        if k and keys[k] > 1:
            out.add((r.show_id, "duplicate_title", r.title, r.title))
        if r.date_added is not None and not readable_date(r.date_added):
            out.add((r.show_id, "bad_date", r.title, r.date_added))
        if r.release_year is not None and not 1900 <= r.release_year <= 2025:
            out.add((r.show_id, "bad_year", r.title, str(r.release_year)))
        if minutes_or_seasons(r.duration) == (None, None):
            out.add((r.show_id, "bad_duration", r.title, r.duration))
        if r.director is None or r.director.strip().lower() in ("nan", "none", "unknown"):
            out.add((r.show_id, "missing_director", r.title, r.director))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audit_matches_brute_force(spark, request, which):
    data = request.getfixturevalue(which)
    rows = catalogue.load_titles(spark, data).collect()
    got = jobs.audit_titles(spark, data).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute_audit(rows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_logical_duplicates_and_top_keys(spark, request, which):
    data = request.getfixturevalue(which)
    rows = catalogue.load_titles(spark, data).collect()
    keys = Counter(k for k in (fold(r.title) for r in rows) if k)
    expected = {(r.show_id, r.title, fold(r.title)) for r in rows if fold(r.title) and keys[fold(r.title)] > 1}
    assert {tuple(r) for r in jobs.logical_duplicate_titles(spark, data).collect()} == expected
    top = sorted(((k, n) for k, n in keys.items() if n > 1), key=lambda kn: (-kn[1], kn[0]))[:10]
    assert [tuple(r) for r in jobs.top_duplicate_titles(spark, data).collect()] == top


def test_folding_ignores_case_accents_and_spaces(spark):
    # Made-up titles for the test.
    df = spark.createDataFrame([("s1", "Ñandú"), ("s2", " nandu "), ("s3", "NANDÚ"), ("s4", "Other"), ("s5", "東京"),
                                ("s6", "大阪")], "show_id string, title string")
    got = {r.show_id for r in catalogue.logical_duplicate_titles(df).collect()}
    assert got == {"s1", "s2", "s3"}


def test_filter_report_counts_removed_rows(spark, odd):
    out = jobs.filter_titles(spark, odd)
    raw = catalogue.load_titles(spark, odd)
    report = dict((name, removed) for name, removed, _ in out.filter_report)
    complete = raw.dropna(subset=["type", "country", "release_year"])
    assert report["complete"] == raw.count() - complete.count()
    assert report["not_future"] == complete.where("release_year > 2025").count()
    assert out.count() == raw.count() - sum(report.values())
