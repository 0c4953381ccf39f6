"""Repeated bytes, periodic runs and word use against plain Python, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from bistro.llm import divergence, repeated_bytes
from bistro.llm.periodic_runs import periodic_runs

COLUMNS = "doc_id bigint, text string, lang string, source string, count bigint, chunk string"


def documents(spark, texts, langs=("en",), sources=("a",)):
    rows = [(k, t, langs[k % len(langs)], sources[k % len(sources)], 1, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def plain_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at >= max(period, least - period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive_words(seed):
    """Words of a small alphabet in which stretches, themselves often repetitive, come again and again."""
    draw, words = random.Random(seed), []
    while len(words) < 220:
        part = [draw.choice("abc") for _ in range(draw.choice([1, 2, 5, 17, 33, 50]))]
        if draw.random() < 0.5:
            part = (part[: draw.randint(1, 3)] * 40)[: len(part)] + [draw.choice("abc")]
        words += (part * draw.randint(1, 5))[: draw.randint(1, 150)]
    return words[:220]


def test_runs_equal_those_of_every_lag(spark):
    texts = [" ".join(repetitive_words(seed)) for seed in range(60)] + [None, "", " \n ", "a a " * 30, "no " * 40_000]
    found = documents(spark, texts).select("doc_id", periodic_runs("text", 12).alias("found")).select("doc_id", "found.*")
    for row in found.collect():
        words = (texts[row.doc_id] or "").encode().split()
        runs = plain_runs(words, 12) if len(words) < 1000 else [(0, 40_000, 1)]
        assert [tuple(run) for run in row.runs] == runs and row.n_words == len(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def plain_removal(texts, least):
    """n_bytes, n_removed, n_spans and kept of every text."""
    texts = [(t or "").encode() for t in texts]
    starts = Counter(t[i : i + least] for t in texts for i in range(len(t) - least + 1))
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - least + 1):
            if starts[text[i : i + least]] > 1:
                gone[i : i + least] = b"\1" * least
        yield len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(text, gone) if not g)


@pytest.mark.parametrize("largest_group", [2, 10_000])
def test_repeated_bytes_equal_a_count_of_all_strings(spark, monkeypatch, largest_group):
    monkeypatch.setattr(repeated_bytes, "STARTS_AT_ONCE", 900)
    draw = random.Random(3)
    fresh = lambda n: "".join(draw.choice("abcdeé ") for _ in range(n))
    shared = [fresh(draw.randint(60, 300)) for _ in range(8)]
    texts = ["".join(draw.choice([fresh(draw.randint(0, 90)), draw.choice(shared), draw.choice(shared)[20:]]) for _ in range(6)) for _ in range(60)]
    texts += texts[:3] + [None, "", "x" * 80, "x" * 81, "ab" * 1500, shared[0]]
    found = repeated_bytes.remove_repeated_bytes(documents(spark, texts), least_bytes=80, largest_group=largest_group)
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()}
    assert [rows[k] for k in range(len(texts))] == list(plain_removal(texts, 80))


def test_repeated_bytes_shuffle_the_texts_once(spark):
    found = repeated_bytes.remove_repeated_bytes(documents(spark, ["abc" * 100, "xyz" * 90, "abc" * 100]))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"Scan ", plan)) == 1


def plain_divergence(rows, least_documents, top):
    counts, documents_with = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents_with[lang or ""].update(set(terms))
    ordered = lambda values: sorted(values, key=lambda v: (-v[0], v[1].encode()))
    for lang, having in documents_with.items():
        kept, sources = [t for t, n in having.items() if n >= least_documents], [s for of, s in counts if of == lang]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        own = {s: shares(counts[lang, s]) for s in sources}
        every = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s, p in own.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other) for other, q in own.items() if other != s]
            typical = [((p[t] - every[t]) ** 2 // every[t], t) for t in kept if counts[lang, s][t] and p[t] > every[t]]
            for part, values in (("pair", ordered(pairs)), ("term", ordered(typical)[:top])):
                yield from ((lang, s, part, item, value, rank) for rank, (value, item) in enumerate(values, 1))


def test_divergence_equals_a_direct_sum(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 5)
    draw = random.Random(4)
    texts = [" ".join(draw.choice(["one", "Two", "zwei", "été", "ÉTÉ", "漢字", "x1y", "b-c"]) for _ in range(draw.randint(0, 20))) for _ in range(80)] + [None, "", "1 2"]
    langs, sources = ("en", "de", None), ("a", "b", None, "c", "é")
    docs = documents(spark, texts, langs, sources).union(documents(spark, ["rare"], ["xx"], ["y"])).union(documents(spark, [None], ["xx"], ["z"]))
    rows = [(t, langs[k % 3], sources[k % 5]) for k, t in enumerate(texts)] + [("rare", "xx", "y"), (None, "xx", "z")]
    found = [tuple(r) for r in divergence.source_divergence(docs, top_terms=3).collect()]
    assert sorted(found) == sorted(plain_divergence(rows, 3, 3))


def test_no_documents_give_no_rows(spark):
    none = documents(spark, ["x"]).limit(0)
    assert repeated_bytes.remove_repeated_bytes(none).count() == 0
    assert divergence.source_divergence(none).count() == 0
    assert none.select(periodic_runs("text")).count() == 0
