"""Text operators against plain Python versions, on small texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from bistro.llm import language, mixing, passages, personal_data, queries, secret_scan, simhash
from bistro.llm.bpe import ByteLevelBpe

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, **columns):
    rows = [(k, t, columns.get("lang", "en"), f"s{k % 3}" if k % 5 else None, len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def random_texts(seed, parts, count=300, most=40):
    chosen = random.Random(seed)
    return ["".join(chosen.choice(parts) for _ in range(chosen.randint(0, most))) for _ in range(count)] + [None, "", " \n\t "]


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    path = queries.tokenizer_file()
    texts = random_texts(1, ["the ", "ing", "'ll", " 12", "\n\n", "é", "漢字", "<|endoftext|>", "  ", "zq", "!!"]) + ["ab" * 700]
    bpe, library = ByteLevelBpe(spark, path), Tokenizer.from_file(path)
    found = documents(spark, texts).select("doc_id", bpe.encode("text").alias("ids"), bpe.encode_checked("text")["exact"].alias("exact"))
    for row in found.withColumn("text", bpe.decode("ids")).collect():
        assert row.ids == library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.exact and row.text == (texts[row.doc_id] or "")


def test_secrets_equal_plain_expressions(spark):
    # Made-up credentials.
    texts = random_texts(2, ["token", "=", ":", " ", '"', "abc", "AKIA", "ABCDEF12", "0123", "deadbeef", "Api_Key", "é", "secret"])
    assign = re.compile(r"""(?a:(?i:password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
    rules = [("assign", assign, lambda m: len(m[1]) >= 6), ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20), ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)]
    found = documents(spark, texts).select("doc_id", "text", secret_scan.secret_spans("text", secret_scan.BASE_RULES).alias("spans"), secret_scan.redact_secrets("text").alias("clean"))
    seen = 0
    for row in found.collect():
        wanted = sorted((m.start(), k, kind, m.end()) for k, (kind, rule, ok) in enumerate(rules) for m in rule.finditer(row.text or "") if ok(m))
        assert [(s.start, s.kind, s.end) for s in row.spans] == [(a, kind, b) for a, _, kind, b in wanted]
        assert (row.clean is None) == (row.text is None) and (wanted or row.clean == row.text)
        seen += len(wanted)
    assert seen > 50


def test_nothing_of_a_private_key_survives():
    # Made-up keys: random bytes in base64.
    chosen = random.Random(7)
    scanner = secret_scan.scanner_for(secret_scan.RULES)
    begin, end = (f"-----{word} RSA PRIVATE KEY-----" for word in ("BEGIN", "END"))
    for size, line_break in product((5, 47, 48, 100, 600), ("\n", "\r\n", "\\n", "\n> ", " ")):
        body = base64.b64encode(chosen.randbytes(size)).decode()
        lines = [body[k : k + 64] for k in range(0, len(body), 64)]
        for headers, after in product(([], ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00", ""]), ("", "\n\nMore text.", " and more.")):
            text = line_break.join(["Key: " + begin, *headers, *lines, end]) + after
            assert scanner.redacted(text.encode()).decode() == "Key: [private_key]" + after
            if line_break != " " or not headers:
                cut = scanner.redacted(line_break.join(["Key: " + begin, *headers, *lines]).encode() + after.encode()).decode()
                assert cut.startswith("Key: [private_key]") and lines[-1] not in cut and cut.endswith(after[-5:])
    assert scanner.redacted(f"{begin} opens a key.\nIt does.".encode()) == b"[private_key] opens a key.\nIt does."


def test_personal_data_is_found_where_plain_expressions_find_it(spark):
    # Made-up addresses and numbers; 4539578763621486 has a valid check digit.
    texts = random_texts(3, ["a.b", "@", "x.org", "_", " ", "4539578763621486", "4539 5787-6362", "1.2", ".3.4", "999", "+44 20", "(0)7946 0958", "-", "é"], most=15)
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) <= 255),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = personal_data.personal_data(documents(spark, texts).withColumn("id", F.lit("clash")), kinds=personal_data.BASE_KINDS)
    kinds = Counter()
    for row in found.collect():
        wanted = sorted((m.start(), k, kind, m.end()) for k, (kind, rule, ok) in enumerate(rules) for m in re.finditer(rule, texts[row.doc_id] or "") if ok(m))
        assert [(s.start, s.kind, s.end) for s in row.spans] == [(a, kind, b) for a, _, kind, b in wanted]
        kinds.update(s.kind for s in row.spans)
    assert len(kinds) == 4


def test_account_numbers_and_context(spark):
    # A well-known sample account number, and an invented social security number.
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "GB83 WEST 1234 5698 7654 32", "social security 123-45-6789", "part 123-45-6789", "1.2.3.4 " * 100_000]
    spans = {r.doc_id: r.spans for r in personal_data.personal_data(documents(spark, texts)).collect()}
    assert [[s.kind for s in spans[k]] for k in range(4)] == [["account"], [], ["social_security"], []]
    assert spans[0][0].score > 0.9 and [s.start for s in spans[4]] == list(range(0, 800_000, 8))


def test_account_numbers_end_before_the_next_word(spark):
    # Sample account numbers as banks publish them; the last country code is invented.
    numbers = ["BE68 5390 0754 7034", "BE68539007547034", "ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947", "ZZ82 1234 5678"]
    texts = [f"Pay {n}{after}" for n in numbers for after in (" BIC GEBABEBB", " EUR 50", " 2024", ".", "")][:-5] + [f"Pay {numbers[-1]}."]
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in personal_data.personal_data(documents(spark, texts)).collect()}
    assert found == {k: [("account", numbers[k // 5])] for k in range(len(texts))}


def test_context_reaches_over_other_hits_and_to_both_sides(spark):
    # Invented social security numbers.
    number, far = "123-45-6789", "x" * personal_data.CONTEXT_CHARS
    texts = [f"SSN of both: {number}, 234-56-7890 and 345-67-8901 (SSN)", f"{number} is the SSN", f"ssn {far} {number} {far} ssn", f"{far * 3} ssn {number} {far * 3} {number}", f"é ssn: {number}, " + f"{number} " * 3]
    found = {r.doc_id: [s.start for s in r.spans if s.kind == "social_security"] for r in personal_data.personal_data(documents(spark, texts)).collect()}
    near = lambda t, m: re.search(r"\bssn\b", t[max(0, m.start() - 60) : m.start()].lower() + "\n" + t[m.end() : m.end() + 60].lower())
    assert found == {k: [m.start() for m in re.finditer(r"\d{3}-\d\d-\d{4}", t) if near(t, m)] for k, t in enumerate(texts)}
    assert [len(found[k]) for k in range(5)] == [3, 1, 0, 1, 4]


def test_repeated_passages_equal_brute_force(spark):
    chosen = random.Random(4)
    shared = [[chosen.choice("abcdefgh") for _ in range(60)] for _ in range(3)]
    texts = []
    for _ in range(60):
        words = [f"w{chosen.randint(0, 10**6)}" for _ in range(chosen.randint(0, 60))]
        a, b = sorted((chosen.randint(0, 60), chosen.randint(0, 60)))
        texts.append(" \n".join(words + chosen.choice(shared)[a:b] + words[: chosen.randint(0, 5)]))
    texts += [texts[0], "x " * 50, None, ""]
    for width in (5, 35):
        words = [(t or "").split() for t in texts]
        counts = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
        for row in passages.remove_repeated_passages(documents(spark, texts), window_words=width).collect():
            own = words[row.doc_id]
            gone = {j for i in range(len(own) - width + 1) if counts[tuple(own[i : i + width])] > 1 for j in range(i, i + width)}
            assert (row.n_words, row.n_removed) == (len(own), len(gone)) and row.kept == " ".join(w for j, w in enumerate(own) if j not in gone)


def test_passages_of_very_long_texts_and_of_none(spark):
    chosen = random.Random(9)
    long = " ".join(str(chosen.randint(0, 10**9)) for _ in range(400_000))  # over four million characters
    shared = " ".join(long.split()[1000:1050])
    found = {r.doc_id: r for r in passages.remove_repeated_passages(documents(spark, [long, "before " + shared, long[:99]])).collect()}
    assert [(found[k].n_words, found[k].n_removed) for k in (0, 1)] == [(400_000, 50), (51, 50)] and found[1].kept == "before"
    assert found[2].n_removed == 0 and passages.remove_repeated_passages(documents(spark, [])).count() == 0


def test_covering_masks_avoid_any_bits_within_the_radius():
    for radius in (2, 4):
        masks = simhash.covering_masks(radius)
        chosen = random.Random(5)
        for _ in range(2000):
            bits = sum(1 << b for b in chosen.sample(range(64), radius))
            assert any(not mask & bits for mask in masks)


def test_fingerprints_link_exactly_within_two_bits(spark):
    chosen = random.Random(6)
    prints = [chosen.getrandbits(63)]
    for _ in range(400):
        prints.append(chosen.choice(prints[-30:]) ^ sum(1 << chosen.randrange(63) for _ in range(chosen.randint(1, 4))))
    prints = sorted(set(prints))
    group = {p: p for p in prints}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    for p in prints:
        for q in prints:
            if (p ^ q).bit_count() <= 2:
                a, b = sorted((top(p), top(q)))
                group[b] = a
    found = simhash.connected_components(simhash.close_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")))
    found = {r.node: r.component for r in found.collect()}
    assert {p: found.get(p, p) for p in prints} == {p: top(p) for p in prints}


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = queries.held_out(F.col("doc_id"))
    identify = language.train(docs.where(~held))
    found = docs.where(held).select("lang", identify("text").alias("found"))
    assert found.where("lang = found.lang").count() >= 0.95 * found.count() > 0
    odd = documents(spark, [None, "", "123 !?", "the"]).select(identify("text").alias("found")).collect()
    assert [(r.found.lang == "und", r.found.score == 0) for r in odd] == [(True, True)] * 3 + [(False, False)]


def test_code_lengths_are_exact_for_any_number_of_byte_values():
    chosen = random.Random(8)
    texts = {lang: "".join(chr(chosen.choice(span)) for _ in range(3000)).encode() for lang, span in {"a": range(32, 900), "b": [*range(97, 123), *range(0x4E00, 0x4E80)]}.items()}
    grams = [(lang, (a * 256 + b) * 256 + c) for lang, text in texts.items() for a, b, c in zip(b"\n\n" + text, b"\n" + text, text)]
    trees = language.ContextTrees(np.array([g[0] for g in grams], object), np.array([g[1] for g in grams]), np.ones(len(grams), np.int64))
    probe = texts["a"][:500] + bytes(range(256)) + texts["b"][-500:]

    def chance(text, context, byte):
        followers = Counter(text[k] for k in range(2, len(text)) if text[k - len(context) : k] == context)
        shorter = lambda: chance(text, context[1:], byte) if context else 1 / 256
        whole = followers.total() + len(followers)
        return followers[byte] / whole if followers[byte] else shorter() * (len(followers) / whole if whole else 1)

    led = b"\n\n" + probe
    wanted = [-sum(math.log2(chance(b"\n\n" + texts[lang], led[k - 2 : k], led[k])) for k in range(2, len(led))) for lang in "ab"]
    assert len(set(texts["a"] + texts["b"])) > 128 and trees.code_lengths(probe) == pytest.approx(wanted, rel=1e-5)


def test_a_mix_meets_its_targets(spark):
    texts = ["w " * (k % 40) for k in range(600)] + [None]
    docs = documents(spark, texts).withColumn("mix", F.lit("clash"))
    rows = mixing.mix_sources(docs, queries.weights_in_turn).select("source", "mix.*").collect()
    total, sources = sum(r.size for r in rows), {r.source for r in rows}
    assert len(rows) == len(texts) and len(sources) == 4 and all(0 <= r.taken <= 3 * r.size for r in rows)
    assert abs(sum({r.source: r.target for r in rows}.values()) - total) < 1e-6
    for source in sources:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size and abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 40


def test_quality_counts_in_any_script(spark):
    prose, thai, numbers = "The ships left early. ", "เรือออกจากท่าเช้านี้", "12.50 | 99.10 | "
    found = documents(spark, [prose, thai, "船今天早上离开了港口。", numbers, "", None]).select("doc_id", mixing.letter_share("text").alias("w")).collect()
    weights = {r.doc_id: r.w for r in found}
    assert min(weights[k] for k in (0, 1, 2)) > 0.7 and {weights[k] for k in (3, 4, 5)} == {mixing.LEAST_WEIGHT}
    # Of a source without spaces, half is taken, and of its texts of letters more than of its tables.
    texts = [(thai if k % 2 else numbers.replace(" ", "")) + str(k) for k in range(4000)]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") < 2000, "a").otherwise("b"))
    mixed = mixing.mix_sources(docs, lambda sources: sources.withColumn("weight", F.when(F.col("source") == "a", 1).otherwise(3)))
    taken = Counter()
    for r in mixed.where("source = 'a'").select("doc_id", "mix.taken").collect():
        taken[r.doc_id % 2] += r.taken
    assert taken.total() == 1000 and taken[1] > 2 * taken[0] > 0


def test_targets_stop_at_the_limit_and_pass_on_the_rest(spark):
    sources = spark.createDataFrame([("a", 10, 3), ("b", 100, 1), ("c", 1000, 1), ("d", 0, 2)], "source string, source_size bigint, weight int")
    found = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert found == pytest.approx({"a": 30, "b": 300, "c": 780, "d": 0})


@pytest.mark.parametrize("texts", [[], ["The cat sat on the mat " * 9, "The cat sat on the mat " * 9, None, "", "12", "other words entirely, token=abcdefgh1"]])
def test_every_stage_takes_odd_documents_and_none(spark, tmp_path, texts):
    docs = documents(spark, texts).withColumn("extra", F.lit(1))
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{name}")
        found = spark.read.parquet(f"{tmp_path}/{name}")
        assert name == "tokens" or found.columns == docs.columns
        docs = found
    assert docs.where("NOT exact").isEmpty() and (docs.count() > 0) == bool(texts)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    copied, other, third = "the cat sat on the mat " * 9, "entirely other words stand here " * 9, "and a third text about ships " * 9
    rows = [(7, copied), (7, copied), (None, copied), (9, copied), (9, other), (None, third), (None, third), (None, "a text of its own")]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in rows], COLUMNS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").select("doc_id", "text").collect()
    assert Counter(map(tuple, kept)) == Counter([(7, copied), (9, other), (None, third), (None, "a text of its own")])


def test_digests_of_landed_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in queries.token_digests(spark, sf001).limit(50).collect():
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
    assert os.path.basename(queries.tokenizer_file()) == queries.TOKENIZER


def test_languages_are_learned_beside_columns_of_any_name(spark):
    docs = documents(spark, ["the cat and the dog", "der Hund und die Katze"] * 20).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en").otherwise("de"))
    clashing = docs.withColumns({name: F.lit(1) for name in ("count", "of_lang", "texts", "id", "n")})
    found = clashing.select("doc_id", language.train(clashing)("text")["lang"].alias("found")).collect()
    assert {r.found for r in found if r.doc_id % 2 == 0 and r.doc_id < 40} == {"en"}
