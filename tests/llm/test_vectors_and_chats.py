"""Vector search against brute force, and chat logs made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bistro.llm import chat, neighbours, top_k


@pytest.fixture(scope="module")
def vectors(spark):
    draws = np.random.default_rng(1).normal(size=(1500, 16)).astype(np.float32)
    draws[100:140] = draws[100]
    rows = [(k, v.tolist()) for k, v in enumerate(draws)]
    odd = [(2000, None), (2050, [None] * 16), (2100, [float("nan")] * 16), (2150, [float("inf")] * 16)]
    return draws.astype(float), spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")


def best(scores, asked, k):
    scores[np.arange(len(asked)), asked] = -np.inf
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]


def test_exact_search_equals_brute_force(spark, vectors):
    draws, table = vectors
    whole = np.floor(draws * 4).astype(np.int64)
    scaled = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(whole)], "vec_id bigint, v array<bigint>")
    asked = np.arange(0, 1500, 50)
    found = top_k.exact_top_k(scaled.where("vec_id % 50 = 0"), scaled, 5, "vec_id", "v").orderBy("query_id", "rank").collect()
    wanted = best((whole[asked] @ whole.T).astype(float), asked, 5)
    assert [r.id for r in found] == wanted.ravel().tolist()
    assert top_k.exact_top_k(table.where("vec_id >= 2000"), table, 5, "vec_id", "embedding").isEmpty()
    assert top_k.exact_top_k(table.limit(0), table.limit(0), 5, "vec_id", "embedding").isEmpty()


def test_forest_finds_the_nearest(spark, vectors):
    draws, table = vectors
    found = neighbours.nearest_neighbours(table.where("vec_id % 50 = 0"), table, 5, "vec_id", "embedding").collect()
    unit = draws / np.linalg.norm(draws, axis=1, keepdims=True)
    asked = np.arange(0, 1500, 50)
    wanted = {(a, b) for a, row in zip(asked, best(unit[asked] @ unit.T, asked, 5)) for b in row if a != 100}
    assert len({(r.query_id, r.id) for r in found} & wanted) >= 0.9 * len(wanted)
    assert [r.id for r in found if r.query_id == 100] == [101, 102, 103, 104, 105]
    assert all(abs(r.score - unit[r.query_id] @ unit[r.id]) < 1e-12 for r in found)
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0), 5, "vec_id", "embedding").isEmpty()


def test_clustered_vectors_are_found_in_few_leaves():
    draw = np.random.default_rng(3)
    rows = np.repeat(draw.normal(size=(80, 32)), 100, axis=0) + draw.normal(size=(8000, 32)) * 0.02
    forest, asked = neighbours.Forest(rows[::2], 8, 64), np.arange(0, 8000, 50)
    leaves, unit = forest.leaves(rows), neighbours.unit(rows)
    wanted, compared, caught = best(unit[asked] @ unit.T, asked, 5), 0, 0
    for near, places in zip(wanted, forest.search(rows[asked], 100, 5)):
        opened = np.array([leaves[:, tree] == leaf for tree, leaf in places])
        compared += opened.sum()
        caught += opened.any(0)[near].sum()
    assert caught == wanted.size and compared / len(asked) / len(rows) < 0.1


def test_snapshots_of_a_growing_chat_collapse(spark):
    talk = [("user", "hello"), ("assistant", "hi"), ("user", None), ("assistant", "bye")]
    logs = {1: talk[:1], 2: talk[:2], 3: talk, 4: talk, 5: talk[:1] + [("assistant", "hey")], 6: [("user", "hi")]}
    rows = [(c, n, role, text) for c, turns in logs.items() for n, (role, text) in enumerate(turns)]
    rows += [(3, 0, "user", "hello"), (7, None, None, None), (None, 0, "user", "lost")] + [(8, n, "user", str(n)) for n in range(600)] + [(9, n, "user", str(n)) for n in range(300)]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    found = {r.conv_id: (r.n_turns, r.text) for r in found.collect()}
    assert sorted(found) == [3, 5, 6, 7, 8]
    assert found[3] == (4, "<|user|>\nhello\n<|end|>\n<|assistant|>\nhi\n<|end|>\n<|user|>\n\n<|end|>\n<|assistant|>\nbye\n<|end|>")
    assert found[8] == (600, "\n".join(f"<|user|>\n{n}\n<|end|>" for n in range(600)))


def test_kept_chats_equal_a_comparison_of_all(spark):
    # Made-up turns, numbered from anywhere, some missing, some logged twice.
    draw = random.Random(2)
    logs = {}
    for conv in range(400):
        known = logs[draw.randrange(conv)] if conv and draw.random() < 0.6 else []
        first = known[-1][0] + 1 if known else draw.choice([0, 0, 255])
        logs[conv] = known[: draw.randint(0, len(known))] or [(first + k, draw.choice(["user", "assistant"]), draw.choice("abc")) for k in range(draw.randint(1, 4))]
    rows = [(conv, *turn) for conv, turns in logs.items() for turn in turns for _ in range(draw.choice([1, 1, 1, 2]))]
    draw.shuffle(rows)
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    beginning = lambda a, b: b[: len(a)] == a
    kept = {a for a, one in logs.items() if not any(beginning(one, other) and (len(one) < len(other) or b < a) for b, other in logs.items() if a != b)}
    assert {r.conv_id: r.text for r in found.collect()} == {c: "\n".join(f"<|{role}|>\n{text}\n<|end|>" for _, role, text in logs[c]) for c in kept}
    assert chat.format_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).isEmpty()
