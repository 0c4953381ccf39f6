"""Removal of passages that occur more than once, found through difference-cover anchors.

A passage is ``window_words`` consecutive words. Hashing every one would move the whole corpus many
times over, so only short windows at some places are hashed first: those whose word number, modulo
a period, lies in a difference cover. For any two numbers such a cover has a common shift that takes
both into it, so two equal passages have an equal anchor at the same distance from their starts. Only
around repeated anchors are whole passages hashed and compared.

Documents are dealt into chunks of a bounded number of characters, so long texts don't gather in one
task; a single text is never split. Each chunk reports a hash once, with a mark if it holds it twice.
A passage common to millions of documents thus gives a row per chunk, not per document.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bistro.llm.dealing import deal_by_length

#: Every number below the period is a difference of two members of the cover, modulo the period.
COVERS = {1: (0,), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}
HASH_COLUMNS = (("a", np.int64), ("b", np.int32))
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # two odd numbers, for two independent hashes


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


class ChunkWords:
    """The words of a chunk's texts, end to end."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        self.split = [t.as_buffer().to_pybytes().split() if t.is_valid else [] for t in texts.cast(pa.binary())]
        lengths = np.fromiter(map(len, self.split), np.int64, len(self.split))
        self.ends = np.cumsum(lengths)
        count = int(lengths.sum())
        hashes = WordHashes()
        self.hashes = np.fromiter((h for words in self.split for h in map(hashes.__getitem__, words)), np.uint64, count)
        self.number = np.arange(count) - np.repeat(self.ends - lengths, lengths)
        self.left = np.repeat(lengths, lengths) - self.number

    def windows(self, at: np.ndarray, length: int, which: int = 0) -> np.ndarray:
        """Hashes of the windows that start at the given words: a polynomial in an odd base modulo 2^64.
        Of the second hash only the upper half is used."""
        base = BASES[which]
        terms = self.hashes ^ (self.hashes >> np.uint64(29)) if which else self.hashes
        powers = lambda b: np.cumprod(np.append(np.uint64(1), np.full(max(0, len(terms) - 1), b, np.uint64)))
        sums = np.append(np.uint64(0), np.cumsum(terms * powers(base)[: len(terms)]))
        return ((sums[at + length] - sums[at]) * powers(pow(base, -1, 2**64))[at]).view(np.int64) >> 32 * which


def cover_for(window_words: int) -> tuple[int, tuple[int, ...]]:
    period = max(p for p in COVERS if p == 1 or p <= 0.6 * window_words)
    return period, COVERS[period]


def _anchors(words: ChunkWords, window_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors in texts long enough for a passage."""
    period, cover = cover_for(window_words)
    length = window_words - period + 1
    at = np.flatnonzero(np.isin(words.number % period, cover) & (words.left >= length) & (words.left + words.number >= window_words))
    return at, words.windows(at, length)


def _passages(words: ChunkWords, anchors: pa.Table, window_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes (two columns) of the passages that hold a repeated anchor near their start."""
    at, hashes = _anchors(words, window_words)
    repeated = np.zeros(len(words.hashes) + 1, np.int64)
    repeated[at[np.isin(hashes, anchors["a"].to_numpy())] + 1] = 1
    before = np.cumsum(repeated)
    start = np.flatnonzero(words.left >= window_words)
    start = start[before[start + cover_for(window_words)[0]] > before[start]]
    return start, np.column_stack([words.windows(start, window_words, k) for k in (0, 1)])


def _known(words: ChunkWords, passages: pa.Table, window_words: int) -> np.ndarray:
    """Places of all passages whose two hashes are among the given ones."""
    start = np.flatnonzero(words.left >= window_words)
    if not len(passages) or not len(start):
        return start[:0]
    passages = passages.sort_by("a")
    first, second = passages["a"].to_numpy(), passages["b"].to_numpy()
    wanted = words.windows(start, window_words)
    at = np.minimum(np.searchsorted(first, wanted), len(first) - 1)
    likely = first[at] == wanted
    start, at = start[likely], at[likely]
    return start[words.windows(start, window_words, 1) == second[at]]


def _once(chunk: pa.ChunkedArray, hashes: np.ndarray) -> pa.Table:
    """Each row of hashes once, with twice the chunk's number, plus 1 if the chunk holds it more often."""
    order = np.lexsort(hashes.T)
    hashes = hashes[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]).any(1))[: len(hashes)]
    first = np.flatnonzero(new)
    more = np.diff(np.append(first, len(hashes))) > 1
    home = chunk[0].as_py() if len(chunk) else 0
    columns = {name: hashes[first, k].astype(kind) for k, (name, kind) in enumerate(HASH_COLUMNS[: hashes.shape[1]])}
    return pa.table({"home": 2 * home + more.astype(np.int64), **columns})


def _repeated(reports: DataFrame, hashes: list[str]) -> DataFrame:
    """(chunk, hashes): the reported hashes that occur twice anywhere, for each chunk that holds them."""
    together = Window.partitionBy(*hashes)
    often = (F.count("*").over(together) > 1) | (F.col("home") % 2 == 1)
    return reports.withColumn("often", often).where("often").select(F.shiftright("home", 1).alias("chunk"), *hashes)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = 35) -> DataFrame:
    """(id, n_words, n_removed, kept): every text without the words of any passage that also starts
    elsewhere, in another text or its own. All copies go, the first one too.

    Words are runs of characters other than ASCII white space; ``kept`` has the remaining ones joined
    by single spaces. A null or empty text has no words and keeps an empty text. Equality is decided
    by 96-bit hashes of the words in order.
    """
    dealt = deal_by_length(docs, id_col, text_col)[0].groupBy("chunk")

    def report_anchors(texts: pa.Table) -> pa.Table:
        return _once(texts["chunk"], _anchors(ChunkWords(texts["text"]), window_words)[1][:, None])

    def report_passages(texts: pa.Table, anchors: pa.Table) -> pa.Table:
        return _once(texts["chunk"], _passages(ChunkWords(texts["text"]), anchors, window_words)[1])

    def remove(texts: pa.Table, passages: pa.Table) -> pa.Table:
        words = ChunkWords(texts["text"])
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        found = _known(words, passages, window_words)
        np.add.at(edges, found, 1)
        np.add.at(edges, found + window_words, -1)
        stays, n_words, n_kept, kept = np.cumsum(edges) == 0, [], [], []
        for own, end in zip(words.split, words.ends.tolist()):
            left = list(compress(own, stays[end - len(own) : end].tolist()))
            n_words.append(len(own))
            n_kept.append(len(left))
            kept.append(b" ".join(left).decode())
        removed = np.array(n_words, np.int64) - np.array(n_kept, np.int64)
        return pa.table({"id": texts["id"], "n_words": pa.array(n_words, pa.int64()), "n_removed": removed, "kept": pa.array(kept, pa.string())})

    anchors = _repeated(dealt.applyInArrow(report_anchors, "home bigint, a bigint"), ["a"])
    passages = dealt.cogroup(anchors.groupBy("chunk")).applyInArrow(report_passages, "home bigint, a bigint, b int")
    passages = _repeated(passages, ["a", "b"])
    id_type = docs.schema[id_col].dataType.simpleString()
    done = dealt.cogroup(passages.groupBy("chunk")).applyInArrow(remove, f"id {id_type}, n_words bigint, n_removed bigint, kept string")
    return done.withColumnRenamed("id", id_col)
