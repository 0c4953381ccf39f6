"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts with the counts of the bytes that followed them. A byte's
code length comes from the longest context in which it was seen; each context left on the way down
adds its escape probability, count of distinct followers / (all + distinct). The counts are frozen
after training, so the cost of a byte depends on the bytes before it only, and a text's exact code
length is a sum of table entries. The language with the shortest code wins, ties going to the
first in alphabetical order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
LEAD = b"\n\n"  # stands before every text, so its first bytes have a context
BLOCK_BYTES = 1_000_000
LETTER = regex.compile(r"\p{L}")


def _grams(data: bytes) -> np.ndarray:
    """Each byte with the two before it, as a number in base 256."""
    values = np.frombuffer(LEAD + data, np.uint8).astype(np.int64)
    return (values[:-2] * 256 + values[1:-1]) * 256 + values[2:]


def count_contexts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """(lang, gram, n): how often three bytes stand together, the gram being their value in base 256."""

    def count(batches):
        for batch in batches:
            for lang, text in zip(batch[0].to_pylist(), batch[1].cast(pa.binary())):
                grams, n = np.unique(_grams(text.as_buffer().to_pybytes()), return_counts=True)
                yield pa.record_batch({"lang": [lang] * len(n), "gram": grams, "n": n})

    counted = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(lang_col, text_col).mapInArrow(count, "lang string, gram bigint, n bigint")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _cost(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probability of each follower (last axis): by its count in the context, or else the escape
    times its probability in the shorter context; a context never seen escapes for free."""
    total = counts.sum(-1, keepdims=True)
    distinct = (counts > 0).sum(-1, keepdims=True)
    scale = np.maximum(total + distinct, 1)
    escape = np.where(total > 0, distinct / scale, 1).astype(np.float32)
    return np.where(counts > 0, counts / scale, escape * lower).astype(np.float32)


class ContextTrees:
    """The trees of all languages, as one table of code lengths in bits, a column for each language.

    Every byte value seen in training has a class of its own; the others, which no tree tells apart,
    share one. The table has a block of rows, one for each class, for each single class as context and
    for each pair of classes that occurred as one. Other pairs use the block of their second class.
    """

    def __init__(self, langs: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> None:
        self.langs = sorted(set(langs.tolist()))
        parts = grams >> 16, grams >> 8 & 255, grams & 255
        seen = np.unique(np.concatenate(parts)).astype(np.int64)
        base = len(seen) + 1
        self.kind_of = np.full(256, base - 1, np.int32)
        self.kind_of[seen] = np.arange(len(seen))
        first, second, last = (self.kind_of[p.astype(np.int64)] for p in parts)
        contexts, context = np.unique(first * base + second, return_inverse=True)
        self.base = base
        self.block_of = np.tile(np.arange(base, dtype=np.int32), base) * base
        self.block_of[contexts] = (base + np.arange(len(contexts))) * base
        self.bits = np.empty(((base + len(contexts)) * base, len(self.langs)), np.float32)
        for k, lang in enumerate(self.langs):
            own = langs == lang
            count = lambda block, blocks: np.bincount(block[own] * base + last[own], counts[own], blocks * base).reshape(blocks, base).astype(np.float32)
            pairs = count(second, base)
            short = _cost(pairs, _cost(pairs.sum(0), np.float32(1 / 256)))
            long = _cost(count(context, len(contexts)), short[contexts % base])
            self.bits[:, k] = -np.log2(np.concatenate([short, long])).ravel()

    def code_lengths(self, data: bytes) -> np.ndarray:
        total = np.zeros(len(self.langs))
        for at in range(0, len(data), BLOCK_BYTES):
            block = data[max(0, at - 2) : at + BLOCK_BYTES]
            kinds = self.kind_of[np.frombuffer(LEAD + block, np.uint8)]
            rows = self.block_of[kinds[:-2] * self.base + kinds[1:-1]] + kinds[2:]
            total += self.bits[rows[min(at, 2) :]].sum(0, dtype=np.float64)
        return total

    def predict(self, data: bytes | None) -> tuple[str, float]:
        if not data or not self.langs or not LETTER.search(data.decode()):
            return UNDETERMINED, 0.0
        lengths = self.code_lengths(data)
        best = int(lengths.argmin())
        return self.langs[best], float(1 / np.exp2(np.maximum(lengths[best] - lengths, -1000)).sum())


def sample_per_language(docs: DataFrame, id_col: str, text_col: str, lang_col: str, expected: int) -> DataFrame:
    """(lang, text) and more: about ``expected`` rows of each language, chosen by a hash of the id; the text isn't read for it."""
    docs = docs.select(*(F.col(c).alias(name) for c, name in ((id_col, "id"), (text_col, "text"), (lang_col, "lang"))))
    sizes = docs.where("lang IS NOT NULL").groupBy("lang").agg(F.count("*").alias("texts"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1_000_000)) / 1_000_000
    return docs.join(F.broadcast(sizes), "lang").where(draw * F.col("texts") < expected)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", documents_per_language: int = 2000) -> Column:
    """Learns from about ``documents_per_language`` whole texts of each language in ``docs`` and
    returns a function of a text column giving struct(lang, score).

    The context counts of that bounded sample go to the driver, and the table made of them, of a size
    that only the number of languages changes, is broadcast. ``score`` is the
    probability of the language given the text if all were equally likely before. A text that is
    null or has no letter is ``und`` with score 0, as is every text when nothing was learned.
    """
    sample = sample_per_language(docs, id_col, text_col, lang_col, documents_per_language)
    counts = count_contexts(sample, "text", "lang").toArrow().sort_by([("lang", "ascending"), ("gram", "ascending")])
    trees = ContextTrees(np.array(counts["lang"].to_pylist(), object), counts["gram"].to_numpy(), counts["n"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_buffer().to_pybytes() if t.is_valid else None) for t in texts.cast(pa.binary())]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return identify.asNondeterministic()
