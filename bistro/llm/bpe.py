"""Byte-level BPE: text to token ids and back, with the vocabulary of a ``tokenizers`` JSON file.

Each text is split into pretokens by the vocabulary's split pattern. A pretoken's merges come from a
segment tree over the ranks of its adjacent symbol pairs: the root holds the leftmost pair of lowest
rank, a merge changes three leaves, and the loop ends when no pair has a rank. The trees of many
pretokens are rows of one array, so every numpy step advances all of them.

Ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)``: special tokens written out
in a text become their own id. A null text encodes to an empty list, null ids decode to an empty text.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = np.int64(2**62)
LONG = 256  # pretokens of more bytes are merged one at a time
# These bound a worker's memory: pretokens remembered, characters split and symbols merged at once.
CACHED_WORDS = 200_000
BLOCK_CHARS = 250_000
BLOCK_SYMBOLS = 200_000


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable Latin-1 bytes
    stand for themselves, the others take the code points from 256 on, in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Pool:
    """Variable-length runs stored end to end, gathered by index without a Python loop."""

    def __init__(self, runs: list, dtype) -> None:
        self.lengths = np.fromiter(map(len, runs), np.int64, len(runs))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.flat = np.concatenate([np.asarray(r, dtype) for r in runs]) if runs else np.empty(0, dtype)

    def take(self, which: np.ndarray) -> np.ndarray:
        lengths = self.lengths[which]
        ends = np.cumsum(lengths)
        shift = self.starts[which] - (ends - lengths)
        return self.flat[np.repeat(shift, lengths) + np.arange(ends[-1] if len(ends) else 0)]

    def add(self, lengths: np.ndarray, flat: np.ndarray) -> None:
        starts = np.cumsum(lengths) - lengths + len(self.flat)
        self.lengths, self.starts = np.concatenate([self.lengths, lengths]), np.concatenate([self.starts, starts])
        self.flat = np.concatenate([self.flat, flat])


class BytePairCodec:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        vocab, alphabet = spec["model"]["vocab"], byte_alphabet()
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")") if self.specials else None
        self.split = regex.compile(SPLIT)
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in alphabet.items():
            self.byte_ids[byte] = vocab[char]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.pair_ranks = np.append(pairs[order], NONE), np.append(order, 0)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        texts = {i: bytes(alphabet[c] for c in t) for t, i in vocab.items()} | {i: t.encode() for t, i in self.specials.items()}
        self.token_bytes = Pool([np.frombuffer(texts.get(i, b""), np.uint8) for i in range(max(texts) + 1)], np.uint8)
        self.forget_words()

    def forget_words(self) -> None:
        self.words: dict[str, int] = {}
        self.word_ids = Pool([], np.int32)
        for text, i in self.specials.items():
            self.remember([text], np.array([1]), np.array([i], np.int32))

    def remember(self, words: list[str], lengths: np.ndarray, flat: np.ndarray) -> None:
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words))))
        self.word_ids.add(lengths, flat)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, NONE where they don't merge; symbol -1 is no symbol."""
        wanted = (left << 32) | right
        at = np.searchsorted(self.pairs, wanted)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.pair_ranks[at], NONE)

    def merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        """Merges every row of ``symbols`` (width a power of two, -1 behind the end); symbols that a
        merge absorbed are -1 in the result."""
        rows, width = symbols.shape
        # One column more takes the neighbours of the first and last symbol.
        symbols = np.hstack([symbols, np.full((rows, 1), -1)])
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (rows, 1))
        before = np.tile(np.append(width, np.arange(width)), (rows, 1))
        tree = np.full((rows, 2 * width), NONE)
        ranks = self.ranks(symbols[:, :width], symbols[:, 1:])
        tree[:, width:] = np.where(ranks < NONE, ranks * width + np.arange(width), NONE)
        level = width
        while level > 1:
            level //= 2
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
        live = np.flatnonzero(tree[:, 1] < NONE)
        while len(live):
            best = tree[live, 1]
            at, rank = best % width, best // width
            absorbed = after[live, at]
            following, previous = after[live, absorbed], before[live, at]
            symbols[live, at], symbols[live, absorbed] = self.merged[rank], -1
            after[live, at], before[live, following] = following, at
            tree[live, width + absorbed] = NONE
            for spot, left, right in ((at, at, following), (previous, previous, at)):
                ranks = self.ranks(symbols[live, left], symbols[live, right])
                inside = spot < width
                tree[live[inside], width + spot[inside]] = np.where(ranks < NONE, ranks * width + spot, NONE)[inside]
            for node in (width + absorbed, width + at, width + np.where(previous < width, previous, at)):
                while (node := node // 2)[0]:
                    tree[live, node] = np.minimum(tree[live, 2 * node], tree[live, 2 * node + 1])
            live = live[tree[live, 1] < NONE]
        return symbols[:, :width]

    def merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges for one long pretoken, with plain integers."""
        count = len(symbols)
        width = 1 << max(1, (count - 1).bit_length())
        ranks = self.rank_table()
        after, before = [*range(1, count + 1)], [*range(-1, count - 1)]
        none = int(NONE)
        tree = [none] * (2 * width)

        def leaf(i: int, j: int) -> int:
            rank = ranks.get((symbols[i], symbols[j])) if i >= 0 and j < count else None
            return none if rank is None else rank * width + i

        def put(i: int, value: int) -> None:
            node = width + i
            tree[node] = value
            while node := node >> 1:
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        for i in range(count - 1):
            tree[width + i] = leaf(i, i + 1)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            rank, at = divmod(tree[1], width)
            absorbed = after[at]
            following = after[absorbed]
            symbols[at], symbols[absorbed] = int(self.merged[rank]), -1
            after[at] = following
            if following < count:
                before[following] = at
            put(absorbed, none)
            put(at, leaf(at, following))
            if before[at] >= 0:
                put(before[at], leaf(before[at], at))
        return [s for s in symbols if s >= 0]

    @functools.cache
    def rank_table(self) -> dict[tuple[int, int], int]:
        return {(int(p) >> 32, int(p) & 0xFFFFFFFF): int(r) for p, r in zip(self.pairs[:-1], self.pair_ranks)}

    def learn(self, words: list[str]) -> None:
        """Encodes pretokens not met before and keeps their ids."""
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        for i in np.flatnonzero(sizes > LONG):
            ids = self.merge_long(self.byte_ids[np.frombuffer(raw[i], np.uint8)].tolist())
            self.remember([words[i]], np.array([len(ids)]), np.array(ids, np.int32))
        low, width = 0, 2
        while low < LONG:
            chosen = np.flatnonzero((sizes > low) & (sizes <= width))
            for part in np.array_split(chosen, 1 + len(chosen) * width // BLOCK_SYMBOLS):
                if not len(part):
                    continue
                filled = np.arange(width) < sizes[part, None]
                symbols = np.full((len(part), width), -1, np.int64)
                symbols[filled] = self.byte_ids[np.frombuffer(b"".join(raw[i] for i in part), np.uint8)]
                symbols = self.merge_rows(symbols)
                kept = symbols >= 0
                self.remember([words[i] for i in part], kept.sum(1), symbols[kept].astype(np.int32))
            low, width = width, 2 * width

    def pretokens(self, text: str) -> list[str]:
        if not self.special_split or not any(s in text for s in self.specials):
            return self.split.findall(text)
        parts = self.special_split.split(text)
        return [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self.split.findall(part))]

    def encode_block(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token count of each text, and all ids end to end."""
        if len(self.words) > CACHED_WORDS:
            self.forget_words()
        split = [self.pretokens(t) for t in texts]
        flat = [w for words in split for w in words]
        if new := set(flat).difference(self.words):
            self.learn(sorted(new))
        which = np.fromiter(map(self.words.__getitem__, flat), np.int64, len(flat))
        ends = np.cumsum([0, *map(len, split)])
        tokens = np.append(0, np.cumsum(self.word_ids.lengths[which]))
        return tokens[ends[1:]] - tokens[ends[:-1]], self.word_ids.take(which)

    def encode(self, texts: pa.Array) -> pa.Array:
        counts, ids, block, chars = [np.zeros(1, np.int64)], [np.empty(0, np.int32)], [], 0
        for k, text in enumerate(texts):
            block.append(text.as_py() or "")
            chars += len(block[-1])
            if chars >= BLOCK_CHARS or k + 1 == len(texts):
                for found, to in zip(self.encode_block(block), (counts, ids)):
                    to.append(found)
                block, chars = [], 0
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(ids), pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Unknown ids stand for nothing; bytes that are no UTF-8 become replacement characters."""
        out = []
        for tokens in ids:
            which = tokens.values.drop_null().to_numpy(zero_copy_only=False) if tokens.is_valid else np.empty(0, np.int32)
            known = which[(which >= 0) & (which < len(self.token_bytes.lengths))]
            out.append(self.token_bytes.take(known).tobytes().decode("utf-8", "replace"))
        return pa.array(out, pa.string())


class ByteLevelBpe:
    """Column functions for one vocabulary. The driver reads the file and broadcasts the codec made of
    it, whose size the vocabulary fixes."""

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as file:
            shared = spark.sparkContext.broadcast(BytePairCodec(file.read()))

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return shared.value.encode(texts)

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            return shared.value.decode(ids)

        @F.arrow_udf("struct<ids:array<int>,exact:boolean>")
        def encode_checked(texts: pa.Array) -> pa.Array:
            ids = shared.value.encode(texts)
            exact = [back.as_py() == (text.as_py() or "") for back, text in zip(shared.value.decode(ids), texts)]
            return pa.StructArray.from_arrays([ids, pa.array(exact, pa.bool_())], ["ids", "exact"])

        self._encode, self._decode, self._encode_checked = (f.asNondeterministic() for f in (encode, decode, encode_checked))

    def encode(self, text: Column | str) -> Column:
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        return self._decode(ids)

    def encode_checked(self, text: Column | str) -> Column:
        """struct(ids, exact): the ids, and whether they decode to the very text."""
        return self._encode_checked(text)
