"""Removal of byte strings that occur more than once, found in suffix order.

To find every string of ``least_bytes`` that starts in two places, equal ones must be sorted together.
Each string is named after its anchor, the group of ``GROUP`` bytes in it with the smallest hash.
Neighbouring strings mostly share their anchor, so the text falls into pieces of some hundred bytes,
each standing for all strings in it. Pieces are reported by hash:

- A piece that occurs again as a whole is a repetition from end to end. This settles most copies.
- A piece whose anchor occurs nowhere else holds no repetition. This settles most other text.
- What is left are pieces at the edges of repetitions. Those with the same anchor are brought together
  as bytes, and their suffixes sorted. There the places before and after a suffix tell whether the same
  string starts earlier or later.

An anchor with very many different edges, as a licence line in front of any text has, would make a group
without bound. Its strings are compared one by one through hashes, which spread evenly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bistro.llm.dealing import deal_by_length
from bistro.llm.rolling import Sequence, mixed, sliding

GROUP = 32
LARGEST_GROUP = 10_000
STARTS_AT_ONCE = 1_000_000
SORTED_AT_ONCE = 2_000_000
PLACE = np.uint64(2**24 - 1)
BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mixed(a.view(np.uint64) + np.uint64(3) * b.view(np.uint64))


class Pieces:
    """Part of a chunk's bytes as pieces: string starts ``first`` to ``end`` (exclusive) share an anchor."""

    def __init__(self, data: np.ndarray, inside: np.ndarray, least_bytes: int) -> None:
        """``inside`` tells for each string start whether the string lies in one document."""
        self.data, self.least_bytes = data, least_bytes
        self.sequence = Sequence(BYTE_HASHES[data])
        groups = self.sequence.all_stretches(GROUP)
        # The place in the lower bits makes the first of equal groups the anchor.
        order = (groups & ~PLACE) | np.arange(len(groups), dtype=np.uint64)
        anchor = (sliding(np.minimum, order, least_bytes - GROUP + 1) & PLACE).astype(np.int64)
        anchor[~inside] = -1
        edges = np.flatnonzero(np.diff(anchor, prepend=-2, append=-2))
        self.first, self.end = edges[:-1], edges[1:]
        real = anchor[self.first] >= 0
        self.first, self.end = self.first[real], self.end[real]
        at = anchor[self.first]
        self.a = groups[at].view(np.int64)
        whole = self.sequence.stretches(self.first, self.end - self.first + least_bytes - 1)
        self.b = mixed(whole + (at - self.first).astype(np.uint64)).view(np.int64)

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, anchor hash and own hash of every string in the chosen pieces."""
        count = (self.end - self.first)[chosen]
        start = np.repeat(self.first[chosen] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return start, np.repeat(self.a[chosen], count), mixed(self.sequence.stretches(start, self.least_bytes)).view(np.int64)


def _pieces(texts: pa.ChunkedArray, least_bytes: int) -> Iterator[tuple[int, Pieces]]:
    """A chunk's pieces, a bounded number of starts at a time, each with the place it begins."""
    data, ends = _joined(texts)
    begins = np.append(0, ends[:-1])
    change = np.zeros(len(data) + 1, np.int8)
    long = ends - begins >= least_bytes
    np.add.at(change, begins[long], 1)
    np.add.at(change, ends[long] - least_bytes + 1, -1)
    inside = np.cumsum(change, dtype=np.int8).astype(bool)
    for at in range(0, max(0, len(data) - least_bytes + 1), STARTS_AT_ONCE):
        part = data[at : at + STARTS_AT_ONCE + least_bytes - 1]
        yield at, Pieces(part, inside[at : at + len(part) - least_bytes + 1], least_bytes)


def _joined(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes end to end, and where each ends."""
    parts = [t.as_buffer() if t.is_valid else b"" for t in texts.cast(pa.binary())]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))


def _once(chunk: int, a: np.ndarray, b: np.ndarray) -> dict[str, np.ndarray]:
    """Each pair once, with twice the chunk's number, plus 1 if the chunk has it more often."""
    _, first, count = np.unique(_key(a, b), return_index=True, return_counts=True)
    return {"home": 2 * chunk + (count > 1), "a": a[first], "b": b[first]}


def _ranks(data: np.ndarray, length: int) -> np.ndarray:
    """For each place the rank of the ``length`` bytes from there on, by sorting ever longer prefixes.
    Places too near the end have none."""
    span = 8
    values = np.lib.stride_tricks.sliding_window_view(data, span) @ (256 ** np.arange(7, -1, -1, dtype=np.uint64))
    ranks = np.unique(values, return_inverse=True)[1]
    while span < length:
        step = min(span, length - span)
        ranks = np.unique(ranks[:-step] * np.int64(len(ranks)) + ranks[step:], return_inverse=True)[1]
        span += step
    return ranks


def _starts_elsewhere(pieces: list[bytes], least_bytes: int) -> list[bytes]:
    """For each piece, one bit per string start: whether the same string starts anywhere else in them.

    In suffix order by the first ``least_bytes`` bytes, then by place, the nearest earlier and later place
    with a match of that length are the neighbours."""
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ranks = _ranks(np.frombuffer(b"".join(pieces), np.uint8), least_bytes)
    counts, begins = sizes - least_bytes + 1, np.cumsum(sizes) - sizes
    own = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    order = np.argsort(ranks[own], kind="stable")
    match = np.diff(ranks[own][order]) == 0
    earlier, later = np.append(False, match), np.append(match, False)
    found = np.empty(len(own), bool)
    found[order] = earlier | later
    return [np.packbits(part).tobytes() for part in np.split(found, np.cumsum(counts)[:-1])]


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_bytes: int = 200, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept): every text, as UTF-8 bytes, without those that lie in a
    string of ``least_bytes`` bytes that also starts elsewhere, in another text or its own. All copies go,
    the first one too. ``n_spans`` counts the stretches removed; ``kept`` is binary, as a cut may fall
    within a character.

    A null text is empty. Rows that share an id are texts of their own. Whole pieces count as equal if two
    64-bit hashes are; edges are compared byte by byte in groups of up to ``largest_group`` pieces, and
    beyond that by two hashes as well. ``least_bytes`` is 64 or more.
    """
    dealt, chunks = deal_by_length(docs, id_col, text_col)
    dealt = dealt.groupBy("chunk")

    def report(texts: pa.Table) -> pa.Table:
        parts = [(p.a, p.b) for _, p in _pieces(texts["text"], least_bytes)]
        a, b = (np.concatenate([part[k] for part in parts] or [np.zeros(0, np.int64)]) for k in (0, 1))
        return pa.table(_once(texts["chunk"][0].as_py(), a, b))

    def fetch(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        """Each wanted piece as bytes, once."""
        rows = {"a": [np.zeros(0, np.int64)], "b": [np.zeros(0, np.int64)]}
        pieces, keys = [], _key(wanted["a"].to_numpy(), wanted["b"].to_numpy())
        for _, p in _pieces(texts["text"], least_bytes) if len(texts) and len(keys) else ():
            own = _key(p.a, p.b)
            chosen = np.flatnonzero(np.isin(own, keys))
            chosen = chosen[np.unique(own[chosen], return_index=True)[1]]
            keys = np.setdiff1d(keys, own[chosen])
            pieces += [p.data[f : e + least_bytes - 1].tobytes() for f, e in zip(p.first[chosen].tolist(), p.end[chosen].tolist())]
            rows["a"].append(p.a[chosen])
            rows["b"].append(p.b[chosen])
        chunk = np.full(len(pieces), texts["chunk"][0].as_py() if pieces else 0)
        return pa.table({"chunk": chunk} | {name: np.concatenate(parts) for name, parts in rows.items()} | {"piece": pa.array(pieces, pa.binary())})

    def split(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        """The strings of each wanted piece as hashes, for groups that are too large to be compared as bytes."""
        hashed, keys = [(np.zeros(0, np.int64),) * 2], _key(wanted["a"].to_numpy(), wanted["b"].to_numpy())
        for _, p in _pieces(texts["text"], least_bytes) if len(texts) and len(keys) else ():
            hashed.append(p.strings(np.isin(_key(p.a, p.b), keys))[1:])
        return pa.table(_once(texts["chunk"][0].as_py() if len(texts) else 0, *(np.concatenate([h[k] for h in hashed]) for k in (0, 1))))

    def match(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("a")
        values, a = pieces["piece"].to_pylist(), pieces["a"].to_numpy()
        edges = np.append(np.flatnonzero(np.diff(a, prepend=a[0] - 1 if len(a) else 0)), len(a)).tolist()
        starts, begin, size = [], 0, 0
        for low, high in zip(edges, edges[1:]):
            size += sum(map(len, values[low:high]))
            if size >= SORTED_AT_ONCE or high == len(a):
                starts += _starts_elsewhere(values[begin:high], least_bytes)
                begin, size = high, 0
        return pa.table({"chunk": pieces["chunk"], "a": a, "b": pieces["b"], "starts": pa.array(starts, pa.binary())})

    def remove(texts: pa.Table, found: pa.Table) -> pa.Table:
        data, ends = _joined(texts["text"])
        change = np.zeros(len(data) + 1, np.int32)
        keys = _key(found["a"].to_numpy(), found["b"].to_numpy())
        order = np.argsort(keys)
        keys, starts = keys[order], found["starts"].take(pa.array(order)).to_pylist()
        single = np.unique(found["a"].to_numpy()[found["single"].to_numpy()])
        for at, p in _pieces(texts["text"], least_bytes) if len(keys) else ():
            own = _key(p.a, p.b)
            low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
            for k in np.flatnonzero(low < high).tolist():
                first, count = at + p.first[k], p.end[k] - p.first[k]
                for bits in starts[low[k] : high[k]]:
                    if bits is None:
                        change[first] += 1
                        change[first + count + least_bytes - 1] -= 1
                    else:
                        begins = first + np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), count=count))
                        change[begins] += 1
                        change[begins + least_bytes] -= 1
            start, *hashes = p.strings(np.isin(p.a, single))
            start = at + start[np.isin(_key(*hashes), keys)]
            np.add.at(change, start, 1)
            np.add.at(change, start + least_bytes, -1)
        gone = np.cumsum(change[:-1]) > 0
        rows = []
        for begin, end in zip([0, *ends.tolist()], ends.tolist()):
            part = gone[begin:end]
            spans = int(np.count_nonzero(np.diff(part, prepend=False) & part))
            rows.append((end - begin, int(part.sum()), spans, data[begin:end][~part].tobytes()))
        columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        return pa.table([texts["id"], *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    hashes = "home bigint, a bigint, b bigint"
    reports = dealt.applyInArrow(report, hashes)
    equal = Window.partitionBy("a", "b")
    again = (F.count("*").over(equal) > 1) | (F.max(F.col("home") % 2).over(equal) == 1)
    reports = reports.select("home", "a", "b", again.alias("again"), (F.col("home") == F.min("home").over(equal)).alias("first"))
    chunk = F.shiftright("home", 1).alias("chunk")
    whole = reports.where("again").select(chunk, "a", "b", F.lit(None).cast("binary").alias("starts"), F.lit(False).alias("single"))
    different = reports.where("first")
    groups = different.groupBy("a").agg(F.count("*").alias("pieces")).where("pieces > 1")
    wanted = different.join(groups, "a").select(chunk, "a", "b", (F.col("pieces") > largest_group).alias("crowded"))

    # One query does it all, without a checkpoint on the way, so that texts and reports are shuffled once and read again.
    few, many = (dealt.cogroup(wanted.where(which).groupBy("chunk")) for which in ("NOT crowded", "crowded"))
    pieces = few.applyInArrow(fetch, "chunk bigint, a bigint, b bigint, piece binary")
    matches = pieces.groupBy(F.pmod("a", F.lit(chunks))).applyInArrow(match, "chunk bigint, a bigint, b bigint, starts binary")
    singles = many.applyInArrow(split, hashes).withColumn("again", again).where("again").select(chunk, "a", "b", F.lit(None).cast("binary").alias("starts"), F.lit(True).alias("single"))
    found = whole.unionByName(matches.withColumn("single", F.lit(False))).unionByName(singles)
    id_type = docs.schema[id_col].dataType.simpleString()
    done = dealt.cogroup(found.groupBy("chunk")).applyInArrow(remove, f"id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return done.withColumnRenamed("id", id_col)
