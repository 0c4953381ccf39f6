"""Stretches of words that repeat with a fixed period, found through minimizers at several scales.

A run is a stretch in which words one period apart are equal, at least two periods long and as long
as it can be. Periods below ``SHORTEST`` are found by comparing the text with itself at each lag. For
longer ones, scale by scale, the period lies between some ``reach`` and twice that. There each
window of word groups marks its smallest group by hash. Inside a run the windows repeat one period on,
and so do their marks; every two equal marks at such a distance are a seed, which is then extended.

Groups that themselves repeat with a short period, as in "no no no no", would give far too many equal
marks. They lie in runs that an earlier scale has found, and give no marks. A run can consist of them
alone only where two such runs with the same short period meet, which gives the other seeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from bistro.llm.passages import WordHashes
from bistro.llm.rolling import Sequence, sliding

SHORTEST = 16
BLOCK_WORDS = 500_000
RESULT = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


class Words(Sequence):
    def extend(self, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """(start, end, period) of the longest stretches around the seeds in which words one period apart are equal."""
        after, before = np.zeros_like(at), np.zeros_like(at)
        for step in (1 << k for k in reversed(range(len(self.items).bit_length()))):
            fits = np.flatnonzero(at + period + after + step <= len(self.items))
            here = at[fits] + after[fits]
            after[fits[self.stretches(here, step) == self.stretches(here + period[fits], step)]] += step
            fits = np.flatnonzero(at - before - step >= 0)
            here = at[fits] - before[fits] - step
            before[fits[self.stretches(here, step) == self.stretches(here + period[fits], step)]] += step
        return np.column_stack([at - before, at + period + after, period])


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Stretches of two periods and more, each once. A multiple of a run's period gives the very same stretch."""
    runs = runs[runs[:, 1] - runs[:, 0] >= 2 * runs[:, 2]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[: len(runs)]]


def _at_lag(words: np.ndarray, lag: int) -> np.ndarray:
    equal = np.zeros(max(0, len(words) - lag) + 2, np.int8)
    equal[1:-1] = words[lag:] == words[: len(words) - lag]
    edges = np.flatnonzero(np.diff(equal))
    return np.column_stack([edges[::2], edges[1::2] + lag, np.full(len(edges) // 2, lag)])


def _equal_marks(groups: np.ndarray, window: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of equal marks from ``reach`` to less than twice that apart."""
    least = np.pad(sliding(np.minimum, groups, window), window - 1)
    marks = np.flatnonzero((sliding(np.maximum, least, window) == groups) & (groups != np.iinfo(np.uint64).max))
    marks = marks[np.argsort(groups[marks], kind="stable")]
    at, distance, next_one = [], [], 1
    first = np.arange(len(marks))
    while len(first := first[first + next_one < len(marks)]):
        here, there = marks[first], marks[first + next_one]
        near = (groups[here] == groups[there]) & (there - here < 2 * reach)
        first, here, there = first[near], here[near], there[near]
        at.append(here[there - here >= reach])
        distance.append((there - here)[there - here >= reach])
        next_one += 1
    return np.concatenate([*at, marks[:0]]), np.concatenate([*distance, marks[:0]])


def _where_runs_meet(runs: np.ndarray, groups: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Seeds where two of the given runs with the same period touch: the lags that bring both in step."""
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    touch = (runs[1:, 2] == runs[:-1, 2]) & (runs[1:, 0] <= runs[:-1, 1])
    one, two = runs[:-1][touch], runs[1:][touch]
    count = one[:, 2]
    pair = np.repeat(np.arange(len(one)), count)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
    in_step = groups[one[pair, 0] + turn] == groups[two[pair, 0]]
    pair, turn = pair[in_step], turn[in_step]
    one, two, short = one[pair], two[pair], count[pair]
    lowest = reach + (two[:, 0] - one[:, 0] - turn - reach) % short
    highest = np.minimum(2 * reach - 1, np.minimum(one[:, 1] - one[:, 0], two[:, 1] - two[:, 0]))
    count = np.maximum(0, (highest - lowest) // short + 1)
    pair = np.repeat(np.arange(len(one)), count)
    lag = lowest[pair] + short[pair] * (np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count))
    return np.maximum(one[pair, 0], two[pair, 0] - lag), lag


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """(start, end, period) of all runs in hashed words, of which no more than ``longest`` can be in one."""
    runs = _smallest_periods(np.concatenate([_at_lag(words, lag) for lag in range(1, SHORTEST)]))
    if longest < 2 * SHORTEST:
        return runs
    sequence, reach = Words(words), SHORTEST
    while 2 * reach <= longest:
        length = reach // 2
        own = sequence.all_stretches(length)
        inner = runs[(3 * runs[:, 2] <= length) & (runs[:, 1] - runs[:, 0] >= length)]
        covered = np.bincount(inner[:, 0], minlength=len(own) + 1) - np.bincount(inner[:, 1] - length + 1, minlength=len(own) + 1)
        marked = np.where(np.cumsum(covered)[: len(own)] > 0, np.iinfo(np.uint64).max, own)
        seeds = [_equal_marks(marked, reach - length + 1, reach), _where_runs_meet(inner[inner[:, 1] - inner[:, 0] >= reach], own, reach)]
        runs = _smallest_periods(np.concatenate([runs, *(sequence.extend(*seed) for seed in seeds)]))
        reach *= 2
    return runs


def _blocks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of whole texts, in blocks of about BLOCK_WORDS."""
    block, size = [], 0
    for text in texts.cast(pa.binary()):
        block.append(text.as_buffer().to_pybytes().split() if text.is_valid else [])
        size += len(block[-1])
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def _describe(block: list[list[bytes]], least_words: int) -> Iterator[dict]:
    lengths = np.fromiter(map(len, block), np.int64, len(block))
    begins = np.cumsum(lengths + 1) - lengths - 1
    hashes, words = WordHashes(), np.empty(int(lengths.sum()) + len(block), np.uint64)
    for number, (begin, own) in enumerate(zip(begins.tolist(), block)):
        words[begin : begin + len(own)] = np.fromiter(map(hashes.__getitem__, own), np.uint64, len(own))
        words[begin + len(own)] = hashes[b" %d" % number]  # not a word, and in no other place
    runs = find_runs(words, int(lengths.max(initial=0)))
    runs = runs[runs[:, 1] - runs[:, 0] >= least_words]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    repeats = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(words) + 1) - np.bincount(runs[:, 1], minlength=len(words) + 1)
    stays = np.cumsum(repeats) == 0
    cuts = np.searchsorted(runs[:, 0], np.append(begins, len(words)))
    for number, (begin, own) in enumerate(zip(begins.tolist(), block)):
        found = [{"start": s - begin, "length": e - s, "period": p} for s, e, p in runs[cuts[number] : cuts[number + 1]].tolist()]
        kept = compress(own, stays[begin : begin + len(own)].tolist()) if found else own
        yield {"n_words": len(own), "runs": found, "collapsed": b" ".join(kept).decode()}


def periodic_runs(text: Column | str, least_words: int = 12) -> Column:
    """struct(n_words, runs, collapsed) for each text. ``runs`` has start (word number from 0), length and
    smallest period, in words, of every run of ``least_words`` and more, by start, then period. In
    ``collapsed`` each run is cut to its first period, and single spaces join the words that stay.

    Words are runs of characters other than ASCII white space, and equal if their 64-bit hashes are. A
    null, empty or blank text has no words, no runs and an empty ``collapsed``. Each text is looked at
    whole and by itself, in memory that grows with its length.
    """

    @F.arrow_udf(RESULT)
    def describe(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))), ("collapsed", pa.string())])
        parts = [pa.array(list(_describe(block, least_words)), kind) for block in _blocks(texts)]
        return pa.concat_arrays(parts)

    return describe.asNondeterministic()(text)
