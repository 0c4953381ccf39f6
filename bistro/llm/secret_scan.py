"""Secret detection: every rule in one pass over a text's bytes.

The rules' expressions, read backwards, are one automaton. Its single pass from the last byte to the
first marks each place where a match of some rule starts; from the marks, in order, a rule's own
small automaton runs to the end of its longest match, and the rule's ``rest``, if it has one, goes on
from there. Matches of a rule don't overlap, and those that are too short are dropped without a
second try inside them.

Offsets count characters, ends are exclusive. A null or empty text has no spans.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from bistro.llm.automaton import Automaton


@dataclass(frozen=True)
class Rule:
    """``head`` matches what stands before the value; ``min_length`` counts the bytes after it.
    ``rest`` is a plain expression for what belongs to the secret after the value; it may match nothing."""

    kind: str
    value: str
    head: str = ""
    min_length: int = 1
    rest: bytes = b""


# Up to the END line nothing is left out, whatever headers or quotes stand between, but text with five
# dashes in a row, such as the next key, is not crossed. Without an END line the key is what follows in
# base64: long runs and lines of nothing else, up to a run that ends in "=" or shares a long one's line.
BREAK = rb"""[\x20\t>"']*+(?:\r?\n|(?:\\r)?\\n)[\x20\t>"']*+"""
KEY_BODY = rb"""(?x:
    (?:[^-]++|-(?!----))*+-----END\ [A-Z\ ]*+(?<=PRIVATE\ KEY)-----
    |(?:(?:BREAK(?:Proc-Type|DEK-Info):[^\r\n\\]*+)++(?:BREAK(?=\s|\\))?+)?+
    (?:GAP[A-Za-z0-9+/]{16,}+(?!=)|BREAK[A-Za-z0-9+/]++(?![^\S\r\n]*+[^\s\\"']))*+
    (?:GAP[A-Za-z0-9+/]++={1,2}+(?![A-Za-z0-9+/])|(?<=[A-Za-z0-9+/]{16})[\x20\t]++[A-Za-z0-9+/]++)?+
)""".replace(b"BREAK", BREAK).replace(b"GAP", rb"""(?:[\s>"']|\\[rn])++""")

ASSIGNED = Rule("assign", r"[A-Za-z0-9+/_.=-]+", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", 6)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", min_length=20)
# A longest run of 24 or more digits is the same as any longest run, kept if it has 24; the count
# in the expression spares a mark at every hex digit of ordinary text.
HEX_KEY = Rule("hex", r"[0-9a-f]{24,}", min_length=24)
BASE_RULES = (ASSIGNED, ACCESS_KEY, HEX_KEY)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=KEY_BODY),
    Rule("repository_token", r"gh[opsur]_[A-Za-z0-9]+", min_length=40),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
SPANS = "array<struct<kind:string,start:int,end:int>>"


class Scanner:
    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        self.starts = Automaton([r.head + r.value for r in rules], backwards=True, search=True)
        self.whole = [Automaton([r.head + r.value]) for r in rules]
        self.heads = [Automaton([r.head]) if r.head else None for r in rules]
        self.rests = [re.compile(r.rest) if r.rest else None for r in rules]

    def byte_spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) in bytes, by start, then rule."""
        spans, free = [], [0] * len(self.rules)
        for at, state in self.starts.hits_backwards(data):
            for k in self.starts.accepts[state]:
                if at < free[k]:
                    continue
                end = self.whole[k].longest(data, at)
                if self.rests[k]:
                    end = self.rests[k].match(data, end).end()
                free[k] = end
                value = self.heads[k].longest(data, at) if self.heads[k] else at
                if end - value >= self.rules[k].min_length:
                    spans.append((at, k, end))
        return spans

    def spans(self, data: bytes) -> list[dict]:
        found = self.byte_spans(data)
        if not found:
            return []
        places = {0: 0}
        before = 0
        for place in sorted({p for at, _, end in found for p in (at, end)}):
            places[place] = places[before] + len(data[before:place].decode())
            before = place
        return [{"kind": self.rules[k].kind, "start": places[at], "end": places[end]} for at, k, end in found]

    def redacted(self, data: bytes) -> bytes:
        """The text with each secret, overlapping ones together, replaced by its kind in brackets."""
        out, done = [], 0
        for at, k, end in self.byte_spans(data):
            if at >= done:
                out += [data[done:at], f"[{self.rules[k].kind}]".encode()]
            done = max(done, end)
        return b"".join([*out, data[done:]])


@functools.lru_cache(maxsize=4)
def scanner_for(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def secret_spans(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """Array of (kind, start, end), by start, then in the order of the rules."""

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        scanner = scanner_for(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([scanner.spans(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts.cast(pa.binary())], kind)

    return scan.asNondeterministic()(text)


def redact_secrets(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text without its secrets; null stays null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        scanner = scanner_for(rules)
        return pa.array([scanner.redacted(t.as_buffer().to_pybytes()).decode() if t.is_valid else None for t in texts.cast(pa.binary())], pa.string())

    return redact.asNondeterministic()(text)
