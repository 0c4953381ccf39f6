"""Personal data in text: expressions propose spans, validators confirm them, context adjusts a score.

All of it is column expressions. Each expression matches at the places a plain leftmost search for
its documented form would, but is written so that no run of characters is read twice: look-behinds
start it only at the head of a run, and possessive repeats never give characters back.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 60
CONTEXT_BONUS = 0.3
BLOCK = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _byte_parts(value: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _mod_97(value: Column) -> Column:
    """Whether an account number's check digits are right: its first four characters moved to the
    end and letters read as 10 to 35, the number leaves 1 when divided by 97."""
    plain = F.regexp_replace(value, " ", "")
    chars = F.regexp_extract_all(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), F.lit("."), F.lit(0))
    step = lambda rest, c: (rest * F.when(c.rlike("[A-Z]"), 100).otherwise(10) + F.conv(c, 36, 10).cast("int")) % 97
    return F.aggregate(chars, F.lit(0), step) == 1


# Characters of an account number by country code.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Groups of four, the last one shorter if need be, as many as the country has, so a word that
    follows is never taken for a group. Codes of unknown length take all groups there are."""
    forms, known = [], []
    for length, codes in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        known += codes.split()
        forms.append(f"(?:{'|'.join(codes.split())})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else ""))
    forms.append(f"(?!{'|'.join(known)})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?")
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """``hint`` must occur in a text for the expression to be tried. A span is kept if it is valid and
    its score, with the bonus if ``context`` occurs shortly before or after it, reaches ``least``."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    context: str
    hint: str = ""
    score: float = 0.6
    least: float = 0.0


# Documented forms of the first four:
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)             each part at most 255
#   card   [0-9]([ -]?[0-9])+                               12 to 19 digits with a valid Luhn check digit
#   phone  \+[0-9][ ().0-9-]+[0-9]                          9 to 15 digits
BASE_KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), "mail|contact", "@", 0.7),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _byte_parts, r"\bip\b|address|host|server", ".", 0.5),
    # A run of digits with single separators is one match, so its length can be part of the expression.
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", lambda v: F.call_function("luhn_check", _digits(v)), "card|visa|credit|payment", "", 0.7),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(9, 15), "phone|call|tel|mobile", "+", 0.6),
)
KINDS = (
    *BASE_KINDS,
    Kind("account", _account_pattern(), _mod_97, "iban|account|bank", "", 0.7),
    Kind("social_security", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda v: F.lit(True), r"social|\bssn\b", "-", 0.3, 0.5),
)


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once. Whatever stands in a function over items is worked out
    again for each item, unless it is such a function's argument."""
    return F.get(F.transform(F.array(value), use), 0)


def _running(lengths: Column) -> Column:
    """0 and the sums of the first 1, 2, ... lengths. Adding to an array copies it, so arrays are kept
    short: sums run within blocks, then the sums of blocks do, and both are added."""
    add = lambda items: F.aggregate(items, F.array(F.lit(0)), lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x))
    numbers = lambda items: F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int"))
    blocks = _named(lengths, lambda items: F.transform(numbers(items), lambda b: add(F.slice(items, b * BLOCK + 1, F.lit(BLOCK)))))

    def joined(blocks: Column) -> Column:
        before = add(F.transform(blocks, lambda sums: F.element_at(sums, -1)))
        own = lambda sums: F.slice(sums, F.lit(1), F.lit(BLOCK))
        return _named(before, lambda before: F.flatten(F.transform(blocks, lambda sums, b: _named(F.get(before, b), lambda start: F.transform(own(sums), lambda x: x + start)))))

    return _named(blocks, joined)


def _pieces(hits: Column, gaps: Column) -> Column:
    """Gaps and hits in turn, as in the text; long gaps keep only what can be near a hit."""
    ends = lambda gap: F.when(F.length(gap) > 2 * CONTEXT_CHARS, F.concat(F.left(gap, F.lit(CONTEXT_CHARS)), F.right(gap, F.lit(CONTEXT_CHARS)))).otherwise(gap)
    return F.flatten(F.transform(gaps, lambda gap, i: F.array(ends(gap), F.coalesce(F.get(hits, i), F.lit("")))))


def _around(pieces: Column, i: Column) -> Column:
    """The text just before and just after hit ``i``, other hits included, on a line each. Every hit has
    a character at least, so no more than CONTEXT_CHARS gaps and hits can be near on either side."""
    most = 2 * CONTEXT_CHARS
    before = F.slice(pieces, F.greatest(F.lit(1), 2 * i + 2 - most), F.least(2 * i + 1, F.lit(most)))
    after = F.slice(pieces, 2 * i + 3, F.lit(most))
    return F.concat_ws("\n", F.right(F.array_join(before, ""), F.lit(CONTEXT_CHARS)), F.left(F.array_join(after, ""), F.lit(CONTEXT_CHARS)))


def _spans(kind: Kind, order: int, hits: Column, gaps: Column, pieces: Column) -> Column:
    """The hits as structs with their places, from the pieces of text between them."""
    starts = _running(F.transform(hits, lambda hit, i: F.length(hit) + F.length(F.get(gaps, i))))

    def found(text: Column) -> Column:
        def span(hit: Column, i: Column) -> Column:
            start = F.get(text["starts"], i) + F.length(F.get(text["gaps"], i))
            near = F.lower(_around(text["pieces"], i)).rlike(kind.context)
            score = F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
            return F.struct(start.alias("start"), F.lit(order).alias("order"), (start + F.length(hit)).alias("end"), F.lit(kind.name).alias("kind"), hit.alias("value"), F.round(score, 2).alias("score"))

        return F.filter(F.transform(text["hits"], span), lambda s: kind.valid(s["value"]) & (s["score"] >= kind.least))

    parts = F.struct(hits.alias("hits"), gaps.alias("gaps"), pieces.alias("pieces"), starts.alias("starts"))
    return F.when(F.size(hits) > 0, _named(parts, found)).otherwise(F.array())


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """(id, spans): per row an array of start, order, end, kind, value and score, sorted by start, then
    in the order of ``kinds``. Places count characters from 0, ends are exclusive. Spans of one kind
    don't overlap. A null or empty text has none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hit = lambda k: F.when(F.contains(F.col("text"), F.lit(k.hint)), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
    gaps = lambda k: F.when(F.size(f"hits_{k.name}") > 0, F.split("text", k.pattern, -1))
    proposed = docs.select(F.col(id_col).alias("id"), text.alias("text")).select("id", "text", *(hit(k).alias(f"hits_{k.name}") for k in kinds))
    proposed = proposed.select("id", *(f"hits_{k.name}" for k in kinds), *(gaps(k).alias(f"gaps_{k.name}") for k in kinds))
    proposed = proposed.select("*", *(_pieces(F.col(f"hits_{k.name}"), F.col(f"gaps_{k.name}")).alias(f"pieces_{k.name}") for k in kinds))
    spans = [_spans(k, n, *(F.col(f"{part}_{k.name}") for part in ("hits", "gaps", "pieces"))) for n, k in enumerate(kinds)]
    return proposed.select(F.col("id").alias(id_col), F.sort_array(F.concat(*spans)).alias("spans"))
