"""SimHash near-duplicates: fingerprints within a few bits of each other, found without missing a pair.

A text's fingerprint has a bit set where most of its shingles' hashes have it. Fingerprints that
differ in at most ``radius`` bits share the masked value of at least one of the covering masks, so
only those sharing one are looked at. Equal fingerprints count once, whatever the number of texts.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bistro.llm.components import connected_components
from bistro.session import cut_lineage

HASH_SEED = 42
BLOCK_SHINGLES = 65_536


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """Words are runs of other bytes than ASCII white space, A-Z in lower case; a text of fewer words
    than a shingle is one shingle, and a text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.cumsum([0, *(len(w) + 1 for w in words)]).tolist()
    span = min(shingle_words, len(words))
    count = len(words) - span + 1
    votes = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK_SHINGLES):
        ends = starts[at + span : min(at + BLOCK_SHINGLES, count) + span]
        hashes = [xxhash.xxh64_intdigest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts[at:], ends)]
        votes += np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big", signed=True)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """The 64-bit fingerprint as a bigint; null counts as a text without words."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in texts.cast(pa.binary())], pa.int64())

    return fingerprints.asNondeterministic()(text)


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one avoids any ``radius`` given bits.

    Each bit gets a non-zero vector of radius + 1 binary digits, and each non-zero vector v of that
    length a mask of the bits whose vector has an odd product with v. The vectors of ``radius`` bits
    cannot span the space, so some v has an even product with all of them.
    """
    size = 2 ** (radius + 1)
    vectors = [1 + bit % (size - 1) for bit in range(64)]
    return [sum(1 << bit for bit in range(64) if (vectors[bit] & v).bit_count() % 2) for v in range(1, size)]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def close_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits, directly
    or through others as close.

    Fingerprints that share a masked value may be many. Instead of comparing them in pairs, each goes
    to the values within half the radius of it, over the bits that the mask leaves out; two meet at
    such a value exactly if they are within the radius, which must be even. No more than the value's
    own neighbours can meet at it.
    """
    masks = covering_masks(radius)
    table = F.explode(F.array(*(F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(_signed(m)).alias("kept")) for k, m in enumerate(masks))))
    placed = prints.select("fingerprint", table.alias("t")).select("fingerprint", "t.*")
    shared = placed.groupBy("mask", "kept").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low < high").select("mask", "kept")
    flips = F.create_map(*(x for k, m in enumerate(masks) for x in (F.lit(k), F.array(*(F.lit(_signed(f)) for f in _flips(~m, radius))))))
    reached = placed.join(shared, ["mask", "kept"]).select("fingerprint", F.explode(flips[F.col("mask")]).alias("flip"))
    met = reached.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("at")).distinct()
    groups = met.groupBy("at").agg(F.sort_array(F.collect_list("fingerprint")).alias("members")).where("size(members) > 1")
    return groups.select(F.col("members")[0].alias("a"), F.explode(F.slice("members", 2, F.size("members"))).alias("b")).distinct()


def _flips(bits: int, radius: int) -> list[int]:
    """All ways to change up to half of ``radius`` of the given bits."""
    single = [1 << b for b in range(64) if bits >> b & 1]
    return [sum(c) for n in range(radius // 2 + 1) for c in combinations(single, n)]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) per row: the smallest id that can be reached over links between
    fingerprints at most ``radius`` (an even number) bits apart, the row's own id included.

    Rows without an id are linked like any other; a component without any id has a null component_id.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    prints = cut_lineage(docs.select(F.col(id_col).alias("id"), simhash(text_col, shingle_words).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    linked = connected_components(close_fingerprints(distinct.select("fingerprint"), radius))
    grouped = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
