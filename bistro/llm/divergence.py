"""How much the word use of each source differs from that of the others, and by which words.

Words are counted as an index is built in one pass over texts too many for memory: each task counts
in memory until a block is full and hands it on as a run sorted by term. The runs are dealt by the
hash of language and term, and Spark's sort merges those of a shard, so that equal terms lie together
and add up.

Two sources are compared over all terms of their language, but few terms occur in both. The sum starts
from what two sources without any words would give. Terms of one source alone change that by an amount
that depends on their count only, so it is worked out once for each count. Only terms that both have
need a correction of their own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bistro.session import cut_lineage

BLOCK_TERMS = 400_000
ROWS_PER_BATCH = 50_000
SCALE = 1_000_000_000
# Letters and all bytes of characters beyond ASCII make up terms, A to Z as lower case.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
RUN = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])


def _sorted_run(counts: dict[tuple[str, str], Counter], docs: dict[tuple[str, str], Counter]) -> Iterator[pa.RecordBatch]:
    for (lang, source), found in sorted(counts.items()):
        terms = sorted(found)
        for at in range(0, len(terms), ROWS_PER_BATCH):
            some = terms[at : at + ROWS_PER_BATCH]
            columns = [[lang] * len(some), [source] * len(some), pa.array(some, pa.binary()).cast(pa.string()), [found[t] for t in some], [docs[lang, source][t] for t in some]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RUN)], schema=RUN)


def _count_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for batch in batches:
        for lang, source, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2].cast(pa.binary())):
            terms = text.as_buffer().to_pybytes().translate(TERM_BYTES).split()
            counts[lang, source].update(terms)
            docs[lang, source].update(set(terms))
        if sum(map(len, counts.values())) >= BLOCK_TERMS:
            yield from _sorted_run(counts, docs)
            counts.clear()
            docs.clear()
    yield from _sorted_run(counts, docs)


def term_frequencies(texts: DataFrame, least_documents: int) -> DataFrame:
    """(lang, term, source, n, lang_n, first) from (lang, source, text) without nulls: how often a source, and
    its whole language, uses each term that at least ``least_documents`` texts of the language have.
    ``first`` marks one row of each term."""
    runs = texts.mapInArrow(_count_in_blocks, "lang string, source string, term string, n bigint, docs bigint")
    merged = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    merged = merged.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    one_term = Window.partitionBy("lang", "term")
    first = F.row_number().over(one_term.orderBy("source")) == 1
    totals = merged.select("lang", "term", "source", "n", F.sum("n").over(one_term).alias("lang_n"), F.sum("docs").over(one_term).alias("lang_docs"), first.alias("first"))
    return totals.where(F.col("lang_docs") >= least_documents).drop("lang_docs")


def _share(n: str | int, size: str) -> Column:
    """1 + floor(SCALE * (n + 1) / size), ``size`` counting each kept term once more than it occurs."""
    return F.expr(f"1 + ({SCALE} * ({n} + 1L)) div {size}")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, each way round."""
    left = groups.select("lang", "source", "size", "kept", _share(0, "size").alias("p0"))
    right = left.select("lang", *(F.col(c).alias(f"other_{c}") for c in ("source", "size", "p0")))
    pairs = left.join(right, "lang").where("source != other_source").withColumn("base", _distance("p0", "other_p0"))
    # Sources without words have no row below.
    counts = terms.groupBy("lang", "source", "n").agg(F.count("*").alias("terms"))
    own = pairs.join(counts, ["lang", "source"]).withColumn("p", _share("n", "size"))
    own = own.select("lang", "source", "other_source", (F.col("terms") * (_distance("p", "other_p0") - F.col("base"))).alias("value"))
    theirs = pairs.join(counts.withColumnRenamed("source", "other_source"), ["lang", "other_source"]).withColumn("q", _share("n", "other_size"))
    theirs = theirs.select("lang", "source", "other_source", (F.col("terms") * (_distance("p0", "q") - F.col("base"))).alias("value"))
    shares = terms.join(groups, ["lang", "source"]).select("lang", "term", "source", _share("n", "size").alias("p"), _share(0, "size").alias("p0"))
    others = shares.select("lang", "term", F.col("source").alias("other_source"), F.col("p").alias("q"), F.col("p0").alias("q0"))
    change = _distance("p", "q") - _distance("p", "q0") - _distance("p0", "q") + _distance("p0", "q0")
    both = shares.join(others, ["lang", "term"]).where("source != other_source").groupBy("lang", "source", "other_source").agg(F.sum(change).alias("value"))
    start = pairs.select("lang", "source", "other_source", (F.col("kept") * F.col("base")).alias("value"))
    parts = start.unionByName(own).unionByName(theirs).unionByName(both)
    return parts.groupBy("lang", "source", F.col("other_source").alias("item")).agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"))


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Terms are runs of letters and non-ASCII characters, A to Z in lower case, that occur in at least
    ``least_documents`` texts of the language. A source uses a term with share p, its count plus one
    in a billionth of all counts plus one each; against a share q the term adds (p - q)² / q, rounded
    down. ``pair`` rows have another source as ``item``, whose shares are q, and the sum over all
    terms. ``term`` rows have the ``top_terms`` terms that the source uses more than its whole language.
    The largest value has rank 1, ties go by ``item``.

    Null texts, languages and sources count as empty ones. A source without terms is still compared with
    the others; in a language without terms every sum is 0. A source that is alone in its language
    has no pairs.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    terms = cut_lineage(term_frequencies(texts, least_documents))
    langs = terms.groupBy("lang").agg(F.count_if("first").alias("kept"), F.sum("n").alias("lang_size"))
    sizes = terms.groupBy("lang", "source").agg(F.sum("n").alias("own_size"))
    groups = texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    # Without terms nothing is summed; a size of 1 only keeps the division defined.
    kept = F.coalesce("kept", F.lit(0))
    size = F.greatest(F.coalesce("own_size", F.lit(0)) + kept, F.lit(1))
    groups = cut_lineage(groups.select("lang", "source", kept.alias("kept"), size.alias("size"), (F.col("lang_size") + kept).alias("lang_size")))

    shares = terms.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), _share("n", "size").alias("p"), _share("lang_n", "lang_size").alias("q"))
    typical = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", _distance("p", "q").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = _pairs(terms, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", place).unionByName(typical.withColumn("rank", place).where(F.col("rank") <= top_terms))
