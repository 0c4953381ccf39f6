"""Mixing sources to target weights with a weighted random order that needs no global state.

Every document gets an exponential key divided by its quality weight; ascending keys are a weighted
random sample without replacement, whatever its length. A source is taken in whole epochs first,
then in key order until its budget of words is met. Only the key at which a source's budget ends is
worked out, one row per source; each document then decides for itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bistro.session import cut_lineage

MAX_REPEATS = 3
LEAST_WEIGHT = 0.1
BINS_PER_OCTAVE = 2048  # of keys: whatever the weights are, no bin gets more than about 0.02% of a source
BROADCAST_SOURCES = 100_000


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def letter_share(text: Column | str) -> Column:
    """A light quality weight in any script, with or without spaces: the share of characters that are
    letters or their marks, at least ``LEAST_WEIGHT``. Tables of numbers, markup and noise come later
    in the random order than prose."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", ""))
    return F.coalesce(F.greatest(letters / F.nullif(F.length(text), F.lit(0)), F.lit(LEAST_WEIGHT)), F.lit(LEAST_WEIGHT))


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to one row per source with ``source_size`` and ``weight``: all sizes together,
    shared by weight, but at most ``max_repeats`` times the source's own size; what is over goes to
    the other sources by weight.

    A source is over when weight x level exceeds its limit, and the level rises as sources drop out,
    so a few sums over the sources find it.
    """
    limit = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        over = limit < F.col("weight") * level
        total, fixed, weights = sources.agg(F.sum("source_size"), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight")))).first()
        if not weights or (reached := ((total or 0) - (fixed or 0.0)) / weights) <= level:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level))
        level = reached


def _crossing(rows: DataFrame, place: str) -> DataFrame:
    """Of (source, words, place, size), the first place at which a source's running size exceeds its
    ``words``; ``words`` becomes what is left for that place, ``size`` stays the place's own."""
    running = F.sum("size").over(Window.partitionBy("source").orderBy(place).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    left = F.col("words") - F.col("running") + F.col("size")
    return rows.withColumn("running", running).withColumn("words", left).where("words >= 0 AND words < size").drop("running")


def mix_sources(docs: DataFrame, source_weight, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """``docs`` with a struct column ``mix``: size, source_size, target, taken (words) and copies. It
    replaces a column of that name.

    ``source_weight`` takes the table of sources (source, source_size) and adds ``weight``. ``taken``
    adds up to a source's target, rounded to a word: of the document at which a budget ends only the
    remaining words count. ``copies`` is how often to repeat whole documents for the nearest result.
    A null source is a source of its own. Rows that share an id share a key and are taken alike, in
    proportion to their size. Documents without words are taken zero times, though an epoch copies them.
    """
    size = word_count(text_col)
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    key = -F.log(draw) / letter_share(text_col)
    drawn = cut_lineage(docs.select(F.col(source_col).alias("source"), size.alias("size"), key.alias("key")))
    sources = drawn.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = cut_lineage(source_targets(cut_lineage(source_weight(sources)), max_repeats))
    epochs = F.coalesce(F.floor(F.round("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    budgets = sources.withColumn("epochs", epochs).withColumn("words", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))

    # The budget ends in one bin of keys per source, and there at one key.
    binned = drawn.withColumn("bin", F.floor(F.log2("key") * BINS_PER_OCTAVE))
    bins = binned.groupBy("source", "bin").agg(F.sum("size").alias("size"))
    same = lambda left, right: left["source"].eqNullSafe(right["source"])
    wanted = budgets.select("source", "words")
    bins = _crossing(bins.join(wanted, same(bins, wanted)).drop(wanted["source"]), "bin")
    last = bins.select("source", "bin", "words")
    keys = binned.join(last, same(binned, last) & (binned["bin"] == last["bin"])).select(binned["source"], "words", "key", "size")
    keys = _crossing(keys.groupBy("source", "words", "key").agg(F.sum("size").alias("size")), "key")
    ends = keys.select("source", F.col("key").alias("last_key"), F.col("words").alias("last_words"), F.col("size").alias("last_size"))
    plan = budgets.join(ends, same(budgets, ends), "left").drop(ends["source"])
    plan = cut_lineage(plan.select(F.struct("source", "source_size", "target", "epochs", "last_key", "last_words", "last_size").alias("plan")))

    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    found = docs.select(F.struct("*").alias("doc"), F.struct(F.col(source_col).alias("source"), size.alias("size"), key.alias("key")).alias("own"))
    found = found.join(plan, F.col("own.source").eqNullSafe(F.col("plan.source")))
    before, at = F.col("own.key") < F.col("plan.last_key"), F.col("own.key") == F.col("plan.last_key")
    part = F.when(before, F.col("own.size")).when(at, F.floor(F.col("own.size") * F.col("plan.last_words") / F.col("plan.last_size"))).otherwise(0)
    once_more = before | (at & (2 * F.col("plan.last_words") >= F.col("plan.last_size")))
    mix = F.struct(
        F.col("own.size").alias("size"), F.col("plan.source_size").alias("source_size"), F.col("plan.target").alias("target"),
        (F.col("plan.epochs") * F.col("own.size") + part).alias("taken"),
        (F.col("plan.epochs") + F.when(once_more, 1).otherwise(0)).alias("copies"),
    )
    return found.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c != "mix"), mix.alias("mix"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as ``mix.copies`` says, without the column ``mix``."""
    return mixed.where("mix.copies > 0").withColumn("mix", F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))).drop("mix")
