"""Chat logs to training text, without the snapshots that a growing conversation leaves behind.

A log that writes a conversation anew after each exchange holds every beginning of it. The hash of
a conversation's first turns is a sum of the hashes of single turns with their places, so running
sums give the hash of every beginning at once. A conversation whose hash is that of a longer one's
beginning is dropped, and of equal ones the smallest id stays. Turns are shuffled once, by
conversation; beyond that only hashes and ids travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _low(value: Column) -> Column:
    return value.bitwiseAND(0xFFFFFFFF)


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """(conv, turn, role, text, last, h0, h1): each turn, in order, with the hash of the conversation up
    to it, and whether it is the last. Rows that repeat exactly are one turn."""
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    turn = F.struct("turn", "role", "text")
    once = turns.withColumn("again", F.coalesce(F.lag(turn).over(in_order) == turn, F.lit(False))).where("NOT again").drop("again")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.sum(part).over(so_far) for salt in (0, 1) for h in [F.xxhash64(F.lit(salt), "turn", "role", "text")] for part in (F.shiftrightunsigned(h, 32), _low(h))]
    halves = [F.shiftleft(_low(high), 32).bitwiseOR(_low(low)) for high, low in (sums[:2], sums[2:])]
    return once.select("conv", "turn", "role", "text", F.lead("turn").over(in_order).isNull().alias("last"), halves[0].alias("h0"), halves[1].alias("h1"))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """(conv): the conversations that are neither the beginning of another nor a copy of one with a smaller id."""
    whole = prefixes.where("last").groupBy("h0", "h1").agg(F.min("conv").alias("conv"))
    return whole.join(prefixes.where("NOT last").select("h0", "h1").distinct(), ["h0", "h1"], "left_anti").select("conv")


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id, n_turns, text) for each maximal conversation: its turns in order, each as ``<|role|>``, its
    text and ``<|end|>`` on lines of their own.

    A conversation is one text, whatever its length, so it must fit a task. Rows that repeat exactly
    count once, different rows of one turn follow each other by role and text. A null role is
    ``unknown``, a null text empty, a null turn comes first as number -1. Rows without a
    conversation id aren't part of a conversation and are left out.
    """
    named = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.coalesce(F.col(turn_col).cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("unknown")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    prefixes = turn_prefixes(named)
    kept = prefixes.select("conv", "turn", "role", "text").join(maximal_conversations(prefixes), "conv", "left_semi")
    gathered = kept.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>")))
    return gathered.select(F.col("conv").alias(id_col), F.size("turns").cast("long").alias("n_turns"), F.array_join(written, "\n").alias("text"))
