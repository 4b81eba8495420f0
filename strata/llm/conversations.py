"""Chat logs as training text, without snapshots of conversations that went on.

Chat services often log the whole conversation after every turn.  Each turn gets
a hash of everything up to it; a conversation whose last hash is that of an
earlier turn elsewhere is a snapshot of a longer one.  Anti-joins drop these, and
what is left is rendered with the turn markers that chat models are trained on.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.stored import stored

TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"


def _turn_key() -> list[Column]:
    """What orders the turns of a conversation: number, then role and text for ties."""
    return [F.col("turn").asc_nulls_last(), F.col("role").asc_nulls_first(), F.col("_said")]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, length, prefix): a 128-bit hash of each conversation's first ``length`` turns.

    Each turn is hashed with its place, and running XORs give the prefixes, so only
    hashes are sorted, not texts.  Turns that are logged twice count once.
    """
    said = (turns.select("conv_id", "turn", "role", F.xxhash64("role", "text", F.isnull("text")).alias("_said"))
            .distinct())
    so_far = (Window.partitionBy("conv_id").orderBy(*_turn_key())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = said.withColumn("length", F.row_number().over(Window.partitionBy("conv_id").orderBy(*_turn_key())))
    hashes = [F.bit_xor(F.xxhash64(F.lit(salt), "length", "role", "_said")).over(so_far) for salt in (1, 2)]
    return placed.select("conv_id", "length", F.struct(*[h.alias(f"h{i}") for i, h in enumerate(hashes)])
                         .alias("prefix"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, length) of conversations that are no part of a longer one; one of equal ones.

    Of equal conversations the one with the smallest ``conv_id`` stays.
    """
    prefixes = stored(turn_prefixes(turns))
    lengths = prefixes.groupBy("conv_id").agg(F.max_by("prefix", "length").alias("prefix"),
                                              F.max("length").alias("length"))
    whole = lengths.groupBy("length", "prefix").agg(F.min("conv_id").alias("conv_id"))
    last = Window.partitionBy("conv_id")
    earlier = (prefixes.withColumn("_last", F.max("length").over(last)).where("length < _last")
               .select("length", "prefix").distinct())
    return whole.join(earlier, ["length", "prefix"], "left_anti").select("conv_id", "length")


def render(turns: DataFrame, template: str = TURN) -> DataFrame:
    """(conv_id, text): each conversation's turns in order, as ``template`` shows them.

    The template's markers (``<|name|>``) are broken up inside a text, so that none can pose
    as another turn.  All else stays as it is.
    A missing role is ``unknown``.
    """
    opening, rest = template.split("{role}")
    middle, closing = rest.split("{text}")
    markers = "|".join(re.findall(r"<\|(\w+)\|>", template)) or "(?!)"
    safe = F.regexp_replace(F.coalesce("text", F.lit("")), rf"<\|(?=(?:{markers})\|>)", "< |")
    one = F.concat(F.lit(opening), F.coalesce("role", F.lit("unknown")), F.lit(middle), safe, F.lit(closing))
    said = F.xxhash64("role", "text", F.isnull("text")).alias("said")
    turn = F.struct(F.isnull("turn").alias("last"), "turn", "role", said, one.alias("text"))
    ordered = F.array_sort(F.collect_set(turn))
    return turns.groupBy("conv_id").agg(F.array_join(F.transform(ordered, lambda t: t.text), "").alias("text"))


def _each_on_its_own(turns: DataFrame) -> DataFrame:
    """``turns`` with a key for ``conv_id`` that differs between rows without one, unless they say the same.

    Keys of named conversations are the smaller ones.
    """
    lone = F.isnull("conv_id")
    own = F.when(lone, F.xxhash64("role", "text", F.isnull("text")))
    return turns.select(F.struct(lone.alias("lone"), "conv_id", own.alias("own")).alias("conv_id"),
                        F.when(~lone, F.col("turn")).alias("turn"), "role", "text")


def format_conversations(turns: DataFrame, template: str = TURN) -> DataFrame:
    """(conv_id, n_turns, text) of every maximal conversation in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Each row without
    ``conv_id`` is a conversation of its own.  A null text is an empty one.
    """
    turns = _each_on_its_own(turns)
    kept = stored(maximal_conversations(turns))
    own = kept.select(F.col("conv_id").alias("_kept"))
    left = turns.select("conv_id", "turn", "role", "text").join(
        own, F.col("conv_id").eqNullSafe(F.col("_kept")), "left_semi")
    lengths = kept.select(F.col("conv_id").alias("_kept"), F.col("length").cast("long").alias("n_turns"))
    return (render(left, template).join(lengths, F.col("conv_id").eqNullSafe(F.col("_kept")))
            .select("conv_id.conv_id", "n_turns", "text"))


def conversation_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that no other one continues, as training text."""
    return format_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
