"""Training text from logged conversations, without repeated snapshots.

A log often holds a conversation many times, once after each turn. A rolling hash
over the turns gives every beginning of every conversation a fingerprint; a
conversation whose whole fingerprint is that of another one's beginning is only a
snapshot of it. An anti-join drops those, and what is left is rendered with role
marks. Very long conversations are hashed and rendered in segments of turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadweave.session import materialize

TURNS_PER_SEGMENT = 256


def _turns(rows: DataFrame, turns_per_segment: int) -> DataFrame:
    return rows.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / turns_per_segment), F.lit(-1)).alias("segment"),
        "turn", F.xxhash64("role", "text").alias("h1"), F.xxhash64(F.lit(1), "text", "role").alias("h2"), "role", "text")


def maximal_conversations(rows: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT) -> DataFrame:
    """(conv_id, n_turns) of the conversations that are not the beginning of a
    longer one.

    ``rows`` has columns conv_id, turn, role and text. A conversation begins
    another if all its turns are there with the same numbers, roles and texts and
    the other only goes on. Of equal conversations the smallest id stays. Rows
    without a turn number come first; rows that repeat a number are ordered by
    their content. Rows without a conversation id belong to none and are left out."""
    order = Window.partitionBy("conv_id", "segment").orderBy("turn", "h1", "h2")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    turns = (_turns(rows, turns_per_segment).drop("role", "text").withColumn("place", F.row_number().over(order))
             .withColumns({"d1": F.xxhash64("turn", "place", "h1", "h2"), "d2": F.xxhash64("h2", "h1", "place", "turn")})
             .select("conv_id", "segment", "place", "d1", "d2", F.bit_xor("d1").over(so_far).alias("p1"),
                     F.bit_xor("d2").over(so_far).alias("p2")))
    turns = materialize(turns)
    by_segment = Window.partitionBy("conv_id").orderBy("segment")
    before = by_segment.rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("bigint")
    segments = (turns.groupBy("conv_id", "segment")
                .agg(F.count(F.lit(1)).alias("n"), F.bit_xor("d1").alias("x1"), F.bit_xor("d2").alias("x2")))
    offsets = segments.select(
        "conv_id", "segment", "n", F.coalesce(F.sum("n").over(before), none).alias("n0"),
        F.coalesce(F.bit_xor("x1").over(before), none).alias("x10"),
        F.coalesce(F.bit_xor("x2").over(before), none).alias("x20"),
        F.lead("segment").over(by_segment).isNull().alias("is_last"))
    beginnings = (turns.join(offsets, ["conv_id", "segment"])
                  .where(~(F.col("is_last") & (F.col("place") == F.col("n"))))
                  .select((F.col("n0") + F.col("place")).alias("n_turns"), F.col("p1").bitwiseXOR(F.col("x10")).alias("f1"),
                          F.col("p2").bitwiseXOR(F.col("x20")).alias("f2")).distinct())
    whole = (segments.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.bit_xor("x1").alias("f1"), F.bit_xor("x2").alias("f2"))
             .groupBy("n_turns", "f1", "f2").agg(F.min("conv_id").alias("conv_id")))
    return whole.join(beginnings, ["n_turns", "f1", "f2"], "left_anti").select("conv_id", "n_turns")


def escape_marks(text: Column) -> Column:
    """``text`` with a backslash in everything that reads like a role mark, so that no
    text can begin or end a turn. Marks that have backslashes already get one more."""
    return F.regexp_replace(text, r"<(\\*\|im_(?:start|end)\|>)", r"<\\$1")


def restore_marks(text: Column) -> Column:
    """The text that :func:`escape_marks` was given."""
    return F.regexp_replace(text, r"<\\(\\*\|im_(?:start|end)\|>)", r"<$1")


def render_turn(role: Column, text: Column) -> Column:
    """One turn with its role marks; a null role is ``unknown``, a null text empty.

    Marks inside a role or a text are escaped. A role is one line: line breaks in it
    become spaces."""
    return F.concat(F.lit("<|im_start|>"), escape_marks(F.regexp_replace(F.coalesce(role, F.lit("unknown")), r"[\r\n]+", " ")),
                    F.lit("\n"), escape_marks(F.coalesce(text, F.lit(""))), F.lit("<|im_end|>\n"))


def format_conversations(rows: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT) -> DataFrame:
    """(conv_id, segment, n_turns, text): the rendered maximal conversations.

    ``segment`` counts in steps of ``turns_per_segment`` turn numbers; most
    conversations have only segment 0. Turns without a number are in segment -1.
    Joined in order, the segments give the whole conversation."""
    kept = maximal_conversations(rows, turns_per_segment).select("conv_id")
    turns = _turns(rows, turns_per_segment).join(kept, "conv_id", "left_semi")
    in_order = F.array_sort(F.collect_list(F.struct("turn", "h1", "h2", render_turn(F.col("role"), F.col("text")).alias("text"))))
    return (turns.groupBy("conv_id", "segment").agg(in_order.alias("turns"))
            .select("conv_id", "segment", F.size("turns").cast("bigint").alias("n_turns"), F.array_join("turns.text", "").alias("text")))
