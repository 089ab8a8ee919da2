"""Chat formatting: collapse logged snapshots, render what is left.

A chat service logs a conversation again after every answer, so that most
logged conversations are prefixes of longer ones. A rolling hash over the turns
marks every prefix; a conversation whose whole hash is a proper prefix of
another is dropped, of equal conversations the smallest id stays, and the rest
are rendered as one text each. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _turns(turns: DataFrame) -> DataFrame:
    return turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: the hash of the conversation up to and with that turn.

    Columns: conv_id, length (turns so far), prefix_a, prefix_b (128 bits
    together), last (whether the conversation ends here). A turn logged twice
    with the same role and text counts once.
    """
    hashed = _turns(turns).select(
        "conv_id", "turn", F.xxhash64("role", "text").alias("a"),
        F.xxhash64("text", F.lit("second"), "role").alias("b")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    placed = hashed.select("*", F.row_number().over(order).alias("length"),
                           F.lead(F.lit(1)).over(order).isNull().alias("last"))
    return placed.select(
        "conv_id", "length",
        F.bit_xor(F.xxhash64("length", "a")).over(order).alias("prefix_a"),
        F.bit_xor(F.xxhash64("b", "length")).over(order).alias("prefix_b"), "last")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conversations that are no prefix of another: conv_id (the smallest of
    equal ones), n_turns, n_logged (equal conversations in the log)."""
    prefixes = turn_prefixes(turns)
    key = ["length", "prefix_a", "prefix_b"]
    whole = prefixes.where("last").groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
    proper = prefixes.where("not last").select(*key).distinct()
    return whole.join(proper, key, "left_anti").select(
        "conv_id", F.col("length").alias("n_turns"), "n_logged")


def format_chats(turns: DataFrame) -> DataFrame:
    """Render every maximal conversation in turn order.

    Input: conv_id, turn, role, text; other columns are ignored. Rows without
    conv_id give nothing, a null turn comes first, a null role reads "unknown",
    a null text is empty. Marker strings inside a text are broken up by a space,
    so that no text can open or close a turn. Output: conv_id, n_turns,
    n_logged, text.
    """
    mark = lambda c: F.regexp_replace(c, r"<\|im_(start|end)\|>", "<| im_$1 |>")
    ordered = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    rendered = F.transform(ordered, lambda t: F.concat(
        F.lit(OPEN), mark(t["role"]), F.lit("\n"), mark(t["text"]), F.lit(CLOSE + "\n")))
    return (_turns(turns).join(maximal_conversations(turns), "conv_id")
            .groupBy("conv_id", "n_turns", "n_logged")
            .agg(F.array_join(rendered, "").alias("text")))
