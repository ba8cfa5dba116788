"""Chat transcripts for training, from logs that store a conversation again
after each turn.

A hash that rolls over the turns names every prefix of a conversation.  A
conversation whose last hash is an inner prefix of another is an earlier
snapshot of it and is dropped; so are all copies of a conversation but one.
What remains is rendered as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar.session import freeze

#: How a turn is written; the role and the text stand between these strings.
TURN = ("<|", "|>\n", "\n<|end|>\n")


def _rolling_hashes(turns: Column) -> Column:
    """Hash of the first turn, of the first two, and so on."""

    def after(done: Column, turn: Column) -> Column:
        last = F.coalesce(F.element_at(done, -1), F.lit(""))
        # JSON keeps role and text apart and tells null from empty.
        said = F.to_json(F.struct(turn["role"].alias("r"), turn["text"].alias("t")))
        return F.concat(done, F.array(F.sha2(F.concat(last, said), 256)))

    # element_at fails on an empty array in ANSI mode, so start from one element.
    start = F.array(F.lit(""))
    return F.slice(F.aggregate(turns, start, after), 2, F.size(turns))


def render(turns: Column) -> Column:
    """A conversation as text; null roles and texts are written as empty."""
    before, between, after = TURN
    empty = F.lit("")
    lines = F.transform(
        turns,
        lambda t: F.concat(
            F.lit(before), F.coalesce(t["role"], empty), F.lit(between), F.coalesce(t["text"], empty), F.lit(after)
        ),
    )
    return F.array_join(lines, "")


def format_conversations(
    log: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per maximal conversation: `conv_id`, `n_turns`, `copies` (logged
    conversations equal to it, itself included) and `chat`, its text.

    Turns stand in the order of their number, null first, then role and text;
    a repeated row counts once.  Of equal conversations the smallest id stays.
    A row without an id is a conversation of its own.
    """
    turns = log.select(
        F.col(conv_id).alias("conv_id"),
        F.when(F.col(conv_id).isNull(), F.xxhash64(turn, role, text)).alias("loose"),
        F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")).alias("said"),
    )
    talks = turns.groupBy("conv_id", "loose").agg(F.array_sort(F.collect_set("said")).alias("turns"))
    hashed = freeze(talks.withColumn("hashes", _rolling_hashes(F.col("turns"))))
    whole = F.element_at("hashes", -1)
    inner = hashed.select(F.explode(F.slice("hashes", 1, F.size("hashes") - 1)).alias("whole")).distinct()
    chosen = (
        hashed.groupBy(whole.alias("whole"))
        .agg(F.min(F.struct(F.col("conv_id").isNull(), "conv_id", "loose")).alias("first"), F.count("*").alias("copies"))
        .join(inner, "whole", "left_anti")
        .select(F.col("first.conv_id").alias("of"), F.col("first.loose").alias("alone"), "copies")
    )
    same = F.col("conv_id").eqNullSafe(F.col("of")) & F.col("loose").eqNullSafe(F.col("alone"))
    return hashed.join(chosen, same).select(
        "conv_id", F.size("turns").alias("n_turns"), "copies", render(F.col("turns")).alias("chat")
    )
