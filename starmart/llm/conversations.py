"""Chat logs as training text: drop snapshots, then render.

A chat service that logs every request stores each conversation many times, each time one
exchange longer. A rolling hash over the turns gives every prefix of every conversation a
key; a conversation whose own key is that of a prefix of a longer one is a snapshot of it.
Anti-joins on these keys leave the conversations that nothing continues.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.stored import store


def render_turn(role: Column, text: Column) -> Column:
    """One turn between markers. Markers inside a text are broken up by a space, so that no
    text can pass for a turn."""
    def plain(c: Column) -> Column:
        return F.replace(c, F.lit("<|"), F.lit("< |"))

    return F.concat(F.lit("<|im_start|>"), plain(F.coalesce(role, F.lit("unknown"))), F.lit("\n"),
                    plain(F.coalesce(text, F.lit(""))), F.lit("<|im_end|>\n"))


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The maximal conversations, one row each: the id, ``n_turns``, ``n_copies`` (logged
    conversations with exactly these turns) and the rendered ``text``.

    Turns stand in order of their number, null last, then by role and text; an exact repeat
    of a turn row counts once. Of equal conversations the smallest id stays. A null role is
    rendered as ``unknown`` and a null text as empty, but neither equals the word or the
    empty text. Rows without a conversation id belong to none and are left out; further
    columns are ignored. A conversation becomes one row, so it must fit one."""
    rows = turns.select(turns[id_column].alias("id"), turns[turn_column].alias("turn"), turns[role_column].alias("role"),
                        turns[text_column].alias("text")).where("id is not null").distinct()
    in_order = Window.partitionBy("id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("length", F.row_number().over(in_order))
    for name, seed in (("key", 1), ("check", 2)):  # 128 bits together
        turn_hash = F.xxhash64(F.lit(seed), "length", F.col("role").isNull(), "role", F.col("text").isNull(), "text")
        rows = rows.withColumn(name, F.bit_xor(turn_hash).over(so_far))
    last = F.max("length").over(Window.partitionBy("id"))
    rows = store(rows.withColumn("n_turns", last), "turns")

    key = ["length", "key", "check"]
    whole = rows.where("length = n_turns").groupBy(*key).agg(F.min("id").alias("id"), F.count("*").alias("n_copies"))
    begun = rows.where("length < n_turns").select(*key).distinct()
    maximal = whole.join(begun, key, "left_anti").select("id", "n_copies")
    spoken = F.struct("length", render_turn(F.col("role"), F.col("text")).alias("said"))
    rendered = rows.join(maximal.select("id"), "id", "left_semi").groupBy("id").agg(
        F.count("*").alias("n_turns"), F.array_sort(F.collect_list(spoken)).alias("spoken"))
    return rendered.join(maximal, "id").select(F.col("id").alias(id_column), "n_turns", "n_copies",
                                               F.array_join("spoken.said", "").alias("text"))
