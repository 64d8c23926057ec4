"""Logged conversations: collapse cumulative snapshots, then render for training.

A chat log often holds a conversation once per turn, each copy longer than the
last. Only copies that no other one continues are worth training on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Written around each turn; the same marks inside a text are defused.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
_PREFIX = ["length", "prefix_a", "prefix_b"]


def _hashes(*columns: Column) -> list[Column]:
    """Two independent 64-bit hashes, telling NULL from an empty text."""
    parts = [part for c in columns for part in (c, c.isNull())]
    return [F.xxhash64(F.lit(seed), *parts) for seed in ("a", "b")]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """The hash of every leading run of turns: (conv_id, length, prefix_a, prefix_b).

    Each turn is hashed with its place, and the hashes of a prefix are joined
    by XOR, so one running aggregate gives those of all prefixes.
    """
    hash_a, hash_b = _hashes(F.col("role"), F.col("text"))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "hash_a", "hash_b")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = [F.col(c).eqNullSafe(F.lag(c).over(ordered)) for c in ("turn", "hash_a", "hash_b")]
    placed = (
        turns.select("conv_id", "turn", hash_a.alias("hash_a"), hash_b.alias("hash_b"))
        .withColumn("first", (F.row_number().over(ordered) == 1) | ~(same[0] & same[1] & same[2]))
        .withColumn("length", F.sum(F.col("first").cast("long")).over(so_far))
        .filter("first")
    )
    placed_a, placed_b = _hashes(F.col("length"), F.col("hash_a"), F.col("hash_b"))
    return placed.select(
        "conv_id",
        "length",
        F.bit_xor(placed_a).over(so_far).alias("prefix_a"),
        F.bit_xor(placed_b).over(so_far).alias("prefix_b"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no longer one begins with: (conv_id, n_turns, n_copies).

    Of equal conversations the one with the smallest id stands for all
    `n_copies`.
    """
    prefixes = turn_prefixes(turns)
    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_PREFIX)).alias("whole"))
    distinct = whole.groupBy(*[F.col("whole")[c].alias(c) for c in _PREFIX]).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    # A prefix that another turn follows belongs to a longer conversation.
    following = Window.partitionBy("conv_id").orderBy("length")
    continued = (
        prefixes.withColumn("continued", F.lead("length").over(following).isNotNull())
        .filter("continued")
        .select(*_PREFIX)
        .distinct()
    )
    maximal = distinct.join(continued, _PREFIX, "left_anti")
    return maximal.select("conv_id", F.col("length").alias("n_turns"), "n_copies")


def format_conversations(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render each maximal conversation: (conv_id, n_turns, n_copies, text).

    Turns are taken in order of their number, ties by content; repeated turns
    count once, and a NULL number comes first. Turns without a conversation id
    belong to none and are left out. A NULL role is written as "unknown", a
    NULL text as empty. Other columns are ignored.
    """
    turns = turns.select(
        F.col(conv_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.col(role_col).cast("string").alias("role"),
        F.col(text_col).cast("string").alias("text"),
    ).filter("conv_id is not null")
    kept = maximal_conversations(turns)
    hash_a, hash_b = _hashes(F.col("role"), F.col("text"))
    entry = F.struct("turn", hash_a.alias("a"), hash_b.alias("b"), "role", "text")
    gathered = turns.join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_copies")

    def rendered(turn: Column) -> Column:
        body = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|im_"), F.lit("< |im_"))
        role = F.coalesce(turn["role"], F.lit("unknown"))
        return F.concat(F.lit(TURN_START), role, F.lit("\n"), body, F.lit(TURN_END + "\n"))

    in_order = F.sort_array(F.collect_set(entry))
    text = F.array_join(F.transform(in_order, rendered), "")
    return gathered.agg(text.alias("text")).withColumnRenamed("conv_id", conv_col)
