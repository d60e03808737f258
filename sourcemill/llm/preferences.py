"""Preference pairs as training examples, in DataFrame functions only.

A chosen and a rejected conversation share their first turns. That longest common prefix is rendered once, as the prompt;
what follows on either side becomes a completion, in segments that say whether a model learns from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
LAST = (1 << 62) - 1  # the place of a turn without a number


def turn_start(role: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"))


def turn_text(text: Column) -> Column:
    return F.concat(F.coalesce(text, F.lit("")), F.lit("<|end|>\n"))


def segments(turns: Column) -> Column:
    """Each turn as its start, never learned, and its text, learned if the assistant's."""
    pairs = F.transform(
        turns,
        lambda t: F.array(
            F.struct(turn_start(t["role"]).alias("text"), F.lit(False).alias("learned")),
            F.struct(turn_text(t["text"]).alias("text"), F.coalesce(t["role"] == LEARNED_ROLE, F.lit(False)).alias("learned")),
        ),
    )
    return F.flatten(pairs)


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """(conv_id, prompt, chosen, rejected): one row for each conversation found on either side, however long.

    Both tables have conv_id, turn, role and text. ``prompt`` is text; ``chosen`` and ``rejected`` are lists of (text,
    learned). Conversations that are the same throughout have a prompt and two empty completions; one that is on one side
    only has no prompt. Turns are ordered by number, those without one last, and turns with the same number by role and
    text; a repeated row counts once. Turns without a conv_id are left out.
    """
    columns = ["conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(LAST)).alias("place"), F.struct("role", "text").alias("said")]
    sides = chosen.select(*columns, F.lit(True).alias("is_chosen")).union(rejected.select(*columns, F.lit(False).alias("is_chosen")))
    said = lambda side: F.sort_array(F.collect_set(F.when(side, F.col("said"))))
    turns = sides.filter("conv_id is not null").groupBy("conv_id", "place").agg(said(F.col("is_chosen")).alias("yes"), said(~F.col("is_chosen")).alias("no"))
    cuts = turns.filter("yes != no").groupBy("conv_id").agg(F.min("place").alias("cut"))
    shared = F.coalesce(F.col("place") < F.col("cut"), F.lit(True)).alias("shared")
    parted = turns.join(cuts, "conv_id", "left").select("conv_id", F.struct("place", shared, "yes", "no").alias("turn"))
    listed = parted.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    common = F.flatten(F.transform(F.filter("turns", lambda t: t["shared"]), lambda t: t["yes"]))
    later = F.filter("turns", lambda t: ~t["shared"])
    return listed.select(
        "conv_id",
        F.array_join(F.transform(common, lambda t: F.concat(turn_start(t["role"]), turn_text(t["text"]))), "").alias("prompt"),
        segments(F.flatten(F.transform(later, lambda t: t["yes"]))).alias("chosen"),
        segments(F.flatten(F.transform(later, lambda t: t["no"]))).alias("rejected"),
    )
