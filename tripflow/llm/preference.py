"""Format pairs of preferred and rejected conversations for preference training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.rows import salted_join

#: How one turn is written.
TURN = "<|im_start|>%s\n%s<|im_end|>\n"


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Split each pair into the prompt both conversations share and their two completions.

    ``turns`` has pair_id, side (``chosen`` or ``rejected``), turn, role and
    text. The prompt is the longest run of first turns that are equal on both
    sides. Returns one row per turn in the order pair_id, part, turn: part is
    ``prompt`` (written once), ``chosen`` or ``rejected``, rendered the turn's
    text in the chat layout, and trained is true where the loss counts: turns
    of ``trained_role`` in a completion.

    Turns are matched by number, so a pair may be of any length: no
    conversation is gathered into one row. Turns numbered null come last.
    Repeated rows count once; several texts under one number are compared as
    a set and written in the order role, text. Null roles are written as
    ``user``, null texts as empty. A side without turns leaves its completion
    and the prompt empty; two equal sides leave only a prompt. Rows with a
    null pair_id belong to no pair and are left out.
    """
    said = turns.filter("pair_id IS NOT NULL").select(
        "pair_id",
        "side",
        F.coalesce("turn", F.lit((1 << 63) - 1)).cast("long").alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).distinct()
    key = ["pair_id", "turn", "role", "text"]
    alone = said.groupBy(*key).agg(F.count("*").alias("sides")).filter("sides = 1")
    apart = alone.groupBy("pair_id").agg(F.min("turn").alias("apart"))
    # Equal sides have no such turn: their pair is missing from ``apart``.
    split = salted_join(said, apart, ["pair_id"], "left")
    shared = F.col("apart").isNull() | (F.col("turn") < F.col("apart"))
    part = F.when(shared, "prompt").otherwise(F.col("side"))
    return (
        split.filter(~shared | (F.col("side") == "chosen"))
        .select(
            "pair_id",
            part.alias("part"),
            F.nullif("turn", F.lit((1 << 63) - 1)).alias("turn"),
            "role",
            F.format_string(TURN, "role", "text").alias("rendered"),
            (~shared & (F.col("role") == trained_role)).alias("trained"),
        )
    )
