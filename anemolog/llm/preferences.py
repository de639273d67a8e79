"""Preference formatting: one shared prompt and two masked completions.

A pair holds a chosen and a rejected conversation. The turns on which both agree
from the start are the prompt and are rendered once; what follows on either side is
a completion. Each completion comes with the character spans of its assistant
turns, the only text a model should be trained to produce.

Everything is row by row, in Spark expressions: no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_TEXT, TURN_END = "<|", "|>\n", "<|end|>\n"
SPEAKER = "assistant"


def gather_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation with its turns in order, from rows (id, turn, role, text).

    Repeated rows count once. Rows of one turn that differ follow by role and text.
    """
    order = F.array_sort(F.array_distinct(F.collect_list(F.struct("turn", "role", "text"))))
    return turns.groupBy(id_col).agg(F.transform(order, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _header(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), role, F.lit(TURN_TEXT))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t["role"]), t["text"], F.lit(TURN_END))), "")


def _spans(turns: Column) -> Column:
    """Start and end of what the assistant says in rendered turns, the end mark included."""
    ends_at = lambda t: F.length(t["role"]) + F.length(t["text"]) + len(TURN_START + TURN_TEXT + TURN_END)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(seen: Column, turn: Column) -> Column:
        end = seen["at"] + ends_at(turn)
        said = F.struct((seen["at"] + F.length(turn["role"]) + len(TURN_START + TURN_TEXT)).alias("start"), (end - 1).alias("end"))
        return F.struct(end.alias("at"), F.when(turn["role"] == SPEAKER, F.array_append(seen["spans"], said)).otherwise(seen["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda seen: seen["spans"])


def format_preferences(pairs: DataFrame, id_col: str = "conv_id", chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Render pairs of conversations, each an array of (role, text).

    Returns ``id_col``, prompt_turns (length of the common prefix), prompt,
    chosen_text, chosen_spans, rejected_text and rejected_spans; spans count
    characters from 0 in their completion, end exclusive.

    A null role reads as ``user`` and a null text as empty. A null conversation has
    no turns. If one conversation starts with all of the other, the shorter one's
    completion is empty; equal conversations leave two empty completions, which the
    caller may drop. Every row of ``pairs`` gives one row; its other columns go.
    """
    clean = lambda c: F.coalesce(F.transform(c, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("user")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))),
        F.array().cast("array<struct<role:string,text:string>>"))
    rows = pairs.select(F.col(id_col), clean(F.col(chosen)).alias("good"), clean(F.col(rejected)).alias("bad"))
    shorter = F.least(F.size("good"), F.size("bad"))
    differs = F.array_position(F.zip_with(F.slice("good", 1, shorter), F.slice("bad", 1, shorter), lambda a, b: a == b), False)
    rows = rows.withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(shorter).cast("int"))
    rest = lambda c: F.slice(c, F.col("prompt_turns") + 1, F.size(c))
    return (rows.withColumns({"prompt": _render(F.slice("good", F.lit(1), F.col("prompt_turns"))), "good": rest("good"), "bad": rest("bad")})
            .select(id_col, "prompt_turns", "prompt", _render(F.col("good")).alias("chosen_text"), _spans(F.col("good")).alias("chosen_spans"),
                    _render(F.col("bad")).alias("rejected_text"), _spans(F.col("bad")).alias("rejected_spans")))
