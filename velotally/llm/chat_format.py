"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before it
are context, and its reply alone is trainable. A conversation that does not end
with an assistant turn gets one more example without trainable text, so that no
turn is lost.

The template writes a turn as `[INST]role[/INST]text</s>` and starts an example
with `<s>`. Those four control strings get a backslash after their first
character where they occur inside a role or text, and strings that already hold
such backslashes get one more; `unescape` takes it away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, ROLE, SAYS, END = "<s>", "[INST]", "[/INST]", "</s>"
TURN = r"(?s)\[INST\](.*?)\[/INST\](.*?)</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)(/?s>|/?INST\])", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)(/?s>|/?INST\])", r"$1$2$3")


def format_examples(
    turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """(conv_id, example_no, is_last, text, loss_start, loss_chars) per example.

    `loss_start` (0-based) and `loss_chars` mark the trainable code points of
    `text`. Turns are ordered by `turn`, nulls first, ties by role and text.
    Null roles and texts count as empty. Repeated rows stay repeated turns.

    One conversation is formatted once; its examples are prefixes of that one
    string, cut out row by row, so memory stays at one conversation and one
    example.
    """
    said = turns.select(
        F.col(conv).alias("conv_id"),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ).alias("said"),
    )
    whole = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    pieces = whole.select(
        "conv_id",
        F.transform(
            "said",
            lambda s: F.struct(
                F.concat(F.lit(ROLE), escape(s["role"]), F.lit(SAYS)).alias("head"),
                escape(s["text"]).alias("body"),
                (s["role"] == trained_role).alias("trained"),
            ),
        ).alias("pieces"),
    )
    written = pieces.select(
        "conv_id",
        F.concat(
            F.lit(BEGIN),
            F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), ""),
        ).alias("whole"),
        # (start of the body, its length, trained) for each turn, by a running sum
        F.aggregate(
            "pieces",
            F.struct(F.lit(len(BEGIN)).alias("next"), F.array().cast("array<struct<start:int,size:int,trained:boolean>>").alias("spans")),
            lambda acc, p: F.struct(
                (acc["next"] + F.char_length(p["head"]) + F.char_length(p["body"]) + len(END)).alias("next"),
                F.concat(
                    acc["spans"],
                    F.array(
                        F.struct(
                            (acc["next"] + F.char_length(p["head"])).alias("start"),
                            F.char_length(p["body"]).alias("size"),
                            p["trained"].alias("trained"),
                        )
                    ),
                ).alias("spans"),
            ),
        )["spans"].alias("spans"),
    )
    tail = F.element_at("spans", -1)
    ends = written.withColumn(
        "targets",
        F.concat(
            F.filter("spans", lambda s: s["trained"]),
            F.when(tail["trained"], F.array().cast("array<struct<start:int,size:int,trained:boolean>>")).otherwise(F.array(tail)),
        ),
    )
    return ends.select("conv_id", "whole", F.size("targets").alias("n"), F.posexplode("targets").alias("example_no", "t")).select(
        "conv_id", "example_no", (F.col("example_no") == F.col("n") - 1).alias("is_last"),
        F.substring("whole", F.lit(1), F.col("t.start") + F.col("t.size") + len(END)).alias("text"),
        F.when(F.col("t.trained"), F.col("t.start")).otherwise(F.char_length("whole")).alias("loss_start"),
        F.when(F.col("t.trained"), F.col("t.size")).otherwise(0).alias("loss_chars"),
    )


def read_turns(text: Column) -> Column:
    """The turns of one example as array<struct<role, text>>, unescaped."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(TURN), F.lit(0)),
        lambda t: F.struct(
            unescape(F.regexp_extract(t, TURN, 1)).alias("role"), unescape(F.regexp_extract(t, TURN, 2)).alias("text")
        ),
    )


def trained_text(text: Column, start: Column, size: Column) -> Column:
    """The text under the loss mask, unescaped."""
    return unescape(F.substring(text, start + 1, size))


def digest_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: turns, trained text, sizes.

    The turns come from the last example, which holds them all; the trained text
    from each example's mask, in order. `examples` is still grouped by
    conversation, so this adds no shuffle.
    """
    read = examples.select(
        "conv_id",
        F.struct("example_no", trained_text(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("text")).alias("reply"),
        F.char_length("text").alias("chars"),
        F.when(F.col("is_last"), read_turns(F.col("text"))).alias("turns"),
    )
    joined = read.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("reply")).alias("replies"), F.first("turns", ignorenulls=True).alias("turns"), F.sum("chars").alias("formatted_chars")
    ).select(
        "conv_id", "turns", "formatted_chars", F.array_join(F.transform("replies", lambda r: r["text"]), "").alias("loss")
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return joined.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
