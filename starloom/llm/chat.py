"""Chat training examples: one for every assistant turn, with all turns before it as context.

Each turn becomes ``[INST]role[/INST]text</s>``. The template's control strings
are escaped inside roles and texts, so a text that quotes them can neither open
nor close a turn, and every turn can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE_START, ROLE_END, TURN_END = "[INST]", "[/INST]", "</s>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Double each backslash, then break up control strings with a single one."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"([\[<])(?=/?(?:INST\]|s>))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def chat_examples(turns: DataFrame) -> DataFrame:
    """One training example per assistant turn; only that turn's text is trainable.

    Input columns: conv_id, turn, role, text; others are ignored. Result:
    conv_id, example (number of turns it holds), text, loss_start and loss_end
    (code points, end exclusive). Turns left over after the last assistant turn
    make one more example with nothing trainable (both offsets 0), so no row of
    the input is lost. Turns are ordered by turn, then role and text; repeated
    rows stay. Null roles and texts count as empty, rows without conv_id form
    one conversation, an empty table gives no examples.

    A conversation is assembled whole, as each example holds all earlier turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(ROLE_START), escape(role), F.lit(ROLE_END))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("plain"), head.alias("head"), escape(text).alias("body"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "plain", "head", "body"))).alias("turns"))
    formatted = whole.withColumn("parts", F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))))
    each = formatted.select("conv_id", "parts", F.size("turns").alias("n"), F.posexplode("turns").alias("before", "last"))
    trained = F.col("last.role") == TRAINED_ROLE
    examples = each.filter(trained | (F.col("before") == F.col("n") - 1))
    context = F.array_join(F.slice("parts", F.lit(1), F.col("before")), "")
    start = F.when(trained, F.length("context") + F.length("last.head")).otherwise(0)
    return (
        examples.withColumn("context", context)
        .withColumn("loss_start", start)
        .select(
            "conv_id",
            (F.col("before") + 1).alias("example"),
            F.concat("context", F.element_at("parts", F.col("before") + 1)).alias("text"),
            "loss_start",
            F.when(trained, F.col("loss_start") + F.length("last.body")).otherwise(0).alias("loss_end"),
        )
    )


def read_turns(example: Column) -> Column:
    """The turns of a formatted example as an array of (role, text)."""
    parts = F.split(example, TURN_END, -1)

    def turn(part: Column) -> Column:
        halves = F.split(part, r"\[/INST\]", 2)
        return F.struct(unescape(F.substr(halves[0], F.lit(len(ROLE_START) + 1))).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def chat_digest(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples say when read back: turns and trainable text as digests.

    Result: conv_id, n_turns, turns_sha256 (role, newline, text, newline per
    turn), loss_chars, loss_sha256 (all trainable text in order), formatted_chars.
    """
    loss = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    read = examples.select("conv_id", "example", "text", F.length("text").cast("long").alias("chars"), loss.alias("loss"))
    whole = read.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.sort_array(F.collect_list(F.struct("example", "loss"))).alias("losses"),
        F.sum("chars").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        whole.withColumn("turns", read_turns(F.col("text")))
        .withColumn("loss", F.array_join(F.col("losses.loss"), ""))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(said, 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
