"""Chat transcripts for training: a template with a grammar, and texts escaped until they survive it.

A user turn is written `[INST] text [/INST]`, an assistant turn `<s>text</s>` and any other role
`<<role>>text<</>>`. A deterministic parser reads turns back. A text that the parser would not return
unchanged, because it holds control strings or looks escaped, is written with entities instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN = r"(?s)(\[INST\] |<s>|<<[^<>]*>>)(.*?)( \[/INST\]|</s>|<</>>)"
# Characters that control strings need, and the entities that stand for them; & comes first.
ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "[": "&#91;"}


def escape(text: Column) -> Column:
    for char, entity in ENTITIES.items():
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    for char, entity in reversed(ENTITIES.items()):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    opened = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2))

    def turn(mark: Column, text: Column) -> Column:
        role = (F.when(mark == "[INST] ", "user").when(mark == "<s>", "assistant")
                .otherwise(unescape(F.regexp_replace(mark, "^<<|>>$", ""))))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.zip_with(opened, texts, turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans (columns conv_id, turn, role, text).

    `loss_spans` holds the start and length, in characters of `formatted`, of each assistant text:
    the part that a model is trained on. Turns follow `turn`, nulls first, ties by role and text;
    repeated rows are repeated turns. A null role or text counts as empty. Rows without a conv_id
    form one conversation. Other columns are not read.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    role = F.col("role")
    start = (F.when(role == "user", "[INST] ").when(role == "assistant", "<s>")
             .otherwise(F.concat(F.lit("<<"), escape(role), F.lit(">>"))))
    end = F.when(role == "user", " [/INST]").when(role == "assistant", "</s>").otherwise("<</>>")
    rows = rows.withColumns({"start": start, "end": end})
    survives = parse(F.concat("start", "text", "end")) == F.array(F.struct("role", "text"))
    rows = rows.withColumn("body", F.when(survives, F.col("text")).otherwise(escape(F.col("text"))))
    rows = rows.withColumn("rendered", F.concat("start", "body", "end"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "conv_id", "role", "rendered", F.row_number().over(order).alias("place"),
        (F.coalesce(F.sum(F.char_length("rendered")).over(before), F.lit(0)) + F.char_length("start")).alias("from"),
        F.char_length("body").cast("long").alias("length"))
    gathered = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "rendered"))).alias("parts"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", F.struct("from", "length")))).alias("loss_spans"))
    return gathered.select("conv_id", F.array_join("parts.rendered", "").alias("formatted"), "loss_spans")


def conversation_digest(formatted: DataFrame) -> DataFrame:
    """Counts and hashes of what can be read back from formatted conversations, to compare with the source.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline of every turn), loss_chars and
    loss_sha256 (the unescaped text under the loss spans, joined) and formatted_chars.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(
        F.col("formatted"), (s["from"] + 1).cast("int"), s["length"].cast("int")))), "")
    return (formatted.withColumns({"turns": parse(F.col("formatted")), "learnt": learnt})
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                    F.char_length("learnt").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
