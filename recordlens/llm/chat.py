"""Training examples from conversations, one for each assistant turn.

An example holds all turns before a reply and the reply, and only the reply is
trained on.  Everything is built from DataFrame functions.

Template of a turn: ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Inside roles
and texts a backslash is doubled, and strings that chat models read as control
tokens get a backslash after their first character, so no text can end its
turn.  ``unescape`` reverses both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of common chat templates and vocabularies: <|any name|>, <s>, <<SYS>>,
# [INST], <start_of_turn> and the like.
_CONTROL = r"([<\[])(\|[^\s<>|]*\|>|/?(?:s|bos|eos|pad|unk|mask|start_of_turn|end_of_turn)>|</?SYS>>|/?(?:INST|SYSTEM_PROMPT|AVAILABLE_TOOLS|TOOL_CALLS|TOOL_RESULTS)\])"
_TURN = r"(?s)<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One example for each assistant turn of ``conversations`` (``conv_id``,
    ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``position`` (of the last turn in it, from 1),
    ``formatted``, and ``loss_start`` and ``loss_end``, the characters to train
    on (the escaped reply).  A conversation that ends without a reply has one
    more example, with all turns and nothing to train on, so no turn is lost.
    Turns are ordered by ``turn``, NULL first, ties by role and text; repeated
    rows are repeated turns.  A NULL role or text counts as empty.  An example
    is as long as its conversation, which therefore has to fit into a row.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")
    )
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = F.transform(
        "turns", lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR), t["text"], F.lit(END))
    )
    count = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), count), lambda i: (F.get("turns", i - 1)["role"] == "assistant") | (i == count))
    examples = whole.withColumn("written", written).withColumn("position", F.explode(ends))
    reply = F.get("turns", F.col("position") - 1)
    examples = examples.select(
        "conv_id",
        "position",
        F.array_join(F.slice("written", 1, F.col("position")), "").alias("formatted"),
        F.when(reply["role"] == "assistant", F.length(reply["text"])).alias("size"),
    )
    end = F.when(F.col("size").isNotNull(), F.length("formatted") - len(END))
    return examples.select("conv_id", "position", "formatted", (end - F.col("size")).alias("loss_start"), end.alias("loss_end"))


def example_digests(examples: DataFrame) -> DataFrame:
    """Read examples back: per conversation the number of turns and a SHA-256
    of them, the characters under the loss mask and their SHA-256 (unescaped,
    in order), and the characters of all its examples."""
    trained = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    read = examples.withColumn("trained", unescape(F.coalesce(trained, F.lit("")))).groupBy("conv_id").agg(
        F.max_by("formatted", "position").alias("longest"),
        F.array_join(F.sort_array(F.collect_list(F.struct("position", "trained")))["trained"], "").alias("trained"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    roles, texts = (F.regexp_extract_all("longest", F.lit(_TURN), F.lit(i)) for i in (1, 2))
    read = read.withColumn("roles", roles).withColumn("texts", texts)
    turns = F.zip_with("roles", "texts", lambda r, t: F.concat(unescape(r), F.lit("\n"), unescape(t), F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("roles").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
