r"""Chat formatting: one training example for every assistant turn.

A turn is written as ``<|im_start|>role``, a line break, its text and ``<|im_end|>``.
Every assistant turn becomes an example of its own: all turns before it are the
prompt, and only its text is trained. Where a conversation goes on after its last
reply, or has none, a final row without a reply holds the whole of it, so no turn is
lost. Control marks inside texts are escaped by a backslash after the ``<``, which
reading back removes again.

Defined cases: a NULL text or role is empty; turns with equal numbers are ordered by
role and text, NULL first; repeated rows are turns of their own; rows without a
conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
REPLY_HEAD = f"{START}assistant\n"


def escape(text: Column) -> Column:
    r"""``<|`` becomes ``<\|``, and one backslash is added to marks that have some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def training_examples(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, prompt, reply, last`` per example.

    ``prompt`` ends with the head of the assistant's turn; ``reply`` is the escaped
    text that is trained, NULL in a final row that only completes the conversation.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turn = F.struct("turn", role.alias("role"), text.alias("text"))

    def written(t: Column) -> Column:
        # A line break would end the role, so it is written as a mark.
        head = F.replace(escape(t.role), F.lit("\n"), F.lit("<|br|>"))
        return F.concat(F.lit(START), head, F.lit("\n"), escape(t.text), F.lit(END))

    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    places = F.filter(
        F.transform("turns", lambda t, i: F.when((t.role == "assistant") | (i == F.size("turns") - 1), i + 1)),
        lambda i: i.isNotNull(),
    )
    rows = turns.select("conv_id", places.alias("places"), F.transform("turns", written).alias("parts"), F.size("turns").alias("n"))
    rows = rows.select("conv_id", "parts", "n", F.explode("places").alias("position"))
    part = F.get("parts", F.col("position") - 1)
    trained = part.startswith(REPLY_HEAD)
    before = F.array_join(F.slice("parts", F.lit(1), F.col("position") - 1), "")
    reply = F.substring(part, F.lit(len(REPLY_HEAD) + 1), F.length(part) - len(REPLY_HEAD) - len(END))
    return rows.select(
        "conv_id",
        "position",
        F.concat(before, F.when(trained, F.lit(REPLY_HEAD)).otherwise(part)).alias("prompt"),
        F.when(trained, reply).alias("reply"),
        (F.col("position") == F.col("n")).alias("last"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``role, text``."""

    def turn(part: Column) -> Column:
        body = F.substring(part, F.lit(len(START) + 1), F.length(part))
        cut = F.instr(body, "\n")
        return F.struct(
            unescape(F.replace(F.substring(body, F.lit(1), cut - 1), F.lit("<|br|>"), F.lit("\n"))).alias("role"),
            unescape(F.substring(body, cut + 1, F.length(body))).alias("text"),
        )

    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def chat_report(conversations: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: turns, trained text and size."""
    whole = F.concat("prompt", F.coalesce(F.concat("reply", F.lit(END)), F.lit("")))
    examples = training_examples(conversations).select(
        "conv_id",
        F.length(whole).cast("long").alias("chars"),
        F.struct("position", unescape(F.col("reply")).alias("text")).alias("reply"),
        F.when(F.col("last"), read_turns(whole)).alias("turns"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    facts = examples.select("conv_id", "chars", "reply", F.size("turns").cast("long").alias("n"), F.sha2(lines, 256).alias("digest"))
    replies = F.array_join(F.transform(F.array_sort(F.collect_list("reply")), lambda r: r.text), "")
    return (
        facts.groupBy("conv_id")
        .agg(F.max("n").alias("n_turns"), F.max("digest").alias("turns_sha256"), replies.alias("trained"), F.sum("chars").alias("formatted_chars"))
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
