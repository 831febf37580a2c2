"""Formatting conversations for training, checked by reading the result back.

A conversation becomes one text, ``<|im_start|>role`` LF text ``<|im_end|>`` LF per turn. A deterministic
parser reads that text back; if the turns differ from the source, because a text holds control strings
or something that looks escaped, its turns are escaped and rendered again. Escaping puts a backslash
between ``<`` and ``|`` (one more where there are some already), so no text can hold a control string,
and unescaping takes one away. The loss mask marks the assistant's texts by position.

Defined results: NULL role, text or turn number count as the empty text, the empty text and a turn before
all others; turns with the same number are ordered by role and text; repeated rows stay, as turns of
their own; rows with a NULL conversation id form one conversation; an empty table gives no rows; other
columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulso.llm.common import let

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """The text with one more backslash in every ``<`` backslashes ``|``: no control string is left."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role without line feeds, so that the first one ends the turn's header."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def render(turns: Column) -> Column:
    """The turns (array of role and text) as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END + "\n"))), "")


def parse(formatted: Column) -> Column:
    """The turns of a rendered text, unescaped: array of role and text."""
    blocks = F.split(formatted, r"\Q" + START + r"\E")
    return F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), parse_block)


def parse_block(block: Column) -> Column:
    """One turn from what follows its start mark, up to its end mark."""
    header = F.substring_index(block, "\n", 1)
    rest = F.substr(block, F.length(header) + 2)
    return F.struct(unescape_role(header).alias("role"), unescape(F.substring_index(rest, END, 1)).alias("text"))


def loss_spans(formatted: Column) -> Column:
    """Where the trained role's texts lie in a rendered text: array of start and end, in code points, end exclusive."""
    blocks = F.split(formatted, r"\Q" + START + r"\E")
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def step(state: Column, block: Column) -> Column:
        header = F.substring_index(block, "\n", 1)
        start = state["at"] + len(START) + F.length(header) + 1
        text = F.substring_index(F.substr(block, F.length(header) + 2), END, 1)
        span = F.array(F.struct(start.alias("start"), (start + F.length(text)).alias("end")))
        return F.struct((state["at"] + len(START) + F.length(block)).alias("at"),
                        F.when(header == TRAINED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(F.slice(blocks, F.lit(2), F.size(blocks)),
                       F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda state: state["spans"])


def format_turns(turns: Column) -> Column:
    """Render the turns, escaped only if the plain rendering does not read back as the same turns."""
    escaped = F.transform(turns, lambda t: F.struct(escape_role(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    return let(turns, lambda t: let(render(t), lambda plain: F.when(parse(plain) == t, plain).otherwise(render(escaped))))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, text): ``formatted`` and ``loss_spans``.

    A conversation is one training text, so its turns must fit in one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    turns = rows.groupBy("conv_id").agg(ordered.alias("turns"))
    formatted = turns.select("conv_id", format_turns(F.col("turns")).alias("formatted"))
    return formatted.withColumn("loss_spans", loss_spans(F.col("formatted")))


def masked_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, unescaped, nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def read_back(formatted: DataFrame) -> DataFrame:
    """What a formatted conversation holds: number and digest of its turns, size and digest of the text trained on."""
    turns, text = parse(F.col("formatted")), masked_text(F.col("formatted"), F.col("loss_spans"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumns({"turns": turns, "trained": text}).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
