"""Format conversations as training text, with a mask of what the model learns to say, and read them back.

A conversation is one string. Turns of one role in a row share a block:

    <|im_start|>user\ntext<|im_end|>\n<|im_start|>assistant\ntext<|im_sep|>text<|im_end|>\n

A text cannot end its block: each ``<|`` in it is written as ``<\\|`` and each ``<\\`` as ``<\\\\``, which reading undoes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

START, END, BETWEEN = "<|im_start|>", "<|im_end|>\n", "<|im_sep|>"
#: Line break within a role, whose own line ends with one.
LINE = "<|n"
#: The role whose texts are learned.
LEARNED = "assistant"


def escaped(text: Column) -> Column:
    """The text without ``<|``. Each backslash after ``<`` is doubled first, so no other text looks the same."""
    return F.regexp_replace(F.regexp_replace(text, r"<(\\+)", r"<$1$1"), r"<\|", r"<\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"<((?:\\\\)*)\\\|", r"<$1|"), r"<(\\+)\1", r"<$1")


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each conversation: conv_id, formatted, loss_spans (array of start and end in characters, end exclusive).

    The spans cover the texts of LEARNED as they are written, without marks. Turns are put in order by turn, then role
    and text, null first; null roles and texts are empty, and repeated turns stay. Other columns are ignored.
    """
    text, role = (escaped(F.coalesce(F.col(c), F.lit(""))) for c in (text_col, role_col))
    turn = F.struct(F.col(turn_col).alias("turn"), F.replace(role, F.lit("\n"), F.lit(LINE)).alias("role"), text.alias("text"))
    rows = turns.select(F.col(conv_col).alias("conv_id"), turn.alias("t"))
    sorted_turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("ts"))
    # Each turn knows whether it opens a block and whether it closes one; what stands around its text follows from that.
    marked = sorted_turns.select("conv_id", F.expr(f"""transform(ts, (t, i) -> struct(
        if(i > 0 and ts[greatest(i - 1, 0)].role = t.role, '{BETWEEN}', concat('{START}', t.role, '\\n')) as before,
        t.text as text, t.role = '{LEARNED}' as learned,
        if(i < size(ts) - 1 and ts[least(i + 1, size(ts) - 1)].role = t.role, '', '{END.replace(chr(10), chr(92) + "n")}') as after))""").alias("ts"))
    lengths = """aggregate(ts, struct(0 as at, cast(array() as array<struct<start:int,end:int>>) as spans), (a, t) -> struct(
        a.at + char_length(t.before) + char_length(t.text) + char_length(t.after) as at,
        if(t.learned, concat(a.spans, array(struct(a.at + char_length(t.before) as start, a.at + char_length(t.before) + char_length(t.text) as end))), a.spans) as spans)).spans"""
    return marked.select("conv_id", F.expr("array_join(transform(ts, t -> concat(t.before, t.text, t.after)), '')").alias("formatted"), F.expr(lengths).alias("loss_spans"))


def read_turns(formatted: str | Column) -> Column:
    """The turns (role, text) of a formatted conversation, in order."""
    column = F.col(formatted) if isinstance(formatted, str) else formatted
    blocks = F.filter(F.split(column, r"<\|im_end\|>\n"), lambda b: b != "")
    def turns(block: Column) -> Column:
        role = F.substring_index(F.substring(block, len(START) + 1, 2_000_000_000), "\n", 1)
        texts = F.split(F.substring(block, F.lit(len(START) + 2) + F.char_length(role), F.lit(2_000_000_000)), r"<\|im_sep\|>")
        return F.transform(texts, lambda t: F.struct(unescaped(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescaped(t).alias("text")))
    return F.flatten(F.transform(blocks, turns))


def learned_text(formatted: str | Column, spans: str | Column) -> Column:
    """All text under the loss mask, as it was before formatting, one text after the other."""
    column, spans = (F.col(x) if isinstance(x, str) else x for x in (formatted, spans))
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(column, s.start + 1, s.end - s.start))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read from the result how many turns and learned characters it holds, with checksums of both."""
    read = format_conversations(turns).select("conv_id", "formatted", read_turns("formatted").alias("turns"), learned_text("formatted", "loss_spans").alias("learned"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
