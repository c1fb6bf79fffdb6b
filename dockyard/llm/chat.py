"""Rebuild conversations from logs of events and render them for training.

The log of a conversation holds whole messages, streamed deltas, edits and
regenerations.  Folding it in order of its sequence numbers leaves the final
messages.  They are rendered with marks around each turn; control strings
inside texts are escaped so that the texts can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

#: What chat templates take for control strings: <|...|>, <s>, </s>, [INST] and [/INST].
_TAIL_OF_ANGLE, _TAIL_OF_BRACKET = r"(?:\||/?s>)", r"/?INST\]"


def escape(text: Column) -> Column:
    """Put a backslash behind the first character of each control string, and one more where there are some already."""
    return F.regexp_replace(text, rf"(<(?=\\*{_TAIL_OF_ANGLE})|\[(?=\\*{_TAIL_OF_BRACKET}))", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, rf"(<(?=\\+{_TAIL_OF_ANGLE})|\[(?=\\+{_TAIL_OF_BRACKET}))\\", "$1")


def _escape_role(role: Column) -> Column:
    """Escape a role, and keep it on one line: line feeds become \\n, which gets one more backslash where it is text."""
    return F.replace(F.regexp_replace(escape(role), r"(\\+n)", r"\\$1"), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(F.regexp_replace(role, r"(?<!\\)\\n", "\n"), r"\\(\\+n)", "$1"))


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages (conv_id, turn, role, text) of logs of events.

    Takes conv_id, seq, turn, kind, role and text and ignores other columns.
    By kind, an event of a turn sets its text (`message`), replaces it
    (`edit`), appends to it (`delta`), or starts it anew and drops all later
    turns so far (`regenerate`).  The last role that is not null counts.
    Null texts and roles are empty; events of equal seq apply in the order of
    kinds just given, then of texts.  A turn with deltas alone is their text.
    """
    regenerated = F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).over(
        Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    )
    step = F.struct(
        "seq",
        (F.col("kind") == "delta").alias("appends"),
        (F.col("kind") == "regenerate").alias("again"),
        F.coalesce("text", F.lit("")).alias("text"),
        "role",
    )
    live = (
        events.select("conv_id", "seq", "turn", "kind", "role", "text")
        .withColumn("regenerated", regenerated)
        .filter("regenerated is null or seq > regenerated")
    )
    turns = live.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    starts = F.expr("array_max(transform(steps, (step, at) -> if(step.appends, 0, at)))")
    return turns.withColumn("start", starts).select(
        "conv_id",
        "turn",
        F.expr("coalesce(try_element_at(filter(steps.role, role -> role is not null), -1), '')").alias("role"),
        F.expr("array_join(slice(steps.text, start + 1, size(steps)), '')").alias("text"),
    )


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, `formatted`, and `loss_spans`, the UTF-8 bytes there to learn from.

    Turns follow in the order of `turn`; the texts of `learned_role` are under
    the loss mask, without the marks around them.
    """
    role, text = _escape_role(F.coalesce("role", F.lit(""))), escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    marked = (
        messages.select("conv_id", "turn", "role", "text", head.alias("head"), text.alias("body"))
        .withColumn("piece", F.concat("head", "body", F.lit(END + "\n")))
        .withColumn("at", F.coalesce(F.sum(F.octet_length("piece")).over(before), F.lit(0)))
    )
    span = F.struct((F.col("at") + F.octet_length("head")).alias("start"), F.octet_length("body").alias("length"))
    return marked.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "piece"))), lambda x: x["piece"]), "").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("role") == learned_role, span))).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substr(piece, F.length(role) + 2)
        return F.struct(_unescape_role(F.substr(role, F.lit(len(START) + 1))).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, one after the other."""
    whole = formatted.cast("binary")
    cut = lambda span: unescape(F.substr(whole, (span["start"] + 1).cast("int"), span["length"]).cast("string"))
    return F.array_join(F.transform(loss_spans, cut), "")


def digests(rendered: DataFrame) -> DataFrame:
    """What can be read back from rendered conversations, as counts and digests."""
    turns = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return (
        rendered.withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("learned", read_learned(F.col("formatted"), F.col("loss_spans")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(turns, 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def logged_messages(conversations: DataFrame) -> DataFrame:
    """Finished conversations (conv_id, turn, role, text) as logs: each row is a message, in the order of turns."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    rows = conversations.select("conv_id", "turn", "role", "text").withColumn("seq", place)
    return rows.select("conv_id", "seq", F.col("seq").alias("turn"), F.lit("message").alias("kind"), "role", "text")


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Fold, render and read back conversations; see `digests`."""
    return digests(render(fold_events(logged_messages(conversations))))
