"""Conversations as training text: every assistant turn is an example of its own.

An example's context is everything before the turn, and only the reply is trained on.  Examples of
one conversation share its text: each is a span of it, so that long conversations don't grow with
the square of their length.  ``<|im_start|>role``, the text and ``<|im_end|>`` make up a turn.  In texts and
roles, ``<|`` is written ``<||``, which no mark contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"


def escape(text: Column) -> Column:
    """The text with no control string in it; null gives an empty text."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, text and replies (array of turn, start, chars) of each conversation.

    ``turns`` has conv_id, turn, role and text, in any order.  Turns with equal numbers are ordered by
    role and text, and repeated rows are repeated turns.  A null role is an empty one; rows with a
    null conv_id make up one conversation.  ``start`` counts the characters before the reply.
    """
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    rows = turns.select("conv_id", "turn", "role", "text", head.alias("head"), escape(F.col("text")).alias("body"))
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    piece = F.concat("head", "body", F.lit(END + "\n"))
    placed = rows.select("conv_id", "role", piece.alias("piece"), F.char_length("body").cast("long").alias("chars"),
                         F.count(F.lit(1)).over(so_far).alias("i"), F.sum(F.char_length(piece)).over(so_far).alias("end"))
    reply = F.when(F.col("role") == "assistant", F.struct(
        F.col("i").alias("turn"), (F.col("end") - len(END) - 1 - F.col("chars")).alias("start"), "chars"))
    whole = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("i", "piece"))).alias("pieces"), F.array_sort(F.collect_list(reply)).alias("replies"))
    return whole.select("conv_id", F.array_join("pieces.piece", "").alias("text"), "replies")


def training_examples(formatted: DataFrame) -> DataFrame:
    """One row per assistant turn: conv_id, turn, context (all before the reply) and reply, both as formatted."""
    each = formatted.select("conv_id", "text", F.explode("replies").alias("r"))
    start, chars = F.col("r.start").cast("int"), F.col("r.chars").cast("int")
    return each.select("conv_id", "r.turn", F.substring("text", F.lit(1), start).alias("context"), F.substring("text", start + 1, chars).alias("reply"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    pieces = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.replace(F.substring(piece, F.lit(len(START) + 1), F.instr(piece, F.lit("\n")) - len(START) - 1), F.lit(LINE), F.lit("\n"))).alias("role"),
        unescape(F.substring(piece, F.instr(piece, F.lit("\n")) + 1, F.char_length(piece))).alias("text")))


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: their turns and the replies of their examples, as digests."""
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    read = (formatted.select("conv_id", "text", read_turns(F.col("text")).alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                    F.char_length("text").cast("long").alias("formatted_chars")))
    in_order = F.array_sort(F.collect_list(F.struct("turn", unescape(F.col("reply")).alias("reply"))))
    examples = (training_examples(formatted).groupBy(F.col("conv_id").alias("example_of"))
                .agg(F.array_join(in_order["reply"], "").alias("replies")))
    loss = F.coalesce("replies", F.lit(""))
    return (read.join(examples, F.col("conv_id").eqNullSafe(F.col("example_of")), "left")
            .select("conv_id", "n_turns", "turns_sha256", F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                    "formatted_chars"))
