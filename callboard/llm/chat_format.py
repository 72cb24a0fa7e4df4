"""Format conversations for training, with a mask of the text to learn from.

Turns are sorted within their conversation, adjacent turns of one role share a
block, and blocks are joined to one string:

    <|turn|>user<|text|>Hello.<|end|>
    <|turn|>assistant<|text|>Hi.<|more|>What can I do?<|end|>

``<|more|>`` separates merged turns.  A backslash in a text is doubled and
``<|`` becomes ``<\\|``, so no text can hold a marker, and every turn can be
read back exactly.  ``loss_spans`` gives the places of the learned texts.

Rows are ordered by turn number; rows without one come last, ties go by role
and text, and repeated rows stay.  Null roles and texts count as empty.  One
conversation is one output string, so it has to fit in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.llm.text import cut_out, folded_list, let

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>\n"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text",
                         learned_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: its key, ``formatted`` and ``loss_spans``.

    ``loss_spans`` holds the start and length, in code points of ``formatted``,
    of each text written by one of ``learned_roles``.
    """
    turn = F.struct(
        F.col(turn_col).isNull().alias("unnumbered"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    gathered = turns.groupBy(F.col(conv_col).alias("conversation")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(all_turns: Column) -> Column:
        """Per turn: the marker before its text, and the text."""
        def piece(t: Column, i: Column) -> Column:
            opening = F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT))
            before = F.when(i == 0, opening) \
                .when(t["role"] == F.get(all_turns, i - 1)["role"], MORE) \
                .otherwise(F.concat(F.lit(END), opening))
            return F.struct(before.alias("before"), escaped(t["text"]).alias("text"),
                            t["role"].isin(list(learned_roles)).alias("learned"))
        return F.transform(all_turns, piece)

    def spans(parts: Column) -> Column:
        def add(acc: Column, p: Column) -> tuple[dict[str, Column], Column, Column]:
            start = acc["at"] + F.char_length(p["before"])
            length = F.char_length(p["text"])
            return {"at": start + length}, p["learned"], F.struct(start.alias("start"), length.alias("length"))
        return folded_list(parts, {"at": F.lit(0)}, "struct<start:int,length:int>", add)

    result = let(let(F.col("turns"), pieces), lambda parts: F.struct(
        F.concat(F.array_join(F.transform(parts, lambda p: F.concat(p["before"], p["text"])), ""),
                 F.lit(END)).alias("formatted"),
        spans(parts).alias("loss_spans")))
    return gathered.select("conversation", result.alias("result")).select(
        F.col("conversation").alias(conv_col), "result.formatted", "result.loss_spans")


def turns_read_back(formatted: Column) -> Column:
    """The turns in a formatted conversation: array of role and text, as they were given."""
    def turns_of_block(block: Column) -> Column:
        role = unescaped(F.substring_index(block, TEXT, 1))
        texts = F.split(F.substr(block, F.instr(block, TEXT) + len(TEXT)), "<\\|more\\|>", -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    blocks = F.split(F.substr(formatted, F.lit(len(TURN) + 1),
                              F.char_length(formatted) - len(TURN) - len(END)),
                     "<\\|end\\|>\n<\\|turn\\|>", -1)
    return F.flatten(F.transform(blocks, turns_of_block))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the mask, unescaped, in order."""
    return F.array_join(F.transform(cut_out(formatted, loss_spans), unescaped), "")


def conversation_digests(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Counts and digests of formatted conversations, read back from the strings."""
    turns = turns_read_back(F.col("formatted"))
    learned = learned_text(F.col("formatted"), F.col("loss_spans"))
    spelled = F.array_join(F.transform(
        F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(conv_col, "formatted", turns.alias("turns"), learned.alias("learned")).select(
        conv_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(spelled, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
