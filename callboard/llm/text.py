"""Text expressions shared by the operators of this package.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return.  All expressions are built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.sources.tables import table_path

BETWEEN_WORDS = "[\\x20\\x09-\\x0D]+"
#: Items of an array that are handled together.
BLOCK = 256


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the text tables with the schema it was written with."""
    return spark.read.parquet(table_path(data_dir, name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def in_blocks(items: Column) -> Column:
    """An array, which must be a variable, cut into arrays of up to ``BLOCK`` items."""
    last = F.floor((F.size(items) - 1) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.slice(items, i * BLOCK + 1, BLOCK))


def folded_list(items: Column, state: dict[str, Column], kind: str,
                add: Callable[[Column, Column], tuple[dict[str, Column], Column, Column]]) -> Column:
    """Go through an array with a state and gather an ``array<kind>``.

    ``add`` gets the state and an item, and returns the next state, whether to
    keep a value, and the value.  Adding to an array copies it, so values are
    gathered block by block: the time grows with the number of items, not with
    its square.
    """
    def struct(of: Column | dict[str, Column], found: Column) -> Column:
        return F.struct(*[of[name].alias(name) for name in state], found.alias("found"))

    def step(acc: Column, item: Column) -> Column:
        after, keep, value = add(acc, item)
        return struct(after, F.when(keep, F.array_append(acc["found"], value.cast(kind))).otherwise(acc["found"]))

    def block(acc: Column, part: Column) -> Column:
        begin = struct(acc, F.expr(f"cast(array() as array<{kind}>)"))
        return let(F.aggregate(part, begin, step), lambda end: struct(end, F.array_append(acc["found"], end["found"])))

    start = struct(state, F.expr(f"cast(array() as array<array<{kind}>>)"))
    return let(items, lambda all_items: F.flatten(F.aggregate(in_blocks(all_items), start, block)["found"]))


def cut_out(text: Column, spans: Column) -> Column:
    """The pieces of a text at ``spans``, structs of start and length in order of start.

    Finding a place means counting characters up to it, so each block of spans
    is cut from its own part of the text.
    """
    def pieces(block: Column) -> Column:
        first = F.get(block, F.lit(0))["start"]
        length = F.array_max(F.transform(block, lambda s: s["start"] + s["length"])) - first
        return let(F.substr(text, first + 1, length), lambda part: F.transform(
            block, lambda s: F.substr(part, s["start"] - first + 1, s["length"])))

    return let(spans, lambda all_spans: F.when(F.size(all_spans) == 0, F.array().cast("array<string>"))
               .otherwise(F.flatten(F.transform(in_blocks(all_spans), pieces))))


def whole_text(col: str) -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.size(words_of(F.coalesce(text, F.lit("")))).cast("long")


def free_name(taken: list[str], name: str) -> str:
    """``name``, lengthened until no column (in any letter case) has it."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name = f"_{name}"
    return name
