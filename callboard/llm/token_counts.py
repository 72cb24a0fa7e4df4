"""Count the tokens of each section of a document.

A document is encoded once, as a whole; encoding sections by themselves would
give other tokens at their edges.  The places of the tokens are then joined to
the places of the sections.  A token that crosses a boundary counts for the
section that holds its first character, so the counts of a document's sections
always add up to its number of tokens.

Sections are given as the parts of a text that follow each other: its lines
(each with its line feed), or columns that are joined to one text.  Null parts
count as empty; an empty section has no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm.byte_bpe import encode_text, encoding_of, rank_path, read_ranks
from callboard.llm.text import read_corpus


def lines_of(text: Column) -> Column:
    """The lines of a text, each with the line feed that ends it."""
    return F.split(F.coalesce(text, F.lit("")), "(?<=\n)", -1)


def fields_of(*columns: str) -> Column:
    """Columns as the sections of one text."""
    return F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def tokens_per_section(starts: np.ndarray, token_starts: np.ndarray) -> np.ndarray:
    """For sections that begin at ``starts``: how many tokens begin in each.

    Both arrays ascend.  Of sections that begin at one place only the last can
    hold characters, so tokens there go to it.
    """
    section = np.searchsorted(starts, token_starts, side="right") - 1
    return np.bincount(section, minlength=len(starts))


def count_tokens(sections: Column, ranks: bytes) -> Column:
    """Token counts, one for each string of an array that makes up a document."""
    @F.arrow_udf("array<int>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = encoding_of(ranks)
        lengths = np.zeros(encoding.max_token_value + 1, np.int64)
        for token in encoding.token_byte_values():
            lengths[encoding.encode_single_token(token)] = len(token)

        def counts(parts: list[str | None]) -> np.ndarray:
            parts = [p or "" for p in parts]
            text = "".join(parts)
            ids = np.array(encode_text(encoding, text), np.int64)
            # Byte offsets order tokens as character offsets do, but for tokens
            # inside a character; these begin where the character begins.
            ends = np.cumsum([len(p.encode()) for p in parts])
            token_ends = np.cumsum(lengths[ids])
            return tokens_per_section(np.append(0, ends[:-1]), token_ends - lengths[ids])

        for batch in batches:
            yield pa.array((counts(x.as_py() or [""]) for x in batch), pa.list_(pa.int32()))

    return counted(sections)


def section_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per line of every document: its number, first character, length and tokens."""
    ranks = read_ranks(rank_path(tokenizer_dir))
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", lines_of(F.col("text")).alias("lines"))
    counted = docs.select("doc_id", F.transform("lines", lambda x: F.char_length(x)).alias("lengths"),
                          count_tokens(F.col("lines"), ranks).alias("tokens"))
    rows = counted.select("doc_id", F.posexplode(F.arrays_zip("lengths", "tokens")).alias("section", "counts"))
    return rows.select("doc_id", "section", F.col("counts.lengths").cast("long").alias("n_chars"),
                       F.col("counts.tokens").cast("long").alias("n_tokens"))
