"""Byte-level BPE encoding and decoding with a local rank file.

The driver reads the rank file (under a megabyte for 50,000 tokens) and ships
it with the tasks, so executors need no copy.  Every match of ``SPLIT_PATTERN``
is encoded by itself, without special tokens.

Long texts are cut where the pattern always starts a new match: before white
space that follows something else.  A very long run of white space would
overflow the library's matcher, so such a run is cut out as the match it is.

Null texts encode like empty ones, to no tokens; null token lists decode to
empty bytes.  Token lists keep the order of rows and all other columns.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm.text import read_corpus

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Texts are encoded in pieces of about this many characters.
PIECE_CHARS = 50_000
SLICE_ROWS = 256
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")
SAFE_CUT = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")


def rank_path(folder: str | None = None, name: str = RANK_FILE) -> str:
    """Path of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encoding_of(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def pieces_of(text: str) -> Iterator[tuple[str, bool]]:
    """Cut a text into pieces to encode one by one; True marks one single match."""
    def cut(start: int, end: int) -> Iterator[tuple[str, bool]]:
        while end - start > PIECE_CHARS:
            found = SAFE_CUT.search(text, start + PIECE_CHARS, end)
            if not found:
                break
            yield text[start:found.start()], False
            start = found.start()
        if start < end:
            yield text[start:end], False

    done = 0
    for space in LONG_SPACE.finditer(text):
        # The last space before a word belongs to the word's match.
        end = space.end() - (space.end() < len(text))
        yield from cut(done, space.start())
        yield text[space.start():end], True
        done = end
    yield from cut(done, len(text))


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text."""
    if len(text) <= PIECE_CHARS:
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    for piece, single in pieces_of(text):
        ids += encoding._encode_single_piece(piece) if single else encoding.encode_ordinary(piece)
    return ids


def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Cut batches into slices, so that little is held beside a batch."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def ids_of(encoding: tiktoken.Encoding, texts: pa.Array) -> list[np.ndarray]:
    return [np.array(encode_text(encoding, t.as_py() or ""), np.int32) for t in texts]


def as_lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of a text column: ``array<int>``."""
    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = encoding_of(ranks)
        for texts in in_slices(batches):
            yield as_lists(ids_of(encoding, texts))

    return encoded(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The exact bytes that the token ids stand for; they need not be valid UTF-8."""
    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = encoding_of(ranks)
        for lists in in_slices(batches):
            yield pa.array((encoding.decode_bytes(x.as_py() or []) for x in lists), pa.binary())

    return decoded(ids)


def encode_and_check(text: Column, ranks: bytes) -> Column:
    """Struct of the token ids and whether they decode to the text's bytes, in one pass."""
    @F.arrow_udf("token_ids array<int>, decodes boolean")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = encoding_of(ranks)
        for texts in in_slices(batches):
            ids = ids_of(encoding, texts)
            same = [encoding.decode_bytes(i.tolist()) == (t.as_py() or "").encode() for i, t in zip(ids, texts)]
            yield pa.StructArray.from_arrays([as_lists(ids), pa.array(same, pa.bool_())], ["token_ids", "decodes"])

    return checked(text)


def tokenized(docs: DataFrame, ranks: bytes, text_col: str = "text", into: str = "token_ids") -> DataFrame:
    """Add (or replace) column ``into`` with the token ids of each text."""
    return docs.withColumn(into, encode(F.col(text_col), ranks))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per document: its token count, and digests of its token ids and of the decoded bytes."""
    ranks = read_ranks(rank_path(tokenizer_dir))
    docs = tokenized(read_corpus(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    ids = F.col("token_ids")
    return docs.select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode(ids, ranks), 256).alias("decoded_sha256"))
