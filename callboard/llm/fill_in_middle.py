"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two drawn places.  Its prefix, suffix and middle are put in a
new order, each behind a marker:

    psm:  <P>prefix<S>suffix<M>middle
    spm:  <S>suffix<P>prefix<M>middle

Some texts stay plain: empty ones, those that hold a marker themselves, and a
drawn share.  The draws depend on the seed and the document's key alone, so
reruns agree, and rows with equal keys and texts come out alike.  A null text
stays null and plain; in frames it looks like an empty one.

Texts are stored as independent zstandard frames.  Each frame carries the
number of code points up to its end, so a place is found without reading what
lies before it: only frames that are cut are decompressed, all others move as
they are.  Digests stream the frames one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm.text import free_name, read_corpus, whole_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Code points in a frame.
FRAME_CHARS = 65_536
FRAMES = "array<struct<upto:bigint,data:binary>>"

Frame = tuple[int, bytes]


def compressed(text: str) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(text.encode())


def decompressed(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def frames_of(text: str) -> list[Frame]:
    """A text as frames; none if it is empty."""
    return [(min(at + FRAME_CHARS, len(text)), compressed(text[at:at + FRAME_CHARS]))
            for at in range(0, len(text), FRAME_CHARS)]


def section(frames: list[Frame], start: int, end: int) -> Iterator[Frame]:
    """The frames of the text from ``start`` up to ``end``, with their own lengths."""
    begin = 0
    for upto, data in frames:
        if start <= begin and upto <= end:
            yield upto - begin, data
        elif begin < end and start < upto and start < end:
            part = decompressed(data).decode()[max(start - begin, 0):end - begin]
            yield len(part), compressed(part)
        begin = upto


def in_a_row(pieces: Iterator[Frame]) -> list[Frame]:
    """Frames with their own lengths as frames of one text."""
    upto, row = 0, []
    for length, data in pieces:
        upto += length
        row.append((upto, data))
    return row


def rearranged(frames: list[Frame], form: str, first: int, second: int) -> list[Frame]:
    """The frames of a text in the order of its form, with markers."""
    if form == PLAIN:
        return frames
    whole = frames[-1][0] if frames else 0
    parts = {PREFIX: (0, first), SUFFIX: (second, whole), MIDDLE: (first, second)}
    order = (PREFIX, SUFFIX, MIDDLE) if form == PSM else (SUFFIX, PREFIX, MIDDLE)
    return in_a_row(frame for mark in order
                    for frame in ((len(mark), compressed(mark)), *section(frames, *parts[mark])))


def restored(frames: list[Frame], form: str) -> list[Frame]:
    """The frames of the text that :func:`rearranged` was given, from its result."""
    if form == PLAIN:
        return frames
    parts: dict[str, list[Frame]] = {}
    begin, mark = 0, ""
    for upto, data in frames:
        # A text that holds a marker itself stays plain, so markers stand alone in a frame.
        text = decompressed(data).decode() if upto - begin == len(PREFIX) else ""
        if text in (PREFIX, SUFFIX, MIDDLE):
            mark = text
        else:
            parts.setdefault(mark, []).append((upto - begin, data))
        begin = upto
    return in_a_row(frame for mark in (PREFIX, MIDDLE, SUFFIX) for frame in parts.get(mark, []))


def sha256_of(frames: list[Frame]) -> str:
    digest = hashlib.sha256()
    for _, data in frames:
        digest.update(decompressed(data))
    return digest.hexdigest()


def by_row(function: Callable, returns: str, kind: pa.DataType) -> Callable[..., Column]:
    """Make a column function of a row function whose first argument is a list of frames or a text."""
    @F.arrow_udf(returns)
    def applied(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            columns = columns if isinstance(columns, tuple) else (columns,)
            yield pa.array((function(*values) for values in zip(*map(values_of, columns))), kind)

    return applied


def values_of(column: pa.Array) -> Iterator:
    """Values one by one; structs in lists as tuples."""
    for value in column:
        value = value.as_py()
        yield [tuple(x.values()) for x in value] if isinstance(value, list) else value


FRAME_LIST = pa.list_(pa.struct([("upto", pa.int64()), ("data", pa.binary())]))


def as_frames(pieces: list[Frame]) -> list[dict]:
    return [{"upto": upto, "data": data} for upto, data in pieces]


def framed(text: Column) -> Column:
    """A text column as frames."""
    return by_row(lambda t: as_frames(frames_of(t or "")), FRAMES, FRAME_LIST)(text)


def digests(frames: Column, form: Column) -> Column:
    """Struct of the digests of a rearranged text and of the text restored from it."""
    kind = pa.struct([("output_sha256", pa.string()), ("restored_sha256", pa.string())])
    return by_row(lambda f, of: {"output_sha256": sha256_of(f), "restored_sha256": sha256_of(restored(f, of))},
                  "output_sha256 string, restored_sha256 string", kind)(frames, form)


def text_of(frames: Column) -> Column:
    """Frames as the text they hold."""
    return by_row(lambda f: b"".join(decompressed(data) for _, data in f).decode(), "string", pa.string())(frames)


def drawn(key: Column, number: int, seed: int) -> Column:
    """The ``number``-th 32-bit draw for a key, from 0."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def with_middle_last(docs: DataFrame, into: str = "fim", text_col: str = "text", key_col: str = "doc_id",
                     plain_percent: int = 10, spm_percent: int = 20, seed: int = 1) -> DataFrame:
    """Add struct ``into``: ``n`` code points, ``form``, the two cuts ``first`` and ``second``, and ``frames``."""
    text, key = whole_text(text_col), F.col(key_col)
    n = F.char_length(text).cast("long")
    cuts = [drawn(key, number, seed) % (n + 1) for number in (0, 1)]
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((n == 0) | marked | (drawn(key, 2, seed) % 100 >= 100 - plain_percent), PLAIN) \
        .when(drawn(key, 3, seed) % 100 < spm_percent, SPM).otherwise(PSM)
    plan = free_name(docs.columns, "plan")
    planned = docs.withColumn(plan, F.struct(n.alias("n"), form.alias("form"), F.least(*cuts).alias("first"),
                                             F.greatest(*cuts).alias("second")))
    move = by_row(lambda *row: as_frames(rearranged(*row)), FRAMES, FRAME_LIST)
    frames = move(framed(text), *[F.col(f"{plan}.{c}") for c in ("form", "first", "second")])
    return planned.withColumn(into, F.struct(f"{plan}.*", frames.alias("frames"))).drop(plan)


def rearranged_texts(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents with their texts rearranged and all other columns as they were."""
    fim = free_name(docs.columns, "fim")
    text = F.when(F.col(text_col).isNotNull(), text_of(F.col(f"{fim}.frames")))
    return with_middle_last(docs, into=fim, text_col=text_col, **options).withColumn(text_col, text).drop(fim)


def fill_in_middle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its form and cuts, and digests of the result and of the text restored from it."""
    docs = with_middle_last(read_corpus(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "fim")
    split = F.col("fim.form") != PLAIN
    return docs.withColumn("digests", digests(F.col("fim.frames"), F.col("fim.form"))).select(
        "doc_id", "fim.n", "fim.form", F.when(split, F.col("fim.first")).alias("prefix_chars"),
        F.when(split, F.col("fim.second") - F.col("fim.first")).alias("middle_chars"),
        "digests.output_sha256", "digests.restored_sha256")
