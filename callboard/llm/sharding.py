"""Divide documents into shards of nearly equal bytes with a k-d tree.

The tree splits the documents at a weighted median along the widest of their
metadata dimensions, and each part again, until every part is one shard.  So a
shard holds documents that are alike in age and length, and readers that ask
for a range can skip shards.

Equal texts share a place in the tree and stay together.  Only a group of
copies that is large against a shard is divided, into many pieces, so that
shards stay equal.  Medians come from counts of bytes in narrow ranges, which
are narrowed further around the median; documents themselves are never sorted
or gathered.

The size of a document is its number of UTF-8 bytes plus one; null texts have
size one.  Null dimensions count as the smallest value.  Repeated rows get a
slot each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callboard.llm.text import read_corpus, whole_text
from callboard.session import checkpoint_root

#: Ranges that a part is counted in at once.
RANGES = 1024
#: A part is split within this share of its bytes.
TOLERANCE = 0.001
#: Groups of copies above this share of a shard are divided.
PIECE_SHARE = 0.005
PLACE_BITS = 30


@dataclass
class Part:
    """A part of the tree: its rows, the shards it is to fill, and its bytes."""

    rows: Column
    first: int
    last: int

    @property
    def n_shards(self) -> int:
        return self.last - self.first + 1


def part_column(parts: list[Part]) -> Column:
    """Number of the part that a row belongs to; null for parts not listed."""
    return F.coalesce(*[F.when(p.rows, F.lit(i)) for i, p in enumerate(parts)])


def weighted_cuts(pieces: DataFrame, parts: list[Part], axes: list[str], ranges: list[tuple[int, int]],
                  totals: list[float]) -> list[int]:
    """For each part, the last place along its axis that goes to the lower side."""
    below, bounds, cuts = [0.0] * len(parts), list(ranges), [None] * len(parts)
    while None in cuts:
        open_parts = [i for i, cut in enumerate(cuts) if cut is None]
        widths = {i: (bounds[i][1] - bounds[i][0]) // RANGES + 1 for i in open_parts}
        counted = [F.when(parts[i].rows & F.col(axes[i]).between(*bounds[i]),
                          F.struct(F.lit(i).alias("part"),
                                   F.floor((F.col(axes[i]) - bounds[i][0]) / widths[i]).alias("range")))
                   for i in open_parts]
        sums = pieces.groupBy(F.coalesce(*counted).alias("at")).agg(F.sum("bytes")).where("at is not null").collect()
        for i in open_parts:
            wanted = totals[i] * (parts[i].n_shards // 2) / parts[i].n_shards
            low, high = bounds[i]
            for (_, number), size in sorted(row for row in sums if row[0][0] == i):
                if below[i] + size >= wanted:
                    start = low + number * widths[i]
                    end = min(start + widths[i] - 1, high)
                    over, under = below[i] + size - wanted, wanted - below[i]
                    if start == end or min(over, under) <= TOLERANCE * totals[i]:
                        cuts[i] = end if over <= under else start - 1
                    bounds[i] = (start, end)
                    break
                below[i] += size
            else:
                cuts[i] = high
    return cuts


def tree_leaves(pieces: DataFrame, axes: list[str], n_shards: int) -> Column:
    """The shard of each piece: an expression over its places along the axes."""
    parts, leaves = [Part(F.lit(True), 0, n_shards - 1)], []
    while parts:
        leaves += [p for p in parts if p.n_shards == 1]
        parts = [p for p in parts if p.n_shards > 1]
        found = {row["part"]: row for row in pieces.groupBy(part_column(parts).alias("part")).agg(
            F.sum("bytes").alias("bytes"),
            *[f(a).alias(f"{name}_{a}") for a in axes for name, f in (("low", F.min), ("high", F.max))])
            .where("part is not null").collect()} if parts else {}
        leaves += [p for i, p in enumerate(parts) if i not in found]
        rows = [found[i] for i in sorted(found)]
        parts = [parts[i] for i in sorted(found)]
        widest = [max(axes, key=lambda a: row[f"high_{a}"] - row[f"low_{a}"]) for row in rows]
        ranges = [(row[f"low_{a}"], row[f"high_{a}"]) for row, a in zip(rows, widest)]
        cuts = weighted_cuts(pieces, parts, widest, ranges, [float(row["bytes"]) for row in rows])
        split = []
        for part, axis, cut in zip(parts, widest, cuts):
            middle = part.first + part.n_shards // 2
            split.append(Part(part.rows & (F.col(axis) <= cut), part.first, middle - 1))
            split.append(Part(part.rows & (F.col(axis) > cut), middle, part.last))
        parts = split
    return F.coalesce(*[F.when(p.rows, F.lit(p.first)) for p in leaves])


def sharded(docs: DataFrame, n_shards: int = 8, id_col: str = "doc_id", text_col: str = "text",
            dimensions: tuple[str, ...] = ("doc_id", "n_chars")) -> DataFrame:
    """One row per document: ``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``dimensions`` are numeric columns.  Slots number a shard's documents from 0
    without gaps.
    """
    checkpoint_root(docs.sparkSession)
    text = whole_text(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        F.monotonically_increasing_id().alias("row"),
        *[F.col(d).cast("double").alias(f"value_{i}") for i, d in enumerate(dimensions)]).checkpoint()

    # One place in the tree for all copies of a text.
    places = [f"value_{i}" for i in range(len(dimensions))]
    groups = rows.groupBy("text_hash", "text_crc32", "size").agg(
        F.sum("size").alias("bytes"), *[F.min(p).alias(p) for p in places]).checkpoint()
    whole = groups.agg(F.sum("bytes").alias("bytes"),
                       *[f(p).alias(f"{name}_{p}") for p in places for name, f in (("low", F.min), ("high", F.max))]).first()
    most = max(1.0, (whole["bytes"] or 0) / n_shards * PIECE_SHARE)
    n_pieces = F.when(F.col("bytes") > F.greatest(F.col("size"), F.lit(most)),
                      F.least(F.ceil(F.col("bytes") / most), F.ceil(F.col("bytes") / F.col("size")))).otherwise(1)
    spread = F.shiftrightunsigned(F.xxhash64("text_hash", "piece"), 64 - PLACE_BITS)

    def place(p: str) -> Column:
        """Where a value lies between the extremes, as a whole number; ties are spread by a hash."""
        low, high = whole[f"low_{p}"] or 0.0, whole[f"high_{p}"] or 0.0
        scaled = (F.coalesce(F.col(p), F.lit(low)) - low) / ((high - low) or 1.0) * ((1 << PLACE_BITS) - 1)
        return F.shiftleft(F.floor(scaled), PLACE_BITS).bitwiseOR(spread).alias(p)

    pieces = groups.withColumn("n_pieces", n_pieces.cast("int")) \
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1))) \
        .select("text_hash", "text_crc32", "size", "piece", (F.col("bytes") / F.col("n_pieces")).alias("bytes"),
                *map(place, places)).checkpoint()
    shards = pieces.withColumn("shard", tree_leaves(pieces, places, n_shards)) \
        .groupBy("text_hash", "text_crc32", "size") \
        .agg(F.sort_array(F.collect_list(F.struct("piece", "shard"))).alias("shards"))
    own = F.get("shards", F.pmod(F.xxhash64("row"), F.size("shards")).cast("int"))["shard"]
    dealt = rows.join(shards, ["text_hash", "text_crc32", "size"]).select(
        "id", "size", "text_crc32", own.alias("shard"), "row",
        F.shiftright("row", 33).alias("input_part")).checkpoint()

    # Slots follow the parts in which the input was read, which have a bounded size.
    before = F.sum("n").over(Window.partitionBy("of_shard").orderBy("of_part")) - F.col("n")
    offsets = dealt.groupBy(F.col("shard").alias("of_shard"), F.col("input_part").alias("of_part")) \
        .agg(F.count("*").alias("n")).select("of_shard", "of_part", before.alias("before"))
    in_part = F.row_number().over(Window.partitionBy("shard", "input_part").orderBy("row")) - 1
    return dealt.withColumn("place", in_part).join(
        offsets, (F.col("shard") == F.col("of_shard")) & (F.col("input_part") == F.col("of_part"))).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    return sharded(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                F.lit(None).cast("int").alias("grown_shard"))
