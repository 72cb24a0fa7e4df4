"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit *i* is set if it is set in over half of the
hashes of the document's word shingles.  Documents whose fingerprints differ in
at most two bits are linked, and linked documents form groups.

Links are found by the generalised pigeonhole principle.  The 64 bits are dealt
into partitions, correlated bits together, and each partition gets a threshold
of its own; two fingerprints within the distance must lie within the threshold
in one partition at least.  A dynamic programme picks the thresholds with the
fewest expected probes and candidates.  Fingerprints that share a probe are
candidates and are compared in full.

Work stays linear in the number of distinct fingerprints.  Copies are merged
first.  A crowded probe, such as one shared by thousands of near copies, is not
paired out: there, fingerprints within two bits are found by the fingerprint
half way between them, which is at most one bit from both.

A text without words has fingerprint zero and is linked like any other.  Null
texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from callboard.llm.components import connected_components
from callboard.llm.text import free_name, read_corpus, whole_text
from callboard.session import checkpoint_root

BITS = 64
MAX_DISTANCE = 2
SHINGLE_WORDS = 3
HASH_SEED = 42
#: A probe shared by more fingerprints than this is resolved by midpoints,
#: which cost each fingerprint this many rows.
CROWDED = BITS + 1
HASHES_AT_ONCE = 65_536


def bits_of(numbers: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per number, lowest bit first."""
    return np.unpackbits(numbers.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprint_of(text: str) -> int:
    """The SimHash of a text, as a signed number.

    On bytes, ``lower`` changes A-Z only and ``split`` cuts at blank, tab, line
    feed, vertical tab, form feed and carriage return.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(min(SHINGLE_WORDS, len(words)))])
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    set_bits = np.zeros(BITS, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        size = min(HASHES_AT_ONCE, n - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(next(shingles)), HASH_SEED)
                              for _ in range(size)), np.uint64, size)
        set_bits += bits_of(hashes).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<i8")[0])


@F.arrow_udf(LongType())
def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array((fingerprint_of(t.as_py() or "") for t in texts), pa.int64())


@dataclass(frozen=True)
class Partition:
    """Bits that are probed together, and how many of them may differ (-1: not probed)."""

    bits: tuple[int, ...]
    threshold: int

    def masks(self) -> list[int]:
        """Bits to compare exactly; values within the threshold agree on one mask at least."""
        whole = sum(1 << b for b in self.bits)
        if self.threshold < 0:
            return []
        if self.threshold == 0:
            return [whole]
        if self.threshold == 1:
            return [whole & ~(1 << b) for b in self.bits]
        return [whole & ~(1 << a) & ~(1 << b) for i, a in enumerate(self.bits) for b in self.bits[:i]]


def group_bits(correlation: np.ndarray, n_groups: int) -> list[list[int]]:
    """Deal bits into groups of nearly equal size, each grown by the bit most correlated with it."""
    left, groups = list(range(BITS)), []
    for g in range(n_groups):
        size = len(left) // (n_groups - g)
        group = [left.pop(0)]
        while len(group) < size:
            group.append(left.pop(int(np.argmax(correlation[np.ix_(group, left)].sum(axis=0)))))
        groups.append(group)
    return groups


def plan_partitions(n: int, together: np.ndarray) -> list[Partition]:
    """Partitions and thresholds with the least expected work per fingerprint.

    ``together[i, j]`` counts the fingerprints with both bits set.  Thresholds
    must add up to ``MAX_DISTANCE - partitions + 1``.
    """
    share = together.diagonal() / max(n, 1)
    spread = np.sqrt(np.outer(share * (1 - share), share * (1 - share)))
    correlation = np.abs(together / max(n, 1) - np.outer(share, share)) / np.maximum(spread, 1e-9)
    best: tuple[float, list[Partition]] = (np.inf, [])
    for n_groups in range(2, MAX_DISTANCE + 3):
        # Cheapest way to spend each sum of thresholds on the groups so far.
        spent: dict[int, tuple[float, list[Partition]]] = {0: (0.0, [])}
        for bits in group_bits(correlation, n_groups):
            differ = np.array([1.0])
            for b in bits:
                p = 2 * share[b] * (1 - share[b])
                differ = np.append(differ * (1 - p), 0) + np.append(0, differ * p)
            options = [Partition(tuple(bits), t) for t in range(-1, MAX_DISTANCE + 1)]
            costs = [len(o.masks()) + n * differ[:o.threshold + 1].sum() for o in options]
            following: dict[int, tuple[float, list[Partition]]] = {}
            for total, (cost, chosen) in spent.items():
                for option, more in zip(options, costs):
                    key = total + option.threshold
                    if cost + more < following.get(key, (np.inf,))[0]:
                        following[key] = (cost + more, [*chosen, option])
            spent = following
        best = min(best, spent[MAX_DISTANCE - n_groups + 1], key=lambda x: x[0])
    return best[1]


def bits_together(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of rows, and a 64 by 64 table of how many have both bits set."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = bits_of(batch.column(0).to_numpy(zero_copy_only=False)).astype(np.float64)
            total += bits.T @ bits
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "n"])

    table = np.zeros((BITS, BITS))
    for i, j, n in fingerprints.mapInArrow(counted, "i long, j long, n double").groupBy("i", "j").sum("n").collect():
        table[i, j] = n
    return fingerprints.count(), table


def signed(number: int) -> int:
    return number - (1 << BITS) if number >> (BITS - 1) else number


def links_between(fingerprints: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints within the distance.

    ``fingerprints`` has one long column, ``fingerprint``, without repeats.
    Fingerprints of a crowded probe may be connected through a third one.
    """
    masks = [m for p in plan_partitions(*bits_together(fingerprints)) for m in p.masks()]
    value = F.col("fingerprint")
    probes = fingerprints.select(value, F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), value.bitwiseAND(F.lit(signed(m))).alias("value"))
        for i, m in enumerate(masks)])).alias("probe"))
    shared = probes.groupBy("probe").agg(F.count("*").alias("n")).where("n > 1")
    candidates = probes.join(shared, "probe").checkpoint()

    def partners(x: Column, later: Column) -> Column:
        near = F.filter(later, lambda y: F.bit_count(x.bitwiseXOR(y)) <= MAX_DISTANCE)
        return F.transform(near, lambda y: F.struct(x.alias("a"), y.alias("b")))

    few = candidates.where(F.col("n") <= CROWDED).groupBy("probe").agg(F.collect_list("fingerprint").alias("all"))
    verified = few.select(F.explode(F.flatten(F.transform(
        "all", lambda x, i: partners(x, F.slice("all", i + 2, F.size("all")))))).alias("link"))

    crowded = candidates.where(F.col("n") > CROWDED).select("fingerprint").distinct()
    near = F.array(value, *[value.bitwiseXOR(F.lit(signed(1 << b))) for b in range(BITS)])
    # At most 65 fingerprints are within one bit of a midpoint.
    met = crowded.select(value, F.explode(near).alias("midpoint")).groupBy("midpoint").agg(
        F.min("fingerprint").alias("a"), F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    through = met.select("a", F.explode("all").alias("b")).where("a != b")
    return verified.select("link.*").union(through).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint``, ``component_id``, ``group_label`` and ``text_hash``.

    ``component_id`` is the smallest id of the document's group, null if no
    document of the group has an id.  Groups may share it if ids repeat;
    ``group_label``, a fingerprint of the group, is its own.  Repeated rows get
    a row each.
    """
    checkpoint_root(docs.sparkSession)
    text = whole_text(text_col)
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(text).alias("fingerprint"),
                         F.xxhash64(text).alias("text_hash")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    labels = connected_components(links_between(distinct.select("fingerprint")))
    labelled = labels.join(distinct, F.col("node") == F.col("fingerprint")).select("node", "label", "first_id")
    smallest = labelled.groupBy(F.col("label").alias("of")).agg(F.min("first_id").alias("component_id"))
    joined = labelled.join(smallest, F.col("label") == F.col("of")).select("node", "label", "component_id")
    groups = distinct.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("print"),
        F.when(F.col("label").isNotNull(), F.col("component_id")).otherwise(F.col("first_id")).alias("component_id"),
        F.coalesce("label", "fingerprint").alias("group_label"))
    return prints.join(groups, F.col("fingerprint") == F.col("print")).select(
        F.col("id").alias(id_col), "fingerprint", "component_id", "group_label", "text_hash")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each group, with its columns as they were.

    Rows without an id can't be told apart, and all stay.  If several rows of a
    group have its smallest id, the text with the smallest hash stays, once.
    """
    groups = near_duplicate_groups(docs.select(id_col, text_col), id_col, text_col) \
        .where(F.col(id_col) == F.col("component_id"))
    kept = groups.groupBy("group_label", F.col(id_col).alias("kept_id")).agg(
        F.min("text_hash").alias("kept_hash"), F.count("*").alias("n_rows")).checkpoint()
    key, repeats = free_name(docs.columns, "text_hash"), free_name(docs.columns, "n_rows")
    found = kept.select(F.struct("kept_id", "kept_hash").alias(key), F.col("n_rows").alias(repeats))
    own = F.struct(F.col(id_col).alias("kept_id"), F.xxhash64(whole_text(text_col)).alias("kept_hash"))
    chosen = docs.where(F.col(id_col).isNotNull()).withColumn(key, own).join(found, key)
    single = chosen.where(F.col(repeats) == 1)
    if not kept.where("n_rows > 1").isEmpty():
        single = single.union(chosen.where(F.col(repeats) > 1).dropDuplicates([key]))
    return single.select(docs.columns).union(docs.where(F.col(id_col).isNull()))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its fingerprint in hexadecimal and the smallest id of its group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
