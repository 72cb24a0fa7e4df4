"""A Merkle manifest: one digest for a whole dataset, and a witness for each document.

Documents are leaves.  Those of one partition follow each other by key; two
neighbours at a time are hashed to a node, and so on until one node is left,
the partition's ``subroot``.  The subroots, in the order of their partitions,
give the ``root`` in the same way.  A last node without a neighbour is hashed
alone.

A witness lists the siblings on the way from a leaf to the root.  It comes from
appending leaves in order: each open subtree keeps the partial witnesses of its
leaves, and the completion of its sibling adds one more sibling to all of them.
Only ``BLOCK`` aligned leaves are appended in one task.  The roots of these
blocks are appended in turn, in blocks of their own, so neither a large
partition nor many partitions gather anywhere.

Null keys come first, equal keys are ordered by their leaves, and repeated rows
are leaves of their own.  The null partition is the first one.  An empty table
has no rows and no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callboard.llm.text import free_name, read_corpus
from callboard.operators.joins import fits_broadcast, maybe_broadcast
from callboard.operators.ranking import positions_within_groups
from callboard.session import new_run_dir

#: Leaves appended in one task; a power of two.
BLOCK = 4096
#: A sibling to the left, one to the right, or neither where a node is hashed alone.
STEP = pa.struct([("left", pa.string()), ("right", pa.string())])
WITNESS = "array<struct<left:string,right:string>>"


def field(value: Column) -> Column:
    """A value with its length before it, so that no two rows spell the same."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_of(*values: Column) -> Column:
    """The leaf of a row with these values."""
    return F.sha2(F.concat(*map(field, values)), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(
        F.concat(F.coalesce(step["left"], F.lit("")), node, F.coalesce(step["right"], F.lit(""))), 256))


def siblings(witness: Column) -> Column:
    """The siblings of a witness as one text, from the leaf upwards."""
    return F.array_join(F.transform(witness, lambda step: F.coalesce(step["left"], step["right"], F.lit(""))), "")


def appended(nodes: list[str], levels: int) -> tuple[str, list[list[dict]]]:
    """Append nodes one by one; return their common root and their witnesses.

    Full subtrees stay open until their sibling is complete.  At the end the
    open ones are closed from the smallest up, until one is left that is at
    least ``levels`` high.
    """
    witnesses: list[list[dict]] = [[] for _ in nodes]
    open_subtrees: list[tuple[int, int, str]] = []  # height, first node, root

    def extend(first: int, end: int, **sibling: str) -> None:
        step = {"left": None, "right": None} | sibling
        for witness in witnesses[first:end]:
            witness.append(step)

    def add(height: int, first: int, root: str, end: int) -> None:
        while open_subtrees and open_subtrees[-1][0] == height:
            _, start, left = open_subtrees.pop()
            extend(start, first, right=root)
            extend(first, end, left=left)
            height, first, root = height + 1, start, hashlib.sha256((left + root).encode()).hexdigest()
        open_subtrees.append((height, first, root))

    for i, node in enumerate(nodes):
        add(0, i, node, i + 1)
    while len(open_subtrees) > 1 or open_subtrees[0][0] < levels:
        height, first, root = open_subtrees.pop()
        extend(first, len(nodes))
        add(height + 1, first, hashlib.sha256(root.encode()).hexdigest(), len(nodes))
    return open_subtrees[0][2], witnesses


def append_blocks(nodes: DataFrame, groups: Sequence[str], order: Sequence[str], block: int) -> DataFrame:
    """Append the nodes of each group in aligned blocks, and store them with ``block``, ``witness`` and ``root``.

    Within a group, nodes follow each other by ``order`` and then by themselves.
    """
    levels = block.bit_length() - 1
    placed = positions_within_groups(nodes, groups, [F.col(c).asc_nulls_first() for c in [*order, "node"]],
                                     position_col="place", group_size_col="n_nodes")
    kinds = StructType(nodes.schema.fields + StructType.fromDDL(f"block long, witness {WITNESS}, root string").fields)

    def append_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        root, witnesses = appended(rows["node"].to_pylist(), levels if rows["n_nodes"][0].as_py() > block else 0)
        return rows.append_column("witness", pa.array(witnesses, pa.list_(STEP))) \
            .append_column("root", pa.array([root] * len(rows), pa.string())).select(kinds.names)

    path = new_run_dir(nodes.sparkSession, "merkle") + "/blocks"
    placed.withColumn("block", F.floor((F.col("place") - 1) / block)) \
        .groupBy(*groups, "block").applyInArrow(append_block, kinds).write.parquet(path)
    return nodes.sparkSession.read.schema(kinds).parquet(path)


def block_roots(blocks: DataFrame, groups: Sequence[str], *carried: str) -> DataFrame:
    """The root of each block, as the ``nth`` node of the next tree."""
    return blocks.groupBy(*groups, F.col("block").alias("nth")).agg(F.first("root").alias("node"), *[F.first(c).alias(c) for c in carried])


def with_paths(blocks: DataFrame, above: DataFrame, groups: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Continue the witnesses of leaves with those of their blocks."""
    above = above.select(*groups, F.col("nth").alias("block"), F.col("witness").alias("further"), F.col("root").alias("top"),
                         *[c for c in columns if c in above.columns and c not in blocks.columns])
    return blocks.join(maybe_broadcast(above, fits_broadcast(above.select("top", F.to_json("further")))),
                       [*groups, "block"]).withColumn("witness", F.concat("witness", "further")) \
        .withColumn("root", F.col("top")).select(*columns)


def trees(nodes: DataFrame, groups: Sequence[str], order: Sequence[str], block: int = BLOCK) -> DataFrame:
    """Add each node's ``witness`` within its group, and the group's ``root``."""
    blocks = append_blocks(nodes, groups, order, block)
    columns = [*nodes.columns, "witness", "root"]
    if not blocks.agg(F.max("block")).first()[0]:
        return blocks.select(*columns)
    return with_paths(blocks, trees(block_roots(blocks, groups), groups, ["nth"], block), groups, columns)


def manifest(leaves: DataFrame, key_col: str = "doc_id", partition_col: str = "lang", leaf_col: str = "leaf",
             block: int = BLOCK) -> DataFrame:
    """Add ``subroot``, ``root`` and ``witness`` to rows that have a leaf.

    All other columns are kept, so leave out the texts.
    """
    nodes = leaves.select(field(F.col(partition_col)).alias("part"), F.col(partition_col).alias("part_value"),
                          F.col(key_col).alias("key"), F.col(leaf_col).alias("node"), F.struct("*").alias("row"))
    blocks = append_blocks(nodes, ["part"], ["key"], block)
    parts = trees(block_roots(blocks, ["part"], "part_value"), ["part"], ["nth"], block)
    subroots = parts.groupBy("part").agg(F.first("part_value").alias("part_value"), F.first("root").alias("node"))
    top = trees(subroots, [], ["part_value"], block).select(
        "part", F.col("node").alias("subroot"), F.col("witness").alias("last"), F.col("root").alias("top"))
    above = parts.join(top, "part").select("part", "nth", F.concat("witness", "last").alias("witness"),
                                           "subroot", F.col("top").alias("root"))
    found = with_paths(blocks, above, ["part"], ["row", "subroot", "root", "witness"])
    return found.select("row.*", *[F.col(c).alias(free_name(leaves.columns, c)) for c in ("subroot", "root", "witness")])


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its leaf and proof, and whether the row still proves to be in the dataset.

    To show that changes are found, about a seventh of the rows claim one
    character more than they have.
    """
    docs = read_corpus(spark, data_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    more = F.col("n_chars") + changed.cast("int")
    leaves = docs.select("doc_id", "lang", *[
        leaf_of(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")).alias(name)
        for name, n_chars in (("leaf", F.col("n_chars")), ("claimed", more))])
    proven = manifest(leaves).withColumn("folded_root", folded(F.col("claimed"), F.col("witness")))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("witness")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
