"""Exact top-k search by inner product, term at a time.

A vector is a sparse row: its dimensions are terms, its components their
weights.  A block of candidates is turned into postings, which list for each
term the candidates that have it and their weights.  Each query goes through
its terms and adds their weighted postings to a dense array of scores, one per
candidate.  Every query meets every candidate, so results are exact.

Queries and candidates are both cut into blocks of bounded size; each pair of
blocks is one task's work and yields k candidates per query, which are merged.

Weights are whole numbers, ``floor(scale * component)``, and scores have 64
bits.  Vectors that are null or hold a null or non-finite component take no
part, nor do rows without an id.  A query never finds rows with its own id; an
id that repeats is asked once.  Vectors of different lengths share their first
dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callboard.llm.text import read_corpus

SCALE = 1024
TOP = 10
QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 16_384
#: Scores held at once by a task: 32 MB.
SCORES = 1 << 22


def weight_rows(vectors: pa.ChunkedArray) -> np.ndarray:
    """Whole-number weights, one row per vector; shorter vectors end in zeros."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(lists), max(lengths, default=0)), np.int64)
    filled = np.arange(rows.shape[1]) < lengths[:, None]
    rows[filled] = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return rows


def postings_of(candidates: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per term: the candidates that have it, and their weights."""
    return [(found := np.flatnonzero(column), column[found]) for column in candidates.T]


def scores_of(queries: np.ndarray, postings: list[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
    """Scores of some queries (rows) for all ``n`` candidates of a block (columns)."""
    scores = np.zeros((len(queries), n), np.int64)
    for term, (found, weights) in zip(queries.T, postings):
        having = np.flatnonzero(term)
        if len(having) == len(queries) and len(found) == n:
            scores += np.multiply.outer(term, weights)
        else:
            scores[np.ix_(having, found)] += np.multiply.outer(term[having], weights)
    return scores


def best_of(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal ones the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.append(above, np.flatnonzero(scores == least)[:k - len(above)])


def search_block(queries: pa.Table, candidates: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query of a block: its id, and the ids and scores of the block's best candidates."""
    candidates = candidates.sort_by("vec")
    ids, rows = candidates.column("vec").to_numpy(), weight_rows(candidates.column("weights"))
    asked, postings = weight_rows(queries.column("weights")), postings_of(rows)
    at_once = max(1, SCORES // max(1, len(ids)))
    for start in range(0, len(asked), at_once):
        scores = scores_of(asked[start:start + at_once], postings, len(ids))
        for query, row in zip(queries.column("vec").to_numpy()[start:start + at_once], scores):
            others = np.flatnonzero(ids != query) if query in ids else slice(None)
            best = best_of(row[others], TOP)
            yield query, ids[others][best], row[others][best]


def search_blocks(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    found = list(search_block(queries, candidates)) if len(queries) and len(candidates) else []
    sizes = [len(ids) for _, ids, _ in found]
    none = np.empty(0, np.int64)
    return pa.table({
        "query_id": np.repeat(np.array([q for q, _, _ in found], np.int64), sizes),
        "vec_id": np.concatenate([none, *[ids for _, ids, _ in found]]),
        "score": np.concatenate([none, *[scores for _, _, scores in found]])})


def top_matches(vectors: DataFrame, is_query: Column, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """The ten best matches of each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Equal scores go to the smaller id.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    rows = usable.select(F.col(id_col).cast("long").alias("vec"), F.col(vector_col).alias("weights"),
                         F.coalesce(is_query, F.lit(False)).alias("asks"))
    queries = rows.where("asks").dropDuplicates(["vec"])
    n_rows, n_queries = rows.count(), queries.count()
    candidate_blocks, query_blocks = n_rows // CANDIDATE_BLOCK + 1, n_queries // QUERY_BLOCK + 1

    def dealt(df: DataFrame, own: int, other: int, own_name: str, other_name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec", "weights"), F.lit(own)).cast("int")
        return df.select("vec", "weights", block.alias(own_name),
                         F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(other_name))

    asked = dealt(queries, query_blocks, candidate_blocks, "query_block", "candidate_block")
    held = dealt(rows, candidate_blocks, query_blocks, "candidate_block", "query_block")
    keys = ["query_block", "candidate_block"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(
        search_blocks, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= TOP) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best matches, among all embeddings, of every hundredth one."""
    return top_matches(read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
