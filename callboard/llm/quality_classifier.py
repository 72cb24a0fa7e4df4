"""Score texts for quality with a regularised quadratic discriminant.

Each class of labelled texts is described by the mean and covariance of
transformed text statistics.  Covariances are shrunk towards their common
diagonal, which keeps them invertible for statistics that hardly vary.  A
text's score is the share of the good class in the two densities; it comes
from the difference of squared Mahalanobis distances, computed with Cholesky
factors that are prepared once.

Fitting needs only counts, sums and products, which tasks add up; all labelled
texts outside the held-out fifth take part.  Null texts count as empty, labels
other than 0 and 1 are passed over, and a class without texts makes every
score the share of the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from callboard.llm.quality_rules import STOP_WORDS
from callboard.llm.text import read_corpus
from callboard.session import checkpoint_root

#: Weight of the common diagonal in each class covariance.
SHRINKAGE = 0.1
ACCEPT_FROM = 0.3
FOLDS = 5
STATISTICS = ["words", "word_length", "stop_words", "distinct_words", "repeats", "upper", "digits", "symbols",
              "exclamations", "lines"]

STOPS = frozenset(w.encode() for w in STOP_WORDS)
UPPER, DIGIT = np.zeros(256, bool), np.zeros(256, bool)
UPPER[ord("A"):ord("Z") + 1] = True
DIGIT[ord("0"):ord("9") + 1] = True
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>{}[]=+~^_\\/@"))


def statistics_of(text: str) -> list[float]:
    """Transformed statistics of one text, in the order of ``STATISTICS``.

    Counts go through a logarithm and shares through a square root, which
    brings skewed ones closer to a normal distribution.
    """
    data = text.encode()
    words = data.split()
    n = max(1, len(words))
    bytes_seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n_bytes = max(1, len(data))
    plain = [w.rstrip(b".,;:!?").lower() for w in words]
    counts = [len(words), bytes_seen.sum() / n]
    shares = [sum(w in STOPS for w in plain) / n, len(set(plain)) / n, sum(map(eq, plain, plain[1:])) / n,
              bytes_seen[UPPER].sum() / n_bytes, bytes_seen[DIGIT].sum() / n_bytes,
              min(1.0, bytes_seen[SYMBOL].sum() / n), min(1.0, bytes_seen[ord("!")] / n), bytes_seen[ord("\n")] / n_bytes]
    return [*np.log1p(counts), *np.sqrt(shares)]


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array((statistics_of(t.as_py() or "") for t in texts), pa.list_(pa.float64()))


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and log weights of the classes 0 and 1."""

    means: tuple[np.ndarray, np.ndarray]
    whiteners: tuple[np.ndarray, np.ndarray]
    log_weights: tuple[float, float]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        bad, good = (w - 0.5 * (((rows - m) @ white.T) ** 2).sum(axis=1)
                     for m, white, w in zip(self.means, self.whiteners, self.log_weights))
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def fit(labelled: DataFrame) -> Discriminant:
    """Fit to ``statistics`` and ``label`` (0 or 1)."""
    size = len(STATISTICS) + 1

    def added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((2, size, size))
        for batch in batches:
            rows = np.array(batch.column("statistics").to_pylist()).reshape(-1, size - 1)
            rows = np.hstack([np.ones((len(rows), 1)), rows])
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for c in (0, 1):
                products[c] += rows[labels == c].T @ rows[labels == c]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(products.size)), pa.array(products.ravel())], ["entry", "total"])

    products = np.zeros(2 * size * size)
    sums = labelled.select("statistics", F.col("label").cast("int").alias("label")) \
        .mapInArrow(added_up, "entry long, total double").groupBy("entry").sum("total")
    for entry, total in sums.collect():
        products[entry] = total
    products = products.reshape(2, size, size)
    counts = np.maximum(products[:, 0, 0], 1e-9)
    means = products[:, 0, 1:] / counts[:, None]
    spreads = products[:, 1:, 1:] / counts[:, None, None] - np.einsum("ci,cj->cij", means, means)
    common = np.maximum(np.einsum("c,cii->i", counts, spreads) / counts.sum(), 1e-6)
    whiteners, log_weights = [], []
    for count, spread in zip(counts, spreads):
        factor = np.linalg.cholesky((1 - SHRINKAGE) * spread + SHRINKAGE * np.diag(common))
        whiteners.append(np.linalg.inv(factor))
        log_weights.append(float(np.log(count / counts.sum()) - np.log(np.diag(factor)).sum()))
    return Discriminant(tuple(means), tuple(whiteners), tuple(log_weights))


def score(statistics: Column, model: Discriminant) -> Column:
    """Probability that a text is good, from its statistics."""
    @F.arrow_udf(DoubleType())
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield pa.array(model.scores(np.array(rows.to_pylist()).reshape(-1, len(STATISTICS))))

    return scored(statistics)


def is_held_out(id_col: Column) -> Column:
    """Whether a row belongs to the fifth that is never learned from."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit(""))) % FOLDS == 0


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    ``labels`` has ``doc_id`` and ``quality``.
    """
    checkpoint_root(docs.sparkSession)
    measured = docs.select("doc_id", text_statistics("text").alias("statistics")).checkpoint()
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("labelled"), F.col("quality").alias("label"))
    learned = measured.where(~is_held_out(F.col("doc_id"))).join(known, F.col("doc_id") == F.col("labelled"))
    scores = measured.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                             score(F.col("statistics"), fit(learned)).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return scored_documents(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))
