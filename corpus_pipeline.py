"""Prepare a document table for training a language model.

Texts that fail the quality rules go, one document of each group of near
duplicates stays, personal data is masked, sources are mixed to their target
weights, and the rest is tokenized.  Each stage is written as Parquet and read
again by the next, so a lost executor costs no earlier stage.

    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, "/data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm.byte_bpe import encode_and_check, rank_path, read_ranks
from callboard.llm.mixing import mixed
from callboard.llm.personal_data import mask_personal_data
from callboard.llm.quality_rules import keep_good
from callboard.llm.simhash import keep_one_of_each_group
from callboard.llm.text import free_name, read_corpus
from callboard.session import new_run_dir


def with_length(docs: DataFrame) -> DataFrame:
    """Set ``n_chars``, where there is one, to the length of the changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with marks in place of personal data."""
    return with_length(mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights."""
    return mixed(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with ``token_ids``, their number, and whether they decode to the same text."""
    both = free_name(docs.columns, "encoded")
    encoded = docs.withColumn(both, encode_and_check(F.col("text"), read_ranks(rank_path())))
    return encoded.select(
        *docs.columns, F.col(f"{both}.token_ids").alias(free_name(docs.columns, "token_ids")),
        F.size(f"{both}.token_ids").cast("long").alias(free_name(docs.columns, "n_tokens")),
        F.col(f"{both}.decodes").alias(free_name(docs.columns, "decodes")))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_people),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
