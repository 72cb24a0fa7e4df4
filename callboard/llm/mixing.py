"""Mix sources to target weights by capped water-filling.

Each source gets a share of the mix in proportion to its weight.  A source may
be repeated ``max_epochs`` times at most; what it can't fill is shared among
the others by weight, again and again until none is above its cap.  The shares
come from one pass over the sources in the order in which they fill up.

A source's share is met by whole repetitions of all its documents, and one
more of some: documents are dealt into slices by a seeded hash, and each slice
in turn is taken if it still fits.  No document is cut, and reruns take the
same ones.

The size of a document is its number of words; null texts have none.  Null
sources are one source.  Rows with equal keys are taken together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callboard.llm.text import free_name, read_corpus, word_count
from callboard.operators.joins import fits_broadcast, maybe_broadcast
from callboard.session import checkpoint_root

MAX_EPOCHS = 3.0
SEED = 20_250_301
#: Slices of each source; a share is missed by less than the smallest slice left out.
SLICES = 4096
#: The plan is sent to all tasks for up to so many sources, each of which takes up to 8 KB.
BROADCAST_SOURCES = 10_000


def cycling_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Weights for sources in code-point order, null last, repeating ``weights``.

    ``sources`` has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(weights)
    return sources.select("source", F.get(F.array(*map(F.lit, weights)), place).alias("weight"))


def water_filled(sources: DataFrame, share: float = 1.0, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source with ``source``, ``source_size`` and ``weight``.

    Sources with a low cap for their weight fill up first.  For each source in
    that order, ``level`` is the size per weight that it and the later ones
    would get once all earlier ones are clamped.  It rises as long as sources
    fill up, so its highest value is the level that the others reach.
    """
    cap = F.col("source_size") * max_epochs
    fills_at = F.when(F.col("weight") > 0, cap / F.col("weight")).otherwise(F.lit(float("inf")))
    everything = Window.partitionBy(F.lit(0))
    later = everything.orderBy("fills_at", F.col("source").asc_nulls_first())
    before = later.rowsBetween(Window.unboundedPreceding, -1)
    onwards = later.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = left / F.nullif(F.sum("weight").over(onwards), F.lit(0.0))
    levels = sources.withColumn("fills_at", fills_at).withColumn("level", level)
    common = F.max("level").over(everything)
    target = F.when(F.col("weight") > 0, F.least(cap, F.coalesce(common * F.col("weight"), cap))).otherwise(0.0)
    return levels.withColumn("target", target).drop("fills_at", "level")


def slice_of(key_cols: list[str], seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *map(F.col, key_cols)), F.lit(SLICES)).cast("smallint")


def mixing_plan(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                key_cols: tuple[str, ...] = ("doc_id",), weigh=cycling_weights,
                share: float = 1.0, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """One row per source: ``source_size``, ``target``, and the repetitions that meet it.

    Every document is taken ``epochs`` times, and once more if its slice is in
    ``extra_slices``.
    """
    checkpoint_root(docs.sparkSession)
    slices = docs.select(F.col(source_col).alias("source"), slice_of(list(key_cols), seed).alias("slice"),
                         word_count(F.col(text_col)).alias("size")) \
        .groupBy("source", "slice").agg(F.sum("size").alias("size"))
    sources = slices.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sort_array(F.collect_list(F.struct("slice", "size"))).alias("slices")).checkpoint()
    weights = weigh(sources.select("source")).withColumnRenamed("source", "weighed")
    sizes = sources.select("source", "source_size").join(weights, F.col("source").eqNullSafe(F.col("weighed")))
    targets = water_filled(sizes, share, max_epochs).join(
        sources.select(F.col("source").alias("sliced"), "slices"), F.col("source").eqNullSafe(F.col("sliced")))
    rate = F.round(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), 9)
    epochs = F.coalesce(F.floor(rate), F.lit(0)).cast("int")

    def take(acc: Column, x: Column) -> Column:
        # Empty texts always fit, but a full source may not be repeated again.
        fits = (x["size"] <= acc["left"]) & (epochs < max_epochs)
        return F.struct(F.when(fits, acc["left"] - x["size"]).otherwise(acc["left"]).alias("left"),
                        F.when(fits, F.array_append(acc["taken"], x["slice"])).otherwise(acc["taken"]).alias("taken"))

    rest = F.struct((F.col("target") - epochs * F.col("source_size")).cast("double").alias("left"),
                    F.expr("cast(array() as array<smallint>)").alias("taken"))
    return targets.select("source", "source_size", "target", epochs.alias("epochs"),
                          F.aggregate("slices", rest, take)["taken"].alias("extra_slices"))


def with_copies(docs: DataFrame, into: str = "mix", source_col: str = "source", text_col: str = "text",
                key_cols: tuple[str, ...] = ("doc_id",), seed: int = SEED, **options) -> DataFrame:
    """Add column ``into``: a struct of ``copies``, the document's in the mix, and its source's plan."""
    plan = mixing_plan(docs, source_col, text_col, key_cols, seed=seed, **options)
    name = free_name(docs.columns, "plan_of_source")
    small = fits_broadcast(plan.select("source"), max_rows=BROADCAST_SOURCES)
    plan = maybe_broadcast(plan.select(F.struct("*").alias(name)), small)
    joined = docs.join(plan, F.col(source_col).eqNullSafe(F.col(f"{name}.source")))
    more = F.array_contains(F.col(f"{name}.extra_slices"), slice_of(list(key_cols), seed)).cast("int")
    mix = F.struct((F.col(f"{name}.epochs") + more).alias("copies"),
                   F.col(f"{name}.source_size").alias("source_size"), F.col(f"{name}.target").alias("target"))
    return joined.withColumn(into, mix).drop(name)


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with its columns as they were."""
    name = free_name(docs.columns, "mix")
    counted = with_copies(docs, into=name, **options).where(F.col(f"{name}.copies") > 0)
    copy = free_name(counted.columns, "copy")
    return counted.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(f"{name}.copies")))).select(docs.columns)


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken from it."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text")
    return with_copies(docs).select("doc_id", word_count(F.col("text")).alias("size"), "mix").select(
        "doc_id", "size", "mix.source_size", "mix.target",
        (F.col("size") * F.col("mix.copies")).cast("long").alias("taken"))
