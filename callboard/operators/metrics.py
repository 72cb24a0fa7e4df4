"""Dashboard health metrics over the publication log and the raw landing.

* latency    = ``published_at - end_time`` per team;
* freshness  = ``published_at - ingested_at`` per team;
* throughput = rows and processing seconds per dashboard batch;
* integrity  = % complete and % consistent raw rows per landing batch.

Time differences are exact microsecond counts; means are computed from exact
integer sums, so results do not depend on row order.  Replayed log rows
(exact copies) count once: they are collapsed by a map-side aggregate first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.expressions import micros_between, sum_as_double, utc_date
from callboard.operators.joins import maybe_broadcast


def published_rows(publish_log: DataFrame) -> DataFrame:
    """Distinct log rows that did become visible (non-NULL ``published_at``)."""
    return publish_log.where(F.col("published_at").isNotNull()).distinct()


def _mean_seconds(micros: Column) -> Column:
    return F.try_divide(sum_as_double(micros), F.count(micros).cast("double")) / F.lit(1e6)


def _max_seconds(micros: Column) -> Column:
    return F.max(micros) / F.lit(1e6)


def dashboard_latency(publish_log: DataFrame) -> DataFrame:
    rows = published_rows(publish_log).select(
        "team", micros_between("end_time", "published_at").alias("lat"))
    return rows.groupBy("team").agg(
        F.count(F.lit(1)).alias("published_rows"),
        _mean_seconds(F.col("lat")).alias("avg_latency_s"),
        _max_seconds(F.col("lat")).alias("max_latency_s"),
        F.count_if(F.col("lat") < 0).alias("negative_rows"))


def data_freshness(publish_log: DataFrame) -> DataFrame:
    rows = published_rows(publish_log).select(
        "team", micros_between("ingested_at", "published_at").alias("fresh"))
    return rows.groupBy("team").agg(
        F.count(F.lit(1)).alias("published_rows"),
        _mean_seconds(F.col("fresh")).alias("avg_freshness_s"),
        _max_seconds(F.col("fresh")).alias("max_freshness_s"))


def batch_throughput(publish_log: DataFrame) -> DataFrame:
    per_batch = published_rows(publish_log).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("published_rows"),
        (micros_between(F.min("batch_started_at"), F.max("published_at")) / F.lit(1e6))
        .alias("processing_s"))
    rate = F.when(F.col("processing_s") > 0,
                  F.col("published_rows") / F.col("processing_s"))
    return per_batch.withColumn("rows_per_s", rate)


def data_integrity(interactions: DataFrame, clean_agents: DataFrame,
                   broadcast_agents: bool = True) -> DataFrame:
    """Per landing batch: % of raw rows complete and % consistent.

    Complete: both ids and both times present.  Consistent: agent on the clean
    roster (exact id), end not before start, and the interaction id present in
    exactly one row of its batch.  Rows are first counted per
    ``(batch_id, interaction_id)`` with a map-side aggregate, which both finds
    the unique ids and collapses hot groups of copies.
    """
    roster = clean_agents.select("agent_id").distinct().withColumn("__known", F.lit(True))
    rows = interactions.join(maybe_broadcast(roster, broadcast_agents), "agent_id", "left")
    complete = (F.col("interaction_id").isNotNull() & F.col("agent_id").isNotNull()
                & F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    base_ok = (F.coalesce(F.col("__known"), F.lit(False))
               & F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
               & (F.col("end_time") >= F.col("start_time"))
               & F.col("interaction_id").isNotNull())
    per_id = rows.groupBy("batch_id", "interaction_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(complete).alias("complete"),
        F.count_if(base_ok).alias("base_ok"))
    return integrity_from_id_counts(per_id)


def integrity_from_id_counts(per_id: DataFrame) -> DataFrame:
    """Finish :func:`data_integrity` from per-(batch, id) partial counts."""
    consistent = F.when(F.col("interaction_id").isNotNull() & (F.col("n") == 1),
                        F.col("base_ok")).otherwise(F.lit(0))
    per_batch = per_id.groupBy("batch_id").agg(
        F.sum("n").alias("raw_rows"),
        F.sum("complete").alias("complete_rows"),
        F.sum(consistent).alias("consistent_rows"))
    return per_batch.select(
        "batch_id", F.col("raw_rows").cast("long").alias("raw_rows"),
        (F.lit(100.0) * F.col("complete_rows") / F.col("raw_rows")).alias("complete_pct"),
        (F.lit(100.0) * F.col("consistent_rows") / F.col("raw_rows")).alias("consistent_pct"))


def late_arrivals(clean: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per UTC end date: ended rows, rows landed over an hour late, worst delay."""
    rows = clean.where(F.col("end_time").isNotNull()).select(
        utc_date("end_time").alias("end_date"),
        micros_between("end_time", "ingested_at").alias("delay"))
    return rows.groupBy("end_date").agg(
        F.count(F.lit(1)).alias("ended_rows"),
        F.count_if(F.col("delay") > F.lit(late_after_s * 1_000_000)).alias("late_rows"),
        (F.max("delay") / F.lit(1e6)).alias("max_delay_s"))


def publish_backlog(clean: DataFrame, publish_log: DataFrame) -> DataFrame:
    """Clean interactions never published successfully, with failed attempts.

    Only the failed log rows are de-duplicated on whole rows; successful
    publications are reduced to their distinct ids, so the shuffles carry one
    column of the log rather than all of it.
    """
    published_ids = (publish_log.where(F.col("published_at").isNotNull())
                     .select("interaction_id").distinct())
    failures = (publish_log.where(F.col("published_at").isNull()).distinct()
                .groupBy("interaction_id").agg(F.count(F.lit(1)).alias("failed_attempts")))
    pending = clean.select("interaction_id", "agent_id", "batch_id", "ingested_at") \
        .join(published_ids, "interaction_id", "left_anti")
    return (pending.join(failures, "interaction_id", "left")
            .select("interaction_id", "agent_id", "batch_id", "ingested_at",
                    F.coalesce(F.col("failed_attempts"), F.lit(0)).cast("long")
                    .alias("failed_attempts")))


def stale_publications(clean: DataFrame, publish_log: DataFrame) -> DataFrame:
    """Clean interactions whose latest publication shows another agent or end time.

    If several log rows share the latest time, one that agrees is enough.
    """
    log = publish_log.where(F.col("published_at").isNotNull()).select(
        "interaction_id", "published_at", F.col("agent_id").alias("shown_agent"), F.col("end_time").alias("shown_end"))
    agrees = F.col("shown_agent").eqNullSafe(F.col("agent_id")) & F.col("shown_end").eqNullSafe(F.col("end_time"))
    shown = clean.select("interaction_id", "agent_id", "end_time").join(log, "interaction_id") \
        .groupBy("interaction_id", "agent_id", "end_time") \
        .agg(F.max(F.struct("published_at", agrees.alias("agrees"))).alias("latest"))
    return shown.where("not latest.agrees").select(
        "interaction_id", "agent_id", "end_time", F.col("latest.published_at").alias("shown_since"))
