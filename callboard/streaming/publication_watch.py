"""Alerts for interactions that the dashboard doesn't show within an hour of their landing.

Landings and publications arrive as two streams, and either may run ahead.  A
micro-batch of both only updates, for each interaction, when it first landed
and was first published.  These are minima, so the order and split of the
files don't matter, and a micro-batch that runs twice changes nothing.

Alerts are judged after a run has read all files there are, because only then
is a missing publication known to be missing.  They are appended to a table,
each once; a run that follows a failure adds those still missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard import schemas
from callboard.sources.layers import LayeredTable

WAIT = "60 minutes"
_SEEN = "interaction_id STRING, first_landed TIMESTAMP, last_landed TIMESTAMP, first_published TIMESTAMP"
ALERTS_SCHEMA = "interaction_id STRING, first_landed TIMESTAMP, due_at TIMESTAMP"


def _landed_and_published(interactions: DataFrame, log: DataFrame) -> DataFrame:
    """Both inputs in one form.

    Rows without an id can't be awaited, but the time of their landing counts
    as the others' does; they keep it under the empty id.
    """
    none = F.lit(None).cast("timestamp")
    awaited = F.col("interaction_id").isNotNull() & F.col("agent_id").isNotNull()
    landed = interactions.select(
        F.coalesce("interaction_id", F.lit("")).alias("interaction_id"), F.when(awaited, F.col("ingested_at")).alias("first_landed"),
        F.col("ingested_at").alias("last_landed"), none.alias("first_published"))
    published = log.where("interaction_id is not null and published_at is not null").select(
        "interaction_id", none.alias("first_landed"), none.alias("last_landed"), F.col("published_at").alias("first_published"))
    return landed.unionByName(published)


def _per_interaction(rows: DataFrame) -> DataFrame:
    return rows.groupBy("interaction_id").agg(
        F.min("first_landed").alias("first_landed"), F.max("last_landed").alias("last_landed"),
        F.min("first_published").alias("first_published"))


def _overdue(seen: DataFrame, wait: str, until: dt.datetime | None) -> DataFrame:
    judged_until = F.least(seen.agg(F.max("last_landed")).scalar(), F.lit(until).cast("timestamp"))
    rows = seen.withColumn("due_at", F.col("first_landed") + F.expr(f"INTERVAL {wait}"))
    on_time = F.coalesce(F.col("first_published") <= F.col("due_at"), F.lit(False))
    return rows.where((F.col("due_at") <= judged_until) & ~on_time).select("interaction_id", "first_landed", "due_at")


def watch_publications(spark: SparkSession, interactions_path: str, log_path: str, root: str, wait: str = WAIT,
                       until: dt.datetime | None = None, max_files_per_trigger: int = 1000) -> DataFrame:
    """Read what has landed since the last run, append the alerts due by now, and return all alerts.

    ``root`` keeps the checkpoint, the interactions seen and the alerts.  Where
    the publication log arrives later than the interactions, ``until`` names
    the instant up to which it is whole; later ones wait for another run.
    """
    def stream(path, schema):
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)

    root = root.rstrip("/")
    seen = LayeredTable(spark, f"{root}/seen", spark.createDataFrame([], _SEEN).schema, ["interaction_id"])

    def update(batch: DataFrame, epoch_id: int) -> None:
        new = _per_interaction(batch).persist()
        known = seen.read(epoch_id, of=new.select("interaction_id"))
        seen.write(_per_interaction(new.unionByName(known)), epoch_id)
        new.unpersist()

    both = _landed_and_published(stream(interactions_path, schemas.INTERACTIONS_SCHEMA),
                                 stream(log_path, schemas.PUBLISH_LOG_SCHEMA))
    both.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(update) \
        .trigger(availableNow=True).start().awaitTermination()

    alerts = f"{root}/alerts"
    spark.createDataFrame([], ALERTS_SCHEMA).write.mode("ignore").parquet(alerts)
    raised = spark.read.schema(ALERTS_SCHEMA).parquet(alerts)
    _overdue(seen.read(), wait, until).join(raised, "interaction_id", "left_anti").write.mode("append").parquet(alerts)
    return spark.read.schema(ALERTS_SCHEMA).parquet(alerts)
