"""Live dashboard-health monitors.

Both judge a landing batch on all of its rows.  Every micro-batch lands its
rows in a durable store, in folders of one or more landing batches, and
computes anew only the folders that it touched, reading just those.  Rows
arrive roughly in landing order, so a refresh costs the size of the current
hour or two, not of the history, and the streams keep no state.

* :func:`start_latency_monitor` -- latency and freshness per team over the
  publication log.  Each landing batch and team has its sums, taken over
  distinct rows; a replay, however late, replaces them with the same sums.
* :func:`start_integrity_monitor` -- integrity percentages per landing batch
  of raw interactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from callboard import schemas
from callboard.functions.expressions import micros_between
from callboard.operators.joins import fits_broadcast
from callboard.operators.metrics import data_integrity
from callboard.sources.layers import LayeredTable

#: Integrity recomputes whole landing hours, so it refreshes less often.
INTEGRITY_REFRESH = "5 minutes"
LATENCY_REFRESH = "10 seconds"


def land_by_batch(rows: DataFrame, store_path: str, epoch_id: int, per_folder: int = 1) -> list[int]:
    """Store the rows of a micro-batch by landing batch, and name the folders it touched.

    A folder holds ``per_folder`` successive landing batches and is named after
    the first.  Each epoch writes its own sub-folders, so a replayed epoch
    replaces exactly what it wrote before.  Rows are gathered by folder first,
    so the number of files follows the folders and not the tasks.
    """
    place = F.pmod("batch_id", F.lit(per_folder).cast("long"))
    placed = rows.withColumn("place", place).withColumn("batch_id", F.col("batch_id") - F.col("place"))
    (placed.withColumn("epoch", F.lit(epoch_id).cast("long")).hint("rebalance", "batch_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", "epoch").parquet(store_path))
    return sorted(r["batch_id"] for r in placed.select("batch_id").distinct().collect())


def read_batches(spark: SparkSession, store_path: str, schema: StructType, folders: list[int]) -> DataFrame:
    """All rows that landed in these folders."""
    stored = spark.read.schema(schemas.with_fields(schema, place=LongType(), epoch=LongType())) \
        .option("basePath", store_path).parquet(*[f"{store_path}/batch_id={b}" for b in folders])
    # Rows stored without a place lie in a folder of their own landing batch.
    return stored.withColumn("batch_id", F.col("batch_id") + F.coalesce("place", F.lit(0))).select(*schema.names)


def latency_sums(log: DataFrame) -> DataFrame:
    """Per landing batch and team, what latency and freshness are made of (microseconds)."""
    published = log.where(F.col("published_at").isNotNull()).distinct()
    late, fresh = micros_between("end_time", "published_at"), micros_between("ingested_at", "published_at")
    exact = "decimal(38,0)"
    return published.groupBy("batch_id", "team").agg(
        F.count(F.lit(1)).alias("published_rows"), F.count(late).alias("timed_rows"),
        F.sum(late.cast(exact)).alias("latency"), F.max(late).alias("max_latency"),
        F.sum(fresh.cast(exact)).alias("freshness"), F.max(fresh).alias("max_freshness"))


def latency_and_freshness(sums: DataFrame) -> DataFrame:
    """Per team: mean and longest latency and freshness in seconds, from :func:`latency_sums`."""
    def mean(total: str, count: str):
        return F.try_divide(F.sum(total).cast("double"), F.sum(count).cast("double")) / F.lit(1e6)

    return sums.groupBy("team").agg(
        F.sum("published_rows").alias("published_rows"),
        mean("latency", "timed_rows").alias("avg_latency_s"), (F.max("max_latency") / F.lit(1e6)).alias("max_latency_s"),
        mean("freshness", "published_rows").alias("avg_freshness_s"),
        (F.max("max_freshness") / F.lit(1e6)).alias("max_freshness_s"))


def read_latency(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest figures of a latency monitor."""
    return latency_and_freshness(LayeredTable(spark, result_path, schemas.LATENCY_SUMS_SCHEMA, ["batch_id", "team"]).read())


def start_latency_monitor(spark: SparkSession, log_path: str, store_path: str, result_path: str,
                          checkpoint_path: str, view_name: str = "latency_monitor",
                          available_now: bool = False, refresh: str = LATENCY_REFRESH,
                          max_files_per_trigger: int | None = None, batches_per_folder: int = 1) -> StreamingQuery:
    """Keep latency and freshness per team current as the publication log streams in.

    A refresh writes a file for each folder it touches and reads these folders
    whole.  To catch up on a long log, whose refreshes span many landing
    batches, keep several ``batches_per_folder``.  A store keeps its number for good.
    """
    reader = spark.readStream.schema(schemas.PUBLISH_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sums = LayeredTable(spark, result_path, schemas.LATENCY_SUMS_SCHEMA, ["batch_id", "team"])

    def recompute(batch: DataFrame, epoch_id: int) -> None:
        touched = land_by_batch(batch, store_path, epoch_id, batches_per_folder)
        if touched:
            sums.write(latency_sums(read_batches(spark, store_path, schemas.PUBLISH_LOG_SCHEMA, touched)), epoch_id)
            read_latency(spark, result_path).createOrReplaceTempView(view_name)

    read_latency(spark, result_path).createOrReplaceTempView(view_name)
    writer = reader.parquet(log_path).writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(recompute)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime=refresh)
    return writer.start()


class IntegrityRecompute:
    """``foreachBatch`` target of :func:`start_integrity_monitor`."""

    def __init__(self, spark: SparkSession, clean_agents: DataFrame, store_path: str,
                 result_path: str, view_name: str, broadcast_agents: bool = True, batches_per_folder: int = 1):
        self.spark = spark
        self.clean_agents = clean_agents
        self.store_path = store_path.rstrip("/")
        self.result_path = result_path.rstrip("/")
        self.view_name = view_name
        self.broadcast_agents = broadcast_agents
        self.batches_per_folder = batches_per_folder

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        touched = land_by_batch(batch.select(*schemas.INTERACTION_ALL_COLUMNS), self.store_path, epoch_id,
                                self.batches_per_folder)
        if touched:
            stored = read_batches(self.spark, self.store_path, schemas.INTERACTIONS_SCHEMA, touched)
            integrity_table(self.spark, self.result_path).write(
                data_integrity(stored, self.clean_agents, self.broadcast_agents), epoch_id)
            self.refresh_view()

    def refresh_view(self) -> None:
        read_integrity(self.spark, self.result_path).createOrReplaceTempView(self.view_name)


def integrity_table(spark: SparkSession, result_path: str) -> LayeredTable:
    return LayeredTable(spark, result_path, schemas.INTEGRITY_SCHEMA, ["batch_id"])


def read_integrity(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest figures of an integrity monitor."""
    return integrity_table(spark, result_path).read()


def start_integrity_monitor(spark: SparkSession, raw_path: str, clean_agents: DataFrame,
                            store_path: str, result_path: str, checkpoint_path: str,
                            view_name: str = "batch_integrity", available_now: bool = False,
                            refresh: str = INTEGRITY_REFRESH, broadcast_agents: bool | None = None,
                            max_files_per_trigger: int | None = None, batches_per_folder: int = 1) -> StreamingQuery:
    """Keep per-landing-batch integrity current as raw rows stream in.

    ``batches_per_folder`` is that of :func:`start_latency_monitor`.
    """
    if broadcast_agents is None:
        broadcast_agents = fits_broadcast(clean_agents)
    reader = spark.readStream.schema(schemas.INTERACTIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(raw_path)
    target = IntegrityRecompute(spark, clean_agents, store_path, result_path, view_name,
                                broadcast_agents, batches_per_folder)
    writer = raw.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(target)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime=refresh)
    return writer.start()
