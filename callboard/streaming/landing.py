"""From landed CSV files to live team KPIs.

Interaction files arrive in a folder that is read as a stream.  Each
micro-batch

1. judges every line and stores valid ones as typed rows and the others in
   quarantine, with the reason, the file and the line's number in it;
2. merges the typed rows into the clean interactions, where each id keeps its
   preferred version, and learns which versions were replaced;
3. adds the difference to the totals of the teams concerned: a replaced
   version counts -1, its successor 1.

So an interaction counts once, however many lines, versions and files it has
and in whichever order they come.  Every step writes under the number of its
micro-batch: one that runs again after a failure replaces its own results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from callboard import schemas
from callboard.functions.expressions import RESOLVED, whole_seconds_between
from callboard.operators.enrichment import with_team_and_supervisor
from callboard.operators.joins import fits_broadcast_all
from callboard.operators.kpis import TOTALS, team_kpis
from callboard.operators.validation import validate_interaction_lines
from callboard.plans.incremental import interaction_table, merge_interactions
from callboard.sources.layers import LayeredTable
from callboard.streaming.dashboards import HAS_INTERACTIONS, REFRESH

_POSITION = ["source_file", "file_block", "line_id"]


def landed_lines(batch: DataFrame) -> DataFrame:
    """Lines of a micro-batch with an id that grows along each piece of a file."""
    return batch.withColumn("line_id", F.monotonically_increasing_id())


def with_line_numbers(lines: DataFrame, some: DataFrame) -> DataFrame:
    """Add ``line_no``, from 1, to ``some`` of the lines of a micro-batch.

    Large files are read in several pieces.  A line's number is its place in
    its piece, plus the lines of the pieces before; no file gathers in a task.
    """
    pieces = lines.groupBy("source_file", "file_block").agg(F.min("line_id").alias("first_id"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source_file").orderBy("file_block")) - F.col("n")
    starts = pieces.select("source_file", "file_block", (F.col("first_id") - before - 1).alias("offset"))
    return some.join(starts, ["source_file", "file_block"]) \
        .withColumn("line_no", F.col("line_id") - F.col("offset")).drop("offset", "file_block", "line_id")


def signed_agent_totals(changes: DataFrame) -> DataFrame:
    """What changed interactions add to the totals of their agents."""
    change, seconds = F.col("change"), whole_seconds_between("start_time", "end_time")
    parts = [change, F.when(seconds.isNotNull(), change), seconds * change,
             F.when(F.col("resolution") == F.lit(RESOLVED), change)]
    return changes.groupBy("agent_id").agg(
        *[F.coalesce(F.sum(part), F.lit(0)).alias(name) for name, part in zip(TOTALS, parts)])


class LandingDashboard:
    """``foreachBatch`` target of :func:`start_landing_dashboard`; its tables lie under ``root``."""

    def __init__(self, spark: SparkSession, root: str, clean_agents: DataFrame, clean_supervisors: DataFrame,
                 view_name: str, buckets: int = 16):
        self.spark, self.root, self.view_name = spark, root.rstrip("/"), view_name
        self.dimensions = [clean_agents, clean_supervisors]
        self.fit = fits_broadcast_all(self.dimensions)
        self.interactions = interaction_table(spark, f"{self.root}/interactions", schemas.INTERACTION_CSV_SCHEMA, buckets)
        self.teams = LayeredTable(spark, f"{self.root}/team_totals", schemas.TEAM_TOTALS_SCHEMA, ["team"])

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.store_lines(batch, epoch_id)
        typed = self.read_typed().where(F.col("epoch") == epoch_id)
        changes = merge_interactions(self.interactions, typed, epoch_id)
        self.add_to_teams(changes, epoch_id)
        changes.unpersist()
        self.refresh_view()

    def store_lines(self, batch: DataFrame, epoch_id: int) -> None:
        lines = landed_lines(batch).persist()
        judged = validate_interaction_lines(lines, _POSITION)
        rejected = judged.where("status = 'quarantined'").select(*_POSITION, "line", "reason")
        for name, rows in (("typed", judged.where("status = 'valid'").select(*schemas.INTERACTION_COLUMNS, "source_file")),
                           ("quarantine", with_line_numbers(lines, rejected))):
            rows.withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(f"{self.root}/{name}")
        lines.unpersist()

    def add_to_teams(self, changes: DataFrame, epoch_id: int) -> None:
        by_agent = with_team_and_supervisor(signed_agent_totals(changes), *self.dimensions, *self.fit)
        both = by_agent.select("team", *TOTALS, F.lit(True).alias("changed")).unionByName(
            self.teams.read(before=epoch_id).withColumn("changed", F.lit(False)))
        totals = both.groupBy("team").agg(*[F.sum(c).alias(c) for c in TOTALS], F.max("changed").alias("changed"))
        self.teams.write(totals.where("changed"), epoch_id)

    def read_typed(self) -> DataFrame:
        """Valid rows of all files, with ``source_file`` and ``epoch``."""
        schema = schemas.with_fields(schemas.INTERACTION_CSV_SCHEMA, source_file=StringType(), epoch=LongType())
        return self.spark.read.schema(schema).parquet(f"{self.root}/typed")

    def read_quarantine(self) -> DataFrame:
        """Rejected lines with their ``reason``, ``source_file`` and ``line_no``."""
        return self.spark.read.schema("line STRING, reason STRING, source_file STRING, line_no BIGINT, epoch BIGINT") \
            .parquet(f"{self.root}/quarantine")

    def read_team_kpis(self) -> DataFrame:
        return team_kpis(self.teams.read()).where(HAS_INTERACTIONS)

    def refresh_view(self) -> None:
        self.read_team_kpis().createOrReplaceTempView(self.view_name)


def start_landing_dashboard(spark: SparkSession, landing_path: str, root: str, checkpoint_path: str,
                            clean_agents: DataFrame, clean_supervisors: DataFrame,
                            view_name: str = "landing_team_dashboard", refresh: str = REFRESH,
                            available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep live table ``view_name``, the KPIs per team, current as files land.

    Each file is read once, also across restarts.  The roster and the
    supervisors are those at the start of the query.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(landing_path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("file_block"))
    target = LandingDashboard(spark, root, clean_agents, clean_supervisors, view_name)
    target.refresh_view()
    writer = lines.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(target)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=refresh)
    return writer.start()
