"""The last hour of each team, live.

Interactions stream in as they land.  Each counts in the six hour-long windows
that hold its start; a window begins every ten minutes.  Records that land more
than a day after their start come too late to count.  A window is final once
none can reach it any more, and Spark then forgets it, so the state holds about
a day of windows however long the stream runs.  Their figures stay in the live
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from callboard import schemas
from callboard.functions.expressions import duration_minutes, resolution_status
from callboard.operators.kpis import kpi_aggregates, with_rate
from callboard.streaming.dashboards import REFRESH
from callboard.streaming.durable import LiveTable

WINDOW, STEP = "1 hour", "10 minutes"
MAX_LATENESS = "24 hours"
#: How long a window stays open; an hour more, as some records land before their start.
KEPT_OPEN = "25 hours"


def last_hour_kpis(interactions: DataFrame) -> DataFrame:
    """KPIs per team and window, of a stream or a table of clean interactions with their ``team``."""
    in_time = F.col("ingested_at") <= F.col("start_time") + F.expr(f"INTERVAL {MAX_LATENESS}")
    rows = interactions.where(in_time).withWatermark("start_time", KEPT_OPEN) \
        .withColumn("interaction_duration", duration_minutes()) \
        .withColumn("resolution_status", resolution_status())
    grouped = with_rate(rows.groupBy("team", F.window("start_time", WINDOW, STEP)).agg(*kpi_aggregates()))
    return grouped.select("team", F.col("window.start").alias("window_start"), "num_interactions",
                          "avg_interaction_duration", "resolved_interactions", "resolution_rate")


def start_last_hour_view(spark: SparkSession, source_path: str, result_path: str, checkpoint_path: str,
                         view_name: str = "last_hour", available_now: bool = False,
                         refresh: str = REFRESH) -> StreamingQuery:
    """Keep live table ``view_name`` current as clean interactions with their team land."""
    schema = schemas.with_fields(schemas.INTERACTIONS_SCHEMA, team=StringType())
    result = last_hour_kpis(spark.readStream.schema(schema).parquet(source_path))
    live = LiveTable(spark, result_path, view_name, result.schema, ["team", "window_start"])
    live.refresh_view()
    writer = result.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(live)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=refresh)
    return writer.start()
