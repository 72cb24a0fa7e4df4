"""Team reports over the stored tables.

* :func:`team_performance_report` -- the supervisor leaderboard as Spark SQL
  over named views of the stored enriched and supervisor tables: supervised
  rows grouped by (team, supervisor name), best resolution rate first.
* :func:`export_detailed_team_report` -- team KPIs with each team's
  supervisors, exported as a Parquet folder by overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callboard import schemas
from callboard.operators import kpis
from callboard.operators.joins import fits_broadcast
from callboard.sources import storage

ENRICHED_VIEW = "interactions_enriched"
SUPERVISORS_VIEW = "supervisors_cleaned"

#: Spark SQL of the leaderboard.  The join keeps enriched rows whose supervisor
#: is on the supervisor table; since ``supervisor_id`` is unique there it
#: neither duplicates nor needs any supervisor column.
TEAM_PERFORMANCE_SPARK_SQL = """
SELECT {hint} e.team, e.supervisor_name,
       count(*) AS num_interactions,
       try_divide(sum(CAST(round(e.interaction_duration * 60) AS BIGINT)),
                  count(e.interaction_duration)) / 60.0D AS avg_interaction_duration,
       count_if(e.resolution_status = 'Resolved') AS resolved_interactions,
       count(*) AS total_interactions,
       try_divide(CAST(count_if(e.resolution_status = 'Resolved') AS DOUBLE),
                  CAST(count(*) AS DOUBLE)) AS resolution_rate
FROM {enriched} e
LEFT SEMI JOIN {supervisors} s ON e.supervisor_id = s.supervisor_id
GROUP BY e.team, e.supervisor_name
ORDER BY resolution_rate DESC NULLS LAST, team ASC NULLS FIRST, supervisor_name ASC NULLS FIRST
"""


def team_performance_report(spark: SparkSession, enriched_path: str, supervisors_path: str,
                            fmt: str = storage.DEFAULT_FORMAT) -> DataFrame:
    """Read the stored tables by path, register views, and rank supervised teams."""
    enriched = storage.read_partitioned(spark, enriched_path, schemas.ENRICHED_SCHEMA,
                                        "team", fmt)
    supervisors = storage.read_partitioned(spark, supervisors_path,
                                           schemas.SUPERVISORS_SCHEMA, "team", fmt)
    enriched.createOrReplaceTempView(ENRICHED_VIEW)
    supervisors.createOrReplaceTempView(SUPERVISORS_VIEW)
    hint = "/*+ BROADCAST(s) */" if fits_broadcast(supervisors) else ""
    return spark.sql(TEAM_PERFORMANCE_SPARK_SQL.format(
        hint=hint, enriched=ENRICHED_VIEW, supervisors=SUPERVISORS_VIEW))


def export_detailed_team_report(spark: SparkSession, enriched: DataFrame,
                                clean_supervisors: DataFrame, path: str) -> DataFrame:
    """Write the detailed team report to ``path`` by overwrite and read it back."""
    report = kpis.detailed_team_report(kpis.team_kpis(enriched), clean_supervisors)
    storage.write_table(report, path, "parquet")
    return spark.read.schema(report.schema).parquet(path)
