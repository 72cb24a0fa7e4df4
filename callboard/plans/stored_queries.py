"""Named jobs that write tables, each taking ``(spark, data_dir)``.

Outputs go to a fresh run folder under the session's checkpoint folder (see
:func:`callboard.session.new_run_dir`); each job returns the rows read back
from what it stored, so the write is part of what the result shows.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard import schemas
from callboard.operators import cleaning, kpis, periods
from callboard.operators.joins import fits_broadcast_all
from callboard.operators.validation import validate_interaction_lines
from callboard.plans import history, incremental
from callboard.plans.queries import enriched, interactions_with_agents, kpi_totals
from callboard.plans.team_report import export_detailed_team_report
from callboard.session import new_run_dir
from callboard.sources import storage
from callboard.sources.tables import read_inputs, read_table

#: The largest team and the busiest agent (the virtual assistant).
DEFAULT_TEAM = "Self Service"
DEFAULT_AGENT = "AG00000000"


def write_enriched_by_team(spark: SparkSession, data_dir: str, path: str) -> None:
    storage.write_partitioned(enriched(spark, data_dir), path, "team",
                              sort_by=["agent_id", "interaction_id"], separate_files=True)


def partitioned_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched table partitioned by team and read it back."""
    path = new_run_dir(spark, "partitioned_roundtrip") + "/enriched"
    write_enriched_by_team(spark, data_dir, path)
    return storage.read_partitioned(spark, path, schemas.ENRICHED_SCHEMA, "team")


def read_team(spark: SparkSession, path: str, team: str | None) -> DataFrame:
    """One team's rows of a team-partitioned enriched table (partition pruned)."""
    return storage.read_partitioned(spark, path, schemas.ENRICHED_SCHEMA, "team",
                                    where=storage.partition_value_filter("team", team))


def read_agent(spark: SparkSession, path: str, agent_id: str) -> DataFrame:
    """One agent's rows; the agent-sorted files let Parquet skip other agents."""
    return storage.read_partitioned(spark, path, schemas.ENRICHED_SCHEMA, "team",
                                    where=F.col("agent_id") == F.lit(agent_id))


def team_partition_scan(spark: SparkSession, data_dir: str,
                        team: str = DEFAULT_TEAM) -> DataFrame:
    path = new_run_dir(spark, "team_partition_scan") + "/enriched"
    write_enriched_by_team(spark, data_dir, path)
    return read_team(spark, path, team)


def agent_partition_scan(spark: SparkSession, data_dir: str,
                         agent_id: str = DEFAULT_AGENT) -> DataFrame:
    path = new_run_dir(spark, "agent_partition_scan") + "/enriched"
    write_enriched_by_team(spark, data_dir, path)
    return read_agent(spark, path, agent_id)


def team_agent_kpis(spark: SparkSession, data_dir: str, team: str = DEFAULT_TEAM) -> DataFrame:
    """Agent KPIs of one team, from that team's partition only."""
    path = new_run_dir(spark, "team_agent_kpis") + "/enriched"
    write_enriched_by_team(spark, data_dir, path)
    return kpis.agent_kpis(read_team(spark, path, team))


def agent_kpis_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored agent KPI table (with team), written partitioned by team."""
    path = new_run_dir(spark, "agent_kpis_by_team") + "/agent_kpis"
    storage.write_partitioned(kpis.agent_kpis_by_team(kpi_totals(spark, data_dir)), path,
                              "team", sort_by="agent_id")
    return storage.read_partitioned(spark, path, schemas.AGENT_KPIS_BY_TEAM_SCHEMA, "team")


def catalog_table_write(spark: SparkSession, data_dir: str,
                        table_name: str = "clean_agents_roster") -> DataFrame:
    """Save the clean roster as catalog table ``table_name`` and read it by name."""
    path = new_run_dir(spark, "catalog_table_write") + "/" + table_name
    roster = cleaning.clean_agents(read_table(spark, data_dir, "agents"))
    storage.save_catalog_table(roster, table_name, path)
    return storage.read_catalog_table(spark, table_name)


def detailed_team_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_run_dir(spark, "detailed_team_report_export") + "/detailed_team_report"
    supervisors = cleaning.clean_supervisors(read_table(spark, data_dir, "supervisors"))
    return export_detailed_team_report(spark, enriched(spark, data_dir), supervisors, path)


def interaction_csv_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate landed lines into a typed table and a quarantine table.

    Returns both tables read back, one row per line.
    """
    run = new_run_dir(spark, "interaction_csv_validation")
    judged = validate_interaction_lines(read_table(spark, data_dir, "interaction_lines")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    typed_cols = ["line_id", "source_file", "line_no", *schemas.INTERACTION_COLUMNS]
    storage.write_table(judged.where(F.col("status") == "valid").select(*typed_cols),
                        f"{run}/typed")
    storage.write_table(judged.where(F.col("status") != "valid")
                        .select("line_id", "source_file", "line_no", "line", "reason"),
                        f"{run}/quarantine")
    typed_schema = judged.select(*typed_cols).schema
    judged.unpersist()
    valid = (spark.read.schema(typed_schema).parquet(f"{run}/typed")
             .withColumn("status", F.lit("valid")).withColumn("reason", F.lit(None).cast("string")))
    bad = (spark.read.schema("line_id BIGINT, source_file STRING, line_no INT, line STRING, "
                             "reason STRING").parquet(f"{run}/quarantine")
           .withColumn("status", F.lit("quarantined")))
    for c in schemas.INTERACTION_CSV_SCHEMA.fields:
        bad = bad.withColumn(c.name, F.lit(None).cast(c.dataType))
    cols = ["line_id", "source_file", "line_no", "status", "reason",
            *schemas.INTERACTION_COLUMNS]
    return valid.select(*cols).unionByName(bad.select(*cols))


def _deliveries(rows: DataFrame, number: int) -> Iterator[tuple[int, DataFrame]]:
    """The landing batches, some at a time and in order, each part with its first batch id."""
    first, last = rows.agg(F.min("batch_id"), F.max("batch_id")).first()
    if first is not None:
        step = (last - first) // number + 1
        for start in range(first, last + 1, step):
            yield start, rows.where(F.col("batch_id").between(start, start + step - 1))


def interaction_upsert(spark: SparkSession, data_dir: str, deliveries: int = 4) -> DataFrame:
    """Merge the landing batches, some at a time and in order, into a keyed table."""
    table = incremental.interaction_table(spark, new_run_dir(spark, "interaction_upsert") + "/interactions")
    for start, part in _deliveries(read_table(spark, data_dir, "interactions"), deliveries):
        incremental.merge_interactions(table, part, start).unpersist()
    return table.read()


def interaction_history(spark: SparkSession, data_dir: str, deliveries: int = 3) -> DataFrame:
    """Every version of each interaction with its period of validity, from a stored history that grows by batches."""
    table = history.history_table(spark, new_run_dir(spark, "interaction_history") + "/history")
    for start, part in _deliveries(read_table(spark, data_dir, "interactions"), deliveries):
        history.add_to_history(table, part, start)
    return history.read_history(table)


def team_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and handling times per team, week and month, from stored daily summaries."""
    path = new_run_dir(spark, "team_period_report") + "/summaries"
    periods.store_summaries(periods.daily_summaries(interactions_with_agents(spark, data_dir)), path)
    return periods.team_period_report(periods.read_summaries(spark, path))


def enriched_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the enriched table from the first half of the landing batches,
    then append the later batches, adding only interaction ids not yet stored."""
    inputs = read_inputs(spark, data_dir)
    path = new_run_dir(spark, "enriched_append") + "/enriched"
    m = incremental.median_batch(inputs.interactions)
    agents = cleaning.clean_agents(inputs.agents)
    supervisors = cleaning.clean_supervisors(inputs.supervisors)
    b_agents, b_sups = fits_broadcast_all([inputs.agents, inputs.supervisors])
    early = inputs.interactions.where(F.col("batch_id") <= F.lit(m))
    late = inputs.interactions.where(F.col("batch_id") > F.lit(m))
    incremental.write_initial_enriched(path, early, agents, supervisors, b_agents, b_sups)
    incremental.append_new_interactions(spark, path, late, agents, supervisors,
                                        b_agents, b_sups)
    return storage.read_partitioned(spark, path, schemas.ENRICHED_SCHEMA, "team")
