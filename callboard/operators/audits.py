"""Data-quality audits of the inputs and of the enrichment.

Each audit is a grouping or anti-join over whole tables.  Where a count of
distinct rows is needed, rows are first collapsed with a map-side aggregate,
so a hot group of exact copies shuffles one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.expressions import (RESOLVED, duration_minutes, looks_resolved,
                                             strip_outer_whitespace)
from callboard.operators.joins import full_outer_by_parts, maybe_broadcast

_COPIES = "__copies"


def interaction_version_conflicts(interactions: DataFrame) -> DataFrame:
    """Interaction ids delivered in two or more differing whole-row versions."""
    versions = (interactions.where(F.col("interaction_id").isNotNull())
                .groupBy(*interactions.columns).agg(F.count(F.lit(1)).alias(_COPIES)))
    return (versions.groupBy("interaction_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.sum(_COPIES).alias("deliveries"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("versions") >= 2))


def agent_roster_conflicts(agents: DataFrame) -> DataFrame:
    """Agent ids with two or more differing roster rows (e.g. a transfer)."""
    versions = agents.groupBy(*agents.columns).agg(F.count(F.lit(1)).alias(_COPIES))
    return (versions.groupBy("agent_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.sum(_COPIES).alias("roster_rows"),
                 F.countDistinct("team").alias("teams"))
            .where(F.col("versions") >= 2))


def interaction_durations(clean: DataFrame) -> DataFrame:
    return clean.select("interaction_id", "start_time", "end_time",
                        duration_minutes().alias("interaction_duration"))


def resolution_statuses(clean: DataFrame) -> DataFrame:
    from callboard.functions.expressions import resolution_status
    return clean.select("interaction_id", "resolution",
                        resolution_status().alias("resolution_status"))


def resolution_value_audit(clean: DataFrame) -> DataFrame:
    """Every distinct resolution text with its count and both readings."""
    return (clean.groupBy("resolution").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("resolution", "n_rows",
                    F.coalesce(F.col("resolution") == F.lit(RESOLVED), F.lit(False))
                    .alias("counts_as_resolved"),
                    looks_resolved("resolution").alias("looks_resolved")))


def duration_anomalies(clean: DataFrame, long_minutes: float = 480.0) -> DataFrame:
    """Per agent: missing, negative and over-8-hour handling times."""
    minutes = duration_minutes()
    out = (clean.select("agent_id", minutes.alias("d"))
           .groupBy("agent_id")
           .agg(F.count(F.lit(1)).alias("total_rows"),
                F.count_if(F.col("d").isNull()).alias("missing"),
                F.count_if(F.col("d") < 0).alias("negative"),
                F.count_if(F.col("d") > F.lit(long_minutes)).alias("over_8h")))
    return out.where((F.col("missing") + F.col("negative") + F.col("over_8h")) > 0)


def open_interactions(enriched: DataFrame) -> DataFrame:
    """Per team: distinct open interactions and the oldest open start."""
    open_rows = (enriched.where(F.col("end_time").isNull())
                 .select("team", "interaction_id", "start_time").distinct())
    return (open_rows.groupBy("team")
            .agg(F.count(F.lit(1)).alias("open_rows"),
                 F.min("start_time").alias("oldest_start")))


def agent_coverage(clean: DataFrame, clean_agents: DataFrame,
                   broadcast_agents: bool = True) -> DataFrame:
    """Clean interactions FULL OUTER JOIN clean agents on agent id."""
    interactions = clean.select("agent_id", "interaction_id", "customer_id", "start_time",
                                "end_time", "issue_type", "resolution")
    agents = clean_agents.select("agent_id", "name", "team", "hire_date")
    joined = full_outer_by_parts(interactions, agents, "agent_id", broadcast_agents)
    return joined.select("agent_id", "interaction_id", "customer_id", "start_time",
                         "end_time", "issue_type", "resolution", "name", "team", "hire_date")


def _agent_ids(clean: DataFrame) -> DataFrame:
    return clean.select("agent_id").distinct()


def idle_agents(clean: DataFrame, clean_agents: DataFrame) -> DataFrame:
    """Roster agents with no clean interaction (exact id match)."""
    return clean_agents.join(_agent_ids(clean), "agent_id", "left_anti")


def unrostered_interactions(clean: DataFrame, clean_agents: DataFrame) -> DataFrame:
    """Per agent id missing from the roster: its interactions and start range.

    ``trimmed_upper_match`` tells whether the id, trimmed and upper-cased,
    matches a roster id -- a malformed id rather than a missing roster row.
    Interactions are counted first, so one row per id meets the roster.
    """
    roster = clean_agents.select("agent_id")
    per_id = (clean.groupBy("agent_id")
              .agg(F.count(F.lit(1)).alias("interactions"),
                   F.min("start_time").alias("first_start"),
                   F.max("start_time").alias("last_start")))
    normalised = per_id.join(roster, "agent_id", "left_anti").withColumn("__norm", F.upper(strip_outer_whitespace("agent_id")))
    roster_keys = roster.select(F.col("agent_id").alias("__norm")).distinct() \
        .withColumn("__hit", F.lit(True))
    matched = normalised.join(roster_keys, "__norm", "left")
    return matched.select("agent_id", "interactions", "first_start", "last_start",
                          F.coalesce(F.col("__hit"), F.lit(False)).alias("trimmed_upper_match"))


def supervisor_team_conflicts(clean_supervisors: DataFrame) -> DataFrame:
    """Teams held by two or more clean supervisors, with their ids in order."""
    return (clean_supervisors.where(F.col("team").isNotNull())
            .groupBy("team")
            .agg(F.count(F.lit(1)).alias("supervisors"),
                 F.sort_array(F.collect_list("supervisor_id")).alias("supervisor_ids"))
            .where(F.col("supervisors") >= 2))


def unsupervised_teams(clean: DataFrame, clean_agents: DataFrame,
                       clean_supervisors: DataFrame) -> DataFrame:
    """Agent teams that no clean supervisor covers, with agent and row counts."""
    supervised = clean_supervisors.where(F.col("team").isNotNull()).select("team").distinct()
    teams = (clean_agents.where(F.col("team").isNotNull())
             .join(supervised, "team", "left_anti"))
    agents_per_team = teams.groupBy("team").agg(F.count(F.lit(1)).alias("agents"))
    roster = teams.select("agent_id", "team")
    rows_per_team = (clean.groupBy("agent_id").agg(F.count(F.lit(1)).alias("interactions"))
                     .join(roster, "agent_id", "inner")
                     .groupBy("team").agg(F.sum("interactions").alias("interactions")))
    return (agents_per_team.join(rows_per_team, "team", "left")
            .select("team", "agents",
                    F.coalesce(F.col("interactions"), F.lit(0)).cast("long")
                    .alias("interactions")))
