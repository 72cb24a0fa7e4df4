"""Enrichment: clean interactions joined to their agent and team supervisor.

``clean_interactions LEFT JOIN clean_agents USING (agent_id)`` and then
``LEFT JOIN clean_supervisors ON agent.team = supervisor.team`` (a NULL team
never matches).  A team with two supervisors doubles its rows, as the data
model says; :func:`callboard.operators.audits.supervisor_team_conflicts`
finds such teams and the nightly batch refuses them unless allowed.

The fact table is never shuffled for the joins when the dimensions pass the
broadcast probe: both joins are broadcast hash joins inside one code-generated
stage after the deduplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.expressions import duration_minutes, resolution_status
from callboard.operators import cleaning
from callboard.operators.joins import fits_broadcast_all, maybe_broadcast
from callboard.schemas import ENRICHED_COLUMNS, INTERACTION_COLUMNS

_SUPERVISOR_TEAM = "__supervisor_team"


def interactions_with_agents(clean_interactions: DataFrame, clean_agents: DataFrame,
                             broadcast_agents: bool = True) -> DataFrame:
    """Each clean interaction with its agent's name, team and hire date."""
    agents = clean_agents.select("agent_id", F.col("name").alias("agent_name"), "team",
                                 F.col("hire_date").alias("agent_hire_date"))
    return (clean_interactions.select(*INTERACTION_COLUMNS)
            .join(maybe_broadcast(agents, broadcast_agents), "agent_id", "left")
            .select(*INTERACTION_COLUMNS, "agent_name", "team", "agent_hire_date"))


def with_team_and_supervisor(rows: DataFrame, clean_agents: DataFrame,
                             clean_supervisors: DataFrame, broadcast_agents: bool = False,
                             broadcast_supervisors: bool = False) -> DataFrame:
    """``rows`` with the name and team of their ``agent_id`` and the team's supervisor."""
    agents = clean_agents.select("agent_id", F.col("name").alias("agent_name"), "team")
    supervisors = (clean_supervisors
                   .where(F.col("team").isNotNull())
                   .select(F.col("team").alias(_SUPERVISOR_TEAM), "supervisor_id",
                           F.col("name").alias("supervisor_name"), "hire_date"))
    with_agent = rows.join(maybe_broadcast(agents, broadcast_agents), "agent_id", "left")
    return with_agent.join(maybe_broadcast(supervisors, broadcast_supervisors),
                           with_agent["team"] == supervisors[_SUPERVISOR_TEAM], "left")


def enrich(clean_interactions: DataFrame, clean_agents: DataFrame,
           clean_supervisors: DataFrame, broadcast_agents: bool = True,
           broadcast_supervisors: bool = True) -> DataFrame:
    """Join the cleaned tables and derive duration and resolution status."""
    return (with_team_and_supervisor(clean_interactions.select(*INTERACTION_COLUMNS), clean_agents,
                                     clean_supervisors, broadcast_agents, broadcast_supervisors)
            .withColumn("interaction_duration", duration_minutes("start_time", "end_time"))
            .withColumn("resolution_status", resolution_status("resolution"))
            .select(*ENRICHED_COLUMNS))


def enriched_interactions(interactions: DataFrame, agents: DataFrame,
                          supervisors: DataFrame, broadcast_agents: bool | None = None,
                          broadcast_supervisors: bool | None = None) -> DataFrame:
    """Clean the three raw inputs and enrich the interactions.

    ``broadcast_*`` = None probes the raw dimension (an upper bound of the
    cleaned one) with :func:`fits_broadcast`.
    """
    if broadcast_agents is None or broadcast_supervisors is None:
        fits_agents, fits_supervisors = fits_broadcast_all([agents, supervisors])
        broadcast_agents = fits_agents if broadcast_agents is None else broadcast_agents
        broadcast_supervisors = (fits_supervisors if broadcast_supervisors is None
                                 else broadcast_supervisors)
    return enrich(cleaning.clean_interactions(interactions),
                  cleaning.clean_agents(agents),
                  cleaning.clean_supervisors(supervisors),
                  broadcast_agents, broadcast_supervisors)
