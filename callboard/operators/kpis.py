"""Per-group KPIs over enriched interactions.

One aggregate serves every report (agent, team, supervisor, day, issue type)
and the streaming dashboards, so batch and live numbers cannot drift apart:

* ``num_interactions`` = ``total_interactions`` = number of enriched rows;
* ``avg_interaction_duration`` = mean of the non-NULL durations, in minutes,
  computed as summed whole seconds / count / 60.  The sum is an exact integer,
  so the mean does not depend on row order or micro-batch boundaries;
* ``resolved_interactions`` = rows whose status is 'Resolved';
* ``resolution_rate`` = resolved / total (NULL for a zero divisor).

Values are not rounded.  All aggregates are partial (map-side) hash
aggregates followed by one shuffle on the grouping keys.

Every report takes enriched interactions, or their totals per agent
(:func:`agent_totals` joined to teams and supervisors).  Both give the same
sums; with totals, only one row per agent meets the roster, so a busy agent
costs the join no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callboard.functions.expressions import (RESOLVED, duration_seconds_from_minutes,
                                             utc_date, whole_seconds_between)
from callboard.operators.joins import fits_broadcast, maybe_broadcast
from callboard.operators.ranking import positions_within_groups
from callboard.schemas import KPI_COLUMNS

#: Interactions, those with a duration, their summed seconds, and the resolved ones.
TOTALS = ["interactions", "timed", "seconds", "resolved"]


def agent_totals(clean: DataFrame, *keys: Column) -> DataFrame:
    """``TOTALS`` of clean interactions per agent, and per ``keys`` if given."""
    seconds = whole_seconds_between("start_time", "end_time")
    return clean.groupBy("agent_id", *keys).agg(
        F.count(F.lit(1)).alias("interactions"), F.count(seconds).alias("timed"),
        F.sum(seconds).alias("seconds"),
        F.count_if(F.col("resolution") == F.lit(RESOLVED)).alias("resolved"))


def kpi_aggregates(of_totals: bool = False) -> list[Column]:
    """Aggregate expressions over enriched interactions, or over their ``TOTALS``."""
    if of_totals:
        interactions, timed, seconds, resolved = map(F.sum, TOTALS)
    else:
        duration = duration_seconds_from_minutes()
        interactions, timed, seconds = F.count(F.lit(1)), F.count(duration), F.sum(duration)
        resolved = F.count_if(F.col("resolution_status") == F.lit(RESOLVED))
    return [
        interactions.alias("num_interactions"),
        (F.try_divide(seconds, timed) / F.lit(60.0)).alias("avg_interaction_duration"),
        resolved.alias("resolved_interactions"),
        interactions.alias("total_interactions"),
    ]


def with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("resolution_rate",
                         F.try_divide(F.col("resolved_interactions").cast("double"),
                                      F.col("total_interactions").cast("double")))


def kpis_by(enriched: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """KPIs of ``enriched`` grouped by ``keys`` (NULL keys form a group)."""
    names = [k if isinstance(k, str) else None for k in keys]
    grouped = enriched.groupBy(*keys).agg(*kpi_aggregates(set(TOTALS) <= set(enriched.columns)))
    out = with_rate(grouped)
    if all(names):
        return out.select(*names, *KPI_COLUMNS)
    return out


def agent_kpis(enriched: DataFrame) -> DataFrame:
    return kpis_by(enriched, ["agent_id"])


def agent_kpis_by_team(enriched: DataFrame) -> DataFrame:
    """Agent KPIs carrying the agent's team (one team per agent when enriched)."""
    return kpis_by(enriched, ["agent_id", "team"])


def team_kpis(enriched: DataFrame) -> DataFrame:
    return kpis_by(enriched, ["team"])


def issue_type_kpis(enriched: DataFrame) -> DataFrame:
    return kpis_by(enriched, ["issue_type"])


def daily_team_kpis(enriched: DataFrame) -> DataFrame:
    """Team KPIs per UTC calendar day of ``start_time`` (``day`` in totals)."""
    if "day" not in enriched.columns:
        enriched = enriched.withColumn("day", utc_date("start_time"))
    return kpis_by(enriched, ["team", "day"])


def daily_kpi_restatement(first: DataFrame, final: DataFrame) -> DataFrame:
    """Team KPIs of each day at its close beside the final ones, from ``daily_team_kpis`` of both."""
    measures = {"interactions": "num_interactions", "avg_duration": "avg_interaction_duration",
                "resolution_rate": "resolution_rate"}
    states = first.withColumn("state", F.lit("first")).unionByName(final.withColumn("state", F.lit("final")))
    both = states.where(F.col("day").isNotNull()).groupBy("team", "day").agg(*[
        F.max(F.when(F.col("state") == state, F.col(column))).alias(f"{state}_{name}")
        for name, column in measures.items() for state in ("first", "final")])
    return both.fillna(0, ["first_interactions", "final_interactions"])


def supervisor_kpis(enriched: DataFrame) -> DataFrame:
    """KPIs of the team each supervisor covers; unmatched rows are left out."""
    return kpis_by(enriched.where(F.col("supervisor_id").isNotNull()),
                   ["supervisor_id", "supervisor_name", "team"])


def supervisor_leaderboard(enriched: DataFrame) -> DataFrame:
    """KPIs per (team, supervisor name) of supervised rows, best rate first.

    Same-named supervisors of one team merge; unsupervised teams drop out.
    """
    board = kpis_by(enriched.where(F.col("supervisor_id").isNotNull()),
                    ["team", "supervisor_name"])
    return board.orderBy(F.col("resolution_rate").desc_nulls_last(),
                         F.col("team").asc_nulls_first(),
                         F.col("supervisor_name").asc_nulls_first())


def issue_adjusted_resolution(clean: DataFrame) -> DataFrame:
    """Each agent's resolved interactions beside those expected from their mix of issue types.

    An interaction is expected to be resolved as often as all of its issue type
    are.  Only counts per agent and issue type are joined.
    """
    resolved = F.count_if(F.col("resolution") == F.lit(RESOLVED))
    counts = clean.groupBy("agent_id", "issue_type").agg(F.count(F.lit(1)).alias("n"), resolved.alias("resolved"))
    rates = counts.groupBy(F.col("issue_type").alias("of_type")).agg((F.sum("resolved") / F.sum("n")).alias("rate"))
    expected = counts.join(maybe_broadcast(rates, fits_broadcast(rates)), F.col("issue_type").eqNullSafe(F.col("of_type")))
    return expected.groupBy("agent_id").agg(
        F.sum("n").alias("num_interactions"), F.sum("resolved").alias("resolved_interactions"),
        F.sum(F.col("n") * F.col("rate")).alias("expected_resolved")) \
        .withColumn("adjusted_ratio", F.try_divide("resolved_interactions", "expected_resolved"))


def detailed_team_report(team_kpis_df: DataFrame, clean_supervisors: DataFrame,
                         broadcast_supervisors: bool | None = None) -> DataFrame:
    """Team KPIs with each team's supervisors (NULL columns when unsupervised).

    KPIs are aggregated before the join, so only one row per team meets the
    supervisor table.
    """
    supervisors = (clean_supervisors.where(F.col("team").isNotNull())
                   .select("team", "supervisor_id", "name", "hire_date"))
    if broadcast_supervisors is None:
        broadcast_supervisors = fits_broadcast(supervisors)
    return (team_kpis_df.join(maybe_broadcast(supervisors, broadcast_supervisors),
                              "team", "left")
            .select("team", *KPI_COLUMNS, "supervisor_id", "name", "hire_date"))


def agent_rank_in_team(agent_kpis_by_team_df: DataFrame) -> DataFrame:
    """Per-team agent leaderboard: best resolution rate first.

    Ties go to more interactions, then the smaller agent id; positions are
    unique and gap-free.  Computed without a per-team window (see
    :mod:`callboard.operators.ranking`).
    """
    ranked = positions_within_groups(
        agent_kpis_by_team_df.where(F.col("team").isNotNull()),
        ["team"],
        [F.col("resolution_rate").desc_nulls_last(),
         F.col("num_interactions").desc_nulls_last(),
         F.col("agent_id").asc_nulls_last()],
        position_col="position", group_size_col="team_agents")
    return ranked.select("team", "position", "agent_id", "num_interactions",
                         "resolution_rate", "avg_interaction_duration",
                         F.col("team_agents").cast("long").alias("team_agents"))


def kpi_reconciliation(totals: DataFrame) -> DataFrame:
    """One row checking that agent, team and leaderboard totals add up.

    ``totals`` are :func:`agent_totals` with teams and supervisors.  One
    aggregate sums every level at once (grouping sets), a second one adds
    up the groups of each level.
    """
    supervised = F.col("supervisor_id").isNotNull()
    rows = totals.select(
        "agent_id", "team", "supervisor_name", supervised.alias("supervised"),
        "interactions", "resolved",
        F.when(supervised, F.col("interactions")).otherwise(0).alias("supervised_interactions"))
    board = ["team", "supervised", "supervisor_name"]
    groups = rows.groupingSets([[], ["agent_id"], ["team"], board], "agent_id", *board).agg(
        F.grouping("agent_id").alias("no_agent"), F.grouping("team").alias("no_team"),
        F.grouping("supervised").alias("no_board"), F.sum("interactions").alias("all_rows"),
        F.sum("resolved").alias("resolved_rows"),
        F.sum("supervised_interactions").alias("supervised_rows"))
    whole = (F.col("no_agent") == 1) & (F.col("no_team") == 1)
    by_agent = F.col("no_agent") == 0
    by_team = (F.col("no_team") == 0) & (F.col("no_board") == 1)
    on_board = (F.col("no_board") == 0) & F.col("supervised")

    def total(level: Column, of: str, name: str) -> Column:
        return F.coalesce(F.sum(F.when(level, F.col(of))), F.lit(0)).cast("long").alias(name)

    row = groups.agg(
        total(whole, "all_rows", "enriched_rows"), total(by_agent, "all_rows", "agent_sum"),
        total(by_team, "all_rows", "team_sum"), total(whole, "supervised_rows", "supervised_rows"),
        total(on_board, "all_rows", "leaderboard_sum"), total(whole, "resolved_rows", "resolved_rows"),
        total(by_agent, "resolved_rows", "agent_resolved_sum"))
    consistent = ((F.col("enriched_rows") == F.col("agent_sum"))
                  & (F.col("agent_sum") == F.col("team_sum"))
                  & (F.col("supervised_rows") == F.col("leaderboard_sum"))
                  & (F.col("resolved_rows") == F.col("agent_resolved_sum")))
    return row.withColumn("consistent", consistent)
