"""One callable per named report, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the input tables as ``<table>.parquet``
(see :mod:`callboard.sources.tables`).  Every callable reads whole tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.functions.expressions import utc_date
from callboard.operators import approx, audits, cleaning, forecast, kpis, metrics, roster, workload
from callboard.operators.enrichment import enriched_interactions as _enrich
from callboard.operators.enrichment import interactions_with_agents as _with_agents
from callboard.operators.enrichment import with_team_and_supervisor
from callboard.operators.joins import fits_broadcast
from callboard.session import checkpoint_root
from callboard.sources.tables import read_inputs, read_table


def _interactions(spark, data_dir):
    return read_table(spark, data_dir, "interactions")


def _clean(spark, data_dir):
    return cleaning.clean_interactions(_interactions(spark, data_dir))


def _agents_raw(spark, data_dir):
    return read_table(spark, data_dir, "agents")


def _clean_agents(spark, data_dir):
    return cleaning.clean_agents(_agents_raw(spark, data_dir))


def _clean_supervisors(spark, data_dir):
    return cleaning.clean_supervisors(read_table(spark, data_dir, "supervisors"))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean interactions with agent and supervisor columns, duration, status."""
    inputs = read_inputs(spark, data_dir)
    return _enrich(inputs.interactions, inputs.agents, inputs.supervisors)


# -- cleaning -------------------------------------------------------------

def clean_interactions(spark, data_dir):
    return _clean(spark, data_dir)


def interactions_missing_ids(spark, data_dir):
    return cleaning.interactions_missing_ids(_interactions(spark, data_dir))


def interaction_version_conflicts(spark, data_dir):
    return audits.interaction_version_conflicts(_interactions(spark, data_dir))


def clean_agents(spark, data_dir):
    return _clean_agents(spark, data_dir)


def agent_roster_conflicts(spark, data_dir):
    return audits.agent_roster_conflicts(_agents_raw(spark, data_dir))


def clean_supervisors(spark, data_dir):
    return _clean_supervisors(spark, data_dir)


# -- enrichment -----------------------------------------------------------

def interactions_with_agents(spark, data_dir):
    agents = _agents_raw(spark, data_dir)
    return _with_agents(_clean(spark, data_dir), cleaning.clean_agents(agents),
                        fits_broadcast(agents))


def enriched_interactions(spark, data_dir):
    return enriched(spark, data_dir)


def interaction_duration(spark, data_dir):
    return audits.interaction_durations(_clean(spark, data_dir))


def resolution_status(spark, data_dir):
    return audits.resolution_statuses(_clean(spark, data_dir))


# -- KPI reports ----------------------------------------------------------

def kpi_totals(spark, data_dir, *keys, clean=None):
    """KPI totals per agent (and ``keys``) with the agent's team and supervisor."""
    return with_team_and_supervisor(kpis.agent_totals(clean or _clean(spark, data_dir), *keys),
                                    _clean_agents(spark, data_dir),
                                    _clean_supervisors(spark, data_dir))


def agent_kpis(spark, data_dir):
    return kpis.agent_kpis(kpi_totals(spark, data_dir))


def team_kpis(spark, data_dir):
    return kpis.team_kpis(kpi_totals(spark, data_dir))


def daily_team_kpis(spark, data_dir):
    return kpis.daily_team_kpis(kpi_totals(spark, data_dir, utc_date("start_time").alias("day")))


def daily_kpi_restatement(spark, data_dir):
    closed = cleaning.clean_at_end_of_day(_interactions(spark, data_dir))
    first = kpis.daily_team_kpis(kpi_totals(spark, data_dir, F.col("day"), clean=closed))
    return kpis.daily_kpi_restatement(first, daily_team_kpis(spark, data_dir))


def issue_type_kpis(spark, data_dir):
    return kpis.issue_type_kpis(kpi_totals(spark, data_dir, F.col("issue_type")))


def supervisor_kpis(spark, data_dir):
    return kpis.supervisor_kpis(kpi_totals(spark, data_dir))


def supervisor_leaderboard(spark, data_dir):
    return kpis.supervisor_leaderboard(kpi_totals(spark, data_dir))


def agent_rank_in_team(spark, data_dir):
    return kpis.agent_rank_in_team(kpis.agent_kpis_by_team(kpi_totals(spark, data_dir)))


def kpi_reconciliation(spark, data_dir):
    return kpis.kpi_reconciliation(kpi_totals(spark, data_dir))


def issue_adjusted_resolution(spark, data_dir):
    return kpis.issue_adjusted_resolution(_clean(spark, data_dir))


# -- roster ---------------------------------------------------------------

def team_at_contact(spark, data_dir):
    agents = _agents_raw(spark, data_dir)
    return roster.team_at_contact(_clean(spark, data_dir), agents, cleaning.clean_agents(agents),
                                  fits_broadcast(agents))


def agent_id_repair(spark, data_dir):
    return roster.agent_id_repair(_clean(spark, data_dir), _agents_raw(spark, data_dir))


# -- audits ---------------------------------------------------------------

def resolution_value_audit(spark, data_dir):
    return audits.resolution_value_audit(_clean(spark, data_dir))


def duration_anomalies(spark, data_dir):
    return audits.duration_anomalies(_clean(spark, data_dir))


def open_interactions(spark, data_dir):
    return audits.open_interactions(enriched(spark, data_dir))


def agent_coverage(spark, data_dir):
    agents = _agents_raw(spark, data_dir)
    return audits.agent_coverage(_clean(spark, data_dir), cleaning.clean_agents(agents),
                                 fits_broadcast(agents))


def idle_agents(spark, data_dir):
    return audits.idle_agents(_clean(spark, data_dir), _clean_agents(spark, data_dir))


def unrostered_interactions(spark, data_dir):
    return audits.unrostered_interactions(_clean(spark, data_dir), _clean_agents(spark, data_dir))


def supervisor_team_conflicts(spark, data_dir):
    return audits.supervisor_team_conflicts(_clean_supervisors(spark, data_dir))


def unsupervised_teams(spark, data_dir):
    return audits.unsupervised_teams(_clean(spark, data_dir), _clean_agents(spark, data_dir),
                                     _clean_supervisors(spark, data_dir))


# -- dashboard health -----------------------------------------------------

def _publish_log(spark, data_dir):
    return read_table(spark, data_dir, "publish_log")


def dashboard_latency(spark, data_dir):
    return metrics.dashboard_latency(_publish_log(spark, data_dir))


def data_freshness(spark, data_dir):
    return metrics.data_freshness(_publish_log(spark, data_dir))


def batch_throughput(spark, data_dir):
    return metrics.batch_throughput(_publish_log(spark, data_dir))


def data_integrity(spark, data_dir):
    agents = _agents_raw(spark, data_dir)
    return metrics.data_integrity(_interactions(spark, data_dir),
                                  cleaning.clean_agents(agents), fits_broadcast(agents))


def late_arrivals(spark, data_dir):
    return metrics.late_arrivals(_clean(spark, data_dir))


def publish_backlog(spark, data_dir):
    return metrics.publish_backlog(_clean(spark, data_dir), _publish_log(spark, data_dir))


def stale_publications(spark, data_dir):
    return metrics.stale_publications(_clean(spark, data_dir), _publish_log(spark, data_dir))


# -- approximate reports --------------------------------------------------

def handling_time_quantiles(spark, data_dir):
    return approx.handling_time_quantiles(enriched(spark, data_dir))


def approx_distinct_customers(spark, data_dir):
    return approx.approx_distinct_customers(interactions_with_agents(spark, data_dir))


def heavy_hitter_agents(spark, data_dir):
    return approx.heavy_hitter_agents(_clean(spark, data_dir))


# -- staffing -------------------------------------------------------------

def repeat_contacts(spark, data_dir):
    return workload.repeat_contacts(interactions_with_agents(spark, data_dir))


def agent_hourly_load(spark, data_dir):
    return workload.agent_hourly_load(_clean(spark, data_dir))


def agent_busy_time(spark, data_dir):
    return workload.agent_busy_time(_clean(spark, data_dir))


def team_daily_backlog(spark, data_dir):
    return workload.team_daily_backlog(interactions_with_agents(spark, data_dir))


def team_peak_concurrency(spark, data_dir):
    return workload.team_peak_concurrency(interactions_with_agents(spark, data_dir))


def customer_cases(spark, data_dir):
    return workload.customer_cases(interactions_with_agents(spark, data_dir))


def contact_volume_forecast(spark, data_dir):
    checkpoint_root(spark)
    counts = forecast.hourly_contacts(interactions_with_agents(spark, data_dir)).checkpoint()
    return forecast.contact_volume_forecast(counts)
