"""Reference SQL (DuckDB) for the jobs in :mod:`callboard.plans.stored_queries`
and :mod:`callboard.plans.live_queries`.

A stored table read back must hold exactly the rows it was written from, so
most of these restate a batch report over the same views.
"""

from callboard.plans.queries_sql import (_CLEAN_AGENTS,
                                         _CLEAN_SUPERVISORS, _ENRICHED, _ENRICHED_COLUMNS,
                                         _KPIS, _WITH_ALL, AGENT_KPIS_BY_TEAM_SQL,
                                         AGENT_KPIS_SQL, CLEAN_AGENTS_SQL,
                                         CLEAN_INTERACTIONS_SQL, ENRICHED_INTERACTIONS_SQL,
                                         TEAM_KPIS_SQL)

PARTITIONED_ROUNDTRIP_SQL = ENRICHED_INTERACTIONS_SQL

TEAM_PARTITION_SCAN_SQL = _WITH_ALL + \
    f" SELECT {_ENRICHED_COLUMNS} FROM enriched_all WHERE team = 'Self Service'"

AGENT_PARTITION_SCAN_SQL = _WITH_ALL + \
    f" SELECT {_ENRICHED_COLUMNS} FROM enriched_all WHERE agent_id = 'AG00000000'"

TEAM_AGENT_KPIS_SQL = _WITH_ALL + f"""
SELECT agent_id, {_KPIS} FROM enriched_all WHERE team = 'Self Service' GROUP BY agent_id"""

STORED_AGENT_KPIS_BY_TEAM_SQL = AGENT_KPIS_BY_TEAM_SQL

CATALOG_TABLE_WRITE_SQL = CLEAN_AGENTS_SQL

DETAILED_TEAM_REPORT_EXPORT_SQL = _WITH_ALL + f"""
, t AS (SELECT team, {_KPIS} FROM enriched_all GROUP BY team)
SELECT t.*, s.supervisor_id, s.name, s.hire_date
FROM t LEFT JOIN clean_supervisors s ON t.team = s.team"""

INTERACTION_UPSERT_SQL = CLEAN_INTERACTIONS_SQL

ENRICHED_APPEND_SQL = "WITH " + ",".join([
    """
per_batch AS (SELECT batch_id, count(*) AS n FROM interactions GROUP BY batch_id),
running AS (SELECT batch_id, sum(n) OVER (ORDER BY batch_id) AS cum, sum(n) OVER () AS total
            FROM per_batch),
median AS (SELECT min(batch_id) AS m FROM running WHERE cum * 2 >= total),
landed AS (SELECT i.*, CASE WHEN i.batch_id <= (SELECT m FROM median) THEN -1
                            ELSE i.batch_id END AS landing_group
           FROM interactions i
           WHERE interaction_id IS NOT NULL AND agent_id IS NOT NULL),
clean_interactions AS (
  SELECT * EXCLUDE (landing_group) FROM landed
  QUALIFY row_number() OVER (
    PARTITION BY interaction_id
    ORDER BY landing_group ASC, end_time DESC NULLS LAST, start_time DESC NULLS LAST,
             agent_id ASC NULLS LAST, customer_id ASC NULLS LAST,
             issue_type ASC NULLS LAST, resolution ASC NULLS LAST,
             batch_id ASC NULLS LAST, ingested_at ASC NULLS LAST) = 1)""",
    _CLEAN_AGENTS, _CLEAN_SUPERVISORS, _ENRICHED]) + \
    f" SELECT {_ENRICHED_COLUMNS} FROM enriched_all"

LIVE_AGENT_DASHBOARD_SQL = AGENT_KPIS_SQL
LIVE_TEAM_DASHBOARD_SQL = TEAM_KPIS_SQL

# Plainly: the version that cleaning keeps at each landing instant, and where it changes.
INTERACTION_HISTORY_SQL = """
WITH landed AS (SELECT * FROM interactions WHERE interaction_id IS NOT NULL AND agent_id IS NOT NULL),
instants AS (SELECT DISTINCT interaction_id, ingested_at AS instant FROM landed),
valid AS (
  SELECT i.instant, l.* EXCLUDE (batch_id, ingested_at),
         row(agent_id, customer_id, start_time, end_time, issue_type, resolution) AS version
  FROM instants i JOIN landed l ON l.interaction_id = i.interaction_id AND l.ingested_at <= i.instant
  QUALIFY row_number() OVER (
    PARTITION BY i.interaction_id, i.instant
    ORDER BY end_time DESC NULLS LAST, start_time DESC NULLS LAST, agent_id ASC NULLS LAST, customer_id ASC NULLS LAST,
             issue_type ASC NULLS LAST, resolution ASC NULLS LAST) = 1),
changed AS (
  SELECT * FROM valid WINDOW w AS (PARTITION BY interaction_id ORDER BY instant)
  QUALIFY row_number() OVER w = 1 OR version IS DISTINCT FROM lag(version) OVER w)
SELECT interaction_id, instant, lead(instant) OVER (PARTITION BY interaction_id ORDER BY instant), agent_id, customer_id,
       start_time, end_time, issue_type, resolution
FROM changed"""
