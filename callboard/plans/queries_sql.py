"""Reference SQL (DuckDB dialect) stating what the reports in
:mod:`callboard.plans.queries` return.

Each constant is a complete query over views named ``interactions``,
``agents``, ``supervisors`` and ``publish_log``.  The tests run them with
DuckDB and compare with the Spark jobs.  Whole seconds are taken as
``epoch_us // 1000000`` and UTC dates from epoch days, so nothing depends on a
session time zone; means divide exact integer sums, as the jobs do.
"""

_CLEAN_INTERACTIONS = """
clean_interactions AS (
  SELECT interaction_id, agent_id, customer_id, start_time, end_time, issue_type,
         resolution, batch_id, ingested_at
  FROM interactions
  WHERE interaction_id IS NOT NULL AND agent_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY interaction_id
    ORDER BY end_time DESC NULLS LAST, start_time DESC NULLS LAST,
             agent_id ASC NULLS LAST, customer_id ASC NULLS LAST,
             issue_type ASC NULLS LAST, resolution ASC NULLS LAST,
             batch_id ASC NULLS LAST, ingested_at ASC NULLS LAST) = 1
)"""

_CLEAN_AGENTS = """
agents_one AS (
  SELECT agent_id, name, team, hire_date FROM agents
  QUALIFY row_number() OVER (
    PARTITION BY agent_id
    ORDER BY hire_date DESC NULLS LAST, name ASC NULLS LAST, team ASC NULLS LAST) = 1
),
clean_agents AS (
  SELECT agent_id, coalesce(name, 'Unknown') AS name, team, hire_date FROM agents_one
)"""

_CLEAN_SUPERVISORS = """
supervisors_one AS (
  SELECT supervisor_id, name, team, hire_date FROM supervisors
  QUALIFY row_number() OVER (
    PARTITION BY supervisor_id
    ORDER BY hire_date DESC NULLS LAST, name ASC NULLS LAST, team ASC NULLS LAST) = 1
),
clean_supervisors AS (
  SELECT supervisor_id, coalesce(name, 'Unknown') AS name, team, hire_date
  FROM supervisors_one
)"""

_ENRICHED = """
enriched_all AS (
  SELECT i.interaction_id, i.agent_id, i.customer_id, i.start_time, i.end_time,
         i.issue_type, i.resolution, a.name AS agent_name, a.team,
         s.supervisor_id, s.name AS supervisor_name, s.hire_date,
         (epoch_us(i.end_time) // 1000000 - epoch_us(i.start_time) // 1000000) AS duration_s,
         CAST(epoch_us(i.end_time) // 1000000 - epoch_us(i.start_time) // 1000000 AS DOUBLE)
           / CAST(60 AS DOUBLE) AS interaction_duration,
         CASE WHEN i.resolution = 'Resolved' THEN 'Resolved' ELSE 'Not Resolved' END
           AS resolution_status
  FROM clean_interactions i
  LEFT JOIN clean_agents a ON i.agent_id = a.agent_id
  LEFT JOIN clean_supervisors s ON a.team = s.team
)"""

_WITH_ALL = "WITH " + ",".join([_CLEAN_INTERACTIONS, _CLEAN_AGENTS, _CLEAN_SUPERVISORS,
                                 _ENRICHED])
_WITH_CLEAN = "WITH " + _CLEAN_INTERACTIONS
_WITH_CLEAN_AGENTS = "WITH " + ",".join([_CLEAN_INTERACTIONS, _CLEAN_AGENTS])

_ENRICHED_COLUMNS = """interaction_id, agent_id, customer_id, start_time, end_time,
  issue_type, resolution, agent_name, team, supervisor_id, supervisor_name, hire_date,
  interaction_duration, resolution_status"""

_KPIS = """count(*) AS num_interactions,
  CAST(sum(duration_s) AS DOUBLE) / CAST(count(duration_s) AS DOUBLE) / CAST(60 AS DOUBLE)
    AS avg_interaction_duration,
  count(*) FILTER (WHERE resolution_status = 'Resolved') AS resolved_interactions,
  count(*) AS total_interactions,
  CAST(count(*) FILTER (WHERE resolution_status = 'Resolved') AS DOUBLE)
    / CAST(count(*) AS DOUBLE) AS resolution_rate"""

_UTC_DAY = "(DATE '1970-01-01' + CAST(epoch_us({c}) // 86400000000 AS INTEGER))"
_MICROS = "(epoch_us({b}) - epoch_us({a}))"
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

CLEAN_INTERACTIONS_SQL = _WITH_CLEAN + " SELECT * FROM clean_interactions"

INTERACTIONS_MISSING_IDS_SQL = """
SELECT *, CASE WHEN interaction_id IS NULL THEN 'missing_interaction_id'
               ELSE 'missing_agent_id' END AS reason
FROM interactions WHERE interaction_id IS NULL OR agent_id IS NULL"""

INTERACTION_VERSION_CONFLICTS_SQL = """
SELECT interaction_id, count(*) AS versions, sum(n)::BIGINT AS deliveries,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM (SELECT interaction_id, agent_id, customer_id, start_time, end_time, issue_type,
             resolution, batch_id, ingested_at, count(*) AS n
      FROM interactions WHERE interaction_id IS NOT NULL
      GROUP BY interaction_id, agent_id, customer_id, start_time, end_time, issue_type,
               resolution, batch_id, ingested_at)
GROUP BY interaction_id HAVING count(*) >= 2"""

CLEAN_AGENTS_SQL = "WITH " + _CLEAN_AGENTS + " SELECT * FROM clean_agents"

AGENT_ROSTER_CONFLICTS_SQL = """
SELECT agent_id, count(*) AS versions, sum(n)::BIGINT AS roster_rows,
       count(DISTINCT team) AS teams
FROM (SELECT agent_id, name, team, hire_date, count(*) AS n FROM agents
      GROUP BY agent_id, name, team, hire_date)
GROUP BY agent_id HAVING count(*) >= 2"""

CLEAN_SUPERVISORS_SQL = "WITH " + _CLEAN_SUPERVISORS + " SELECT * FROM clean_supervisors"

INTERACTIONS_WITH_AGENTS_SQL = _WITH_CLEAN_AGENTS + """
SELECT i.interaction_id, i.agent_id, i.customer_id, i.start_time, i.end_time,
       i.issue_type, i.resolution, a.name AS agent_name, a.team, a.hire_date AS agent_hire_date
FROM clean_interactions i LEFT JOIN clean_agents a ON i.agent_id = a.agent_id"""

ENRICHED_INTERACTIONS_SQL = _WITH_ALL + f" SELECT {_ENRICHED_COLUMNS} FROM enriched_all"

INTERACTION_DURATION_SQL = _WITH_CLEAN + """
SELECT interaction_id, start_time, end_time,
       CAST(epoch_us(end_time) // 1000000 - epoch_us(start_time) // 1000000 AS DOUBLE)
         / CAST(60 AS DOUBLE) AS interaction_duration
FROM clean_interactions"""

RESOLUTION_STATUS_SQL = _WITH_CLEAN + """
SELECT interaction_id, resolution,
       CASE WHEN resolution = 'Resolved' THEN 'Resolved' ELSE 'Not Resolved' END
         AS resolution_status
FROM clean_interactions"""

AGENT_KPIS_SQL = _WITH_ALL + f" SELECT agent_id, {_KPIS} FROM enriched_all GROUP BY agent_id"

AGENT_KPIS_BY_TEAM_SQL = _WITH_ALL + \
    f" SELECT agent_id, team, {_KPIS} FROM enriched_all GROUP BY agent_id, team"

TEAM_KPIS_SQL = _WITH_ALL + f" SELECT team, {_KPIS} FROM enriched_all GROUP BY team"

DAILY_TEAM_KPIS_SQL = _WITH_ALL + f"""
SELECT team, {_UTC_DAY.format(c='start_time')} AS day, {_KPIS}
FROM enriched_all GROUP BY ALL"""

ISSUE_TYPE_KPIS_SQL = _WITH_ALL + \
    f" SELECT issue_type, {_KPIS} FROM enriched_all GROUP BY issue_type"

SUPERVISOR_KPIS_SQL = _WITH_ALL + f"""
SELECT supervisor_id, supervisor_name, team, {_KPIS}
FROM enriched_all WHERE supervisor_id IS NOT NULL
GROUP BY supervisor_id, supervisor_name, team"""

SUPERVISOR_LEADERBOARD_SQL = _WITH_ALL + f"""
SELECT team, supervisor_name, {_KPIS}
FROM enriched_all WHERE supervisor_id IS NOT NULL
GROUP BY team, supervisor_name
ORDER BY resolution_rate DESC, team, supervisor_name"""

AGENT_RANK_IN_TEAM_SQL = _WITH_ALL + f"""
, k AS (SELECT agent_id, team, {_KPIS} FROM enriched_all GROUP BY agent_id, team)
SELECT team,
       CAST(row_number() OVER (PARTITION BY team
            ORDER BY resolution_rate DESC, num_interactions DESC, agent_id ASC) AS INTEGER)
         AS position,
       agent_id, num_interactions, resolution_rate, avg_interaction_duration,
       count(*) OVER (PARTITION BY team) AS team_agents
FROM k WHERE team IS NOT NULL"""

KPI_RECONCILIATION_SQL = _WITH_ALL + f"""
, a AS (SELECT agent_id, {_KPIS} FROM enriched_all GROUP BY agent_id),
  t AS (SELECT team, {_KPIS} FROM enriched_all GROUP BY team),
  l AS (SELECT team, supervisor_name, {_KPIS} FROM enriched_all
        WHERE supervisor_id IS NOT NULL GROUP BY team, supervisor_name),
  r AS (SELECT
    (SELECT count(*) FROM enriched_all) AS enriched_rows,
    (SELECT coalesce(sum(num_interactions), 0) FROM a)::BIGINT AS agent_sum,
    (SELECT coalesce(sum(num_interactions), 0) FROM t)::BIGINT AS team_sum,
    (SELECT count(*) FROM enriched_all WHERE supervisor_id IS NOT NULL) AS supervised_rows,
    (SELECT coalesce(sum(num_interactions), 0) FROM l)::BIGINT AS leaderboard_sum,
    (SELECT count(*) FROM enriched_all WHERE resolution_status = 'Resolved') AS resolved_rows,
    (SELECT coalesce(sum(resolved_interactions), 0) FROM a)::BIGINT AS agent_resolved_sum)
SELECT *, (enriched_rows = agent_sum AND agent_sum = team_sum
           AND supervised_rows = leaderboard_sum AND resolved_rows = agent_resolved_sum)
          AS consistent
FROM r"""

RESOLUTION_VALUE_AUDIT_SQL = _WITH_CLEAN + f"""
SELECT resolution, count(*) AS n_rows,
       coalesce(resolution = 'Resolved', false) AS counts_as_resolved,
       coalesce(lower({_TRIM.format(c='resolution')}) LIKE 'resolved%', false)
         AS looks_resolved
FROM clean_interactions GROUP BY resolution"""

DURATION_ANOMALIES_SQL = _WITH_CLEAN + """
, d AS (SELECT agent_id,
               CAST(epoch_us(end_time) // 1000000 - epoch_us(start_time) // 1000000 AS DOUBLE)
                 / CAST(60 AS DOUBLE) AS m
        FROM clean_interactions)
SELECT agent_id, count(*) AS total_rows,
       count(*) FILTER (WHERE m IS NULL) AS missing,
       count(*) FILTER (WHERE m < 0) AS negative,
       count(*) FILTER (WHERE m > 480) AS over_8h
FROM d GROUP BY agent_id
HAVING count(*) FILTER (WHERE m IS NULL OR m < 0 OR m > 480) > 0"""

OPEN_INTERACTIONS_SQL = _WITH_ALL + """
SELECT team, count(DISTINCT interaction_id) AS open_rows, min(start_time) AS oldest_start
FROM enriched_all WHERE end_time IS NULL GROUP BY team"""

AGENT_COVERAGE_SQL = _WITH_CLEAN_AGENTS + """
SELECT coalesce(i.agent_id, a.agent_id) AS agent_id, i.interaction_id, i.customer_id,
       i.start_time, i.end_time, i.issue_type, i.resolution, a.name, a.team, a.hire_date
FROM clean_interactions i FULL OUTER JOIN clean_agents a ON i.agent_id = a.agent_id"""

IDLE_AGENTS_SQL = _WITH_CLEAN_AGENTS + """
SELECT * FROM clean_agents a
WHERE NOT EXISTS (SELECT 1 FROM clean_interactions i WHERE i.agent_id = a.agent_id)"""

UNROSTERED_INTERACTIONS_SQL = _WITH_CLEAN_AGENTS + f"""
SELECT i.agent_id, count(*) AS interactions, min(i.start_time) AS first_start,
       max(i.start_time) AS last_start,
       EXISTS (SELECT 1 FROM clean_agents r
               WHERE r.agent_id = upper({_TRIM.format(c='i.agent_id')})) AS trimmed_upper_match
FROM clean_interactions i
WHERE NOT EXISTS (SELECT 1 FROM clean_agents a WHERE a.agent_id = i.agent_id)
GROUP BY i.agent_id"""

SUPERVISOR_TEAM_CONFLICTS_SQL = "WITH " + _CLEAN_SUPERVISORS + """
SELECT team, count(*) AS supervisors, list(supervisor_id ORDER BY supervisor_id)
         AS supervisor_ids
FROM clean_supervisors WHERE team IS NOT NULL GROUP BY team HAVING count(*) >= 2"""

UNSUPERVISED_TEAMS_SQL = _WITH_ALL + """
, t AS (SELECT team, count(*) AS agents FROM clean_agents
        WHERE team IS NOT NULL
          AND team NOT IN (SELECT team FROM clean_supervisors WHERE team IS NOT NULL)
        GROUP BY team)
SELECT t.team, t.agents,
       (SELECT count(*) FROM clean_interactions i JOIN clean_agents a
          ON i.agent_id = a.agent_id WHERE a.team = t.team) AS interactions
FROM t"""

_PUBLISHED = "(SELECT DISTINCT * FROM publish_log WHERE published_at IS NOT NULL)"

DASHBOARD_LATENCY_SQL = f"""
WITH p AS (SELECT team, {_MICROS.format(a='end_time', b='published_at')} AS lat
           FROM {_PUBLISHED})
SELECT team, count(*) AS published_rows,
       CAST(sum(lat) AS DOUBLE) / CAST(count(lat) AS DOUBLE) / 1e6 AS avg_latency_s,
       max(lat) / 1e6 AS max_latency_s,
       count(*) FILTER (WHERE lat < 0) AS negative_rows
FROM p GROUP BY team"""

DATA_FRESHNESS_SQL = f"""
WITH p AS (SELECT team, {_MICROS.format(a='ingested_at', b='published_at')} AS f
           FROM {_PUBLISHED})
SELECT team, count(*) AS published_rows,
       CAST(sum(f) AS DOUBLE) / CAST(count(f) AS DOUBLE) / 1e6 AS avg_freshness_s,
       max(f) / 1e6 AS max_freshness_s
FROM p GROUP BY team"""

BATCH_THROUGHPUT_SQL = f"""
WITH b AS (SELECT batch_id, count(*) AS published_rows,
                  (epoch_us(max(published_at)) - epoch_us(min(batch_started_at))) / 1e6
                    AS processing_s
           FROM {_PUBLISHED} GROUP BY batch_id)
SELECT batch_id, published_rows, processing_s,
       CASE WHEN processing_s > 0 THEN published_rows / processing_s END AS rows_per_s
FROM b"""

DATA_INTEGRITY_SQL = "WITH " + _CLEAN_AGENTS + """
, r AS (SELECT i.*, EXISTS (SELECT 1 FROM clean_agents a WHERE a.agent_id = i.agent_id)
                     AS known
        FROM interactions i),
  c AS (SELECT batch_id, interaction_id, count(*) AS n,
               count(*) FILTER (WHERE interaction_id IS NOT NULL AND agent_id IS NOT NULL
                                AND start_time IS NOT NULL AND end_time IS NOT NULL)
                 AS complete,
               count(*) FILTER (WHERE known AND start_time IS NOT NULL
                                AND end_time IS NOT NULL AND end_time >= start_time
                                AND interaction_id IS NOT NULL) AS base_ok
        FROM r GROUP BY batch_id, interaction_id)
SELECT batch_id, sum(n)::BIGINT AS raw_rows,
       CAST(100 AS DOUBLE) * sum(complete) / sum(n) AS complete_pct,
       CAST(100 AS DOUBLE) * sum(CASE WHEN interaction_id IS NOT NULL AND n = 1
                                      THEN base_ok ELSE 0 END) / sum(n) AS consistent_pct
FROM c GROUP BY batch_id"""

LATE_ARRIVALS_SQL = _WITH_CLEAN + f"""
, d AS (SELECT {_UTC_DAY.format(c='end_time')} AS end_date,
               {_MICROS.format(a='end_time', b='ingested_at')} AS delay
        FROM clean_interactions WHERE end_time IS NOT NULL)
SELECT end_date, count(*) AS ended_rows,
       count(*) FILTER (WHERE delay > 3600000000) AS late_rows,
       max(delay) / 1e6 AS max_delay_s
FROM d GROUP BY end_date"""

PUBLISH_BACKLOG_SQL = _WITH_CLEAN + """
, log AS (SELECT DISTINCT * FROM publish_log)
SELECT c.interaction_id, c.agent_id, c.batch_id, c.ingested_at,
       (SELECT count(*) FROM log p WHERE p.interaction_id = c.interaction_id
          AND p.published_at IS NULL) AS failed_attempts
FROM clean_interactions c
WHERE NOT EXISTS (SELECT 1 FROM log p WHERE p.interaction_id = c.interaction_id
                  AND p.published_at IS NOT NULL)"""

HEAVY_HITTER_AGENTS_SQL = _WITH_CLEAN + """
, c AS (SELECT agent_id, count(*) AS est_rows FROM clean_interactions GROUP BY agent_id)
SELECT CAST(row_number() OVER (ORDER BY est_rows DESC, agent_id ASC) AS INTEGER) AS position,
       agent_id, est_rows
FROM c ORDER BY est_rows DESC, agent_id ASC LIMIT 10"""
