"""Reference SQL (DuckDB) for the staffing reports and outdated publications."""

from callboard.plans.queries_sql import _WITH_ALL

_TEAMED = _WITH_ALL + """
, teamed AS (SELECT i.*, a.team FROM clean_interactions i LEFT JOIN agents_one a USING (agent_id))"""

REPEAT_CONTACTS_SQL = _TEAMED + """
, resolved AS (SELECT * FROM teamed WHERE resolution = 'Resolved' AND customer_id IS NOT NULL AND end_time IS NOT NULL)
, judged AS (SELECT r.*, EXISTS (SELECT 1 FROM teamed n WHERE n.customer_id = r.customer_id
    AND n.interaction_id <> r.interaction_id AND n.start_time > r.end_time
    AND n.start_time <= r.end_time + INTERVAL 24 HOUR) AS again FROM resolved r)
SELECT team, issue_type, count(*), count(*) FILTER (again), count(DISTINCT customer_id) FILTER (again),
    1 - count(*) FILTER (again) / count(*)
FROM judged GROUP BY team, issue_type"""

AGENT_HOURLY_LOAD_SQL = _WITH_ALL + """
SELECT agent_id, date_trunc('hour', start_time), count(*),
    sum(CAST(floor(epoch(end_time)) - floor(epoch(start_time)) AS BIGINT)) / 60.0
FROM clean_interactions WHERE start_time IS NOT NULL GROUP BY ALL"""

TEAM_DAILY_BACKLOG_SQL = _TEAMED + """
, days AS (SELECT DISTINCT CAST(start_time AS DATE) AS day FROM teamed WHERE start_time IS NOT NULL)
SELECT team, day, count(*) FROM teamed JOIN days ON CAST(start_time AS DATE) <= day
    AND (end_time IS NULL OR CAST(end_time AS DATE) > day)
GROUP BY team, day"""


TEAM_PEAK_CONCURRENCY_SQL = _TEAMED + """
, ran AS (SELECT * FROM teamed WHERE end_time > start_time)
, running AS (SELECT s.team, s.start_time AS instant, count(DISTINCT r.interaction_id) AS n
  FROM ran s JOIN ran r ON r.team IS NOT DISTINCT FROM s.team
    AND r.start_time <= s.start_time AND r.end_time > s.start_time
  GROUP BY s.team, s.start_time)
SELECT team, CAST(instant AS DATE) AS day, max(n), arg_max(instant, (n, -epoch_us(instant)))
FROM running GROUP BY ALL"""

CUSTOMER_CASES_SQL = _TEAMED + """
, contacts AS (SELECT *, start_time - lag(start_time) OVER (PARTITION BY customer_id ORDER BY start_time) AS gap
  FROM teamed WHERE customer_id IS NOT NULL AND start_time IS NOT NULL)
, numbered AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 24 HOUR)
    OVER (PARTITION BY customer_id ORDER BY start_time) AS number FROM contacts)
, dated AS (SELECT *, max(start_time) OVER (PARTITION BY customer_id, number) AS last_start FROM numbered)
SELECT customer_id, min(start_time), last_start, count(*), count(DISTINCT agent_id), count(DISTINCT team),
    count(*) FILTER (start_time = last_start AND resolution = 'Resolved') > 0
FROM dated GROUP BY customer_id, number, last_start"""

STALE_PUBLICATIONS_SQL = _WITH_ALL + """
, shown AS (SELECT * FROM publish_log WHERE published_at IS NOT NULL
  QUALIFY published_at = max(published_at) OVER (PARTITION BY interaction_id))
SELECT DISTINCT c.interaction_id, c.agent_id, c.end_time, s.published_at
FROM clean_interactions c JOIN shown s USING (interaction_id)
WHERE NOT EXISTS (SELECT 1 FROM shown o WHERE o.interaction_id = c.interaction_id
    AND o.agent_id = c.agent_id AND o.end_time IS NOT DISTINCT FROM c.end_time)"""

AGENT_BUSY_TIME_SQL = _WITH_ALL + """
, ran AS (SELECT agent_id, epoch_us(start_time) AS s, epoch_us(end_time) AS e FROM clean_interactions
          WHERE end_time > start_time)
, days AS (SELECT DISTINCT s // 86400000000 AS day FROM ran)
, parts AS (SELECT agent_id, day, greatest(s, day * 86400000000) AS s, least(e, (day + 1) * 86400000000) AS e
            FROM ran JOIN days ON s < (day + 1) * 86400000000 AND e > day * 86400000000)
, edges AS (SELECT agent_id, day, s AS moment, 1 AS step FROM parts UNION ALL SELECT agent_id, day, e, -1 FROM parts)
, spans AS (SELECT agent_id, day, sum(sum(step)) OVER w AS running, lead(moment) OVER w - moment AS span
            FROM edges GROUP BY agent_id, day, moment WINDOW w AS (PARTITION BY agent_id, day ORDER BY moment))
SELECT agent_id, DATE '1970-01-01' + CAST(day AS INTEGER), coalesce(sum(span) FILTER (running > 0), 0) / 6e7,
    coalesce(sum(span) FILTER (running > 1), 0) / 6e7, sum(running * span) / 6e7
FROM spans GROUP BY agent_id, day"""

ISSUE_ADJUSTED_RESOLUTION_SQL = _WITH_ALL + """
, rated AS (SELECT agent_id, CAST(coalesce(resolution = 'Resolved', false) AS INTEGER) AS resolved,
              avg(CAST(coalesce(resolution = 'Resolved', false) AS INTEGER)) OVER (PARTITION BY issue_type) AS rate
            FROM clean_interactions)
SELECT agent_id, count(*), sum(resolved), sum(rate), CASE WHEN sum(rate) > 0 THEN sum(resolved) / sum(rate) END
FROM rated GROUP BY agent_id"""

TEAM_AT_CONTACT_SQL = _WITH_ALL + """
, held AS (SELECT i.interaction_id, a.team FROM clean_interactions i JOIN agents a
             ON i.agent_id = a.agent_id AND i.start_time IS NOT NULL AND (a.hire_date IS NULL OR a.hire_date <= i.start_time)
           QUALIFY row_number() OVER (PARTITION BY i.interaction_id ORDER BY a.hire_date DESC NULLS LAST,
                                      a.name NULLS LAST, a.team NULLS LAST) = 1)
SELECT i.interaction_id, i.agent_id, i.start_time, h.team, a.team
FROM clean_interactions i LEFT JOIN held h USING (interaction_id) LEFT JOIN agents_one a ON a.agent_id = i.agent_id"""

AGENT_ID_REPAIR_SQL = _WITH_ALL + r"""
, roster AS (SELECT DISTINCT agent_id, upper(trim(agent_id, E' \t\r\n')) AS plain FROM agents)
, typed AS (SELECT agent_id, upper(trim(agent_id, E' \t\r\n')) AS plain, count(*) AS interactions
            FROM clean_interactions WHERE agent_id NOT IN (SELECT agent_id FROM roster) GROUP BY agent_id)
, pairs AS (SELECT t.agent_id, r.agent_id AS meant, levenshtein(t.plain, r.plain) AS distance
            FROM typed t JOIN roster r ON levenshtein(t.plain, r.plain) <= 1
            QUALIFY distance = min(distance) OVER (PARTITION BY t.agent_id))
SELECT t.agent_id, t.interactions, min(distance), count(meant), CASE WHEN count(meant) = 1 THEN min(meant) END
FROM typed t LEFT JOIN pairs p USING (agent_id) GROUP BY ALL"""
