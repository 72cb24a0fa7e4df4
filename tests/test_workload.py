"""Staffing reports against reference SQL and rows counted by hand."""

import pytest

from callboard.operators import workload
from callboard.plans import queries, queries_sql, workload_sql
from tests.helpers import assert_same_rows, data_dir, duckdb_over, spark_rows, sql_rows

REPORTS = {"repeat_contacts": workload_sql.REPEAT_CONTACTS_SQL,
           "agent_hourly_load": workload_sql.AGENT_HOURLY_LOAD_SQL,
           "team_daily_backlog": workload_sql.TEAM_DAILY_BACKLOG_SQL,
           "team_peak_concurrency": workload_sql.TEAM_PEAK_CONCURRENCY_SQL,
           "customer_cases": workload_sql.CUSTOMER_CASES_SQL,
           "stale_publications": workload_sql.STALE_PUBLICATIONS_SQL,
           "agent_busy_time": workload_sql.AGENT_BUSY_TIME_SQL,
           "issue_adjusted_resolution": workload_sql.ISSUE_ADJUSTED_RESOLUTION_SQL,
           "team_at_contact": workload_sql.TEAM_AT_CONTACT_SQL,
           "agent_id_repair": workload_sql.AGENT_ID_REPAIR_SQL}


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_sql(spark, name, folder):
    got = getattr(queries, name)(spark, data_dir(folder))
    assert_same_rows(spark_rows(got), sql_rows(duckdb_over(data_dir(folder)), REPORTS[name]))


def contacts(spark, rows):
    return spark.createDataFrame(
        rows, "interaction_id string, agent_id string, customer_id string, start string, end string, "
              "issue_type string, resolution string, team string") \
        .selectExpr("*", "cast(start as timestamp) start_time", "cast(end as timestamp) end_time")


# Made-up contacts: C1 returns after exactly 24 hours, C2 a second too late,
# and C3's only other contact starts at the very end of the first.
ROWS = [("1", "A", "C1", "2025-03-01 09:00:00", "2025-03-01 10:00:00", "billing", "Resolved", "X"),
        ("2", "B", "C1", "2025-03-02 10:00:00", None, "other", "Pending", "Y"),
        ("3", "A", "C2", "2025-03-01 09:30:00", "2025-03-01 10:00:00", "billing", "Resolved", "X"),
        ("4", "A", "C2", "2025-03-02 10:00:01", "2025-03-03 00:00:00", "billing", "Pending", "X"),
        ("5", "A", "C3", "2025-03-01 09:59:59", "2025-03-01 10:00:00", None, "Resolved", None),
        ("6", "A", "C3", "2025-03-01 10:00:00", "2025-03-01 10:30:00", None, "Pending", None)]


def test_repeat_contacts_by_hand(spark):
    got = sorted(map(tuple, workload.repeat_contacts(contacts(spark, ROWS)).collect()), key=str)
    assert got == [("X", "billing", 2, 1, 1, 0.5), (None, None, 1, 0, 0, 1.0)]


def test_hourly_load_by_hand(spark):
    got = {(r[0], r[1].strftime("%d %H")): r[2:] for r in workload.agent_hourly_load(contacts(spark, ROWS)).collect()}
    assert {k: tuple(v) for k, v in got.items()} == {
        ("A", "01 09"): (3, (3600 + 1800 + 1) / 60), ("B", "02 10"): (1, None),
        ("A", "02 10"): (1, (13 * 3600 + 3599) / 60), ("A", "01 10"): (1, 30.0)}


def test_daily_backlog_by_hand(spark):
    got = {(r[0], r[1].day): r[2] for r in workload.team_daily_backlog(contacts(spark, ROWS)).collect()}
    assert got == {("Y", 2): 1, ("X", 2): 1}


def test_peaks_by_hand(spark):
    got = {(r[0], r[1].day): (r[2], r[3].strftime("%H:%M:%S"))
           for r in workload.team_peak_concurrency(contacts(spark, ROWS)).collect()}
    assert got == {("X", 1): (2, "09:30:00"), ("X", 2): (1, "10:00:01"), (None, 1): (1, "09:59:59")}


def test_cases_by_hand(spark):
    got = sorted((r[0], r[1].strftime("%d %H:%M"), *r[3:]) for r in workload.customer_cases(contacts(spark, ROWS)).collect())
    assert got == [("C1", "01 09:00", 1, 1, 1, True), ("C1", "02 10:00", 1, 1, 1, False),
                   ("C2", "01 09:30", 1, 1, 1, True), ("C2", "02 10:00", 1, 1, 1, False),
                   ("C3", "01 09:59", 2, 1, 0, False)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restatement_equals_cleaning_what_had_landed(spark, folder):
    """Plain version: the daily report over the rows that had landed, day by day."""
    con = duckdb_over(data_dir(folder))
    final = {r[:2]: r for r in sql_rows(con, queries_sql.DAILY_TEAM_KPIS_SQL) if r[1] is not None}
    con.execute("CREATE TABLE landed AS SELECT * FROM interactions")
    first = {}
    for _, day in sorted({d for _, d in final} | {("date", str(d)) for d, in con.sql(
            "SELECT DISTINCT CAST(start_time AS DATE) FROM landed WHERE start_time IS NOT NULL").fetchall()}):
        con.execute(f"CREATE OR REPLACE VIEW interactions AS SELECT * FROM landed "
                    f"WHERE ingested_at < TIMESTAMPTZ '{day} 00:00:00+00' + INTERVAL 1 DAY")
        first |= {r[:2]: r for r in sql_rows(con, queries_sql.DAILY_TEAM_KPIS_SQL) if r[1] == ("date", day)}
    none = (None, None, 0, None, None, None, None)
    expected = []
    for key in first.keys() | final.keys():
        a, b = first.get(key, none), final.get(key, none)
        expected.append((*key, a[2], b[2], a[3], b[3], a[6], b[6]))
    got = queries.daily_kpi_restatement(spark, data_dir(folder))
    assert_same_rows(spark_rows(got), expected)
