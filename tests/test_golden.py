"""Hand-computed cleaning, enrichment and KPI results on a tiny input.

All rows are made up for the test.
"""

import datetime as dt

import pytest

from callboard import schemas
from callboard.operators import cleaning, kpis
from callboard.operators.enrichment import enriched_interactions


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc) if text else None


RAW_INTERACTIONS = [
    ("in1", "ag1", "cu1", "2024-01-01 09:00:00", "2024-01-01 09:10:00", "billing", "Resolved"),
    ("in1", "ag1", "cu1", "2024-01-01 09:00:00", "2024-01-01 09:10:00", "billing", "Resolved"),
    ("in2", "ag1", "cu2", "2024-01-01 09:15:00", "2024-01-01 09:20:00", "tech", "Pending"),
    ("in2", "ag1", "cu2", "2024-01-01 09:15:00", "2024-01-01 09:35:00", "tech", "Resolved"),
    ("in3", "ag2", "cu3", "2024-01-01 10:00:00", None, "tech", None),
    ("in4", "ag2", "cu1", "2024-01-01 10:30:00.900", "2024-01-01 10:31:30.100", "billing",
     "resolved"),
    ("in5", "ag3", "cu4", "2024-01-01 11:00:00", "2024-01-01 10:58:00", "sales", "Resolved"),
    ("in6", "ag4", "cu5", "2024-01-01 12:00:00", "2024-01-01 12:06:00", "sales", "Escalated"),
    ("in6", None, "cu5", "2024-01-01 12:00:00", "2024-01-01 12:30:00", "sales", "Resolved"),
    ("in7", "ag9", "cu6", "2024-01-01 13:00:00", "2024-01-01 13:04:00", "tech", "Resolved"),
    ("in8", None, "cu7", "2024-01-01 14:00:00", "2024-01-01 14:05:00", "tech", "Resolved"),
    (None, "ag1", "cu8", "2024-01-01 15:00:00", "2024-01-01 15:05:00", "tech", "Resolved"),
]
RAW_AGENTS = [
    ("ag1", "Ana", "red", "2020-01-01 00:00:00"),
    ("ag1", "Ana", "red", "2020-01-01 00:00:00"),
    ("ag2", None, "red", "2021-06-01 00:00:00"),
    ("ag3", "Chen", "blue", "2022-03-15 00:00:00"),
    ("ag4", "Dev", "green", "2023-01-10 00:00:00"),
    ("ag5", "Eli", "blue", "2023-05-01 00:00:00"),
]
RAW_SUPERVISORS = [
    ("su1", "Sam", "red", "2015-01-01 00:00:00"),
    ("su2", None, "blue", "2016-01-01 00:00:00"),
    ("su3", "Uma", "gold", "2017-01-01 00:00:00"),
]


def frames(spark, supervisors=RAW_SUPERVISORS):
    inter = spark.createDataFrame(
        [(a, b, c, ts(d), ts(e), f, g, 1, ts("2024-01-02 00:00:00"))
         for a, b, c, d, e, f, g in RAW_INTERACTIONS], schemas.INTERACTIONS_SCHEMA)
    agents = spark.createDataFrame([(a, b, c, ts(d)) for a, b, c, d in RAW_AGENTS],
                                   schemas.AGENTS_SCHEMA)
    sups = spark.createDataFrame([(a, b, c, ts(d)) for a, b, c, d in supervisors],
                                 schemas.SUPERVISORS_SCHEMA)
    return inter, agents, sups


def test_enriched_rows(spark):
    enriched = enriched_interactions(*frames(spark))
    got = {r["interaction_id"]: (r["agent_name"], r["team"], r["supervisor_name"],
                                 r["interaction_duration"], r["resolution_status"])
           for r in enriched.collect()}
    assert got == {
        "in1": ("Ana", "red", "Sam", 10.0, "Resolved"),
        "in2": ("Ana", "red", "Sam", 20.0, "Resolved"),
        "in3": ("Unknown", "red", "Sam", None, "Not Resolved"),
        "in4": ("Unknown", "red", "Sam", 1.5, "Not Resolved"),
        "in5": ("Chen", "blue", "Unknown", -2.0, "Resolved"),
        "in6": ("Dev", "green", None, 6.0, "Not Resolved"),
        "in7": (None, None, None, 4.0, "Resolved"),
    }
    assert enriched.columns == schemas.ENRICHED_COLUMNS


def test_agent_and_team_kpis(spark):
    enriched = enriched_interactions(*frames(spark))
    agents = {r["agent_id"]: (r["num_interactions"], r["avg_interaction_duration"],
                              r["resolved_interactions"], r["resolution_rate"])
              for r in kpis.agent_kpis(enriched).collect()}
    assert agents == {"ag1": (2, 15.0, 2, 1.0), "ag2": (2, 1.5, 0, 0.0),
                      "ag3": (1, -2.0, 1, 1.0), "ag4": (1, 6.0, 0, 0.0),
                      "ag9": (1, 4.0, 1, 1.0)}
    teams = {r["team"]: (r["num_interactions"], r["avg_interaction_duration"],
                         r["resolution_rate"]) for r in kpis.team_kpis(enriched).collect()}
    assert teams == {"red": (4, 10.5, 0.5), "blue": (1, -2.0, 1.0), "green": (1, 6.0, 0.0),
                     None: (1, 4.0, 1.0)}
    board = [(r["team"], r["supervisor_name"])
             for r in kpis.supervisor_leaderboard(enriched).collect()]
    assert board == [("blue", "Unknown"), ("red", "Sam")]


def test_detailed_team_report_keeps_unsupervised_teams(spark):
    inter, agents, sups = frames(spark)
    enriched = enriched_interactions(inter, agents, sups)
    report = kpis.detailed_team_report(kpis.team_kpis(enriched),
                                       cleaning.clean_supervisors(sups)).collect()
    by_team = {r["team"]: r["supervisor_id"] for r in report}
    assert by_team == {"red": "su1", "blue": "su2", "green": None, None: None}


def test_supervisor_fan_out_doubles_rows(spark):
    sups = RAW_SUPERVISORS + [("su4", "Vic", "red", "2018-01-01 00:00:00")]
    enriched = enriched_interactions(*frames(spark, sups))
    assert enriched.count() == 11
    agents = {r["agent_id"]: r["num_interactions"] for r in kpis.agent_kpis(enriched).collect()}
    assert agents["ag1"] == 4 and agents["ag2"] == 4


@pytest.mark.parametrize("shuffle", [False, True])
def test_cleaning_is_idempotent_and_order_free(spark, shuffle):
    inter, _, _ = frames(spark)
    if shuffle:
        inter = inter.orderBy("customer_id", "end_time").repartition(3)
    once = cleaning.clean_interactions(inter)
    twice = cleaning.clean_interactions(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == 7
