"""Period summaries, roster look-ups and safe replacement, on made-up rows."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from callboard.operators import cleaning, periods, roster
from callboard.plans import queries, stored_queries
from callboard.sources import storage
from callboard.streaming import last_hour
from tests.helpers import assert_same_rows, data_dir, spark_rows


def test_period_summaries_stay_within_their_bounds(spark):
    rows = queries.interactions_with_agents(spark, data_dir("odd")).where("start_time is not null").collect()
    groups = {}
    for r in rows:
        day = r.start_time.date()
        for key in (("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            groups.setdefault((r.team, *key), []).append(r)
    found = stored_queries.team_period_report(spark, data_dir("odd")).collect()
    assert {(r.team, r.period_type, r.period_start) for r in found} == set(groups)
    for r in found:
        group = groups[r.team, r.period_type, r.period_start]
        customers = len({g.customer_id for g in group} - {None})
        minutes = sorted((int(g.end_time.timestamp()) - int(g.start_time.timestamp())) / 60 for g in group if g.end_time)
        assert (r.interactions, r.durations) == (len(group), len(minutes))
        assert abs(r.distinct_customers - customers) <= (0.05 * customers if customers >= 100 else 0)
        for value, q in ((r.p50, 0.5), (r.p90, 0.9)):
            places = [i for i, m in enumerate(minutes, 1) if m == value]
            assert (value is None) == (not minutes)
            assert not minutes or min(abs(i - q * len(minutes)) for i in places) <= 0.01 * len(minutes) + 1


def test_a_corrected_day_replaces_only_itself(spark, scratch):
    def day(number, minutes, teams=("north", "south")):
        start = dt.datetime(2025, 3, number, 9)
        return spark.createDataFrame([(t, "C1", start, start + dt.timedelta(minutes=minutes)) for t in teams],
                                     "team string, customer_id string, start_time timestamp, end_time timestamp")

    periods.store_summaries(periods.daily_summaries(day(3, 5).union(day(4, 10))), scratch)
    periods.store_summaries(periods.daily_summaries(day(4, 30, ["north"])), scratch)
    found = periods.over_period(periods.read_summaries(spark, scratch), "team").collect()
    assert {r.team: (r.interactions, r.distinct_customers, r.p90) for r in found} == {"north": (2, 1, 30.0), "south": (1, 1, 5.0)}


def test_a_transfer_moves_only_later_contacts(spark):
    at = {d: dt.datetime(2025, 3, d) for d in (1, 2, 3, 4)}
    agents = spark.createDataFrame([("A", "Ann", "north", at[2]), ("A", "Ann", "south", at[3]), ("A", "Ann", "south", at[3]),
                                    ("B", "Bo", None, None), ("B", "Bo", "west", at[3])],
                                   "agent_id string, name string, team string, hire_date timestamp")
    calls = spark.createDataFrame([(f"{a}{d}", a, at.get(d)) for a in "ABC" for d in (1, 2, 3, 4, None)],
                                  "interaction_id string, agent_id string, start_time timestamp")
    rows = roster.team_at_contact(calls, agents, cleaning.clean_agents(agents)).collect()
    assert {r.interaction_id: r.team for r in rows if r.team} == {
        "A2": "north", "A3": "south", "A4": "south", "B3": "west", "B4": "west"}
    assert {r.agent_id: r.current_team for r in rows} == {"A": "south", "B": "west", "C": None} and len(rows) == 15


def test_ids_one_error_away_are_found(spark):
    agents = spark.createDataFrame([("AG10",), ("AG20",), ("ag20 ",), ("É1",), ("",)], "agent_id string")
    typed = ["AG1", "AG100", "GA10", "AG30", " ag10\t", "AG 10", "é1", "1", "zz", "x"]
    calls = spark.createDataFrame([(t,) for t in typed] * 2, "agent_id string")
    found = {r.agent_id: tuple(r)[1:] for r in roster.agent_id_repair(calls, agents).collect()}
    assert found == {"AG1": (2, 1, 1, "AG10"), "AG100": (2, 1, 1, "AG10"), "GA10": (2, None, 0, None),
                     "AG30": (2, 1, 3, None), " ag10\t": (2, 0, 1, "AG10"), "AG 10": (2, 1, 1, "AG10"),
                     "é1": (2, 1, 1, "É1"), "1": (2, 1, 2, None), "zz": (2, None, 0, None), "x": (2, 1, 1, "")}


def test_readers_never_see_half_a_replacement(spark, scratch):
    name = "replaced_numbers"
    storage.replace_catalog_table(spark.range(5), name, scratch)
    reader = spark.table(name)
    with pytest.raises(Exception, match="no room"):  # a made-up failure half way
        storage.replace_catalog_table(spark.range(9).select(
            F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("no room")).cast("long")).alias("id")),
            name, scratch)
    assert spark.table(name).count() == 5
    storage.replace_catalog_table(spark.range(9), name, scratch)
    assert spark.table(name).count() == 9 and reader.count() == 5
    spark.sql(f"DROP TABLE {name}")


def test_last_hour_counts_what_lands_within_a_day(spark):
    start = dt.datetime(2025, 3, 1, 10, 5)
    rows = spark.createDataFrame(
        [("1", start, start + dt.timedelta(hours=24)), ("2", start, start + dt.timedelta(hours=24, microseconds=1)),
         ("3", None, start)], "interaction_id string, start_time timestamp, ingested_at timestamp") \
        .selectExpr("*", "start_time + interval 6 minutes as end_time", "'Resolved' as resolution", "'north' as team")
    found = last_hour.last_hour_kpis(rows).orderBy("window_start").collect()
    assert [r.window_start.minute for r in found] == [10, 20, 30, 40, 50, 0]
    assert {tuple(r)[2:] for r in found} == {(1, 6.0, 1, 1.0)}
