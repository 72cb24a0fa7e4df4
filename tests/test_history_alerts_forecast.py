"""Interaction history, publication alerts and the contact forecast, on made-up rows and against plain versions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from callboard import schemas
from callboard.operators import cleaning, forecast
from callboard.plans import history, queries, stored_queries, stored_queries_sql
from callboard.sources.tables import read_table
from callboard.streaming.publication_watch import watch_publications
from tests.helpers import assert_same_rows, data_dir, duckdb_over, spark_rows, sql_rows


def at(hour, minute=0, day=1):
    return dt.datetime(2025, 3, day, hour, minute)


# -- history ----------------------------------------------------------------

@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_sql(spark, folder):
    got = stored_queries.interaction_history(spark, data_dir(folder))
    assert_same_rows(spark_rows(got), sql_rows(duckdb_over(data_dir(folder)), stored_queries_sql.INTERACTION_HISTORY_SQL))


def test_history_does_not_depend_on_the_order_of_loads(spark, scratch):
    rows = read_table(spark, data_dir("odd"), "interactions")
    part = F.crc32(F.concat_ws(",", "interaction_id", "ingested_at")) % 3
    results = []
    for order in ([0, 1, 2], [2, 0, 1, 0]):
        table = history.history_table(spark, f"{scratch}/{len(order)}")
        for layer, number in enumerate(order):
            history.add_to_history(table, rows.where(part == number), layer)
        history.add_to_history(table, rows.where(part == order[-1]), len(order) - 1)  # the last load runs again
        results.append(spark_rows(history.read_history(table)))
    assert_same_rows(*results)


def test_past_states_equal_cleaning_what_had_landed(spark, scratch):
    rows = read_table(spark, data_dir("odd"), "interactions")
    table = history.history_table(spark, scratch)
    history.add_to_history(table, rows, 0)
    stored = history.read_history(table)
    landed = [r[0] for r in rows.select("ingested_at").distinct().orderBy("ingested_at").collect()]
    for instant in (landed[0], landed[len(landed) // 2], landed[-1]):
        expected = cleaning.clean_interactions(rows.where(F.col("ingested_at") <= F.lit(instant)))
        assert_same_rows(spark_rows(history.clean_interactions_at(stored, instant)),
                         spark_rows(expected.select(*schemas.INTERACTION_COLUMNS)))


def test_a_late_batch_takes_back_periods(spark, scratch):
    def landed(agent, ended, when):
        return spark.createDataFrame([("I", agent, None, None, ended, None, None, 0, when)], schemas.INTERACTIONS_SCHEMA)

    table = history.history_table(spark, scratch)
    history.add_to_history(table, landed("A", at(9), at(12)), 0)
    history.add_to_history(table, landed("B", at(8), at(11)), 1)
    assert [(r.agent_id, r.valid_from, r.valid_to) for r in history.read_history(table).orderBy("valid_from").collect()] \
        == [("B", at(11), at(12)), ("A", at(12), None)]
    # A better version had landed before both.
    history.add_to_history(table, landed("C", at(10), at(10)), 2)
    assert [(r.agent_id, r.valid_from, r.valid_to) for r in history.read_history(table).collect()] == [("C", at(10), None)]


# -- alerts -----------------------------------------------------------------

class Landings:
    """Made-up landings and publications, written as files that a watch follows."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.files = spark, folder, 0

    def write(self, table, rows, schema):
        self.files += 1
        self.spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{self.folder}/{table}/{self.files}")

    def land(self, *rows):
        self.write("landed", [(i, agent, None, None, None, None, None, 0, when) for i, agent, when in rows],
                   schemas.INTERACTIONS_SCHEMA)

    def publish(self, *rows):
        self.write("log", [(i, "A", None, None, 0, at(0), at(0), when) for i, when in rows], schemas.PUBLISH_LOG_SCHEMA)

    def watch(self, **options):
        alerts = watch_publications(self.spark, f"{self.folder}/landed/*", f"{self.folder}/log/*", f"{self.folder}/watch",
                                    max_files_per_trigger=1, **options)
        return sorted((r.interaction_id, r.first_landed.hour, r.due_at.hour) for r in alerts.collect())


def test_each_alert_is_raised_once(spark, scratch):
    files = Landings(spark, scratch)
    files.land(("on time", "A", at(9)), ("late", "A", at(9)), ("failed", "A", at(9)), ("again", "A", at(9)), (None, "A", at(9)))
    files.publish(("on time", at(10)), ("late", at(10, 1)), ("failed", None), ("early", at(7)))
    assert files.watch() == []  # nothing is due yet
    # The last row has no agent, but its landing shows that time has passed.
    files.land(("again", "A", at(10)), ("early", "A", at(9)), ("waits", "A", at(9, 30)), (None, None, at(10)))
    expected = [("again", 9, 10), ("failed", 9, 10), ("late", 9, 10)]
    assert files.watch() == expected and files.watch() == expected
    files.publish(("again", at(11)), ("waits", at(10, 30)))
    files.land(("", None, at(23)))
    assert files.watch() == expected


def test_a_log_that_lags_behind_raises_no_false_alert(spark, scratch):
    files = Landings(spark, scratch)
    files.publish(("other", at(8)))
    files.land(("a", "A", at(8)), ("b", "A", at(9)), ("c", "A", at(20)))
    assert files.watch(until=at(9)) == [("a", 8, 9)]
    files.publish(("b", at(9, 30)))
    assert files.watch() == [("a", 8, 9)]


def test_alerts_do_not_depend_on_the_split(spark, scratch):
    folder = data_dir("odd")
    for name, table in (("interactions", "landed"), ("publish_log", "log")):
        rows = read_table(spark, folder, name)
        for number in range(3):
            rows.where(F.crc32("interaction_id").eqNullSafe(None) if number == 2 else F.crc32("interaction_id") % 2 == number) \
                .coalesce(1).write.parquet(os.path.join(scratch, table, str(number)))
    got = Landings(spark, scratch).watch()
    con = duckdb_over(folder)
    expected = con.execute("""
        WITH first AS (SELECT interaction_id, min(ingested_at) AS landed FROM interactions
                       WHERE interaction_id IS NOT NULL AND agent_id IS NOT NULL GROUP BY interaction_id)
        SELECT interaction_id FROM first WHERE landed + INTERVAL 1 HOUR <= (SELECT max(ingested_at) FROM interactions)
        EXCEPT SELECT interaction_id FROM first JOIN publish_log USING (interaction_id)
               WHERE published_at <= landed + INTERVAL 1 HOUR""").fetchall()
    assert [g[0] for g in got] == sorted(e[0] for e in expected)


# -- forecast ---------------------------------------------------------------

@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_forecast_beats_last_week(spark, folder):
    contacts = {}
    for r in queries.interactions_with_agents(spark, data_dir(folder)).where("start_time is not null").collect():
        key = r.team, r.start_time.replace(minute=0, second=0, microsecond=0)
        contacts[key] = contacts.get(key, 0) + 1
    last = max(hour for _, hour in contacts).replace(hour=0)
    week = [last - dt.timedelta(days=6) + dt.timedelta(hours=h) for h in range(168)]
    rows = {(r.team, r.hour_start): r for r in queries.contact_volume_forecast(spark, data_dir(folder)).collect()}
    assert set(rows) == {(team, hour) for team in {t for t, h in contacts if h < week[0]} for hour in week}
    assert all(r.actual == contacts.get(key, 0) and r.forecast >= 0 for key, r in rows.items())
    naive = sum((contacts.get((t, h - dt.timedelta(days=7)), 0) - r.actual) ** 2 for (t, h), r in rows.items())
    assert sum((r.forecast - r.actual) ** 2 for r in rows.values()) <= 0.8 * naive


def test_forecast_learns_only_from_earlier_weeks(spark):
    def forecast_of(contacts):
        rows = spark.createDataFrame(contacts, "team string, start_time timestamp")
        found = forecast.contact_volume_forecast(forecast.hourly_contacts(rows)).collect()
        return {(r.team, r.hour_start): r.forecast for r in found}, sum(r.actual for r in found)

    # North has one contact each morning; another team's only contact was months ago.
    earlier = [("north", at(9, 5, day)) for day in range(1, 15)] + [(None, dt.datetime(2024, 11, 1))]
    first, actual = forecast_of(earlier + [("north", at(23, day=21)), ("new", at(1, day=16)), ("north", None)])
    second, _ = forecast_of(earlier + [("north", at(1, day=21))] * 50)
    assert first == pytest.approx(second) and actual == 1 and len(first) == 2 * 168
    assert {k: v for k, v in first.items() if v} == {("north", at(9, day=day)): pytest.approx(1) for day in range(15, 22)}
    assert forecast_of([]) == ({}, 0) and forecast_of([("north", at(9))]) == ({}, 0)
