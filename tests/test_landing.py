"""Files that land become live team KPIs, in any order and across restarts."""

import os

import pytest
from pyspark.sql import functions as F
from callboard.sources.tables import read_table
from callboard.streaming import landing
from tests.helpers import assert_same_rows, spark_rows

# Made-up versions of one contact, a second contact, and lines that can't be read.
FILES = {
    "a.csv": ["IX-1,AG1,CU1,2025-03-01 10:00:00,,billing,Pending", "", "IX-2,AG2,CU2,2025-03-01 11:00:00,"
              "2025-03-01 11:04:00,billing,Resolved", "too,short"],
    "b.csv": ["IX-1,AG1,CU1,2025-03-01 10:00:00,2025-03-01 10:10:00,billing,Resolved\r",
              "IX-1,AG1,CU1,2025-03-01 10:00:00,2025-03-01 10:10:00,billing,Resolved"],
    "c.csv": ["IX-1,AG2,CU1,2025-03-01 10:00:00,2025-03-01 10:20:00,billing,Escalated", "IX-3,,CU1,n/a,,,"],
}


@pytest.fixture()
def roster(spark):
    agents = spark.createDataFrame([("AG1", "Ann", "north"), ("AG2", "Bo", "south")], "agent_id string, name string, team string")
    # The team in the south has two supervisors, so its contacts count twice.
    supervisors = spark.createDataFrame([("S1", "Cy", "south"), ("S2", "Di", "south")],
                                        "supervisor_id string, name string, team string")
    hired = F.lit(None).cast("timestamp").alias("hire_date")
    return agents.select("*", hired), supervisors.select("*", hired)


def land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as file:
        file.write("\n".join(lines) + "\n")


def run(spark, scratch, roster, **options):
    query = landing.start_landing_dashboard(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck", *roster,
                                            view_name="landed_teams", available_now=True, **options)
    query.awaitTermination()


@pytest.mark.parametrize("order", ["abc", "cba", "bca"])
def test_each_contact_counts_once_in_its_best_version(spark, scratch, roster, order):
    steps = []
    for name in order:
        land(f"{scratch}/landing", f"{name}.csv", FILES[f"{name}.csv"])
        run(spark, scratch, roster)
        steps.append({r.team: (r.num_interactions, r.resolved_interactions, r.avg_interaction_duration)
                      for r in spark.table("landed_teams").collect()})
    assert steps[-1] == {"south": (4, 2, 12.0)}
    if order == "abc":
        assert steps[0] == {"north": (1, 0, None), "south": (2, 2, 4.0)}
        assert steps[1] == {"north": (1, 1, 10.0), "south": (2, 2, 4.0)}


def test_rejected_lines_keep_their_place(spark, scratch, roster):
    for name, lines in FILES.items():
        land(f"{scratch}/landing", name, lines)
    # So large a file is read in several pieces.
    land(f"{scratch}/landing", "long.csv", [f"{'x' * (i % 90)}" for i in range(1, 30_001)])
    size = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(size, "100k")
    try:
        run(spark, scratch, roster)
    finally:
        spark.conf.unset(size)
    target = landing.LandingDashboard(spark, f"{scratch}/out", *roster, "landed_teams")
    bad = {(os.path.basename(r.source_file), r.line_no): (r.reason, r.line) for r in target.read_quarantine().collect()}
    assert len(bad) == 30_003
    assert bad["a.csv", 2] == ("blank", "") and bad["a.csv", 4] == ("field_count", "too,short")
    assert bad["c.csv", 2][0] == "missing_id"
    assert all(bad["long.csv", i][1] == "x" * (i % 90) for i in range(1, 30_001))
    assert target.read_typed().count() == 5


def test_a_micro_batch_that_runs_again_changes_nothing(spark, scratch, roster):
    target = landing.LandingDashboard(spark, f"{scratch}/out", *roster, "landed_teams")

    def batch(name):
        return spark.createDataFrame([(line, name, 0) for line in FILES[name]],
                                     "line string, source_file string, file_block long")
    target(batch("a.csv"), 0)
    target(batch("b.csv"), 1)
    before = spark_rows(target.read_team_kpis())
    target(batch("b.csv"), 1)
    assert_same_rows(spark_rows(target.read_team_kpis()), before)
    # One that stopped after its merge, before the teams were updated, is made whole.
    target.store_lines(batch("c.csv"), 2)
    landing.merge_interactions(target.interactions, target.read_typed().where("epoch = 2"), 2)
    target(batch("c.csv"), 2)
    assert {r.team: r.num_interactions for r in spark.table("landed_teams").collect()} == {"south": 4}
    assert target.read_typed().count() == 5 and target.read_quarantine().count() == 3
