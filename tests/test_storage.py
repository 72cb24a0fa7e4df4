"""Stored tables: partition round trips, pruning, CSV parsing, catalog tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from callboard import schemas
from callboard.sources import storage

ODD_TEAMS = ["007", "", None, "billing north ", "a/b%c", "Ünï 朔", "Self Service"]


def _enriched_rows(spark, teams):
    t0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(f"IX-{i}", f"AG{i % 3}", "CU", t0, t0, "billing", "Resolved", "Ana", team,
             None, None, None, 1.0, "Resolved") for i, team in enumerate(teams)]
    return spark.createDataFrame(rows, schemas.ENRICHED_SCHEMA)


def test_partitioned_roundtrip_keeps_team_text(spark, scratch):
    df = _enriched_rows(spark, ODD_TEAMS)
    path = os.path.join(scratch, "enriched")
    storage.write_partitioned(df, path, "team", sort_by="agent_id")
    back = storage.read_partitioned(spark, path, schemas.ENRICHED_SCHEMA, "team")
    assert back.columns == schemas.ENRICHED_COLUMNS
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_overwrite_replaces_all_partitions(spark, scratch):
    path = os.path.join(scratch, "enriched")
    storage.write_partitioned(_enriched_rows(spark, ["a", "b"]), path, ["team"])
    storage.write_partitioned(_enriched_rows(spark, ["c"]), path, ["team"])
    back = storage.read_partitioned(spark, path, schemas.ENRICHED_SCHEMA, "team")
    assert [r["team"] for r in back.collect()] == ["c"]


def test_empty_table_reads_back_empty(spark, scratch):
    path = os.path.join(scratch, "empty")
    storage.write_partitioned(_enriched_rows(spark, []), path, "team")
    back = storage.read_partitioned(spark, path, schemas.ENRICHED_SCHEMA, "team")
    assert back.count() == 0 and back.columns == schemas.ENRICHED_COLUMNS


@pytest.mark.parametrize("team", ["Self Service", "", None, "billing north ", "missing"])
def test_team_scan_prunes_to_one_partition(spark, scratch, team):
    df = _enriched_rows(spark, ODD_TEAMS)
    path = os.path.join(scratch, "enriched")
    storage.write_partitioned(df, path, "team")
    scan = storage.read_partitioned(spark, path, schemas.ENRICHED_SCHEMA, "team",
                                    where=storage.partition_value_filter("team", team))
    expected = [r for r in df.collect() if r["team"] == team] if team is not None \
        else [r for r in df.collect() if r["team"] is None]
    assert sorted(scan.collect(), key=str) == sorted(expected, key=str)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower() or team == "missing"


def test_agent_scan_pushes_the_filter_to_parquet(spark, scratch):
    path = os.path.join(scratch, "enriched")
    storage.write_partitioned(_enriched_rows(spark, ODD_TEAMS), path, "team",
                              sort_by="agent_id")
    scan = storage.read_partitioned(spark, path, schemas.ENRICHED_SCHEMA, "team",
                                    where=F.col("agent_id") == "AG1")
    assert {r["agent_id"] for r in scan.collect()} == {"AG1"}
    assert "EqualTo(agent_id,AG1)" in scan._jdf.queryExecution().executedPlan().toString()


def _write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_catalog_table_overwrite(spark, scratch):
    df = spark.createDataFrame([("AG1", "Ana", "red", None)], schemas.AGENTS_SCHEMA)
    storage.save_catalog_table(df, "roster_test", os.path.join(scratch, "t1"))
    storage.save_catalog_table(df.withColumn("name", F.lit("Bo")), "roster_test",
                               os.path.join(scratch, "t2"))
    assert [r["name"] for r in storage.read_catalog_table(spark, "roster_test").collect()] == ["Bo"]


def test_failed_read_raises(spark, scratch):
    with pytest.raises(Exception):
        storage.read_table(spark, os.path.join(scratch, "nothing"),
                           schemas.AGENTS_SCHEMA).collect()
