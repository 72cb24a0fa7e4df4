"""Distributed ranking and approximate reports against exact answers."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from callboard.operators import approx, cleaning, kpis
from callboard.operators.ranking import positions_within_groups
from callboard.plans.queries import enriched, interactions_with_agents
from callboard.sources.tables import read_table
from tests.helpers import data_dir


def test_positions_match_row_number_with_a_hot_group(spark):
    # One group holds most rows; ties on the value are broken by id.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 13).cast("string"))
        .alias("g"), (F.col("id") % 17).alias("v"), F.col("id"))
    order = [F.col("v").desc(), F.col("id").asc()]
    got = positions_within_groups(df, ["g"], order, "pos", "size")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order))) \
        .withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("g")))
    assert sorted(got.select("g", "id", "pos", "size").collect()) == \
        sorted(want.select("g", "id", "pos", "size").collect())


def test_positions_survive_many_range_partitions(spark):
    # A wide column makes slices of the two uses differ if they were planned apart.
    df = spark.range(0, 40_000, 1, 6).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 13).cast("string")).alias("g"),
        F.xxhash64("id").alias("v"), F.col("id"), F.repeat(F.sha2(F.col("id").cast("string"), 256), 4).alias("payload"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        got = positions_within_groups(df, ["g"], [F.col("v").asc()], "pos", "size").select("g", "id", "pos", "size").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    want = df.select("g", "id", F.row_number().over(Window.partitionBy("g").orderBy("v")).alias("pos"),
                     F.count(F.lit(1)).over(Window.partitionBy("g")).alias("size")).collect()
    assert sorted(got) == sorted(want)


def test_agent_rank_positions_are_gap_free(spark):
    ranked = kpis.agent_rank_in_team(kpis.agent_kpis_by_team(enriched(spark, data_dir("odd"))))
    per_team = {}
    for r in ranked.collect():
        per_team.setdefault(r["team"], []).append(r["position"])
    for team, positions in per_team.items():
        assert sorted(positions) == list(range(1, len(positions) + 1)), team


def test_quantiles_within_rank_error(spark):
    rows = enriched(spark, data_dir("sf0.001"))
    got = {r["team"]: r for r in approx.handling_time_quantiles(rows).collect()}
    values = {}
    for r in rows.where("interaction_duration IS NOT NULL").collect():
        values.setdefault(r["team"], []).append(r["interaction_duration"])
    for team, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[team]["durations"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[team][col]]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (team, q)


def test_distinct_customers_bounds(spark):
    rows = enriched(spark, data_dir("sf0.01"))
    single = interactions_with_agents(spark, data_dir("sf0.01"))
    got = {r["team"]: r for r in approx.approx_distinct_customers(single).collect()}
    exact = {r["team"]: (r["c"], r["i"]) for r in rows.groupBy("team").agg(
        F.countDistinct("customer_id").alias("c"),
        F.countDistinct("interaction_id").alias("i")).collect()}
    for team, (c, i) in exact.items():
        assert got[team]["interactions"] == i
        est = got[team]["distinct_customers"]
        assert est == c if c < 100 else abs(est - c) <= 0.05 * c


def test_heavy_hitters_bounds(spark):
    clean = cleaning.clean_interactions(read_table(spark, data_dir("sf0.01"), "interactions"))
    got = approx.heavy_hitter_agents(clean).collect()
    counts = {r["agent_id"]: r["n"] for r in clean.groupBy("agent_id")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    assert [r["position"] for r in got] == list(range(1, 11))
    assert got[0]["agent_id"] == "AG00000000"
    for r in got:
        assert abs(r["est_rows"] - counts[r["agent_id"]]) <= 0.001 * total
