"""The nightly batch end to end, and the shape of the key physical plans."""

import os

import pytest
from pyspark.sql import functions as F
from callboard.operators import kpis
from callboard.plans.queries import enriched
from tests.helpers import data_dir


def _empty_as_null(df):
    return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                       if t == "string" else F.col(c) for c, t in df.dtypes])


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_dimensions_and_pushes_filters(spark):
    df = enriched(spark, data_dir("sf0.001"))
    df.count()
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan
    assert "PushedFilters: [IsNotNull(interaction_id), IsNotNull(agent_id)]" in plan
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_kpis_are_partial_aggregates(spark):
    plan = _plan(kpis.team_kpis(enriched(spark, data_dir("sf0.001"))))
    assert "partial_count" in plan and "partial_sum" in plan


def test_large_dimension_is_not_broadcast(spark):
    from callboard.operators.joins import fits_broadcast
    df = spark.range(0, 1000).withColumn("s", F.lit("x" * 100))
    assert fits_broadcast(df, max_rows=10_000)
    assert not fits_broadcast(df, max_rows=500)
    assert not fits_broadcast(df, max_rows=10_000, max_bytes=50_000)
