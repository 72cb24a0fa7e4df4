"""Approximate reports: quantiles, distinct customers, heaviest agents.

All three use fixed-size, mergeable per-group state (a quantile summary, a
theta sketch, a count), so they aggregate map-side and shuffle one
small buffer per group per task, whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Relative rank error of the quantile summaries is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
#: Binary logarithm of the number of values that a distinct-count sketch holds.
SKETCH_LOG_SIZE = 14


def handling_time_quantiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per team: count of known durations and their approximate p50 and p90."""
    rows = enriched.where(F.col("interaction_duration").isNotNull())
    q = F.percentile_approx("interaction_duration", [0.5, 0.9], accuracy)
    out = rows.groupBy("team").agg(F.count(F.lit(1)).alias("durations"), q.alias("q"))
    return out.select("team", "durations", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"))


def approx_distinct_customers(interactions: DataFrame) -> DataFrame:
    """Per team: exact interactions and an estimate of distinct customers.

    ``interactions`` has one row per interaction, with its ``team``.  The
    estimate is exact as long as a sketch holds all its customers.
    """
    sketch = F.theta_sketch_agg("customer_id", SKETCH_LOG_SIZE)
    return interactions.groupBy("team").agg(
        F.count(F.lit(1)).alias("interactions"),
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long").alias("distinct_customers"))


def heavy_hitter_agents(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` agents with the most clean interactions, busiest first.

    Counts are aggregated map-side per agent (so the hot agent costs one row
    per task), then ``orderBy().limit(k)`` plans a per-task top-k merged on one
    task -- only ``k`` rows per task travel.  The counts are exact, which
    satisfies any approximation bound.
    """
    counts = clean.groupBy("agent_id").agg(F.count(F.lit(1)).alias("est_rows"))
    top = counts.orderBy(F.col("est_rows").desc(), F.col("agent_id").asc()).limit(k)
    position = F.row_number().over(Window.orderBy(F.col("est_rows").desc(),
                                                  F.col("agent_id").asc()))
    return top.select(position.alias("position"), "agent_id", "est_rows")
