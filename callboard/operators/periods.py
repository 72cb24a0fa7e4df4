"""Reports for any period, from one small summary per team and day.

A summary holds counts, a theta sketch of the customers and a KLL sketch of
the handling times.  Sketches of several days merge into one for all of them,
so customers who return on another day count once, and a month is read from
some thirty rows per team instead of its interactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.functions.expressions import duration_minutes, utc_date

#: Binary logarithm of the customers a sketch holds exactly; the error beyond is about 1 %.
CUSTOMER_LOG_SIZE = 14
#: Size of the handling-time sketches; ranks are off by about 0.3 %.
DURATION_SIZE = 1600
SUMMARY_SCHEMA = ("team STRING, interactions BIGINT, customers BINARY, durations BIGINT, "
                  "handling_times BINARY, day DATE")


def daily_summaries(interactions: DataFrame) -> DataFrame:
    """One row per team and day of start; ``interactions`` has one row each, with its ``team``."""
    rows = interactions.where(F.col("start_time").isNotNull()).select(
        "team", "customer_id", duration_minutes().alias("minutes"), utc_date("start_time").alias("day"))
    return rows.groupBy("team", "day").agg(
        F.count(F.lit(1)).alias("interactions"), F.theta_sketch_agg("customer_id", CUSTOMER_LOG_SIZE).alias("customers"),
        F.count("minutes").alias("durations"), F.kll_sketch_agg_double("minutes", DURATION_SIZE).alias("handling_times"))


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Store the days in ``summaries``; days that are stored already are replaced, others stay."""
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def over_period(summaries: DataFrame, *keys: str) -> DataFrame:
    """Customers and handling times over all days in ``summaries``, per ``keys``."""
    merged = summaries.groupBy(*keys).agg(
        F.sum("interactions").alias("interactions"),
        F.theta_sketch_estimate(F.theta_union_agg("customers", CUSTOMER_LOG_SIZE)).cast("long").alias("distinct_customers"),
        F.sum("durations").alias("durations"),
        F.kll_merge_agg_double(F.when(F.col("durations") > 0, F.col("handling_times")), DURATION_SIZE).alias("times"))
    quantiles = [F.when(F.col("durations") > 0, F.kll_sketch_get_quantile_double("times", F.lit(q))).alias(name)
                 for name, q in (("p50", 0.5), ("p90", 0.9))]
    return merged.select(*keys, "interactions", "distinct_customers", "durations", *quantiles)


def team_period_report(summaries: DataFrame) -> DataFrame:
    """:func:`over_period` per team for each calendar week, from Monday, and calendar month."""
    periods = F.array(*[F.struct(F.lit(kind).alias("period_type"), F.trunc("day", kind).alias("period_start"))
                        for kind in ("week", "month")])
    return over_period(summaries.withColumn("period", F.explode(periods)).select("*", "period.*"),
                       "team", "period_type", "period_start")
