"""Cleaning of the three inputs.

Rules:

* Interactions without an ``interaction_id`` or ``agent_id`` are dropped
  *before* deduplication, so an invalid copy can never displace a valid row.
* One whole row survives per key.  Interactions prefer the latest
  ``end_time``, then the latest ``start_time``; roster and supervisor rows
  prefer the latest ``hire_date``.  NULLs rank last, and the remaining columns
  break ties ascending in table order, so the choice is deterministic.
* Only a NULL name becomes ``Unknown``; blanks, case and empty strings are
  kept.  Ids are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.functions.expressions import UNKNOWN_NAME, utc_date
from callboard.operators.dedup import keep_first

_INTERACTION_TIEBREAK = ["agent_id", "customer_id", "issue_type", "resolution",
                         "batch_id", "ingested_at"]


def interaction_preference(columns=tuple(_INTERACTION_TIEBREAK)):
    """Sort order that puts the preferred version of an interaction first, by the ``columns`` there are."""
    return ([F.col("end_time").desc_nulls_last(), F.col("start_time").desc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in _INTERACTION_TIEBREAK if c in columns])


def roster_preference():
    """Sort order that puts the preferred roster or supervisor row first."""
    return [F.col("hire_date").desc_nulls_last(), F.col("name").asc_nulls_last(),
            F.col("team").asc_nulls_last()]


def has_ids(df: DataFrame) -> DataFrame:
    """Rows with both ids present; written as IS NOT NULL so Parquet prunes."""
    return df.where(F.col("interaction_id").isNotNull() & F.col("agent_id").isNotNull())


def clean_interactions(interactions: DataFrame) -> DataFrame:
    """One preferred row per interaction id, among rows that have both ids."""
    cols = interactions.columns
    return keep_first(has_ids(interactions), ["interaction_id"], interaction_preference(cols)).select(*cols)


def clean_at_end_of_day(interactions: DataFrame) -> DataFrame:
    """Interactions by ``day`` of their start, as cleaning saw them when that day closed.

    For each day on which some version of an interaction starts, the version is
    chosen among the rows that had landed by the next midnight (UTC).
    """
    rows = has_ids(interactions)
    days = rows.select("interaction_id", utc_date("start_time").alias("day")).where("day is not null").distinct()
    landed = rows.join(days, "interaction_id").where(utc_date("ingested_at") <= F.col("day"))
    return keep_first(landed, ["interaction_id", "day"], interaction_preference()) \
        .where(utc_date("start_time") == F.col("day"))


def _clean_roster(df: DataFrame, key: str) -> DataFrame:
    return (keep_first(df, [key], roster_preference())
            .fillna({"name": UNKNOWN_NAME})
            .select(*df.columns))


def clean_agents(agents: DataFrame) -> DataFrame:
    """One row per agent id, latest hire first; missing names become Unknown."""
    return _clean_roster(agents, "agent_id")


def clean_supervisors(supervisors: DataFrame) -> DataFrame:
    """One row per supervisor id, latest hire first; missing names become Unknown."""
    return _clean_roster(supervisors, "supervisor_id")


def interactions_missing_ids(interactions: DataFrame) -> DataFrame:
    """The raw rows cleaning drops, each with the reason it is dropped."""
    reason = F.when(F.col("interaction_id").isNull(), F.lit("missing_interaction_id")) \
        .otherwise(F.lit("missing_agent_id"))
    return (interactions
            .where(F.col("interaction_id").isNull() | F.col("agent_id").isNull())
            .select(*interactions.columns, reason.alias("reason")))
