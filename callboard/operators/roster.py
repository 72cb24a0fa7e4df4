"""Who an agent was: the team at the time of a contact, and the agent behind a malformed id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.operators.dedup import keep_first
from callboard.operators.joins import maybe_broadcast

#: a-z and A-Z, which typed ids mix up.
_SMALL, _CAPITAL = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def roster_periods(agents: DataFrame) -> DataFrame:
    """Each roster row that ever held, with the time ``since`` and ``until`` when it did.

    A row holds from its hire date until the agent's next one; one without a
    hire date holds before all others.
    """
    rows = keep_first(agents.select("agent_id", "name", "team", "hire_date"), ["agent_id", "hire_date"],
                      [F.col("name").asc_nulls_last(), F.col("team").asc_nulls_last()])
    later = F.lead("hire_date").over(Window.partitionBy("agent_id").orderBy(F.col("hire_date").asc_nulls_first()))
    return rows.select("agent_id", "team", F.col("hire_date").alias("since"), later.alias("until"))


def team_at_contact(clean_interactions: DataFrame, agents: DataFrame, clean_agents: DataFrame,
                    broadcast_agents: bool = False) -> DataFrame:
    """Each interaction with the team its agent belonged to when it started, and the agent's latest team.

    Periods of one agent don't overlap, so an interaction meets one at most.
    """
    periods = maybe_broadcast(roster_periods(agents).withColumnRenamed("agent_id", "of_agent"), broadcast_agents)
    latest = maybe_broadcast(clean_agents.select("agent_id", F.col("team").alias("current_team")), broadcast_agents)
    start = F.col("start_time")
    held = (F.col("agent_id") == F.col("of_agent")) & start.isNotNull() \
        & (F.col("since").isNull() | (F.col("since") <= start)) & (F.col("until").isNull() | (start < F.col("until")))
    return clean_interactions.select("interaction_id", "agent_id", "start_time").join(periods, held, "left") \
        .join(latest, "agent_id", "left") \
        .select("interaction_id", "agent_id", "start_time", "team", "current_team")


def plain_id(agent_id: Column) -> Column:
    """An id without blanks and line breaks around it, in capitals."""
    return F.translate(F.regexp_replace(agent_id, "^[ \t\r\n]+|[ \t\r\n]+$", ""), _SMALL, _CAPITAL)


def one_left_out(text: Column) -> Column:
    """Hashes of a text and of all texts with one character less."""
    shorter = F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda i: F.xxhash64(
        F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.when(text != "", shorter).otherwise(F.array())))


def agent_id_repair(clean_interactions: DataFrame, agents: DataFrame) -> DataFrame:
    """For each id that is not on the roster: the roster ids at most one typing error away.

    Two texts one error apart become equal once a character is left out of one
    or both.  So a join on the hashes of such texts finds every candidate, and
    only those it finds are compared.  An id with several candidates is not
    repaired.
    """
    roster = agents.select("agent_id").where(F.col("agent_id").isNotNull()).distinct()
    unknown = clean_interactions.groupBy("agent_id").agg(F.count(F.lit(1)).alias("interactions")) \
        .join(roster, "agent_id", "left_anti")

    def neighbourhood(ids: DataFrame, name: str) -> DataFrame:
        plain = ids.select(F.col("agent_id").alias(name), plain_id(F.col("agent_id")).alias(f"{name}_plain"))
        return plain.withColumn("near", F.explode(one_left_out(F.col(f"{name}_plain"))))

    pairs = neighbourhood(unknown, "typed").join(neighbourhood(roster, "meant"), "near") \
        .withColumn("distance", F.levenshtein("typed_plain", "meant_plain", 1)).where("distance >= 0") \
        .select("typed", "meant", "distance").distinct()
    nearest = pairs.groupBy("typed", "distance").agg(F.count(F.lit(1)).alias("candidates"), F.min("meant").alias("meant")) \
        .groupBy(F.col("typed").alias("agent_id")).agg(
            F.min(F.struct("distance", "candidates", "meant")).alias("best"))
    return unknown.join(nearest, "agent_id", "left").select(
        "agent_id", "interactions", "best.distance", F.coalesce("best.candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("best.candidates") == 1, F.col("best.meant")).alias("repaired_agent_id"))
