"""Staffing reports: repeat contacts, customer cases, load, peaks and open interactions.

Inputs hold one row per clean interaction; those with a ``team`` come from
:func:`callboard.operators.enrichment.interactions_with_agents`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.functions.expressions import RESOLVED, utc_date, whole_seconds_between

REPEAT_HOURS = 24
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def repeat_contacts(interactions: DataFrame) -> DataFrame:
    """Per team and issue type: resolved interactions whose customer came back within 24 hours.

    The following contact starts on the day of the end or on the next, so the
    join looks up a customer's contacts of these two days only.
    """
    resolved = interactions.where((F.col("resolution") == RESOLVED) & F.col("customer_id").isNotNull()
                                  & F.col("end_time").isNotNull())
    ended = F.unix_micros("end_time")
    awaited = resolved.select(
        "team", "issue_type", "customer_id", F.col("interaction_id").alias("resolved_id"), ended.alias("ended"),
        F.explode(F.array(utc_date("end_time"), F.date_add(utc_date("end_time"), 1))).alias("day"))
    contacts = interactions.where("customer_id is not null and start_time is not null").select(
        F.col("customer_id").alias("customer"), utc_date("start_time").alias("start_day"),
        F.unix_micros("start_time").alias("started"), "interaction_id")
    later = F.col("started") - F.col("ended")
    returned = awaited.join(
        contacts, (F.col("customer_id") == F.col("customer")) & (F.col("day") == F.col("start_day"))
        & (later > 0) & (later <= REPEAT_HOURS * _MICROS_PER_HOUR)
        & (F.col("interaction_id") != F.col("resolved_id")), "left_semi")
    repeats = returned.groupBy(F.col("team").alias("of_team"), F.col("issue_type").alias("of_type")).agg(
        F.countDistinct("resolved_id").alias("repeated"), F.countDistinct("customer_id").alias("customers"))
    totals = resolved.groupBy("team", "issue_type").agg(F.count(F.lit(1)).alias("resolved_interactions"))
    repeated = F.coalesce("repeated", F.lit(0))
    return totals.join(repeats, F.col("team").eqNullSafe(F.col("of_team"))
                       & F.col("issue_type").eqNullSafe(F.col("of_type")), "left").select(
        "team", "issue_type", "resolved_interactions", repeated.alias("repeated_interactions"),
        F.coalesce("customers", F.lit(0)).alias("repeat_customers"),
        (1 - repeated / F.col("resolved_interactions")).alias("first_contact_resolution_rate"))


def agent_hourly_load(interactions: DataFrame) -> DataFrame:
    """Per agent and UTC hour: interactions started and their handling minutes."""
    hour = F.floor(F.unix_micros("start_time") / _MICROS_PER_HOUR) * 3600
    rows = interactions.where(F.col("start_time").isNotNull())
    return rows.groupBy("agent_id", F.timestamp_seconds(hour).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("started"),
        (F.sum(whole_seconds_between("start_time", "end_time")) / 60.0).alias("handling_minutes"))


def team_daily_backlog(interactions: DataFrame) -> DataFrame:
    """Per team and day with a start: interactions still open at the end of the day.

    An interaction counts one up on the day it starts and one down on the day
    it ends, so running totals over days give the backlog.
    """
    rows = interactions.where(F.col("start_time").isNotNull()).select(
        "team", utc_date("start_time").alias("opened"), utc_date("end_time").alias("closed"))
    stays = F.col("closed").isNull() | (F.col("closed") > F.col("opened"))
    steps = F.array(F.struct(F.col("opened").alias("day"), stays.cast("int").alias("step"), F.lit(True).alias("starts")),
                    F.struct(F.col("closed").alias("day"), (-stays.cast("int")).alias("step"), F.lit(False).alias("starts")))
    changes = rows.select("team", F.explode(steps).alias("at")).where("at.day is not null") \
        .groupBy("team", "at.day").agg(F.sum("at.step").alias("change"), F.max("at.starts").alias("starts"))
    by_day = Window.partitionBy("team").orderBy("day")
    last = F.max(F.when(F.col("starts"), F.col("day"))).over(Window.partitionBy(F.lit(0)))
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last)
    open_days = changes.select("team", F.sum("change").over(by_day).alias("open_interactions"),
                               "day", F.least(until, last).alias("until")) \
        .where("open_interactions > 0 and day <= until") \
        .select("team", F.explode(F.sequence("day", "until")).alias("day"), "open_interactions")
    return open_days.join(rows.select(F.col("opened").alias("day")).distinct(), "day", "left_semi") \
        .select("team", "day", "open_interactions")


def agent_busy_time(clean: DataFrame) -> DataFrame:
    """Per agent and day with a start: minutes with an interaction, with several at once, and their sum.

    Interactions are cut at full hours.  Each hour of an agent is then judged by
    itself, so a busy agent spreads over many tasks.  What runs on after the
    last day with a start is left out first.
    """
    ran = clean.where("end_time > start_time")
    start, end = F.unix_micros("start_time"), F.unix_micros("end_time")
    last = ran.agg((F.floor(F.max(start) / _MICROS_PER_DAY) * _MICROS_PER_DAY + _MICROS_PER_DAY).alias("end")).first()["end"]
    hours = F.sequence(F.floor(start / _MICROS_PER_HOUR), F.floor((F.least(end, F.lit(last)) - 1) / _MICROS_PER_HOUR))
    pieces = ran.select("agent_id", start.alias("start"), end.alias("end"), F.explode(hours).alias("hour")).select(
        "agent_id", "hour", F.greatest("start", F.col("hour") * _MICROS_PER_HOUR).alias("start"),
        F.least("end", (F.col("hour") + 1) * _MICROS_PER_HOUR).alias("end"))
    steps = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                    F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    instants = pieces.select("agent_id", "hour", F.explode(steps).alias("step")) \
        .groupBy("agent_id", "hour", "step.at").agg(F.sum("step.change").alias("change"))
    in_hour = Window.partitionBy("agent_id", "hour").orderBy("at")
    spans = instants.select("agent_id", F.floor(F.col("hour") / 24).cast("int").alias("day_number"),
                            F.sum("change").over(in_hour).alias("running"),
                            (F.lead("at").over(in_hour) - F.col("at")).alias("span"))

    def minutes(span: Column, name: str) -> Column:
        return (F.coalesce(F.sum(span), F.lit(0)) / 6e7).alias(name)

    days = ran.select(utc_date("start_time").alias("day")).distinct()
    return spans.groupBy("agent_id", F.date_from_unix_date("day_number").alias("day")).agg(
        minutes(F.when(F.col("running") > 0, F.col("span")), "busy_minutes"),
        minutes(F.when(F.col("running") > 1, F.col("span")), "parallel_minutes"),
        minutes(F.col("running") * F.col("span"), "handling_minutes")).join(days, "day", "left_semi") \
        .select("agent_id", "day", "busy_minutes", "parallel_minutes", "handling_minutes")


def team_peak_concurrency(interactions: DataFrame) -> DataFrame:
    """Per team and day with a start: the most interactions running at once, and when first.

    Interactions that end after they start count, from their start up to but
    not at their end.  Running counts are taken within each hour, on top of
    what the hours before leave open, so a busy team spreads over many tasks.
    """
    ran = interactions.where("end_time > start_time")
    steps = F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
                    F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts")))
    instants = ran.select("team", F.explode(steps).alias("step")) \
        .groupBy("team", F.floor(F.unix_micros("step.at") / _MICROS_PER_HOUR).alias("hour"), "step.at").agg(
            F.sum("step.change").alias("change"), F.sum("step.starts").alias("starts"))
    before = F.sum("change").over(Window.partitionBy("of_team").orderBy("of_hour")) - F.col("change")
    hours = instants.groupBy(F.col("team").alias("of_team"), F.col("hour").alias("of_hour")) \
        .agg(F.sum("change").alias("change")).select("of_team", "of_hour", before.alias("before"))
    in_hour = F.sum("change").over(Window.partitionBy("team", "hour").orderBy("at"))
    running = instants.withColumn("in_hour", in_hour).where("starts > 0").join(
        hours, F.col("team").eqNullSafe(F.col("of_team")) & (F.col("hour") == F.col("of_hour")))
    return running.withColumn("running", F.col("before") + F.col("in_hour")) \
        .groupBy("team", utc_date("at").alias("day")).agg(
            F.max("running").alias("peak"),
            F.max_by("at", F.struct("running", -F.unix_micros("at"))).alias("peak_at"))


def customer_cases(interactions: DataFrame) -> DataFrame:
    """Successive contacts of a customer, each within 24 hours of the one before, as cases.

    Contacts that start on one day always share a case.  So only the first and
    last start of each of a customer's days decide where cases begin, and a
    customer with very many contacts costs one row a day there.
    """
    contacts = interactions.where("customer_id is not null and start_time is not null") \
        .withColumn("day", utc_date("start_time"))
    in_order = Window.partitionBy("customer").orderBy("on_day")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opens = F.when(gap <= REPEAT_HOURS * _MICROS_PER_HOUR, 0).otherwise(1)
    in_case = Window.partitionBy("customer", "number")
    days = contacts.groupBy(F.col("customer_id").alias("customer"), F.col("day").alias("on_day")) \
        .agg(F.min("start_time").alias("first"), F.max("start_time").alias("last")) \
        .withColumn("opens", opens).withColumn("number", F.sum("opens").over(in_order)) \
        .select("customer", "on_day", F.min("first").over(in_case).alias("case_start"),
                F.max("last").over(in_case).alias("last_start"))
    last_resolved = (F.col("start_time") == F.col("last_start")) & (F.col("resolution") == RESOLVED)
    return contacts.join(days, (F.col("customer_id") == F.col("customer")) & (F.col("day") == F.col("on_day"))) \
        .groupBy("customer_id", "case_start", "last_start").agg(
            F.count(F.lit(1)).alias("contacts"), F.countDistinct("agent_id").alias("agents"),
            F.countDistinct("team").alias("teams"),
            F.coalesce(F.bool_or(last_resolved), F.lit(False)).alias("resolved"))
