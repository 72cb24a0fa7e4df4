"""Forecast of each team's contacts per hour, for planning staff a week ahead.

A single team has few contacts in any one hour, so its own history is mostly
chance.  The shape of a day and the weight of each weekday are therefore
learned from all teams together, and only the daily volume from the team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
WEEK_HOURS = 7 * 24
#: Weeks before the forecast week that shape it.
HISTORY_WEEKS = 4


def hourly_contacts(interactions: DataFrame) -> DataFrame:
    """Contacts per ``team`` and ``hour`` (since 1970) of clean interactions with their team."""
    hour = F.floor(F.unix_micros("start_time") / _MICROS_PER_HOUR)
    return interactions.where("start_time is not null").groupBy("team", hour.alias("hour")).agg(F.count("*").alias("n"))


def contact_volume_forecast(counts: DataFrame, history_weeks: int = HISTORY_WEEKS) -> DataFrame:
    """Expected and actual contacts per team in each hour of the week that ends with the latest contact.

    ``counts`` come from :func:`hourly_contacts`; they are read several times,
    so store or checkpoint them.  Teams without a contact before that week are
    left out; those whose last contact is older than the history are expected
    to have none.
    """
    first_hour = (F.floor(counts.agg(F.max("hour")).scalar() / 24) - 6) * 24
    earlier = counts.where(F.col("hour") < first_hour)
    recent = earlier.where(F.col("hour") >= first_hour - history_weeks * WEEK_HOURS) \
        .withColumn("day", F.floor(F.col("hour") / 24))

    total, days = (recent.agg(a).scalar() for a in (F.sum("n"), F.countDistinct("day")))
    hours = recent.groupBy(F.pmod("hour", F.lit(24)).alias("hour_of_day")).agg((F.sum("n") / total).alias("share"))
    weekdays = recent.groupBy(F.pmod("day", F.lit(7)).alias("weekday")).agg(
        (F.sum("n") / F.countDistinct("day") / (total / days)).alias("weight"))

    is_recent = F.col("hour") >= first_hour - history_weeks * WEEK_HOURS
    teams = earlier.groupBy("team").agg((F.sum(F.when(is_recent, F.col("n")).otherwise(0)) / days).alias("per_day"))
    week = teams.select("team", "per_day", F.explode(F.sequence(first_hour, first_hour + WEEK_HOURS - 1)).alias("hour")) \
        .withColumn("hour_of_day", F.pmod("hour", F.lit(24))) \
        .withColumn("weekday", F.pmod(F.floor(F.col("hour") / 24), F.lit(7)))
    actual = counts.select(F.col("team").alias("of_team"), F.col("hour").alias("of_hour"), "n")
    expected = F.col("per_day") * F.col("share") * F.coalesce("weight", F.lit(1.0))
    return week.join(hours, "hour_of_day", "left").join(weekdays, "weekday", "left") \
        .join(actual, F.col("team").eqNullSafe(F.col("of_team")) & (F.col("hour") == F.col("of_hour")), "left") \
        .select("team", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
                F.coalesce(expected, F.lit(0.0)).alias("forecast"), F.coalesce("n", F.lit(0)).alias("actual"))
