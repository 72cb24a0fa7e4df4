"""The history of each interaction: which version was the valid one, and when.

The valid version at an instant is the one that cleaning would keep of all rows
landed by then.  A version opens a period if it beats every version that landed
before it or with it, and the next such version ends the period.  Versions that
lose to an earlier one never count again, so the stored periods are all that a
later merge needs, and batches may be loaded in any order.

Periods are rows of a keyed table (:mod:`callboard.sources.layers`).  A period
that a late batch shows to be wrong is closed at the instant it began, and
readers leave such empty periods out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from callboard import schemas
from callboard.operators import cleaning
from callboard.schemas import INTERACTION_COLUMNS
from callboard.sources.layers import LayeredTable

HISTORY_SCHEMA = schemas.with_fields(schemas.INTERACTION_CSV_SCHEMA, valid_from=TimestampType(), valid_to=TimestampType())
_KEYS = ["interaction_id", "valid_from"]
_NOT_EMPTY = "valid_to IS NULL OR valid_to > valid_from"


def _place() -> Column:
    """A value that is smaller the more a version is preferred; see :func:`cleaning.interaction_preference`."""
    latest_first = [-F.unix_micros(c) for c in ("end_time", "start_time")]
    in_order = [F.col(c) for c in ("agent_id", "customer_id", "issue_type", "resolution")]
    return F.struct(*[part for c in latest_first + in_order for part in (c.isNull(), c)])


def valid_periods(landed: DataFrame) -> DataFrame:
    """Periods of the versions in ``landed``, whose ``valid_from`` says when each row landed.

    Repeated rows are collapsed before they are sent by interaction.
    """
    versions = landed.groupBy(*INTERACTION_COLUMNS).agg(F.min("valid_from").alias("valid_from"))
    by_time = Window.partitionBy("interaction_id").orderBy("valid_from")
    # Without a frame, the minimum includes all versions that landed at the same instant.
    best = versions.withColumn("place", _place()).withColumn("best", F.min("place").over(by_time)).where("place = best")
    return best.withColumn("valid_to", F.lead("valid_from").over(by_time)).select(*HISTORY_SCHEMA.names)


def history_table(spark: SparkSession, path: str) -> LayeredTable:
    return LayeredTable(spark, path, HISTORY_SCHEMA, _KEYS)


def add_to_history(table: LayeredTable, rows: DataFrame, layer: int) -> None:
    """Add landed rows to the stored history as that layer; only periods that change are written."""
    landed = cleaning.has_ids(rows).select(*INTERACTION_COLUMNS, F.col("ingested_at").alias("valid_from"))
    stored = table.read(layer, of=landed.select("interaction_id").distinct()).where(_NOT_EMPTY).persist()
    merged = valid_periods(landed.unionByName(stored.drop("valid_to"))).persist()
    gone = stored.join(merged, _KEYS, "left_anti").withColumn("valid_to", F.col("valid_from"))
    table.write(merged.subtract(stored).unionByName(gone.select(*merged.columns)), layer)
    merged.unpersist()
    stored.unpersist()


def read_history(table: LayeredTable) -> DataFrame:
    """One row per interaction and period; ``valid_to`` is NULL for the version that is valid now."""
    others = [c for c in INTERACTION_COLUMNS if c != "interaction_id"]
    return table.read().where(_NOT_EMPTY).select("interaction_id", "valid_from", "valid_to", *others)


def clean_interactions_at(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The clean interactions as they were at ``instant``."""
    at = F.lit(instant)
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).select(*INTERACTION_COLUMNS)
