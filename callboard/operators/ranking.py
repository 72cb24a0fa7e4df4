"""Gap-free positions within groups, without putting a whole group in one task.

A window ``row_number() OVER (PARTITION BY team ORDER BY ...)`` sends every
row of a team to one task; a team may hold a third of all agents.  Instead the
rows are range-partitioned on ``(group, order)``, so each task holds a
contiguous slice of the global order.  Each task numbers its rows per group;
a small table of per-task group counts gives the offset of each slice, and
position = offset + local number.  The per-task counts have at most
``tasks x groups`` rows.

The ranged rows are written to the checkpoint folder once, with the number of
their slice.  Planning them twice could cut the two copies at different places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callboard.session import checkpoint_root

_PID, _LOCAL, _COUNT, _OFFSET = "__pid", "__local_pos", "__slice_rows", "__offset"


def positions_within_groups(df: DataFrame, group_cols: Sequence[str],
                            order: Sequence[Column], position_col: str = "position",
                            group_size_col: str | None = None) -> DataFrame:
    """Add 1-based ``position_col`` per group under ``order`` (a total order).

    ``group_size_col``, when given, receives the number of rows in the group.
    """
    groups = [F.col(c) for c in group_cols]
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(*[g.asc_nulls_first() for g in groups], *order)
                .withColumn(_PID, F.spark_partition_id()).checkpoint())
    local = ranged.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_PID, *group_cols).orderBy(*order)))
    slices = ranged.groupBy(_PID, *group_cols).agg(F.count(F.lit(1)).alias(_COUNT))
    before = Window.partitionBy(*group_cols).orderBy(_PID) \
        .rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn(_OFFSET, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)))
    if group_size_col:
        slices = slices.withColumn(group_size_col,
                                   F.sum(_COUNT).over(Window.partitionBy(*group_cols)))
    keep = [_PID, *group_cols, _OFFSET] + ([group_size_col] if group_size_col else [])
    joined = local.join(slices.select(*keep), [_PID, *group_cols], "inner")
    out = joined.withColumn(position_col, (F.col(_OFFSET) + F.col(_LOCAL)).cast("int"))
    return out.drop(_PID, _LOCAL, _OFFSET)
