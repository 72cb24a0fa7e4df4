"""Joins to dimension tables, broadcast only behind a size check.

A dimension is broadcast only after a count shows it holds at most ``max_rows``
rows and ``max_bytes`` bytes of payload.  Tasks add up their own rows and send
one row of totals each, whatever the size of the dimension.  Beyond the bound the join is
left to Spark's shuffle joins, where adaptive execution splits skewed keys
(such as the virtual-assistant agent) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Default bounds: far below executor memory on any real cluster.
BROADCAST_MAX_ROWS = 5_000_000
BROADCAST_MAX_BYTES = 512 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 16


def _measured(df: DataFrame, tag: int) -> DataFrame:
    width = F.lit(_ROW_OVERHEAD_BYTES)
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            width = width + F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)) + 4
        else:
            width = width + 8
    return (df.agg(F.count(F.lit(1)).alias("rows"), F.sum(width).cast("long").alias("bytes"))
            .select(F.lit(tag).alias("tag"), "rows", "bytes"))


def fits_broadcast_all(dfs: list[DataFrame], max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> list[bool]:
    """:func:`fits_broadcast` for several DataFrames, measured in one Spark job."""
    if not dfs:
        return []
    probes = _measured(dfs[0], 0)
    for i, df in enumerate(dfs[1:], start=1):
        probes = probes.unionByName(_measured(df, i))
    found = {r["tag"]: (r["rows"], r["bytes"] or 0) for r in probes.collect()}
    return [found[i][0] <= max_rows and found[i][1] <= max_bytes for i in range(len(dfs))]


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                   max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes."""
    return fits_broadcast_all([df], max_rows, max_bytes)[0]


def maybe_broadcast(df: DataFrame, enabled: bool) -> DataFrame:
    return F.broadcast(df) if enabled else df


def full_outer_by_parts(left: DataFrame, right: DataFrame, key: str,
                        broadcast_right: bool) -> DataFrame:
    """``left FULL OUTER JOIN right USING (key)``, without a full-outer shuffle.

    A sort-merge full outer join sends every row of a hot key to one task and
    cannot be split by adaptive skew handling.  The same rows are produced as
    ``left LEFT JOIN right`` (broadcast when ``right`` is small) plus the
    ``right`` rows whose key appears in no ``left`` row; the distinct left keys
    are aggregated map-side first, so a hot key costs one row per task.
    """
    matched = left.join(maybe_broadcast(right, broadcast_right), key, "left")
    left_keys = left.select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = right.join(left_keys, key, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)
