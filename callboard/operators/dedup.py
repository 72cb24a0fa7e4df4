"""Keep one whole row per key.

``row_number() == 1`` over a key window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each map
task forwards at most one row per key.  A key repeated millions of times (a
hot group of exact copies) therefore costs one row per map task in the
shuffle, not millions of rows in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__keep_first_rank"


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Return, per distinct ``keys`` value, the first row under ``order``.

    ``order`` must make the choice deterministic (ideally a total order over
    the remaining columns); NULL keys form their own group.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(_RANK, F.row_number().over(window))
              .where(F.col(_RANK) == 1)
              .drop(_RANK))
