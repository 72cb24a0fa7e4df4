"""Connected components of a graph, found by repeated contraction.

In each round every node moves to the one of itself and its neighbours that
comes first in a shuffled order, and edges follow their ends.  The number of
nodes shrinks by a constant factor a round, so long chains take few rounds.
Each round is written to the shared checkpoint folder; nothing is gathered on
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (long columns ``a`` and ``b``) a ``label`` shared by its component.

    Returns ``node`` and ``label``, one row per node that has an edge to
    another one.  Repeated edges and loops do no harm.
    """
    checkpoint_root(edges.sparkSession)
    ends = F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                             F.struct(F.col("b").alias("u"), F.col("a").alias("v"))))
    edges = edges.where("a != b").select(ends.alias("e")).select("e.*").distinct().checkpoint()
    labels = edges.select(F.col("u").alias("node"), F.col("u").alias("label")).distinct()
    round_number = 0
    while not edges.isEmpty():
        def shuffled(c: str):
            return F.struct(F.xxhash64(F.lit(round_number), F.col(c)).alias("order"), F.col(c).alias("to"))
        moves = edges.groupBy("u").agg(F.min(shuffled("v")).alias("first")).select(
            F.col("u").alias("at"), F.least("first", shuffled("u"))["to"].alias("to")).checkpoint()
        labels = labels.join(moves, F.col("label") == F.col("at"), "left").select(
            "node", F.coalesce("to", "label").alias("label")).checkpoint()
        from_u = edges.join(moves, F.col("u") == F.col("at")).select(F.col("to").alias("u"), "v")
        edges = from_u.join(moves, F.col("v") == F.col("at")).select("u", F.col("to").alias("v")) \
            .where("u != v").distinct().checkpoint()
        round_number += 1
    return labels
