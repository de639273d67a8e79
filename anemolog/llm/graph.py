"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemolog.llm.text import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest vertex that each vertex of ``edges`` (columns a, b) can reach, as (vertex, component).

    Every round points each vertex to its smallest neighbour, or to itself if that is
    smaller, and replaces both ends of the edges by what they point to. The graph
    shrinks until no edge is left; the pointers of all rounds then lead to the result.
    """
    edges = materialise(edges.where("a <> b"))
    rounds = []
    while True:
        both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        points = materialise(both.groupBy(F.col("a").alias("vertex")).agg(F.least("vertex", F.min("b")).alias("component")))
        if points.isEmpty():
            break
        rounds.append(points)
        ends = points.select(F.col("vertex").alias("b"), F.col("component").alias("to_b"))
        edges = materialise(edges.join(points.withColumnRenamed("vertex", "a"), "a").join(ends, "b")
                            .where("component <> to_b").select(F.col("component").alias("a"), F.col("to_b").alias("b")).distinct())
    if not rounds:
        return points
    labels = rounds.pop()
    while rounds:
        later = labels.select(F.col("vertex").alias("component"), F.col("component").alias("last"))
        labels = rounds.pop().join(later, "component", "left").select("vertex", F.coalesce("last", "component").alias("component"))
    return labels
