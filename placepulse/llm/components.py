"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placepulse.sources.sinks import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each vertex can reach: id, component.

    ``edges`` has columns a and b. In every round each vertex is merged into
    the first one, in a random order, that is at most two edges away. Only
    edges between vertices that still differ go on; their number falls so fast
    that all rounds together read little more than the first. Rounds are
    written out, so a lost executor repeats one round at most. Only whether
    edges are left reaches the driver.
    """
    spark = edges.sparkSession
    merged = []
    left = stage_table(spark, between(F.col("a"), F.col("b"), edges), "edges")
    while not merged or not left.isEmpty():
        merged.append(stage_table(spark, first_in_reach(left, len(merged)), "merged"))
        moved = left
        for end in ("a", "b"):
            moved = moved.join(merged[-1].select(F.col("id").alias(end), F.col("into").alias(f"{end}_into")), end)
        left = stage_table(spark, between(F.col("a_into"), F.col("b_into"), moved), "edges")
    # Back from the last round, to where each vertex ended up.
    ended = merged.pop()
    while merged:
        later = ended.select(F.col("id").alias("into"), F.col("into").alias("last"))
        ended = merged.pop().join(later, "into", "left").select("id", F.coalesce("last", "into").alias("into"))
    ended = stage_table(spark, ended, "merged")
    smallest = ended.groupBy("into").agg(F.min("id").alias("component"))
    return stage_table(spark, ended.join(smallest, "into").select("id", "component"), "labels")


def between(a: Column, b: Column, edges: DataFrame) -> DataFrame:
    """Distinct edges between different vertices, the smaller one as a."""
    return edges.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def first_in_reach(edges: DataFrame, turn: int) -> DataFrame:
    """The first vertex, in the random order of this turn, at most two edges from each: id, into."""

    def order(vertex: str) -> Column:
        return F.xxhash64(vertex, F.lit(turn))

    ends = edges.select(F.col("a").alias("id"), F.col("b").alias("near")).union(edges.select("b", "a"))
    first = ends.groupBy("id").agg(F.min_by("near", order("near")).alias("first"))
    own = F.when(order("first") < order("id"), F.col("first")).otherwise(F.col("id"))
    beside = ends.join(first.select(F.col("id").alias("near"), own.alias("first")), "near")
    return beside.groupBy("id").agg(F.min_by("first", order("first")).alias("into"))
