"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storing import stored


def are_stars(edges: DataFrame) -> bool:
    """Whether distinct ``edges`` (``a`` >= ``b``) give each node either larger neighbours or one smaller one. Loops don't count."""
    ends = edges.where("a != b").select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    met = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return met.where("up > 0 and up + down > 1").count() == 0


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (``a``, ``b``, comparable), the smallest node it can reach.

    Returns (``node``, ``root``). Edges are rewired towards the smallest neighbour until every
    component is a star: first each node hands its larger neighbours to its smallest one, then
    its smaller ones. That takes a number of rounds in the order of the logarithm of the longest
    path. Each round only moves edges, never lists of neighbours, and ends in a stored table. Edges that
    form stars already take no round, so an earlier result can be handed in with new edges at little cost.
    Loops and repeated edges are allowed; no edges give no rows.
    """
    def least(found: DataFrame) -> DataFrame:
        return found.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))

    stars = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not are_stars(stars):
        handed = (stars.join(least(stars), F.col("b") == F.col("node"), "left")
                  .select("a", F.coalesce("least", "b").alias("b")))
        stars = stored(handed.join(least(handed).withColumnRenamed("node", "a"), "a").select(F.inline(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))).distinct())
    return stars.select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("root")),
        F.struct(F.col("b").alias("node"), F.col("b").alias("root"))))).groupBy("node").agg(F.min("root").alias("root"))
