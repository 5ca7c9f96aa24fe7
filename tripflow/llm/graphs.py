"""Connected components of an edge table, by repeated joins in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import cut_lineage


def _flat(edges: DataFrame) -> bool:
    """Whether every node hangs on one other node that hangs on none itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")).union(edges.select("v", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below")).where("above + below > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of each node: columns ``node`` and ``root``.

    ``edges`` has the columns ``u`` and ``v``; loops, repeats and both
    directions are allowed, a null end is ignored. Each round first hangs a
    node's larger neighbours on its smallest neighbour, then the smaller ones,
    so a path halves with every round. Groups that are known already cost no
    round if they are given as edges to their roots. Nodes without an edge are
    not returned.
    """
    edges = (edges.where("u IS NOT NULL AND v IS NOT NULL AND u <> v")
             .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    edges = cut_lineage(edges)
    while not _flat(edges):
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        hung = edges.join(low, "u")
        edges = cut_lineage(hung.select("v", "m").where("v <> m").union(low).toDF("u", "v").distinct())
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(edges.select("v", "v").distinct())
