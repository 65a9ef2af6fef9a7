"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crankset.session import saved


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``node -> parent`` to the end of each chain by doubling steps."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        step = saved(parents.join(above, "parent", "left")
                     .select("node", F.coalesce("next", "parent").alias("parent"),
                             F.col("next").isNotNull().alias("moved")))
        parents = step.select("node", "parent")
        if step.where("moved").isEmpty():
            return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) to one row (node, root) for each node of an edge, where
    root is the smallest node that can be reached.

    Each pass hooks every node to its smallest smaller neighbour, follows these
    hooks to their ends and puts the ends in the place of the nodes.  That at
    least halves the nodes, so the passes grow with the logarithm of the graph;
    a star around its smallest node takes one.  Edges from a node to itself and
    repeated edges are harmless, edges with a null end are ignored, and no
    edges give no rows.  Neighbour lists are never gathered: a hub costs a
    partially aggregated minimum.
    """
    edges = saved(edges.where("a is not null and b is not null")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct())
    found = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct() \
        .withColumn("root", F.col("node"))
    edges = edges.where("a > b")
    while not edges.isEmpty():
        roots = _roots(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent")))
        found = saved(found.join(roots, found.root == roots.node, "left")
                      .select(found.node, F.coalesce(roots.parent, found.root).alias("root")))
        end_a = roots.toDF("a", "root_a")
        end_b = roots.toDF("b", "root_b")
        ends = edges.join(end_a, "a").join(end_b, "b", "left") \
            .select("root_a", F.coalesce("root_b", "b").alias("root_b"))
        edges = saved(ends.where("root_a != root_b")
                      .select(F.greatest("root_a", "root_b").alias("a"),
                              F.least("root_a", "root_b").alias("b")).distinct())
    return found
