"""Walking a parent-child hierarchy stored as an adjacency list."""

from __future__ import annotations

from pyspark.sql import DataFrame


def walk_tree(edges: DataFrame, node: str, parent: str) -> DataFrame:
    """Depth and root-to-node path of every node reachable from a root.

    Roots are rows whose ``parent`` is null (depth 0); a row whose parent is a
    reached node is reached one level deeper.  ``path`` joins the node ids
    from the root down with ``/``.  Rows under an unknown parent or inside a
    cycle are never reached, so they are not returned.

    Runs as a recursive common table expression: each level is one join of
    the edges with the previous level, planned and distributed by Spark.  A tree
    deeper than the session's ``spark.sql.cteRecursionLevelLimit`` is an error,
    never cut short.
    """
    spark = edges.sparkSession
    query = f"""
    WITH RECURSIVE tree (node, parent, depth, path) AS (
      SELECT {node}, {parent}, 0, CAST({node} AS STRING)
      FROM {{edges}} WHERE {parent} IS NULL
      UNION ALL
      SELECT e.{node}, e.{parent}, t.depth + 1, concat(t.path, '/', CAST(e.{node} AS STRING))
      FROM {{edges}} e JOIN tree t ON e.{parent} = t.node
    )
    SELECT node AS {node}, parent AS {parent}, CAST(depth AS INT) AS depth, path FROM tree
    """
    return spark.sql(query, edges=edges.select(node, parent))
