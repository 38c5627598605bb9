"""Connected components of ids linked by shared keys.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), so the number of iterations is logarithmic in the path length.
Adjacency lists are never collected: each step is an aggregation and a join that Spark can
distribute.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from partpulse.operators.joins import aggregate_per_key
from partpulse.sources.scratch import materialize, materialize_with_metric


def shared_key_edges(members: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Build edges (``high``, ``low``) from each ``id`` to the lowest id with the same non-null key.

    This gives the same components as linking all pairs, with only one edge per member.
    """
    id_bounds = aggregate_per_key(
        members, key_cols, F.min("id").alias("low"), F.max("id").alias("highest")
    )
    linked_df = members.join(id_bounds.filter("low < highest"), list(key_cols)).filter(
        "id != low"
    )
    return linked_df.selectExpr("id AS high", "low").distinct()


def connected_groups(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group_id`` (the component's lowest id) and ``group_size`` to the distinct ``ids``."""
    star_edges = contract_edges(edges)
    child_counts = aggregate_per_key(star_edges, ["low"], count("*").alias("followers"))
    children = star_edges.selectExpr("high AS id", "low").join(child_counts, "low")
    linked_df = children.unionByName(child_counts.withColumn("id", col("low")))
    return ids.join(linked_df, "id", "left").selectExpr(
        "id",
        "coalesce(low, id) AS group_id",
        "coalesce(followers, 0) + 1 AS group_size",
    )


def contract_edges(edges: DataFrame) -> DataFrame:
    """Iterate until every edge points directly to the lowest id in its component."""
    edges = materialize(edges)
    steps = cycle((_small_star, _large_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        edges, changed_count = materialize_with_metric(
            next(steps)(edges), count_if("moved")
        )
        unchanged_steps = 0 if changed_count else unchanged_steps + 1
    return edges.select("high", "low")


def _find_parents(edges: DataFrame) -> DataFrame:
    return aggregate_per_key(edges, ["high"], F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the parent (lowest neighbour) of its ``low`` node, if it has one."""
    parents = _find_parents(edges).withColumnRenamed("high", "low")
    return edges.join(parents, "low", "left").selectExpr(
        "high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other lower neighbours directly to its lowest neighbour."""
    rewired_edges = edges.join(_find_parents(edges), "high").selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low", "low != parent AS moved"
    )
    return rewired_edges.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
