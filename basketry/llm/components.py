"""Connected components of a large edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a``, ``b``);
    the component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest node around it, then its smaller neighbours.
    The edges never outnumber those given, and chains shrink by a factor with
    each step. Every step writes its edges, so a lost executor costs one step.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _link_to_smallest(both).where("b > a")
        stars = _link_to_smallest(materialize(_edges(large), "edges"), own=True)
        after = materialize(_edges(stars), "edges")
        if after.count() == edges.count() and not after.join(edges, ["a", "b"], "left_anti").head(1):
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        edges = after


def _link_to_smallest(edges: DataFrame, own: bool = False) -> DataFrame:
    """Rows ``(a, b, m)``: each edge with the smallest node at or next to ``a``.
    With ``own``, ``a`` itself is linked to that node too."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = edges.join(least, "a").select("a", "b", "m")
    return linked.unionByName(least.select("a", F.col("a").alias("b"), "m")) if own else linked


def _edges(linked: DataFrame) -> DataFrame:
    """Distinct edges from ``b`` down to ``m``."""
    return linked.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
