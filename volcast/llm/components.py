"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volcast.session import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node on its smallest neighbour.

    The larger neighbours move in one kind of step, the smaller ones and the
    node itself in the other.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    moved = both.join(lowest, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    own = lowest.where("low < a").select("a", F.col("low").alias("b"))
    return moved.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(own).distinct()


def connected_components(edges: DataFrame, label: str) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b) as (a, ``label``).

    Alternates two star steps, each of which keeps the components and shortens
    the paths, until every node hangs on its component's smallest one.  Nodes
    that are their own smallest one are left out.  The table is stored
    between steps, so its plan stays short and a lost executor costs little.
    """
    spark = edges.sparkSession
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        now = materialize(spark, now, "components")
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return now.select("a", F.col("b").alias(label))
        before, now = state, _star(_star(now, larger=True), larger=False)
