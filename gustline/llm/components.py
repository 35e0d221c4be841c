"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.workspace import stable

# Links that a task handles at least, so that small graphs do not spread over thousands of tiny files.
TASK_LINKS = 200_000


def _to_smallest(links: DataFrame, both_ways: bool, tasks: int) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node itself.

    With ``both_ways`` only the larger neighbours move, over links read in
    both directions; without, a node and all its smaller neighbours do.
    """
    around = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    moved = around.join(smallest, "a")
    if both_ways:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).unionAll(
            smallest.select("a", F.col("root").alias("b")))
    return moved.where(F.col("a") != F.col("b")).coalesce(tasks).distinct().coalesce(tasks)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links``, columns ``a`` and ``b``.

    A component is named by its smallest node.  Rounds of moving links towards
    the smallest neighbours turn every component into a star; their number
    grows with the logarithm of its size.  Links to itself are ignored.
    """
    links = stable(links.where(F.col("a") != F.col("b")).distinct())
    tasks = 1 + links.count() // TASK_LINKS
    links, before = links.coalesce(tasks), None
    while True:
        links = stable(_to_smallest(_to_smallest(links, True, tasks), False, tasks))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
