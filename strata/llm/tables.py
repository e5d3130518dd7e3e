"""Intermediate tables in the shared folder, and connected groups over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import run_folder


def saved(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from files that every executor can read, whatever
    executors are lost meanwhile.
    """
    folder = run_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for all ends of the links ``a, b``.

    A component's id is its smallest node. In each turn every node takes the smallest
    component among its neighbours and then that component's own, so the distance to
    the smallest node shrinks by halves. Turns run until nothing changes.
    """
    edges = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    found = saved(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "components")
    while True:
        label = found.select(F.col("node").alias("b"), "component")
        near = edges.join(label, "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        hooked = found.join(near, "node").select("node", F.least("component", "near").alias("component"),
                                                 F.col("component").alias("before"))
        jump = found.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = saved(hooked.join(jump, "component").select(
            "node", F.least("component", "next").alias("component"), "before"), "components")
        found = moved.select("node", "component")
        if not moved.filter("component <> before").take(1):
            return found
