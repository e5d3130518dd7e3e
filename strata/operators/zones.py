"""Zones around the busiest places, from places on a grid of whole numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import shared_root


def _near(spots: DataFrame, others: DataFrame, reach: tuple[int, int]) -> DataFrame:
    """Each of the ``spots`` with each of the ``others`` (columns ``o.x, o.y ...``) within reach.

    Cells as large as the reach are the join key. A cell holds at most as many spots as it
    has points, however many trips start there, so no key is hot.
    """
    cell = lambda c, size: F.floor(F.col(c) / size)
    around = lambda c, size: F.explode(F.sequence(cell(c, size) - 1, cell(c, size) + 1))
    one = spots.withColumns({"_cx": cell("x", reach[0]), "_cy": cell("y", reach[1])})
    two = others.select(F.struct(*others.columns).alias("o"), around("x", reach[0]).alias("_cx"), "y").select(
        "o", "_cx", around("y", reach[1]).alias("_cy"))
    dx, dy = (F.col("x") - F.col("o.x")) * reach[1], (F.col("y") - F.col("o.y")) * reach[0]
    return one.join(two, ["_cx", "_cy"]).where(dx * dx + dy * dy <= (reach[0] * reach[1]) ** 2).drop("_cx", "_cy")


def busiest_nearby(spots: DataFrame, reach: tuple[int, int]) -> DataFrame:
    """``x, y, n, n_near, zone_x, zone_y`` for spots with distinct whole ``x, y`` and a weight ``n``.

    Two spots are near each other within an ellipse with the half-axes ``reach``. ``n_near`` is
    the weight of all spots near a spot, itself included. Each spot points to the spot near it
    with the largest ``n_near`` (then the smallest ``x``, then ``y``), and its zone is where these
    pointers end. Every turn follows twice as many of them as the one before.
    """
    shared_root(spots.sparkSession)
    weighed = _near(spots, spots, reach).groupBy("x", "y", "n").agg(F.sum("o.n").alias("n_near")).checkpoint()
    best = F.min(F.struct((-F.col("o.n_near")).alias("n"), F.col("o.x").alias("x"), F.col("o.y").alias("y")))
    to = _near(weighed, weighed.drop("n"), reach).groupBy("x", "y", "n", "n_near").agg(best.alias("to")).select(
        "x", "y", "n", "n_near", F.col("to.x").alias("zone_x"), F.col("to.y").alias("zone_y")).checkpoint()
    while True:
        then = to.select(F.col("x").alias("zone_x"), F.col("y").alias("zone_y"),
                         F.col("zone_x").alias("_x"), F.col("zone_y").alias("_y"))
        moved = to.join(then, ["zone_x", "zone_y"]).checkpoint()
        to = moved.select("x", "y", "n", "n_near", F.col("_x").alias("zone_x"), F.col("_y").alias("zone_y"))
        if moved.where("zone_x <> _x OR zone_y <> _y").isEmpty():
            return to
