"""What was known at a time: joins on the latest earlier row."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_known(rows: DataFrame, facts: DataFrame, by: list[str], at: str, known_at: str, order: str,
                 stretch: str = "month") -> DataFrame:
    """``rows`` with the columns of the latest of the ``facts`` with the same ``by`` keys.

    That is the row with the largest ``known_at`` that is not after ``at``; of several the one
    with the largest ``order``. Its values are copied as they are, NULL included. Rows without
    an earlier fact are kept, with NULL in these columns. NULL keys match each other.

    Both sides are dealt by key and calendar ``stretch``, so a key that holds most rows is
    spread over as many tasks as it has stretches. The latest fact of each stretch is
    carried into the later ones: a small table of one row per key and stretch.
    """
    values = [c for c in facts.columns if c not in (*by, order)]
    part = lambda c: F.date_trunc(stretch, c).alias("_part")
    latest = facts.where(F.col(known_at).isNotNull()).groupBy(*by, known_at).agg(
        F.max(F.struct(order, *[c for c in values if c != known_at])).alias("_best"))
    fact = F.struct(*[F.col(c if c == known_at else f"_best.{c}").alias(c) for c in values]).alias("_fact")
    known = latest.select(*by, part(known_at), F.col(known_at).alias("_at"), fact)
    asked = rows.select(*by, part(at), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))

    so_far = Window.partitionBy(*by, "_part").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = asked.unionByName(known, allowMissingColumns=True).withColumn(
        "_found", F.last("_fact", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull())

    ends = known.groupBy(*by, "_part").agg(F.max_by("_fact", "_at").alias("_fact"))
    parts = asked.select(*by, "_part").distinct().unionByName(ends, allowMissingColumns=True).groupBy(*by, "_part").agg(
        F.first("_fact", ignorenulls=True).alias("_fact"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.withColumn("_carried", F.last("_fact", ignorenulls=True).over(before)).select(
        *[F.col(c).alias(f"_c_{c}") for c in (*by, "_part")], "_carried")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_c_{c}")) for c in (*by, "_part")])
    return found.join(carried, same, "left").withColumn("_found", F.coalesce("_found", "_carried")).select(
        "_row.*", *[F.col(f"_found.{c}").alias(c) for c in values])
