"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key that was added, removed or changed: ``keys``, ``change``, ``changed_columns``.

    ``keys`` must identify the rows of each table; NULL is a key like any other. Values are
    compared exactly, as text: case, white space and Unicode matter, NULL equals NULL and
    differs from empty text. ``changed_columns`` are the names in the order of ``new``, with
    commas, and NULL for rows that only one table has.

    Only keys and a digest of each column are shuffled, so long texts stay where they are.
    """
    columns = [c for c in new.columns if c not in keys]
    row = lambda table, side: table.select(
        *keys, F.lit(side).alias("_side"), F.struct(*[F.md5(F.col(c).cast("string")).alias(c) for c in columns]).alias("_row"))
    of = lambda side: F.max(F.when(F.col("_side") == side, F.col("_row")))
    both = row(old, "old").unionByName(row(new, "new")).groupBy(*keys).agg(of("old").alias("_old"), of("new").alias("_new"))
    differ = F.filter(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns]),
                      lambda name: name.isNotNull())
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(F.size(differ) > 0, "changed")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *keys, "change", F.when(F.col("change") == "changed", F.array_join(differ, ",")).alias("changed_columns"))
