"""Moving tables between a relational database and the cluster over JDBC.

The caller supplies the connection URL and properties; nothing here names a
host or a credential. Both directions are parallel: reads split on a numeric
key across ``n`` connections, writes append from ``n`` partitions at once.
An append is at-least-once: a retried task may insert its rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest ``key`` in the table, computed by the database."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_jdbc(spark: SparkSession, url: str, table: str, split_by: str | None = None, n: int = 1,
              properties: dict | None = None, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a table with its schema, split on ``split_by`` across ``n`` readers.

    The bounds only shape the split; rows outside them are still read (by the
    first and last reader), so the result does not depend on ``n`` or bounds.
    """
    props = properties or {}
    if split_by is None or n <= 1:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds or key_bounds(spark, url, table, split_by, props)
    return spark.read.jdbc(url, table, column=split_by, lowerBound=lo, upperBound=max(hi, lo + 1),
                           numPartitions=n, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, n: int = 4, properties: dict | None = None,
               column_types: str | None = None) -> None:
    """Append rows to a database table with ``n`` parallel writers.

    ``column_types`` (e.g. ``"dates VARCHAR(32), state VARCHAR(64)"``) sets
    the column types when the table does not exist yet.
    """
    writer = df.repartition(n).write.mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})

