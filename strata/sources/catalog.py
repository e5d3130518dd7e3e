"""Catalog tables: databases, staging and external tables, partition upkeep.

Tables are Spark data source tables in the session catalog (a metastore when
the session has one). Inserts resolve columns by name and fail on a missing
column; partition columns always come last.
"""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def check_name(name: str) -> str:
    """Validate a database or table name (letters, digits, underscore)."""
    for part in name.split("."):
        if not _NAME.match(part):
            raise ValueError(f"invalid database or table name: {name!r}")
    return name


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create the database if it does not exist."""
    loc = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {check_name(name)}{loc}")
    return name


def _columns_ddl(schema: T.StructType, skip: Sequence[str] = ()) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in skip)


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str | None = None,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    bucket_by: Sequence[str] = (),
    num_buckets: int | None = None,
    options: dict[str, str] | None = None,
) -> str:
    """Create an empty table (external when ``location`` is given).

    Partition columns are moved to the end of the column list. ``options``
    become table options; ``{"partitionOverwriteMode": "dynamic"}`` makes an
    overwriting insert replace only the partitions it writes.
    """
    check_name(name)
    fields = [f for f in schema.fields if f.name not in partition_by]
    fields += [schema[p] for p in partition_by]
    ddl = f"CREATE TABLE IF NOT EXISTS {name} ({_columns_ddl(T.StructType(fields))}) USING {fmt}"
    if options:
        ddl += " OPTIONS (" + ", ".join(f"{sql_string(k)} {sql_string(v)}" for k, v in options.items()) + ")"
    if partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(f"`{p}`" for p in partition_by) + ")"
    if bucket_by:
        ddl += " CLUSTERED BY (" + ", ".join(f"`{b}`" for b in bucket_by) + f") INTO {int(num_buckets or 10)} BUCKETS"
    if location:
        ddl += f" LOCATION {sql_string(location)}"
    spark.sql(ddl)
    return name


def _by_name(df: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    cols = [c.name for c in spark.catalog.listColumns(table)]
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns of {table}: {missing}")
    return df.select(*cols)


def append_rows(df: DataFrame, table: str) -> None:
    """``INSERT INTO table SELECT ...`` with columns matched by name."""
    _by_name(df, df.sparkSession, table).write.insertInto(table)


def overwrite_rows(df: DataFrame, table: str) -> None:
    """Replace every row of ``table`` (all partitions) with ``df``."""
    rows = _by_name(df, df.sparkSession, table)
    parts = [c.name for c in df.sparkSession.catalog.listColumns(table) if c.isPartition]
    (
        (rows.hint("rebalance", *parts) if parts else rows)
        .write.option("partitionOverwriteMode", "static")
        .insertInto(table, overwrite=True)
    )


def insert_partitions(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Write each row into the partition its values name (dynamic partitions).

    With ``overwrite=True`` the table's own ``partitionOverwriteMode`` option
    decides: ``dynamic`` replaces only the partitions present in ``df`` (see
    :func:`create_table`), otherwise the session's mode applies.
    """
    ordered = _by_name(df, df.sparkSession, table)
    parts = [c.name for c in df.sparkSession.catalog.listColumns(table) if c.isPartition]
    if parts:
        ordered = ordered.hint("rebalance", *parts)
    (
        ordered.write.option("partitionOverwriteMode", "dynamic")
        .insertInto(table, overwrite=overwrite)
    )


def create_table_as(df: DataFrame, name: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """``CREATE TABLE name AS SELECT ...`` (a managed table)."""
    df.write.mode(mode).format(fmt).saveAsTable(check_name(name))
    return name


def write_bucketed(
    df: DataFrame,
    name: str,
    path: str,
    partition_by: Sequence[str],
    bucket_by: Sequence[str],
    num_buckets: int = 10,
    fmt: str = "parquet",
    mode: str = "overwrite",
) -> str:
    """Write an external table partitioned by ``partition_by`` and bucketed.

    Rows are rebalanced on the partition columns first: each partition is
    written by few tasks (few small files), while adaptive execution splits a
    partition that holds a large share of the rows.
    """
    ordered = df.select(*[c for c in df.columns if c not in partition_by], *partition_by)
    (
        ordered.hint("rebalance", *partition_by)
        .write.mode(mode)
        .format(fmt)
        .partitionBy(*partition_by)
        .bucketBy(num_buckets, *bucket_by)
        .option("path", path)
        .saveAsTable(check_name(name))
    )
    return name


def load_partition(df: DataFrame, table: str, spec: dict[str, str]) -> None:
    """Replace exactly one named partition of ``table`` with the rows of ``df``.

    The partition is emptied even when ``df`` has no rows; other partitions
    are untouched. Rows with an empty partition value lie in the partition of
    NULL, so an empty value names that one.
    """
    spark = df.sparkSession
    cols = [c.name for c in spark.catalog.listColumns(table) if c.name not in spec]
    part = ", ".join(f"`{k}` = {sql_string(v) if v else 'NULL'}" for k, v in spec.items())
    spark.sql(
        f"INSERT OVERWRITE TABLE {check_name(table)} PARTITION ({part}) SELECT "
        + ", ".join(f"`{c}`" for c in cols) + " FROM {src}",
        src=df.select(*cols),
    )


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned below ``path``, replacing only the partitions
    present in ``df`` (dynamic partition overwrite)."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def update_where(df: DataFrame, predicate, assignments: dict) -> DataFrame:
    """Rows of ``df`` with ``assignments`` applied where ``predicate`` holds.

    File tables accept no ``UPDATE``; write the result with
    :func:`create_table_as` or :func:`overwrite_rows` into another table.
    """
    return df.withColumns({c: F.when(predicate, v).otherwise(F.col(c)) for c, v in assignments.items()})


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns of a table as rows: type, partition and bucket flags, external
    status and bucket count, in table column order."""
    info = spark.catalog.getTable(name)
    external = info.tableType == "EXTERNAL"
    detail = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {check_name(name)}").collect()}
    buckets = int(detail["Num Buckets"]) if detail.get("Num Buckets") else None
    rows = [
        (name.split(".")[-1], c.name, c.dataType, bool(c.isPartition), bool(c.isBucket), external, buckets)
        for c in spark.catalog.listColumns(name)
    ]
    schema = ("table_name string, column_name string, data_type string, is_partition boolean, "
              "is_bucket boolean, is_external boolean, num_buckets int")
    return spark.createDataFrame(rows, schema)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables of a database with their external status."""
    rows = [(t.name, t.tableType == "EXTERNAL") for t in spark.catalog.listTables(check_name(database))
            if not t.isTemporary]
    return spark.createDataFrame(rows, "table_name string, is_external boolean")


def drop_tables(spark: SparkSession, database: str, names: Sequence[str] | None = None,
                cascade: bool = False) -> None:
    """Drop the named tables if they exist, or with ``names=None`` and
    ``cascade=True`` the whole database. External tables keep their files."""
    if names is None:
        if not cascade:
            raise ValueError("dropping a whole database needs cascade=True")
        spark.sql(f"DROP DATABASE IF EXISTS {check_name(database)} CASCADE")
        return
    for n in names:
        spark.sql(f"DROP TABLE IF EXISTS {check_name(database)}.{check_name(n)}")


def discover_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> str:
    """Register a table over landed files, inferring columns and partitions.

    Partitions found in the folder layout are added to the catalog, so files
    landed later become visible after another call (which refreshes an
    existing table instead of creating it).
    """
    if not spark.catalog.tableExists(check_name(name)):
        spark.catalog.createTable(name, path=path, source=fmt)
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return name


def query_to_path(spark: SparkSession, sql: str, path: str, **views: DataFrame) -> DataFrame:
    """Run SQL over catalog tables or named DataFrames (``{name}`` in the text)
    and store the result at ``path`` as headed CSV; returns the result."""
    from strata.sources.files import write_csv_report

    result = spark.sql(sql, **views)
    write_csv_report(result, path)
    return result


def merge_into(spark: SparkSession, table: str, updates: DataFrame, keys: Sequence[str], order: str,
               partition_by: str) -> None:
    """Upsert ``updates`` into a partitioned table keyed by ``keys``.

    Matched keys are replaced by the update (the largest ``order`` wins within
    the updates), new keys are inserted, and other rows stay. Only the
    partitions the updates touch are read and rewritten: their merged rows are
    checkpointed to the shared folder and written back with dynamic partition
    overwrite, so untouched partitions keep their files. Merging the same
    updates again leaves the table unchanged.
    """
    from strata.operators.reconcile import latest_per_key
    from strata.session import shared_root

    shared_root(spark)
    options = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {check_name(table)}").collect()}
    if "partitionOverwriteMode=dynamic" not in (options.get("Storage Properties") or ""):
        raise ValueError(f"{table} must be created with partitionOverwriteMode=dynamic to merge into it")
    cols = [c.name for c in spark.catalog.listColumns(table)]
    incoming = _by_name(updates, spark, table)
    touched = incoming.select(partition_by).distinct()
    current = spark.table(table).join(touched, partition_by, "left_semi").select(*cols)
    merged = latest_per_key(current, incoming, list(keys), order).select(*cols).checkpoint(eager=True)
    insert_partitions(merged, table, overwrite=True)
