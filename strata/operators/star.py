"""Star schema from flat trip records: dimensions with surrogate ids, and a
fact table that swaps natural keys for those ids.

Ids are dense ranks (from 0) of the natural key in ascending order, NULLs
first. They are computed without a global sort in one task: rows are range
partitioned on the key and sorted within each partition, numbered by their
position, and shifted by the sizes of the partitions before them (a table
with one row per partition). The same input therefore always gets the same
ids.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.calendar import calendar_parts
from strata.functions.labels import decode_labels
from strata.session import shared_root


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column (NULL equals NULL, NaN equals NaN)."""
    return df.dropDuplicates()


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def add_surrogate_key(df: DataFrame, name: str, order_by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``name``: the rank (from 0) of each row in ``order_by`` order.

    ``order_by`` must identify rows (distinct keys). Rows are range
    partitioned and sorted within each partition, then checkpointed to the
    shared folder: partition contents and row order are fixed from then on,
    even if a task is retried. A row's position in its partition (from
    ``monotonically_increasing_id``, which counts rows within a partition
    above a per-partition base) plus the sizes of all earlier partitions is
    its rank. Numbering needs no further shuffle; only one count per
    partition is aggregated and broadcast.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *_asc(order_by)).sortWithinPartitions(*_asc(order_by))
    ranged = ranged.checkpoint(eager=True)
    part = F.spark_partition_id().cast("long")
    numbered = ranged.withColumn("_part", part).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(part, 33)
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )


def build_dimension(df: DataFrame, keys: Sequence[str], id_name: str) -> DataFrame:
    """Distinct natural keys plus a surrogate id, columns ``keys + [id_name]``."""
    distinct = df.select(*keys).distinct()
    return add_surrogate_key(distinct, id_name, keys).select(*keys, id_name)


def build_coded_dimension(df: DataFrame, key: str, labels: Mapping[int, str], id_name: str,
                          label_name: str) -> DataFrame:
    """Distinct codes with an id and a label (unknown and NULL codes: '')."""
    return build_dimension(df, [key], id_name).withColumn(label_name, decode_labels(key, labels))


def build_datetime_dimension(df: DataFrame, pickup: str = "tpep_pickup_datetime",
                             dropoff: str = "tpep_dropoff_datetime", id_name: str = "datetime_id") -> DataFrame:
    """Distinct pickup/drop-off pairs with calendar parts and an id."""
    dim = build_dimension(df, [pickup, dropoff], id_name)
    dim = calendar_parts(calendar_parts(dim, pickup, "pick"), dropoff, "drop")
    parts = [f"{p}_{x}" for p in ("pick", "drop") for x in ("hour", "day", "month", "year", "weekday")]
    return dim.select(pickup, dropoff, *parts, id_name)


def build_fact(trips: DataFrame, dims: Mapping[str, tuple[DataFrame, Sequence[str], str]],
               keep: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Swap each dimension's natural key in ``trips`` for its id.

    ``dims`` maps a name to ``(dimension, key columns, id column)``. With
    ``null_safe`` a NULL key matches the NULL member, so no trip is lost;
    otherwise the joins are plain inner joins and a trip with a NULL key drops
    out. Output columns: ``keep`` followed by the ids in ``dims`` order.

    Each join is many-to-one. Adaptive execution broadcasts dimensions by their
    measured size; large ones join by sort-merge, where a key
    holding a large share of the trips (a busy pickup stand) is split across
    tasks by adaptive execution's skew-join handling, with the one matching
    dimension row copied to each split.
    """
    fact = trips
    ids = []
    for i, (dim, keys, id_name) in enumerate(dims.values()):
        renamed = dim.select(*[F.col(k).alias(f"_d{i}_{k}") for k in keys], id_name)
        if null_safe:
            cond = [fact[k].eqNullSafe(renamed[f"_d{i}_{k}"]) for k in keys]
        else:
            cond = [fact[k] == renamed[f"_d{i}_{k}"] for k in keys]
        fact = fact.join(renamed, cond, "inner").drop(*[f"_d{i}_{k}" for k in keys])
        ids.append(id_name)
    return fact.select(*keep, *ids)
