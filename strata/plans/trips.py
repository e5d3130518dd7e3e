"""Trip jobs: the star schema and the reports and checks around it."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.functions.calendar import truncate_to_date
from strata.functions.labels import PAYMENT_TYPE_LABELS, RATE_CODE_LABELS, decode_labels
from strata.operators import star as S
from strata.operators import trips as TR
from strata.operators.zones import busiest_nearby
from strata.session import run_concurrently, run_folder
from strata.sources.catalog import overwrite_partitions
from strata.sources.files import read_csv_typed, read_table

TRIP_COLUMNS = schemas.TRIPS.fieldNames()
PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"

# Dimension name -> (natural key columns, id column).
DIMENSIONS = {
    "datetime_dim": ([PICKUP, DROPOFF], "datetime_id"),
    "passenger_count_dim": (["passenger_count"], "passenger_count_id"),
    "trip_distance_dim": (["trip_distance"], "trip_distance_id"),
    "pickup_location_dim": (["pickup_longitude", "pickup_latitude"], "pickup_location_id"),
    "dropoff_location_dim": (["dropoff_longitude", "dropoff_latitude"], "dropoff_location_id"),
    "rate_code_dim": (["RatecodeID"], "rate_code_id"),
    "payment_type_dim": (["payment_type"], "payment_type_id"),
}
# Dimensions whose keys are small codes; they are broadcast when their size is proven small.
CODE_DIMENSIONS = ("passenger_count_dim", "rate_code_dim", "payment_type_dim")
FACT_KEEP = ["VendorID", "store_and_fwd_flag", *schemas.TRIP_AMOUNTS]
FACT_ORDER = [
    "VendorID", "datetime_id", "passenger_count_id", "trip_distance_id", "pickup_location_id",
    "dropoff_location_id", "rate_code_id", "payment_type_id", "store_and_fwd_flag", *schemas.TRIP_AMOUNTS,
]


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trips", schemas.TRIPS)


def _distinct(spark: SparkSession, root: str) -> DataFrame:
    return S.dedupe_rows(_trips(spark, root))


def build_dimension(trips: DataFrame, name: str) -> DataFrame:
    """One of the seven dimensions of the trip star schema, by table name."""
    keys, id_name = DIMENSIONS[name]
    if name == "datetime_dim":
        return S.build_datetime_dimension(trips, PICKUP, DROPOFF)
    if name == "rate_code_dim":
        return S.build_coded_dimension(trips, "RatecodeID", RATE_CODE_LABELS, id_name, "rate_code_name")
    if name == "payment_type_dim":
        return S.build_coded_dimension(trips, "payment_type", PAYMENT_TYPE_LABELS, id_name, "payment_type_name")
    dim = S.build_dimension(trips, keys, id_name)
    if name == "passenger_count_dim":
        dim = dim.withColumn("passenger_count_value", F.col("passenger_count").cast("int"))
    return dim


def build_dimensions(trips: DataFrame) -> dict[str, DataFrame]:
    """The seven dimensions of the trip star schema (their id steps run
    concurrently)."""
    names = list(DIMENSIONS)
    built = run_concurrently((lambda n=n: build_dimension(trips, n)) for n in names)
    return dict(zip(names, built))


def store_dimensions(spark: SparkSession, trips: DataFrame, out: str,
                     names: Sequence[str] = tuple(DIMENSIONS)) -> dict[str, DataFrame]:
    """The named dimensions written below ``out`` and read back.

    Stored dimensions have a known size, so joins with the small ones leave the trips in place.
    """
    # The dimension writes are independent jobs; they are submitted together.
    tasks = [(lambda n=n: build_dimension(trips, n).write.mode("overwrite").parquet(f"{out}/{n}")) for n in names]
    run_concurrently(tasks, max_workers=len(tasks))
    return {name: spark.read.parquet(f"{out}/{name}") for name in names}


def _fact(distinct_trips: DataFrame, dims: dict[str, DataFrame], null_safe: bool,
          with_trip_id: bool) -> DataFrame:
    spec = {}
    for name, (keys, id_name) in ((n, DIMENSIONS[n]) for n in dims):
        spec[name] = (dims[name], keys, id_name)
    fact = S.build_fact(distinct_trips, spec, FACT_KEEP, null_safe=null_safe)
    if with_trip_id:
        fact = fact.withColumn("trip_id", F.monotonically_increasing_id())
    order = (["trip_id"] if with_trip_id else []) + FACT_ORDER
    return fact.select(*[c for c in order if c in fact.columns])


def run_trip_star(spark: SparkSession, source: str, out: str, fmt: str = "parquet",
                  names: Sequence[str] = tuple(DIMENSIONS)) -> dict[str, DataFrame]:
    """Flat trips to seven dimension tables and a fact table, written as
    Parquet folders below ``out``; returns the written tables read back.

    CSV input is read with the declared trip schema and ``NA`` as NULL. Trips
    are distinct rows; each gets a unique ``trip_id`` as it is written. Dimensions are written first
    and the fact is joined against the written dimensions, so the ids in the
    fact are exactly those stored. Every trip is kept: keys are matched
    NULL-safe. ``names`` limits the star to the dimensions that are needed.
    """
    if fmt == "csv":
        raw = read_csv_typed(spark, source, schemas.TRIPS, nullValue="NA", nanValue="NaN",
                             timestampNTZFormat="yyyy-MM-dd HH:mm:ss")
    else:
        raw = spark.read.schema(schemas.TRIPS).format(fmt).load(source)
    written = store_dimensions(spark, raw, out, names)
    fact = _fact(S.dedupe_rows(raw), written, null_safe=True, with_trip_id=True)
    fact.write.mode("overwrite").parquet(f"{out}/fact_table")
    written["fact_table"] = spark.read.parquet(f"{out}/fact_table")
    return written


_LOAD = T.StructField("load_no", T.IntegerType())
_GROWING_FACT = T.StructType([T.StructField("trip_id", T.LongType())] + [
    schemas.TRIPS[c] if c in FACT_KEEP else T.StructField(c, T.LongType()) for c in FACT_ORDER])


def _member_schema(name: str) -> T.StructType:
    keys, id_name = DIMENSIONS[name]
    return T.StructType([*(schemas.TRIPS[k] for k in keys), T.StructField(id_name, T.LongType())])


def _stored(spark: SparkSession, out: str, name: str) -> DataFrame:
    schema = _GROWING_FACT if name == "fact_table" else _member_schema(name)
    return spark.read.schema(T.StructType([*schema.fields, _LOAD])).parquet(f"{out}/{name}")


def _unknown(rows: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose keys are not among the known ones (NULL equals NULL, NaN equals NaN)."""
    other = known.select(*[F.col(k).alias(f"_known_{k}") for k in keys])
    return rows.join(other, [rows[k].eqNullSafe(other[f"_known_{k}"]) for k in keys], "left_anti")


def create_growing_star(spark: SparkSession, out: str) -> None:
    """An empty trip star below ``out``, to be filled by :func:`load_trips`."""
    empty = {name: _member_schema(name) for name in DIMENSIONS} | {"fact_table": _GROWING_FACT}
    run_concurrently((lambda n=n, s=s: spark.createDataFrame([], s).write.parquet(f"{out}/{n}/load_no=0"))
                     for n, s in empty.items())


def load_trips(spark: SparkSession, trips: DataFrame, out: str) -> int:
    """Add the trips that a growing star lacks, and return the number of the load.

    Each load adds one partition (``load_no``) to every table and changes no other, so ids
    given before stay. New dimension members are numbered after the known ones. The fact
    is written last: a load that failed before that left no trip behind, and the next load
    takes its number and replaces its members. Loading the same trips again adds nothing.
    """
    stored = _stored(spark, out, "fact_table")
    load_no, first_trip = stored.agg(
        F.coalesce(F.max("load_no"), F.lit(0)) + 1, F.coalesce(F.max("trip_id"), F.lit(-1)) + 1).first()
    before = F.col("load_no") < load_no

    def add_members(name: str) -> None:
        keys, id_name = DIMENSIONS[name]
        known = _stored(spark, out, name).where(before)
        first = known.agg(F.coalesce(F.max(id_name), F.lit(-1)) + 1).first()[0]
        new = build_dimension(_unknown(trips.select(*keys).distinct(), known, keys), name)
        new.withColumn(id_name, F.col(id_name) + first).write.mode("overwrite").parquet(f"{out}/{name}/load_no={load_no}")

    run_concurrently((lambda n=n: add_members(n)) for n in DIMENSIONS)
    members = {name: _stored(spark, out, name) for name in DIMENSIONS}
    fact = _fact(S.dedupe_rows(trips), {n: m.drop("load_no") for n, m in members.items()}, null_safe=True,
                 with_trip_id=False)
    # Only stored trips with a pair of times that the new ones have can be among them.
    times = members["datetime_dim"].where(before)
    pairs = trips.select(PICKUP, DROPOFF).distinct().toDF("_pickup", "_dropoff")
    met = times.join(pairs, F.col(PICKUP).eqNullSafe(F.col("_pickup")) & F.col(DROPOFF).eqNullSafe(F.col("_dropoff")),
                     "left_semi")
    known = stored.where(before).join(met.select("datetime_id"), "datetime_id", "left_semi")
    new = _unknown(fact, known, FACT_ORDER).withColumn("trip_id", F.monotonically_increasing_id() + first_trip)
    new.select(*_GROWING_FACT.fieldNames()).write.mode("overwrite").parquet(f"{out}/fact_table/load_no={load_no}")
    return load_no


def growing_star_trips(spark: SparkSession, out: str) -> DataFrame:
    """Every stored trip with its id, its load, its dimension ids and all columns of ``trips``."""
    rows = _stored(spark, out, "fact_table")
    ids = [id_name for _, id_name in DIMENSIONS.values()]
    for name, (_, id_name) in DIMENSIONS.items():
        rows = rows.join(_stored(spark, out, name).drop("load_no"), id_name)
    return rows.select("trip_id", "load_no", *ids, *TRIP_COLUMNS)


#: Labels of rate codes in a growing star: from when on a code has a label, NULL for ever.
LABELS = T.StructType([schemas.TRIPS["RatecodeID"], T.StructField("holds_from", T.TimestampNTZType()),
                       T.StructField("label", T.StringType())])


def _labels(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType([*LABELS.fields, T.StructField("change_no", T.IntegerType())])
    return spark.read.schema(schema).parquet(f"{out}/rate_code_labels")


def create_rate_labels(spark: SparkSession, out: str) -> None:
    """The empty label history of a growing star."""
    spark.createDataFrame([], LABELS).write.parquet(f"{out}/rate_code_labels/change_no=0")


def correct_rate_labels(spark: SparkSession, changes: DataFrame, out: str) -> None:
    """Store labels of rate codes with the time from which they hold (``LABELS``).

    No member or trip is written, so every id stays. Of two labels of a code with the
    same start the one stored later holds. What already holds is not stored again.
    """
    stored = _labels(spark, out)
    keys = ["RatecodeID", "holds_from"]
    held = stored.groupBy(*keys).agg(F.max_by("label", "change_no").alias("label"))
    new = _unknown(changes.select(*LABELS.fieldNames()).distinct(), held, LABELS.fieldNames())
    number = stored.agg(F.coalesce(F.max("change_no"), F.lit(0)) + 1).first()[0]
    if not new.isEmpty():
        new.write.mode("overwrite").parquet(f"{out}/rate_code_labels/change_no={number}")


def label_new_rate_codes(spark: SparkSession, labels: Mapping[int, str], out: str) -> None:
    """Give rate codes that a load added their first label, which holds from the beginning."""
    first = _labels(spark, out).where(F.col("holds_from").isNull())
    codes = _unknown(_stored(spark, out, "rate_code_dim").select("RatecodeID"), first, ["RatecodeID"])
    correct_rate_labels(spark, codes.select("RatecodeID", F.lit(None).cast("timestamp_ntz").alias("holds_from"),
                                            decode_labels("RatecodeID", labels).alias("label")), out)


def labelled_star_trips(spark: SparkSession, out: str) -> DataFrame:
    """Every stored trip with its rate code's label at pickup time, and the one with the latest start."""
    code = Window.partitionBy("RatecodeID")
    order = code.orderBy(F.col("holds_from").asc_nulls_first())
    spans = _labels(spark, out).groupBy("RatecodeID", "holds_from").agg(F.max_by("label", "change_no").alias("label_at_pickup")).select(
        F.col("RatecodeID").alias("_code"), "holds_from", "label_at_pickup", F.lead("holds_from").over(order).alias("_until"),
        F.last("label_at_pickup").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("label_now"))
    trips, at = growing_star_trips(spark, out), F.col(PICKUP)
    holds = (F.col("holds_from").isNull() | (F.col("holds_from") <= at)) & (F.col("_until").isNull() | (at < F.col("_until")))
    return trips.join(spans, trips["RatecodeID"].eqNullSafe(spans["_code"]) & holds).select(
        "trip_id", "load_no", "rate_code_id", "label_at_pickup", "label_now", *TRIP_COLUMNS)


def extend_trip_star(spark: SparkSession, root: str, first_until: str = "2024-03-25",
                     second_from: str = "2024-03-20") -> DataFrame:
    """Load trips into an empty star, then a later file that overlaps the first."""
    out = run_folder(spark, "extend_trip_star")
    create_growing_star(spark, out)
    trips, day = _trips(spark, root), lambda d: F.lit(d).cast("timestamp_ntz")
    load_trips(spark, trips.where(F.col(PICKUP) < day(first_until)), out)
    load_trips(spark, trips.where(F.col(PICKUP) >= day(second_from)), out)
    return growing_star_trips(spark, out)


def match_voided_trips(spark: SparkSession, root: str) -> DataFrame:
    """Each void entry with the pickup time of the trip that it cancels, NULL if it cancels none."""
    return TR.match_voids(_distinct(spark, root))


def pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    """Pickup spots grouped around the busiest ones, about 55 metres at a time."""
    zones = busiest_nearby(TR.pickup_spots(_distinct(spark, root)), (10, 5))
    return zones.select(F.col("x").alias("spot_x"), F.col("y").alias("spot_y"), F.col("n").alias("trips"),
                        F.col("n_near").alias("trips_near"), "zone_x", "zone_y")


def fare_quantiles_by_day_range(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Median, 90th and 99th percentile fare over the ``days`` up to each pickup date, from stored daily summaries.

    Summaries are partitioned by day, so a day that is loaded again replaces only its own.
    """
    path = run_folder(spark, "fare_sketches")
    overwrite_partitions(TR.daily_fare_sketches(_trips(spark, root)), path, ["pickup_date"])
    sketches = spark.read.parquet(path)
    ranges = sketches.where("pickup_date IS NOT NULL").select(
        F.date_sub("pickup_date", days - 1).alias("first_day"), F.col("pickup_date").alias("last_day"))
    return TR.fares_over_ranges(sketches, ranges, {"p50": 0.5, "p90": 0.9, "p99": 0.99}).drop("first_day")


def trip_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """The star schema job over the trip table; returns the fact table."""
    tables = run_trip_star(spark, f"{root}/trips.parquet", run_folder(spark, "trip_star_schema"))
    return tables["fact_table"]


def distinct_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips with exact repeated rows removed."""
    return _distinct(spark, root)


def trip_datetime_dim(spark: SparkSession, root: str) -> DataFrame:
    """Datetime dimension of the trip table."""
    return build_dimension(_trips(spark, root), "datetime_dim")


def rate_code_dim(spark: SparkSession, root: str) -> DataFrame:
    """Rate-code dimension of the trip table."""
    return build_dimension(_trips(spark, root), "rate_code_dim")


def payment_type_dim(spark: SparkSession, root: str) -> DataFrame:
    """Payment-type dimension of the trip table."""
    return build_dimension(_trips(spark, root), "payment_type_dim")


def passenger_count_dim(spark: SparkSession, root: str) -> DataFrame:
    """Passenger-count dimension of the trip table."""
    return build_dimension(_trips(spark, root), "passenger_count_dim")


def trip_distance_dim(spark: SparkSession, root: str) -> DataFrame:
    """Trip-distance dimension of the trip table."""
    return build_dimension(_trips(spark, root), "trip_distance_dim")


def pickup_location_dim(spark: SparkSession, root: str) -> DataFrame:
    """Pickup-location dimension of the trip table."""
    return build_dimension(_trips(spark, root), "pickup_location_dim")


def dropoff_location_dim(spark: SparkSession, root: str) -> DataFrame:
    """Drop-off-location dimension of the trip table."""
    return build_dimension(_trips(spark, root), "dropoff_location_dim")


def trip_fact_strict_joins(spark: SparkSession, root: str) -> DataFrame:
    """The fact table with plain inner joins: a trip with a NULL key drops out."""
    raw = _trips(spark, root)
    dims = store_dimensions(spark, raw, run_folder(spark, "trip_fact_strict_joins"))
    return _fact(S.dedupe_rows(raw), dims, null_safe=False, with_trip_id=False)


def trip_pickup_dates(spark: SparkSession, root: str) -> DataFrame:
    """Trips with both trip times cut to their calendar date."""
    return truncate_to_date(_trips(spark, root), [PICKUP, DROPOFF])


def trip_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the raw trip table: rows, NULLs, NaNs, distinct values."""
    return TR.column_profile(_trips(spark, root))


def revenue_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue and mean fare per payment-type label."""
    return TR.revenue_by_payment_type(_distinct(spark, root))


def trips_by_hour_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean total amount by pickup weekday and hour."""
    return TR.trips_by_hour_weekday(_distinct(spark, root))


def top_pickup_locations(spark: SparkSession, root: str) -> DataFrame:
    """The ten pickup locations with the most trips."""
    return TR.top_pickup_locations(_distinct(spark, root), 10)


def approx_distinct_pickup_locations(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct pickup locations."""
    return TR.approx_distinct_locations(_trips(spark, root))


def approx_fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate fare percentiles per payment code."""
    return TR.fare_quantiles(_trips(spark, root))


def daily_trip_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per pickup date, queried from the written star schema."""
    tables = run_trip_star(spark, f"{root}/trips.parquet", run_folder(spark, "daily_trip_revenue"),
                           names=("datetime_dim", "trip_distance_dim"))
    return TR.daily_revenue(tables["fact_table"], tables["datetime_dim"], tables["trip_distance_dim"])


TRIP_DAY_SCHEMA = T.StructType(list(schemas.TRIPS.fields) + [T.StructField("pickup_date", T.DateType())])


def trip_day_partitions(spark: SparkSession, root: str, reprocess_from: str = "2024-03-25") -> DataFrame:
    """Write distinct trips by pickup date, then rewrite the days from
    ``reprocess_from`` with every raw row; other days stay untouched."""
    path = run_folder(spark, "trip_day_partitions")
    raw = _trips(spark, root).withColumn("pickup_date", F.to_date(PICKUP))
    overwrite_partitions(S.dedupe_rows(raw), path, ["pickup_date"])
    overwrite_partitions(raw.where(F.col("pickup_date") >= F.lit(reprocess_from).cast("date")), path,
                         ["pickup_date"])
    return spark.read.schema(TRIP_DAY_SCHEMA).parquet(path).select(*TRIP_DAY_SCHEMA.fieldNames())


# ---------------------------------------------------------------- equivalent SQL

_COLS = ", ".join(TRIP_COLUMNS)
_ORDER_ALL = ", ".join(f"{c} NULLS FIRST" for c in TRIP_COLUMNS)
_DISTINCT = f"(SELECT DISTINCT {_COLS} FROM trips)"


def _duck_dim(keys: list[str], id_name: str) -> str:
    k = ", ".join(keys)
    order = ", ".join(f"{c} NULLS FIRST" for c in keys)
    return f"(SELECT {k}, (row_number() OVER (ORDER BY {order}) - 1) AS {id_name} FROM (SELECT DISTINCT {k} FROM trips))"


def _duck_label(code: str, labels: dict[int, str]) -> str:
    whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in labels.items())
    return f"CASE {code} {whens} ELSE '' END"


DISTINCT_TRIPS_SQL = f"SELECT DISTINCT {_COLS} FROM trips"

def _duck_parts(prefix: str, col: str) -> str:
    # DuckDB numbers weekdays from 0 = Sunday; Spark from 1 = Sunday.
    return (f"CAST(hour({col}) AS INTEGER) AS {prefix}_hour, CAST(day({col}) AS INTEGER) AS {prefix}_day, "
            f"CAST(month({col}) AS INTEGER) AS {prefix}_month, CAST(year({col}) AS INTEGER) AS {prefix}_year, "
            f"CAST(dayofweek({col}) + 1 AS INTEGER) AS {prefix}_weekday")


TRIP_DATETIME_DIM_SQL = (
    f"SELECT {PICKUP}, {DROPOFF}, {_duck_parts('pick', PICKUP)}, {_duck_parts('drop', DROPOFF)}, datetime_id "
    "FROM " + _duck_dim([PICKUP, DROPOFF], "datetime_id")
)
RATE_CODE_DIM_SQL = (
    f"SELECT RatecodeID, rate_code_id, {_duck_label('RatecodeID', RATE_CODE_LABELS)} AS rate_code_name FROM "
    + _duck_dim(["RatecodeID"], "rate_code_id")
)
PAYMENT_TYPE_DIM_SQL = (
    f"SELECT payment_type, payment_type_id, {_duck_label('payment_type', PAYMENT_TYPE_LABELS)} AS payment_type_name "
    "FROM " + _duck_dim(["payment_type"], "payment_type_id")
)
PASSENGER_COUNT_DIM_SQL = (
    "SELECT passenger_count, passenger_count_id, passenger_count AS passenger_count_value FROM "
    + _duck_dim(["passenger_count"], "passenger_count_id")
)
TRIP_DISTANCE_DIM_SQL = "SELECT * FROM " + _duck_dim(["trip_distance"], "trip_distance_id")
PICKUP_LOCATION_DIM_SQL = "SELECT * FROM " + _duck_dim(["pickup_longitude", "pickup_latitude"], "pickup_location_id")
DROPOFF_LOCATION_DIM_SQL = "SELECT * FROM " + _duck_dim(
    ["dropoff_longitude", "dropoff_latitude"], "dropoff_location_id"
)


def _duck_fact(null_safe: bool) -> str:
    eq = "IS NOT DISTINCT FROM" if null_safe else "="
    joins = []
    for i, (name, (keys, id_name)) in enumerate(DIMENSIONS.items()):
        cond = " AND ".join(f"t.{k} {eq} d{i}.{k}" for k in keys)
        joins.append(f"JOIN {_duck_dim(keys, id_name)} d{i} ON {cond}")
    cols = ", ".join(
        f"t.{c}" if c in FACT_KEEP else c for c in FACT_ORDER
    )
    return f"SELECT {cols} FROM {_DISTINCT} t " + " ".join(joins)


#: The fact table without ``trip_id``, whose values only have to be unique.
TRIP_STAR_SCHEMA_SQL = _duck_fact(null_safe=True)
TRIP_FACT_STRICT_JOINS_SQL = _duck_fact(null_safe=False)

TRIP_PICKUP_DATES_SQL = "SELECT " + ", ".join(
    f"CAST({c} AS DATE) AS {c}" if c in (PICKUP, DROPOFF) else c for c in TRIP_COLUMNS
) + " FROM trips"

REVENUE_BY_PAYMENT_TYPE_SQL = f"""
SELECT {_duck_label('payment_type', PAYMENT_TYPE_LABELS)} AS payment_type_name, count(*) AS trips,
       sum(total_amount) AS total_amount, avg(fare_amount) AS avg_fare
FROM {_DISTINCT} GROUP BY 1
"""

TRIPS_BY_HOUR_WEEKDAY_SQL = f"""
SELECT CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pick_weekday,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pick_hour,
       count(*) AS trips, avg(total_amount) AS avg_total_amount
FROM {_DISTINCT} GROUP BY 1, 2
"""

TOP_PICKUP_LOCATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_longitude, pickup_latitude) AS INTEGER) AS rank,
       pickup_longitude, pickup_latitude, trips
FROM (SELECT pickup_longitude, pickup_latitude, count(*) AS trips FROM {_DISTINCT}
      WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
        AND isnan(pickup_longitude) = false AND isnan(pickup_latitude) = false
      GROUP BY 1, 2)
ORDER BY trips DESC, pickup_longitude, pickup_latitude LIMIT 10
"""

TRIP_LOAD_AUDIT_SQL = "WITH r AS (SELECT count(*) AS n FROM trips), d AS (SELECT count(*) AS n FROM " + _DISTINCT + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT n FROM r) AS row_count, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE isnan({c}))" if f.dataType == T.DoubleType() else "0::BIGINT")
    + f" AS nan_count, count(DISTINCT {c}) AS distinct_count, (SELECT n FROM r) - (SELECT n FROM d) AS repeated_rows "
    "FROM trips"
    for c, f in zip(TRIP_COLUMNS, schemas.TRIPS.fields)
)

DAILY_TRIP_REVENUE_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, sum(total_amount) AS revenue,
       sum(tip_amount) AS tips, avg(trip_distance) FILTER (WHERE isnan(trip_distance) = false) AS avg_distance
FROM {_DISTINCT} GROUP BY 1
"""

TRIP_DAY_PARTITIONS_SQL = f"""
SELECT {_COLS}, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM {_DISTINCT}
WHERE CAST(tpep_pickup_datetime AS DATE) < DATE '2024-03-25'
UNION ALL
SELECT {_COLS}, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM trips
WHERE CAST(tpep_pickup_datetime AS DATE) >= DATE '2024-03-25'
"""


def trip_anomaly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per data problem of the trip table: distinct trips showing it and their share."""
    return TR.anomaly_counts(_distinct(spark, root))


def _anomaly_sql() -> str:
    conds = {
        "negative_fare": "fare_amount < 0",
        "dropoff_before_pickup": "tpep_dropoff_datetime < tpep_pickup_datetime",
        "missing_dropoff_time": "tpep_dropoff_datetime IS NULL",
        "zero_distance": "trip_distance = 0.0",
        "nan_distance": "isnan(trip_distance)",
        "zero_pickup_coordinates": "pickup_longitude = 0.0 AND pickup_latitude = 0.0",
        "zero_dropoff_coordinates": "dropoff_longitude = 0.0 AND dropoff_latitude = 0.0",
        "unknown_rate_code": "(RatecodeID BETWEEN 1 AND 6) = false",
        "unknown_payment_type": "(payment_type BETWEEN 1 AND 6) = false",
        "zero_passengers": "passenger_count = 0",
        "total_mismatch": "abs(total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount"
                          " + improvement_surcharge)) > 0.01",
    }
    parts = [
        f"SELECT '{name}' AS anomaly, count(*) FILTER (WHERE {cond}) AS trips, "
        f"100.0 * count(*) FILTER (WHERE {cond}) / count(*) AS percentage FROM d"
        for name, cond in conds.items()
    ]
    return f"WITH d AS {_DISTINCT} " + " UNION ALL ".join(parts)


TRIP_ANOMALY_COUNTS_SQL = _anomaly_sql()


def star_round_trip_check(spark: SparkSession, root: str) -> DataFrame:
    """Build the star schema, rebuild trips from the written fact and
    dimensions, and count how many match the distinct raw trips."""
    tables = run_trip_star(spark, f"{root}/trips.parquet", run_folder(spark, "star_round_trip_check"))
    rebuilt = TR.rebuild_trips(tables["fact_table"], tables)
    return TR.round_trip_counts(_trips(spark, root), rebuilt)


STAR_ROUND_TRIP_CHECK_SQL = f"""
SELECT n AS distinct_trips, n AS fact_rows, n AS matched, 0::BIGINT AS only_in_fact, 0::BIGINT AS only_in_trips
FROM (SELECT count(*) AS n FROM {_DISTINCT})
"""

#: The trips of the growing star and their loads, without ids, whose values are open.
EXTENDED_TRIPS_SQL = f"""
SELECT CASE WHEN {PICKUP} < TIMESTAMP '2024-03-25' THEN 1 ELSE 2 END AS load_no, {_COLS} FROM {_DISTINCT}
"""
