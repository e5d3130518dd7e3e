import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import star as S
from strata.operators.trips import round_trip_counts
from strata.plans import trips as jobs
from tests.compare import check_against_sql

CASES = [
    (jobs.distinct_trips, jobs.DISTINCT_TRIPS_SQL),
    (jobs.trip_datetime_dim, jobs.TRIP_DATETIME_DIM_SQL),
    (jobs.rate_code_dim, jobs.RATE_CODE_DIM_SQL),
    (jobs.payment_type_dim, jobs.PAYMENT_TYPE_DIM_SQL),
    (jobs.passenger_count_dim, jobs.PASSENGER_COUNT_DIM_SQL),
    (jobs.trip_distance_dim, jobs.TRIP_DISTANCE_DIM_SQL),
    (jobs.pickup_location_dim, jobs.PICKUP_LOCATION_DIM_SQL),
    (jobs.dropoff_location_dim, jobs.DROPOFF_LOCATION_DIM_SQL),
    (lambda spark, root: jobs.trip_star_schema(spark, root).drop("trip_id"), jobs.TRIP_STAR_SCHEMA_SQL),
    (jobs.trip_fact_strict_joins, jobs.TRIP_FACT_STRICT_JOINS_SQL),
    (jobs.trip_pickup_dates, jobs.TRIP_PICKUP_DATES_SQL),
    (jobs.revenue_by_payment_type, jobs.REVENUE_BY_PAYMENT_TYPE_SQL),
    (jobs.trips_by_hour_weekday, jobs.TRIPS_BY_HOUR_WEEKDAY_SQL),
    (jobs.top_pickup_locations, jobs.TOP_PICKUP_LOCATIONS_SQL),
    (jobs.trip_load_audit, jobs.TRIP_LOAD_AUDIT_SQL),
    (jobs.daily_trip_revenue, jobs.DAILY_TRIP_REVENUE_SQL),
    (jobs.trip_day_partitions, jobs.TRIP_DAY_PARTITIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    check_against_sql(job(spark, root), sql, root, rel=1e-7)


# Trip records below are made up for the tests.
def _trip(pickup, dropoff=None, rate=1, payment=1, distance=1.0, fare=10.0):
    return (1, pickup, dropoff, 1, distance, -73.9, 40.7, rate, "N", -73.8, 40.6, payment,
            fare, 0.0, 0.5, 1.0, 0.0, 0.3, fare + 1.8)


def test_fact_keeps_every_trip_with_real_hours(spark, tmp_path):
    day = dt.datetime(2024, 3, 1)
    rows = [
        _trip(day.replace(hour=8), day.replace(hour=9)),
        _trip(day.replace(hour=13), day.replace(hour=14), rate=99),
        _trip(day.replace(hour=20), None, rate=None, payment=None, distance=float("nan")),
    ]
    rows.append(rows[0])
    src = str(tmp_path / "trips")
    spark.createDataFrame(rows, schemas.TRIPS).write.parquet(src)
    tables = jobs.run_trip_star(spark, src, str(tmp_path / "star"))
    fact = tables["fact_table"]
    assert fact.count() == 3
    hours = {r.pick_hour for r in tables["datetime_dim"].collect()}
    assert hours == {8, 13, 20}
    labels = {r.RatecodeID: r.rate_code_name for r in tables["rate_code_dim"].collect()}
    assert labels == {1: "Standard rate", 99: "", None: ""}
    # Joining the fact back to the written dimensions gives back each trip.
    back = fact.join(tables["datetime_dim"], "datetime_id").join(tables["trip_distance_dim"], "trip_distance_id")
    got = sorted((r.tpep_pickup_datetime, r.tpep_dropoff_datetime) for r in back.collect())
    assert got == sorted((r[1], r[2]) for r in rows[:3])
    assert any(math.isnan(r.trip_distance) for r in back.collect())


def test_surrogate_ids_do_not_depend_on_partitioning(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/sf0.001/trips.parquet")
    keys = ["pickup_longitude", "pickup_latitude"]
    a = S.add_surrogate_key(trips.select(*keys).distinct(), "id", keys, partitions=3)
    b = S.add_surrogate_key(trips.select(*keys).distinct().repartition(7), "id", keys, partitions=11)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    ids = [r.id for r in a.collect()]
    assert sorted(ids) == list(range(len(ids)))


def test_fact_rows_equal_distinct_trips(spark, data_dir):
    root = f"{data_dir}/odd"
    assert jobs.trip_star_schema(spark, root).count() == jobs.distinct_trips(spark, root).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximations_within_bounds(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    trips = spark.read.parquet(f"{root}/trips.parquet")
    exact = (trips.where("pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL")
             .select("pickup_longitude", "pickup_latitude").distinct().count())
    got = jobs.approx_distinct_pickup_locations(spark, root).collect()[0]
    assert got.exact_rows == trips.count()
    assert abs(got.approx_locations - exact) <= 0.05 * exact
    fares = (trips.where(F.col("fare_amount").isNotNull() & ~F.isnan("fare_amount"))
             .groupBy("payment_type").agg(F.sort_array(F.collect_list("fare_amount")).alias("v")))
    quant = {r.payment_type: r for r in jobs.approx_fare_quantiles(spark, root).collect()}
    for code, vals in fares.collect():
        n = len(vals)
        tol = max(1, math.ceil(0.01 * n))
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            assert getattr(quant[code], name) in set(vals[max(0, exact_rank - 1 - tol): exact_rank + tol])


def test_trip_ids_are_unique(spark, data_dir):
    fact = jobs.trip_star_schema(spark, f"{data_dir}/odd")
    assert fact.select("trip_id").distinct().count() == fact.count()


def test_round_trip_counts_take_repeated_trips_once(spark):
    raw = spark.createDataFrame([(1, 2.0), (1, 2.0), (None, float("nan")), (3, 4.0)], "a int, b double")
    rebuilt = spark.createDataFrame([(1, 2.0), (None, float("nan")), (5, 6.0)], "a int, b double")
    assert tuple(round_trip_counts(raw, rebuilt).first()) == (3, 3, 2, 1, 1)
