"""Voided trips, pickup zones and late labels against plain Python. Hand-built rows are made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from strata.operators.trips import match_voids
from strata.operators.zones import busiest_nearby
from strata.plans import trips

NAN = float("nan")


def plain_key(*values):
    return tuple("NaN" if v != v else v for v in values)


def matched(rows):
    """Voids in order of time, each with the latest trip that is left."""
    left, found = defaultdict(list), []
    for r in rows:
        if r.fare_amount >= 0:
            left[plain_key(r.VendorID, r.pickup_longitude, r.pickup_latitude, r.fare_amount)].append(r.tpep_pickup_datetime)
    for r in sorted((r for r in rows if r.fare_amount < 0), key=lambda r: r.tpep_pickup_datetime):
        own = left[plain_key(r.VendorID, r.pickup_longitude, r.pickup_latitude, -r.fare_amount)]
        best = max((t for t in own if t <= r.tpep_pickup_datetime), default=None)
        if best:
            own.remove(best)
        found.append(plain_key(r.VendorID, r.pickup_longitude, r.pickup_latitude, r.fare_amount, r.tpep_pickup_datetime, best))
    return Counter(found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_voids_of_the_trip_table(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    found = trips.match_voided_trips(spark, root).collect()
    assert Counter(plain_key(*r) for r in found) == matched(trips.distinct_trips(spark, root).collect())


def test_voids_among_few_places_and_times(spark):
    r = random.Random(5)
    rows = [(r.choice([1, None]), r.choice([1.0, NAN]), 2.0, r.choice([5.0, -5.0, -5.0, 7.0, -7.0]),
             dt.datetime(2024, 3, 1, 0, r.randrange(20))) for _ in range(400)]
    table = spark.createDataFrame(rows, "VendorID int, pickup_longitude double, pickup_latitude double, fare_amount double, "
                                        "tpep_pickup_datetime timestamp_ntz").repartition(5)
    assert Counter(plain_key(*x) for x in match_voids(table).collect()) == matched(table.collect())
    assert match_voids(table.where("fare_amount > 0")).count() == 0


def test_zones_equal_plain_search(spark):
    """A dense row of spots, so that pointers form long chains, and scattered ones."""
    r = random.Random(8)
    spots = {(x, 0): x + 1 for x in range(0, 200, 7)} | {(r.randint(-60, 60), r.randint(-60, 60)): r.randint(1, 9) for _ in range(250)}
    near = lambda a, b: (a[0] - b[0]) ** 2 + 4 * (a[1] - b[1]) ** 2 <= 100
    weight = {a: sum(n for b, n in spots.items() if near(a, b)) for a in spots}
    to = {a: min((b for b in spots if near(a, b)), key=lambda b: (-weight[b], b)) for a in spots}

    def zone(a):
        return a if to[a] == a else zone(to[a])

    table = spark.createDataFrame([(*a, n) for a, n in spots.items()], "x long, y long, n long")
    found = busiest_nearby(table, (10, 5)).collect()
    assert {tuple(f) for f in found} == {(*a, n, weight[a], *zone(a)) for a, n in spots.items()}
    assert busiest_nearby(table.limit(0), (10, 5)).count() == 0


def test_pickup_zones_cover_every_located_trip(spark, data_dir):
    found = trips.pickup_zones(spark, f"{data_dir}/odd").agg(F.sum("trips")).first()[0]
    located = trips.distinct_trips(spark, f"{data_dir}/odd").where("NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude)")
    assert found == located.where("abs(pickup_longitude) < 1e300 AND abs(pickup_latitude) < 1e300").count()


def test_corrected_labels_change_no_id(spark, data_dir, tmp_path):
    out, rows = str(tmp_path / "star"), spark.read.parquet(f"{data_dir}/sf0.001/trips.parquet")
    trips.create_growing_star(spark, out)
    trips.create_rate_labels(spark, out)
    trips.load_trips(spark, rows.where("tpep_pickup_datetime < '2024-03-15'"), out)
    trips.label_new_rate_codes(spark, {1: "Standard"}, out)
    ids = {r.trip_id: r.rate_code_id for r in trips.labelled_star_trips(spark, out).collect()}
    change = lambda *rows: trips.correct_rate_labels(spark, spark.createDataFrame(rows, trips.LABELS), out)
    middle, late = dt.datetime(2024, 3, 12), dt.datetime(2024, 3, 20)
    for _ in range(2):
        change((2, middle, "Airport"), (2, late, "Airport trip"), (99, middle, "Unknown"))
        trips.load_trips(spark, rows, out)
        trips.label_new_rate_codes(spark, {1: "Standard"}, out)
        found = trips.labelled_star_trips(spark, out).collect()
        assert len(found) == len({r.trip_id for r in found}) == rows.distinct().count()
        assert ids.items() <= {r.trip_id: r.rate_code_id for r in found}.items()
        assert trips._labels(spark, out).agg(F.max("change_no")).first()[0] <= 3
    for r in found:
        starts = {1: [(None, "Standard")], 2: [(None, ""), (middle, "Airport"), (late, "Airport trip")],
                  99: [(None, ""), (middle, "Unknown")]}.get(r.RatecodeID, [(None, "")])
        assert r.label_now == starts[-1][1]
        assert r.label_at_pickup == [label for since, label in starts if not since or since <= r.tpep_pickup_datetime][-1]
