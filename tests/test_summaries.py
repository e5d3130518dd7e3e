"""Hourly weather, fare quantiles and table changes against plain Python. Hand-built rows are made up for the tests."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from strata.operators.changes import table_changes
from strata.plans import trips, weather

HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_hourly_weather(spark, data_dir, folder):
    root, cities = f"{data_dir}/{folder}", defaultdict(dict)
    for r in weather.weather_etl(spark, root).orderBy("fetch_id").collect():
        if r.recorded_at:
            cities[r.city][r.recorded_at] = [r.temp_c, r.pressure, r.humidity, r.wind_speed]
    want = {}
    for city, seen in cities.items():
        times = sorted(seen)
        for t in times:
            if not (t.minute or t.second or t.microsecond):
                want[city, t] = seen[t]
        for a, b in zip(times, times[1:]):
            hour = a.replace(minute=0, second=0, microsecond=0) + HOUR
            while b - a <= 48 * HOUR and hour < b:
                want[city, hour] = [None if x is None or y is None else x + (y - x) * ((hour - a) / (b - a)) for x, y in zip(seen[a], seen[b])]
                hour += HOUR
    found = {(r.city, r.hour): list(r)[2:] for r in weather.hourly_city_weather(spark, root).collect()}
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fare_quantiles_of_any_week(spark, data_dir, folder):
    root, fares = f"{data_dir}/{folder}", defaultdict(list)
    for r in spark.read.parquet(f"{root}/trips.parquet").select("tpep_pickup_datetime", "fare_amount").collect():
        fares[r.tpep_pickup_datetime.date()] += [] if math.isnan(r.fare_amount) else [r.fare_amount]
    found = trips.fare_quantiles_by_day_range(spark, root).collect()
    assert {r.last_day for r in found} == set(fares)
    for r in found:
        week = sorted(f for d in range(7) for f in fares.get(r.last_day - dt.timedelta(d), []))
        assert r.trips == len(week)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks, exact = [i + 1 for i, f in enumerate(week) if f == value], math.ceil(q * len(week))
            assert min(abs(i - exact) for i in ranks) <= max(1, 0.01 * len(week))


def test_table_changes(spark):
    old = [(1, "a", 1.0), (2, "a", None), (3, None, 1.0), (4, "a ", 2.0), (None, "x", 1.0), (6, "gone", None)]
    new = [(1, "a", 1.0), (2, "a", 0.0), (3, "", 2.0), (4, "a", 2.0), (None, "y", 1.0), (7, None, None)]
    old, new = (spark.createDataFrame(rows, "id int, name string, value double") for rows in (old, new))
    found = {tuple(r) for r in table_changes(old, new, ["id"]).collect()}
    assert found == {(2, "changed", "value"), (3, "changed", "name,value"), (4, "changed", "name"), (None, "changed", "name"),
                     (6, "removed", None), (7, "added", None)}
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {tuple(r) for r in table_changes(new, old, ["id"]).collect()} == {(i, swap[c], names) for i, c, names in found}
    assert table_changes(new, new, ["id"]).count() == 0
