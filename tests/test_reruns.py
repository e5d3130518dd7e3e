"""Loads that run again, messages that are nearly right, and values that get lost easily.

All input rows are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import prices, reconcile, weather
from strata.plans import cases as case_jobs
from strata.plans import feed as feed_jobs
from strata.plans import weather as weather_jobs
from strata.sources import catalog
from tests.compare import check_against_sql, rows_equal

NOW = dt.datetime(2024, 5, 6, 12)


def _message(offset, **fields):
    return offset, fields.get("Symbol"), json.dumps(fields), NOW


def test_the_feed_reads_its_own_messages(spark, data_dir):
    root = f"{data_dir}/odd"
    rows_equal([tuple(r) for r in feed_jobs.replay_quote_feed(spark, root).collect()],
               [tuple(r) for r in spark.read.parquet(f"{root}/quotes.parquet").collect()], rel=0)


def _response(fetch_id, body, status=200):
    return fetch_id, "A,ZZ", NOW, status, body


def test_a_repeated_weather_run_replaces_its_snapshot(spark, tmp_path):
    good, bad = _response(1, '{"name":"A","main":{"pressure":1013.0}}'), _response(2, '{"name":"A"} trailing')
    run = lambda *rows: weather_jobs.run_weather_etl(
        spark, spark.createDataFrame(rows, schemas.WEATHER_PAYLOADS), str(tmp_path / "w"), NOW)
    assert [(r.fetch_id, r.pressure) for r in run(good, bad).collect()] == [(1, 1013)]
    assert run(bad).count() == 0
    run(good)
    assert spark.read.parquet(str(tmp_path / "w" / "quarantine")).count() == 0


def test_an_older_row_never_replaces_a_newer_one(spark):
    rows = lambda *r: spark.createDataFrame(r, "state string, sno int, confirmed int")
    merged = reconcile.latest_per_key(rows(("A", 5, 50)), rows(("A", 3, 30), ("B", 1, 10)), ["state"], "sno")
    assert sorted(map(tuple, merged.collect())) == [("A", 5, 50), ("B", 1, 10)]


def test_correlation_with_constant_volume_is_null(spark):
    df = spark.createDataFrame([(float("nan"), 5), (2.0, 5)], "high double, volume int")
    assert df.agg(prices.pearson("high", "volume")).first()[0] is None


def test_a_warehouse_run_twice_is_the_same_and_keeps_empty_states(spark, tmp_path):
    cases = spark.createDataFrame([(1, "1/2/2020", "", 0, 0, 7), (2, "1/2/2020", "X", 0, 0, 8)], schemas.CASES)
    tests = spark.createDataFrame([(1, "2/01/2020", "", 9, 0, 7), (2, "2/01/2020", "X", 9, 0, 1)], schemas.TESTS)
    run = lambda: sorted(map(tuple, case_jobs.run_case_warehouse(
        spark, cases, tests, "warehouse_rerun", str(tmp_path / "wh")).collect()))
    first = run()
    assert first == run() == [("", 1, 1, 0, 0, 1, 1), ("X", 1, 1, 0, 0, 1, 0)]
    assert [tuple(r) for r in spark.table("warehouse_rerun.overlap_counts").orderBy("state").collect()] == [("", 1), ("X", 1)]
    assert spark.table("warehouse_rerun.state_pairs").count() == 2
    assert spark.table("warehouse_rerun.tests").count() == 2
    nothing = spark.createDataFrame([], "sno long, dates date, cured int, deaths int, confirmed int")
    catalog.load_partition(nothing, "warehouse_rerun.cases", {"state": ""})
    assert [r.state for r in spark.table("warehouse_rerun.cases").collect()] == ["X"]


@pytest.mark.parametrize("job, sql", [
    (case_jobs.repair_test_states, case_jobs.REPAIR_TEST_STATES_SQL),
])
def test_repaired_states(spark, data_dir, job, sql):
    check_against_sql(job(spark, f"{data_dir}/odd"), sql, f"{data_dir}/odd")


def test_monthly_report_and_history(spark, data_dir):
    report = case_jobs.monthly_state_report(spark, f"{data_dir}/odd")
    assert report.count() == report.select("state", "month").distinct().count() > 0
    history = weather_jobs.weather_snapshot_history(spark, f"{data_dir}/odd")
    usable = weather.observations(spark.read.parquet(f"{data_dir}/odd/weather_payloads.parquet"))
    assert history.agg(F.sum("observations")).first()[0] == usable.count()
