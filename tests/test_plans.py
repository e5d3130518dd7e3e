import inspect
import re

import pytest

from strata.plans import cases, feed, posts, prices, trips, weather

MODULES = (cases, feed, posts, prices, trips, weather)
JOBS = sorted(
    (f"{m.__name__.split('.')[-1]}.{name}", fn)
    for m in MODULES
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if fn.__module__ == m.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
)
PYTHON = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")
PAIRWISE = re.compile(r"BroadcastNestedLoopJoin|CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_plan_stays_in_the_jvm_and_never_pairs_all_rows(spark, data_dir, name, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert not PYTHON.search(plan), name
    assert not PAIRWISE.search(plan), name


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = prices.close_below_count(spark, f"{data_dir}/sf0.001")
    plan = _plan(df.where("symbol = 'X'"))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,X)]" in plan
    scans = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert scans and all("volume" not in s for s in scans)


def test_fact_joins_are_hash_keyed(spark, data_dir):
    plan = _plan(trips.trip_fact_strict_joins(spark, f"{data_dir}/sf0.001"))
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan or "ShuffledHashJoin" in plan


def test_joins_with_small_dimensions_leave_the_trips_in_place(spark, data_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # less than the trips, more than their codes
    try:
        plan = _plan(trips.trip_fact_strict_joins(spark, f"{data_dir}/sf0.01"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not re.search(r"Exchange hashpartitioning\((passenger_count|RatecodeID|payment_type)#", plan)


def test_price_figures_use_one_aggregation(spark, data_dir):
    from strata.operators.prices import report_figures
    from strata.sources.files import read_table

    q = read_table(spark, f"{data_dir}/sf0.001", "quotes")
    plan = _plan(report_figures(q))
    assert plan.count("Expand") == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
