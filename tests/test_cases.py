import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.dates import parse_day_first, parse_month_first, register_sql_functions
from strata.operators import reconcile as R
from strata.plans import cases as jobs
from tests.compare import check_against_sql

CASES = [
    (jobs.case_dates_day_first, jobs.CASE_DATES_DAY_FIRST_SQL, False),
    (jobs.test_dates_month_first, jobs.TEST_DATES_MONTH_FIRST_SQL, False),
    (jobs.sql_date_functions, jobs.SQL_DATE_FUNCTIONS_SQL, False),
    (jobs.reformat_case_dates, jobs.REFORMAT_CASE_DATES_SQL, False),
    (jobs.case_load_audit, jobs.CASE_LOAD_AUDIT_SQL, False),
    (jobs.upsert_case_days, jobs.UPSERT_CASE_DAYS_SQL, False),
    (jobs.daily_new_cases, jobs.DAILY_NEW_CASES_SQL, False),
    (jobs.daily_alignment, jobs.DAILY_ALIGNMENT_SQL, False),
    (jobs.state_pairs, jobs.STATE_PAIRS_SQL, False),
    (jobs.overlap_counts, jobs.OVERLAP_COUNTS_SQL, False),
    (jobs.agreement_counts, jobs.AGREEMENT_COUNTS_SQL, False),
    (jobs.consistency_ranking, jobs.CONSISTENCY_RANKING_SQL, False),
    (jobs.joined_state_totals, jobs.JOINED_STATE_TOTALS_SQL, False),
    (jobs.state_totals_unweighted, jobs.STATE_TOTALS_UNWEIGHTED_SQL, False),
    (jobs.case_timeline, jobs.CASE_TIMELINE_SQL, False),
    (jobs.partitioned_case_tables, jobs.PARTITIONED_CASE_TABLES_SQL, False),
    (jobs.replace_state_partition, jobs.REPLACE_STATE_PARTITION_SQL, False),
    (jobs.overwrite_changed_partitions, jobs.OVERWRITE_CHANGED_PARTITIONS_SQL, False),
    (jobs.describe_case_tables, jobs.DESCRIBE_CASE_TABLES_SQL, False),
    (jobs.stage_raw_case_tables, jobs.STAGE_RAW_CASE_TABLES_SQL, False),
    (jobs.rewrite_case_dates_table, jobs.REWRITE_CASE_DATES_TABLE_SQL, False),
    (jobs.drop_staging_tables, jobs.DROP_STAGING_TABLES_SQL, False),
    (jobs.convert_cases_columnar, jobs.CONVERT_CASES_COLUMNAR_SQL, False),
    (jobs.case_warehouse, jobs.CASE_WAREHOUSE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, data_dir, folder, job, sql, ordered):
    root = f"{data_dir}/{folder}"
    check_against_sql(job(spark, root), sql, root, ordered=ordered)


# Date strings, cases and tests below are made up for the tests.
DAY_FIRST = [
    ("5/4/2020", dt.date(2020, 4, 5)), ("05/4/2020", dt.date(2020, 4, 5)), ("05/04/20", dt.date(2020, 4, 5)),
    ("15/4/2020", dt.date(2020, 4, 15)), ("15/04/20", dt.date(2020, 4, 15)), ("15/04/99", dt.date(2099, 4, 15)),
    ("31/2/2020", None), ("", None), ("NA", None), ("2020-04-15", None), ("15.04.2020", None),
    (" 5/4/2020", None), ("5/4/2020 ", None), ("5/4/2020\n", None), ("5/4/020", None), (None, None),
]
MONTH_FIRST = [
    ("5/4/2020", dt.date(2020, 5, 4)), ("4/15/2020", dt.date(2020, 4, 15)), ("04/15/2020", dt.date(2020, 4, 15)),
    ("4/15/20", None), ("13/1/2020", None), ("2/30/2020", None), ("", None), (None, None),
]


def test_day_first_rule(spark):
    df = spark.createDataFrame([(s,) for s, _ in DAY_FIRST], "s string")
    got = [r[0] for r in df.select(parse_day_first("s")).collect()]
    assert got == [d for _, d in DAY_FIRST]


def test_month_first_rule(spark):
    df = spark.createDataFrame([(s,) for s, _ in MONTH_FIRST], "s string")
    got = [r[0] for r in df.select(parse_month_first("s")).collect()]
    assert got == [d for _, d in MONTH_FIRST]


def test_sql_functions_match_column_rules(spark):
    day, month = register_sql_functions(spark)
    df = spark.createDataFrame([(s,) for s, _ in DAY_FIRST + MONTH_FIRST], "s string")
    got = df.select(F.expr(f"{day}(s)"), parse_day_first("s"), F.expr(f"{month}(s)"), parse_month_first("s")).collect()
    assert all(r[0] == r[1] and r[2] == r[3] for r in got)


def test_print_then_parse_round_trip(spark):
    df = spark.createDataFrame([(s,) for s, _ in DAY_FIRST], "s string").select(parse_day_first("s").alias("d"))
    back = df.select("d", F.try_to_date(F.date_format("d", "yyyy/MM/dd"), "yyyy/MM/dd").alias("e"))
    assert all(r.d == r.e for r in back.collect())


def _warehouse(spark, cases, tests):
    c = spark.createDataFrame(cases, schemas.CASES).withColumn("case_date", parse_day_first("dates"))
    t = spark.createDataFrame(tests, schemas.TESTS).withColumn("test_date", parse_month_first("dates"))
    return c, t


def test_weighted_totals_and_pairs(spark):
    cases = [(1, "1/5/2020", "S", 0, 0, 1), (2, "2/5/2020", "S", 0, 0, 2)]
    tests = [(1, "5/1/2020", "S", 10, 0, 1), (2, "5/2/2020", "S", 20, 0, 5), (3, "5/3/2020", "S", 30, 0, 9)]
    c, t = _warehouse(spark, cases, tests)
    assert R.pair_by_state(c, t).count() == 6
    assert R.pair_by_state(c, t, pairs_per_task=1).count() == 6
    w = R.joined_state_totals(c, t).collect()[0]
    u = R.joined_state_totals(c, t, weighted=False).collect()[0]
    assert (w.k, w.total_samples, u.k, u.total_samples) == (9, 120, 3, 60)


def test_state_never_agreeing(spark):
    cases = [(1, "1/5/2020", "A", 0, 0, 1), (2, "1/5/2020", "B", 0, 0, 7)]
    tests = [(1, "5/1/2020", "A", 10, 0, 2), (2, "5/1/2020", "B", 10, 0, 7)]
    c, t = _warehouse(spark, cases, tests)
    assert {r.state for r in R.agreement_counts(c, t).collect()} == {"B"}
    ranking = [tuple(r) for r in R.consistency_ranking(c, t).collect()]
    assert ranking == [("B", 1, 1), ("A", 1, 0)]


def test_gridded_pairs_match_plain_join(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    c, t = jobs._warehouse_rows(spark, root)
    plain = c.join(t, "state").count()
    assert R.pair_by_state(c, t, pairs_per_task=7).count() == plain
    got = sorted(map(tuple, R.pair_by_state(c, t, pairs_per_task=50).collect()), key=str)
    want = sorted(map(tuple, c.join(t, "state").select("confirmed", "positive", "state", "case_date", "test_date").collect()), key=str)
    assert got == want


def test_upsert_rerun_is_unchanged(spark, data_dir):
    root = f"{data_dir}/odd"
    first = jobs.upsert_case_days(spark, root)
    cases = jobs._cases(spark, root).withColumn("case_date", parse_day_first("dates")).where("case_date IS NOT NULL")
    again = R.latest_per_key(first, cases.select(*first.columns), ["state", "case_date"], "sno")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))


def test_partition_filter_reaches_scan(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    _, cases_t, _ = jobs._fresh_warehouse(spark, root, "plan_check")
    state = jobs._busiest_state(jobs._cases(spark, root))
    plan = spark.table(cases_t).where(F.col("state") == state)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(state" in plan


def test_merge_into_keyed_table(spark, data_dir):
    from strata.session import run_folder, unique_name
    from strata.sources import catalog as C

    root = f"{data_dir}/odd"
    location = run_folder(spark, "merge_test")
    db = unique_name("keyed")
    C.create_database(spark, db, f"{location}/db")
    table = jobs.create_keyed_case_table(spark, f"{db}.case_days", f"{location}/t")
    rows = jobs.keyed_case_rows(jobs._cases(spark, root))
    early = rows.where("case_date < DATE'2020-09-01'")
    C.merge_into(spark, table, early, ["state", "case_date"], "sno", "case_month")
    C.merge_into(spark, table, rows, ["state", "case_date"], "sno", "case_month")
    once = sorted(map(tuple, spark.table(table).collect()), key=str)
    C.merge_into(spark, table, rows, ["state", "case_date"], "sno", "case_month")
    again = sorted(map(tuple, spark.table(table).collect()), key=str)
    assert once == again
    want = sorted(map(tuple, jobs.upsert_case_days(spark, root).collect()), key=str)
    assert sorted((r[:6] for r in once), key=str) == want
    # A later report for an existing key replaces it; other keys stay.
    first = spark.table(table).orderBy("state", "case_date").limit(1)
    bumped = first.withColumn("sno", F.col("sno") + 10**9).withColumn("confirmed", F.lit(-1))
    C.merge_into(spark, table, bumped, ["state", "case_date"], "sno", "case_month")
    after = spark.table(table)
    assert after.count() == len(once)
    assert after.where("confirmed = -1").count() == 1


def test_hot_state_pairs_spread_over_tasks(spark):
    # Made-up rows: one state holds most case and test rows.
    cases = [(i, "1/5/2020", "HOT" if i % 10 else f"S{i}", 0, 0, i) for i in range(1, 401)]
    tests = [(i, "5/1/2020", "HOT" if i % 10 else f"S{i}", 1, 0, i) for i in range(1, 201)]
    c, t = _warehouse(spark, cases, tests)
    pairs = R.pair_by_state(c, t, pairs_per_task=2_000)
    hot = pairs.where(F.col("state") == "HOT")
    assert hot.count() == 360 * 180
    assert pairs.count() == 360 * 180 + 20
    tasks = hot.select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1
