"""Case and test warehouse jobs: date repair, loading, reconciliation.

Case exports write dates day first and test exports month first; both are
repaired into real dates (see :mod:`strata.functions.dates`), loaded into
external tables partitioned by state and bucketed by date, and reconciled by
state and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.functions.dates import (
    parse_day_first,
    parse_month_first,
    register_sql_functions,
    with_case_dates,
    with_test_dates,
)
from strata.operators import reconcile as R
from strata.operators.asof import latest_known
from strata.session import run_concurrently, run_folder, unique_name
from strata.sources import catalog as C
from strata.sources.files import convert_format, read_table

NUM_BUCKETS = 10

WAREHOUSE_CASES = T.StructType([
    T.StructField("sno", T.LongType()), T.StructField("dates", T.DateType()),
    T.StructField("cured", T.IntegerType()), T.StructField("deaths", T.IntegerType()),
    T.StructField("confirmed", T.IntegerType()), T.StructField("state", T.StringType()),
])
WAREHOUSE_TESTS = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("dates", T.DateType()),
    T.StructField("total_samples", T.IntegerType()), T.StructField("negative", T.IntegerType()),
    T.StructField("positive", T.IntegerType()), T.StructField("state", T.StringType()),
])

# DuckDB forms of the two date rules, for the equivalent SQL statements below.
_DUCK_DAY_FIRST = (
    "CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/([0-9]{{4}}|[0-9]{{2}})') "
    "THEN try_cast(printf('%04d-%02d-%02d', "
    "CASE WHEN length(split_part({s}, '/', 3)) = 2 THEN 2000 + split_part({s}, '/', 3)::INT "
    "ELSE split_part({s}, '/', 3)::INT END, "
    "split_part({s}, '/', 2)::INT, split_part({s}, '/', 1)::INT) AS DATE) END"
)
_DUCK_MONTH_FIRST = (
    "CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN try_cast(printf('%04d-%02d-%02d', split_part({s}, '/', 3)::INT, "
    "split_part({s}, '/', 1)::INT, split_part({s}, '/', 2)::INT) AS DATE) END"
)
_DUCK_WAREHOUSE = (
    "WITH c AS (SELECT *, " + _DUCK_DAY_FIRST.format(s="dates") + " AS case_date FROM cases), "
    "t AS (SELECT *, " + _DUCK_MONTH_FIRST.format(s="dates") + " AS test_date FROM tests) "
)


def _cases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cases", schemas.CASES)


def _tests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tests", schemas.TESTS)


def _warehouse_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return with_case_dates(_cases(spark, root)), with_test_dates(_tests(spark, root))


# ---------------------------------------------------------------- date repair

def case_dates_day_first(spark: SparkSession, root: str) -> DataFrame:
    """Cases' day-first date strings as real dates."""
    return _cases(spark, root).select("sno", "dates", parse_day_first("dates").alias("case_date"))


CASE_DATES_DAY_FIRST_SQL = (
    "SELECT sno, dates, " + _DUCK_DAY_FIRST.format(s="dates") + " AS case_date FROM cases"
)


def test_dates_month_first(spark: SparkSession, root: str) -> DataFrame:
    """Tests' month-first date strings as real dates."""
    return _tests(spark, root).select("seq", "dates", parse_month_first("dates").alias("test_date"))


TEST_DATES_MONTH_FIRST_SQL = (
    "SELECT seq, dates, " + _DUCK_MONTH_FIRST.format(s="dates") + " AS test_date FROM tests"
)


def sql_date_functions(spark: SparkSession, root: str) -> DataFrame:
    """Both date rules registered as session SQL functions and applied by a
    SQL statement to both tables."""
    day_first, month_first = register_sql_functions(spark)
    return spark.sql(
        f"SELECT 'cases' AS source, sno AS id, {day_first}(dates) AS parsed_date FROM {{cases}} "
        f"UNION ALL SELECT 'tests' AS source, seq AS id, {month_first}(dates) AS parsed_date FROM {{tests}}",
        cases=_cases(spark, root), tests=_tests(spark, root),
    )


SQL_DATE_FUNCTIONS_SQL = (
    "SELECT 'cases' AS source, sno AS id, " + _DUCK_DAY_FIRST.format(s="dates") + " AS parsed_date FROM cases "
    "UNION ALL SELECT 'tests', seq, " + _DUCK_MONTH_FIRST.format(s="dates") + " FROM tests"
)


def reformat_case_dates(spark: SparkSession, root: str, pattern: str = "yyyy/MM/dd") -> DataFrame:
    """Repaired case dates printed year first (``yyyy/MM/dd``)."""
    return _cases(spark, root).select("sno", F.date_format(parse_day_first("dates"), pattern).alias("dates_text"))


REFORMAT_CASE_DATES_SQL = (
    "SELECT sno, strftime(" + _DUCK_DAY_FIRST.format(s="dates") + ", '%Y/%m/%d') AS dates_text FROM cases"
)


def case_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Load checks per table: key problems, bad dates, repeated state-days."""
    cases, tests = _warehouse_rows(spark, root)
    return R.load_audit(cases, "sno", "dates", "case_date", "cases").unionByName(
        R.load_audit(tests, "seq", "dates", "test_date", "tests")
    )


CASE_LOAD_AUDIT_SQL = _DUCK_WAREHOUSE + """
SELECT 'cases' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE sno IS NULL) AS null_keys,
  (SELECT count(*) FROM (SELECT sno FROM c WHERE sno IS NOT NULL GROUP BY sno HAVING count(*) > 1)) AS repeated_keys,
  count(*) FILTER (WHERE dates IS NULL) AS null_dates,
  count(*) FILTER (WHERE dates IS NOT NULL AND case_date IS NULL) AS bad_dates,
  (SELECT count(*) FROM (SELECT state, case_date FROM c WHERE case_date IS NOT NULL
                         GROUP BY state, case_date HAVING count(*) > 1)) AS repeated_state_days
FROM c
UNION ALL
SELECT 'tests', count(*), count(*) FILTER (WHERE seq IS NULL),
  (SELECT count(*) FROM (SELECT seq FROM t WHERE seq IS NOT NULL GROUP BY seq HAVING count(*) > 1)),
  count(*) FILTER (WHERE dates IS NULL),
  count(*) FILTER (WHERE dates IS NOT NULL AND test_date IS NULL),
  (SELECT count(*) FROM (SELECT state, test_date FROM t WHERE test_date IS NOT NULL
                         GROUP BY state, test_date HAVING count(*) > 1))
FROM t
"""


# ------------------------------------------------------------ keyed case days

KEYED_CASES = T.StructType([
    T.StructField("state", T.StringType()), T.StructField("case_date", T.DateType()),
    T.StructField("sno", T.LongType()), T.StructField("cured", T.IntegerType()),
    T.StructField("deaths", T.IntegerType()), T.StructField("confirmed", T.IntegerType()),
    T.StructField("case_month", T.StringType()),
])


def keyed_case_rows(cases: DataFrame) -> DataFrame:
    """Case rows with a valid day-first date, shaped for the keyed table."""
    return with_case_dates(cases).where(F.col("case_date").isNotNull()).select(
        "state", "case_date", "sno", "cured", "deaths", "confirmed",
        F.date_format("case_date", "yyyy-MM").alias("case_month"),
    )


def create_keyed_case_table(spark: SparkSession, table: str, location: str) -> str:
    """An empty table keyed by (state, case_date), partitioned by month."""
    return C.create_table(spark, table, KEYED_CASES, location=location, partition_by=["case_month"],
                          options={"partitionOverwriteMode": "dynamic"})


def upsert_case_days(spark: SparkSession, root: str) -> DataFrame:
    """Cases merged into a table keyed by state and date: a re-reported day
    replaces the earlier report (the largest ``sno`` wins)."""
    location = run_folder(spark, "upsert_case_days")
    database = unique_name("keyed")
    C.create_database(spark, database, f"{location}/db")
    table = create_keyed_case_table(spark, f"{database}.case_days", f"{location}/case_days")
    C.merge_into(spark, table, keyed_case_rows(_cases(spark, root)), ["state", "case_date"], "sno", "case_month")
    return spark.table(table).select("state", "case_date", "sno", "cured", "deaths", "confirmed")


UPSERT_CASE_DAYS_SQL = _DUCK_WAREHOUSE + """
SELECT state, case_date, sno, cured, deaths, confirmed FROM (
  SELECT *, row_number() OVER (PARTITION BY state, case_date ORDER BY sno DESC) AS rn
  FROM c WHERE case_date IS NOT NULL) WHERE rn = 1
"""


def daily_new_cases(spark: SparkSession, root: str) -> DataFrame:
    """Per state and day, the increase of cumulative confirmed counts."""
    return R.daily_increase(upsert_case_days(spark, root))


DAILY_NEW_CASES_SQL = _DUCK_WAREHOUSE + """
SELECT state, case_date, confirmed,
       confirmed::BIGINT - lag(confirmed) OVER (PARTITION BY state ORDER BY case_date) AS new_confirmed
FROM (SELECT *, row_number() OVER (PARTITION BY state, case_date ORDER BY sno DESC) AS rn
      FROM c WHERE case_date IS NOT NULL) WHERE rn = 1
"""


# ------------------------------------------------------------ reconciliation

def daily_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Each day's case figures next to the same state's test figures."""
    return R.align_daily(*_warehouse_rows(spark, root))


DAILY_ALIGNMENT_SQL = _DUCK_WAREHOUSE + """
SELECT c.case_date AS dates, c.cured, c.deaths, c.confirmed, c.state, t.total_samples, t.negative, t.positive
FROM c JOIN t ON c.state = t.state AND c.case_date = t.test_date
"""


def state_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every case row paired with every test row of the same state."""
    return R.pair_by_state(*_warehouse_rows(spark, root))


STATE_PAIRS_SQL = _DUCK_WAREHOUSE + """
SELECT c.confirmed, t.positive, c.state, c.case_date, t.test_date FROM c JOIN t ON c.state = t.state
"""


def overlap_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per state: case and test rows that line up on the same day."""
    return R.overlap_counts(*_warehouse_rows(spark, root))


OVERLAP_COUNTS_SQL = _DUCK_WAREHOUSE + """
SELECT c.state, count(*) AS n_rows FROM c JOIN t ON c.state = t.state AND c.case_date = t.test_date
GROUP BY c.state
"""


def agreement_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per state: same-day pairs whose confirmed equals positive."""
    return R.agreement_counts(*_warehouse_rows(spark, root))


AGREEMENT_COUNTS_SQL = _DUCK_WAREHOUSE + """
SELECT c.state, count(*) AS n_rows FROM c JOIN t
  ON c.state = t.state AND c.case_date = t.test_date AND c.confirmed = t.positive
GROUP BY c.state
"""


def consistency_ranking(spark: SparkSession, root: str) -> DataFrame:
    """States ranked by agreeing same-day pairs, next to all same-day pairs."""
    return R.consistency_ranking(*_warehouse_rows(spark, root))


CONSISTENCY_RANKING_SQL = _DUCK_WAREHOUSE + """
SELECT c.state, count(*) AS n_rows,
       count(*) FILTER (WHERE c.confirmed = t.positive) AS consistent
FROM c JOIN t ON c.state = t.state AND c.case_date = t.test_date
GROUP BY c.state ORDER BY consistent DESC
"""


def joined_state_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per state: confirmed and sample totals of the state-only pairing."""
    return R.joined_state_totals(*_warehouse_rows(spark, root), weighted=True)


JOINED_STATE_TOTALS_SQL = _DUCK_WAREHOUSE + """
SELECT c.state, sum(c.confirmed)::BIGINT AS k, sum(t.total_samples)::BIGINT AS total_samples
FROM c JOIN t ON c.state = t.state GROUP BY c.state ORDER BY k DESC
"""


def state_totals_unweighted(spark: SparkSession, root: str) -> DataFrame:
    """Per state: plain totals of confirmed and samples."""
    return R.joined_state_totals(*_warehouse_rows(spark, root), weighted=False)


STATE_TOTALS_UNWEIGHTED_SQL = _DUCK_WAREHOUSE + """
SELECT a.state, a.k, b.total_samples FROM
  (SELECT state, sum(confirmed)::BIGINT AS k FROM c GROUP BY state) a JOIN
  (SELECT state, sum(total_samples)::BIGINT AS total_samples FROM t GROUP BY state) b ON a.state = b.state
ORDER BY a.k DESC
"""


def case_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed counts of each state's days that also have test figures."""
    return R.case_timeline(*_warehouse_rows(spark, root))


CASE_TIMELINE_SQL = _DUCK_WAREHOUSE + """
SELECT c.state, c.confirmed, c.case_date AS dates
FROM c JOIN t ON c.state = t.state AND c.case_date = t.test_date ORDER BY c.state, dates
"""


# ------------------------------------------------------------ warehouse tables

def warehouse_tables(
    spark: SparkSession,
    cases: DataFrame,
    tests: DataFrame,
    database: str,
    location: str,
) -> tuple[str, str]:
    """Repair both tables' dates and load them as external tables
    ``{database}.cases`` and ``{database}.tests`` below ``location``,
    partitioned by state with 10 buckets on the date."""
    C.create_database(spark, database, f"{location}/db")
    repaired = {
        "cases": cases.select("sno", parse_day_first("dates").alias("dates"), "cured", "deaths", "confirmed", "state"),
        "tests": tests.select("seq", parse_month_first("dates").alias("dates"), "total_samples", "negative",
                              "positive", "state"),
    }
    layouts = {"cases": WAREHOUSE_CASES, "tests": WAREHOUSE_TESTS}
    run_concurrently(
        (lambda n=n: _load_partitioned(spark, repaired[n], f"{database}.{n}", layouts[n], f"{location}/{n}"))
        for n in repaired
    )
    return f"{database}.cases", f"{database}.tests"


def _load_partitioned(spark: SparkSession, df: DataFrame, table: str, layout: T.StructType, path: str) -> None:
    """Create an external table partitioned by state with buckets on the date,
    and replace its rows with ``df``, so a repeated load doubles nothing."""
    C.create_table(spark, table, layout, location=path, partition_by=["state"], bucket_by=["dates"],
                   num_buckets=NUM_BUCKETS)
    C.overwrite_rows(df, table)


def read_warehouse(spark: SparkSession, table: str) -> DataFrame:
    """A loaded table with its states as stored: no state is NULL, but an empty
    one comes back from its partition as NULL."""
    return spark.table(table).withColumn("state", F.coalesce("state", F.lit("")))


def _fresh_warehouse(spark: SparkSession, root: str, name: str) -> tuple[str, str, str]:
    location = run_folder(spark, name)
    database = unique_name("warehouse")
    cases_t, tests_t = warehouse_tables(spark, _cases(spark, root), _tests(spark, root), database, location)
    return database, cases_t, tests_t


def partitioned_case_tables(spark: SparkSession, root: str) -> DataFrame:
    """Repaired cases and tests loaded into partitioned, bucketed external
    tables; returns the case table read back."""
    _, cases_t, _ = _fresh_warehouse(spark, root, "partitioned_case_tables")
    return read_warehouse(spark, cases_t).select("sno", "dates", "cured", "deaths", "confirmed", "state")


PARTITIONED_CASE_TABLES_SQL = _DUCK_WAREHOUSE + """
SELECT sno, case_date AS dates, cured, deaths, confirmed, state FROM c
"""


def _busiest_state(cases: DataFrame) -> str:
    """The state with the most case rows (ties by name), as a parameter value."""
    row = cases.groupBy("state").count().orderBy(F.desc("count"), "state").first()
    return row["state"]


def replace_state_partition(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Reload one state's partition of the case table with its rows that have
    a valid date; other partitions stay as they are."""
    cases = _cases(spark, root)
    state = _busiest_state(cases) if state is None else state
    _, cases_t, _ = _fresh_warehouse(spark, root, "replace_state_partition")
    fresh = cases.where(F.col("state") == state).select(
        "sno", parse_day_first("dates").alias("dates"), "cured", "deaths", "confirmed"
    ).where(F.col("dates").isNotNull())
    C.load_partition(fresh, cases_t, {"state": state})
    return read_warehouse(spark, cases_t).select("sno", "dates", "cured", "deaths", "confirmed", "state")


REPLACE_STATE_PARTITION_SQL = _DUCK_WAREHOUSE + """,
s AS (SELECT state FROM cases GROUP BY state ORDER BY count(*) DESC, state LIMIT 1)
SELECT sno, case_date AS dates, cured, deaths, confirmed, state FROM c
WHERE state NOT IN (SELECT state FROM s) OR case_date IS NOT NULL
"""


def overwrite_changed_partitions(spark: SparkSession, root: str, cutoff: str = "2021-01-01") -> DataFrame:
    """Write cases by state, then reload only the states present in a later
    batch (dynamic partition overwrite)."""
    path = run_folder(spark, "overwrite_changed_partitions")
    rows = _cases(spark, root).select(
        "sno", parse_day_first("dates").alias("dates"), "cured", "deaths", "confirmed", "state"
    )
    first = rows.where((F.col("dates") < F.lit(cutoff).cast("date")) | F.col("dates").isNull())
    late_states = rows.where(F.col("dates") >= F.lit(cutoff).cast("date")).select("state").distinct()
    second = rows.join(late_states, "state", "left_semi")
    C.overwrite_partitions(first, path, ["state"])
    C.overwrite_partitions(second, path, ["state"])
    # An empty state comes back from its partition as NULL.
    stored = spark.read.schema(WAREHOUSE_CASES).parquet(path).withColumn("state", F.coalesce("state", F.lit("")))
    return stored.select(*WAREHOUSE_CASES.fieldNames())


OVERWRITE_CHANGED_PARTITIONS_SQL = _DUCK_WAREHOUSE + """,
late AS (SELECT DISTINCT state FROM c WHERE case_date >= DATE '2021-01-01')
SELECT sno, case_date AS dates, cured, deaths, confirmed, state FROM c
WHERE state IN (SELECT state FROM late) OR case_date < DATE '2021-01-01' OR case_date IS NULL
"""


def describe_case_tables(spark: SparkSession, root: str) -> DataFrame:
    """Columns, types, partitioning, bucketing and external status of the two
    warehouse tables, as rows."""
    _, cases_t, tests_t = _fresh_warehouse(spark, root, "describe_case_tables")
    return C.describe_table(spark, cases_t).unionByName(C.describe_table(spark, tests_t))


DESCRIBE_CASE_TABLES_SQL = """
SELECT * FROM (VALUES
  ('cases', 'sno', 'bigint', false, false, true, 10), ('cases', 'dates', 'date', false, true, true, 10),
  ('cases', 'cured', 'int', false, false, true, 10), ('cases', 'deaths', 'int', false, false, true, 10),
  ('cases', 'confirmed', 'int', false, false, true, 10), ('cases', 'state', 'string', true, false, true, 10),
  ('tests', 'seq', 'bigint', false, false, true, 10), ('tests', 'dates', 'date', false, true, true, 10),
  ('tests', 'total_samples', 'int', false, false, true, 10), ('tests', 'negative', 'int', false, false, true, 10),
  ('tests', 'positive', 'int', false, false, true, 10), ('tests', 'state', 'string', true, false, true, 10)
) AS v(table_name, column_name, data_type, is_partition, is_bucket, is_external, num_buckets)
"""


def stage_raw(spark: SparkSession, cases: DataFrame, tests: DataFrame, database: str, location: str) -> tuple[str, str]:
    """Create the database and two staging tables with the raw schemas, and
    append all case and test rows to them (columns matched by name)."""
    C.create_database(spark, database, f"{location}/db")
    cases_raw, tests_raw = f"{database}.cases_raw", f"{database}.tests_raw"
    C.create_table(spark, cases_raw, schemas.CASES)
    C.create_table(spark, tests_raw, schemas.TESTS)
    run_concurrently([lambda: C.append_rows(cases, cases_raw), lambda: C.append_rows(tests, tests_raw)])
    return cases_raw, tests_raw


def stage_raw_case_tables(spark: SparkSession, root: str) -> DataFrame:
    """Raw case and test rows appended to fresh staging tables; returns the
    case staging table read back."""
    cases_raw, _ = stage_raw(spark, _cases(spark, root), _tests(spark, root), unique_name("staging"),
                             run_folder(spark, "stage_raw_case_tables"))
    return spark.table(cases_raw)


STAGE_RAW_CASE_TABLES_SQL = "SELECT sno, dates, state, cured, deaths, confirmed FROM cases"


def rewrite_case_dates_table(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite a loaded case table with the same rows, dates rewritten in
    ISO form by a query over the source table."""
    location = run_folder(spark, "rewrite_case_dates_table")
    database = unique_name("staging")
    source, _ = stage_raw(spark, _cases(spark, root), _tests(spark, root), database, location)
    target = f"{database}.cases_iso"
    C.create_table(spark, target, schemas.CASES)
    C.append_rows(spark.table(source), target)
    day_first, _ = register_sql_functions(spark)
    rewritten = spark.sql(
        f"SELECT sno, date_format({day_first}(dates), 'yyyy-MM-dd') AS dates, state, cured, deaths, confirmed "
        f"FROM {source}"
    )
    C.overwrite_rows(rewritten, target)
    return spark.table(target)


REWRITE_CASE_DATES_TABLE_SQL = (
    "SELECT sno, strftime(" + _DUCK_DAY_FIRST.format(s="dates") + ", '%Y-%m-%d') AS dates, "
    "state, cured, deaths, confirmed FROM cases"
)


def drop_staging_tables(spark: SparkSession, root: str) -> DataFrame:
    """Drop the staging tables once the warehouse tables are loaded; the
    external tables and their files remain."""
    location = run_folder(spark, "drop_staging_tables")
    database = unique_name("warehouse")
    cases, tests = _cases(spark, root), _tests(spark, root)
    stage_raw(spark, cases, tests, database, location)
    warehouse_tables(spark, cases, tests, database, location)
    for _ in range(2):
        C.drop_tables(spark, database, ["cases_raw", "tests_raw"])
    return C.list_tables(spark, database)


DROP_STAGING_TABLES_SQL = "SELECT * FROM (VALUES ('cases', true), ('tests', true)) AS v(table_name, is_external)"


def convert_cases_columnar(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Case rows rewritten in a columnar format and read back."""
    path = run_folder(spark, "convert_cases_columnar")
    convert_format(_cases(spark, root), path, fmt)
    return spark.read.format(fmt).load(path)


CONVERT_CASES_COLUMNAR_SQL = "SELECT sno, dates, state, cured, deaths, confirmed FROM cases"


# ------------------------------------------------------------ the whole job

RECONCILIATION_QUERIES = (
    "daily_alignment", "state_pairs", "overlap_counts", "agreement_counts",
    "consistency_ranking", "joined_state_totals", "case_timeline",
)


def run_case_warehouse(spark: SparkSession, cases: DataFrame, tests: DataFrame, database: str,
                       location: str) -> DataFrame:
    """Stage raw rows, repair dates with the session SQL functions, load the
    partitioned external tables, store the seven reconciliation results as
    tables, drop the staging tables, and return a per-state summary. A repeated
    run replaces all of these tables."""
    C.create_database(spark, database, f"{location}/db")
    C.drop_tables(spark, database, ["cases_raw", "tests_raw"])  # left by a run that failed
    cases_raw, tests_raw = stage_raw(spark, cases, tests, database, location)
    day_first, month_first = register_sql_functions(spark)
    staged_cases = spark.sql(f"SELECT sno, {day_first}(dates) AS case_date, state, cured, deaths, confirmed "
                             f"FROM {cases_raw}")
    staged_tests = spark.sql(f"SELECT seq, {month_first}(dates) AS test_date, state, total_samples, negative, "
                             f"positive FROM {tests_raw}")
    loads = (
        ("cases", staged_cases.withColumnRenamed("case_date", "dates"), WAREHOUSE_CASES),
        ("tests", staged_tests.withColumnRenamed("test_date", "dates"), WAREHOUSE_TESTS),
    )
    run_concurrently(
        (lambda n=n, df=df, layout=layout: _load_partitioned(spark, df, f"{database}.{n}", layout,
                                                             f"{location}/{n}"))
        for n, df, layout in loads
    )
    wc = read_warehouse(spark, f"{database}.cases").withColumnRenamed("dates", "case_date")
    wt = read_warehouse(spark, f"{database}.tests").withColumnRenamed("dates", "test_date")
    results = {
        "daily_alignment": R.align_daily(wc, wt),
        "state_pairs": R.pair_by_state(wc, wt),
        "overlap_counts": R.overlap_counts(wc, wt),
        "agreement_counts": R.agreement_counts(wc, wt),
        "consistency_ranking": R.consistency_ranking(wc, wt),
        "joined_state_totals": R.joined_state_totals(wc, wt),
        "case_timeline": R.case_timeline(wc, wt),
    }
    run_concurrently(
        (lambda n=n: C.create_table_as(results[n], f"{database}.{n}")) for n in RECONCILIATION_QUERIES
    )
    C.drop_tables(spark, database, ["cases_raw", "tests_raw"])
    return R.state_summary(wc, wt)


def case_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse job over the case and test tables, in a fresh database."""
    return run_case_warehouse(spark, _cases(spark, root), _tests(spark, root), unique_name("warehouse"),
                              run_folder(spark, "case_warehouse"))


CASE_WAREHOUSE_SQL = _DUCK_WAREHOUSE + """,
cs AS (SELECT state, count(*) AS case_rows, count(*) FILTER (WHERE case_date IS NULL) AS bad_case_dates
       FROM c GROUP BY state),
ts AS (SELECT state, count(*) AS test_rows, count(*) FILTER (WHERE test_date IS NULL) AS bad_test_dates
       FROM t GROUP BY state),
j AS (SELECT c.state, count(*) AS joined_rows, count(*) FILTER (WHERE c.confirmed = t.positive) AS consistent_rows
      FROM c JOIN t ON c.state = t.state AND c.case_date = t.test_date GROUP BY c.state)
SELECT coalesce(cs.state, ts.state) AS state, coalesce(case_rows, 0) AS case_rows,
       coalesce(test_rows, 0) AS test_rows, coalesce(bad_case_dates, 0) AS bad_case_dates,
       coalesce(bad_test_dates, 0) AS bad_test_dates, coalesce(j.joined_rows, 0) AS joined_rows,
       coalesce(j.consistent_rows, 0) AS consistent_rows
FROM cs FULL JOIN ts ON cs.state = ts.state LEFT JOIN j ON j.state = coalesce(cs.state, ts.state)
"""


def state_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """State names written more than one way across cases and tests, with row counts."""
    return R.state_name_variants(_cases(spark, root), _tests(spark, root))


STATE_NAME_VARIANTS_SQL = """
WITH s AS (SELECT state, sum(c)::BIGINT AS case_rows, sum(t)::BIGINT AS test_rows, lower(trim(state)) AS folded
           FROM (SELECT state, 1 AS c, 0 AS t FROM cases UNION ALL SELECT state, 0, 1 FROM tests) GROUP BY state),
m AS (SELECT folded, count(*) AS spellings FROM s GROUP BY folded HAVING count(*) > 1)
SELECT s.folded, s.state, m.spellings, s.case_rows, s.test_rows FROM s JOIN m ON s.folded = m.folded
"""


def repair_test_states(spark: SparkSession, root: str) -> DataFrame:
    """The test table with state names spelled as in the case table, as a new table."""
    database = C.create_database(spark, unique_name("repaired"), run_folder(spark, "repair_test_states"))
    repaired = R.repair_states(_tests(spark, root), _cases(spark, root))
    return spark.table(C.create_table_as(repaired, f"{database}.tests"))


REPAIR_TEST_STATES_SQL = """
WITH k AS (SELECT state, count(*) AS n FROM cases GROUP BY state),
b AS (SELECT lower(trim(state, ' ')) AS f, first(state ORDER BY n DESC, state) AS best FROM k GROUP BY 1)
SELECT seq, dates, CASE WHEN k.state IS NULL AND best IS NOT NULL THEN best ELSE t.state END AS state,
       total_samples, negative, positive
FROM tests t LEFT JOIN k ON k.state = t.state LEFT JOIN b ON b.f = lower(trim(t.state, ' '))
"""


def latest_tests_per_case_day(spark: SparkSession, root: str) -> DataFrame:
    """Each state's case days with the most recent test figures known by then.

    ``days_old`` tells how old these figures are; states are matched after repair.
    """
    tests = with_test_dates(R.repair_states(_tests(spark, root), _cases(spark, root))).select(
        "state", "test_date", "seq", "total_samples", "negative", "positive")
    days = upsert_case_days(spark, root).drop("sno")
    known = latest_known(days, tests, ["state"], "case_date", "test_date", "seq")
    return known.select(*days.columns, "test_date", F.date_diff("case_date", "test_date").alias("days_old"),
                        "total_samples", "negative", "positive")


LATEST_TESTS_PER_CASE_DAY_SQL = f"""
WITH r AS ({REPAIR_TEST_STATES_SQL}), d AS ({UPSERT_CASE_DAYS_SQL}),
t AS (SELECT *, {_DUCK_MONTH_FIRST.format(s="dates")} AS test_date FROM r),
f AS (SELECT * FROM t WHERE test_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY state, test_date ORDER BY seq DESC) = 1)
SELECT d.state, case_date, cured, deaths, confirmed, test_date, (case_date - test_date)::INT AS days_old,
       total_samples, negative, positive
FROM d ASOF LEFT JOIN f ON d.state = f.state AND d.case_date >= f.test_date
"""

#: The latest case and test figures of each state and month; NULL where a table has none.
MONTHLY_REPORT = """
WITH c AS (SELECT state, trunc(case_date, 'MM') AS month, max_by(struct(confirmed, deaths), struct(case_date, sno)) AS v
           FROM {cases} WHERE case_date IS NOT NULL GROUP BY 1, 2),
t AS (SELECT state, trunc(test_date, 'MM') AS month,
             max_by(struct(total_samples, positive), struct(test_date, seq)) AS v
      FROM {tests} WHERE test_date IS NOT NULL GROUP BY 1, 2)
SELECT state, month, c.v.confirmed, c.v.deaths, t.v.total_samples, t.v.positive,
       try_divide(100.0D * c.v.deaths, c.v.confirmed) AS death_pct,
       try_divide(100.0D * t.v.positive, t.v.total_samples) AS positive_pct
FROM c FULL JOIN t USING (state, month)
"""


def monthly_state_report(spark: SparkSession, root: str, sql: str = MONTHLY_REPORT) -> DataFrame:
    """Month-end figures per state, run as SQL over the two tables and stored as a CSV report."""
    cases, tests = _warehouse_rows(spark, root)
    return C.query_to_path(spark, sql, f"{run_folder(spark, 'monthly_state_report')}/report",
                           cases=cases, tests=R.repair_states(tests, cases))
