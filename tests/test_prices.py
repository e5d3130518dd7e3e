import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import prices as P
from strata.plans import prices as jobs
from tests.compare import check_against_sql

CASES = [
    (jobs.price_summary, jobs.PRICE_SUMMARY_SQL, False),
    (jobs.close_below_count, jobs.CLOSE_BELOW_COUNT_SQL, False),
    (jobs.high_above_share, jobs.HIGH_ABOVE_SHARE_SQL, False),
    (jobs.high_volume_correlation, jobs.HIGH_VOLUME_CORRELATION_SQL, False),
    (jobs.yearly_max_high, jobs.YEARLY_MAX_HIGH_SQL, False),
    (jobs.calendar_month_close, jobs.CALENDAR_MONTH_CLOSE_SQL, False),
    (jobs.year_month_close, jobs.YEAR_MONTH_CLOSE_SQL, False),
    (jobs.formatted_price_summary, jobs.FORMATTED_PRICE_SUMMARY_SQL, False),
    (jobs.peak_high_dates, jobs.PEAK_HIGH_DATES_SQL, False),
    (jobs.industry_month_close, jobs.INDUSTRY_MONTH_CLOSE_SQL, False),
    (jobs.quote_load_audit, jobs.QUOTE_LOAD_AUDIT_SQL, False),
    (jobs.price_reports, jobs.PRICE_REPORTS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, data_dir, folder, job, sql, ordered):
    root = f"{data_dir}/{folder}"
    check_against_sql(job(spark, root), sql, root, ordered=ordered, rel=1e-7)


# Daily bars below are made up for the tests.
def _bars(spark, rows):
    return spark.createDataFrame(rows, schemas.QUOTES)


def _row(date, close=None, high=None, volume=0, symbol="AB"):
    return (date, symbol, "EQ", None, None, high, None, None, close, None, volume, None, None, None, None)


def test_ties_thresholds_and_null_dates(spark):
    d1, d2, d3 = dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2021, 1, 1)
    df = _bars(spark, [
        _row(d1, close=60.0, high=90.0, volume=10),
        _row(d2, close=59.0, high=90.0, volume=20),
        _row(d3, close=10.0, high=80.0, volume=30),
        _row(None, close=1.0, high=95.0, volume=40),
    ])
    assert sorted(r.date or dt.date.min for r in P.peak_rows(df).collect()) == [dt.date.min]
    assert P.count_below(df).collect()[0].close_cnt == 2
    share = P.share_above(df).collect()[0]
    assert (share.high_cnt, share.total_cnt, share.percentage) == (2, 4, 50.0)


def test_constant_volume_gives_null_correlation(spark):
    df = _bars(spark, [_row(dt.date(2020, 1, i), high=float(i), volume=7) for i in range(1, 5)])
    assert P.correlation(df).collect()[0].relation is None
    single = _bars(spark, [_row(dt.date(2020, 1, 1), high=1.0, volume=7)])
    assert P.correlation(single).collect()[0].relation is None


def test_same_month_two_years(spark):
    df = _bars(spark, [_row(dt.date(2020, 3, 1), close=10.0), _row(dt.date(2021, 3, 1), close=20.0)])
    assert [tuple(r) for r in P.calendar_month_mean(df).collect()] == [("AB", 3, 15.0)]
    assert [tuple(r) for r in P.year_month_mean(df).collect()] == [("AB", 2020, 3, 10.0), ("AB", 2021, 3, 20.0)]


def test_format_measures_rounds_exact_value(spark):
    df = spark.createDataFrame([(2.675, 1234.5, 0.0, -1234.5)], "a double, b double, c double, d double")
    out = df.select(*[P.format_measures(c) for c in df.columns]).collect()[0]
    assert tuple(out) == ("2.67", "1,234.50", "0.00", "-1,234.50")


def test_ordered_reports(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = [tuple(r) for r in jobs.year_month_close(spark, root).collect()]
    assert got == sorted(got, key=lambda r: (r[0], r[1] if r[1] is not None else -1, r[2] if r[2] is not None else -1))


def test_price_reports_writes_eight_reports(spark, data_dir, tmp_path):
    out = str(tmp_path / "reports")
    jobs.run_price_reports(spark, f"{data_dir}/sf0.001/quotes.parquet", out)
    for name in jobs.REPORT_NAMES:
        df = spark.read.option("header", "true").csv(f"{out}/{name}")
        assert df.count() > 0, name
    summary = spark.read.option("header", "true").csv(f"{out}/price_summary")
    assert set(summary.columns) == {"symbol", "mean_close", "max_vol", "min_vol"}
    assert all("," in r.max_vol or len(r.max_vol) < 8 for r in summary.collect())


def test_quartiles_within_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.symbol: r for r in jobs.approx_close_quantiles(spark, root).collect()}
    q = spark.read.parquet(f"{root}/quotes.parquet").where(F.col("close").isNotNull() & ~F.isnan("close"))
    import math
    for sym, vals in q.groupBy("symbol").agg(F.sort_array(F.collect_list("close")).alias("v")).collect():
        n = len(vals)
        assert got[sym].n == n
        tol = max(1, math.ceil(0.01 * n))
        for qq, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            exact = math.ceil(qq * n)
            allowed = set(vals[max(0, exact - 1 - tol): exact + tol])
            assert getattr(got[sym], name) in allowed


def test_every_tied_peak_day_is_reported(spark):
    d1, d2, d3 = dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3)
    df = _bars(spark, [_row(d1, high=90.0), _row(d2, high=90.0), _row(d3, high=85.0), _row(d2, high=90.0),
                       _row(d3, high=None), _row(d1, high=5.0, symbol="CD")])
    got = sorted((r.symbol, r.date) for r in P.peak_rows(df).collect())
    assert got == [("AB", d1), ("AB", d2), ("AB", d2), ("CD", d1)]
    none = _bars(spark, [_row(d1, high=None, symbol="EF")])
    assert P.peak_rows(none).count() == 0
