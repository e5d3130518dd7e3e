"""The feed that forgets, and price reports that grow. All messages are made up for the tests."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from strata.plans import prices
from tests.compare import check_against_sql

MINUTE = dt.timedelta(minutes=1)


def fates(messages):
    newest, timely, found = None, {}, {}
    for offset, payload, at in messages:
        late = newest is not None and at < newest - 2 * MINUTE
        newest = max(newest or at, at)
        if payload and payload.endswith("}"):
            again = any(abs(at - t) <= 10 * MINUTE for t in timely.get(payload, []))
            found[offset] = "late" if late else "redelivered" if again else "landed"
            if not late:
                timely.setdefault(payload, []).append(at)
    return found


@pytest.fixture(scope="module")
def messages():
    r, start = random.Random(2), dt.datetime(2024, 5, 6, 9)
    bodies = [json.dumps({"Symbol": s, "Close": c}) for s in "ABC" for c in range(6)] + [None, '{"Symbol": "A', ""]
    at = lambda i: start + i * MINUTE / 3 - r.choice([0, 0, 0, 1, 2, 2, 3, 9]) * MINUTE
    return [(i * 7_000, r.choice(bodies), at(i)) for i in range(400)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_grow_by_files_in_any_order(spark, data_dir, tmp_path, folder):
    quotes, store = spark.read.parquet(f"{data_dir}/{folder}/quotes.parquet"), str(tmp_path / "figures")
    prices.create_report_store(spark, store)
    files = {str(i): quotes.where(F.pmod(F.xxhash64("symbol", "date"), F.lit(3)) == i) for i in (2, 0, 1)}
    assert [prices.add_quote_file(spark, rows, name, store) for name, rows in files.items()] == [True] * 3
    assert not prices.add_quote_file(spark, files["2"], "2", store)
    reports = prices.stored_reports(spark, store)
    root = f"{data_dir}/{folder}"
    check_against_sql(reports["price_reports"], prices.PRICE_REPORTS_SQL, root, rel=1e-8)
    for name, sql in (("yearly_max_high", prices.YEARLY_MAX_HIGH_SQL), ("calendar_month_close", prices.CALENDAR_MONTH_CLOSE_SQL),
                      ("year_month_close", prices.YEAR_MONTH_CLOSE_SQL)):
        check_against_sql(reports[name], sql, root)
