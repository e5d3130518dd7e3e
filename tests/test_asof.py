import datetime as dt
import random

import pytest

from strata.operators.asof import latest_known
from strata.plans import cases
from tests.compare import check_against_sql


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_latest_tests_of_case_days(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    check_against_sql(cases.latest_tests_per_case_day(spark, root), cases.LATEST_TESTS_PER_CASE_DAY_SQL, root)


def test_latest_known_over_gaps_and_ties(spark):
    """Made-up figures: one key with most rows, gaps of months, equal days, NULL values and keys."""
    r = random.Random(1)
    day = lambda: dt.date(2024, 1, 1) + dt.timedelta(r.choice([r.randrange(30), r.randrange(400)]))
    key = lambda: r.choice(["a"] * 8 + ["b", None])
    facts = [(key(), day() if r.random() > 0.05 else None, i, r.choice([None, i])) for i in range(60)]
    rows = [(key(), day() if r.random() > 0.05 else None, i) for i in range(300)]
    found = latest_known(spark.createDataFrame(rows, "k string, day date, id int"),
                         spark.createDataFrame(facts, "k string, since date, seq int, value int"), ["k"], "day", "since", "seq")
    want = set()
    for k, at, i in rows:
        best = max((f for f in facts if f[0] == k and at and f[1] and f[1] <= at), key=lambda f: f[1:3], default=(k, None, 0, None))
        want.add((k, at, i, best[1], best[3]))
    assert found.columns == ["k", "day", "id", "since", "value"]
    assert {tuple(f) for f in found.collect()} == want
