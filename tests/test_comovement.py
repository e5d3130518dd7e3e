import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from strata.operators.comovement import closest_series
from strata.plans import prices


def closest(series, least_days=60):
    """Every pair over its common days."""
    found = defaultdict(list)
    for a, x in series.items():
        for b, y in series.items():
            days = sorted(x.keys() & y.keys())
            u, v = ([s[d] for d in days] for s in (x, y))
            if a != b and len(days) >= least_days and len(set(u)) > 1 and len(set(v)) > 1:
                found[a].append((-round(float(np.corrcoef(u, v)[0, 1]), 9), b, len(days)))
    return {a: sorted(own)[:5] for a, own in found.items()}


def ranked(rows):
    found = defaultdict(list)
    for symbol, rank, other, r, days in sorted(map(tuple, rows)):
        found[symbol].append((-round(r, 9), other, days))
        assert rank == len(found[symbol])
    return found


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_symbols_of_the_quote_table(spark, data_dir, folder):
    root, series = f"{data_dir}/{folder}", defaultdict(dict)
    for r in prices.price_moving_averages(spark, root).where("return_pct IS NOT NULL").collect():
        series[r.symbol][r.date] = r.return_pct
    got, want = ranked(prices.symbols_moving_together(spark, root).collect()), closest(series)
    assert got.keys() == want.keys()
    for symbol in want:
        assert [x[1:] for x in got[symbol]] == [x[1:] for x in want[symbol]]
        assert [x[0] for x in got[symbol]] == pytest.approx([x[0] for x in want[symbol]], abs=2e-9)


@pytest.mark.parametrize("block", [4, 500])
def test_blocks_change_nothing(spark, block):
    """Made-up series: some alike, one flat, one equal to another, one with few days."""
    r, start = random.Random(4), dt.date(2024, 1, 1)
    base = [r.gauss(0, 1) for _ in range(120)]
    series = {f"s{i:02}": {d: x + r.gauss(0, 0.1 * i) for d, x in enumerate(base) if r.random() < 0.9} for i in range(1, 14)}
    series |= {"flat": dict.fromkeys(range(120), 0.3), "twin": dict(series["s05"]), "short": dict(enumerate(base[:40]))}
    rows = [(s, start + dt.timedelta(d), x) for s, own in series.items() for d, x in own.items()]
    table = spark.createDataFrame(rows, "symbol string, date date, x double").repartition(3)
    assert ranked(closest_series(table, "symbol", "date", "x", block=block).collect()) == closest(series)
    assert closest_series(table.limit(0), "symbol", "date", "x").count() == 0
