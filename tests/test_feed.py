import datetime as dt
import json
import math
import re

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.plans import feed as jobs
from tests.compare import rows_equal

RAW = schemas.QUOTE_RAW_NAMES
LONGS = {"Volume"}


def _brute_parse(payload):
    """Independent parser: Python's json (which accepts NaN) and strict types."""
    try:
        obj = json.loads(payload) if payload is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict) or not isinstance(obj.get("Symbol"), str):
        return False, [None] * len(RAW)
    out = []
    for name in RAW:
        v = obj.get(name)
        if name == "Date":
            ok = isinstance(v, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v)
            try:
                v = dt.date.fromisoformat(v) if ok else None
            except ValueError:
                v = None
        elif name in ("Symbol", "Series"):
            v = v if isinstance(v, str) else None
        elif name in LONGS:
            v = v if isinstance(v, int) and not isinstance(v, bool) else None
        else:
            v = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        out.append(v)
    return True, out


def _expected_parsed(spark, root):
    rows = spark.read.parquet(f"{root}/quote_messages.parquet").collect()
    out = []
    for r in rows:
        ok, vals = _brute_parse(r.payload)
        out.append((r.msg_offset, r.msg_key, r.published_at, ok, *vals))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_consume_matches_independent_parser(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = [tuple(r) for r in jobs.consume_quote_messages(spark, root).collect()]
    rows_equal(got, _expected_parsed(spark, root))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_running_stats_and_minute_windows(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    parsed = _expected_parsed(spark, root)
    stats = {}
    for e in parsed:
        if not e[3]:
            continue
        s = stats.setdefault(e[5], [0, None, None, None, None])
        s[0] += 1
        s[1] = e[0] if s[1] is None else min(s[1], e[0])
        s[2] = e[0] if s[2] is None else max(s[2], e[0])
        hi, lo = e[9], e[10]
        if hi is not None and not math.isnan(hi):
            s[3] = hi if s[3] is None else max(s[3], hi)
        if lo is not None and not math.isnan(lo):
            s[4] = lo if s[4] is None else min(s[4], lo)
    got = [tuple(r) for r in jobs.stream_symbol_running_stats(spark, root).collect()]
    rows_equal(got, [(k, *v) for k, v in stats.items()])
    minutes = {}
    for e in parsed:
        m = minutes.setdefault(e[2].replace(second=0, microsecond=0), [0, 0, set()])
        m[0] += 1
        m[1] += int(e[3])
        if e[1] is not None:
            m[2].add(e[1])
    got = [tuple(r) for r in jobs.feed_minute_throughput(spark, root).collect()]
    rows_equal(got, [(k, a, b, len(c)) for k, (a, b, c) in minutes.items()])


def _write_topic(spark, root, folder, files):
    """Split the stored messages by offset into ``files`` files, written one
    after another (so the folder lists them in offset order)."""
    msgs = spark.read.parquet(f"{root}/quote_messages.parquet")
    offsets = sorted(r.msg_offset for r in msgs.select("msg_offset").collect())
    step = -(-len(offsets) // files)
    for i in range(files):
        chunk = offsets[i * step:(i + 1) * step]
        if chunk:
            msgs.where(F.col("msg_offset").between(chunk[0], chunk[-1])).coalesce(1).write.parquet(
                f"{folder}/part{i:02d}")
    return step


def _wait_for_batches(query, n, timeout=120):
    import time

    start = time.time()
    while time.time() - start < timeout:
        done = [p for p in query.recentProgress if p["numInputRows"] > 0]
        if len(done) >= n:
            return
        time.sleep(0.2)
    raise AssertionError("stream made no progress")


# The messages below are made up for the test: one quote day delivered twice, another symbol's, and a broken payload.
PART_FILES = [[(0, "AA", '{"Symbol": "AA", "Date": "2024-01-02", "High": 9.0, "Low": 8.0, "Close": 8.5, "Volume": 7}'),
               (1, "BB", '{"Symbol": "BB", "Date": "2024-01-02", "High": 90.0, "Low": 70.0, "Close": 80.0, "Volume": 5}')],
              [(2, "AA", '{"Symbol": "AA", "Date": "2024-01-02", "High": 9.0, "Low": 8.0, "Close": 8.5, "Volume": 7}'),
               (3, None, '{"Symbol": ')]]
FROM_PART_FILES = {
    "feed_minute_throughput": (["messages", "usable", "distinct_symbols"], [(4, 3, 2)]),
    "landed_feed_price_summary": (["symbol", "days", "mean_close"], [("AA", 1, 8.5), ("BB", 1, 80.0)]),
    "market_feed": (["msg_offset", "symbol", "volume"], [(0, "AA", 7), (1, "BB", 5), (2, "AA", 7)]),
    "stream_dedupe_redelivered": (["msg_offset", "symbol", "high"], [(0, "AA", 9.0), (1, "BB", 90.0)]),
    "stream_symbol_running_stats": (["symbol", "messages", "first_offset", "last_offset"], [("AA", 2, 0, 2), ("BB", 1, 1, 1)]),
}


@pytest.mark.parametrize("job", FROM_PART_FILES)
def test_message_table_may_be_a_folder_of_files(spark, tmp_path, job):
    at = dt.datetime(2024, 1, 3, 9, 30, 5)
    for part in PART_FILES:
        rows = spark.createDataFrame([(*m, at) for m in part], schemas.QUOTE_MESSAGES)
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/quote_messages.parquet")
    columns, want = FROM_PART_FILES[job]
    rows_equal([tuple(r) for r in getattr(jobs, job)(spark, str(tmp_path)).select(columns).collect()], want)
