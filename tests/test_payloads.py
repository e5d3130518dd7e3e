import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import posts as PO
from strata.operators import weather as W
from strata.plans import posts as post_jobs
from strata.plans import weather as weather_jobs
from strata.sources.http import fetch_json
from tests.compare import check_against_sql

CASES = [
    (weather_jobs.weather_etl, weather_jobs.WEATHER_ETL_SQL),
    (weather_jobs.weather_bad_payloads, weather_jobs.WEATHER_BAD_PAYLOADS_SQL),
    (weather_jobs.city_daily_temperature, weather_jobs.CITY_DAILY_TEMPERATURE_SQL),
    (weather_jobs.latest_weather_per_city, weather_jobs.LATEST_WEATHER_PER_CITY_SQL),
    (post_jobs.flatten_posts, post_jobs.FLATTEN_POSTS_SQL),
    (post_jobs.latest_post_versions, post_jobs.LATEST_POST_VERSIONS_SQL),
    (post_jobs.user_post_stats, post_jobs.USER_POST_STATS_SQL),
    (post_jobs.post_etl, post_jobs.POST_ETL_SQL),
    (post_jobs.post_csv_round_trip, post_jobs.POST_CSV_ROUND_TRIP_SQL),
    (post_jobs.post_engagement_growth, post_jobs.POST_ENGAGEMENT_GROWTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    check_against_sql(job(spark, root), sql, root)


# Weather responses below are made up for the tests.
def _payload_rows(spark, rows):
    return spark.createDataFrame(
        [(i, "Town,ZZ", dt.datetime(2024, 1, 1), status, body) for i, (status, body) in enumerate(rows)],
        schemas.WEATHER_PAYLOADS,
    )


def test_conversions_and_missing_fields(spark):
    body = {"name": "Town", "dt": 1700000000, "timezone": 19800, "weather": [],
            "main": {"temp": 300.15, "temp_min": 300, "temp_max": 301.5, "pressure": 1000, "humidity": None},
            "sys": {"sunrise": 1700000000, "sunset": 1700040000}}
    obs = W.observations(_payload_rows(spark, [(200, json.dumps(body))])).collect()[0]
    assert obs.temp_c == 27.0 and obs.min_temp_c == 26.85
    assert obs.recorded_at == dt.datetime(2023, 11, 15, 3, 43, 20)
    assert obs.description is None and obs.wind_speed is None and obs.humidity is None


def test_every_response_lands_once(spark):
    # Made-up responses covering each rejection reason.
    rows = [(404, '{"cod":"404"}'), (200, None), (200, ""), (200, '{"name": "A", "dt": 1'),
            (200, "<html></html>"), (200, "[1, 2]"), (200, '{"name": null}'), (200, '{"name": "B"}'),
            (500, None)]
    parsed = W.parse_responses(_payload_rows(spark, rows))
    bad = {r.fetch_id: r.reason for r in W.bad_payloads(parsed).collect()}
    good = {r.fetch_id for r in W.flatten_weather(parsed).collect()}
    assert bad == {0: "status", 1: "no_body", 2: "no_body", 3: "unparseable", 4: "unparseable",
                   5: "unparseable", 6: "no_name", 8: "status"}
    assert good == {7}


def test_snapshot_rerun_replaces_only_its_own(spark, data_dir, tmp_path):
    payloads = spark.read.parquet(f"{data_dir}/sf0.001/weather_payloads.parquet")
    out = str(tmp_path / "weather")
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    first = weather_jobs.run_weather_etl(spark, payloads, out, t1).count()
    weather_jobs.run_weather_etl(spark, payloads.limit(5), out, t2)
    weather_jobs.run_weather_etl(spark, payloads, out, t2)
    stamps = {str(r.run_ts): r.n for r in spark.read.parquet(f"{out}/observations").groupBy("run_ts")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert stamps == {"20240101000000": first, "20240102000000": first}


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up post texts with the characters CSV must carry.
    texts = ['a, "quoted" word', "line one\nline two", "  spaced  ", "", None, "emoji \U0001F600 ünï", '""', "NA"]
    rows = [(i, "u", t, 1, 2, dt.datetime(2023, 1, 1, 1, 2, 3, 456789)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schemas.FLAT_POSTS)
    from strata.sources.files import read_csv_text, write_csv_report

    path = str(tmp_path / "posts")
    write_csv_report(df, path, text=True)
    back = sorted(map(tuple, read_csv_text(spark, path, schemas.FLAT_POSTS).collect()))
    assert back == sorted(rows)


def test_latest_posts_limit_is_partial_before_shuffle(spark, data_dir):
    posts = spark.read.schema(schemas.POSTS).parquet(f"{data_dir}/sf0.001/posts.parquet")
    plan = PO.latest_posts(PO.latest_versions(posts), 200)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_fetch_json_retries_with_fake_transport(spark):
    calls = {}

    def transport(url):
        # Made-up service: fails once with 503 for "flaky", then answers.
        n = calls.get(url, 0)
        calls[url] = n + 1
        if url.endswith("flaky") and n == 0:
            return 503, "busy"
        if url.endswith("boom"):
            raise ConnectionError("down")
        return 200, json.dumps({"url": url})

    req = spark.createDataFrame([("http://x/ok",), ("http://x/flaky",), ("http://x/boom",)], "url string")
    got = {r.url: r for r in fetch_json(req, transport, max_attempts=2, backoff_seconds=0).collect()}
    assert got["http://x/ok"].status == 200 and got["http://x/ok"].attempts == 1
    assert got["http://x/flaky"].status == 200 and got["http://x/flaky"].attempts == 2
    assert got["http://x/boom"].status is None and "ConnectionError" in got["http://x/boom"].error


def test_fetch_weather_returns_stored_layout(spark):
    from strata.operators import weather as W

    def transport(url):
        # Made-up weather service: answers known cities, 404 otherwise.
        city = url.split("q=")[1]
        if city == "Nowhere%2CZZ":
            return 404, '{"cod": "404"}'
        return 200, json.dumps({"name": city.split("%2C")[0], "dt": 1700000000, "timezone": 0,
                                "weather": [{"description": "clear"}], "main": {"temp": 280.0}})

    cities = spark.createDataFrame([("Town,ZZ",), ("Nowhere,ZZ",), ("Town,ZZ",)], "city_query string")
    raw = weather_jobs.fetch_weather(spark, cities, "http://weather.test/w?q={city}", transport,
                                     dt.datetime(2024, 6, 1))
    assert raw.columns == schemas.WEATHER_PAYLOADS.fieldNames()
    rows = {r.city_query: r for r in raw.collect()}
    assert rows["Town,ZZ"].status == 200 and rows["Nowhere,ZZ"].status == 404
    obs = W.observations(raw).collect()
    assert [(o.city, o.temp_c) for o in obs] == [("Town", 6.85)]


def test_fetch_timelines_loads_posts_and_keeps_failures(spark, tmp_path):
    def transport(url):
        # Made-up posts service: three posts for "ann", a refusal for anyone else.
        if url.endswith("ann"):
            posts = [{"id": 2**60 + i, "user": {"screen_name": "ann"}, "full_text": f"post {i}", "favorite_count": i,
                      "retweet_count": 0, "created_at": f"Sun Mar 1{i} 23:30:05 -0130 2019"} for i in (0, 1)]
            return 200, json.dumps([*posts, posts[0] | {"id": 7, "created_at": "soon", "retweeted_status": {"id": 1}}])
        return 403, '{"errors": []}'

    authors = spark.createDataFrame([("ann",), ("bob",)], "screen_name string")
    posts = post_jobs.fetch_timelines(spark, authors, "http://posts.test/timeline?user={user}", transport,
                                      dt.datetime(2024, 1, 1), str(tmp_path / "out"))
    assert {(r.id, r.created_at, r.is_repost) for r in posts.collect()} == {
        (2**60, dt.datetime(2019, 3, 11, 1, 0, 5), False), (2**60 + 1, dt.datetime(2019, 3, 12, 1, 0, 5), False), (7, None, True)}
    assert all(r.fetched_at == dt.datetime(2024, 1, 1) and r.user.screen_name == "ann" for r in posts.collect())
    failed = spark.read.parquet(str(tmp_path / "out" / "failed")).collect()
    assert [(r.screen_name, r.status) for r in failed] == [("bob", 403)]
    assert post_jobs.PO.latest_posts(post_jobs.PO.latest_versions(posts)).count() == 2
