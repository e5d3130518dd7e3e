"""Weather jobs: raw API responses to stamped observation snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.operators import weather as W
from strata.session import run_folder
from strata.sources.catalog import overwrite_partitions
from strata.sources.files import read_snapshot, read_snapshots, read_table, write_snapshot

DEFAULT_RUN_TS = dt.datetime(2024, 6, 1, 6, 0, 0)

OBSERVATION_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("city", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("temp_c", T.DoubleType()),
    T.StructField("min_temp_c", T.DoubleType()), T.StructField("max_temp_c", T.DoubleType()),
    T.StructField("pressure", T.IntegerType()), T.StructField("humidity", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()), T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("sunrise_at", T.TimestampNTZType()), T.StructField("sunset_at", T.TimestampNTZType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("city_query", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("reason", T.StringType()),
    T.StructField("body", T.StringType()),
])


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_payloads", schemas.WEATHER_PAYLOADS)


def run_weather_etl(spark: SparkSession, payloads: DataFrame, out: str, run_ts: dt.datetime) -> DataFrame:
    """Write this run's observations to ``{out}/observations`` and unusable
    responses to ``{out}/quarantine``, each as the snapshot ``run_ts``
    (``yyyyMMddHHmmss``). A rerun with the same ``run_ts`` replaces only its
    own snapshot. Returns the observations read back."""
    parsed = W.parse_responses(payloads)
    stamp = write_snapshot(W.flatten_weather(parsed), f"{out}/observations", run_ts)
    write_snapshot(W.bad_payloads(parsed), f"{out}/quarantine", run_ts)
    return read_snapshot(spark, f"{out}/observations", stamp, OBSERVATION_SCHEMA)


def weather_etl(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The weather job over the stored responses, into a fresh output root."""
    return run_weather_etl(spark, _payloads(spark, root), run_folder(spark, "weather_etl"), run_ts)


def hourly_city_weather(spark: SparkSession, root: str) -> DataFrame:
    """One value per city and full hour, bridging at most one missed daily fetch."""
    return W.hourly_values(weather_etl(spark, root))


def weather_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Per city and daily run, the number of stored observations and the latest one.

    Each calendar date of requests is one run, stamped with the midnight that ends it.
    All runs are written in one pass, each as its own snapshot, and read together.
    """
    out = run_folder(spark, "weather_snapshot_history")
    stamp = F.date_format(F.date_add(F.to_date("requested_at"), 1), "yyyyMMdd000000").alias("run_ts")
    rows = W.flatten_weather(W.parse_responses(_payloads(spark, root)), keep=["requested_at"])
    overwrite_partitions(rows.select(*W.OBSERVATION_COLUMNS, stamp), out, ["run_ts"])
    return W.snapshot_history(read_snapshots(spark, out, OBSERVATION_SCHEMA))


def weather_bad_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Responses that cannot become observations, with the reason."""
    return W.bad_payloads(W.parse_responses(_payloads(spark, root)))


def city_daily_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Per city and local day: observations and temperature range and mean."""
    return W.city_daily_temperature(W.observations(_payloads(spark, root)))


def latest_weather_per_city(spark: SparkSession, root: str) -> DataFrame:
    """The most recent observation of each city."""
    return W.latest_per_city(W.observations(_payloads(spark, root)))


# ---------------------------------------------------------------- equivalent SQL

_DUCK_CLASSIFIED = """
WITH p AS (
  SELECT *, CASE WHEN status != 200 THEN 'status'
                 WHEN body IS NULL OR body = '' THEN 'no_body'
                 WHEN json_valid(body) = false THEN 'unparseable'
                 WHEN json_type(body) != 'OBJECT' THEN 'unparseable'
                 WHEN json_extract_string(body, '$.name') IS NULL THEN 'no_name' END AS reason
  FROM weather_payloads),
o AS (
  SELECT fetch_id, json_extract_string(body, '$.name') AS city,
         json_extract_string(body, '$.weather[0].description') AS description,
         round_even(json_extract(body, '$.main.temp')::DOUBLE - 273.15, 2) AS temp_c,
         round_even(json_extract(body, '$.main.temp_min')::DOUBLE - 273.15, 2) AS min_temp_c,
         round_even(json_extract(body, '$.main.temp_max')::DOUBLE - 273.15, 2) AS max_temp_c,
         json_extract(body, '$.main.pressure')::INTEGER AS pressure,
         json_extract(body, '$.main.humidity')::INTEGER AS humidity,
         json_extract(body, '$.wind.speed')::DOUBLE AS wind_speed,
         TIMESTAMP '1970-01-01 00:00:00' + to_seconds(json_extract(body, '$.dt')::BIGINT
             + json_extract(body, '$.timezone')::BIGINT) AS recorded_at,
         TIMESTAMP '1970-01-01 00:00:00' + to_seconds(json_extract(body, '$.sys.sunrise')::BIGINT
             + json_extract(body, '$.timezone')::BIGINT) AS sunrise_at,
         TIMESTAMP '1970-01-01 00:00:00' + to_seconds(json_extract(body, '$.sys.sunset')::BIGINT
             + json_extract(body, '$.timezone')::BIGINT) AS sunset_at
  FROM p WHERE reason IS NULL)
"""

WEATHER_ETL_SQL = _DUCK_CLASSIFIED + "SELECT * FROM o"
WEATHER_BAD_PAYLOADS_SQL = _DUCK_CLASSIFIED + (
    "SELECT fetch_id, city_query, status, reason, body FROM p WHERE reason IS NOT NULL"
)
CITY_DAILY_TEMPERATURE_SQL = _DUCK_CLASSIFIED + """
SELECT city, CAST(recorded_at AS DATE) AS local_date, count(*) AS observations,
       min(temp_c) AS min_temp_c, max(temp_c) AS max_temp_c, avg(temp_c) AS avg_temp_c
FROM o WHERE recorded_at IS NOT NULL GROUP BY 1, 2
"""
LATEST_WEATHER_PER_CITY_SQL = _DUCK_CLASSIFIED + """
SELECT fetch_id, city, description, temp_c, min_temp_c, max_temp_c, pressure, humidity, wind_speed,
       recorded_at, sunrise_at, sunset_at
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY recorded_at DESC, fetch_id DESC) AS rn
      FROM o WHERE recorded_at IS NOT NULL) WHERE rn = 1
"""


def weather_fetch_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per requested city: how many responses were usable and why the others were not."""
    return W.fetch_quality(W.parse_responses(_payloads(spark, root)))


WEATHER_FETCH_QUALITY_SQL = _DUCK_CLASSIFIED + """
SELECT city_query, count(*) AS requests, count(*) FILTER (WHERE reason IS NULL) AS usable,
       100.0 * count(*) FILTER (WHERE reason IS NULL) / count(*) AS usable_pct,
       count(*) FILTER (WHERE reason = 'status') AS bad_status,
       count(*) FILTER (WHERE reason = 'no_body') AS no_body,
       count(*) FILTER (WHERE reason = 'unparseable') AS unparseable,
       count(*) FILTER (WHERE reason = 'no_name') AS no_name,
       max(requested_at) AS last_requested_at
FROM p GROUP BY city_query
"""


def daily_city_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Per city and request day: the latest observation fetched that day."""
    return W.latest_per_city_and_day(W.parse_responses(_payloads(spark, root)))


DAILY_CITY_CONDITIONS_SQL = _DUCK_CLASSIFIED.replace(
    "  SELECT fetch_id, json_extract_string(body, '$.name') AS city,",
    "  SELECT fetch_id, CAST(requested_at AS DATE) AS request_day, json_extract_string(body, '$.name') AS city,",
) + """
SELECT city, request_day, fetch_id, description, temp_c, min_temp_c, max_temp_c, pressure, humidity, wind_speed,
       recorded_at, sunrise_at, sunset_at
FROM (SELECT *, row_number() OVER (PARTITION BY city, request_day ORDER BY recorded_at DESC, fetch_id DESC) AS rn
      FROM o WHERE recorded_at IS NOT NULL) WHERE rn = 1
"""


def fetch_weather(spark: SparkSession, cities: DataFrame, url_template: str, transport, requested_at: dt.datetime,
                  max_attempts: int = 3) -> DataFrame:
    """Call the weather API once per city query and return the raw responses
    in the stored layout (``fetch_id, city_query, requested_at, status,
    body``), ready to be written before any parsing.

    ``url_template`` holds ``{city}`` where the URL-encoded city query goes;
    the host and any key are the caller's. ``fetch_id`` combines the request
    time with the city query's hash, so a repeated run of the same requests
    gets the same ids.
    """
    from strata.sources.http import fetch_json, templated_urls

    requests = cities.select("city_query").distinct().withColumn(
        "url", templated_urls(cities, url_template, "{city}", "city_query")
    )
    fetched = fetch_json(requests, transport, max_attempts=max_attempts, keep=["city_query"])
    stamp = F.lit(requested_at.isoformat(sep=" ")).cast("timestamp_ntz")
    return fetched.select(
        F.xxhash64("city_query", stamp).alias("fetch_id"), "city_query", stamp.alias("requested_at"),
        F.coalesce("status", F.lit(0)).alias("status"), "body",
    )
