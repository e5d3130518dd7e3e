"""Weather API responses to flat observations, with a quarantine.

A response is usable when its status is 200 and its body is a complete JSON
object with a non-NULL ``name``. Bodies are parsed with a declared schema;
a missing or NULL field gives NULL, never an error.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.json import parse_object
from strata.functions.numbers import epoch_to_local, kelvin_to_celsius

OBSERVATION_COLUMNS = [
    "fetch_id", "city", "description", "temp_c", "min_temp_c", "max_temp_c", "pressure", "humidity",
    "wind_speed", "recorded_at", "sunrise_at", "sunset_at",
]


def rejection_reason(status: Column, body: Column, parsed: Column) -> Column:
    """Why a response cannot become an observation (NULL when it can):
    'status', 'no_body', 'unparseable' or 'no_name', the first that applies."""
    return (
        F.when(status != 200, F.lit("status"))
        .when(body.isNull() | (body == ""), F.lit("no_body"))
        .when(parsed.isNull(), F.lit("unparseable"))
        .when(parsed["name"].isNull(), F.lit("no_name"))
    )


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Payload rows with the parsed body (``_w``) and the rejection reason."""
    parsed = parse_object(F.col("body"), schemas.WEATHER_BODY)
    return payloads.withColumn("_w", parsed).withColumn(
        "reason", rejection_reason(F.col("status"), F.col("body"), F.col("_w"))
    )


def flatten_weather(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Usable responses as observations: city, first description, Celsius
    temperatures, pressure, humidity, wind speed, and local times; columns in
    ``keep`` are carried along after them."""
    w = F.col("_w")
    tz = w["timezone"]
    return parsed.where(F.col("reason").isNull()).select(
        "fetch_id",
        w["name"].alias("city"),
        F.get(w["weather"], 0)["description"].alias("description"),
        kelvin_to_celsius(w["main"]["temp"]).alias("temp_c"),
        kelvin_to_celsius(w["main"]["temp_min"]).alias("min_temp_c"),
        kelvin_to_celsius(w["main"]["temp_max"]).alias("max_temp_c"),
        w["main"]["pressure"].cast("int").alias("pressure"),
        w["main"]["humidity"].cast("int").alias("humidity"),
        w["wind"]["speed"].alias("wind_speed"),
        epoch_to_local(w["dt"], tz).alias("recorded_at"),
        epoch_to_local(w["sys"]["sunrise"], tz).alias("sunrise_at"),
        epoch_to_local(w["sys"]["sunset"], tz).alias("sunset_at"),
        *keep,
    )


def bad_payloads(parsed: DataFrame) -> DataFrame:
    """Responses that cannot become observations, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("fetch_id", "city_query", "status", "reason", "body")


def observations(payloads: DataFrame) -> DataFrame:
    """Observations of all usable responses (one row per response)."""
    return flatten_weather(parse_responses(payloads))


def city_daily_temperature(obs: DataFrame) -> DataFrame:
    """Per city and local day: observations and lowest, highest, mean
    temperature (NULL temperatures ignored)."""
    return (
        obs.where(F.col("recorded_at").isNotNull())
        .groupBy("city", F.to_date("recorded_at").alias("local_date"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.min("temp_c").alias("min_temp_c"),
            F.max("temp_c").alias("max_temp_c"),
            F.avg("temp_c").alias("avg_temp_c"),
        )
    )


def latest_per_city(obs: DataFrame) -> DataFrame:
    """The observation with the latest ``recorded_at`` per city (ties: larger
    fetch id). A partial aggregate, so a much-fetched city is reduced on every
    executor before the shuffle."""
    rest = [c for c in OBSERVATION_COLUMNS if c not in ("city", "recorded_at", "fetch_id")]
    best = (
        obs.where(F.col("recorded_at").isNotNull())
        .groupBy("city")
        .agg(F.max(F.struct("recorded_at", "fetch_id", *rest)).alias("_b"))
    )
    return best.select(*[F.col("city") if c == "city" else F.col(f"_b.{c}").alias(c) for c in OBSERVATION_COLUMNS])


def fetch_quality(parsed: DataFrame) -> DataFrame:
    """Per requested city: requests, usable responses, the share usable, and
    the count of each rejection reason, plus the last request time."""
    reason = F.col("reason")
    return parsed.groupBy("city_query").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(reason.isNull()).alias("usable"),
        (F.count_if(reason.isNull()) * 100.0 / F.count(F.lit(1))).alias("usable_pct"),
        F.count_if(reason == "status").alias("bad_status"),
        F.count_if(reason == "no_body").alias("no_body"),
        F.count_if(reason == "unparseable").alias("unparseable"),
        F.count_if(reason == "no_name").alias("no_name"),
        F.max("requested_at").alias("last_requested_at"),
    )


def latest_per_city_and_day(parsed: DataFrame) -> DataFrame:
    """Per city and request day: the latest observation fetched that day
    (latest ``recorded_at``, ties to the larger fetch id), i.e. the current
    conditions a daily run would have reported."""
    obs = flatten_weather(parsed, keep=["requested_at"]).withColumn("request_day", F.to_date("requested_at"))
    rest = [c for c in OBSERVATION_COLUMNS if c not in ("city", "recorded_at", "fetch_id")]
    best = (
        obs.where(F.col("recorded_at").isNotNull())
        .groupBy("city", "request_day")
        .agg(F.max(F.struct("recorded_at", "fetch_id", *rest)).alias("_b"))
    )
    return best.select(
        "city", "request_day",
        *[F.col(f"_b.{c}").alias(c) for c in OBSERVATION_COLUMNS if c != "city"],
    )


def snapshot_history(snapshots: DataFrame) -> DataFrame:
    """Per city and ``run_ts``: the snapshot's rows for the city (``observations``) and
    the one recorded last (NULL counts as earliest; ties: larger fetch id)."""
    rest = [c for c in OBSERVATION_COLUMNS if c not in ("city", "recorded_at", "fetch_id")]
    found = snapshots.groupBy("city", "run_ts").agg(
        F.count(F.lit(1)).alias("observations"), F.max(F.struct("recorded_at", "fetch_id", *rest)).alias("_b"))
    return found.select("city", "run_ts", "observations",
                        *[F.col(f"_b.{c}").alias(c) for c in OBSERVATION_COLUMNS if c != "city"])


def hourly_values(obs: DataFrame, by: str = "city", at: str = "recorded_at", order: str = "fetch_id",
                  values: Sequence[str] = ("temp_c", "pressure", "humidity", "wind_speed"), longest_gap_hours: int = 48) -> DataFrame:
    """One row per ``by`` and full ``hour`` that observations can tell the ``values`` of.

    An observation made exactly at the hour gives its own values. Between two successive ones,
    at most ``longest_gap_hours`` apart, each value lies on the straight line between theirs,
    and is NULL if one of them is. Of several observations at one time the one with the
    largest ``order`` counts.

    An observation only needs the one after it, so each gives the hours up to that one.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    seconds = (F.col(at) - epoch).cast("interval second").cast("decimal(18,6)").cast("double")
    single = obs.where(F.col(at).isNotNull()).groupBy(by, at).agg(F.max(F.struct(order, *values)).alias("_o")).select(
        by, seconds.alias("_s"), F.struct(*[F.col(f"_o.{v}").cast("double").alias(v) for v in values]).alias("_o"))
    after = Window.partitionBy(by).orderBy("_s")
    pairs = single.withColumns({"_t": F.lead("_s").over(after), "_p": F.lead("_o").over(after)})
    first, near = F.ceil(F.col("_s") / 3600), F.col("_t") - F.col("_s") <= longest_gap_hours * 3600
    exact = first * 3600 == F.col("_s")
    last = F.when(near, F.ceil(F.col("_t") / 3600) - 1).when(exact, first)
    hours = pairs.where(last >= first).withColumn("_h", F.explode(F.sequence(first, last)))
    share = (F.col("_h") * 3600 - F.col("_s")) / (F.col("_t") - F.col("_s"))
    value = lambda v: F.when(F.col("_h") * 3600 == F.col("_s"), F.col(f"_o.{v}")).otherwise(
        F.col(f"_o.{v}") + (F.col(f"_p.{v}") - F.col(f"_o.{v}")) * share)
    return hours.select(by, (epoch + F.make_dt_interval(hours=F.col("_h").cast("int"))).alias("hour"), *[value(v).alias(v) for v in values])
