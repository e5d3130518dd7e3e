import json

import pytest
from strata.plans import cases, prices, trips, weather
from tests.compare import check_against_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (prices.quote_gap_days, prices.QUOTE_GAP_DAYS_SQL),
    (trips.trip_anomaly_counts, trips.TRIP_ANOMALY_COUNTS_SQL),
    (trips.star_round_trip_check, trips.STAR_ROUND_TRIP_CHECK_SQL),
    (weather.weather_fetch_quality, weather.WEATHER_FETCH_QUALITY_SQL),
    (cases.state_name_variants, cases.STATE_NAME_VARIANTS_SQL),
    (weather.daily_city_conditions, weather.DAILY_CITY_CONDITIONS_SQL),
], ids=["quote_gap_days", "trip_anomaly_counts", "star_round_trip_check", "weather_fetch_quality",
        "state_name_variants", "daily_city_conditions"])
def test_against_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    check_against_sql(job(spark, root), sql, root)


def _reason(payload):
    if payload is None or payload == "":
        return "no_payload"
    try:
        obj = json.loads(payload)
    except ValueError:
        return "unparseable"
    if not isinstance(obj, dict):
        return "unparseable"
    if obj.get("Symbol") is None:
        return "no_symbol"
    return None
