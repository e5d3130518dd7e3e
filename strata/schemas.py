"""Declared schemas of the tables the jobs read.

Files are read with these schemas (bound by position for headerless text),
never with inference unless a job asks for it.
"""

from pyspark.sql import types as T

QUOTES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("prev_close", T.DoubleType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("last", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("vwap", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("turnover", T.DoubleType()),
    T.StructField("trades", T.DoubleType()),
    T.StructField("deliverable_volume", T.DoubleType()),
    T.StructField("pct_deliverable", T.DoubleType()),
])

# Column headers of the raw quote files and message payloads, in the order of
# QUOTES (the last one is spelled as the files spell it).
QUOTE_RAW_NAMES = [
    "Date", "Symbol", "Series", "Prev Close", "Open", "High", "Low", "Last",
    "Close", "VWAP", "Volume", "Turnover", "Trades", "Deliverable Volume",
    "%Deliverble",
]

SYMBOLS = T.StructType([
    T.StructField("company_name", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("isin_code", T.StringType()),
])

CASES = T.StructType([
    T.StructField("sno", T.LongType()),
    T.StructField("dates", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("cured", T.IntegerType()),
    T.StructField("deaths", T.IntegerType()),
    T.StructField("confirmed", T.IntegerType()),
])

TESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("dates", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("total_samples", T.IntegerType()),
    T.StructField("negative", T.IntegerType()),
    T.StructField("positive", T.IntegerType()),
])

TRIPS = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("pickup_longitude", T.DoubleType()),
    T.StructField("pickup_latitude", T.DoubleType()),
    T.StructField("RatecodeID", T.IntegerType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("dropoff_longitude", T.DoubleType()),
    T.StructField("dropoff_latitude", T.DoubleType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])

TRIP_AMOUNTS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount",
]

POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user", T.StructType([T.StructField("screen_name", T.StringType())])),
    T.StructField("full_text", T.StringType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("is_repost", T.BooleanType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

FLAT_POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

WEATHER_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("city_query", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# The fields of a weather API response body that the flat record uses.
WEATHER_BODY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("dt", T.LongType()),
    T.StructField("timezone", T.LongType()),
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("description", T.StringType()),
    ]))),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
    ])),
    T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType())])),
    T.StructField("sys", T.StructType([
        T.StructField("sunrise", T.LongType()),
        T.StructField("sunset", T.LongType()),
    ])),
])

QUOTE_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
])


def quote_payload_schema() -> T.StructType:
    """Quote message payload: the raw file headers as JSON fields, dates as text,
    volumes as decimals (a whole number may be written as 100.0)."""
    fields = []
    for raw, field in zip(QUOTE_RAW_NAMES, QUOTES.fields):
        dtype = {"Date": T.StringType(), "Volume": T.DecimalType(38, 10)}.get(raw, field.dataType)
        fields.append(T.StructField(raw, dtype))
    return T.StructType(fields)
