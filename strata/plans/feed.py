"""Market feed jobs over the consumed quote messages.

The stored message table stands for the topic: it is read as a stream of
files from its folder, so every job here runs the same streaming code that
consumes a Kafka topic in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import feed as FD
from strata.session import run_folder, unique_name
from strata.sources.files import read_table
from strata.streaming import feed as SF

MESSAGES = "quote_messages"


def message_folder(root: str) -> SF.FeedSource:
    """The message table, one file or a folder of them, as a file feed."""
    # A stream takes a plain path for a folder; a pattern, here of the one name, also finds a single file.
    return SF.FeedSource(fmt="parquet", path=f"{root}/{MESSAGES}[.]parquet")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MESSAGES, schemas.QUOTE_MESSAGES)


def consume_quote_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message as a typed row, with ``ok`` marking the usable ones."""
    return FD.parse_messages(_messages(spark, root))


def market_feed(spark: SparkSession, root: str) -> DataFrame:
    """The feed landed and registered as a catalog table; returns the table."""
    return SF.run_market_feed(spark, message_folder(root), run_folder(spark, "market_feed"),
                              table=unique_name("quotes_landed"))


def stream_dedupe_redelivered(spark: SparkSession, root: str) -> DataFrame:
    """Each quote day landed once from the feed."""
    return SF.run_deduped_feed(spark, message_folder(root), run_folder(spark, "stream_dedupe_redelivered"))


def landed_feed_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """The price summary over the de-duplicated quote days of the feed."""
    return FD.feed_price_summary(stream_dedupe_redelivered(spark, root))


def stream_symbol_running_stats(spark: SparkSession, root: str) -> DataFrame:
    """Running per-symbol message counts and price extremes over the feed."""
    return SF.run_symbol_stats(spark, message_folder(root), run_folder(spark, "stream_symbol_running_stats"))


def feed_minute_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Messages per minute of publication time, as a streaming aggregate."""
    return SF.run_minute_throughput(spark, message_folder(root), run_folder(spark, "feed_minute_throughput"))


def publish_quote_messages(spark: SparkSession, root: str, messages_per_file: int = 1_000_000) -> DataFrame:
    """Every quote row published as a keyed JSON message to a file topic;
    returns the published messages read back."""
    path = run_folder(spark, "publish_quote_messages")
    SF.publish_rows(FD.to_messages(read_table(spark, root, "quotes", schemas.QUOTES)), "parquet", path,
                    messages_per_file=messages_per_file)
    return spark.read.parquet(path)


def replay_quote_feed(spark: SparkSession, root: str) -> DataFrame:
    """Publish every quote row as a feed message, consume the messages and
    return the landed table's quotes, one for each row published."""
    out = run_folder(spark, "replay_quote_feed")
    quotes = read_table(spark, root, "quotes", schemas.QUOTES)
    SF.publish_rows(FD.to_messages(quotes, raw_names=True), "parquet", f"{out}/published")
    published = spark.read.schema("key string, value string").parquet(f"{out}/published")
    published.select(
        F.monotonically_increasing_id().alias("msg_offset"), F.col("key").alias("msg_key"),
        F.col("value").alias("payload"), F.current_timestamp().cast("timestamp_ntz").alias("published_at"),
    ).write.parquet(f"{out}/topic")
    landed = SF.run_market_feed(spark, SF.FeedSource(fmt="parquet", path=f"{out}/topic"), f"{out}/feed",
                                table=unique_name("quotes_replayed"))
    return landed.select(*FD.QUOTE_COLUMNS)


def feed_quarantine_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Messages refused by the feed, with the reason each was refused."""
    return FD.quarantine_reasons(_messages(spark, root))
