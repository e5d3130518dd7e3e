"""Landing the feed without redelivered messages, remembering only recent ones.

Each micro-batch judges its messages by those that came before: some arrive too late to be
trusted, some were delivered a short while ago, the others land. What a later batch needs to
know is one row per recent payload and the newest publication time so far. It is stored with
the batch, so a restart, or a batch that is tried again, goes on from the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import feed as FD
from strata.streaming.feed import LANDED_SCHEMA, FeedSource, read_feed

#: A remembered payload (its digest) with its newest publication time. Without a payload: the
#: newest time of all messages.
REMEMBERED = "payload_id string, newest_at timestamp_ntz, batch_id long"
_JUDGED = T.StructType([*LANDED_SCHEMA.fields, T.StructField("payload_id", T.StringType()), T.StructField("fate", T.StringType())])
#: Offsets that are put in order together.
STRETCH = 10_000


def _newest_before(messages: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``newest_before``: the newest publication time among all smaller offsets.

    Offsets are ordered within stretches, and each stretch takes the newest time of
    the earlier ones from a table with one row per stretch.
    """
    cut = messages.withColumn("_stretch", F.floor(F.col("msg_offset") / STRETCH))
    earlier = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = cut.groupBy("_stretch").agg(F.max("published_at").alias("_max")).select(
        "_stretch", F.max("_max").over(earlier).alias("_earlier"))
    before = known.where("payload_id IS NULL").agg(F.max("newest_at").alias("_known"))
    within = Window.partitionBy("_stretch").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    return (cut.join(stretches, "_stretch").join(F.broadcast(before))
            .withColumn("newest_before", F.greatest(F.max("published_at").over(within), "_earlier", "_known"))
            .drop("_stretch", "_earlier", "_known"))


def judge_messages(messages: DataFrame, known: DataFrame, late: dt.timedelta, remember: dt.timedelta) -> DataFrame:
    """Usable messages as quote rows, with ``payload_id`` and ``fate``: landed, redelivered or late.

    A message is late if it was published more than ``late`` before the newest one with a smaller
    offset. It is redelivered if an earlier one, not late either, has the same payload and
    was published at most ``remember`` before it. (No such one can be newer by more than ``late``.)
    """
    digest = messages.withColumn("msg_key", F.sha2("payload", 256))
    timed = _newest_before(FD.parse_messages(digest).withColumnRenamed("msg_key", "payload_id"), known)
    is_late = F.coalesce(F.col("published_at") < F.col("newest_before") - F.lit(late), F.lit(False))
    usable = timed.where("ok").withColumn("_late", is_late)
    same = Window.partitionBy("payload_id", "_late").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    seen = known.where("payload_id IS NOT NULL").select("payload_id", F.col("newest_at").alias("_seen"))
    again = F.greatest(F.max("published_at").over(same), "_seen") >= F.col("published_at") - F.lit(remember)
    fate = F.when(F.col("_late"), "late").when(again, "redelivered").otherwise("landed")
    return usable.join(seen, "payload_id", "left").select("payload_id", *FD.LANDED_COLUMNS, fate.alias("fate"))


def _last_known(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    known = spark.read.schema(REMEMBERED).parquet(f"{out}/remembered").where(F.col("batch_id") < batch_id)
    last = known.agg(F.max("batch_id")).first()[0]
    return known.where(F.col("batch_id") == last)


def start_recent_feed(spark: SparkSession, source: FeedSource, out: str, late: dt.timedelta = dt.timedelta(minutes=2),
                      remember: dt.timedelta = dt.timedelta(minutes=10), max_per_batch: int | None = None,
                      continuous: bool = False):
    """Start (or resume) landing each message once below ``out``; see :func:`judge_messages`.

    The source must deliver offsets in ascending order, as one topic partition does. A payload is
    forgotten once no message that isn't late can be its redelivery.
    """
    first = spark.sql("SELECT CAST(NULL AS STRING) AS payload_id, CAST(NULL AS TIMESTAMP_NTZ) AS newest_at")
    first.write.mode("ignore").parquet(f"{out}/remembered/batch_id=-1")

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = _last_known(spark, out, batch_id).drop("batch_id")
        path = f"{out}/messages/batch_id={batch_id}"
        judged = judge_messages(batch, known, late, remember)
        judged.write.mode("overwrite").partitionBy("fate").parquet(path)
        taken = read_messages(spark, path).where("fate <> 'late'").select("payload_id", F.col("published_at").alias("newest_at"))
        newest = batch.select(F.lit(None).cast("string").alias("payload_id"), F.col("published_at").alias("newest_at"))
        merged = known.unionByName(taken).unionByName(newest).groupBy("payload_id").agg(F.max("newest_at").alias("newest_at"))
        limit = merged.where("payload_id IS NULL").select((F.col("newest_at") - F.lit(late + remember)).alias("_limit"))
        kept = merged.join(F.broadcast(limit)).where("payload_id IS NULL OR newest_at >= _limit").drop("_limit")
        kept.write.mode("overwrite").parquet(f"{out}/remembered/batch_id={batch_id}")

    writer = (read_feed(spark, source, max_per_batch).writeStream.foreachBatch(land)
              .option("checkpointLocation", f"{out}/_checkpoints/recent"))
    return writer.start() if continuous else writer.trigger(availableNow=True).start()


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """All judged messages at ``path``, with their ``fate``."""
    return spark.read.schema(_JUDGED).parquet(path)


def run_recent_feed(spark: SparkSession, source: FeedSource, out: str, **limits) -> DataFrame:
    """Consume what has arrived and return the rows landed so far; ``fate`` in ``{out}/messages`` counts the rest."""
    start_recent_feed(spark, source, out, **limits).awaitTermination()
    return read_messages(spark, f"{out}/messages").where("fate = 'landed'").select(*FD.LANDED_COLUMNS)
