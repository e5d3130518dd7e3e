"""Mix sources to target weights without sorting documents.

Every document has a fixed 60-bit hash. A source that should contribute 1.3
times its size takes every document once, and once more those whose hash lies
below a threshold. Thresholds come from histograms: sizes are summed by source
and hash bucket, the bucket in which the budget runs out is found, and only that
bucket is divided again, until it holds a single document. A larger budget has a
larger threshold, so the documents of a small mix are part of every larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import saved
from strata.session import run_folder

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Each refinement divides the open hash range into this many buckets.
BUCKET_BITS = 12
HASH_BITS = 60


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources take the weights in turn, in code-point order with NULL last, and
    share ``share`` times the total size. A target stops at ``max_epochs`` times
    its source's size; the excess goes to the other sources by weight. So every
    target is the smaller of its cap and ``level * weight``, and the level follows
    from running sums over the sources in the order in which they fill up.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sources = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    sources = sources.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = sources.withColumn("level", left / open_weight)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(F.col("cap"), F.coalesce(level * F.col("weight"), F.col("cap")))
    return sources.select("source", "source_size", target.alias("target"))


def mix_thresholds(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """One row per source: ``source, source_size, target, whole, cut``.

    ``sized`` has ``source``, ``size`` and ``point`` (see ``with_points``). A
    document is taken ``whole`` times, and once more if its point is below ``cut``.
    The document at the boundary is taken if that brings the source nearer to its
    target, so a source misses its target by half a document at most.

    Cuts are kept in files, whose size Spark knows: as long as the sources are few
    enough, joins with them leave the documents where they are.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    cuts = targets.withColumn("whole", whole.cast("long")).select(
        "*",
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("need"),
        F.lit(0).cast("long").alias("cut"),
    ).withColumn("open", F.col("need") > 0)
    cuts = saved(cuts, "mix-cuts")
    for bits in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        cuts = saved(_refine(sized, cuts, bits), "mix-cuts")
        if not cuts.filter("open").take(1):
            break
    return cuts.select("source", "source_size", "target", "whole", "cut")


def _refine(sized: DataFrame, cuts: DataFrame, bits: int) -> DataFrame:
    """Move each open source's cut to the boundary bucket of width ``2**bits``.

    Once that bucket holds one document (or documents with one common hash), the
    cut closes before or after it.
    """
    bounds = cuts.filter("open").select(F.col("source").alias("s"), "cut", "need")
    inside = F.shiftright("point", bits + BUCKET_BITS) == F.shiftright("cut", bits + BUCKET_BITS)
    histogram = (
        sized.join(bounds, F.col("source").eqNullSafe(F.col("s")) & inside)
        .groupBy("s", "need", F.shiftright("point", bits).alias("bucket"))
        .agg(F.sum("size").alias("size"), F.min("point").alias("low"), F.max("point").alias("high"))
    )
    running = Window.partitionBy("s").orderBy("bucket")
    crossing = (
        histogram.withColumn("upto", F.sum("size").over(running))
        .withColumn("rest", F.col("need") - F.col("upto") + F.col("size"))
        .filter("upto >= need")
        .groupBy("s").agg(F.min_by(F.struct("bucket", "rest", "size", "low", "high"), "bucket").alias("b"))
    )
    single = F.col("b.low") == F.col("b.high")
    taken = single & (F.col("b.rest") * 2 > F.col("b.size"))
    found = F.col("b").isNotNull()
    start = F.shiftleft(F.col("b.bucket"), bits)
    # A budget that rounding leaves above the sum of all documents takes them all.
    end = F.when(F.col("need") > 0, F.lit(1 << HASH_BITS)).otherwise(F.col("cut"))
    moved = F.when(~F.col("open"), F.col("cut")).when(~found, end).when(taken, F.col("b.high") + 1) \
        .when(single, F.col("b.low")).otherwise(start)
    return cuts.join(crossing, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", "whole",
        F.when(F.col("open") & found, F.col("b.rest")).otherwise(F.col("need")).alias("need"),
        moved.alias("cut"),
        (F.col("open") & found & ~single).alias("open"),
    )


def with_points(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``size`` (words) and ``point`` (a fixed hash in 0 to 2**60 - 1).

    The hash is that of key and size, and of the text too where the key is NULL.
    """
    sized = docs.withColumn("size", word_count(F.col(text)))
    unnamed = F.when(F.col(key).isNull(), F.col(text))
    return sized.withColumn("point", F.shiftrightunsigned(F.xxhash64(key, "size", unnamed), 64 - HASH_BITS))


def take_mix(sized: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (times the mix takes a row)."""
    cuts = thresholds.select(F.col("source").alias("_source"), "source_size", "target", "whole", "cut")
    return (
        sized.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("copies", F.col("whole") + (F.col("point") < F.col("cut")).cast("long"))
        .drop("_source", "whole", "cut")
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                  max_epochs: float = 2.0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it.

    Needs ``doc_id``, ``text`` and ``source``; other columns pass through. NULL
    sources form one source of their own. NULL and empty texts have size 0 and
    follow the same thresholds. Rows that repeat a doc_id and have the same size share
    their hash, so the mix takes all of them or none; those without a doc_id do so if
    their texts are equal. An empty table gives an empty mix.
    """
    spark = docs.sparkSession
    columns = docs.columns
    sizes = run_folder(spark, "mix-sizes")
    with_points(docs.select("doc_id", "source", "text")).drop("text").write.parquet(sizes)
    thresholds = mix_thresholds(spark.read.parquet(sizes), weights, share, max_epochs)
    kept = docs.select(F.struct(*columns).alias("row"), "doc_id", "source", "text")
    taken = take_mix(with_points(kept), thresholds).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Returns ``doc_id, size, source_size, target, taken`` for every document.
    """
    sizes = run_folder(spark, "mix-sizes")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    with_points(docs).drop("text").write.parquet(sizes)
    sized = spark.read.parquet(sizes)
    return take_mix(sized, mix_thresholds(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
