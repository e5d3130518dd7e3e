"""Exact duplicate documents by progressive refinement.

Texts can only be equal if their lengths are, and then only if their beginnings
are. The first pass reads lengths and beginnings and marks those that occur more
than once. The second pass hashes the full content of the marked texts only and
groups them by it. The marks are bitmaps that grow with the number of repeated
beginnings and reach every task without a shuffle of texts; two unlike texts that
share a mark cost one more hash and change nothing in the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import saved

#: Characters of a text that its first hash covers.
HEAD_CHARS = 256
#: Lengths are told apart up to this number, and then start again.
LENGTH_MARKS = 1 << 16
#: Bits for each repeated beginning, so that one in sixteen other texts is hashed in vain.
MARK_BITS = 16
#: All bitmaps together have this many bits at most (256 MB), as every executor holds them.
#: With over 134 million repeated beginnings, more texts are hashed in vain.
MOST_BITS = 1 << 31


def normalise_space(text: Column) -> Column:
    """Each run of ASCII white space as one space; NULL as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _marks(heads: DataFrame) -> tuple[DataFrame, int]:
    """``_block, _bits``: bitmaps of the distinct 64-bit numbers ``_head``, and their bits in all."""
    wanted = max(heads.count() * MARK_BITS, 1 << 15)
    bits = min(1 << (wanted - 1).bit_length(), MOST_BITS)
    bit = F.pmod("_head", F.lit(bits))
    return heads.groupBy(F.bitmap_bucket_number(bit).alias("_block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits")), bits


def _is_marked(bitmap: Column, bit: Column) -> Column:
    """Whether a bit is set in its bitmap; false without a bitmap."""
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))


def marked_rows(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose 64-bit number ``key`` is also in ``wanted``, and about one in sixteen of the others.

    Rows are not shuffled for it, so a join with ``wanted`` that follows moves few of them.
    ``wanted`` holds each number once.
    """
    marks, bits = _marks(wanted.select(F.col(key).alias("_head")))
    bit = F.pmod(key, F.lit(bits))
    near = rows.withColumn("_block", F.bitmap_bucket_number(bit)).join(F.broadcast(saved(marks, "marks")), "_block")
    return near.filter(_is_marked(F.col("_bits"), bit)).select(*rows.columns)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: ``key, *carry, keep_id, group_size, kept``.

    Texts are equal if they are the same after ``normalise_space``; NULL equals
    the empty text. Of equal texts the row with the smallest key stays. Rows that
    repeat both key and text count in ``group_size`` and are all marked as kept.
    A row with a NULL key stays only if no equal text has a key. A group of any
    size is counted before the shuffle. An empty table gives an empty result.
    """
    body = normalise_space(F.col(text))
    rows = docs.select(
        F.col(key).alias("_key"), *carry, body.alias("_body"),
        F.pmod(F.length(body), F.lit(LENGTH_MARKS)).alias("_length"),
        F.xxhash64(F.length(body), F.substring(body, 1, HEAD_CHARS)).alias("_head"),
    )
    heads = saved(rows.groupBy("_length", "_head").count(), "copy-heads")
    lengths = heads.groupBy("_length").agg(F.sum("count").alias("n")).filter("n > 1").select("_length")
    repeated = heads.join(F.broadcast(lengths), "_length", "left_semi").filter("count > 1").select("_head")
    marks, bits = _marks(repeated)
    marks = saved(marks, "copy-marks")
    bit = F.pmod("_head", F.lit(bits))
    hashed = rows.withColumn("_block", F.bitmap_bucket_number(bit)).join(F.broadcast(marks), "_block", "left").select(
        "_key", *carry, F.when(_is_marked(F.col("_bits"), bit), F.sha2("_body", 256)).alias("_full"))
    groups = (
        hashed.filter("_full IS NOT NULL").groupBy("_full")
        .agg(F.min("_key").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    # From files, the groups are a plain side of the join, which can then split a large group's rows.
    groups = saved(groups, "copy-groups")
    keep = F.when(F.col("group_size").isNull(), F.col("_key")).otherwise(F.col("keep_id"))
    return hashed.join(groups, "_full", "left").select(
        F.col("_key").alias(key), *carry, keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("_key").eqNullSafe(keep).alias("kept"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, with the digest of its normalised text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    digest = F.sha2(normalise_space(F.col("text")), 256)
    found = exact_duplicates(docs.select("doc_id", "text", digest.alias("text_sha256")), carry=("text_sha256",))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
