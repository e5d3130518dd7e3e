"""Fetched timeline posts to flat records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import schemas

FLAT_COLUMNS = ["id", "user", "text", "favorite_count", "retweet_count", "created_at"]
VERSION_COLUMNS = ["id", "user", "full_text", "favorite_count", "retweet_count", "created_at", "is_repost",
                   "fetched_at"]


def parse_posts(raw: DataFrame, payload: str = "payload") -> DataFrame:
    """Post records delivered as JSON text, parsed with the declared post
    schema (a malformed record gives NULL fields)."""
    return raw.select(F.from_json(payload, schemas.POSTS).alias("_p")).select("_p.*")


#: A post as the timeline service returns it. Only reposts have ``retweeted_status``.
TIMELINE_POST = """array<struct<id: bigint, user: struct<screen_name: string>, full_text: string, favorite_count: bigint,
    retweet_count: bigint, created_at: string, retweeted_status: struct<id: bigint>>>"""
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"
SERVICE_TIME = r"^\w{3} (\w{3}) (\d{2}) (\d{2}):(\d{2}):(\d{2}) ([+-]\d{2})(\d{2}) (\d{4})$"


def service_time(text: Column) -> Column:
    """Times such as ``Sat Mar 09 08:05:03 +0000 2019`` as UTC wall-clock times.

    Text of any other form gives NULL. The session's time zone plays no part.
    """
    part = lambda i: F.regexp_extract(text, SERVICE_TIME, i)
    number = lambda i: part(i).try_cast("int")
    month = F.floor((F.instr(F.lit(MONTHS), part(1)) + 2) / 3).cast("int")
    local = F.try_make_timestamp_ntz(number(8), month, number(2), number(3), number(4), number(5).cast("decimal(8,6)"))
    minutes = F.when(part(6).startswith("-"), -number(7)).otherwise(number(7))
    return F.when(F.regexp_like(text, F.lit(SERVICE_TIME)),
                  local - F.make_dt_interval(F.lit(0), F.coalesce(number(6), F.lit(0)), F.coalesce(minutes, F.lit(0))))


def answered(status: Column, body: Column) -> Column:
    """Whether a timeline response is a success that holds a JSON array."""
    posts = F.from_json(body, TIMELINE_POST)
    return F.coalesce((status == 200) & F.regexp_like(body, F.lit(r"^\s*\[")) & posts.isNotNull(), F.lit(False))


def parse_timelines(responses: DataFrame) -> DataFrame:
    """The posts of timeline responses, in the stored layout of posts.

    ``responses`` has ``status``, ``body`` and ``fetched_at``. A failed response gives no
    row (see :func:`failed_timelines`). ``is_repost`` says whether the service sent the
    reposted original with the post.
    """
    post = F.explode(F.from_json("body", TIMELINE_POST)).alias("p")
    posts = responses.where(answered(F.col("status"), F.col("body"))).select(post, "fetched_at").where("p IS NOT NULL")
    return posts.select(
        "p.id", "p.user", "p.full_text", "p.favorite_count", "p.retweet_count",
        service_time(F.col("p.created_at")).alias("created_at"),
        F.col("p.retweeted_status").isNotNull().alias("is_repost"), "fetched_at")


def failed_timelines(responses: DataFrame) -> DataFrame:
    """The responses that hold no timeline, whole, to be looked into or fetched again."""
    return responses.where(~answered(F.col("status"), F.col("body")))


def flatten_posts(posts: DataFrame) -> DataFrame:
    """Author (NULL when the user is NULL), full text unchanged, counts and
    creation time; one row per input row."""
    return posts.select(
        "id", F.col("user.screen_name").alias("user"), F.col("full_text").alias("text"),
        "favorite_count", "retweet_count", "created_at",
    )


def latest_versions(posts: DataFrame) -> DataFrame:
    """One row per post id: the latest fetch, then the larger favorite and
    repost counts. A partial aggregate on the id, so repeated fetches are
    collapsed on each executor before the shuffle."""
    rest = ["user", "full_text", "created_at", "is_repost"]
    best = (
        posts.withColumn("user", F.col("user.screen_name"))
        .groupBy("id")
        .agg(F.max(F.struct("fetched_at", "favorite_count", "retweet_count", *rest)).alias("_b"))
    )
    return best.select("id", *[F.col(f"_b.{c}").alias(c) for c in VERSION_COLUMNS if c != "id"]).select(
        *VERSION_COLUMNS
    )


def user_stats(versions: DataFrame) -> DataFrame:
    """Per author: posts, reposts, total favorites and the posting span."""
    return (
        versions.where(F.col("user").isNotNull())
        .groupBy("user")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(F.col("is_repost")).alias("reposts"),
            F.sum("favorite_count").alias("favorites"),
            F.min("created_at").alias("first_post_at"),
            F.max("created_at").alias("last_post_at"),
        )
    )


def latest_posts(versions: DataFrame, n: int = 200, include_reposts: bool = False) -> DataFrame:
    """Each author's ``n`` newest posts (ties: larger id), reposts dropped first.

    ``row_number() <= n`` lets Spark keep at most ``n`` rows per author in each
    task before the shuffle (a partial window group limit), so a prolific
    author does not send all posts to one task.
    """
    rows = versions.where(F.col("user").isNotNull())
    if not include_reposts:
        rows = rows.where(~F.col("is_repost"))
    w = Window.partitionBy("user").orderBy(F.desc("created_at"), F.desc("id"))
    return (
        rows.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= n)
        .select("id", "user", F.col("full_text").alias("text"), "favorite_count", "retweet_count", "created_at")
    )


def engagement_growth(posts: DataFrame) -> DataFrame:
    """Per post fetched at more than one time: favorite and repost counts at
    the first and the latest fetch, and their change.

    Earliest and latest fetch come from ``min``/``max`` of structs led by the
    fetch time (the larger counts break a tie), so the work is one partial
    aggregation per post id.
    """
    first = F.min(F.struct("fetched_at", F.col("favorite_count"), F.col("retweet_count")))
    last = F.max(F.struct("fetched_at", F.col("favorite_count"), F.col("retweet_count")))
    return (
        posts.groupBy("id")
        .agg(first.alias("_a"), last.alias("_b"), F.countDistinct("fetched_at").alias("_fetches"))
        .where(F.col("_fetches") > 1)
        .select(
            "id",
            F.col("_fetches").alias("fetches"),
            F.col("_a.fetched_at").alias("first_fetched_at"),
            F.col("_b.fetched_at").alias("last_fetched_at"),
            (F.col("_b.favorite_count") - F.col("_a.favorite_count")).alias("favorites_gained"),
            (F.col("_b.retweet_count") - F.col("_a.retweet_count")).alias("reposts_gained"),
        )
    )
