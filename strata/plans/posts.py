"""Post jobs: fetched timelines to flat records and a CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import posts as PO
from strata.operators.changes import table_changes
from strata.session import run_folder
from strata.sources.files import read_csv_text, read_table, write_csv_report

POSTS_PER_AUTHOR = 200


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts", schemas.POSTS)


def run_post_etl(spark: SparkSession, posts: DataFrame, out: str, n: int = POSTS_PER_AUTHOR) -> DataFrame:
    """Each author's ``n`` newest original posts, latest version of each,
    written once as one headed CSV folder whose text survives a read back.
    Returns the rows read back from the CSV."""
    kept = PO.latest_posts(PO.latest_versions(posts), n)
    write_csv_report(kept, out, text=True)
    return read_csv_text(spark, out, schemas.FLAT_POSTS)


def post_etl(spark: SparkSession, root: str) -> DataFrame:
    """The post export job over the fetched posts, into a fresh folder."""
    return run_post_etl(spark, _posts(spark, root), run_folder(spark, "post_etl"))


def export_changes(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Posts added, removed or changed between two stored exports of :func:`run_post_etl`."""
    old, new = (read_csv_text(spark, path, schemas.FLAT_POSTS) for path in (before, after))
    return table_changes(old, new, ["id"])


def flatten_posts(spark: SparkSession, root: str) -> DataFrame:
    """Raw posts as flat rows of author, text, counts and creation time."""
    return PO.flatten_posts(_posts(spark, root))


def latest_post_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each post's latest fetched version."""
    return PO.latest_versions(_posts(spark, root))


def user_post_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per author statistics over the latest version of each post."""
    return PO.user_stats(PO.latest_versions(_posts(spark, root)))


def post_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Flat posts written as headed CSV and read back unchanged."""
    path = run_folder(spark, "post_csv_round_trip")
    write_csv_report(PO.flatten_posts(_posts(spark, root)), path, text=True)
    return read_csv_text(spark, path, schemas.FLAT_POSTS)


# ---------------------------------------------------------------- equivalent SQL

FLATTEN_POSTS_SQL = """
SELECT id, "user".screen_name AS "user", full_text AS text, favorite_count, retweet_count, created_at FROM posts
"""
POST_CSV_ROUND_TRIP_SQL = FLATTEN_POSTS_SQL
_DUCK_VERSIONS = """
WITH v AS (SELECT id, "user".screen_name AS "user", full_text, favorite_count, retweet_count, created_at,
                  is_repost, fetched_at
           FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, favorite_count DESC,
                                                              retweet_count DESC) AS rn FROM posts)
           WHERE rn = 1)
"""
LATEST_POST_VERSIONS_SQL = _DUCK_VERSIONS + "SELECT * FROM v"
USER_POST_STATS_SQL = _DUCK_VERSIONS + """
SELECT "user", count(*) AS posts, count(*) FILTER (WHERE is_repost) AS reposts,
       sum(favorite_count)::BIGINT AS favorites, min(created_at) AS first_post_at, max(created_at) AS last_post_at
FROM v WHERE "user" IS NOT NULL GROUP BY "user"
"""
POST_ETL_SQL = _DUCK_VERSIONS + """
SELECT id, "user", full_text AS text, favorite_count, retweet_count, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY created_at DESC, id DESC) AS r
      FROM v WHERE is_repost = false AND "user" IS NOT NULL)
WHERE r <= 200
"""


def post_engagement_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per post fetched more than once: the change of favorite and repost
    counts between its first and latest fetch."""
    return PO.engagement_growth(_posts(spark, root))


POST_ENGAGEMENT_GROWTH_SQL = """
WITH f AS (SELECT id, fetched_at, favorite_count, retweet_count,
                  row_number() OVER (PARTITION BY id ORDER BY fetched_at, favorite_count, retweet_count) AS a,
                  row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, favorite_count DESC,
                                                  retweet_count DESC) AS b
           FROM posts),
n AS (SELECT id, count(DISTINCT fetched_at) AS fetches FROM posts GROUP BY id HAVING count(DISTINCT fetched_at) > 1)
SELECT n.id, n.fetches, x.fetched_at AS first_fetched_at, y.fetched_at AS last_fetched_at,
       y.favorite_count - x.favorite_count AS favorites_gained, y.retweet_count - x.retweet_count AS reposts_gained
FROM n JOIN f x ON x.id = n.id AND x.a = 1 JOIN f y ON y.id = n.id AND y.b = 1
"""


def fetch_timelines(spark: SparkSession, authors: DataFrame, url_template: str, transport, fetched_at,
                    out: str, max_attempts: int = 3) -> DataFrame:
    """Call the posts API once per author (``screen_name``) and load what it returns.

    The responses are stored below ``out`` before anything reads them, so no author is
    called twice. Returns the posts, as :func:`load_timelines` does.
    """
    from strata.sources.http import fetch_json, templated_urls

    requests = authors.select("screen_name").distinct().withColumn(
        "url", templated_urls(authors, url_template, "{user}", "screen_name")
    )
    fetched = fetch_json(requests, transport, max_attempts=max_attempts, keep=["screen_name"])
    stamp = F.lit(fetched_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("fetched_at")
    fetched.select("*", stamp).write.parquet(f"{out}/responses")
    return load_timelines(spark.read.parquet(f"{out}/responses"), out)


def load_timelines(responses: DataFrame, out: str) -> DataFrame:
    """Store the posts of raw timeline responses, and apart from them the responses that failed.

    ``{out}/posts`` holds posts in the layout that the post jobs read; ``{out}/failed``
    holds each failed response with its status. Returns the stored posts.
    """
    PO.failed_timelines(responses).write.mode("overwrite").parquet(f"{out}/failed")
    PO.parse_timelines(responses).write.mode("overwrite").parquet(f"{out}/posts")
    return responses.sparkSession.read.schema(schemas.POSTS).parquet(f"{out}/posts")
