"""Post sources: the JSON post lake and the typed projection all post jobs use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions.times import post_time, utc_date
from marketpulse.sources.tables import COORDINATES_TYPE, USER_TYPE

# Fields of one post as it arrives from the post service, in JSON.
POST_JSON_SCHEMA = (
    "id bigint, created_at string, text string, lang string, favorite_count bigint, "
    f"retweet_count bigint, user {USER_TYPE}, coordinates {COORDINATES_TYPE}")

# The columns the post filters return.
POST_VIEW = ["id", "ts", "text", "lang", "favorite_count", "user_id"]


def scan_posts(spark: SparkSession, root: str, schema: str = POST_JSON_SCHEMA,
               line_end: str = "\n") -> DataFrame:
    """Read a lake of JSON posts, one to a line, filed under ``day_key=yyyyMMdd/`` folders.

    A lake written by the post stream ends its lines with ``streaming.jobs.MESSAGE_END``.

    Reading the root (not a glob) keeps ``day_key`` as a partition column, so a
    filter on it prunes whole folders.
    """
    return spark.read.schema(schema + ", day_key string").option("lineSep", line_end).json(root)


def flat_posts(posts: DataFrame) -> DataFrame:
    """Lake posts with author and point as plain columns; everything else as it was sent."""
    return posts.select(
        "day_key", "id", "created_at", "text", "lang", "favorite_count", "retweet_count",
        F.col("user.id").alias("user_id"), F.col("user.followers_count").alias("followers"),
        coordinate(F.col("coordinates"), 0).alias("lon"), coordinate(F.col("coordinates"), 1).alias("lat"))


def with_post_time(posts: DataFrame) -> DataFrame:
    return posts.withColumn("ts", post_time(F.col("created_at")))


def coordinate(posts_coordinates: Column, index: int) -> Column:
    """lon (0) or lat (1) of ``coordinates``; NULL when fewer than two numbers."""
    values = posts_coordinates.getField("coordinates")
    return F.when(F.size(values) >= 2, F.get(values, index))


def post_view(posts: DataFrame) -> DataFrame:
    """The six columns the post filters return."""
    return posts.select(
        "id", post_time(F.col("created_at")).alias("ts"), "text", "lang", "favorite_count",
        F.col("user.id").alias("user_id"))


def project_posts(posts: DataFrame) -> DataFrame:
    """Typed post columns: UTC time, minute and day, lower-cased text, author and point."""
    ts = post_time(F.col("created_at"))
    return posts.select(
        "id",
        ts.alias("ts"),
        F.date_trunc("minute", ts).alias("minute"),
        utc_date(ts).alias("day"),
        "text",
        F.lower("text").alias("main_text"),
        F.col("user.followers_count").alias("followers"),
        F.col("user.id").alias("user_id"),
        "lang",
        "favorite_count",
        coordinate(F.col("coordinates"), 0).alias("lon"),
        coordinate(F.col("coordinates"), 1).alias("lat"),
    )
