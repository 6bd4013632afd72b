"""Streaming jobs run to completion over the landed tables.

Each function reads a landed table as a file stream (new files are new
input), runs its streaming query with an ``availableNow`` trigger, and
returns the read-back of its sink.  In production the same queries run with
a processing-time trigger over the landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions.times import post_time, utc_date
from marketpulse.operators.entities import watch_list
from marketpulse.operators.sentiment import word_weight_sql
from marketpulse.plans.common import load
from marketpulse.plans.posts import BOXES, FOLLOWED_USERS, TRACK_PHRASES
from marketpulse.plans.prices import QUOTE_COLUMNS, stored_quotes_upsert
from marketpulse.session import fresh_dir
from marketpulse.sinks.writers import QUOTE_SCHEMA, SERIES_SCHEMA, read_output
from marketpulse.sources.posts import flat_posts
from marketpulse.sources.posts import scan_posts as read_posts
from marketpulse.sources.stream import keep_statuses
from marketpulse.sources.tables import stream_table
from marketpulse.streaming import jobs


def _run(query) -> None:
    query.awaitTermination()


def stream_posts_to_lake(spark: SparkSession, root: str, out: str | None = None,
                         messages_per_batch: int | None = None) -> DataFrame:
    """Files every post of the raw stream under its creation day, unchanged."""
    run = out or fresh_dir(spark, "stream_posts_to_lake")
    stream = stream_table(spark, root, "stream_messages", messages_per_batch)
    _run(jobs.stream_posts_to_lake(stream, f"{run}/lake", f"{run}/checkpoint"))
    return jobs.read_lake(spark, f"{run}/lake")


def scan_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed post rows read back from the raw JSON files of the lake that the post stream fills."""
    run = out or fresh_dir(spark, "scan_posts")
    stream_posts_to_lake(spark, root, run)
    return flat_posts(read_posts(spark, f"{run}/lake", line_end=jobs.MESSAGE_END))


def stream_filtered_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream posts matching the subscription, with creation time and body unchanged."""
    run = out or fresh_dir(spark, "stream_filtered_posts")
    stream = stream_table(spark, root, "stream_messages")
    _run(jobs.stream_filtered_posts(stream, f"{run}/posts", f"{run}/checkpoint",
                                    track=TRACK_PHRASES, langs=["en"], follow=FOLLOWED_USERS,
                                    boxes=BOXES))
    schema = "msg_no bigint, id bigint, event_ts timestamp, body string"
    return read_output(spark, f"{run}/posts", schema)


def stream_latest_quotes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Latest poll per ticker and update time, with a 10-minute watermark on state."""
    run = out or fresh_dir(spark, "stream_latest_quotes")
    stream = stream_table(spark, root, "quote_pages")
    _run(jobs.stream_latest_quotes(stream, f"{run}/updates", f"{run}/checkpoint"))
    schema = "ts timestamp, last_price decimal(18,4), day_volume bigint, seq bigint, symbol string, day date"
    return read_output(spark, f"{run}/updates", schema).select("symbol", "ts", "last_price", "day_volume", "seq")


def stream_upsert_quotes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upserts streamed quotes into a table partitioned by ticker and day."""
    run = out or fresh_dir(spark, "stream_upsert_quotes")
    table = f"{run}/quotes"
    stream = stream_table(spark, root, "quote_pages")
    query = (stream.writeStream
             .foreachBatch(lambda batch, batch_id: stored_quotes_upsert(batch, table, batch_id))
             .option("checkpointLocation", f"{run}/checkpoint")
             .trigger(availableNow=True).start())
    _run(query)
    return read_output(spark, table, QUOTE_SCHEMA).select(*QUOTE_COLUMNS)


def stream_upsert_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upserts streamed posts into a stored post table by id; the newest delivery wins.

    The table is partitioned by the UTC day a post was created (NULL when its
    time does not parse).  A post keeps its creation time across deliveries,
    so each id lives in one partition, and a batch of mostly recent posts
    rewrites only the recent days.
    """
    run = out or fresh_dir(spark, "stream_upsert_posts")
    table = f"{run}/posts"
    stream = stream_table(spark, root, "stream_messages")
    posts = keep_statuses(stream).select(
        "msg_no", "id", "created_at",
        F.try_variant_get("v", "$.text", "string").alias("text"),
        F.try_variant_get("v", "$.favorite_count", "bigint").alias("favorite_count"),
        F.try_variant_get("v", "$.user.followers_count", "bigint").alias("followers"),
        utc_date(post_time(F.col("created_at"))).alias("created_day"))
    _run(jobs.stream_upsert(posts, table, f"{run}/checkpoint", ["id"], ["msg_no"],
                            ["created_day"]))
    schema = ("id bigint, msg_no bigint, created_at string, text string, favorite_count bigint, "
              "followers bigint, created_day date")
    return read_output(spark, table, schema).select(
        "id", "msg_no", "created_at", "text", "favorite_count", "followers")


def stream_minute_sentiment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The per-company minute series computed continuously from the raw post stream."""
    run = out or fresh_dir(spark, "stream_minute_sentiment")
    pairs = watch_list(load(spark, root, "entities"))
    weight_sql = word_weight_sql(load(spark, root, "lexicon"))
    stream = stream_table(spark, root, "stream_messages")
    _run(jobs.stream_minute_sentiment(stream, pairs, weight_sql, f"{run}/updates",
                                      f"{run}/checkpoint"))
    return read_output(spark, f"{run}/updates", SERIES_SCHEMA).select("entity", "day", "minute", "avg_net_sentiment")

