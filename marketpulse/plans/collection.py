"""Post collection jobs: search pages, post archives and the raw post stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions.times import post_time, utc_date
from marketpulse.operators import aggregates
from marketpulse.operators.merge import concat_frames, latest_by_key, merge_keep_incoming
from marketpulse.plans.common import load
from marketpulse.session import fresh_dir
from marketpulse.sinks.writers import POST_TABLE_SCHEMA, balanced, read_output, write_post_archive, write_table
from marketpulse.sources import search as search_src
from marketpulse.sources import stream as stream_src

ARCHIVE_SCHEMA = ("id bigint, favorite_count bigint, text string, source string, "
                  "keyword string, since date, until date")


def flag_bad_search_pages(spark: SparkSession, root: str) -> DataFrame:
    """Flags each landed search page: malformed, missing its posts array, or usable (NULL)."""
    return search_src.flag_bad_search_pages(load(spark, root, "search_pages"))


def unnest_search_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every post of every usable search page, with its page and 0-based position."""
    return search_src.unnest_search_pages(load(spark, root, "search_pages"))


def parse_post_archives(spark: SparkSession, root: str) -> DataFrame:
    """One row per archive file and post id; of repeated keys the one written last wins."""
    return search_src.parse_post_archives(load(spark, root, "post_archives"))


def page_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts of usable pages with their page's keyword, date range and fetch time."""
    pages = load(spark, root, "search_pages")
    return search_src.unnest_search_pages(pages, keep=["keyword", "since", "until", "fetched_at"])


def merge_posts_keep_incoming(spark: SparkSession, root: str) -> DataFrame:
    """Archive posts merged with search-page posts by id; the incoming copy wins."""
    archived = search_src.parse_post_archives(load(spark, root, "post_archives"))
    stored = latest_by_key(archived, ["id"], ["file_name"]).select(
        "id", "favorite_count", "text", F.lit("stored").alias("source"))
    incoming = latest_by_key(page_posts(spark, root), ["id"], ["fetched_at", "page_id", "position"])
    incoming = incoming.select("id", "favorite_count", "text", F.lit("incoming").alias("source"))
    return merge_keep_incoming(stored, incoming, ["id"])


def collected_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every copy of every post that has an id, from the lake, the stream, searches and archives.

    ``seen_at`` tells when the copy was collected; archives don't know.
    """
    fields = ["id", "created_at", "text", "favorite_count", "user_id", "followers"]
    lake = load(spark, root, "tweets").withColumns({
        "user_id": F.col("user.id"), "followers": F.col("user.followers_count"), "seen_at": F.col("ingested_at")})
    stream = stream_src.keep_statuses(load(spark, root, "stream_messages")).withColumns({
        "text": F.try_variant_get("v", "$.text", "string"),
        "favorite_count": F.try_variant_get("v", "$.favorite_count", "bigint"),
        "user_id": F.try_variant_get("v", "$.user.id", "bigint"),
        "followers": F.try_variant_get("v", "$.user.followers_count", "bigint"), "seen_at": F.col("received_at")})
    search = page_posts(spark, root).withColumn("seen_at", F.col("fetched_at"))
    archive = parse_post_archives(spark, root).withColumn("seen_at", F.lit(None).cast("timestamp"))
    routes = {"lake": lake, "stream": stream, "search": search, "archive": archive}
    return concat_frames(*[copies.select(*fields, F.lit(source).alias("source"), "seen_at")
                           for source, copies in routes.items()]).where("id is not null")


def unify_collected_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One current copy of every collected post, whatever route it came by, written by creation day.

    The copy seen last wins as a whole, ties by its other fields.  They are all
    in the order, so the greatest row is the answer and is combined before the shuffle.
    """
    out = out or fresh_dir(spark, "unify_collected_posts")
    order = ["seen_at", "favorite_count", "followers", "text", "created_at", "user_id", "source"]
    latest = collected_copies(spark, root).groupBy("id").agg(F.max(F.struct(*order)).alias("copy")).select("id", "copy.*")
    write_table(latest.withColumn("day", utc_date(post_time(F.col("created_at")))), out, ["day"], balanced)
    return read_output(spark, out, POST_TABLE_SCHEMA).select(
        "id", "day", "created_at", "text", "favorite_count", "user_id", "followers", "source", "seen_at")


ARCHIVE_NAME = r"(?:^|/)([^/]+)-st-(\d{4}-\d{2}-\d{2})-ed-(\d{4}-\d{2}-\d{2})\.json$"


def archive_groups(archived: DataFrame) -> DataFrame:
    """Adds what the file name says of the search: its keyword, blanks written as ``_``, and dates."""
    name = F.col("file_name")
    return archived.select(
        "*",
        F.regexp_extract(name, ARCHIVE_NAME, 1).alias("keyword_in_name"),
        F.to_date(F.regexp_extract(name, ARCHIVE_NAME, 2)).alias("since"),
        F.to_date(F.regexp_extract(name, ARCHIVE_NAME, 3)).alias("until"))


def search_pages_to_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merges search-page posts into per-search archives; the newest copy wins.

    Groups are (keyword, since, until) of the pages.  Incoming posts must be
    created inside [since, until).  Archives are rewritten per group with a
    dynamic partition overwrite, so rerunning with the same input changes
    nothing and other groups keep their files.
    """
    out = out or fresh_dir(spark, "search_pages_to_archive")
    group = ["keyword", "since", "until"]
    posts = page_posts(spark, root)
    day = utc_date(post_time(F.col("created_at")))
    posts = posts.where((day >= F.col("since")) & (day < F.col("until")))
    incoming = latest_by_key(posts, [*group, "id"], ["fetched_at", "page_id", "position"])
    incoming = incoming.select(*group, "id", "favorite_count", "text",
                               F.lit("incoming").alias("source"))
    groups = load(spark, root, "search_pages").select(*group).distinct()
    archived = archive_groups(search_src.parse_post_archives(load(spark, root, "post_archives")))
    named = groups.withColumn("keyword_in_name", F.translate("keyword", " ", "_"))
    archived = archived.join(named, ["keyword_in_name", "since", "until"])
    stored = latest_by_key(archived, [*group, "id"], ["file_name"]).select(
        *group, "id", "favorite_count", "text", F.lit("stored").alias("source"))
    merged = merge_keep_incoming(stored, incoming, [*group, "id"])
    write_post_archive(merged, out)
    return spark.read.schema(ARCHIVE_SCHEMA).option("timeZone", "UTC").json(out).select(
        *group, "id", "favorite_count", "text", "source")


def top_posts_by_favorites(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Per search keyword, the k most favourited distinct posts its pages returned."""
    return aggregates.top_posts(page_posts(spark, root), "keyword", k)


def collection_progress(spark: SparkSession, root: str) -> DataFrame:
    """Page size and running count of distinct posts per search request; failed pages flagged."""
    pages = load(spark, root, "search_pages")
    flags = search_src.flag_bad_search_pages(pages)
    return aggregates.collection_progress(pages, flags, search_src.unnest_search_pages(pages))


def keep_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Post messages of the raw stream, bodies unchanged; notices and broken bodies dropped."""
    return stream_src.keep_statuses(load(spark, root, "stream_messages")).select(
        "msg_no", "id", "created_at", "body")


def classify_stream_messages(spark: SparkSession, root: str) -> DataFrame:
    """Kind of every raw stream message: status, a notice kind, unknown or malformed."""
    return stream_src.classify_stream_messages(load(spark, root, "stream_messages"))


def stream_notice_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw stream messages per UTC day of arrival and kind, to watch collection health."""
    kinds = stream_src.classify_stream_messages(load(spark, root, "stream_messages"))
    return aggregates.notice_counts(kinds)


def deleted_post_report(spark: SparkSession, root: str) -> DataFrame:
    """Lake posts named by delete notices: notice count and first notice time (nothing is deleted)."""
    notices = stream_src.delete_notices(load(spark, root, "stream_messages"))
    return aggregates.deleted_post_report(load(spark, root, "tweets").select("id"), notices)


def stream_delivery_delays(spark: SparkSession, root: str) -> DataFrame:
    """How far post deliveries of the raw stream trail their creation, per hour of arrival."""
    posts = stream_src.keep_statuses(load(spark, root, "stream_messages"))
    posts = posts.select("received_at", post_time(F.col("created_at")).alias("event_ts")) \
        .where(F.col("event_ts").isNotNull())
    return aggregates.delivery_delays(posts)
