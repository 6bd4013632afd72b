"""Post selection and post reports over the post lake (``tweets``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators import aggregates, filters, spelling
from marketpulse.operators.entities import tag_entities as tag
from marketpulse.operators.merge import latest_by_key
from marketpulse.plans.common import load, naming_rows, per_entity, small_or_shuffled
from marketpulse.session import fresh_dir
from marketpulse.sinks.writers import SHARED_POST_SCHEMA, read_output, write_table
from marketpulse.sources.posts import coordinate, post_view
from marketpulse.sources.posts import project_posts as project
from marketpulse.sources.stream import delete_notices, withdrawn_places

# Parameters of the sample subscription the stream collector runs with.
TRACK_PHRASES = ["vanta", "big data", "quillon launch"]
FOLLOWED_USERS = [1234567890, 3000000001, 3000000002]
BOXES = [(-10.0, 35.0, 30.0, 60.0), (60.0, 5.0, 100.0, 35.0)]


def project_posts(spark: SparkSession, root: str) -> DataFrame:
    """Typed post columns of every lake row."""
    return project(load(spark, root, "tweets"))


def filter_mentions(spark: SparkSession, root: str, entity: str = "vanta") -> DataFrame:
    """Rows whose lower-cased text matches the pattern of one watch-list entity."""
    entities = load(spark, root, "entities")
    pattern = entities.where(F.col("entity") == entity).select("pattern").first()
    if pattern is None:
        raise ValueError(f"no entity {entity!r} in the watch list")
    return post_view(filters.filter_mentions(load(spark, root, "tweets"), pattern["pattern"]))


def search_posts(spark: SparkSession, root: str, keyword: str = "vanta earnings",
                 lang: str = "en", since: dt.date = dt.date(2026, 3, 9),
                 until: dt.date = dt.date(2026, 3, 14), min_faves: int = 10) -> DataFrame:
    """Rows a keyword search would return: all terms as tokens, language, day range, favourites floor."""
    return post_view(filters.search_posts(load(spark, root, "tweets"), keyword, lang, since,
                                          until, min_faves))


def filter_track_phrases(spark: SparkSession, root: str, phrases=tuple(TRACK_PHRASES)) -> DataFrame:
    """Rows containing every word of some tracked phrase, in any order."""
    return post_view(filters.filter_track(load(spark, root, "tweets"), list(phrases)))


def filter_languages(spark: SparkSession, root: str, langs=("en", "hi")) -> DataFrame:
    """Rows written in one of the listed languages."""
    return post_view(filters.filter_language(load(spark, root, "tweets"), list(langs)))


def filter_followed_users(spark: SparkSession, root: str, users=tuple(FOLLOWED_USERS)) -> DataFrame:
    """Rows written by one of the followed authors."""
    return post_view(filters.filter_follow(load(spark, root, "tweets"), list(users)))


def filter_locations(spark: SparkSession, root: str, boxes=tuple(BOXES)) -> DataFrame:
    """Rows whose point lies in one of the (west, south, east, north) boxes."""
    return post_view(filters.filter_locations(load(spark, root, "tweets"), list(boxes)))


def filter_posts_combined(spark: SparkSession, root: str) -> DataFrame:
    """(phrase OR followed author OR box) AND English."""
    return post_view(filters.filter_posts(load(spark, root, "tweets"), track=TRACK_PHRASES,
                                          langs=["en"], follow=FOLLOWED_USERS, boxes=BOXES))


def sample_posts(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A stable pseudo-random sample of posts by id (all copies of an id together)."""
    return post_view(filters.sample_posts(load(spark, root, "tweets"), fraction, seed))


def tag_entities(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (post id, company) pairs where the post's text names the company."""
    return tag(load(spark, root, "tweets"), load(spark, root, "entities"))


def misspelt_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Posts that name a company only under a misspelling, with the misspelt word.

    Sentiment jobs match names before they correct words, so they overlook these posts.
    """
    tweets, entities = load(spark, root, "tweets"), load(spark, root, "entities")
    misspelt = small_or_shuffled(
        spelling.misspelt_names(spelling.unknown_words(tweets, load(spark, root, "dictionary")), entities, "entity"))
    words = tweets.select("id", F.explode(spelling.checked_words(F.col("text"))).alias("word"))
    found = words.join(misspelt, "word").distinct()
    # Both sides grow with the posts, whatever size Spark expects of them: neither may be broadcast.
    return found.join(tag(tweets, entities).hint("merge"), ["id", "entity"], "left_anti").select("id", "entity", "word")


def latest_post_revision(spark: SparkSession, root: str) -> DataFrame:
    """The most recently landed copy of each post."""
    tweets = load(spark, root, "tweets").select(
        "id", "ingested_at", "favorite_count", "retweet_count",
        F.col("user.followers_count").alias("followers"))
    return latest_by_key(tweets, ["id"],
                         ["ingested_at", "favorite_count", "retweet_count", "followers"])


def compliant_posts(posts: DataFrame, messages: DataFrame) -> DataFrame:
    """``posts`` without deleted ones and without places that their authors withdrew.

    Notices count whenever they arrive.  Of an author's notices only the one that
    reaches furthest matters, so each side of the joins has one row per post or author.
    """
    deleted = delete_notices(messages).select("id").dropna().distinct()
    withdrawn = withdrawn_places(messages).groupBy("user_id").agg(F.max("up_to_id").alias("up_to_id"))
    kept = posts.join(deleted, "id", "left_anti").withColumn("user_id", F.col("user.id")).join(withdrawn, "user_id", "left")
    hidden = F.coalesce(F.col("id") <= F.col("up_to_id"), F.lit(False))
    lon, lat = (F.when(~hidden, coordinate(F.col("coordinates"), i)) for i in (0, 1))
    return kept.select("id", "user_id", "text", lon.alias("lon"), lat.alias("lat"), "day_key",
                       (hidden & F.col("coordinates").isNotNull()).alias("geo_removed"))


def compliant_post_copy(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes a copy of the post lake that may be shared; the lake itself stays as it is."""
    out = out or fresh_dir(spark, "compliant_post_copy")
    write_table(compliant_posts(load(spark, root, "tweets"), load(spark, root, "stream_messages")), out, ["day_key"])
    return read_output(spark, out, SHARED_POST_SCHEMA).select(
        "id", "user_id", "text", "lon", "lat", "day_key", "geo_removed")


def backfill_posts(spark: SparkSession, root: str,
                   before: dt.datetime = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc),
                   n: int = 1000) -> DataFrame:
    """The n latest distinct posts created before an instant, ranked, as a stream asks for on opening."""
    posts = post_view(load(spark, root, "tweets"))
    return aggregates.backfill_posts(posts, before, n)


def entity_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Naming rows, distinct posts and distinct authors per company and UTC day."""
    return aggregates.mention_counts(per_entity(naming_rows(spark, root)))


def approx_distinct_authors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct authors per company and UTC day (HyperLogLog++, 1% error)."""
    return aggregates.approx_distinct_authors(per_entity(naming_rows(spark, root)))


def late_arrivals_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows, rows landing over an hour late and the largest delay per creation day."""
    tweets = load(spark, root, "tweets")
    posts = tweets.select(filters.post_time(F.col("created_at")).alias("ts"), "ingested_at")
    return aggregates.late_arrivals(posts)
