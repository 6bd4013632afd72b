"""Search pages and post archives: landed responses of keyword searches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions.json import error_flag, field_as, parse_variant

# One post inside a search page or archive, as JSON.
ARCHIVE_POST_TYPE = (
    "struct<id: bigint, created_at: string, text: string, favorite_count: bigint, "
    "lang: string, user: struct<id: bigint, followers_count: bigint>>")


def statuses_array(variant):
    """The top-level ``statuses`` array of a parsed page; NULL when absent."""
    return field_as(variant, "statuses", "array<variant>")


def flag_bad_search_pages(pages: DataFrame) -> DataFrame:
    """page_id and error: ``malformed``, ``missing_field`` or NULL for a usable page.

    An empty ``statuses`` array is usable; an error response has no array.
    """
    parsed = pages.select("page_id", parse_variant(F.col("payload")).alias("v"))
    return parsed.select("page_id", error_flag(F.col("v"), statuses_array(F.col("v")).isNotNull())
                         .alias("error"))


def unnest_search_pages(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per page and element of ``statuses``, with its 0-based position.

    ``keep`` names further page columns to carry along.
    """
    parsed = pages.select("page_id", "search_id", "request_no", *keep,
                          statuses_array(parse_variant(F.col("payload"))).alias("statuses"))
    exploded = parsed.select("page_id", "search_id", "request_no", *keep,
                             F.posexplode("statuses").alias("position", "post"))
    post = F.col("post")
    return exploded.select(
        "page_id", "search_id", "request_no", F.col("position").cast("int").alias("position"),
        F.try_variant_get(post, "$.id", "bigint").alias("id"),
        F.try_variant_get(post, "$.created_at", "string").alias("created_at"),
        F.try_variant_get(post, "$.text", "string").alias("text"),
        F.try_variant_get(post, "$.favorite_count", "bigint").alias("favorite_count"),
        F.try_variant_get(post, "$.lang", "string").alias("lang"),
        F.try_variant_get(post, "$.user.id", "bigint").alias("user_id"),
        F.try_variant_get(post, "$.user.followers_count", "bigint").alias("followers"),
        *keep,
    )


def parse_post_archives(archives: DataFrame) -> DataFrame:
    """One row per archive file and post id; of repeated keys the last written wins.

    An archive is one JSON object from id string to post.  The JSON reader
    keeps repeated keys as separate map entries in text order, so the entry
    with the highest position per (file, key) is the one written last.
    Keys that are not integers and files that do not parse give no rows.
    """
    entries = archives.select(
        "file_name",
        F.posexplode(F.map_entries(F.from_json(
            "content", f"map<string, {ARCHIVE_POST_TYPE}>"))).alias("pos", "entry"))
    typed = entries.select(
        "file_name", "pos",
        F.col("entry.key").try_cast("bigint").alias("id"),
        F.col("entry.value").alias("post"))
    typed = typed.where(F.col("id").isNotNull())
    last = (typed.groupBy("file_name", "id")
            .agg(F.max_by("post", "pos").alias("post")))
    return last.select(
        "file_name", "id", "post.created_at", "post.text", "post.favorite_count",
        F.col("post.user.id").alias("user_id"),
        F.col("post.user.followers_count").alias("followers"))


def read_archive_files(spark: SparkSession, root: str, pattern: str = "*/*.json") -> DataFrame:
    """``(file_name, content)`` of archive files below ``root``, one row per whole file.

    ``file_name`` is the path relative to ``root`` (``<folder>/<name>.json``).
    Files are read whole, so parallelism comes from the number of files.
    """
    files = spark.read.text(f"{root.rstrip('/')}/{pattern}", wholetext=True)
    return files.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1).alias("file_name"),
        F.col("value").alias("content"))
