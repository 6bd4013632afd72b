"""Declared schemas of the landed tables and a reader that applies them.

Reading with a declared schema skips inference (a full extra pass at scale)
and keeps column pruning and filter pushdown working on the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpulse.session import is_dir

USER_TYPE = "struct<id: bigint, screen_name: string, followers_count: bigint>"
COORDINATES_TYPE = "struct<type: string, coordinates: array<double>>"

SCHEMAS = {
    "tweets": (
        "id bigint, created_at string, text string, lang string, favorite_count bigint, "
        f"retweet_count bigint, user {USER_TYPE}, coordinates {COORDINATES_TYPE}, "
        "day_key string, ingested_at timestamp"),
    "stream_messages": "msg_no bigint, received_at timestamp, body string",
    "search_pages": (
        "page_id bigint, search_id bigint, keyword string, since date, until date, "
        "request_no bigint, min_faves bigint, fetched_at timestamp, payload string"),
    "post_archives": "file_name string, content string",
    "intraday_responses": "seq bigint, symbol string, fetched_at timestamp, payload string",
    "bar_day_files": "path string, content string",
    "nse_bar_day_files": "path string, content string",
    "quote_pages": "seq bigint, symbol string, fetched_at timestamp, html string",
    "quote_logs": "file_name string, content string",
    "entities": "entity string, pattern string, symbol string, exchange string",
    "lexicon": "word string, weight int",
    "dictionary": "word string, frequency bigint",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` below ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed table ``name`` as a file stream; new files are new input.

    The table is either a folder ``<name>.parquet/`` of landed files, or a
    single file of that name (then the stream watches ``root`` for it).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
