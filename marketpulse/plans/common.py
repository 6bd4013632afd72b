"""Shared building blocks of the post jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions.times import post_time, utc_date
from marketpulse.operators.entities import naming
from marketpulse.session import fresh_dir
from marketpulse.sources.tables import read_table


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one landed table below ``root`` with its declared schema."""
    return read_table(spark, root, name)


def naming_rows(spark: SparkSession, root: str, keep_null_ts: bool = False) -> DataFrame:
    """Every tweets row (repeats included) with its ``entities``; only rows naming one.

    Columns: id, ts, minute, day, text, followers, user_id, entities.
    """
    tweets = load(spark, root, "tweets")
    ts = post_time(F.col("created_at"))
    rows = tweets.select(
        "id", ts.alias("ts"), "text", F.col("user.followers_count").alias("followers"),
        F.col("user.id").alias("user_id"))
    rows = rows.where(F.col("text").isNotNull())
    if not keep_null_ts:
        rows = rows.where(F.col("ts").isNotNull())
    rows = naming(rows, load(spark, root, "entities"))
    return rows.withColumn("minute", F.date_trunc("minute", "ts")).withColumn("day", utc_date(F.col("ts")))


def per_entity(rows: DataFrame) -> DataFrame:
    """One row per naming row and entity it names."""
    return rows.select("*", F.explode("entities").alias("entity")).drop("entities")


def small_or_shuffled(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """``df``, written once, for a join with a larger table: broadcast up to ``rows`` rows, else shuffled.

    Spark guesses the size of exploded words from the size of the file they come from, and
    may send the larger side of a join through the driver.  Here the rows are counted.
    """
    path = fresh_dir(df.sparkSession, "join_side")
    df.write.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    return F.broadcast(written) if written.count() <= rows else written.hint("merge")
