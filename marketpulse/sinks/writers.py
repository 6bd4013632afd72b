"""Partitioned writers with explicit save modes.

Each writer returns the path it wrote.  Partitioned overwrites use dynamic
partition overwrite, so only partitions present in the written data are
replaced and every other folder stays as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketpulse.session import path_exists

SERIES_SCHEMA = "entity string, day date, minute timestamp, avg_net_sentiment double"
BAR_STORE_SCHEMA = ("open decimal(18,4), high decimal(18,4), low decimal(18,4), "
                    "close decimal(18,4), volume bigint, ts timestamp, seq bigint, "
                    "day date, symbol string")


def clustered(df: DataFrame, cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows hash-clustered by ``cols`` over a fixed number of writer tasks, sorted by them.

    Each output folder then gets one file, and the fixed count keeps adaptive
    execution from folding all writers into one task.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *cols).sortWithinPartitions(*cols)


def balanced(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows clustered by ``cols`` where adaptive execution splits a large folder over several tasks.

    For tables with few, growing folders; :func:`clustered` suits many small ones.
    """
    return df.hint("rebalance", *cols)


QUOTE_SCHEMA = ("ts timestamp, day date, day_open decimal(18,4), day_high decimal(18,4), "
                "day_low decimal(18,4), last_price decimal(18,4), day_volume bigint, seq bigint, "
                "symbol string")
LOG_ENTRY_SCHEMA = ("ts timestamp, day date, open decimal(18,4), high decimal(18,4), "
                    "low decimal(18,4), close decimal(18,4), volume bigint, seq bigint, "
                    "symbol string")
POLLED_LOG_SCHEMA = LOG_ENTRY_SCHEMA.replace("seq bigint, ", "seq bigint, polled boolean, ")
REPAIRED_SCHEMA = BAR_STORE_SCHEMA.replace("seq bigint", "repaired boolean")
PANEL_SCHEMA = ("symbol string, minute timestamp, price decimal(18,4), is_filled boolean, avg_net_sentiment double, "
                "entity string, day date")
SHARED_POST_SCHEMA = ("id bigint, user_id bigint, text string, lon double, lat double, geo_removed boolean, "
                      "day_key string")
JOINED_PRICE_SCHEMA = "minute timestamp, price double, source string, factor double, symbol string, day date"
POST_TABLE_SCHEMA = ("id bigint, seen_at timestamp, favorite_count bigint, followers bigint, text string, created_at string, "
                     "user_id bigint, source string, day date")
FILLED_SCHEMA = "minute timestamp, last_price decimal(18,4), is_filled boolean, symbol string, day date"


def read_output(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Reads back what a job wrote, with its declared schema; empty when nothing was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("timeZone", "UTC").format(fmt).load(path)


def write_series(series: DataFrame, root: str, mode: str = "overwrite",
                 fmt: str = "json") -> str:
    """Sentiment series, partitioned by entity and day.

    ``overwrite`` replaces the whole output, so a rerun neither fails nor
    appends.
    """
    (clustered(series, ["entity", "day"])
     .write.mode(mode).option("partitionOverwriteMode", "static").option("timeZone", "UTC")
     .partitionBy("entity", "day").format(fmt)
     .save(root))
    return root


def read_series(spark: SparkSession, root: str, fmt: str = "json") -> DataFrame:
    return (spark.read.schema(SERIES_SCHEMA).option("timeZone", "UTC").format(fmt).load(root)
            .select("entity", "day", "minute", "avg_net_sentiment"))


def write_table(df: DataFrame, root: str, partition_cols: Sequence[str], spread=clustered) -> str:
    """A Parquet table partitioned by ``partition_cols``; replaces the whole output."""
    (spread(df, partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_cols).parquet(root))
    return root


def overwrite_partitions(df: DataFrame, root: str, partition_cols: Sequence[str],
                         fmt: str = "parquet", spread=clustered) -> str:
    """Replaces only the partitions present in ``df`` (dynamic partition overwrite)."""
    (spread(df, partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(root))
    return root


def swap_in(merged: DataFrame, root: str, partition_cols: Sequence[str], spread=clustered) -> None:
    """Replaces the partitions that ``merged`` holds, in a way that a later run can finish.

    The rows are staged below ``root`` first.  A swap deletes partitions before it
    writes them again, so until it ends, the stage is the only whole copy.
    """
    merged.write.mode("overwrite").parquet(f"{root}/_merge")
    finish_swap(merged.sparkSession, root, partition_cols, merged.schema, spread)


def finish_swap(spark: SparkSession, root: str, partition_cols: Sequence[str], schema, spread=clustered) -> None:
    """Carries out a staged swap that was interrupted; call it before reading the stored table.

    A stage counts once it is complete and is emptied once it is in place.
    """
    stage = f"{root}/_merge"
    if path_exists(spark, f"{stage}/_SUCCESS"):
        staged = spark.read.schema(schema).parquet(stage)
        if not staged.isEmpty():
            overwrite_partitions(staged, root, partition_cols, spread=spread)
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(stage)


def write_bars_by_day(bars: DataFrame, root: str) -> str:
    """Bar store partitioned by day and ticker; untouched days keep their files."""
    return overwrite_partitions(bars, root, ["day", "symbol"])


def read_bar_store(spark: SparkSession, root: str) -> DataFrame:
    return read_output(spark, root, BAR_STORE_SCHEMA)


def export_bars_csv(bars: DataFrame, root: str, partitions: int | None = None) -> str:
    """CSV with a header, one folder per ticker, lines ascending by time.

    A range partitioning on (symbol, ts) splits even a very large ticker over
    several tasks; each writes one sorted file covering a contiguous range of
    times.  The export overwrites any previous one.
    """
    n = partitions or bars.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = bars.repartitionByRange(int(n), "symbol", "ts").sortWithinPartitions("symbol", "ts")
    (ordered.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("symbol")
     .option("header", True).option("timeZone", "UTC")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss'Z'").csv(root))
    return root


def read_bars_csv(spark: SparkSession, root: str) -> DataFrame:
    schema = ("ts timestamp, day date, open decimal(18,4), high decimal(18,4), "
              "low decimal(18,4), close decimal(18,4), volume bigint, symbol string")
    return (spark.read.schema(schema).option("header", True).option("timeZone", "UTC")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss'Z'").csv(root))


def append_quote_log(quotes: DataFrame, root: str) -> str:
    """Appends quote rows to a Parquet log partitioned by ticker."""
    clustered(quotes, ["symbol", "day"]).write.mode("append").partitionBy("symbol").parquet(root)
    return root


def write_post_archive(posts: DataFrame, root: str) -> str:
    """JSON-lines archives partitioned by keyword, since and until."""
    (balanced(posts, ["keyword", "since", "until"]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("timeZone", "UTC")
     .partitionBy("keyword", "since", "until").json(root))
    return root
