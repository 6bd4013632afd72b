"""One-minute bar payloads: landed intraday responses and stored day files.

Bar keys are US/Eastern wall-clock times.  ``day`` is the key's own date and
``ts`` the UTC instant under New York daylight-saving rules.

Series are unfolded with ``explode_outer``, and rows without a time are dropped
afterwards: for a plain ``explode``, Spark adds a filter on the size of the series
that parses every payload several times more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions.json import error_flag, field_as, parse_variant
from marketpulse.functions.numbers import to_price, to_volume
from marketpulse.functions.times import BAR_TIME_LAYOUT, US_ZONE, local_day, local_to_utc

SERIES_KEY = "Time Series (1min)"
SERIES_TYPE = "map<string, map<string, string>>"
# Field names of one bar inside a series map.
BAR_FIELDS = {"open": "1. open", "high": "2. high", "low": "3. low",
              "close": "4. close", "volume": "5. volume"}
BAR_COLUMNS = ["symbol", "ts", "day", "open", "high", "low", "close", "volume"]


def _series(variant: Column) -> Column:
    return field_as(variant, SERIES_KEY, SERIES_TYPE)


def flag_bad_intraday_payloads(responses: DataFrame) -> DataFrame:
    """seq, upper-cased symbol and error (``malformed``, ``missing_field`` or NULL)."""
    parsed = responses.select("seq", F.upper("symbol").alias("symbol"),
                              parse_variant(F.col("payload")).alias("v"))
    return parsed.select("seq", "symbol",
                         error_flag(F.col("v"), _series(F.col("v")).isNotNull()).alias("error"))


def bar_values(key: Column, fields: Column, zone: str = US_ZONE) -> list[Column]:
    """ts, day and typed OHLCV columns of one series entry."""
    return [
        local_to_utc(key, BAR_TIME_LAYOUT, zone).alias("ts"),
        local_day(key, BAR_TIME_LAYOUT).alias("day"),
        *[to_price(fields.getItem(BAR_FIELDS[c])).alias(c) for c in ("open", "high", "low", "close")],
        to_volume(fields.getItem(BAR_FIELDS["volume"])).alias("volume"),
    ]


def spread(payloads: DataFrame) -> DataFrame:
    """``payloads`` dealt evenly over the tasks: a small compressed file holds very many bars to parse."""
    return payloads.repartition(int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def parse_intraday_bars(responses: DataFrame, zone: str = US_ZONE, kept: dict[str, Column] | None = None) -> DataFrame:
    """Typed bars of every usable response: seq, symbol, ts, day and OHLCV.

    Repeated minutes across responses are all kept; keys that are not times
    give no row.  Each bar also gets the columns ``kept`` of its response.
    """
    kept = kept or {}
    series = responses.select(*[c.alias(name) for name, c in kept.items()], "seq", F.upper("symbol").alias("symbol"),
                              _series(parse_variant(F.col("payload"))).alias("series"))
    entries = series.select(*kept, "seq", "symbol", F.explode_outer("series").alias("key", "fields"))
    bars = entries.select(*kept, "seq", "symbol", *bar_values(F.col("key"), F.col("fields"), zone))
    return bars.where(F.col("ts").isNotNull())


def finished_bars(responses: DataFrame, zone: str = US_ZONE) -> DataFrame:
    """Pulled bars that are complete: all values known, and a later minute in the same response.

    The newest minute of a response may still have been running when it was fetched.
    """
    series = responses.select("seq", F.upper("symbol").alias("symbol"),
                              _series(parse_variant(F.col("payload"))).alias("series"))
    # Found before the bars are unfolded: beside the explode it would be worked out again for every bar.
    newest = F.array_max(F.transform(F.map_keys("series"), lambda key: local_to_utc(key, BAR_TIME_LAYOUT, zone)))
    entries = (series.withColumn("newest", newest)
               .select("seq", "symbol", "newest", F.explode_outer("series").alias("key", "fields")))
    bars = entries.select("seq", "symbol", "newest", *bar_values(F.col("key"), F.col("fields"), zone))
    # With coalesce, Spark infers no "newest is not null", which would parse each payload once more in the scan.
    finished = F.coalesce(F.col("ts") < F.col("newest"), F.lit(False))
    return bars.where(finished).drop("newest").dropna(subset=BAR_COLUMNS[3:])


def scan_bar_store(files: DataFrame, zone: str = US_ZONE, origin: bool = False) -> DataFrame:
    """Typed bars of stored day files ``(path, content)``; path is ``yyyy-MM-dd/<TICKER>_dann``.

    The ticker comes from the path.  ``{}`` gives no rows; a file that is not a
    JSON object of bars makes the job fail instead of reading as empty.  With
    ``origin``, each bar keeps its file's ``path`` and its ``key`` in the file.
    """
    kept = ["path", "key"] if origin else []
    parsed = files.select(
        *kept[:1],
        F.upper(F.regexp_extract("path", r"([^/]+)_dann$", 1)).alias("symbol"),
        F.variant_get(F.parse_json("content"), "$", SERIES_TYPE).alias("series"))
    entries = parsed.select("symbol", *kept[:1], F.explode_outer("series").alias("key", "fields"))
    bars = entries.select("symbol", *kept, *bar_values(F.col("key"), F.col("fields"), zone))
    return bars.where(F.col("ts").isNotNull())


def read_bar_day_files(spark: SparkSession, root: str) -> DataFrame:
    """``(path, content)`` of every day file below ``root``, path relative to it."""
    files = spark.read.text(f"{root.rstrip('/')}/*/*_dann", wholetext=True)
    return files.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1).alias("path"),
        F.col("value").alias("content"))
