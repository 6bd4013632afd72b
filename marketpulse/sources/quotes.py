"""Quote pages and snapshot logs of the NSE feed.

Quote times are ``dd-MMM-yyyy HH:mm:ss`` in Asia/Kolkata.  Day fields are
running values of the trading day, so they are never summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.json import parse_variant
from marketpulse.functions.numbers import to_price, to_volume
from marketpulse.functions.times import NSE_ZONE, QUOTE_TIME_LAYOUT, local_day, local_to_utc
from marketpulse.sources.bars import BAR_FIELDS

# The hidden element a quote page keeps its JSON payload in.
QUOTE_MARKER = '<div id="responseDiv" style="display:none">'
QUOTE_END = "</div>"
# Quote fields and their names in the payload's data[0].
QUOTE_FIELDS = {"day_open": "open", "day_high": "dayHigh", "day_low": "dayLow",
                "last_price": "lastPrice"}
QUOTE_COLUMNS = ["symbol", "ts", "day", "day_open", "day_high", "day_low", "last_price",
                 "day_volume"]


def extract_embedded_json(html: Column, start: str = QUOTE_MARKER, end: str = QUOTE_END) -> Column:
    """Text between the first ``start`` marker and the next ``end``, trimmed; NULL if none."""
    pattern = r"(?s)\Q" + start + r"\E(.*?)\Q" + end + r"\E"
    found = F.regexp_extract(html, pattern, 1)
    trimmed = F.regexp_replace(found, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return F.nullif(trimmed, F.lit(""))


def extract_quote_payloads(pages: DataFrame) -> DataFrame:
    """seq, symbol and the hidden JSON payload of each page (NULL when missing)."""
    return pages.select("seq", "symbol", extract_embedded_json(F.col("html")).alias("payload"))


def parse_quotes(payloads: DataFrame, zone: str = NSE_ZONE) -> DataFrame:
    """Typed quote rows of ``(seq, symbol, payload)``: one per usable payload.

    Usable means JSON with a non-empty ``data`` array and a parseable
    ``lastUpdateTime``.  Fields come from ``data[0]``.
    """
    parsed = payloads.select("seq", F.upper("symbol").alias("symbol"),
                             parse_variant(F.col("payload")).alias("v"))
    # Unfolded, so that Spark drops rows after parsing: a filter on plain fields would parse each page several times more.
    first = F.slice(F.try_variant_get("v", "$.data", "array<variant>"), 1, 1)
    entries = parsed.select("seq", "symbol", F.try_variant_get("v", "$.lastUpdateTime", "string").alias("updated"),
                            F.explode_outer(first).alias("entry"))
    fields = entries.select("seq", "symbol", "updated", F.try_variant_get("entry", "$", "map<string,string>").alias("q"))
    typed = fields.select(
        "symbol",
        F.when(F.col("q").isNotNull(), local_to_utc(F.col("updated"), QUOTE_TIME_LAYOUT, zone)).alias("ts"),
        local_day(F.col("updated"), QUOTE_TIME_LAYOUT).alias("day"),
        *[to_price(F.col("q").getItem(src)).alias(dst) for dst, src in QUOTE_FIELDS.items()],
        to_volume(F.col("q").getItem("totalTradedVolume")).alias("day_volume"), "seq")
    return typed.where(F.col("ts").isNotNull())


def parse_quote_pages(pages: DataFrame, zone: str = NSE_ZONE) -> DataFrame:
    """Typed quote rows straight from landed pages (extract, then parse)."""
    return parse_quotes(extract_quote_payloads(pages), zone)


def flag_bad_quote_pages(pages: DataFrame) -> DataFrame:
    """seq and error: ``no_payload``, ``malformed``, ``no_quote`` or NULL."""
    payloads = extract_quote_payloads(pages).select("seq", "payload",
                                                    parse_variant(F.col("payload")).alias("v"))
    # Unfolded as in parse_quotes: a filter on the error would parse each page several times more.
    first = F.slice(F.try_variant_get("v", "$.data", "array<variant>"), 1, 1)
    entries = payloads.select("seq", "payload", "v", F.posexplode_outer(first).alias("at", "entry"))
    return entries.select(
        "seq",
        F.when(F.col("payload").isNull(), F.lit("no_payload"))
        .when(F.col("v").isNull(), F.lit("malformed"))
        .when(F.col("at").isNull(), F.lit("no_quote")).alias("error"))


def split_snapshot_log(logs: DataFrame, zone: str = NSE_ZONE) -> DataFrame:
    """Entries of back-to-back snapshot dumps, one row per file, dump and time.

    ``seq`` is the dump's 0-based position in its file; empty dumps take a
    position but give no row.  The symbol is the upper-cased file name.
    """
    dumps = logs.select(
        F.upper("file_name").alias("symbol"),
        F.posexplode(F.split("content", r"(?<=\})(?=\{)", -1)).alias("seq", "dump"))
    entries = dumps.select(
        "symbol", F.col("seq").cast("bigint").alias("seq"),
        F.explode(F.from_json("dump", "map<string, map<string, string>>")).alias("key", "f"))
    typed = entries.select(
        "symbol", "seq",
        local_to_utc(F.col("key"), QUOTE_TIME_LAYOUT, zone).alias("ts"),
        local_day(F.col("key"), QUOTE_TIME_LAYOUT).alias("day"),
        *[to_price(F.col("f").getItem(BAR_FIELDS[c])).alias(c)
          for c in ("open", "high", "low", "close")],
        to_volume(F.col("f").getItem(BAR_FIELDS["volume"])).alias("volume"))
    return typed.where(F.col("ts").isNotNull())
