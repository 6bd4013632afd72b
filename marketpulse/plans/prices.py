"""Price jobs: bar pulls and the day-by-ticker store, quote pages and quote logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions.times import NSE_ZONE, utc_date
from marketpulse.operators import series
from marketpulse.operators.filters import select_symbols
from marketpulse.operators.merge import concat_frames, latest_by_key, merge_keep_existing
from marketpulse.plans.common import load
from marketpulse.session import fresh_dir, path_exists
from marketpulse.sinks import writers
from marketpulse.sources import bars as bar_src
from marketpulse.sources import quotes as quote_src
from marketpulse.sources.tables import stream_table
from marketpulse.streaming.jobs import upsert_batch

BAR_COLUMNS = bar_src.BAR_COLUMNS
QUOTE_COLUMNS = ["symbol", "ts", "day", "day_open", "day_high", "day_low", "last_price",
                 "day_volume", "seq"]


# -- bars ---------------------------------------------------------------------

def select_watch_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Landed bar responses of watch-list tickers, tickers upper-cased."""
    responses = load(spark, root, "intraday_responses").select("seq", "symbol", "fetched_at")
    return select_symbols(responses, load(spark, root, "entities")).select("seq", "symbol", "fetched_at")


def flag_bad_intraday_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Flags each landed bar response: malformed, missing its time series, or usable."""
    return bar_src.flag_bad_intraday_payloads(load(spark, root, "intraday_responses"))


def parse_intraday_bars(spark: SparkSession, root: str) -> DataFrame:
    """Typed one-minute bars (UTC time, local day, decimal prices) of every usable response."""
    return bar_src.parse_intraday_bars(load(spark, root, "intraday_responses"))


def scan_bar_store(spark: SparkSession, root: str) -> DataFrame:
    """Typed bars of the stored day files; fails on a file that does not parse."""
    return bar_src.scan_bar_store(load(spark, root, "bar_day_files"))


def trading_days_per_pull(spark: SparkSession, root: str) -> DataFrame:
    """Distinct exchange-local days each pull covers: the store partitions it may rewrite."""
    return series.trading_days(parse_intraday_bars(spark, root))


def incoming_bars(spark: SparkSession, root: str) -> DataFrame:
    """Pulled bars reduced per (symbol, ts) to the latest pull, whole row."""
    return latest_by_key(parse_intraday_bars(spark, root), ["symbol", "ts"], ["seq"])


def merged_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars plus the latest pulled bar of every minute not stored."""
    stored = scan_bar_store(spark, root)
    incoming = incoming_bars(spark, root).select(*BAR_COLUMNS)
    return merge_keep_existing(stored, incoming, ["symbol", "ts"])


def merge_bars_keep_stored(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars plus pulled bars for minutes not yet stored; a stored bar is never replaced."""
    return merged_bars(spark, root)


def concat_bar_days(spark: SparkSession, root: str) -> DataFrame:
    """Every stored and every pulled bar, duplicates kept."""
    pulled = parse_intraday_bars(spark, root).select(*BAR_COLUMNS)
    return concat_frames(scan_bar_store(spark, root), pulled)


def import_bar_store(spark: SparkSession, root: str, store: str) -> str:
    """Writes the legacy day files as a Parquet store partitioned by day and ticker, once.

    A store that is already there keeps its bars and is not imported again.
    """
    if not path_exists(spark, f"{store}/_SUCCESS"):
        stored = scan_bar_store(spark, root).withColumn("seq", F.lit(None).cast("bigint"))
        (writers.clustered(stored, ["day", "symbol"]).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("day", "symbol").parquet(store))
    return store


def apply_pulls(incoming: DataFrame, store: str, stage: str) -> None:
    """Adds pulled bars whose (symbol, ts) is not stored.

    The pulled bars are written to a stage once (parsing JSON is the costly
    part, and the stage cuts the lineage).
    """
    incoming.write.mode("overwrite").parquet(f"{stage}/incoming")
    merge_pulled(incoming.sparkSession.read.schema(incoming.schema).parquet(f"{stage}/incoming"), store)


def merge_pulled(pulled: DataFrame, store: str) -> None:
    """Adds staged bars whose (symbol, ts) is not stored; rewrites only touched partitions.

    Only store folders between the first and the last day of the pulls are read.
    A swap that an earlier run did not finish is finished first.
    """
    spark = pulled.sparkSession
    writers.finish_swap(spark, store, ["day", "symbol"], writers.BAR_STORE_SCHEMA)
    touched = pulled.select("day", "symbol").distinct()
    days = pulled.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    stored = (writers.read_bar_store(spark, store).where(F.col("day").between(days["first"], days["last"]))
              .join(touched, ["day", "symbol"], "left_semi"))
    new = pulled.join(stored.select("symbol", "ts"), ["symbol", "ts"], "left_anti")
    if new.isEmpty():
        return
    grown = new.select("day", "symbol").distinct()
    merged = stored.join(grown, ["day", "symbol"], "left_semi").unionByName(new)
    writers.swap_in(merged, store, ["day", "symbol"])


def repair_bars(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """``stored`` bars with the values of the latest finished pull of their minute, and whether any changed."""
    values = BAR_COLUMNS[3:]
    finished = latest_by_key(bar_src.finished_bars(bar_src.spread(responses)), ["symbol", "ts"], ["seq"])
    finished = finished.select("symbol", "ts", F.struct(*values).alias("new"))
    joined = stored.select(*BAR_COLUMNS, F.struct(*values).alias("old")).join(finished, ["symbol", "ts"], "left")
    repaired = F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))
    chosen = [F.coalesce(F.col(f"new.{c}"), c).alias(c) for c in values]  # a finished bar has no NULL values
    return joined.select("symbol", "ts", "day", *chosen, repaired.alias("repaired"))


def repair_partial_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replaces stored bars that were saved half-way through their minute, once a pull holds the finished bar."""
    out = out or fresh_dir(spark, "repair_partial_bars")
    stored = bar_src.scan_bar_store(bar_src.spread(load(spark, root, "bar_day_files")))
    writers.write_table(repair_bars(stored, load(spark, root, "intraday_responses")), out, ["day", "symbol"])
    return writers.read_output(spark, out, writers.REPAIRED_SCHEMA).select(*BAR_COLUMNS, "repaired")


def daily_candles(spark: SparkSession, root: str) -> DataFrame:
    """One candle per ticker and exchange-local day of the merged bars.

    Opening and closing prices are the first and last known ones of the day; the
    volume-weighted price counts bars with a price and a volume.
    """
    priced = F.when(F.col("close").isNotNull(), F.col("volume"))
    return merged_bars(spark, root).groupBy("symbol", "day").agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("ts"))).alias("open"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("ts"))).alias("close"),
        F.sum("volume").alias("volume"),
        F.try_divide(F.sum(F.col("close").cast("double") * F.col("volume")), F.sum(priced)).alias("vwap"),
        F.count("*").alias("minutes"))


def resume_bar_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Continues a bar store run by run, one run for the pulls of each UTC day they were fetched on.

    Each run merges only its own pulls into what earlier runs left; stored bars
    are never replaced, and a repeated run changes no file.  The pulls are parsed in
    one pass and staged in a folder per run, so that parsing, the costly part, uses
    the whole cluster and not the few tasks that hold one day.
    """
    run = fresh_dir(spark, "resume_bar_store")
    store = store or f"{run}/store"
    pulls = bar_src.spread(load(spark, root, "intraday_responses"))
    bars = bar_src.parse_intraday_bars(pulls, kept={"run": utc_date(F.col("fetched_at"))})
    bars = latest_by_key(bars, ["run", "symbol", "ts"], ["seq"]).select("run", *BAR_COLUMNS, "seq")
    writers.write_table(bars, f"{run}/pulled", ["run"], spread=writers.balanced)
    staged = spark.read.schema(bars.schema).parquet(f"{run}/pulled")
    for (day,) in staged.select("run").distinct().orderBy("run").collect():
        merge_pulled(staged.where(F.col("run") == F.lit(day)).drop("run"), store)
    return writers.read_bar_store(spark, store).select(*BAR_COLUMNS, "seq")


def intraday_pulls_to_bar_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merges landed pulls into the day-by-ticker store, bars already stored winning."""
    run = fresh_dir(spark, "intraday_pulls_to_bar_store")
    store = store or f"{run}/store"
    import_bar_store(spark, root, store)
    incoming = incoming_bars(spark, root).select(*BAR_COLUMNS, "seq")
    apply_pulls(incoming, store, f"{run}/stage")
    return writers.read_bar_store(spark, store).select(*BAR_COLUMNS)


def incremental_bar_store(spark: SparkSession, root: str, store: str | None = None,
                          pulls_per_batch: int | None = None) -> DataFrame:
    """Applies pulls in arrival order, as repeated collector runs do, keeping stored bars.

    The pulls are read as a stream; each micro-batch is merged into the store
    before the next one.  Within a batch the earliest pull of a minute wins,
    which is what applying its pulls one by one gives.
    """
    run = fresh_dir(spark, "incremental_bar_store")
    store = store or f"{run}/store"
    import_bar_store(spark, root, store)
    pulls = stream_table(spark, root, "intraday_responses", pulls_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        bars = bar_src.parse_intraday_bars(batch)
        first = latest_by_key(bars, ["symbol", "ts"], ["seq"], earliest=True)
        apply_pulls(first.select(*BAR_COLUMNS, "seq"), store, f"{run}/stage-{batch_id}")

    query = (pulls.writeStream.foreachBatch(merge)
             .option("checkpointLocation", f"{run}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return writers.read_bar_store(spark, store).select(*BAR_COLUMNS, "seq")


def bar_store_to_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Exports stored bars as CSV, one folder per ticker, lines in time order."""
    out = out or fresh_dir(spark, "bar_store_to_csv")
    writers.export_bars_csv(scan_bar_store(spark, root), out)
    return writers.read_bars_csv(spark, out).select(
        "symbol", "ts", "open", "high", "low", "close", "volume")


# -- quotes -------------------------------------------------------------------

def extract_quote_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The hidden JSON payload of each quote page, trimmed; NULL when missing."""
    return quote_src.extract_quote_payloads(load(spark, root, "quote_pages"))


def parse_quote_pages(spark: SparkSession, root: str) -> DataFrame:
    """One typed quote row (UTC time, running day values) per page with a usable payload."""
    return quote_src.parse_quote_pages(load(spark, root, "quote_pages")).select(
        "seq", "symbol", "ts", "day", "day_open", "day_high", "day_low", "last_price", "day_volume")


def latest_quote_per_time(spark: SparkSession, root: str) -> DataFrame:
    """The last poll of each ticker and update time, whole row."""
    quotes = quote_src.parse_quote_pages(load(spark, root, "quote_pages"))
    return latest_by_key(quotes, ["symbol", "ts"], ["seq"]).select(*QUOTE_COLUMNS)


def quotes_to_minutes(spark: SparkSession, root: str) -> DataFrame:
    """The latest quote of each ticker and UTC minute."""
    quotes = quote_src.parse_quote_pages(load(spark, root, "quote_pages"))
    minutes = series.quotes_to_minutes(quotes)
    return minutes.select("symbol", "minute", "day", "ts", "last_price", "day_high", "day_low",
                          "day_volume", "seq")


def find_price_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Skipped minutes between consecutive quote minutes of one ticker and trading day."""
    return series.find_price_gaps(quotes_to_minutes(spark, root))


def interpolate_prices_linear(spark: SparkSession, root: str) -> DataFrame:
    """Quote minutes with gaps of one or two minutes filled on a straight line."""
    return series.fill_gaps(quotes_to_minutes(spark, root), ["last_price"], "linear", 2)


def carry_forward_prices(spark: SparkSession, root: str) -> DataFrame:
    """Quote minutes with gaps of one or two minutes filled with the price before."""
    return series.fill_gaps(quotes_to_minutes(spark, root), ["last_price"], "previous", 2)


def quote_pages_to_filled_minutes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quote pages to a per-minute series with short gaps filled, written by ticker and day."""
    run = out or fresh_dir(spark, "quote_pages_to_filled_minutes")
    pages = load(spark, root, "quote_pages")
    quote_src.flag_bad_quote_pages(pages).where(F.col("error").isNotNull()) \
        .write.mode("overwrite").parquet(f"{run}/rejected")
    minutes = series.quotes_to_minutes(quote_src.parse_quote_pages(pages))
    filled = series.fill_gaps(minutes, ["last_price"], "linear", 2)
    writers.overwrite_partitions(filled, f"{run}/series", ["symbol", "day"])
    return writers.read_output(spark, f"{run}/series", writers.FILLED_SCHEMA).select(
        "symbol", "day", "minute", "last_price", "is_filled")


def quote_pages_to_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quotes of NSE watch-list tickers, last poll per update time, appended to the log."""
    run = out or fresh_dir(spark, "quote_pages_to_log")
    pages = load(spark, root, "quote_pages")
    quote_src.flag_bad_quote_pages(pages).where(F.col("error").isNotNull()) \
        .write.mode("overwrite").parquet(f"{run}/rejected")
    nse = load(spark, root, "entities").where(F.col("exchange") == "NSE")
    quotes = select_symbols(quote_src.parse_quote_pages(pages), nse)
    latest = latest_by_key(quotes, ["symbol", "ts"], ["seq"]).select(*QUOTE_COLUMNS)
    writers.append_quote_log(latest, f"{run}/log")
    return writers.read_output(spark, f"{run}/log", writers.QUOTE_SCHEMA).select(*QUOTE_COLUMNS)


def flag_bad_quote_pages(spark: SparkSession, root: str) -> DataFrame:
    """seq, symbol and why a polled page gives no quote (NULL when it gives one)."""
    pages = load(spark, root, "quote_pages")
    flags = quote_src.flag_bad_quote_pages(pages)
    parsed = quote_src.parse_quote_pages(pages).select("seq", F.lit(True).alias("parsed"))
    joined = flags.join(pages.select("seq", F.upper("symbol").alias("symbol")), "seq") \
        .join(parsed, "seq", "left")
    error = F.coalesce(F.col("error"), F.when(F.col("parsed").isNull(), F.lit("bad_time")))
    return joined.select("seq", "symbol", error.alias("error"))


def minute_price_returns(spark: SparkSession, root: str) -> DataFrame:
    """One-minute close-to-close returns of the merged bar store: symbol, ts, r."""
    return series.minute_returns(merged_bars(spark, root))


def split_quote_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every entry of every back-to-back dump of each snapshot log."""
    return quote_src.split_snapshot_log(load(spark, root, "quote_logs")).select(
        "symbol", "seq", "ts", "day", "open", "high", "low", "close", "volume")


def compact_quote_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Folds every dump of each log into one row per ticker and time, later dumps winning."""
    out = out or fresh_dir(spark, "compact_quote_logs")
    entries = quote_src.split_snapshot_log(load(spark, root, "quote_logs"))
    compacted = latest_by_key(entries, ["symbol", "ts"], ["seq"])
    writers.clustered(compacted, ["symbol", "day"]).write.mode("overwrite").partitionBy("symbol").parquet(out)
    return writers.read_output(spark, out, writers.LOG_ENTRY_SCHEMA).select(
        "symbol", "ts", "day", "open", "high", "low", "close", "volume", "seq")


LOG_VALUES = {"day_open": "open", "day_high": "high", "day_low": "low", "last_price": "close", "day_volume": "volume"}


def extend_quote_log(polled: DataFrame, log: str) -> None:
    """Appends polled quotes to the log, then folds the touched tickers to one row per update time.

    A polled quote counts as written after every imported entry, and the poll with
    the greatest ``seq`` after the others.  Rows that are appended again fold away,
    and a fold that was stopped is finished first, so each step can be repeated.
    """
    spark = polled.sparkSession
    writers.finish_swap(spark, log, ["symbol"], writers.POLLED_LOG_SCHEMA, writers.balanced)
    writers.append_quote_log(polled, log)
    entries = writers.read_output(spark, log, writers.POLLED_LOG_SCHEMA)
    touched = entries.join(F.broadcast(polled.select("symbol").distinct()), "symbol", "left_semi")  # one row per ticker
    writers.swap_in(latest_by_key(touched, ["symbol", "ts"], ["polled", "seq"]), log, ["symbol"], writers.balanced)


def continue_quote_logs(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """Adds newly polled quotes to the quote log and compacts it; the text logs are imported once."""
    log = log or fresh_dir(spark, "continue_quote_logs")
    columns = ["symbol", "ts", "day", "open", "high", "low", "close", "volume", "polled"]
    if not path_exists(spark, f"{log}/_SUCCESS"):
        entries = latest_by_key(quote_src.split_snapshot_log(load(spark, root, "quote_logs")), ["symbol", "ts"], ["seq"])
        writers.write_table(entries.withColumn("polled", F.lit(False)), log, ["symbol"])
    polled = latest_quote_per_time(spark, root).withColumnsRenamed(LOG_VALUES).withColumn("polled", F.lit(True))
    extend_quote_log(polled, log)
    return writers.read_output(spark, log, writers.POLLED_LOG_SCHEMA).select(*columns)


def nse_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stored NSE bars, one per ticker and minute; of repeated ones that of the last file and key."""
    bars = bar_src.scan_bar_store(load(spark, root, "nse_bar_day_files"), NSE_ZONE, origin=True)
    return latest_by_key(bars.withColumn("minute", F.date_trunc("minute", "ts")), ["symbol", "minute"], ["path", "key"])


def nse_minute_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One NSE price per ticker and minute from quotes, and from stored bars where no quote is.

    Some bar files are on another price basis, so the bars of a day are brought to
    that of its quotes.  The series is written by ticker and day.
    """
    out = out or fresh_dir(spark, "nse_minute_prices")
    quotes = continue_quote_logs(spark, root, f"{out}/log").where("close is not null").withColumn("minute", F.date_trunc("minute", "ts"))
    quotes = latest_by_key(quotes.select("symbol", "minute", "ts", F.col("close").cast("double").alias("quote")), ["symbol", "minute"], ["ts"])
    bars = nse_minute_bars(spark, root).where("close is not null").select("symbol", "minute", F.col("close").cast("double").alias("bar"))
    writers.write_table(series.fill_from_bars(quotes, bars, NSE_ZONE), f"{out}/series", ["symbol", "day"])
    return writers.read_output(spark, f"{out}/series", writers.JOINED_PRICE_SCHEMA).select(
        "symbol", "minute", "day", "price", "source", "factor")


def quote_bar_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Polled quotes next to the stored bar of their minute; flags prices outside the bar's range."""
    bars = nse_minute_bars(spark, root)
    quotes = quotes_to_minutes(spark, root).select("symbol", "minute", "day", "last_price")
    price, known = F.col("last_price"), F.col("low").isNotNull() & F.col("high").isNotNull()
    return quotes.join(bars.select("symbol", "minute", "low", "high", "close"), ["symbol", "minute"]).select(
        "symbol", "minute", "day", "last_price", "low", "high", "close",
        F.when(known, (price < F.col("low")) | (price > F.col("high"))).alias("disagrees"))


def stored_quotes_upsert(batch: DataFrame, root: str, batch_id: int) -> None:
    """Merges one stream batch of quote pages into the stored quote table."""
    quotes = quote_src.parse_quote_pages(batch).select(*QUOTE_COLUMNS)
    upsert_batch(quotes, root, ["symbol", "ts"], ["seq"], ["symbol", "day"], key_decides=True)
