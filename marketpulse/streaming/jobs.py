"""Streaming jobs over raw post messages and quote pages.

Every job takes a streaming DataFrame (any source: files, Kafka, ...), a sink
folder and a checkpoint folder.  Sinks are either file sinks, which commit
exactly once through the checkpoint, or ``foreachBatch`` writers that make
each batch's effect idempotent (a replayed batch overwrites its own output),
so a restart after a failure neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketpulse.functions.times import post_time, utc_date, utc_day_key
from marketpulse.operators.entities import named_entities, names_any
from marketpulse.operators.filters import subscription_condition
from marketpulse.operators.merge import latest_by_key
from marketpulse.operators.sentiment import score_sql
from marketpulse.session import path_exists
from marketpulse.sinks.writers import balanced, finish_swap, read_output, swap_in
from marketpulse.sources.quotes import parse_quote_pages
from marketpulse.sources.stream import keep_statuses

LAKE_FILE_ROWS = 10_000
# Ends a message in the lake: a control character that JSON text cannot hold, unlike a line end.
MESSAGE_END = "\x1e"


def _start(writer, trigger: dict | None) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger).start()


def post_messages(messages: DataFrame) -> DataFrame:
    """Post messages with their creation instant ``event_ts``; unparseable times dropped."""
    posts = keep_statuses(messages)
    return (posts.withColumn("event_ts", post_time(F.col("created_at")))
            .where(F.col("event_ts").isNotNull()))


def stream_posts_to_lake(messages: DataFrame, root: str, checkpoint: str,
                         trigger: dict | None = None,
                         max_rows_per_file: int = LAKE_FILE_ROWS) -> StreamingQuery:
    """Files every post body unchanged under ``day_key=yyyyMMdd`` of its creation day.

    There is no watermark: late posts are filed under their own day, never
    dropped.  The file sink commits through the checkpoint, so a restart
    neither loses nor repeats a row.
    """
    posts = post_messages(messages).select(
        "body", utc_day_key(F.col("event_ts")).alias("day_key"))
    writer = (posts.writeStream.format("text").outputMode("append")
              .partitionBy("day_key").option("lineSep", MESSAGE_END).option("maxRecordsPerFile", max_rows_per_file)
              .option("checkpointLocation", checkpoint).option("path", root))
    return _start(writer, trigger)


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """body, event_ts and day_key of a post lake written by :func:`stream_posts_to_lake`."""
    lake = spark.read.schema("value string, day_key string").option("lineSep", MESSAGE_END).text(root)
    created = F.get_json_object("value", "$.created_at")
    return lake.select(F.col("value").alias("body"), post_time(created).alias("event_ts"),
                       "day_key")


def subscribed_posts(messages: DataFrame, track=None, langs=None, follow=None,
                     boxes=None) -> DataFrame:
    """msg_no, id, event_ts and body of post messages matching the subscription."""
    posts = post_messages(messages)
    v = F.col("v")
    coords = F.try_variant_get(v, "$.coordinates.coordinates", "array<double>")
    lon = F.when(F.size(coords) >= 2, F.get(coords, 0))
    lat = F.when(F.size(coords) >= 2, F.get(coords, 1))
    cond = subscription_condition(
        F.try_variant_get(v, "$.text", "string"), F.try_variant_get(v, "$.user.id", "bigint"),
        lon, lat, F.try_variant_get(v, "$.lang", "string"), track, langs, follow, boxes)
    if cond is not None:
        posts = posts.where(cond)
    return posts.select("msg_no", "id", "event_ts", "body")


def stream_filtered_posts(messages: DataFrame, root: str, checkpoint: str, track=None,
                          langs=None, follow=None, boxes=None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Appends matching posts (body unchanged) to a Parquet sink."""
    posts = subscribed_posts(messages, track, langs, follow, boxes)
    writer = (posts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", root))
    return _start(writer, trigger)


def _keep_latest(root: str, keys: list[str], partition_cols: list[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer for update-mode streams: the table holds one row per key, of its latest batch.

    The partition must follow from the key.  A batch rewrites only the partitions it
    updates, so the table grows with its keys, not with the batches; a replay changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), root, keys, ["batch_id"],
                     partition_cols, key_decides=True)
    return write


def stream_latest_quotes(pages: DataFrame, root: str, checkpoint: str,
                         lateness: str = "10 minutes", trigger: dict | None = None) -> StreamingQuery:
    """Last polled value per ticker and update time, with state bounded by a watermark.

    Rows more than ``lateness`` behind the latest update time seen may be
    dropped.  Updates are merged into the table below ``root`` as they happen.
    """
    quotes = parse_quote_pages(pages)
    latest = (quotes.withWatermark("ts", lateness).groupBy("symbol", "ts")
              .agg(F.max_by(F.struct("last_price", "day_volume", "seq"), "seq").alias("q"))
              .select("symbol", "ts", "q.last_price", "q.day_volume", "q.seq", utc_date(F.col("ts")).alias("day")))
    writer = (latest.writeStream.outputMode("update").foreachBatch(_keep_latest(root, ["symbol", "ts"], ["symbol", "day"]))
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


def partitions_of(rows: DataFrame, partition_cols: Sequence[str]) -> Column:
    """A condition on ``partition_cols`` alone that every partition in ``rows`` meets.

    It lists the values that occur, so the scan of a stored table skips all other
    folders.  The values are as few as the folders that ``rows`` reaches.
    """
    found = rows.select(*partition_cols).distinct().collect()
    condition = F.lit(bool(found))
    for n, c in enumerate(partition_cols):
        values = {r[n] for r in found}
        held = F.col(c).isin(sorted(values - {None}))
        condition = condition & (held | F.col(c).isNull() if None in values else held)
    return condition


def in_stored_partitions(incoming: DataFrame, root: str, keys: list[str], partition_cols: list[str]) -> DataFrame:
    """``incoming`` with the partition columns under which each known key is stored; new keys are noted.

    The folder ``_keys`` below the table maps keys to partitions, so the table itself
    is not read.  Each batch adds its new keys, sorted; a look-up skips files outside
    the batch's range of keys, which is most of them where keys grow with time.
    A table without the map gets one from its rows.
    """
    spark, index = incoming.sparkSession, f"{root}/_keys"
    homes = incoming.select(*keys, F.struct(*partition_cols).alias("home"))

    def note(rows: DataFrame) -> None:
        balanced(rows, keys).sortWithinPartitions(*keys).write.mode("append").parquet(index)

    if not path_exists(spark, f"{index}/_SUCCESS"):
        note(read_output(spark, root, incoming.schema).select(*keys, F.struct(*partition_cols).alias("home")))
    low, high = incoming.agg(F.min(keys[0]), F.max(keys[0])).first()
    known = spark.read.schema(homes.schema).parquet(index).where(F.col(keys[0]).between(low, high))
    note(homes.join(known, keys, "left_anti"))
    placed = incoming.join(spark.read.schema(homes.schema).parquet(index).where(F.col(keys[0]).between(low, high)), keys)
    return placed.select(*[F.col(f"home.{c}").alias(c) if c in partition_cols else F.col(c) for c in incoming.columns])


def upsert_batch(batch: DataFrame, root: str, keys: Sequence[str], order: Sequence[str],
                 partition_cols: Sequence[str], key_decides: bool = False) -> None:
    """Merges one batch into a stored table: per key the greatest ``order`` wins.

    Only partitions the batch touches are read and rewritten.  A key stays in the
    partition that holds it, even if the partition columns of a later row differ, so
    it is stored once; with ``key_decides`` the partition follows from the key and
    needs no look-up.  Rows with a null key are left out.  A swap that an earlier run did
    not finish is finished first, and merging the same batch twice gives the same table.
    """
    spark = batch.sparkSession
    keys, partition_cols = list(keys), list(partition_cols)
    incoming = latest_by_key(batch.dropna(subset=keys), keys, order)
    schema = incoming.schema
    finish_swap(spark, root, partition_cols, schema, balanced)
    incoming.write.mode("overwrite").parquet(f"{root}/_batch")
    incoming = spark.read.schema(schema).parquet(f"{root}/_batch")
    if incoming.isEmpty():
        return
    if not key_decides:
        incoming = in_stored_partitions(incoming, root, keys, partition_cols)
    stored = read_output(spark, root, schema).where(partitions_of(incoming, partition_cols))
    swap_in(latest_by_key(stored.select(incoming.columns).unionByName(incoming), keys, order), root, partition_cols, balanced)


def stream_upsert(stream: DataFrame, root: str, checkpoint: str, keys: Sequence[str],
                  order: Sequence[str], partition_cols: Sequence[str],
                  trigger: dict | None = None) -> StreamingQuery:
    """Upserts a stream into a partitioned table keyed by ``keys``, losslessly."""
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, root, keys, order, partition_cols)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def stream_minute_sentiment(messages: DataFrame, pairs: list[tuple[str, str]], weight_sql: str,
                            root: str, checkpoint: str, lateness: str = "3 days",
                            trigger: dict | None = None) -> StreamingQuery:
    """Per-entity one-minute tumbling windows of mean follower-scaled sentiment.

    Emits window updates as posts arrive (update mode) with state kept until
    the watermark passes ``lateness``; each carries the window's current mean and
    replaces the one stored before.
    """
    posts = post_messages(messages)
    text = F.try_variant_get("v", "$.text", "string")
    followers = F.try_variant_get("v", "$.user.followers_count", "bigint")
    scored = (posts.select(F.col("event_ts").alias("ts"), text.alias("text"),
                           followers.alias("followers"))
              .where(F.col("text").isNotNull())
              .where(names_any("text", pairs))
              .withColumn("entities", named_entities("text", pairs))
              .withColumn("score", F.expr(score_sql("text", weight_sql)))
              .select("ts", F.explode("entities").alias("entity"),
                      (F.col("followers") * F.col("score")).alias("net")))
    windows = (scored.withWatermark("ts", lateness)
               .groupBy("entity", F.window("ts", "1 minute"))
               .agg(F.avg("net").alias("avg_net_sentiment"))
               .select("entity", F.col("window.start").alias("minute"),
                       utc_date(F.col("window.start")).alias("day"),
                       (F.col("avg_net_sentiment") + F.lit(0.0)).alias("avg_net_sentiment")))
    writer = (windows.writeStream.outputMode("update").foreachBatch(_keep_latest(root, ["entity", "minute"], ["entity", "day"]))
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)
