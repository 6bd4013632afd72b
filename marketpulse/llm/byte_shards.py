"""Contiguous shards of nearly equal byte size, cut from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.llm.common import read_table, staged

ROW_BYTES = 8  # what a row takes beside its text


def shard_by_bytes(docs: DataFrame, key: str, text: str, shards: int = 24) -> DataFrame:
    """Puts every row of ``docs`` into one of ``shards`` contiguous shards.

    Rows are ordered by a hash of their text and then by ``key``, so equal texts
    are neighbours.  Each range partition contributes its total size; the running
    sum of these totals gives every partition its offset, and the sum within the
    partition gives every row its place in the global byte order.  A row goes to
    the shard that holds its middle byte, so a shard's size differs from the
    target by less than one row at either end.

    Only sizes and hashes are moved, never texts.  Returns ``key``, ``size``
    (UTF-8 bytes plus 8; a null text has none), ``text_crc32``, ``law``
    (``bytes``), ``shard``, ``slot`` (the row's place in its shard, gapless from
    0) and ``grown_shard`` (null: a further shard moves every cut).  Null and
    repeated keys are rows like any other; with fewer rows than shards some
    shards stay empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), (F.octet_length(body) + F.lit(ROW_BYTES)).cast("bigint").alias("size"),
                       F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("text_hash"))
    ranges = staged(rows.repartitionByRange("text_hash", "key").withColumn("part", F.spark_partition_id()),
                    "ranges")

    # One row per range partition: a running sum over these is small at any input size.
    totals = ranges.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
                            F.sum("bytes").over(Window.orderBy("part").rowsBetween(
                                Window.unboundedPreceding, Window.unboundedFollowing)).alias("all_bytes"))
    within = Window.partitionBy("part").orderBy("text_hash", "key", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = (ranges.withColumn("end", F.sum("size").over(within)).withColumn("nth", F.count("*").over(within))
              .join(offsets, "part")
              .withColumn("row", F.col("rows_before") + F.col("nth") - 1)
              .withColumn("shard", F.expr(f"""least({shards - 1}, cast(floor(
                  (cast(2 * (bytes_before + end) - size as decimal(38, 0)) * {shards}) / (2 * all_bytes)) as int))""")))
    placed = staged(placed.select("key", "size", "text_crc32", "shard", "row"), "placed")
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return (placed.join(F.broadcast(firsts), "shard")  # at most one row per shard
            .select(F.col("key").alias(key), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("row") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal byte size."""
    return shard_by_bytes(read_table(spark, root, "documents"), "doc_id", "text", shards=24)
