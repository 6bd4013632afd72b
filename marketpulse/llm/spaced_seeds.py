"""Benchmark passages in training text, found by spaced seeds.

A seed is a mask over consecutive words that reads only some positions, so a
replaced word in a gap does not hide a copied passage.  Seeds of benchmark and
training text are joined by hash, and the words around each hit are compared
position by position.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.common import read_table, staged

# Five words are read by each.  Together they meet every way to replace a fifth of seven to ten words.
MASKS = ("11111", "110111", "1101011", "11001011")
FILTER_BITS = 25
STRETCH = 1 << 20  # bytes hashed at a time
BASE = 0x9E3779B97F4A7C15
STEP = np.uint64(0xBF58476D1CE4E5B9)
# Bytes of words keep their value: lower-case letters, digits and all non-ASCII.
WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_powers: list[np.ndarray] = []


def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    if not _powers:
        for base in (BASE, pow(BASE, -1, 1 << 64)):
            _powers.append(np.cumprod(np.full(2 * STRETCH, base, np.uint64)))
    return _powers[0], _powers[1]


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each lower-cased word (run of letters and digits) of ``text``."""
    data, out, at = text.lower().encode(), [], 0
    up, down = powers()
    while at < len(data):
        end = min(len(data), at + STRETCH)
        while end < len(data) and end < at + 2 * STRETCH - 2 and WORD_BYTE[data[end]]:
            end += 1  # a word is not cut
        part = np.frombuffer(data, np.uint8, end - at, at)
        inside = np.concatenate(([False], WORD_BYTE[part], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * up[:len(part)], dtype=np.uint64)))
        out.append((sums[ends] - sums[starts]) * down[starts] * STEP)
        at = end
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def seed_hashes(words: np.ndarray) -> list[np.ndarray]:
    """For each mask, the hash of the words it reads at every position."""
    found = []
    for mask in MASKS:
        n = max(0, len(words) - len(mask) + 1)
        code = np.full(n, len(mask), np.uint64)
        for at in (i for i, c in enumerate(mask) if c == "1"):
            code = (code ^ (code >> np.uint64(29))) * STEP + words[at:at + n]
        found.append((code ^ (code >> np.uint64(32))) * STEP)
    return found


def passages(texts: DataFrame, key: str, text: str, reach: int, known: np.ndarray | None = None) -> DataFrame:
    """Word hashes of the stretches of text that hold a seed of ``known``.

    ``known`` is a bit filter over seed hashes; without it a text is one stretch
    with all its seeds.  Returns ``key``, ``passage`` (a hash of the stretch),
    ``words`` and ``seeds`` with their position ``at`` in the stretch; ``reach``
    words on either side of a seed belong to it.
    """
    span = max(map(len, MASKS))

    def cut(batches):
        for batch in batches:
            rows, ids, words, seeds = [], [], [], []
            for i, value in enumerate(batch.column(1)):
                hashes = word_hashes(value.as_py() or "")
                codes = seed_hashes(hashes)
                if known is not None:
                    hits = []
                    for code in codes:
                        slot = code >> np.uint64(64 - FILTER_BITS)
                        hits.append(np.flatnonzero(known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1))
                else:
                    hits = [np.arange(len(c)) for c in codes]
                at = np.concatenate(hits)
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, code = at[order], np.concatenate([c[h] for c, h in zip(codes, hits, strict=True)])[order]
                breaks = np.flatnonzero(np.diff(at) > 2 * reach + span) + 1 if known is not None else []
                for where, found in zip(np.split(at, breaks), np.split(code, breaks), strict=True):
                    begin = max(0, where[0] - reach) if known is not None else 0
                    end = where[-1] + span + reach if known is not None else len(hashes)
                    piece = hashes[begin:end]
                    rows.append(i)
                    ids.append(xxhash.xxh64_intdigest(piece.tobytes()) - (1 << 63))
                    words.append(piece.view(np.int64))
                    seeds.append([{"hash": h, "at": a} for h, a in
                                  zip(found.view(np.int64).tolist(), (where - begin).tolist(), strict=True)])
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(ids, pa.int64()),
                     pa.array(words, pa.list_(pa.int64())),
                     pa.array(seeds, pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int32())])))],
                    ["key", "passage", "words", "seeds"])

    rows = texts.select(key, text)
    return rows.mapInArrow(cut, f"key {rows.schema[0].dataType.simpleString()}, passage bigint, "
                                "words array<bigint>, seeds array<struct<hash: bigint, at: int>>")


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bit per hash prefix that occurs in ``seeds``: 4 MB whatever their number."""
    slots = seeds.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("slot"))
    rows = slots.groupBy(F.expr("slot >> 3").alias("byte")).agg(
        F.expr("bit_or(1 << cast(slot & 7 as int))").alias("bits")).toArrow()
    known = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    known[rows["byte"].to_numpy()] = rows["bits"].to_numpy()
    return known


def benchmark_overlaps(docs: DataFrame, key: str, text: str, benchmark: DataFrame, item: str, item_text: str,
                       least_words: int = 10, similarity: float = 0.8) -> DataFrame:
    """Benchmark items that a text repeats, some words of them perhaps replaced.

    An overlap counts if, at one alignment, some ``least_words`` consecutive words
    (all of a shorter item) agree in at least ``similarity`` of their positions.
    Returns ``key``, ``item``, ``matched_words`` and ``similarity`` (of the best
    such stretch), one row for each pair.  Items of fewer than five words hold
    no seed and are never reported, and five or six words with one replaced may be
    missed; null and empty texts have no overlap.  Rows
    that share a key count as one document.
    """
    items = staged(passages(benchmark, item, item_text, least_words), "benchmark")
    wanted = staged(items.select(F.col("key").alias("item"), "passage", F.explode("seeds").alias("s"))
                    .select("passage", "s.hash", F.col("s.at").alias("item_at")).distinct(), "seeds")
    found = staged(passages(docs, key, text, least_words, seed_filter(wanted)), "passages")
    # Copies of a passage are compared once.
    distinct = found.groupBy("passage").agg(F.first("words").alias("words"), F.first("seeds").alias("seeds"))
    hits = (distinct.select("passage", F.explode("seeds").alias("s")).select("passage", "s.hash", "s.at")
            .join(wanted.withColumnRenamed("passage", "item_passage"), "hash")
            .select("passage", "item_passage", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    item_words = items.groupBy(F.col("passage").alias("item_passage")).agg(F.first("words").alias("item_words"))
    begin = F.greatest(F.lit(0), F.col("shift"))
    length = F.least(F.size("words"), F.col("shift") + F.size("item_words")) - begin
    same = F.zip_with(F.slice("words", begin + 1, length), F.slice("item_words", begin - F.col("shift") + 1, length),
                      lambda a, b: (a == b).cast("int"))
    width = F.least(F.lit(least_words), F.size("item_words"))
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("same") - width + 1),
                                   lambda i: F.aggregate(F.slice("same", i, width), F.lit(0), lambda s, x: s + x)))
    matched = (hits.join(distinct.select("passage", "words"), "passage").join(item_words, "item_passage")
               .withColumn("same", same).where(F.size("same") >= width).withColumn("similarity", best / width)
               .where(F.col("similarity") >= similarity)
               .select("passage", "item_passage", "similarity",
                       F.aggregate("same", F.lit(0), lambda s, x: s + x).alias("matched_words")))
    return (found.select("key", "passage").join(matched, "passage")
            .join(items.select(F.col("key").alias("item"), F.col("passage").alias("item_passage")), "item_passage")
            .groupBy(F.col("key").alias(key), F.col("item").alias(item))
            .agg(F.max("matched_words").cast("bigint").alias("matched_words"), F.max("similarity").alias("similarity")))


def documents_with_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item."""
    return benchmark_overlaps(read_table(spark, root, "documents"), "doc_id", "text",
                              read_table(spark, root, "benchmark"), "item_id", "text")
