"""Near-duplicate groups of texts whose SimHash fingerprints differ in few bits.

The search is a generalised pigeonhole index.  The 64 bits are cut into parts
and each part gets its own distance threshold; if the thresholds add up to
``max_bits - parts + 1``, two fingerprints within ``max_bits`` agree within the
threshold of at least one part.  Correlated bits go into the same part, and
dynamic programming picks the thresholds (and the number of parts) with the
fewest expected candidates and probes, from statistics of all fingerprints.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.common import read_table, staged, with_row_key
from marketpulse.llm.components import components

BITS = 64
SEED = 42
HASHES_AT_ONCE = 1 << 16
PROBE_COST = 50.0  # a probe is a row to shuffle; it costs about as much as this many candidate checks


def text_fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of UTF-8 ``text`` as a signed integer.

    Words are runs without ASCII white space, A-Z lower-cased.  A bit is 1 if
    more than half of the shingle hashes have it.  A text shorter than one
    shingle counts as one; a text without words (or null) gives 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(joined)]))
    if len(starts) > shingle_words:
        starts, ends = starts[:1 - shingle_words or None], ends[shingle_words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), HASHES_AT_ONCE):
        spans = zip(starts[at:at + HASHES_AT_ONCE].tolist(), ends[at:at + HASHES_AT_ONCE].tolist(), strict=True)
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of a text column as a bigint column."""
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts.cast(pa.large_binary())],
                        pa.int64())

    return simhash(text)


def shared_bits(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints and how many have bits i and j both set, over all rows."""
    def count(batches):
        total, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
            total += bits.T @ bits
            rows += len(values)
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(i * BITS + j, -1), pa.int64()),
             pa.array(np.append(total[i, j], rows).astype(np.int64), pa.int64())], ["cell", "n"])

    cells = prints.select("fp").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect()
    both = np.zeros(BITS * BITS)
    rows = 0
    for cell, n in cells:
        if cell < 0:
            rows = n
        else:
            both[cell] = n
    return rows, both.reshape(BITS, BITS)


def correlated_parts(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Cuts the bits into ``parts`` groups of nearly equal width, correlated bits together."""
    share = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tie = np.abs(both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(tie, 0)
    free, out = list(range(BITS)), []
    for k in range(parts):
        width = len(free) // (parts - k)
        part = [max(free, key=lambda b: tie[b, free].sum())]
        free.remove(part[0])
        while len(part) < width:
            part.append(max(free, key=lambda b: tie[b, part].sum()))
            free.remove(part[-1])
        out.append(sorted(part))
    return out


def ball_size(width: int, radius: int) -> int:
    """How many values of ``width`` bits lie within ``radius`` bits of a given one."""
    size, layer = 0, 1
    for d in range(min(width, radius) + 1):
        size += layer
        layer = layer * (width - d) // (d + 1)
    return size


def plan_parts(rows: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """The parts to probe, each with its threshold, at the least expected cost.

    A threshold of -1 leaves a part out.  The expected candidates of a part
    follow from how often two random fingerprints agree on each of its bits.
    """
    rows = max(rows, 1)
    share = np.diag(both) / rows
    agree = share ** 2 + (1 - share) ** 2
    best = (float("inf"), [])
    for parts in range(1, max_bits + 2):
        cut = correlated_parts(rows, both, parts)
        # least[s]: the cheapest thresholds so far whose values plus one add up to s
        least = {0: (0.0, [])}
        for part in cut:
            chance = np.array([1.0])
            for b in part:
                chance = np.convolve(chance, [agree[b], 1 - agree[b]])
            step: dict[int, tuple[float, list]] = {}
            for spent, (cost, chosen) in least.items():
                for t in range(-1, max_bits + 1 - spent):
                    extra = 0.0 if t < 0 else (rows * rows * chance[:t + 1].sum()
                                               + PROBE_COST * rows * ball_size(len(part), t))
                    option = (cost + extra, [*chosen, (part, t)])
                    if spent + t + 1 not in step or option[0] < step[spent + t + 1][0]:
                        step[spent + t + 1] = option
            least = step
        best = min(best, least[max_bits + 1], key=lambda x: x[0])
    return [(part, t) for part, t in best[1] if t >= 0]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def probes(prints: DataFrame, plan: list[tuple[list[int], int]], near: bool) -> DataFrame:
    """One row per fingerprint and part (``near``: and value within the part's threshold)."""
    rows = []
    for k, (part, radius) in enumerate(plan):
        bits = [1 << (BITS - 1 - b) for b in part]
        flips = [sum(c) for d in range(radius + 1 if near else 1) for c in combinations(bits, d)]
        rows.append(F.struct(F.lit(k).alias("part"), F.lit(signed(sum(bits))).alias("mask"),
                             F.array(*[F.lit(signed(f)) for f in flips]).alias("flips")))
    return (prints.withColumn("p", F.explode(F.array(*[F.struct(r["part"], r["mask"]) for r in rows]))
                              if not near else F.explode(F.array(*rows)))
            .select("*", F.col("p.part").alias("part"),
                    (F.explode(F.transform("p.flips", lambda f: F.col("fp").bitwiseAND(F.col("p.mask"))
                                           .bitwiseXOR(f))) if near
                     else F.col("fp").bitwiseAND(F.col("p.mask"))).alias("value")).drop("p"))


def link_groups(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Groups of fingerprints joined by chains of links of at most ``max_bits`` bits.

    ``prints`` holds distinct fingerprints ``fp`` with the number of ``copies``.
    Returns ``node`` (a fingerprint) and ``root`` (the group) for every
    fingerprint that has a link.

    A cloud of near copies shares its index entries, so checking all pairs of an
    entry would grow with the square of the cloud.  First every fingerprint is
    compared with the commonest one of each of its entries only; the groups this
    gives are then left out against themselves, and only pairs that could join
    two different groups are checked.  No link between groups is lost.
    """
    rows, both = shared_bits(prints)
    plan = plan_parts(rows, both, max_bits)
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_bits

    members = probes(prints, plan, near=False)
    heads = (members.groupBy("part", "value").agg(F.max(F.struct("copies", "fp"))["fp"].alias("other"),
                                                  F.count("*").alias("n")).where("n > 1").drop("n"))
    first = components(members.join(heads, ["part", "value"]).where(near)
                       .select(F.col("fp").alias("a"), F.col("other").alias("b")))
    first = staged(first, "groups")

    # Each entry's largest group: its own pairs need no check.
    sizes = first.groupBy("root").agg(F.count("*").alias("size"))
    grouped = staged(prints.select("fp").join(first.withColumnRenamed("node", "fp"), "fp", "left")
                     .join(sizes, "root", "left")
                     .select("fp", F.coalesce("root", "fp").alias("root"), F.coalesce("size", F.lit(1)).alias("size")),
                     "grouped")
    members = probes(grouped, plan, near=False)
    largest = (members.groupBy("part", "value").agg(F.max(F.struct("size", "root"))["root"].alias("main")))
    entries = (members.join(largest, ["part", "value"])
               .select("part", "value", (F.col("root") == F.col("main")).alias("inner"),
                       F.col("fp").alias("other"), F.col("root").alias("other_root")))
    seekers = (probes(grouped, plan, near=True).join(largest, ["part", "value"])
               .withColumn("inner", F.explode(F.when(F.col("root") == F.col("main"), F.array(F.lit(False)))
                                              .otherwise(F.array(F.lit(False), F.lit(True))))))
    across = (seekers.join(entries, ["part", "value", "inner"]).where(near & (F.col("root") != F.col("other_root")))
              .select(F.col("root").alias("a"), F.col("other_root").alias("b")))
    joined = components(across).select(F.col("node").alias("root"), F.col("root").alias("top"))
    return (grouped.join(joined, "root", "left")
            .select(F.col("fp").alias("node"), F.coalesce("top", "root").alias("root"),
                    (F.col("top").isNotNull() | (F.col("size") > 1)).alias("linked"))
            .where("linked").drop("linked"))


def near_duplicates(docs: DataFrame, key: str, text: str, shingle_words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """The near-duplicate group of every row of ``docs``.

    Returns ``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest key reachable over links of at most ``max_bits`` bits, itself
    included.  Null and blank texts have fingerprint zero and link like any
    other.  Repeated keys give repeated rows; a null key takes the group's
    smallest key; other columns of ``docs`` are not read.  An empty table gives
    an empty result.
    """
    rows = staged(docs.select(F.col(key).alias("key"), fingerprints(F.col(text), shingle_words).alias("fp")),
                  "fingerprints")
    prints = staged(rows.groupBy("fp").agg(F.min("key").alias("first"), F.count("*").alias("copies")), "distinct")
    groups = link_groups(prints, max_bits)
    placed = prints.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
    tops = placed.where("root is not null").groupBy("root").agg(F.min("first").alias("top"))
    placed = (placed.join(tops, "root", "left").where("copies > 1 or top is not null")
              .select("fp", F.coalesce("top", "first").alias("component_id")))
    return (rows.join(placed, "fp", "left")
            .select(F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    F.coalesce("component_id", "key").alias("component_id")))


def keep_one_of_each(docs: DataFrame, key: str, text: str, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest key.

    All columns stay.  Rows that share key and text are copies, too.
    """
    rows, row = with_row_key(docs, key, text)
    groups = staged(near_duplicates(rows, row, text, shingle_words, max_bits), "groups")
    copies = groups.where(F.col(row) != F.col("component_id")).select(row)
    kept = rows.join(copies, row, "left_anti")
    repeated = groups.groupBy(row).count().where("count > 1").select(row)
    if not repeated.isEmpty():
        kept = kept.join(repeated, row, "left_anti").union(kept.join(repeated, row, "left_semi").dropDuplicates([row]))
    return kept.select(docs.columns)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 bits apart."""
    return near_duplicates(read_table(spark, root, "documents"), "doc_id", "text", shingle_words=4, max_bits=4)
