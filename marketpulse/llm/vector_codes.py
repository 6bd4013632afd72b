"""Vectors compressed to one codebook index per part; nearest entries are found through a GNAT."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.common import free_name, read_table, staged

SCALE = 4096  # a component becomes floor(SCALE * x)
LARGEST = 1 << 27  # of a scaled component: squared distances then stay exact in 64 bits
DEGREE = 4  # split points of a tree node


class EntryTree:
    """A geometric near-neighbour access tree over the entries of one codebook.

    A node holds up to ``DEGREE`` split points; every other entry belongs to the
    split point nearest to it.  For each split point and each child the node keeps
    the least and greatest distance from the point to the child's entries.
    """

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None):
        members = np.arange(len(entries)) if members is None else members
        splits = [members[0]]  # each further split point lies farthest from those before
        while len(splits) < min(DEGREE, len(members)):
            gaps = np.min([squared(entries[members], entries[s]) for s in splits], axis=0)
            gaps[np.isin(members, splits)] = -1
            splits.append(members[np.argmax(gaps)])
        self.splits = np.array(splits)
        self.points = entries[self.splits]
        rest = members[~np.isin(members, splits)]
        self.children, self.ranges = [], []
        if len(rest):
            gaps = np.array([squared(entries[rest], p) for p in self.points])
            owner = gaps.argmin(axis=0)
            for child in np.unique(owner):
                self.children.append(EntryTree(entries, rest[owner == child]))
                roots = np.sqrt(gaps[:, owner == child].astype(float))
                self.ranges.append((below(roots.min(axis=1)), above(roots.max(axis=1))))

    def search(self, vectors: np.ndarray, rows: np.ndarray, best: np.ndarray, entry: np.ndarray) -> None:
        """Lowers ``best`` (squared distance) and ``entry`` of ``rows`` to the nearest entry below this node.

        Distances are compared as integers, ties going to the lower entry.  A child is
        passed over only if its nearest possible entry is strictly farther than the best
        one so far, with every root rounded to the safe side.
        """
        gaps = np.array([squared(vectors[rows], p) for p in self.points])
        for split, gap in zip(self.splits, gaps, strict=True):
            closer = (gap < best[rows]) | ((gap == best[rows]) & (split < entry[rows]))
            best[rows[closer]], entry[rows[closer]] = gap[closer], split
        roots = np.sqrt(gaps.astype(float))
        for child, (least, most) in zip(self.children, self.ranges, strict=True):
            nearest = np.maximum(below(roots) - most[:, None], least[:, None] - above(roots)).max(axis=0)
            open_ = below(nearest) <= above(np.sqrt(best[rows].astype(float)))
            if open_.any():
                child.search(vectors, rows[open_], best, entry)


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((vectors - point) ** 2).sum(axis=1)


def below(x: np.ndarray) -> np.ndarray:
    return x - np.abs(x) * 1e-12


def above(x: np.ndarray) -> np.ndarray:
    return x + np.abs(x) * 1e-12


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of each part of each vector; both have shape (vectors, parts)."""
    parts, _, width = codebooks.shape
    entry = np.full((len(vectors), parts), np.iinfo(np.int64).max)
    best = entry.copy()
    for part, entries in enumerate(codebooks):
        EntryTree(entries).search(vectors[:, part * width:(part + 1) * width], np.arange(len(vectors)),
                                  best[:, part], entry[:, part])
    return entry, best


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(-1, width)


def whole_numbers(rows: DataFrame, vector: str) -> DataFrame:
    """``rows`` whose vector has no null or non-finite part, each component x as floor(4096 x).

    A null vector goes too.  A component beyond the range in which distances stay
    exact fails the job.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform(vector, lambda x: F.when(F.abs(x) < LARGEST / SCALE, F.floor(x.cast("double") * SCALE))
                         .otherwise(F.raise_error(F.lit(f"a component is not below {LARGEST // SCALE}")).cast("bigint")))
    return rows.where(F.col(vector).isNotNull() & ~bad).withColumn(vector, scaled)


def learn_codebooks(vectors: DataFrame, key: str, vector: str, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks of all parts, shape (parts, entries, width), from whole-number vectors.

    They start as the vectors with the smallest keys.  In each round a task adds up
    its own vectors for each entry, so only ``entries`` times the vector's length
    sums travel, to be added by Spark.
    """
    first = vectors.orderBy(F.asc_nulls_last(key), vector).limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    width = len(first[0][vector])
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    start = np.array([r[vector] for r in first], np.int64).reshape(len(first), parts, -1)
    codebooks = start.transpose(1, 0, 2).copy()

    for _ in range(rounds):
        def add_up(batches, codebooks=codebooks):
            sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
            for batch in batches:
                found = matrix(batch.column(0), width)
                entry, _ = nearest_entries(found, codebooks)
                for part, values in enumerate(np.split(found, parts, axis=1)):
                    np.add.at(sums[part], entry[:, part], values)
                    counts[part] += np.bincount(entry[:, part], minlength=counts.shape[1])
            place = np.arange(sums.size)
            used = np.repeat(counts.ravel(), sums.shape[2])
            yield pa.RecordBatch.from_arrays([pa.array(a[used > 0]) for a in (place, sums.ravel(), used)],
                                             ["place", "total", "n"])

        moved = (vectors.select(vector).mapInArrow(add_up, "place bigint, total bigint, n bigint")
                 .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
        codebooks = codebooks.copy()
        for r in moved:
            codebooks.flat[r.place] = r.total // r.n
    return codebooks


def compress(rows: DataFrame, key: str, vector: str, parts: int = 8, entries: int = 16,
             rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with ``code`` and ``error`` in place of ``vector``, and the codebooks.

    Each vector is cut into equal ``parts``; each part has a codebook of at most
    ``entries`` entries, moved to the mean of their parts in each round.  ``code``
    holds one entry index per part, ``error`` the sum of squared distances in
    whole numbers.  Rows without a usable vector are left out
    (:func:`whole_numbers`); null keys come last when codebooks start; an empty
    table gives no rows and codebooks without entries.  All vectors must have the
    same length, a multiple of ``parts``.
    """
    code, error = free_name(rows, "code"), free_name(rows, "error")
    vectors = staged(whole_numbers(rows, vector), "vectors")
    codebooks = learn_codebooks(vectors, key, vector, parts, entries, rounds)

    @F.arrow_udf("code array<bigint>, error bigint")
    def encode(column: pa.Array) -> pa.Array:
        entry, best = nearest_entries(matrix(column, codebooks.shape[0] * codebooks.shape[2]), codebooks)
        return pa.StructArray.from_arrays([pa.array(list(entry), pa.list_(pa.int64())), pa.array(best.sum(axis=1))],
                                          ["code", "error"])

    coded = vectors.withColumn(vector, encode(vector))
    return coded.select(*[c for c in rows.columns if c != vector], F.col(vector).getField("code").alias(code),
                        F.col(vector).getField("error").alias(error)), codebooks


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings, their errors and the errors of all rows with the same label."""
    rows = read_table(spark, root, "embeddings").select("vec_id", "label", "embedding")
    coded, codebooks = compress(rows, "vec_id", "embedding")
    written = ",".join(map(str, codebooks.ravel().tolist()))
    coded = staged(coded.select("vec_id", "label", "error", F.array_join(
        F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "").alias("code")), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(written.encode()).hexdigest()).alias("codebooks_sha256"))
