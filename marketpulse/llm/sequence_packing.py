"""Documents packed into as few training sequences of a fixed length as best-fit decreasing needs."""

from __future__ import annotations

import functools
import os
import string
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.llm.common import free_name, read_table, staged

CACHED_WORDS = 400_000  # bounds a worker's memory; a word that is not cached is encoded again
OUTPUT_BYTES = 1 << 23
LAST_PLAIN_LETTER = "\u0250"  # below it, letters are in composed form and have one lower-case form
RANK_BITS = 44  # of a row's number among the rows of its size


class WordIds(dict):
    """UTF-8 words without A-Z to their token ids as little-endian 32-bit integers, encoded when first met."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a document are ordinary text
        self.model = self.tokenizer.model
        # The printable characters that stand for bytes: themselves, else the next ones from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [byte for byte in range(256) if byte not in shown]
        self.symbols = {byte: 256 + n for n, byte in enumerate(hidden)}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if word.isalpha():  # plain ASCII, the commonest case
            ids = self[word] = array("I", [token.id for token in self.model.tokenize(word.decode())]).tobytes()
            return ids
        written = word.decode("utf-8", "replace")
        stem = written.rstrip(string.punctuation)
        if len(stem) < len(written) and stem[-1:].lower()[-1:].isalnum():
            # Marks behind a letter or digit are encoded by themselves.
            ids = self[stem.encode()] + self[written[len(stem):].encode()]
        else:
            plain = written.lower()
            if plain.isalpha() and max(plain) < LAST_PLAIN_LETTER:
                shown = plain.encode().decode("latin-1").translate(self.symbols)
                found = [token.id for token in self.model.tokenize(shown)]
            else:
                found = self.tokenizer.encode(written, add_special_tokens=False).ids
            ids = array("I", found).tobytes()
        self[word] = ids
        return ids


@functools.lru_cache(1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def encode_pieces(docs: DataFrame, key: str, text: str, tokenizer_path: str, capacity: int = 4096,
                  end_id: int = 1) -> DataFrame:
    """Token ids of every text and ``end_id``, cut into pieces only where there are more than ``capacity``.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids before the piece) and ``ids``
    (little-endian 32-bit integers).  The tokenizer must drop white space and never
    join characters across it: a text is encoded word by word, and a worker
    encodes a repeated word once.  A null or empty text holds just ``end_id``;
    keys may be null or repeat.
    """
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def encode(batches):
        known = word_ids(tokenizer_path)
        for batch in batches:
            rows, pieces, starts, ids, held = [], [], [], [], 0
            for row, value in enumerate(batch.column(1)):
                words = value.as_buffer().to_pybytes().lower().split() if value.is_valid else []
                found = b"".join(map(known.__getitem__, words)) + end
                for piece, at in enumerate(range(0, len(found), width)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    ids.append(found[at:at + width])
                held += len(found)
                if held > OUTPUT_BYTES:
                    yield output(batch, rows, pieces, starts, ids)
                    rows, pieces, starts, ids, held = [], [], [], [], 0
            yield output(batch, rows, pieces, starts, ids)

    def output(batch, rows, pieces, starts, ids):
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
             pa.array(starts, pa.int64()), pa.array(ids, pa.binary())], [key, "piece", "start", "ids"])

    rows = docs.select(key, text)
    return rows.mapInArrow(encode, f"`{key}` {rows.schema[0].dataType.simpleString()}, piece int, start bigint, ids binary")


class OpenSequences:
    """Groups of sequences by remaining capacity, below a segment tree that tells which capacities occur."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.occurs = [False] * (2 * self.leaves)
        self.groups = [[] for _ in range(self.leaves)]

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.occurs[node] = bool(self.groups[room])
        while node > 1:
            node //= 2
            self.occurs[node] = self.occurs[2 * node] or self.occurs[2 * node + 1]

    def put(self, room: int, first: int, n: int) -> None:
        if room and n:
            self.groups[room].append((first, n))
            self._mark(room)

    def take_tightest(self, size: int) -> tuple[int, int, int] | None:
        """Removes a group with the least room that is at least ``size``: its room, first sequence and number."""
        node = size + self.leaves
        if not self.occurs[node]:
            while node > 1 and (node % 2 or not self.occurs[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.occurs[2 * node] else 2 * node + 1
        room = node - self.leaves
        first, n = self.groups[room].pop()
        self._mark(room)
        return room, first, n


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for ``counts[size]`` rows of each size.

    Rows of one size are alike, so they are placed in runs: a run fills
    neighbouring sequences that have the same room, ``per`` rows in each.  The
    work depends on the number of sizes, not on the number of rows.  Returns the
    columns size, first row, first sequence, offset, per, sorted by size and row.
    """
    runs, open_, used = [], OpenSequences(capacity), 0
    for size in sorted(counts, reverse=True):
        row, left = 0, counts[size]
        while left:
            found = open_.take_tightest(size)
            if found is None:
                n = -(-left // (capacity // size))
                found, used = (capacity, used, n), used + n
            room, first, n = found
            per = room // size
            full = min(n, left // per)
            rest = min(left - full * per, per - 1) if full < n else 0
            runs.append((size, row, first, capacity - room, per))
            open_.put(room - per * size, first, full)
            if rest:
                open_.put(room - rest * size, first + full, 1)
            untouched = full + (rest > 0)
            open_.put(room, first + untouched, n - untouched)
            row, left = row + full * per + rest, left - full * per - rest
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack_rows(rows: DataFrame, size: str, order: list[str], capacity: int = 4096) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``: each row's place in a sequence of at most ``capacity``.

    Rows are numbered within their size, first inside each part of the input and
    then by running counts over the parts, so neither a common size nor the whole
    table meets in one task.  Only the number of rows of each size, at most
    ``capacity`` numbers, reaches the Spark driver.  ``order`` names columns that
    tell rows apart; rows equal in them may swap places.  A row whose size is null,
    below one or above ``capacity`` has null places.
    """
    part, nth, before = (free_name(rows, c) for c in ("part", "nth", "before"))
    parts = staged(rows.withColumn(part, F.spark_partition_id()), "packing")
    counts = parts.where(F.col(size).between(1, capacity)).groupBy(part, size).agg(F.count("*").alias(nth))
    totals = {r[0]: r[1] for r in counts.groupBy(size).agg(F.sum(nth)).collect()}
    plan = packing_plan(totals, capacity)
    keys = (plan[:, 0] << RANK_BITS) + plan[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(sizes: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        wanted = sizes.to_numpy(np.int64)
        at = np.searchsorted(keys, (wanted << RANK_BITS) + numbers.to_numpy(np.int64), "right") - 1
        _, row, first, offset, per = plan[at].T
        past = numbers.to_numpy(np.int64) - row
        return pd.DataFrame({"sequence_id": first + past // per, "offset": offset + past % per * wanted})

    earlier = Window.partitionBy(size).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(part, size, F.coalesce(F.sum(nth).over(earlier), F.lit(0)).alias(before))
    within = Window.partitionBy(part, size).orderBy(*order)
    fits = parts.where(F.col(size).between(1, capacity)).withColumn(nth, F.row_number().over(within) - 1)
    placed = (fits.join(offsets, [part, size]).withColumn(nth, place(F.col(size), F.col(nth) + F.col(before)))
              .select(*rows.columns, f"{nth}.sequence_id", f"{nth}.offset"))
    others = parts.where(~F.coalesce(F.col(size).between(1, capacity), F.lit(False)))
    return placed.unionByName(others.select(*rows.columns, F.lit(None).cast("bigint").alias("sequence_id"),
                                            F.lit(None).cast("bigint").alias("offset")))


def packed_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, each piece with a checksum of its ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = encode_pieces(read_table(spark, root, "documents"), "doc_id", "text", path)
    digests = pieces.select("doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
                            F.crc32("ids").alias("ids_crc32"))
    return pack_rows(digests, "length", ["doc_id", "piece", "ids_crc32"])
