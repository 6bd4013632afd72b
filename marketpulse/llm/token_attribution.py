"""Token counts per section of a text, from one encoding of the whole text.

Encoding sections one by one would cut tokens that span a boundary.  Here the
whole document is encoded once, token spans are mapped to character offsets and
joined with the sections' spans; a token that crosses a boundary goes to one
section by an explicit rule.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from marketpulse.llm.common import read_table

# How a byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "most")
SCHEMA = "section bigint, start bigint, end bigint, n_tokens bigint, n_crossing bigint"


@lru_cache(2)
def vocabulary(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file and the byte length of each token, once per worker process."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(merges.values()) + 1, np.int64)
    for token, rank in merges.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={}), lengths


def attribute(text: str, ranks: bytes, rule: str = "most") -> tuple[np.ndarray, ...]:
    """Sections of ``text`` (its lines, each with its line end) and the tokens of each.

    Returns start, end (characters, exclusive), tokens and crossing tokens per
    section.  A token that touches several sections belongs to the one with its
    ``first`` or ``last`` character, or the one with ``most`` of its bytes (the
    earlier one if equal), and counts as crossing there.
    """
    encoder, lengths = vocabulary(ranks)
    data = np.frombuffer(text.encode(), np.uint8)
    ends = np.flatnonzero(data == 10) + 1
    if not len(ends) or ends[-1] < len(data):
        ends = np.append(ends, len(data))
    starts = np.concatenate(([0], ends[:-1]))
    token_end = np.cumsum(lengths[encoder.encode_to_numpy(text, disallowed_special=())])
    token_start = np.concatenate(([0], token_end[:-1]))[:len(token_end)]
    first = np.searchsorted(ends, token_start, "right")
    last = np.searchsorted(ends, token_end - 1, "right")
    owner = last if rule == "last" else first.copy()
    crossing = np.flatnonzero(first != last)
    if rule == "most":
        for t in crossing.tolist():
            parts = range(first[t], last[t] + 1)
            owner[t] = max(parts, key=lambda s: min(ends[s], token_end[t]) - max(starts[s], token_start[t]))
    # Characters before each byte: bytes that start a character.
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return (chars[starts], chars[ends], np.bincount(owner, minlength=len(ends)),
            np.bincount(owner[crossing], minlength=len(ends)))


def section_tokens(docs: DataFrame, key: str, text: str, ranks_path: str, rule: str = "most") -> DataFrame:
    """Token counts of every section (line) of every text.

    Returns ``key``, ``section`` (from 0), ``start``, ``end`` (characters, end
    exclusive), ``n_tokens`` and ``n_crossing`` (of these, tokens that also touch
    another section).  The counts of a document add up to its token count.  A
    null or empty text has one empty section without tokens; keys may be null
    or repeat.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    def count(batches):
        for batch in batches:
            keys, found = batch.column(0), []
            for value in batch.column(1):
                body = value.as_py()
                found.append(attribute(body, ranks, rule) if body else (np.zeros(1, np.int64),) * 4)
            sizes = [len(f[0]) for f in found]
            if not sizes:
                continue
            columns = [np.concatenate([np.arange(n) for n in sizes]), *(np.concatenate(c) for c in zip(*found, strict=True))]
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                 *(pa.array(c.astype(np.int64)) for c in columns)],
                [key, "section", "start", "end", "n_tokens", "n_crossing"])

    rows = docs.select(key, text)
    return rows.mapInArrow(count, f"`{key}` {rows.schema[0].dataType.simpleString()}, {SCHEMA}")


def document_section_tokens(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts of every line of all documents."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return section_tokens(read_table(spark, root, "documents"), "doc_id", "text", path)
