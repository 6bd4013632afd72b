"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds every piece of a vocabulary.  One pass over a text follows
its output links: at each position all pieces that end there relax the best
score so far, which gives the segmentation with the highest total score.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from math import inf
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.common import read_table

UNKNOWN_PENALTY = 10.0  # below the lowest piece score, for a character outside the vocabulary
KEPT_WORDS = 1_000_000  # some 200 MB in each worker process
KEPT_LENGTH = 48
WORD = re.compile(r" *[^ \n]+|\n| +")


class Words(dict):
    """Segmented words of this worker process; starts anew when it is full."""

    def __init__(self, segment, most: int):
        super().__init__()
        self.segment = segment
        self.most = most

    def __missing__(self, word: str) -> bytes:
        ids = self.segment(word)
        if len(word) <= KEPT_LENGTH:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids


class Pieces:
    """A vocabulary with its automaton.  Pieces are kept with plain blanks.

    A character that no piece covers is written as its UTF-8 bytes.  That also
    holds for the mark that stands for a blank in the vocabulary file, so every
    text decodes to itself.
    """

    def __init__(self, model: bytes, kept_words: int = KEPT_WORDS):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        self.automaton = ahocorasick.Automaton()
        self.singles: set[str] = set()
        self.byte_ids = [vocabulary.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes_of = np.full(size, b"", dtype=object)
        scores, crossing = [], False
        for i in range(size):
            if vocabulary.is_control(i) or vocabulary.is_unused(i) or vocabulary.is_unknown(i):
                continue
            if vocabulary.is_byte(i):
                self.bytes_of[i] = bytes([int(vocabulary.id_to_piece(i)[3:5], 16)])
                continue
            piece = vocabulary.id_to_piece(i).replace("▁", " ")
            self.bytes_of[i] = piece.encode()
            self.automaton.add_word(piece, (len(piece), i, vocabulary.get_score(i)))
            scores.append(vocabulary.get_score(i))
            crossing |= " " in piece.lstrip(" ") or "\n" in piece
            if len(piece) == 1:
                self.singles.add(piece)
        self.automaton.make_automaton()
        self.unknown = min(scores) - UNKNOWN_PENALTY
        # Where no piece has a blank behind another character, nor a line end, the best path
        # always breaks there, so words can be segmented, and remembered, one by one.
        self.by_word = not crossing
        self.words = Words(self.segment, kept_words)

    def segment(self, text: str) -> bytes:
        """Piece ids of the best segmentation, as packed 32-bit integers."""
        edges = self.automaton.iter(text)
        if not self.singles.issuperset(text):
            strange = [(i, (1, -1, self.unknown)) for i, c in enumerate(text) if c not in self.singles]
            edges = sorted([*edges, *strange], key=itemgetter(0))
        best = [0.0] + [-inf] * len(text)
        came: list[tuple] = [()] * len(text)
        for end, edge in edges:
            total = best[end + 1 - edge[0]] + edge[2]
            if total > best[end + 1]:
                best[end + 1] = total
                came[end] = edge
        ids, at = [], len(text)
        while at:
            length, piece, _ = came[at - 1]
            at -= length
            if piece >= 0:
                ids.append(piece)
            else:
                ids.extend([self.byte_ids[b] for b in reversed(text[at].encode())])
        ids.reverse()
        return array("i", ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        text = " " + text  # every word starts with a blank, the first one too
        if not self.by_word:
            return self.segment(text)
        return b"".join(map(self.words.__getitem__, WORD.findall(text)))

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(self.bytes_of[ids].tolist()).decode("utf-8", "replace")[1:]


@lru_cache(2)
def pieces(model: bytes, kept_words: int = KEPT_WORDS) -> Pieces:
    """One automaton per worker process."""
    return Pieces(model, kept_words)


def encode(text: Column, model: bytes, kept_words: int = KEPT_WORDS) -> Column:
    """Piece ids (``array<int>``) of a text column; an empty or null text has none."""
    @F.arrow_udf("array<int>")
    def encode_pieces(texts: pa.Array) -> pa.Array:
        vocabulary = pieces(model, kept_words)
        packed = [vocabulary.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(packed), np.int32)))

    return encode_pieces(text)


def decode(ids: Column, model: bytes, kept_words: int = KEPT_WORDS) -> Column:
    """The text that piece ids stand for.  Control pieces give nothing; null ids give an empty text."""
    @F.arrow_udf("string")
    def decode_pieces(rows: pa.Array) -> pa.Array:
        vocabulary = pieces(model, kept_words)
        return pa.array([vocabulary.decode(r.values.to_numpy(zero_copy_only=False)) if r.is_valid else ""
                         for r in rows], pa.string())

    return decode_pieces(ids)


def encode_and_check(docs: DataFrame, key: str, text: str, model_path: str, kept_words: int = KEPT_WORDS) -> DataFrame:
    """Encodes every text, decodes the result and compares it with the text.

    Returns ``key``, ``token_ids``, ``n_tokens`` and ``restored`` (whether
    decoding gives the same text; null counts as empty).  The vocabulary file is
    read once and travels with the tasks.  ``kept_words`` bounds the segmented words
    that a worker remembers: fewer take less memory and more time.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("token_ids", encode(F.col("text"), model, kept_words))
    return rows.select(F.col("key").alias(key), "token_ids", F.size("token_ids").cast("bigint").alias("n_tokens"),
                       (decode(F.col("token_ids"), model, kept_words) == F.col("text")).alias("restored"))


def vocabulary_path(name: str = "piece_bpe_32k.model") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of all documents, each checked by decoding it again."""
    return encode_and_check(read_table(spark, root, "documents"), "doc_id", "text", model_path or vocabulary_path())
