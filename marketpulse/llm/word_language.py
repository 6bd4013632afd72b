"""Word-level language labels for code-switched text by a linear-chain CRF.

Every word is scored from its affixes, character n-grams and itself as a
lexicon entry; learned transitions between neighbouring words carry the
language through ambiguous ones.  Forward-backward gives each word's
probability for each language, and a document's language is the one with the
largest share of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.llm.common import read_table

UNKNOWN = "und"
SLOTS = 1 << 16  # weight rows that n-grams and words are hashed to
GRAMS = (3, 4)
CHUNK = 1 << 17  # characters whose features are taken at a time
LETTER = re.compile(r"[^\W\d_]")
GAP = re.compile(r"[\x00-@\[-`{-\x7f]")  # stands between words
# Bytes of letters keep their value, others become blanks; a lower-cased text has no A-Z.
KEEP = np.where((np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) <= 122)), np.arange(256), 32
                ).astype(np.uint8)


def word_count(text: str) -> int:
    letter = KEEP[np.frombuffer(f" {text.lower()}".encode(), np.uint8)] != 32
    return int((letter[1:] & ~letter[:-1]).sum())


def word_features(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight slots of the n-grams and words of ``text``.

    Returns the slot of each n-gram size at each byte (``SLOTS`` where there is
    none), the first row of each word in it, and the words' own slots.  A blank
    is part of the n-grams at a word's edge, which makes these its affixes.
    """
    data = KEEP[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    letter = data != 32
    starts = np.flatnonzero(letter[1:] & ~letter[:-1])  # the blank before each word
    if not len(starts):
        return np.zeros((len(GRAMS), 0), np.int64), starts, starts
    wide = np.concatenate((data, np.full(max(GRAMS), 32, np.uint8))).astype(np.uint32)
    inner = np.concatenate((letter, np.zeros(max(GRAMS), bool)))
    n = len(data)
    slots = np.full((len(GRAMS), n), SLOTS, np.int64)
    code, valid = wide[:n] * np.uint32(31) + wide[1:n + 1], inner[1:n + 1]
    for size in range(3, max(GRAMS) + 1):
        code = code * np.uint32(16777619) + wide[size - 1:n + size - 1]
        if size > 3:
            valid = valid & inner[size - 2:n + size - 2]
        if size in GRAMS:
            mixed = (code ^ (code >> np.uint32(15))) * np.uint32(2654435761)
            slots[GRAMS.index(size)] = np.where(valid, mixed >> np.uint32(16), SLOTS)
    # A word's own slot: a polynomial of its bytes.
    marks = np.zeros(n, np.int64)
    marks[starts] = 1
    place = np.arange(n) - starts[np.maximum(np.cumsum(marks) - 1, 0)]
    powers = np.cumprod(np.full(64, 1000003, np.uint64))
    spelled = np.where(letter, (data.astype(np.uint64) + np.uint64(7)) * powers[place % 64], np.uint64(0))
    own = np.add.reduceat(spelled, starts) * np.uint64(11400714819323198485) >> np.uint64(48)
    return slots, starts, own.astype(np.int64)


@dataclass
class Tagger:
    """Labels with the weights of hashed features and of transitions."""

    labels: list[str]
    weights: np.ndarray  # (SLOTS + 1, labels), the last row is zero
    moves: np.ndarray    # (labels, labels)

    def emissions(self, slots: np.ndarray, starts: np.ndarray, own: np.ndarray) -> np.ndarray:
        score = self.weights.take(slots[0], axis=0)
        for more in slots[1:]:
            score += self.weights.take(more, axis=0)
        score = np.add.reduceat(score, starts, axis=0) + self.weights[own]
        return np.exp(score - score.max(axis=1, keepdims=True)) + 1e-6


def messages(emitted: np.ndarray, moves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Forward messages of many sequences laid end to end; ``first`` marks where one begins.

    The chain is cut into equal blocks that advance together, each as a matrix
    from its entry to its current word; the blocks' entries are then chained.
    """
    n, size = emitted.shape
    steps = max(1, int(np.sqrt(n) / 2))
    blocks = -(-n // steps)
    pad = blocks * steps - n
    rows = np.concatenate((emitted, np.ones((pad, size), np.float32))).reshape(blocks, steps, size)
    rows = np.ascontiguousarray(rows.transpose(1, 2, 0), np.float32)
    begin = np.ascontiguousarray(np.concatenate((first, np.ones(pad, bool))).reshape(blocks, steps).T)
    onward = np.ascontiguousarray(moves.T, np.float32)
    state = np.repeat(np.eye(size, dtype=np.float32)[:, :, None], blocks, axis=2)
    kept = np.empty((steps, size, size, blocks), np.float32)
    for t in range(steps):
        moved = np.matmul(onward, state)
        if begin[t].any():
            moved[:, :, begin[t]] = state[:, :, begin[t]].sum(axis=1, keepdims=True) / size
        state = np.multiply(moved, rows[t], out=kept[t])
        state /= state.max(axis=(0, 1))
    entry = np.full((blocks, size), 1 / size, np.float32)
    through = np.ascontiguousarray(state.transpose(2, 0, 1))
    for b in range(1, blocks):
        moved = entry[b - 1] @ through[b - 1]
        entry[b] = moved / moved.max()
    out = (kept * np.ascontiguousarray(entry.T)[:, None, :]).sum(axis=1)
    out = out.transpose(2, 0, 1).reshape(-1, size)[:n]
    return out / out.sum(axis=1, keepdims=True)


def forward_backward(emitted: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each word's label probabilities, and the messages they are made of."""
    ahead = messages(emitted, moves, first)
    last = np.append(first[1:], True)
    back = messages(emitted[::-1], moves.T, last[::-1])[::-1]
    both = ahead * back / emitted
    return both / both.sum(axis=1, keepdims=True), ahead, back


def train(texts: list[str], langs: list[str], batches: int = 60, seed: int = 7) -> Tagger:
    """Fits a tagger by gradient steps on the chain's likelihood.

    The labelled texts are cut into sentences and put together anew in random
    order, eight to a sequence, so that the transitions are learned from text
    that changes its language.
    """
    labels = sorted(set(langs))
    rng = np.random.default_rng(seed)
    sentences = [(s, labels.index(lang)) for text, lang in zip(texts, langs, strict=True)
                 for s in re.split(r"[.\n]+", text) if LETTER.search(s)]
    tagger = Tagger(labels, np.zeros((SLOTS + 1, len(labels)), np.float32), np.full((len(labels),) * 2, 1 / len(labels)))
    seen, seen_moves = np.full_like(tagger.weights, 1e-2), np.full(tagger.moves.shape, 1e-2)
    raw_moves = np.zeros(tagger.moves.shape)
    for _ in range(batches):
        batch = [sentences[i] for i in rng.integers(len(sentences), size=1500)]
        slots, starts, own = word_features(" ".join(s for s, _ in batch))
        counts = np.array([word_count(s) for s, _ in batch])
        truth = np.repeat([label for _, label in batch], counts)
        first = np.zeros(len(starts), bool)
        first[np.concatenate(([0], np.cumsum(counts)[:-1]))[::8]] = True
        emitted = tagger.emissions(slots, starts, own)
        share, ahead, back = forward_backward(emitted, tagger.moves, first)
        miss = share.copy()
        miss[np.arange(len(truth)), truth] -= 1
        owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, slots.shape[1])))
        where = np.concatenate([own, *slots[:, starts[0]:]])
        who = np.concatenate([np.arange(len(own)), *[owner] * len(slots)])
        slope = np.stack([np.bincount(where, miss[who, k], SLOTS + 1) for k in range(len(labels))], axis=1)
        slope = slope / len(starts) + 1e-6 * tagger.weights
        slope[SLOTS] = 0
        seen += slope ** 2
        tagger.weights -= (0.3 * slope / np.sqrt(seen + 1e-12)).astype(np.float32) * (slope != 0)
        inside = np.flatnonzero(~first)
        pair = ahead[inside - 1][:, :, None] * tagger.moves * back[inside][:, None, :]
        pair = (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        np.add.at(pair, (truth[inside - 1], truth[inside]), -1)
        pair /= max(1, len(inside))
        seen_moves += pair ** 2
        raw_moves -= 0.3 * pair / np.sqrt(seen_moves)
        tagger.moves = np.exp(raw_moves - raw_moves.max())
        tagger.moves /= tagger.moves.sum()
    return tagger


def stretches(text: str) -> Iterator[str]:
    """``text`` in parts of about ``CHUNK`` characters, cut between words."""
    at = 0
    while at < len(text):
        gap = GAP.search(text, at + CHUNK)
        end = gap.end() if gap else len(text)
        yield text[at:end]
        at = end


def word_shares(tagger: Tagger, texts: list[str | None]) -> np.ndarray:
    """Per text, the sum over its words of each language's probability, and the word count.

    Features are taken from a stretch at a time, but the chain runs through the whole text.
    """
    totals = np.zeros((len(texts), len(tagger.labels) + 1))
    waiting: list[tuple[int, str]] = []
    emitted: list[np.ndarray] = []
    owners: list[np.ndarray] = []

    def emit() -> None:
        slots, starts, own = word_features(" ".join(s for _, s in waiting))
        if len(starts):
            begins = np.cumsum([0, *(len(s.lower().encode()) + 1 for _, s in waiting)])[:-1]
            owners.append(np.array([i for i, _ in waiting])[np.searchsorted(begins, starts, "right") - 1])
            emitted.append(tagger.emissions(slots, starts, own))
        waiting.clear()

    def score() -> None:
        emit()
        if emitted:
            text_of = np.concatenate(owners)
            first = np.append(True, text_of[1:] != text_of[:-1])
            begin = np.flatnonzero(first)
            share = forward_backward(np.concatenate(emitted), tagger.moves, first)[0]
            totals[text_of[begin], :-1] = np.add.reduceat(share, begin, axis=0)
            totals[text_of[begin], -1] = np.diff(np.append(begin, len(text_of)))
        emitted.clear()
        owners.clear()

    size = 0
    for i, text in enumerate(texts):
        if text is None or not LETTER.search(text):
            continue
        for part in stretches(text):
            waiting.append((i, part))
            size += len(part)
            if size >= CHUNK:
                emit()
                size = 0
        if emitted:
            score()
            size = 0
    score()
    return totals


def predict(text: Column, tagger: Tagger) -> Column:
    """A struct of the predicted language and its share of the words (0 to 1)."""
    @F.pandas_udf("lang string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        totals = word_shares(tagger, texts.tolist())
        share = totals[:, :-1] / np.maximum(totals[:, -1:], 1)
        best = share.argmax(axis=1) if len(tagger.labels) else np.zeros(len(texts), int)
        known = totals[:, -1] > 0
        return pd.DataFrame({"lang": np.where(known, np.array([*tagger.labels, UNKNOWN])[best], UNKNOWN),
                             "score": np.where(known, share[np.arange(len(best)), best], 0.0).clip(0, 1)})

    return label(text)


def held_out(key: str) -> Column:
    """Rows kept out of training: a quarter, by a checksum of the key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, key: str, text: str, lang: str, per_language: int = 200) -> Tagger | None:
    """Trains on at most ``per_language`` labelled texts of each language that are not held out.

    The texts are those with the lowest hash of their key.  None without labelled texts.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    rows = docs.where(~held_out(key) & F.col(lang).isNotNull() & F.col(text).isNotNull())
    chosen = (rows.select(F.col(key).alias("key"), F.col(lang).alias("lang"))
              .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_language).select("key"))
    sample = (rows.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text"))
              .join(F.broadcast(chosen), "key", "left_semi").orderBy("key").collect())
    sample = [r for r in sample if LETTER.search(r["text"])]
    return train([r["text"] for r in sample], [r["lang"] for r in sample]) if sample else None


def label_languages(docs: DataFrame, key: str, text: str, lang: str, out: str = "language",
                    per_language: int = 200) -> DataFrame:
    """``docs`` with a struct column ``out`` (``lang``, ``score``) predicted from the text alone.

    A null text, one without letters, or any text when nothing is labelled, is
    ``und`` with score 0.  Rows may repeat; all their columns are kept.
    """
    tagger = learn(docs, key, text, lang, per_language)
    if tagger is None:
        return docs.withColumn(out, F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))
    return docs.withColumn(out, predict(F.col(text), tagger))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; ``held_out`` marks those never trained on."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return label_languages(docs, "doc_id", "text", "lang").select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"))
