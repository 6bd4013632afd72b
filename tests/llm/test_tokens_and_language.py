"""Piece encoding, token attribution and language labels."""

import os
from functools import lru_cache

import numpy as np
import pytest

from marketpulse.llm import piece_tokenizer, token_attribution, word_language
from marketpulse.llm.common import read_table

ODD = [None, "", " ", "  two  blanks ", "a\n\nb\n", "▁mark", "\U0001f600 café 漢字\x00", "word" * 3000, "x"]


@pytest.fixture(scope="module")
def model():
    with open(piece_tokenizer.vocabulary_path(), "rb") as file:
        return file.read()


def test_segmentation_has_the_best_score(model):
    pieces = piece_tokenizer.pieces(model)
    scores = {text: value[2] for text, value in pieces.automaton.items()}

    def best(text):
        @lru_cache(None)
        def upto(end):
            return max((upto(s) + scores[text[s:end]] for s in range(max(0, end - 16), end) if text[s:end] in scores),
                       default=float("-inf")) if end else 0.0
        return upto(len(text))

    for text in ("the theory of everything", "hello  world", "aaaa bbbb", "internationalisation works"):
        ids = np.frombuffer(pieces.encode(text), np.int32)
        assert sum(scores[pieces.bytes_of[i].decode()] for i in ids) == pytest.approx(best(" " + text))


def test_every_text_decodes_to_itself(spark, model):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id bigint, text string")
    rows = piece_tokenizer.encode_and_check(docs, "doc_id", "text", piece_tokenizer.vocabulary_path()).collect()
    assert len(rows) == len(ODD) and all(r.restored for r in rows)
    assert [r.n_tokens for r in sorted(rows)[:2]] == [0, 0]


@pytest.mark.parametrize("rule", token_attribution.RULES)
def test_section_counts_add_up(spark, rule):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame(list(enumerate([*ODD, "one\n\n\n  two three\nfour"])), "doc_id bigint, text string")
    rows = token_attribution.section_tokens(docs, "doc_id", "text", path, rule).toPandas()
    with open(path, "rb") as file:
        encoder, _ = token_attribution.vocabulary(file.read())
    for key, text in docs.collect():
        mine = rows[rows.doc_id == key].sort_values("section")
        assert mine.n_tokens.sum() == len(encoder.encode_ordinary(text or ""))
        assert [(text or "")[s:e] for s, e in zip(mine.start, mine.end, strict=True)] == ((text or "").splitlines(True) if "\x00" not in (text or "") else [text]) or text in (None, "")


def test_languages_of_held_out_documents(spark, roots):
    docs = read_table(spark, roots["sf0.01"], "documents")
    rows = word_language.label_languages(docs, "doc_id", "text", "lang").where(word_language.held_out("doc_id")).collect()
    assert np.mean([r.language.lang == r.lang for r in rows if r.lang]) > 0.95
    assert all(0 <= r.language.score <= 1 for r in rows)


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(3)
    emitted, moves = rng.random((7, 3)), rng.random((3, 3))
    first = np.array([1, 0, 0, 0, 1, 0, 0], bool)
    share = word_language.forward_backward(emitted.astype("f4"), moves, first)[0]
    for a, b in ((0, 4), (4, 7)):
        total = np.zeros((b - a, 3))
        for path in np.ndindex(*(3,) * (b - a)):
            weight = np.prod([emitted[a + t, y] for t, y in enumerate(path)]) * np.prod([moves[x, y] for x, y in zip(path, path[1:])])
            for t, y in enumerate(path):
                total[t, y] += weight
        assert np.allclose(share[a:b], total / total.sum(axis=1, keepdims=True), atol=1e-4)


def test_odd_texts_have_no_language(spark):
    docs = spark.createDataFrame([(i, t, lang, "x") for i, (t, lang) in enumerate(
        [(None, "en"), ("", "en"), ("123 !?", None), ("der Hund", "de"), ("the dog", "en")])], "doc_id bigint, text string, lang string, language string")
    rows = sorted(word_language.label_languages(docs, "doc_id", "text", "lang", out="found").collect())
    assert [r.found.lang for r in rows[:3]] == ["und"] * 3 and [r.found.score for r in rows[:3]] == [0.0] * 3
    unlabelled = word_language.label_languages(docs.withColumn("lang", docs.lang.substr(9, 1)).where("doc_id < 0"), "doc_id", "text", "lang")
    assert unlabelled.count() == 0


def test_long_texts_are_labelled_as_a_whole(monkeypatch):
    """Made-up sentences; short stretches force cuts that whole texts don't have."""
    tagger = word_language.train(["the cat sat on the mat. it was warm", "der Hund lief über die Straße. es war kalt"] * 9, ["en", "de"] * 9, 20)
    texts = ["the dog lief on die mat " * n for n in (1, 40, 7)] + [None, "", "12 !", "x" * 300 + " the cat", "Straße,Hund;the\ncat"] * 2
    whole = word_language.word_shares(tagger, texts)
    assert whole[:, -1].tolist() == [6, 240, 42, 0, 0, 0, 3, 4, 0, 0, 0, 3, 4]
    monkeypatch.setattr(word_language, "CHUNK", 50)
    assert np.allclose(word_language.word_shares(tagger, texts), whole, atol=1e-3)
