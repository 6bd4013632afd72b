"""Text rules shared by the post filters, the sentence scorer and the speller.

* A token is a maximal run of Unicode letters, digits and ASCII apostrophes,
  lower-cased (``$VNTA`` gives ``vnta``).
* Sentences end at every line feed and after every run of ``.``, ``!`` or ``?``
  that is followed by whitespace.
* A word, for spelling, is a maximal run of Unicode letters and apostrophes.

All of them are Java regular expressions evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{Nd}']+"
WORD_PATTERN = r"[\p{L}']+"
# Zero-width split after a run of sentence punctuation followed by whitespace,
# or a consuming split at a line feed.
SENTENCE_SPLIT = r"\n|(?<=[.!?])(?=\s)"
# Characters trimmed from both ends of a sentence.
SENTENCE_TRIM = r"^[ \t\r\n]+|[ \t\r\n]+$"
# Zero-width split between whitespace and non-whitespace, keeping both.
CHUNK_SPLIT = r"(?<=\s)(?=\S)|(?<=\S)(?=\s)"
# Zero-width split between word characters and everything else, keeping both.
WORD_SPLIT = r"(?<=[^\p{L}'])(?=[\p{L}'])|(?<=[\p{L}'])(?=[^\p{L}'])"


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of a text, in order.

    Tokens are cut first: lower-casing can turn a letter into a letter and a mark.
    """
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0)), F.lower)


def sentence_pieces(text: Column) -> Column:
    """Raw sentence pieces of a text, before trimming and dropping empty ones."""
    return F.split(text, SENTENCE_SPLIT, -1)


def trim_sentence(piece: Column) -> Column:
    return F.regexp_replace(piece, SENTENCE_TRIM, "")


def has_all_terms(token_array: Column, phrase: str) -> Column:
    """True when every space-separated term of ``phrase`` is one of the tokens."""
    terms = [t for t in phrase.lower().split(" ") if t]
    cond = F.lit(True)
    for term in terms:
        cond = cond & F.array_contains(token_array, term)
    return cond
