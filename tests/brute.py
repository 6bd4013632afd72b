"""Plain-Python versions of the spelling rules, used as brute-force references."""

from __future__ import annotations

import re

import regex

WORD = regex.compile(r"[\p{L}']+")
UNCHECKED = regex.compile(r"^(http|@|#|\$)|\p{Nd}")
ASCII_SPACE = re.compile(r"[ \t\n\x0b\f\r]+")
CHUNKS = re.compile(r"([ \t\n\x0b\f\r]+)")


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def checked_words(text: str) -> set[str]:
    out = set()
    for chunk in ASCII_SPACE.split(text):
        if chunk and not UNCHECKED.search(chunk):
            out.update(w.lower() for w in WORD.findall(chunk))
    return out


def suggestions(words, dictionary: dict[str, int], max_edits: int = 1):
    out = {}
    for w in words:
        best = None
        for cand, freq in dictionary.items():
            d = levenshtein(w, cand)
            if d <= max_edits:
                key = (d, -freq, cand)
                if best is None or key < best:
                    best = key
        out[w] = (best[2], best[0]) if best else (None, None)
    return out


def corrected(text: str, known: set[str], fixes: dict[str, tuple]) -> str:
    unknown = checked_words(text) - known
    if any(fixes[w][0] is None for w in unknown):
        return text
    pieces = []
    for part in CHUNKS.split(text):
        if not part or ASCII_SPACE.fullmatch(part) or UNCHECKED.search(part):
            pieces.append(part)
            continue
        pos = 0
        for m in WORD.finditer(part):
            pieces.append(part[pos:m.start()])
            word = m.group(0)
            low = word.lower()
            if low in unknown:
                rep = fixes[low][0]
                first = word[0]
                if first.upper() == first and first.lower() != first:
                    rep = rep[0].upper() + rep[1:]
                pieces.append(rep)
            else:
                pieces.append(word)
            pos = m.end()
        pieces.append(part[pos:])
    return "".join(pieces)
