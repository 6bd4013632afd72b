"""Personal data in text: known forms, and identifiers that stand in the same contexts.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
They are the seeds of a bootstrap: the words around them become patterns, a graph
of patterns and the strings they surround is scored in turns, and patterns that
almost always surround personal data reveal identifiers of other forms.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.common import read_table, staged

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where a run of digits begins, so no run is scanned twice.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
# What may be an identifier: at least five characters with a digit or an @ among them.
TOKEN = re.compile(r"(?<!\S)(?=\S*[0-9@])\S{5,}+(?!\S)")
EDGE = ".,;:!?\"'()[]{}<>"


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses that do not overlap, found from their @ signs."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append((start, domain.end()))
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)
    return out


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every address and number of a known form, in order."""
    found = [(s, 0, e) for s, e in emails(text)]
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m.groups())]
        for kind, form, least, most in ((2, CARD, 12, 19), (3, PHONE, 9, 15)):
            for m in form.finditer(text):
                digits = re.sub(r"[^0-9]", "", m[0])
                if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                    found.append((m.start(), kind, m.end()))
    return sorted(found)


def words_before(text: str, start: int, n: int = 2) -> list[str]:
    width = 80
    while len(words := text[max(0, start - width):start].split()) <= n and width < start:
        width *= 4  # until one word more shows that these are whole
    return words[-n:]


def words_after(text: str, end: int, n: int = 1) -> list[str]:
    width = 40
    while len(words := text[end:end + width].split()) <= n and end + width < len(text):
        width *= 4
    return words[:n]


def in_context(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Strings that may be identifiers, with the two words before and the word after.

    A known form is one such string with its kind; ``kind`` is null for others.
    """
    spans = [(s, e, KINDS[k]) for s, k, e in known]
    if DIGIT.search(text) or "@" in text:
        for m in TOKEN.finditer(text):
            body = m[0].strip(EDGE)
            start = m.start() + m[0].find(body)
            if len(body) >= 5 and not any(s < start + len(body) and start < e for s, e, _ in spans[:len(known)]):
                spans.append((start, start + len(body), None))
    out = []
    for start, end, kind in spans:
        # Values are only told apart, so a digest stands for a long one.
        value = text[start:end] if end - start <= 64 else hashlib.sha256(text[start:end].encode("utf-8", "replace")).hexdigest()
        out.append({"start": start, "end": end, "kind": kind, "value": value,
                    "before": " ".join(words_before(text, start)).lower().strip(EDGE),
                    "after": " ".join(words_after(text, end)).lower().strip(EDGE)})
    return out


SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("value", pa.string()),
                  ("before", pa.string()), ("after", pa.string())])



def find_spans(text: Column) -> Column:
    """What ``in_context`` finds, as an array of structs."""
    @F.arrow_udf("array<struct<start: bigint, end: bigint, kind: string, value: string, before: string, after: string>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            body = t.as_py() or ""
            rows.append(in_context(body, known_forms(body)) if "@" in body or DIGIT.search(body) else [])
        return pa.array(rows, pa.list_(SPAN))

    return spans(text)


def trusted_patterns(spans: DataFrame, turns: int = 3, least_seeds: int = 3, trust: float = 0.8) -> DataFrame:
    """Patterns that mark personal data: ``pattern``, ``kind``, ``score``.

    A value starts with score 1 if its form is known.  In each turn a pattern
    scores the mean over the distinct values it surrounds, and an unknown value
    takes score and kind of its best trusted pattern, so that it can help to start
    further patterns.  A pattern is trusted with ``least_seeds`` distinct values of
    known kind and a score of ``trust``.
    """
    edges = staged(spans.select("pattern", "value", "kind").groupBy("pattern", "value").agg(F.max("kind").alias("kind")),
                   "pattern-graph")
    found = edges.select("value", F.lit(0.0).alias("score"), F.col("kind").alias("found_kind")).where("false")
    for _ in range(turns):
        rated = edges.join(found, "value", "left").select(
            "pattern", F.coalesce("kind", "found_kind").alias("kind"),
            F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"))
        patterns = staged(rated.groupBy("pattern").agg(
            F.avg("score").alias("score"), F.count("kind").alias("seeds"), F.mode("kind", True).alias("pattern_kind"))
            .where((F.col("seeds") >= least_seeds) & (F.col("score") >= trust)), "patterns")
        found = (edges.where("kind is null").join(patterns, "pattern").groupBy("value")
                 .agg(F.max(F.struct("score", "pattern_kind")).alias("best"))
                 .select("value", "best.score", F.col("best.pattern_kind").alias("found_kind")))
    return patterns.select("pattern", F.col("pattern_kind").alias("kind"), "score")


def personal_data(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Personal data in every text.

    Returns ``key``, the number of each known form (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``), ``base_sha256`` (of their spans) and ``spans`` (these
    and the discovered ones) as ``kind:start:end`` in characters, in order.  A null
    text is empty; rows that share key and text share their result.
    """
    rows = staged(docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"),
                              find_spans(F.col(text)).alias("found")), "spans")
    # Without a word beside it, a value has no context to judge by.
    patterns = F.array_compact(F.array(
        F.when(F.col("s.before") != "", F.concat(F.lit("2 "), "s.before")),
        F.when(F.concat("s.before", "s.after") != "",
               F.concat(F.lit("1 "), F.substring_index("s.before", " ", -1), F.lit(" _ "), "s.after"))))
    spans = (rows.select("key", "text_hash", F.explode("found").alias("s"))
             .select("key", "text_hash", "s.*", F.explode(patterns).alias("pattern")))
    trusted = trusted_patterns(spans)
    more = (spans.where("kind is null").drop("kind").join(trusted, "pattern")
            .groupBy("key", "text_hash", "start", "end").agg(F.max(F.struct("score", "kind"))["kind"].alias("kind"))
            .groupBy(F.col("key").alias("more_key"), F.col("text_hash").alias("more_hash"))
            .agg(F.collect_list(F.struct("start", "end", "kind")).alias("more")))
    rows = rows.join(more, F.col("key").eqNullSafe(F.col("more_key")) & (F.col("text_hash") == F.col("more_hash")), "left")

    def listed(spans: Column) -> Column:
        order = F.array(*[F.lit(k) for k in KINDS])
        ranked = F.sort_array(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.array_join(F.transform(ranked, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.transform(F.filter("found", lambda s: s["kind"].isNotNull()),
                       lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    every = F.when(F.col("more").isNull(), base).otherwise(F.concat(base, "more"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return rows.select(F.col("key").alias(key), *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                       listed(every).alias("spans"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(read_table(spark, root, "documents"), "doc_id", "text")
