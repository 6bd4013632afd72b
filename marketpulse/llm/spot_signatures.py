"""SpotSigs fingerprints: chains of content words that follow common words.

A run of common words (articles, prepositions, ...) is an anchor.  Its signature
is its last word with the next content words, common words in between skipped.
Boilerplate has few such anchors, prose has many, so the set of signatures
describes the running text of a document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.common import staged

# Common words of English, German, French and Spanish that serve as anchors.
ANCHORS = [
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "had", "has", "have", "he", "in", "is",
    "it", "not", "of", "on", "or", "that", "the", "they", "this", "to", "was", "were", "which", "will", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "ist", "mit", "nicht", "sich", "und",
    "von", "zu", "au", "ce", "dans", "de", "du", "elle", "est", "et", "il", "la", "le", "les", "par", "pas",
    "pour", "que", "qui", "sur", "un", "une", "con", "el", "los", "las", "lo", "no", "para", "por", "se",
    "su", "y",
]
NO_WORD = r"[^\p{L}\p{N}]+"


def with_signatures(df: DataFrame, text: str, out: str, chain: int = 3) -> DataFrame:
    """Adds ``out``, the sorted set of signature hashes (``array<int>``) of the column ``text``.

    The start of a text is an anchor too, so every text with a content word has
    a signature.  A text of common words alone has one, made of all its words; a
    text without words (or null) has none.  A chain that meets the end of the
    text is shorter.
    """
    words, content = f"{out}_words", f"{out}_content"
    df = df.withColumn(words, F.split(F.lower(F.coalesce(text, F.lit(""))), NO_WORD))
    # Positions of the content words; the split can leave an empty string at either end.
    df = df.withColumn(content, F.filter(
        F.transform(words, lambda w, i: F.when(~w.isin(["", *ANCHORS]), i)), lambda i: i.isNotNull()))

    def signature(i: Column, j: Column) -> Column:
        before = F.coalesce(F.get(F.col(content), j - 1), F.lit(-1))
        chained = [F.get(F.col(words), F.get(F.col(content), j + k)) for k in range(1, chain)]
        return F.when((i == 0) | (before < i - 1),
                      F.hash(F.get(F.col(words), i - 1), F.get(F.col(words), i), *chained))

    found = F.sort_array(F.array_distinct(F.filter(F.transform(content, signature), lambda s: s.isNotNull())))
    only_common = (F.size(content) == 0) & F.exists(words, lambda w: w != "")
    return df.withColumn(out, F.when(only_common, F.array(F.hash(F.array_join(words, " "))))
                         .otherwise(found)).drop(words, content)


def likeness(a: str, b: str, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 1 for two empty ones.

    The smaller length over the larger one bounds it from above: where that is
    below ``least``, or a set is empty, the sets are not compared and it is 0.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (F.when(large == 0, 1.0).when((small == 0) | (small / large < least), 0.0)
            .otherwise(shared / (small + large - shared)))


def fingerprint(signatures: str) -> Column:
    """A signature set as text: its hashes in ascending order."""
    return F.array_join(F.col(signatures).cast("array<string>"), " ")


def signature_sets(docs: DataFrame, key: str, text: str, least: float, chain: int) -> DataFrame:
    """One row for each signature set that is not empty: its smallest ``key``, number of ``copies`` and length ``band``.

    Bands widen with the length, so that sets of likeness ``least`` or more are in the same or in neighbouring ones.
    """
    rows = with_signatures(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", "signatures", chain)
    sets = staged(rows.groupBy("signatures").agg(F.min("key").alias("key"), F.count("*").alias("copies")), "signature-sets")
    band = F.floor(F.log(F.size("signatures")) / -math.log(least) + 1e-9)
    # Filtered once stored: a filter pushed below would cut the signatures anew for every word.
    return (sets.where(F.size("signatures") > 0)
            .select("*", F.md5(fingerprint("signatures")).alias("id"), band.alias("band")))


def find_similar(queries: DataFrame, docs: DataFrame, key: str, text: str, least: float = 0.8,
                 chain: int = 3) -> DataFrame:
    """All texts of ``docs`` whose signature sets have a Jaccard similarity of ``least`` (below 1) or more to a query's.

    A set that alike holds all but a few of the query's signatures, hence one of
    its rarest few; only these are looked up, in the query's length band and its
    neighbours.  Texts with equal sets are compared once: returns ``key`` and
    ``match`` (the smallest keys of both sides), ``copies`` (texts of ``docs`` that
    share the matching set) and ``likeness``.  Texts without words match nothing.
    """
    asked, known = (signature_sets(df, key, text, least, chain) for df in (queries, docs))
    terms = known.select("id", "band", F.explode("signatures").alias("signature"))
    wanted = asked.select(F.col("id").alias("query"), "band", F.size("signatures").alias("n"),
                          F.explode("signatures").alias("signature"))
    held = terms.join(wanted.select("signature").distinct(), "signature", "left_semi").groupBy("signature").count()
    rarest = Window.partitionBy("query").orderBy(F.coalesce("count", F.lit(0)), "signature")
    probes = (wanted.join(held, "signature", "left").withColumn("place", F.row_number().over(rarest))
              .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1)
              .select("query", "signature", F.explode(F.array(*[F.col("band") + i for i in (-1, 0, 1)])).alias("band")))
    pairs = probes.join(terms, ["signature", "band"]).select("query", "id").distinct()
    asked = asked.select(F.col("id").alias("query"), F.col("key").alias("asked"), F.col("signatures").alias("asked_signatures"))
    return (pairs.join(asked, "query").join(known, "id")
            .withColumn("likeness", likeness("asked_signatures", "signatures", least)).where(F.col("likeness") >= least)
            .select(F.col("asked").alias(key), F.col("key").alias("match"), "copies", "likeness"))
