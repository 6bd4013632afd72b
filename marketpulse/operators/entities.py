"""Watch-list entities and the posts that name them.

The watch list is a table that people maintain.  Its patterns are read to the
Spark driver once and compiled into one column expression, so tagging is a
map-side projection: no join, no shuffle, and each regular expression is
compiled once per task.  A list beyond ``PATTERNS_IN_PLAN`` is not collected: its
plain patterns are found through an index of character triples, so the work for a
post does not grow with the list.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.text import sql_string


PATTERNS_IN_PLAN = 500
# More patterns than this are never collected.
PATTERNS_COLLECTED = 10_000


def is_long(entities: DataFrame) -> bool:
    """Whether the watch list has too many patterns for one expression."""
    return len(entities.select("entity").limit(PATTERNS_IN_PLAN + 1).collect()) > PATTERNS_IN_PLAN


def watch_list(entities: DataFrame) -> list[tuple[str, str]]:
    """(entity, pattern) pairs of the watch list, sorted by entity; fails beyond ``PATTERNS_COLLECTED``."""
    rows = entities.select("entity", "pattern").dropna().distinct().limit(PATTERNS_COLLECTED + 1).collect()
    if len(rows) > PATTERNS_COLLECTED:
        raise ValueError(f"more than {PATTERNS_COLLECTED} patterns: use with_entities")
    return sorted((r["entity"], r["pattern"]) for r in rows)


# A pattern made only of these characters has no regex meaning: it matches
# exactly where it occurs as a substring.
LITERAL_PATTERN = re.compile(r"[0-9A-Za-z _\-]+")


def pattern_sql(text_col: str, pattern: str) -> str:
    """SQL: the lower-cased text contains a match of ``pattern``; a substring test when literal."""
    test = "contains" if LITERAL_PATTERN.fullmatch(pattern) else "rlike"
    return f"{test}(lower(`{text_col}`), {sql_string(pattern)})"


def named_entities(text_col: str, pairs: list[tuple[str, str]]) -> Column:
    """Array of the entities whose pattern matches lower(text); empty for NULL text."""
    if not pairs:
        return F.array().cast("array<string>")
    hits = ", ".join(f"if({pattern_sql(text_col, pattern)}, {sql_string(entity)}, null)" for entity, pattern in pairs)
    return F.expr(f"array_distinct(array_compact(array({hits})))")


def names_any(text_col: str, pairs: list[tuple[str, str]]) -> Column:
    """True when lower(text) matches some entity pattern."""
    if not pairs:
        return F.lit(False)
    # The SQL parser makes a balanced tree of a long chain of ORs.
    return F.expr("coalesce(" + " OR ".join(pattern_sql(text_col, pattern) for _, pattern in pairs) + ", false)")


def triples(text: Column) -> Column:
    """The distinct runs of three characters in ``text``."""
    starts = F.when(F.length(text) >= 3, F.sequence(F.lit(1), F.length(text) - 2))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(text, at, F.lit(3))))


def entities_by_index(texts: DataFrame, entities: DataFrame) -> DataFrame:
    """``text`` and ``entities`` of every distinct text that names some, for a watch list of any length.

    Each plain pattern is filed under the triple that fewest patterns have.  A text is
    compared only with patterns filed under one of its own triples.  Patterns with
    regular-expression signs or under three characters cannot be filed; they must be few
    enough for one expression.
    """
    texts = texts.select("text").where(F.col("text").isNotNull()).distinct()
    pairs = entities.select("entity", "pattern").dropna().distinct()
    filed = F.col("pattern").rlike(f"^{LITERAL_PATTERN.pattern}\\z") & (F.length("pattern") >= 3)
    parts = pairs.where(filed).withColumn("triple", F.explode(triples(F.col("pattern"))))
    rarest = (parts.join(parts.groupBy("triple").agg(F.count("*").alias("n")), "triple")
              .groupBy("entity", "pattern").agg(F.min(F.struct("n", "triple")).alias("least"))
              .select("entity", "pattern", "least.triple"))
    candidates = texts.select("text", F.explode(triples(F.lower("text"))).alias("triple")).join(rarest, "triple")
    found = candidates.where(F.expr("contains(lower(text), pattern)")).select("text", "entity")
    others = texts.select("text", F.explode(named_entities("text", watch_list(pairs.where(~filed)))).alias("entity"))
    return found.union(others).groupBy("text").agg(F.sort_array(F.collect_set("entity")).alias("entities"))


def with_entities(posts: DataFrame, entities: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``entities``: every watch-list company the post's text names (each once)."""
    if not is_long(entities):
        return posts.withColumn("entities", named_entities(text_col, watch_list(entities)))
    found = entities_by_index(posts.select(F.col(text_col).alias("text")), entities).withColumnRenamed("text", "named_text")
    return (posts.join(found, F.col(text_col) == F.col("named_text"), "left").drop("named_text")
            .withColumn("entities", F.coalesce("entities", F.array().cast("array<string>"))))


def naming(posts: DataFrame, entities: DataFrame) -> DataFrame:
    """Posts whose ``text`` names some company, with ``entities``."""
    if is_long(entities):
        return with_entities(posts, entities).where(F.size("entities") > 0)
    pairs = watch_list(entities)
    return posts.where(names_any("text", pairs)).withColumn("entities", named_entities("text", pairs))


def tag_entities(posts: DataFrame, entities: DataFrame) -> DataFrame:
    """Distinct (id, entity) pairs for posts naming a company."""
    tagged = with_entities(posts.select("id", "text"), entities)
    return tagged.select("id", F.explode("entities").alias("entity")).distinct()
