"""Post selection: mention, keyword search, subscription and sampling filters.

Every filter is a plain ``where`` on the raw post columns (``text``, ``lang``,
``user.id``, ``coordinates``, ``favorite_count``, ``created_at``), so it serves
batch and streaming input alike and Catalyst can push simple parts to the scan.
A condition that evaluates to NULL rejects the row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.text import has_all_terms, tokens
from marketpulse.functions.times import post_time, utc_date
from marketpulse.sources.posts import coordinate

Box = tuple[float, float, float, float]  # west, south, east, north


def mention_condition(text: Column, pattern: str) -> Column:
    """lower(text) contains a match of ``pattern`` anywhere (unanchored)."""
    return F.lower(text).rlike(pattern)


def filter_mentions(posts: DataFrame, pattern: str) -> DataFrame:
    return posts.where(mention_condition(F.col("text"), pattern))


def track_condition(text: Column, phrases: Sequence[str]) -> Column:
    """Some phrase has all of its space-separated terms among the text's tokens."""
    toks = tokens(text)
    cond = F.lit(False)
    for phrase in phrases:
        cond = cond | has_all_terms(toks, phrase)
    return cond


def filter_track(posts: DataFrame, phrases: Sequence[str]) -> DataFrame:
    return posts.where(track_condition(F.col("text"), phrases))


def language_condition(lang: Column, langs: Iterable[str]) -> Column:
    return lang.isin(list(langs))


def filter_language(posts: DataFrame, langs: Iterable[str]) -> DataFrame:
    return posts.where(language_condition(F.col("lang"), langs))


def follow_condition(user_id: Column, user_ids: Iterable[int]) -> Column:
    return user_id.isin([int(u) for u in user_ids])


def filter_follow(posts: DataFrame, user_ids: Iterable[int] | DataFrame) -> DataFrame:
    """Posts by the given authors; a DataFrame of ids (column ``user_id``) is semi-joined."""
    if isinstance(user_ids, DataFrame):
        keyed = posts.withColumn("__user_id", F.col("user.id"))
        ids = user_ids.select(F.col("user_id").alias("__user_id")).distinct()
        return keyed.join(ids, "__user_id", "left_semi").drop("__user_id")
    return posts.where(follow_condition(F.col("user.id"), user_ids))


def box_condition(lon: Column, lat: Column, boxes: Sequence[Box]) -> Column:
    """The point lies in some (west, south, east, north) box, edges included."""
    cond = F.lit(False)
    for west, south, east, north in boxes:
        cond = cond | (lon.between(float(west), float(east))
                       & lat.between(float(south), float(north)))
    return cond


def filter_locations(posts: DataFrame, boxes: Sequence[Box]) -> DataFrame:
    lon = coordinate(F.col("coordinates"), 0)
    lat = coordinate(F.col("coordinates"), 1)
    return posts.where(box_condition(lon, lat, boxes))


def subscription_condition(text: Column, user_id: Column, lon: Column, lat: Column,
                           lang: Column, track: Sequence[str] | None = None,
                           langs: Iterable[str] | None = None,
                           follow: Iterable[int] | None = None,
                           boxes: Sequence[Box] | None = None) -> Column | None:
    """``(track OR follow OR boxes) AND langs``, leaving out the unset parts.

    Returns None when nothing is set (the caller then samples instead).
    """
    parts = []
    if track:
        parts.append(track_condition(text, track))
    if follow:
        parts.append(follow_condition(user_id, follow))
    if boxes:
        parts.append(box_condition(lon, lat, boxes))
    cond = None
    for part in parts:
        cond = part if cond is None else cond | part
    if langs:
        lang_cond = language_condition(lang, langs)
        cond = lang_cond if cond is None else cond & lang_cond
    return cond


def filter_posts(posts: DataFrame, track: Sequence[str] | None = None,
                 langs: Iterable[str] | None = None, follow: Iterable[int] | None = None,
                 boxes: Sequence[Box] | None = None, fraction: float = 1.0,
                 seed: int = 0) -> DataFrame:
    """The stream subscription over a post table; samples when no option is set."""
    cond = subscription_condition(
        F.col("text"), F.col("user.id"), coordinate(F.col("coordinates"), 0),
        coordinate(F.col("coordinates"), 1), F.col("lang"), track, langs, follow, boxes)
    if cond is None:
        return sample_posts(posts, fraction, seed)
    return posts.where(cond)


def sample_condition(post_id: Column, fraction: float, seed: int) -> Column:
    """Stable pseudo-random choice by id: MD5 of ``seed:id``, first 32 bits as a fraction."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), post_id.cast("string")))
    share = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(16 ** 8))
    return F.coalesce(share < F.lit(float(fraction)), F.lit(False))


def sample_posts(posts: DataFrame, fraction: float, seed: int) -> DataFrame:
    """All rows of a chosen id pass together, so replays pick the same sample."""
    return posts.where(sample_condition(F.col("id"), fraction, seed))


def search_condition(text: Column, lang: Column, ts: Column, favorite_count: Column,
                     keyword: str, language: str | None, since, until,
                     min_faves: int | None) -> Column:
    cond = has_all_terms(tokens(text), keyword)
    if language is not None:
        cond = cond & (lang == F.lit(language))
    day = utc_date(ts)
    if since is not None:
        cond = cond & (day >= F.lit(since))
    if until is not None:
        cond = cond & (day < F.lit(until))
    if min_faves is not None:
        cond = cond & (favorite_count >= F.lit(int(min_faves)))
    return cond


def search_posts(posts: DataFrame, keyword: str, lang: str | None = None, since=None,
                 until=None, min_faves: int | None = None) -> DataFrame:
    """Posts a keyword search would return: all terms, language, [since, until), favourites floor.

    Where the posts carry the lake folder of their creation day, the range prunes it.
    """
    ts = post_time(F.col("created_at"))
    if "day_key" in posts.columns:
        if since is not None:
            posts = posts.where(F.col("day_key") >= str(since).replace("-", ""))
        if until is not None:
            posts = posts.where(F.col("day_key") < str(until).replace("-", ""))
    return posts.where(search_condition(F.col("text"), F.col("lang"), ts, F.col("favorite_count"),
                                        keyword, lang, since, until, min_faves))


def select_symbols(df: DataFrame, symbols: Iterable[str] | DataFrame,
                   column: str = "symbol") -> DataFrame:
    """Rows whose upper-cased ticker is listed; the ticker column is upper-cased."""
    upper = df.withColumn(column, F.upper(column))
    if isinstance(symbols, DataFrame):
        listed = symbols.select(F.upper("symbol").alias(column)).distinct()
        return upper.join(listed, column, "left_semi").select(*df.columns)
    return upper.where(F.col(column).isin([s.upper() for s in symbols]))
