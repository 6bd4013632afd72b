"""Aggregations over posts, sentiment, stream health and collection runs.

All are ``groupBy`` aggregates with partial (map-side) aggregation; exact
distinct counts expand to a two-level aggregate, and the approximate ones use
HyperLogLog++ sketches and quantile summaries that merge across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.json import parse_variant
from marketpulse.functions.times import utc_date
from marketpulse.sources.search import statuses_array


def minute_sentiment(weighted: DataFrame) -> DataFrame:
    """Mean of ``net`` (followers x score) per entity and minute: a mean of products.

    NULL nets are skipped, an all-NULL minute yields NULL; ``+ 0.0`` turns a
    negative zero into zero.
    """
    series = weighted.groupBy("entity", "minute").agg((F.avg("net") + F.lit(0.0)).alias("avg_net_sentiment"))
    return series.select("entity", utc_date(F.col("minute")).alias("day"), "minute",
                         "avg_net_sentiment")


def weighted_minute_sentiment(scored: DataFrame) -> DataFrame:
    """Sum(followers x score) / sum(followers) per entity and minute, and the row count."""
    both = F.col("followers").isNotNull() & F.col("score").isNotNull()
    num = F.sum(F.when(both, F.col("followers") * F.col("score")))
    den = F.sum(F.when(both, F.col("followers")))
    agg = scored.groupBy("entity", "minute").agg(num.alias("num"), den.alias("den"),
                                                 F.count(F.lit(1)).alias("posts"))
    value = F.when(F.col("den") != 0, F.col("num") / F.col("den") + F.lit(0.0))
    return agg.select("entity", "minute", value.alias("weighted_sentiment"), "posts")


def mention_counts(tagged: DataFrame) -> DataFrame:
    """mentions, distinct posts and distinct authors per entity and day."""
    return tagged.groupBy("entity", "day").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.countDistinct("id").alias("posts"),
        F.countDistinct("user_id").alias("authors"))


def approx_distinct_authors(tagged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ count of distinct authors per entity and day."""
    return tagged.groupBy("entity", "day").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_authors"))


def sentiment_quantiles(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """n, approximate median and 90th percentile of scores per entity and day."""
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    agg = scored.groupBy("entity", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("entity", "day", "n", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90"))


def late_arrivals(posts: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """rows, late rows and largest delay (whole seconds, rounded down) per creation day."""
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("ts")
    agg = posts.where(F.col("ts").isNotNull()).groupBy(utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((delay_us > late_after_seconds * 1_000_000).cast("long")).alias("late_rows"),
        F.max(delay_us).alias("max_us"))
    return agg.select("day", "rows", "late_rows",
                      F.floor(F.col("max_us") / F.lit(1_000_000)).cast("long").alias("max_delay_s"))


def notice_counts(kinds: DataFrame) -> DataFrame:
    """Messages per UTC day of arrival and kind."""
    return kinds.groupBy(utc_date(F.col("received_at")).alias("day"), "kind").agg(
        F.count(F.lit(1)).alias("messages"))


def deleted_post_report(post_ids: DataFrame, notices: DataFrame) -> DataFrame:
    """Per post id named by delete notices and present in ``post_ids``: count and first time."""
    per_id = notices.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("notices"), F.min("received_at").alias("first_notice_at"))
    return per_id.join(post_ids.select("id"), "id", "left_semi")


def collection_progress(pages: DataFrame, flags: DataFrame, posts: DataFrame) -> DataFrame:
    """Per search request: page size, running count of distinct posts, failure flag.

    A post counts at the first request that returned it.  The running sum is a
    window over the pages of one search (one row per page), never over posts.
    """
    sizes = pages.select("page_id", "search_id", "request_no",
                         F.size(statuses_array(parse_variant(F.col("payload")))).alias("n")) \
        .join(flags, "page_id")
    first_seen = (posts.where(F.col("id").isNotNull())
                  .groupBy("search_id", "id").agg(F.min("request_no").alias("request_no"))
                  .groupBy("search_id", "request_no").agg(F.count(F.lit(1)).alias("new_posts")))
    joined = sizes.join(first_seen, ["search_id", "request_no"], "left")
    w = Window.partitionBy("search_id").orderBy("request_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    failed = F.col("error").isNotNull()
    return joined.select(
        "search_id", "request_no",
        F.when(~failed, F.col("n")).cast("int").alias("page_size"),
        F.sum(F.coalesce(F.col("new_posts"), F.lit(0))).over(w).cast("long").alias("running_distinct"),
        failed.alias("failed"))


def top_by_group(df: DataFrame, group: str, value: str, tiebreak: str, k: int) -> DataFrame:
    """Top ``k`` rows per group by ``value`` descending, ties by smaller ``tiebreak``; adds ``rank``.

    ``row_number() <= k`` is planned as a group limit that trims each task's
    rows before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(tiebreak).asc())
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k)


def top_posts(posts: DataFrame, group: str = "keyword", k: int = 100) -> DataFrame:
    """Per group, the ``k`` most favourited distinct posts (largest count seen per id)."""
    best = (posts.where(F.col("favorite_count").isNotNull())
            .groupBy(group, "id").agg(F.max("favorite_count").alias("favorite_count")))
    ranked = top_by_group(best, group, "favorite_count", "id", k)
    return ranked.select(group, F.col("rank").cast("int").alias("rank"), "id", "favorite_count")


def backfill_posts(posts: DataFrame, before, n: int) -> DataFrame:
    """The ``n`` latest distinct (id, ts) created before ``before``, ranked 1..n.

    Repeats are removed before and after the shuffle; the ordered limit then
    keeps ``n`` rows per task and merges them once.
    """
    order = [F.col("ts").desc(), F.col("id").desc()]
    top = posts.where(F.col("ts") < F.lit(before)).select("id", "ts").distinct().orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "ts")


def lagged_correlations(sentiment: DataFrame, returns: DataFrame, lags: Iterable[int]) -> DataFrame:
    """Pearson correlation of s(m) with r(m + lag) per entity, symbol and lag.

    Each minute of sentiment is repeated once per lag, so both inputs are computed and
    joined once for any number of lags.  Uses numerically stable population moments;
    NULL for fewer than three pairs or a constant side.
    """
    steps = F.array(*[F.lit(lag) for lag in dict.fromkeys(lags)])
    later = sentiment.where(F.col("s").isNotNull()).select("entity", "symbol", "minute", "s", F.explode(steps).alias("lag"))
    later = later.select("entity", "symbol", "lag", "s", (F.col("minute") + F.make_dt_interval(mins=F.col("lag"))).alias("ts"))
    pairs = later.join(returns.where(F.col("r").isNotNull()), ["symbol", "ts"])
    agg = pairs.groupBy("entity", "symbol", "lag").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("s", "r").alias("cov"),
        F.var_pop("s").alias("vs"), F.var_pop("r").alias("vr"))
    corr = F.when((F.col("n") >= 3) & (F.col("vs") > 0) & (F.col("vr") > 0),
                  F.col("cov") / F.sqrt(F.col("vs") * F.col("vr")))
    return agg.select("entity", "symbol", "lag", "n", corr.alias("correlation"))


def lagged_correlation(sentiment: DataFrame, returns: DataFrame, lag: int = 1) -> DataFrame:
    """Pearson correlation of s(m) with r(m + lag) per entity and symbol."""
    return lagged_correlations(sentiment, returns, [lag])


def delivery_delays(posts: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC hour of arrival: deliveries, mean and largest delay (seconds) and late ones.

    ``posts`` carries ``received_at`` and ``event_ts`` (creation instant).
    """
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_ts")
    hour = F.date_trunc("hour", "received_at")
    agg = posts.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg(delay_us).alias("avg_us"), F.max(delay_us).alias("max_us"),
        F.sum((delay_us > late_after_seconds * 1_000_000).cast("long")).alias("late"))
    return agg.select("hour", "deliveries", (F.col("avg_us") / 1_000_000).alias("avg_delay_s"),
                      F.floor(F.col("max_us") / F.lit(1_000_000)).cast("long").alias("max_delay_s"),
                      "late")


def top_author_share(weighted: DataFrame, top_fraction: float = 0.01,
                     accuracy: int = 10000) -> DataFrame:
    """Share of each (entity, day)'s absolute follower-scaled sentiment from its top authors.

    Per author the weight is the sum of |net|.  The cut-off is the approximate
    ``1 - top_fraction`` quantile of author weights, from a sketch that merges
    across tasks; authors at or above it are the top.  Only one threshold row
    per (entity, day) meets the author rows in the final join.
    """
    authors = (weighted.where(F.col("net").isNotNull() & F.col("user_id").isNotNull())
               .groupBy("entity", "day", "user_id").agg(F.sum(F.abs("net")).alias("w")))
    cut = authors.groupBy("entity", "day").agg(
        F.count(F.lit(1)).alias("authors"), F.sum("w").alias("total"),
        F.percentile_approx("w", 1.0 - top_fraction, accuracy).alias("threshold"))
    top = authors.join(cut.select("entity", "day", "threshold"), ["entity", "day"]) \
        .where(F.col("w") >= F.col("threshold")) \
        .groupBy("entity", "day").agg(F.sum("w").alias("top_w"), F.count(F.lit(1)).alias("top_authors"))
    out = cut.join(top, ["entity", "day"], "left")
    share = F.when(F.col("total") > 0, F.coalesce("top_w", F.lit(0.0)) / F.col("total"))
    return out.select("entity", "day", "authors", F.coalesce("top_authors", F.lit(0)).cast("long")
                      .alias("top_authors"), F.col("threshold").alias("threshold"),
                      share.alias("top_share"))
