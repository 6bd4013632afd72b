"""Sentiment jobs: the per-company minute series and its text building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions.times import utc_date
from marketpulse.operators import aggregates, models, sentiment, spelling
from marketpulse.operators.series import minute_returns
from marketpulse.plans.common import load, naming_rows, per_entity
from marketpulse.plans.prices import merged_bars
from marketpulse.session import fresh_dir
from marketpulse.sinks.writers import read_series, write_series


def distinct_texts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL post texts of the lake."""
    return load(spark, root, "tweets").select("text").where(F.col("text").isNotNull()).distinct()


def scored_naming_rows(spark: SparkSession, root: str, corrected: bool = False) -> DataFrame:
    """Naming rows with ``score`` (of the original or the corrected text) and ``net``."""
    rows = naming_rows(spark, root)
    lexicon = load(spark, root, "lexicon")
    if corrected:
        fixes = spelling.correct_texts(rows.select("text"), load(spark, root, "dictionary"))
        rows = rows.join(fixes, "text", "left")
        rows = sentiment.score_texts(rows, lexicon, text_col="corrected").drop("corrected")
    else:
        rows = sentiment.score_texts(rows, lexicon)
    return rows.withColumn("net", F.col("followers") * F.col("score"))


def minute_series(spark: SparkSession, root: str, corrected: bool = False) -> DataFrame:
    """The per-entity minute series, scoring the original or the corrected text."""
    if not corrected:
        return aggregates.minute_sentiment(per_entity(scored_naming_rows(spark, root)))
    return corrected_minute_series(spark, root)


def corrected_minute_series(spark: SparkSession, root: str) -> DataFrame:
    """The series with each text scored after spelling correction.

    The score depends only on the text, so naming rows are first reduced
    map-side to (text, entity, minute) with the sum and count of followers.
    Repeated texts collapse before any shuffle, and only these groups, not
    every row, are joined with the per-text corrected scores.  A short hash stands
    for the text in them, so only the spelling correction shuffles texts.  The mean of
    products is then sum(score x follower sum) / sum(follower count).
    """
    rows = naming_rows(spark, root)
    groups = per_entity(rows).groupBy(spelling.text_hash(F.col("text")).alias("text_hash"), "entity", "minute").agg(
        F.sum("followers").alias("f_sum"), F.count("followers").alias("f_cnt"))
    fixes = spelling.correct_texts(rows.select("text"), load(spark, root, "dictionary"))
    scores = sentiment.score_texts(fixes, load(spark, root, "lexicon"), text_col="corrected")
    scores = scores.select(spelling.text_hash(F.col("text")).alias("text_hash"), "score")
    joined = groups.join(scores, "text_hash", "left")
    scored = F.col("score").isNotNull() & (F.col("f_cnt") > 0)
    agg = joined.groupBy("entity", "minute").agg(
        F.sum(F.when(scored, F.col("score") * F.col("f_sum"))).alias("num"),
        F.sum(F.when(scored, F.col("f_cnt"))).alias("den"))
    value = F.when(F.col("den") > 0, F.col("num") / F.col("den") + F.lit(0.0))
    return agg.select("entity", utc_date(F.col("minute")).alias("day"), "minute",
                      value.alias("avg_net_sentiment"))


def entity_minute_sentiment(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Mean follower-scaled sentiment per company and UTC minute, written by entity and day.

    One pass over the lake: the mention patterns, the scorer and the follower
    product are a single projection; the only shuffle carries partial averages
    keyed by (entity, minute).
    """
    out = out or fresh_dir(spark, "entity_minute_sentiment")
    write_series(minute_series(spark, root), out, mode="overwrite")
    return read_series(spark, out)


def entity_minute_sentiment_corrected(spark: SparkSession, root: str,
                                      out: str | None = None) -> DataFrame:
    """The series with spelling corrected before scoring; matching uses the original text."""
    out = out or fresh_dir(spark, "entity_minute_sentiment_corrected")
    write_series(minute_series(spark, root, corrected=True), out, mode="overwrite")
    return read_series(spark, out)


def weighted_minute_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Follower-weighted mean score per company and minute, and the number of naming rows."""
    return aggregates.weighted_minute_sentiment(per_entity(scored_naming_rows(spark, root)))


def approx_sentiment_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of post scores per company and UTC day."""
    scored = per_entity(scored_naming_rows(spark, root)).where(F.col("score").isNotNull())
    return aggregates.sentiment_quantiles(scored)


def split_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Sentences and lower-case tokens of each distinct post text."""
    return sentiment.split_sentences(distinct_texts(spark, root))


def classify_sentences_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon class 0..4 of each sentence of each distinct post text."""
    sents = sentiment.split_sentences(distinct_texts(spark, root))
    classes = sentiment.classify_sentences_lexicon(sents, load(spark, root, "lexicon"))
    return classes.select("text", "sentence_no", "sentence_class")


def labelled_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Sentences of distinct texts labelled with their lexicon class (column ``label``)."""
    sents = sentiment.split_sentences(distinct_texts(spark, root))
    classes = sentiment.classify_sentences_lexicon(sents, load(spark, root, "lexicon"))
    return classes.withColumnRenamed("sentence_class", "label")


def classify_sentences_model(spark: SparkSession, root: str, model=None,
                             train_fraction: float = 0.8, seed: int = 11) -> DataFrame:
    """Sentence classes from a trained model.

    Without a supplied model, one is trained on a hashed split of the lake's
    own sentences, labelled by the lexicon (weak supervision), and applied to
    every sentence.  Output: text, sentence_no, sentence, sentence_class.
    """
    sents = labelled_sentences(spark, root)
    if model is None:
        train = sents.where(F.abs(F.xxhash64("text", F.lit(seed))) % 100 < int(train_fraction * 100))
        model = models.train_sentence_model(train)
    classes = models.classify_sentences_model(sents.drop("label"), model)
    return classes.select("text", "sentence_no", "sentence", "sentence_class")


def score_post_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Sentence-mean score in [-2, 2] of each distinct post text."""
    texts = distinct_texts(spark, root)
    return sentiment.score_texts(texts, load(spark, root, "lexicon"))


SENTIMENT_SQL_QUERY = "SELECT text, Sentiment(text) AS sentiment FROM post_texts"


def sentiment_sql_function(spark: SparkSession, root: str) -> DataFrame:
    """Registers Sentiment(text) for SQL and applies it to every distinct post text."""
    sentiment.register_sentiment(spark, load(spark, root, "lexicon"), "Sentiment")
    distinct_texts(spark, root).createOrReplaceTempView("post_texts")
    return spark.sql(SENTIMENT_SQL_QUERY)


def suggest_corrections(spark: SparkSession, root: str) -> DataFrame:
    """A dictionary suggestion (or none) for every distinct unknown word of the post texts."""
    return spelling.suggest_corrections(load(spark, root, "tweets"), load(spark, root, "dictionary"))


def correct_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct post text with its spelling corrected, all or nothing per text."""
    return spelling.correct_texts(load(spark, root, "tweets"), load(spark, root, "dictionary"))


def sentiment_vs_price_returns(spark: SparkSession, root: str, lag: int = 1) -> DataFrame:
    """Pearson correlation of each NASDAQ company's minute sentiment with the return ``lag`` minutes later."""
    entities = load(spark, root, "entities").where(F.col("exchange") == "NASDAQ") \
        .select("entity", F.upper("symbol").alias("symbol"))
    series = minute_series(spark, root).select(
        "entity", "minute", F.col("avg_net_sentiment").alias("s"))
    series = series.join(entities, "entity")
    returns = minute_returns(merged_bars(spark, root))
    corr = aggregates.lagged_correlation(series, returns, lag)
    out = entities.join(corr, ["entity", "symbol"], "left")
    return out.select("entity", "symbol", F.lit(lag).alias("lag"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"), "correlation")


def sentiment_lag_profile(spark: SparkSession, root: str, lags=range(0, 6)) -> DataFrame:
    """Correlation of each NASDAQ company's minute sentiment with returns 0..5 minutes later.

    The series and the returns are computed once and joined once for all lags.
    """
    entities = load(spark, root, "entities").where(F.col("exchange") == "NASDAQ") \
        .select("entity", F.upper("symbol").alias("symbol"))
    series = minute_series(spark, root).select(
        "entity", "minute", F.col("avg_net_sentiment").alias("s")).join(entities, "entity")
    corr = aggregates.lagged_correlations(series, minute_returns(merged_bars(spark, root)), lags)
    wanted = entities.withColumn("lag", F.explode(F.array(*[F.lit(lag) for lag in lags])))
    return wanted.join(corr, ["entity", "symbol", "lag"], "left").select(
        "entity", "symbol", "lag", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "correlation")


def author_influence(spark: SparkSession, root: str, top_fraction: float = 0.01) -> DataFrame:
    """Per company and UTC day, how much of the follower-scaled sentiment its top 1% of authors carry."""
    rows = per_entity(scored_naming_rows(spark, root))
    return aggregates.top_author_share(rows, top_fraction)
