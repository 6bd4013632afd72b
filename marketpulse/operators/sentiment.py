"""Sentence splitting and sentence-mean sentiment scoring.

A text's score is the mean over its sentences of ``class - 2``, where a
sentence's class is ``2 + clamp(sum of token weights, -2, 2)`` (five classes,
0..4).  A token's weight is its lexicon weight, negated right after ``not``,
``no`` or ``never``.  Sentences weigh equally; a text without sentences
scores NULL.

The scorer is one SQL expression over a hash table of the lexicon, evaluated per
row inside the JVM.  The same text backs the DataFrame operators and the session
SQL function ``Sentiment(text)``, so both give identical scores.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions.text import SENTENCE_SPLIT, SENTENCE_TRIM, TOKEN_PATTERN, sql_string

# Words that flip the sign of the next token's weight.
NEGATORS = ["not", "no", "never"]
# Words per bucket of the lexicon's hash table.
BUCKET_WORDS = 4
# A longer lexicon is joined instead of travelling in the plan.
WORDS_IN_PLAN = 100_000


def word_weight_sql(lexicon: DataFrame) -> str:
    """SQL: the weight of the token ``w``, NULL if the lexicon has none.

    The lexicon becomes a constant hash table, an array of small maps, so a look-up
    costs the same for any number of words.  Entries that are no single token match
    nothing and are left out; of a repeated word the largest weight counts.  A lexicon
    beyond ``WORDS_IN_PLAN`` fails; :func:`score_texts` joins it.
    """
    word = F.lower("word")
    rows = (lexicon.where(F.col("weight").isNotNull() & F.col("word").rlike(f"^{TOKEN_PATTERN}$"))
            .groupBy(word.alias("word")).agg(F.max("weight").alias("weight"))
            .select("word", "weight", F.hash("word").alias("hash")).orderBy("word").limit(WORDS_IN_PLAN + 1).collect())
    if len(rows) > WORDS_IN_PLAN:
        raise ValueError(f"more than {WORDS_IN_PLAN} words in the lexicon: use score_texts")
    buckets = [[] for _ in range(len(rows) // BUCKET_WORDS + 1)]
    for r in rows:
        buckets[r["hash"] % len(buckets)].append(f"{r['word']}:{r['weight']}")
    table = ", ".join(f"str_to_map({sql_string(','.join(b))}, ',', ':')" for b in buckets)
    return f"cast(try_element_at(array({table})[pmod(hash(w), {len(buckets)})], w) as int)"


def sentences_sql(text: str) -> str:
    """SQL: array<struct<sentence, tokens>> of the kept sentences of ``text``."""
    return (
        f"filter(transform(split({text}, {sql_string(SENTENCE_SPLIT)}, -1), "
        f"p -> named_struct('sentence', regexp_replace(p, {sql_string(SENTENCE_TRIM)}, ''), "
        f"'tokens', transform(regexp_extract_all(p, {sql_string(TOKEN_PATTERN)}, 0), w -> lower(w)))), "
        "s -> size(s.tokens) > 0)")


def sentence_tokens_sql(text: str) -> str:
    """SQL: array of the token arrays of the kept sentences of ``text``."""
    return (
        f"filter(transform(split({text}, {sql_string(SENTENCE_SPLIT)}, -1), "
        f"p -> transform(regexp_extract_all(p, {sql_string(TOKEN_PATTERN)}, 0), w -> lower(w))), toks -> size(toks) > 0)")


def weight_sum_sql(toks: str, weight_sql: str) -> str:
    """SQL: sum of token weights of a token array, with negation."""
    negators = ", ".join(sql_string(n) for n in NEGATORS)
    return (
        f"aggregate(transform({toks}, (w, i) -> coalesce({weight_sql}, 0) * "
        f"CASE WHEN i = 0 THEN 1 WHEN {toks}[i - 1] IN ({negators}) THEN -1 ELSE 1 END), "
        "0, (acc, x) -> acc + x)")


def class_sql(toks: str, weight_sql: str) -> str:
    """SQL: sentence class 0..4 of a token array."""
    return f"(2 + least(2, greatest(-2, {weight_sum_sql(toks, weight_sql)})))"


def score_sql(text: str, weight_sql: str) -> str:
    """SQL: mean of (class - 2) over the kept sentences of ``text``; NULL if none."""
    return (
        f"aggregate(transform({sentence_tokens_sql(text)}, toks -> {class_sql('toks', weight_sql)} - 2), "
        "named_struct('total', 0, 'n', 0), "
        "(acc, c) -> named_struct('total', acc.total + c, 'n', acc.n + 1), "
        "acc -> try_divide(cast(acc.total as double), acc.n))")


def _quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def score_column(text_col: str, weight_sql: str) -> Column:
    return F.expr(score_sql(_quoted(text_col), weight_sql))


def split_sentences(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per text and kept sentence: sentence_no, sentence and tokens."""
    arr = F.expr(sentences_sql(_quoted(text_col)))
    exploded = texts.select(text_col, F.posexplode(arr).alias("sentence_no", "s"))
    return exploded.select(text_col, F.col("sentence_no").cast("int").alias("sentence_no"),
                           F.col("s.sentence").alias("sentence"), F.col("s.tokens").alias("tokens"))


def classify_sentences_lexicon(sentences: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Adds ``sentence_class`` (0..4) to rows with a ``tokens`` column."""
    weight = word_weight_sql(lexicon)
    return sentences.withColumn("sentence_class", F.expr(class_sql("tokens", weight)).cast("int"))


def score_texts(texts: DataFrame, lexicon: DataFrame, text_col: str = "text",
                out_col: str = "score") -> DataFrame:
    """Adds the sentence-mean score of ``text_col`` (a double in [-2, 2] or NULL).

    There is no shuffle unless the lexicon is too long to travel in the plan.
    """
    if lexicon.select("word").limit(WORDS_IN_PLAN + 1).count() > WORDS_IN_PLAN:
        scores = score_texts_by_join(texts, lexicon, text_col).select(F.col("text").alias("scored_text"), F.col("score").alias(out_col))
        return texts.join(scores, F.col(text_col) == F.col("scored_text"), "left").drop("scored_text")
    return texts.withColumn(out_col, score_column(text_col, word_weight_sql(lexicon)))


def score_texts_by_join(texts: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct texts and their scores, via an equi-join of tokens with the lexicon.

    Same result as :func:`score_texts`, for generated lexicons that outgrow a task's memory.
    """
    distinct = texts.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull()).distinct()
    sents = split_sentences(distinct)
    toks = sents.select("text", "sentence_no",
                        F.posexplode("tokens").alias("pos", "token"),
                        F.col("tokens"))
    toks = toks.withColumn("sign", F.when(
        (F.col("pos") > 0) & F.element_at("tokens", F.col("pos")).isin(NEGATORS), -1).otherwise(1))
    lex = (lexicon.where(F.col("weight").isNotNull()).groupBy(F.lower("word").alias("token"))
           .agg(F.max("weight").alias("weight")))
    weighted = toks.join(lex, "token", "left").select(
        "text", "sentence_no", (F.coalesce("weight", F.lit(0)) * F.col("sign")).alias("w"))
    classes = weighted.groupBy("text", "sentence_no").agg(F.sum("w").alias("total"))
    classes = classes.withColumn("c", F.least(F.lit(2), F.greatest(F.lit(-2), "total")))
    scores = classes.groupBy("text").agg(F.avg("c").alias("score"))
    return distinct.join(scores, "text", "left")


def register_sentiment(spark: SparkSession, lexicon: DataFrame, name: str = "Sentiment") -> str:
    """Registers ``name(text STRING) RETURNS DOUBLE`` as a temporary SQL function.

    The function scores the text it is given (no spelling correction) and is a
    plain SQL expression, so it runs inside the JVM like any built-in.
    """
    body = score_sql("t", word_weight_sql(lexicon))
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(t STRING) RETURNS DOUBLE RETURN {body}")
    return name


def register_model_sentiment(spark: SparkSession, predict: Callable, name: str = "Sentiment") -> str:
    """Registers a batch model, ``predict(pandas.Series[str]) -> Series[float]``, for SQL.

    The model is called once per Arrow batch, never per row.
    """
    @F.pandas_udf("double")
    def _score(texts: pd.Series) -> pd.Series:
        return pd.Series(predict(texts), index=texts.index, dtype="float64")

    spark.udf.register(name, _score)
    return name
