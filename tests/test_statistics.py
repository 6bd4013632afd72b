"""Approximate aggregates within their stated error, the model hook and the correlation job."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketpulse.operators import models
from marketpulse.plans import posts, prices, sentiment


@pytest.fixture(scope="module")
def root(roots):
    return roots["sf0.01"]


def test_approx_authors_within_error(spark, root):
    exact = {(r["entity"], r["day"]): r["authors"] for r in posts.entity_mention_counts(spark, root).collect()}
    approx = {(r["entity"], r["day"]): r["approx_authors"]
              for r in posts.approx_distinct_authors(spark, root).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - e) / e for k, e in exact.items() if e]
    assert max(errors) <= 0.10
    assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)


def test_approx_quantiles_rank_error(spark, root):
    scored = sentiment.per_entity(sentiment.scored_naming_rows(spark, root)) \
        .where(F.col("score").isNotNull()).select("entity", "day", "score").toPandas()
    groups = {k: sorted(g["score"]) for k, g in scored.groupby(["entity", "day"])}
    got = sentiment.approx_sentiment_quantiles(spark, root).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["entity"], r["day"])]
        n = len(values)
        assert r["n"] == n
        for q, p in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert p in values
            below = sum(v < p for v in values) / n
            upto = sum(v <= p for v in values) / n
            assert below - 0.01 <= q <= upto + 0.01 or math.isclose(q, upto, abs_tol=0.01)


def test_trained_model_beats_majority_on_held_out_texts(spark, root):
    labelled = sentiment.labelled_sentences(spark, root)
    bucket = F.abs(F.xxhash64("text", F.lit(11))) % 100
    train, test = labelled.where(bucket < 80), labelled.where(bucket >= 80)
    model = models.train_sentence_model(train)
    predicted = models.classify_sentences_model(test.drop("label"), model).join(
        test.select("text", "sentence_no", "label"), ["text", "sentence_no"])
    accuracy = predicted.select(F.avg((F.col("sentence_class") == F.col("label")).cast("double"))).first()[0]
    majority = test.groupBy("label").count().orderBy(F.desc("count")).first()["count"] / test.count()
    assert accuracy > majority + 0.1
    classes = sentiment.classify_sentences_model(spark, root)
    assert classes.where(~F.col("sentence_class").between(0, 4)).count() == 0


def test_batch_callable_model(spark):
    sentences = spark.createDataFrame([("t", 0, "good day"), ("t", 1, "bad")],
                                      "text string, sentence_no int, sentence string")
    # A made-up model: class 3 for sentences mentioning "good", else 1.
    predict = lambda s: [3 if "good" in x else 1 for x in s]
    got = {r["sentence_no"]: r["sentence_class"]
           for r in models.classify_sentences_model(sentences, predict).collect()}
    assert got == {0: 3, 1: 1}


def test_correlation_matches_pandas(spark, root):
    s = sentiment.minute_series(spark, root).toPandas()
    bars = prices.merge_bars_keep_stored(spark, root).toPandas()
    ents = spark.read.parquet(f"{root}/entities.parquet").where("exchange = 'NASDAQ'").toPandas()
    bars["close"] = bars["close"].astype(float)
    closes = {(r.symbol, r.ts): r.close for r in bars.itertuples() if r.close is not None and not pd.isna(r.close)}
    got = {r["entity"]: r for r in sentiment.sentiment_vs_price_returns(spark, root).collect()}
    assert set(got) == set(ents["entity"])
    for e in ents.itertuples():
        pairs = []
        for r in s[s.entity == e.entity].itertuples():
            if r.avg_net_sentiment is None or pd.isna(r.avg_net_sentiment):
                continue
            m1 = r.minute + pd.Timedelta(minutes=1)
            c1, c0 = closes.get((e.symbol, m1)), closes.get((e.symbol, r.minute))
            if c1 and c0:
                pairs.append((r.avg_net_sentiment, c1 / c0 - 1))
        row = got[e.entity]
        assert row["n"] == len(pairs)
        if len(pairs) >= 3 and pd.Series([p[0] for p in pairs]).var() > 0:
            expected = pd.Series([p[0] for p in pairs]).corr(pd.Series([p[1] for p in pairs]))
            assert row["correlation"] == pytest.approx(expected, abs=1e-9)
        elif len(pairs) < 3:
            assert row["correlation"] is None


def test_sql_functions(spark, root):
    from marketpulse.operators.sentiment import register_model_sentiment, register_sentiment
    lexicon = spark.read.parquet(f"{root}/lexicon.parquet")
    register_sentiment(spark, lexicon, "LexSentiment")
    got = spark.sql("SELECT LexSentiment('Great day. Not good!') AS a, LexSentiment(NULL) AS b, "
                    "LexSentiment('...') AS c").first()
    assert (got["a"], got["b"], got["c"]) == (0.5, None, None)
    # A made-up batch model: the text length, clipped to [-2, 2].
    register_model_sentiment(spark, lambda s: s.str.len().clip(-2, 2).astype(float), "LenSentiment")
    assert spark.sql("SELECT LenSentiment('abc') AS v").first()["v"] == 2.0


def test_join_scores_like_the_expression(spark, root):
    from marketpulse.operators import sentiment as scorer
    texts = spark.read.parquet(f"{root}/tweets.parquet").select("text").where("text is not null").distinct()
    lexicon = spark.read.parquet(f"{root}/lexicon.parquet")
    inline = {r["text"]: r["score"] for r in scorer.score_texts(texts, lexicon).collect()}
    joined = scorer.score_texts_by_join(texts, lexicon).collect()
    assert len(joined) == len(inline) > 500
    for r in joined:
        want = inline[r["text"]]
        assert (want is None and r["score"] is None) or r["score"] == pytest.approx(want)


def test_long_lexicon_and_watch_list(spark):
    from marketpulse.operators import entities, sentiment as scorer
    # Words and companies made up for the test.
    weights = {f"word{i}": i % 5 - 2 for i in range(3000)}
    lexicon = spark.createDataFrame([*weights.items(), ("two words", 2), (None, 1), ("it's", 1)], "word string, weight int")
    texts = spark.createDataFrame([(w,) for w in weights] + [("IT'S",)], "text string")
    want = weights | {"IT'S": 1}
    assert {r["text"]: r["score"] for r in scorer.score_texts(texts, lexicon).collect()} == want
    scorer.register_sentiment(spark, lexicon, "LongSentiment")
    assert {r["text"]: r["s"] for r in texts.selectExpr("text", "LongSentiment(text) AS s").collect()} == want
    watched = spark.createDataFrame([(f"firm {i}", f"firm{i}x") for i in range(5999)] + [("o'dd", "o'dd\\b")],
                                    "entity string, pattern string")
    posts = spark.createDataFrame([(1, "FIRM5998X and firm7x"), (2, "O'Dd!"), (3, "firm"), (4, None)], "id bigint, text string")
    assert {tuple(r) for r in entities.tag_entities(posts, watched).collect()} == {
        (1, "firm 5998"), (1, "firm 7"), (2, "o'dd")}
    naming = posts.where(entities.names_any("text", entities.watch_list(watched)))
    assert {r["id"] for r in naming.collect()} == {1, 2}


def test_author_influence_against_pandas(spark, root):
    rows = sentiment.per_entity(sentiment.scored_naming_rows(spark, root)) \
        .select("entity", "day", "user_id", "followers", "score").toPandas()
    rows = rows.dropna(subset=["user_id", "followers", "score"])
    rows["w"] = (rows["followers"] * rows["score"]).abs()
    weights = rows.groupby(["entity", "day", "user_id"])["w"].sum().reset_index()
    got = sentiment.author_influence(spark, root).collect()
    assert got
    for r in got:
        w = weights[(weights.entity == r["entity"]) & (weights.day == r["day"])]["w"].sort_values()
        assert r["authors"] == len(w)
        t = min(w, key=lambda v: abs(v - r["threshold"]))
        assert t == pytest.approx(r["threshold"], rel=1e-9, abs=1e-9)
        rank = (w < t - 1e-9).sum() / len(w)
        assert rank <= 0.99 + 0.01 and (w <= t + 1e-9).sum() / len(w) >= 0.99 - 0.01
        top = w[w >= t - 1e-9]
        assert r["top_authors"] == len(top)
        if w.sum() > 0:
            assert r["top_share"] == pytest.approx(top.sum() / w.sum())
        else:
            assert r["top_share"] is None


def test_backfill_with_repeated_latest_rows(spark):
    import datetime as dt
    from marketpulse.operators.aggregates import backfill_posts
    t = lambda m: dt.datetime(2026, 3, 2, 12, m)
    # Made-up rows: the two latest posts repeat many times, so the ordered head is all repeats.
    rows = [(1, t(50))] * 30 + [(2, t(49))] * 30 + [(i, t(i % 40)) for i in range(3, 40)]
    df = spark.createDataFrame(rows, "id bigint, ts timestamp").repartition(4)
    got = [(r["rank"], r["id"], r["ts"]) for r in backfill_posts(df, t(59), 5).collect()]
    distinct = sorted(set(rows), key=lambda p: (p[1], p[0]), reverse=True)[:5]
    assert got == [(i + 1, p[0], p[1]) for i, p in enumerate(distinct)]
    fast = [(r["rank"], r["id"], r["ts"]) for r in backfill_posts(df, t(59), 5).collect()]
    assert fast == got


def test_follow_by_table_and_symbol_list(spark, root):
    from marketpulse.operators import filters
    tweets = spark.read.parquet(f"{root}/tweets.parquet")
    ids = spark.createDataFrame([(1234567890,), (3000000001,), (3000000002,)], "user_id bigint")
    by_table = sorted(r["id"] for r in filters.filter_follow(tweets, ids).select("id").collect())
    by_list = sorted(r["id"] for r in filters.filter_follow(
        tweets, [1234567890, 3000000001, 3000000002]).select("id").collect())
    assert by_table == by_list and by_table
    responses = spark.read.parquet(f"{root}/intraday_responses.parquet").select("seq", "symbol")
    listed = filters.select_symbols(responses, ["vnta", "QLLN"]).collect()
    assert listed and {r["symbol"] for r in listed} <= {"VNTA", "QLLN"}
    assert [c for c in filters.select_symbols(responses, ["VNTA"]).columns] == ["seq", "symbol"]
