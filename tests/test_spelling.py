"""Spelling jobs against a brute-force scan of the whole dictionary."""

import pytest
from pyspark.sql import functions as F
from marketpulse.plans import posts, sentiment
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lake(spark, roots, request):
    root = roots[request.param]
    texts = [r["text"] for r in spark.read.parquet(f"{root}/tweets.parquet")
             .select("text").where("text IS NOT NULL").distinct().collect()]
    words = {r["word"]: r["frequency"] for r in spark.read.parquet(f"{root}/dictionary.parquet").collect()}
    return root, texts, words


def test_suggestions_match_brute_force(spark, lake):
    root, texts, dictionary = lake
    unknown = set().union(*(brute.checked_words(t) for t in texts)) - set(dictionary)
    expected = brute.suggestions(unknown, dictionary)
    got = {r["word"]: (r["replacement"], r["distance"])
           for r in sentiment.suggest_corrections(spark, root).collect()}
    assert got == expected


def test_corrections_match_brute_force(spark, lake):
    root, texts, dictionary = lake
    unknown = set().union(*(brute.checked_words(t) for t in texts)) - set(dictionary)
    fixes = brute.suggestions(unknown, dictionary)
    expected = {t: brute.corrected(t, set(dictionary), fixes) for t in texts}
    got = {r["text"]: r["corrected"] for r in sentiment.correct_texts(spark, root).collect()}
    assert got == expected
    assert sum(1 for t in texts if expected[t] != t) > 0


def test_rows_of_the_corrected_series_are_shuffled_without_their_texts(spark, roots):
    series = sentiment.minute_series(spark, roots["sf0.001"], corrected=True)
    plan = series._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in plan.splitlines() if "hashpartitioning" in line and "entity#" in line and "minute#" in line]
    assert grouped and not [line for line in grouped if "(text#" in line]


def test_corrected_series_scores_corrected_text(spark, lake):
    root, texts, dictionary = lake
    series = sentiment.entity_minute_sentiment_corrected(spark, root)
    plain = sentiment.entity_minute_sentiment(spark, root)
    keys = lambda df: sorted((r["entity"], r["minute"]) for r in df.select("entity", "minute").collect())
    assert keys(series) == keys(plain)
    from marketpulse.operators.aggregates import minute_sentiment
    row_level = minute_sentiment(sentiment.per_entity(sentiment.scored_naming_rows(spark, root, corrected=True)))
    expected_values = {(r["entity"], r["minute"]): r["avg_net_sentiment"] for r in row_level.collect()}
    for r in series.collect():
        want = expected_values[(r["entity"], r["minute"])]
        assert (want is None and r["avg_net_sentiment"] is None) or \
            r["avg_net_sentiment"] == pytest.approx(want, rel=1e-9, abs=1e-9)
    rows = sentiment.scored_naming_rows(spark, root, corrected=True)
    unknown = set().union(*(brute.checked_words(t) for t in texts)) - set(dictionary)
    fixes = brute.suggestions(unknown, dictionary)
    sample = rows.select("text").distinct().limit(200).collect()
    mapping = spark.createDataFrame([(r["text"], brute.corrected(r["text"], set(dictionary), fixes))
                                     for r in sample], "text string, corrected string")
    lexicon = spark.read.parquet(f"{root}/lexicon.parquet")
    from marketpulse.operators.sentiment import score_texts
    expected = score_texts(mapping, lexicon, "corrected", "expected")
    joined = rows.join(expected, "text").where(~F.col("score").eqNullSafe(F.col("expected")))
    assert joined.count() == 0


def test_misspelt_mentions_broadcast_no_posts(spark, roots):
    """Words and names found in posts grow with them, so they must not travel through the driver."""
    plan = posts.misspelt_mentions(spark, roots["sf0.001"])._jdf.queryExecution().executedPlan().toString().split("\n")
    depths = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    scans = 0
    for n, line in enumerate(plan):
        if "FileScan" in line and "text#" in line:
            scans, depth = scans + 1, depths[n]
            for above in range(n, -1, -1):
                if depths[above] < depth:
                    depth = depths[above]
                    assert "BroadcastExchange" not in plan[above]
    assert scans == 2
