"""Jobs over prices and posts: range join, forecast, and what repeated runs leave behind."""

import datetime as dt
import json
import random

from marketpulse.operators import entities, sentiment
from marketpulse.plans import posts, prices
from marketpulse.plans import sentiment as sentiment_jobs
from marketpulse.sinks import writers
from marketpulse.sources import bars
from tests.compare import assert_same_bag, rows_of_spark

START = dt.datetime(2026, 3, 2, 14, 0)


def response(seq, *bars):
    """A made-up pull; each bar is (minute, close, volume)."""
    series = {f"2026-03-03 09:{m}:00": {"1. open": "5", "2. high": "9", "3. low": "1", "4. close": close, "5. volume": volume}
              for m, close, volume in bars}
    return seq, "vnta", START, json.dumps({"Time Series (1min)": series})


def test_repair_takes_the_latest_finished_bar_once(spark):
    content = json.loads(response(0, ("30", "2", "10"), ("31", "3", "11"), ("32", "4", "12"), ("33", "5", "-"))[3])["Time Series (1min)"]
    stored = bars.scan_bar_store(spark.createDataFrame([("2026-03-03/VNTA_dann", json.dumps(content))], "path string, content string"))
    pulls = spark.createDataFrame([
        response(1, ("30", "6", "20"), ("31", "7", "21")),  # 09:31 may be unfinished here
        response(2, ("30", "8", "22"), ("32", "-", "23"), ("33", "5", "30"), ("34", "1", "1")),  # 09:32 lacks its close
        response(3, ("30", "9", "24"))], "seq bigint, symbol string, fetched_at timestamp, payload string")
    once = prices.repair_bars(stored, pulls)
    got = [(float(r.close), r.volume, r.repaired) for r in once.orderBy("ts").collect()]
    assert got == [(8.0, 22, True), (3.0, 11, False), (4.0, 12, False), (5.0, 30, True)]
    again = prices.repair_bars(once.drop("repaired"), pulls)
    assert again.where("repaired").count() == 0
    assert_same_bag(rows_of_spark(again, prices.BAR_COLUMNS), rows_of_spark(once, prices.BAR_COLUMNS))


def test_quote_log_steps_can_be_repeated(spark, roots, tmp_path):
    log, columns = str(tmp_path / "log"), ["symbol", "ts", "day", "open", "high", "low", "close", "volume", "polled"]
    first = rows_of_spark(prices.continue_quote_logs(spark, roots["sf0.01"], log), columns)
    assert_same_bag(rows_of_spark(prices.continue_quote_logs(spark, roots["sf0.01"], log), columns), first, "repeated")
    # A run that stopped between its two steps leaves appended rows; the next one folds them away.
    stored = writers.read_output(spark, log, writers.POLLED_LOG_SCHEMA)
    writers.append_quote_log(stored.where("polled").limit(50), log)
    assert_same_bag(rows_of_spark(prices.continue_quote_logs(spark, roots["sf0.01"], log), columns), first, "after a stop")


def test_withdrawn_posts_and_places(spark):
    """Made-up posts and notices; one notice lacks its user, one arrives before the post."""
    lake = spark.createDataFrame(
        [(i, "t", (u, "n", 1), ("Point", place), "20260302") for i, u, place in
         [(1, 7, [1.0, 2.0]), (2, 7, [1.0, 2.0]), (3, 7, [1.0, 2.0]), (4, 8, [1.0]), (5, 8, [3.0, 4.0]), (5, 8, [3.0, 4.0])]],
        "id bigint, text string, user struct<id: bigint, screen_name: string, followers_count: bigint>, "
        "coordinates struct<type: string, coordinates: array<double>>, day_key string")
    bodies = ['{"delete": {"status": {"id": 1, "user_id": 7}}}', '{"scrub_geo": {"user_id": 7, "up_to_status_id": 2}}',
              '{"scrub_geo": {"user_id": 8, "up_to_status_id": 4}}', '{"scrub_geo": {"up_to_status_id": 9}}', '{"delete": {}}', "{"]
    notices = spark.createDataFrame([(n, START, b) for n, b in enumerate(bodies)], "msg_no bigint, received_at timestamp, body string")
    got = [(r.id, r.lon, r.lat, r.geo_removed) for r in posts.compliant_posts(lake, notices).collect()]
    assert_same_bag(got, [(2, None, None, True), (3, 1.0, 2.0, False), (4, None, None, True), (5, 3.0, 4.0, False), (5, 3.0, 4.0, False)])


def test_repeated_run_leaves_every_file_of_the_bar_store(spark, roots, tmp_path):
    def files():
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "store").rglob("*") if p.is_file()}
    prices.resume_bar_store(spark, roots["sf0.001"], str(tmp_path / "store"))
    before = files()
    prices.resume_bar_store(spark, roots["sf0.001"], str(tmp_path / "store"))
    assert before and files() == before


def test_long_lists_give_what_short_ones_give(spark, monkeypatch):
    """Made-up companies and posts; the long forms are forced on lists that the short ones can also take."""
    rng = random.Random(2)
    names = ["".join(rng.choices("abcd ", k=rng.randint(1, 6))).strip() or "a" for _ in range(300)] + ["a.c", "^b", "Ab", "a-b"]
    listed = spark.createDataFrame([(f"e{n % 250}", name) for n, name in enumerate(names)] + [(None, "abc"), ("x", None)],
                                   "entity string, pattern string")
    texts = [None, "", "ab"] + ["".join(rng.choices("abcDE -", k=rng.randint(1, 30))) for _ in range(400)]
    rows = spark.createDataFrame([(n % 300, t) for n, t in enumerate(texts)], "id bigint, text string")
    short = {(r.id, r.text, tuple(sorted(r.entities))) for r in entities.with_entities(rows, listed).collect()}
    words = spark.createDataFrame([("ab", 1), ("AB", 2), ("cd", -2), ("b", None)], "word string, weight int")
    scored = rows_of_spark(sentiment.score_texts(rows, words), ["id", "text", "score"])
    monkeypatch.setattr(entities, "is_long", lambda _: True)
    assert {(r.id, r.text, tuple(sorted(r.entities))) for r in entities.with_entities(rows, listed).collect()} == short
    monkeypatch.setattr(sentiment, "WORDS_IN_PLAN", 1)
    assert_same_bag(rows_of_spark(sentiment.score_texts(rows, words), ["id", "text", "score"]), scored)


def test_hundred_thousand_patterns(spark):
    listed = spark.range(100_000).selectExpr("concat('e', id) entity", "concat('company ', id, ' ltd') pattern")
    rows = spark.createDataFrame([(n, f"we like Company {n * 37} Ltd") for n in range(500)], "id bigint, text string")
    got = {(r.id, r.entity) for r in entities.tag_entities(rows, listed).collect()}
    assert got == {(n, f"e{n * 37}") for n in range(500)}


def test_lag_profile_reads_the_posts_once(spark, roots):
    profile = sentiment_jobs.sentiment_lag_profile(spark, roots["sf0.01"], range(-1, 3))
    scans = [line for line in profile._jdf.queryExecution().executedPlan().toString().split("\n")
             if "FileScan" in line and "created_at" in line]
    assert len(scans) == 1
    rows = {(r.entity, r.lag): (r.n, r.correlation) for r in profile.collect()}
    for r in sentiment_jobs.sentiment_vs_price_returns(spark, roots["sf0.01"], 2).collect():
        n, correlation = rows[r.entity, 2]
        assert n == r.n and (correlation is None) == (r.correlation is None)
        assert correlation is None or abs(correlation - r.correlation) < 1e-9


def test_newest_minute_is_found_once_per_response(spark, roots):
    pulls = spark.read.parquet(f"{roots['sf0.001']}/intraday_responses.parquet")
    plan = bars.finished_bars(pulls)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    unfolded = next(n for n, line in enumerate(plan) if "Generate explode" in line)
    assert [n > unfolded for n, line in enumerate(plan) if "array_max" in line] == [True]


def test_pulls_of_all_runs_are_parsed_in_one_pass(spark, roots, monkeypatch):
    parse, calls = bars.parse_intraday_bars, []
    monkeypatch.setattr(bars, "parse_intraday_bars", lambda *a, **b: calls.append(1) or parse(*a, **b))
    runs = spark.read.parquet(f"{roots['sf0.01']}/intraday_responses.parquet").selectExpr("to_date(fetched_at)").distinct().count()
    assert prices.resume_bar_store(spark, roots["sf0.01"]).count() > 0
    assert runs > 1 and len(calls) == 1
