"""Second runs on existing outputs, interrupted swaps, and input that is nearly right."""

import os

import pytest
from pyspark.sql import functions as F

from marketpulse.functions.json import parse_variant
from marketpulse.functions.text import tokens
from marketpulse.functions.times import post_time
from marketpulse.operators import filters
from marketpulse.plans import prices
from marketpulse.sinks import writers
from marketpulse.sources.quotes import QUOTE_END, QUOTE_MARKER, flag_bad_quote_pages, parse_quotes
from marketpulse.streaming import jobs


def stamps(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder)
            for f in names if "symbol=" in d}


def test_store_jobs_keep_what_earlier_runs_stored(spark, roots, tmp_path):
    store = str(tmp_path / "store")
    first = prices.intraday_pulls_to_bar_store(spark, roots["sf0.001"], store).count()
    extra = (writers.read_bar_store(spark, store).limit(1)
             .withColumn("ts", F.col("ts") + F.expr("interval 7 seconds")).checkpoint())
    prices.apply_pulls(extra.select(*prices.BAR_COLUMNS, "seq"), store, str(tmp_path / "stage"))
    before = stamps(store)
    assert prices.intraday_pulls_to_bar_store(spark, roots["sf0.001"], store).count() == first + 1
    assert stamps(store) == before


def test_interrupted_swap_is_finished(spark, tmp_path):
    table, schema = str(tmp_path / "posts"), "id bigint, msg_no bigint, day string"

    def upsert(rows):
        jobs.upsert_batch(spark.createDataFrame(rows, schema), table, ["id"], ["msg_no"], ["day"])

    def stored():
        return sorted((r.id, r.msg_no) for r in spark.read.schema(schema).parquet(table).collect())

    upsert([(1, 1, "a"), (2, 2, "a"), (3, 3, "b")])
    # As if a swap had stopped after it deleted day=a: the complete stage is the only copy.
    spark.read.schema(schema).parquet(table).checkpoint().write.mode("overwrite").parquet(f"{table}/_merge")
    (tmp_path / "posts" / "day=a").rename(tmp_path / "lost")
    upsert([(3, 4, "b")])
    assert stored() == [(1, 1), (2, 2), (3, 4)]
    upsert([(1, 9, "c")])  # delivered again with another day
    assert stored() == [(1, 9), (2, 2), (3, 4)]
    upsert([(4, 10, None), (None, 11, "a")])
    upsert([(4, 12, "b")])
    assert stored() == [(1, 9), (2, 2), (3, 4), (4, 12)]
    for folder in ("_keys", "_merge", "_batch"):  # a table written before keys were noted
        (tmp_path / "posts" / folder).rename(tmp_path / folder)
    upsert([(2, 13, "c")])
    assert stored() == [(1, 9), (2, 13), (3, 4), (4, 12)]


def test_small_batch_reaches_only_its_folders(spark, tmp_path):
    table, schema = str(tmp_path / "posts"), "id bigint, msg_no bigint, day string"
    rows = spark.range(600).selectExpr("id", "id msg_no", "concat('d', id div 100) day")
    jobs.upsert_batch(rows, table, ["id"], ["msg_no"], ["day"])
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "posts").glob("day=*/*.parquet")}
    batch = spark.createDataFrame([(210, 1000, "d5"), (220, 1000, "d2")], schema)
    placed = jobs.in_stored_partitions(batch, table, ["id"], ["day"])
    stored = spark.read.schema(schema).parquet(table).where(jobs.partitions_of(placed, ["day"]))
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "d2" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0] and stored.count() == 100
    jobs.upsert_batch(batch, table, ["id"], ["msg_no"], ["day"])
    after = {p: p.stat().st_mtime_ns for p in (tmp_path / "posts").glob("day=*/*.parquet")}
    assert {p.parent.name for p in before.keys() ^ after.keys()} == {"day=d2"}
    assert spark.read.schema(schema).parquet(table).where("msg_no = 1000").count() == 2


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_rerun_leaves_no_old_company(spark, tmp_path, mode):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        rows = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "entity string, avg_net_sentiment double").selectExpr(
            "entity", "date'2026-03-02' day", "timestamp'2026-03-02 10:00:00' minute", "avg_net_sentiment")
        writers.write_series(rows, str(tmp_path / "s"))
        writers.write_series(rows.where("entity = 'a'"), str(tmp_path / "s"))
        assert [r.entity for r in writers.read_series(spark, str(tmp_path / "s")).collect()] == ["a"]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def test_only_whole_json_is_valid(spark):
    texts = {'{"a": 1}': True, '{"a": 1} x': False, '{"a": 1}{"b": 2}': False, '{"a": 1, "a": 2}': True, "": False,
             "1, 2": False, "[1, 2]": True, '{"statuses": []}] junk': False, '{"a": 1}}': False, '1], [2': False, '{"a": ': False, " null ": True}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_variant(F.col("t")).isNotNull().alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == texts


def test_tokens_and_weekdays(spark):
    row = spark.createDataFrame([("İstanbul x² ٣", "Xyz Mar 03 14:30:05 +0000 2026", "Tue Mar 03 14:30:05 +0000 2026")], "t string, a string, b string")
    got = row.select(tokens(F.col("t")).alias("t"), post_time(F.col("a")).alias("a"), post_time(F.col("b")).alias("b")).first()
    assert got.t == ["i̇stanbul", "x", "٣"] and got.a is None and got.b is not None


def test_message_with_line_feed_stays_one_row(spark, tmp_path):
    body = '{"created_at": "Tue Mar 03 14:30:05 +0000 2026",\n "id": 1, "text": "made up"}'
    spark.createDataFrame([(1, body)], "msg_no bigint, body string").selectExpr(
        "msg_no", "timestamp'2026-03-03 15:00:00' received_at", "body").write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("msg_no bigint, received_at timestamp, body string").parquet(str(tmp_path / "in"))
    jobs.stream_posts_to_lake(stream, str(tmp_path / "lake"), str(tmp_path / "check")).awaitTermination()
    rows = jobs.read_lake(spark, str(tmp_path / "lake")).collect()
    assert [r.body for r in rows] == [body] and rows[0].event_ts is not None


def test_filters_reach_the_scan(spark, roots):
    posts = spark.read.parquet(f"{roots['sf0.001']}/tweets.parquet")
    for found, column in ((filters.filter_language(posts, ["en", "de"]), "lang"), (filters.filter_follow(posts, [5, 6]), "user.id"),
                          (filters.search_posts(posts, "a", "en", "2026-03-03", "2026-03-05", 10), "day_key")):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert column in plan.split("PushedFilters: [")[1].split("ReadSchema")[0]


def test_quote_is_the_first_entry_and_needs_no_parsing_filter(spark):
    # Payloads made up for the test: only the first three hold a usable quote.
    update, quote = '"lastUpdateTime":"02-MAR-2026 09:23:03"', '{"lastPrice":"1,827.79"}'
    payloads = [f'{{{update},"data":[{quote}]}}', f'{{{update},"data":[{quote},7]}}', f'{{{update},"data":[{{}}]}}',
                f'{{{update},"data":[7,{quote}]}}', f'{{{update},"data":[null]}}', f'{{{update},"data":[]}}', f'{{{update},"data":{quote}}}',
                f'{{{update}}}', f'{{"lastUpdateTime":"soon","data":[{quote}]}}', f'{{"data":[{quote}]}}', "[]", "{", None]
    rows = [(i, "sarvn", payload) for i, payload in enumerate(payloads)]
    quotes = parse_quotes(spark.createDataFrame(rows, "seq bigint, symbol string, payload string"))
    found = sorted((r.seq, r.symbol, r.last_price and float(r.last_price)) for r in quotes.collect())
    assert found == [(0, "SARVN", 1827.79), (1, "SARVN", 1827.79), (2, "SARVN", None)]
    plan = quotes._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "Filter" in line and "parseJson" in line]


def test_bad_pages_are_found_without_a_parsing_filter(spark):
    # Pages made up for the test.
    payloads = ['{"data":[{}]}', '{"data":[null]}', '{"data":[7, 8]}', '{"data":[]}', '{"data":{}}', "{}", "{", " "]
    rows = [(i, "sarvn", QUOTE_MARKER + payload + QUOTE_END) for i, payload in enumerate(payloads)] + [(8, None, None)]
    bad = flag_bad_quote_pages(spark.createDataFrame(rows, "seq bigint, symbol string, html string")).where("error is not null")
    assert sorted((r.seq, r.error) for r in bad.collect()) == [
        (3, "no_quote"), (4, "no_quote"), (5, "no_quote"), (6, "malformed"), (7, "no_payload"), (8, "no_payload")]
    plan = bad._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "Filter" in line and "parseJson" in line]
