"""Store rewrites, exports, logs, gap filling and the flagship's own rules."""

import datetime as dt
import glob
import hashlib
import os

import pytest
from pyspark.sql import functions as F
from marketpulse.plans import prices, sentiment
from marketpulse.sinks import writers
from tests.compare import assert_same_bag, norm


def digest(folder):
    out = {}
    for path in sorted(glob.glob(f"{folder}/**/*.parquet", recursive=True)):
        with open(path, "rb") as handle:
            out[os.path.relpath(path, folder)] = hashlib.md5(handle.read()).hexdigest()
    return out


def by_partition(files):
    parts = {}
    for rel, md5 in files.items():
        parts.setdefault(os.path.dirname(rel), []).append(md5)
    return parts


def test_pulls_rewrite_only_touched_partitions(spark, roots, tmp_path):
    root = roots["sf0.01"]
    store = str(tmp_path / "store")
    prices.import_bar_store(spark, root, store)
    before = by_partition(digest(store))
    incoming = prices.incoming_bars(spark, root).select(*prices.BAR_COLUMNS, "seq")
    prices.apply_pulls(incoming, store, str(tmp_path / "stage"))
    after = by_partition(digest(store))
    stored = writers.read_bar_store(spark, store)
    new_parts = {f"day={r['day']}/symbol={r['symbol']}" for r in
                 incoming.join(prices.scan_bar_store(spark, root).select("symbol", "ts"),
                               ["symbol", "ts"], "left_anti").select("day", "symbol").distinct().collect()}
    untouched = [p for p in before if p not in new_parts]
    assert untouched, "expected some partitions without new bars"
    for part in untouched:
        assert after[part] == before[part], part
    first = sorted(map(tuple, stored.select(*prices.BAR_COLUMNS).collect()))
    prices.apply_pulls(incoming, store, str(tmp_path / "stage2"))
    again = sorted(map(tuple, writers.read_bar_store(spark, store).select(*prices.BAR_COLUMNS).collect()))
    assert first == again


def test_unreadable_day_file_fails(spark):
    # A made-up day file that is not JSON.
    files = spark.createDataFrame([("2026-03-02/ABC_dann", "{broken")], "path string, content string")
    from marketpulse.sources.bars import scan_bar_store
    with pytest.raises(Exception):
        scan_bar_store(files).collect()
    empty = spark.createDataFrame([("2026-03-02/ABC_dann", "{}")], "path string, content string")
    assert scan_bar_store(empty).count() == 0


def test_csv_export_folders_and_order(spark, roots, tmp_path):
    root = roots["sf0.01"]
    out = str(tmp_path / "csv")
    back = prices.bar_store_to_csv(spark, root, out)
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{out}/symbol=*"))
    symbols = sorted({r["symbol"] for r in back.select("symbol").distinct().collect()})
    assert folders == [f"symbol={s}" for s in symbols]
    for path in glob.glob(f"{out}/symbol=*/*.csv"):
        with open(path) as handle:
            lines = handle.read().splitlines()
        assert lines[0].startswith("ts,")
        stamps = [line.split(",")[0] for line in lines[1:]]
        assert stamps == sorted(stamps)
    first = back.count()
    again = prices.bar_store_to_csv(spark, root, out)
    assert again.count() == first == prices.scan_bar_store(spark, root).count()


def test_compacting_twice_changes_nothing(spark, roots, tmp_path):
    root = roots["sf0.01"]
    once = prices.compact_quote_logs(spark, root, str(tmp_path / "a"))
    cols = ["symbol", "ts", "day", "open", "high", "low", "close", "volume", "seq"]
    from marketpulse.operators.merge import latest_by_key
    twice = latest_by_key(once, ["symbol", "ts"], ["seq"])
    assert_same_bag([tuple(norm(r[c]) for c in cols) for r in twice.collect()],
                    [tuple(norm(r[c]) for c in cols) for r in once.collect()], "compact")


def test_quote_log_appends(spark, roots, tmp_path):
    root = roots["sf0.01"]
    out = str(tmp_path / "log")
    first = prices.quote_pages_to_log(spark, root, out).count()
    assert prices.quote_pages_to_log(spark, root, out).count() == 2 * first


def test_filled_prices_lie_between_neighbours(spark, roots):
    root = roots["sf0.01"]
    filled = prices.interpolate_prices_linear(spark, root)
    observed = filled.where(~F.col("is_filled"))
    assert observed.count() == prices.quotes_to_minutes(spark, root).count()
    rows = sorted(filled.collect(), key=lambda r: (r["symbol"], r["minute"]))
    for i, r in enumerate(rows):
        if r["is_filled"] and r["last_price"] is not None:
            before = next(x for x in reversed(rows[:i]) if not x["is_filled"])
            after = next(x for x in rows[i + 1:] if not x["is_filled"])
            lo, hi = sorted([before["last_price"], after["last_price"]])
            assert lo <= r["last_price"] <= hi


def write_tables(spark, folder, tables):
    from marketpulse.sources.tables import SCHEMAS
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/{name}.parquet")


def post(i, created, followers, text):
    user = None if followers == "no user" else (i, f"u{i}", followers)
    return (i, created, text, "en", 0, 0, user, None, "20180109", dt.datetime(2018, 1, 10))


def test_flagship_hand_case(spark, tmp_path):
    # Made-up posts, watch list and lexicon exercising the series rules.
    folder = str(tmp_path / "lake")
    write_tables(spark, folder, {
        "tweets": [
            post(1, "Tue Jan 09 14:30:05 +0000 2018", 100, "Apple is great. Google is weak."),
            post(2, "Tue Jan 09 14:30:59 +0000 2018", 10, "Pineapple is awful."),
            post(3, "Tue Jan 09 14:30:30 +0000 2018", None, "APPLE is good."),
            post(4, "Tue Jan 09 14:31:00 +0000 2018", 0, "Apple is great."),
            post(5, "Tue Jan 09 14:31:10 +0000 2018", 50, "Apple is not good."),
            post(6, "Tue Jan 09 14:31:20 +0000 2018", 999, "Aple is great."),
            post(7, "Wed Jan 09 14:30:00 +0000 2019", None, "Tesla is good."),
            post(8, "Tue Jan 09 14:32:00 +0000 2018", 5, None),
            post(9, "2018-01-09T14:33:00Z", 5, "Apple is great."),
            post(10, "Tue Jan 09 14:34:00 +0000 2018", 7, "Apple apple!!"),
        ],
        "entities": [("apple", "apple", "AAPL", "NASDAQ"), ("google", "google", "GOOGL", "NASDAQ"),
                     ("tesla", "tesla", "TSLA", "NASDAQ")],
        "lexicon": [("great", 2), ("good", 1), ("weak", -1), ("awful", -2)],
    })
    got = {(r["entity"], r["minute"]): r["avg_net_sentiment"]
           for r in sentiment.entity_minute_sentiment(spark, folder, str(tmp_path / "out")).collect()}
    m = lambda y, h, mi: dt.datetime(y, 1, 9, h, mi)
    assert got == {("apple", m(2018, 14, 30)): 15.0, ("apple", m(2018, 14, 31)): -25.0,
                   ("google", m(2018, 14, 30)): 50.0, ("tesla", m(2019, 14, 30)): None,
                   ("apple", m(2018, 14, 34)): 0.0}
    weighted = {(r["entity"], r["minute"]): (r["weighted_sentiment"], r["posts"])
                for r in sentiment.weighted_minute_sentiment(spark, folder).collect()}
    assert weighted[("apple", m(2018, 14, 30))] == (pytest.approx(30 / 110), 3)
    assert weighted[("tesla", m(2019, 14, 30))] == (None, 1)


def test_corrected_flagship_hand_case(spark, tmp_path):
    # Made-up posts: a misspelt sentiment word counts only after correction.
    folder = str(tmp_path / "lake")
    words = ["apple", "google", "pineapple", "is", "great", "good", "weak", "awful", "not"]
    write_tables(spark, folder, {
        "tweets": [
            post(1, "Tue Jan 09 14:30:05 +0000 2018", 100, "Apple is great. Google is weak."),
            post(2, "Tue Jan 09 14:30:59 +0000 2018", 10, "Pineapple is awfull."),
            post(3, "Tue Jan 09 14:31:20 +0000 2018", 999, "Aple is great."),
            post(4, "Tue Jan 09 14:32:00 +0000 2018", 4, "Apple is grxxt."),
        ],
        "entities": [("apple", "apple", "AAPL", "NASDAQ"), ("google", "google", "GOOGL", "NASDAQ")],
        "lexicon": [("great", 2), ("good", 1), ("weak", -1), ("awful", -2)],
        "dictionary": [(w, 1) for w in words],
    })
    m = lambda mi: dt.datetime(2018, 1, 9, 14, mi)
    plain = {(r["entity"], r["minute"]): r["avg_net_sentiment"]
             for r in sentiment.entity_minute_sentiment(spark, folder, str(tmp_path / "a")).collect()}
    fixed = {(r["entity"], r["minute"]): r["avg_net_sentiment"]
             for r in sentiment.entity_minute_sentiment_corrected(spark, folder, str(tmp_path / "b")).collect()}
    assert plain == {("apple", m(30)): 25.0, ("google", m(30)): 50.0, ("apple", m(32)): 0.0}
    assert fixed == {("apple", m(30)): 15.0, ("google", m(30)): 50.0, ("apple", m(32)): 0.0}
