"""Readers of landed files: archive files, bar day files and the streamed post lake."""

import os

from pyspark.sql import functions as F

from marketpulse.plans import collection, prices, streams
from marketpulse.sources.bars import read_bar_day_files, scan_bar_store
from marketpulse.sources.posts import scan_posts
from marketpulse.streaming.jobs import MESSAGE_END
from marketpulse.sources.search import parse_post_archives, read_archive_files


def land_files(rows, base):
    for name, content in rows:
        path = os.path.join(base, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(content)


def test_archive_files_read_like_the_table(spark, roots, tmp_path):
    root = roots["sf0.01"]
    rows = [(r["file_name"], r["content"]) for r in
            spark.read.parquet(f"{root}/post_archives.parquet").collect()]
    land_files(rows, str(tmp_path))
    from_files = parse_post_archives(read_archive_files(spark, str(tmp_path)))
    from_table = collection.parse_post_archives(spark, root)
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.collect()))


def test_day_files_read_like_the_table(spark, roots, tmp_path):
    root = roots["sf0.01"]
    rows = [(r["path"], r["content"]) for r in spark.read.parquet(f"{root}/bar_day_files.parquet").collect()]
    land_files(rows, str(tmp_path))
    from_files = scan_bar_store(read_bar_day_files(spark, str(tmp_path)))
    from_table = prices.scan_bar_store(spark, root)
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.collect()))


def test_streamed_lake_reads_as_posts(spark, roots, tmp_path):
    root = roots["sf0.01"]
    lake = streams.stream_posts_to_lake(spark, root, str(tmp_path / "run"))
    posts = scan_posts(spark, str(tmp_path / "run" / "lake"), line_end=MESSAGE_END)
    assert posts.count() == lake.count()
    by_day = posts.groupBy("day_key").count().orderBy("day_key").collect()
    assert by_day == lake.groupBy("day_key").count().orderBy("day_key").collect()
    assert posts.where(F.col("id").isNull()).count() == 0
