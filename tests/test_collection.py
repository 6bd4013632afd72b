"""Archive parsing and search merges against plain-Python references."""

import datetime as dt
import json
import os
import re

import pytest

from marketpulse.plans import collection
from tests.compare import assert_same_bag, norm

INTEGER_KEY = re.compile(r"\s*[+-]?\d+\s*")


def python_archives(rows):
    """(file_name, id) -> post, the entry written last winning."""
    out = {}
    for file_name, content in rows:
        try:
            pairs = json.loads(content, object_pairs_hook=lambda p: p)
        except (ValueError, TypeError):
            continue
        if not isinstance(pairs, list):
            continue
        for key, post in pairs:
            if not INTEGER_KEY.fullmatch(key) or not isinstance(post, list):
                continue
            out[(file_name, int(key))] = dict(post)
    return out


def user_field(post, name):
    user = post.get("user")
    return dict(user).get(name) if isinstance(user, list) else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, roots):
    return roots[request.param]


def archives(spark, root):
    rows = [(r["file_name"], r["content"]) for r in
            spark.read.parquet(f"{root}/post_archives.parquet").collect()]
    return python_archives(rows)


def test_parse_post_archives(spark, root):
    expected = [(f, i, p.get("created_at"), p.get("text"), p.get("favorite_count"),
                 user_field(p, "id"), user_field(p, "followers_count"))
                for (f, i), p in archives(spark, root).items()]
    df = collection.parse_post_archives(spark, root)
    cols = ["file_name", "id", "created_at", "text", "favorite_count", "user_id", "followers"]
    got = [tuple(norm(r[c]) for c in cols) for r in df.collect()]
    assert_same_bag(got, expected, "parse_post_archives")


def incoming_posts(spark, root):
    posts = collection.page_posts(spark, root).collect()
    return [r.asDict() for r in posts]


def test_merge_posts_keep_incoming(spark, root):
    stored = {}
    for (f, i), p in sorted(archives(spark, root).items()):
        stored[i] = (p.get("favorite_count"), p.get("text"), "stored")
    latest = {}
    for p in incoming_posts(spark, root):
        key = (p["fetched_at"], p["page_id"], p["position"])
        if p["id"] not in latest or key > latest[p["id"]][0]:
            latest[p["id"]] = (key, (p["favorite_count"], p["text"], "incoming"))
    assert stored and latest
    merged = dict(stored)
    merged.update({i: v for i, (_, v) in latest.items()})
    expected = [(i, *v) for i, v in merged.items()]
    df = collection.merge_posts_keep_incoming(spark, root)
    got = [(r["id"], r["favorite_count"], r["text"], r["source"]) for r in df.collect()]
    assert_same_bag(got, expected, "merge_posts_keep_incoming")


def post_day(created_at):
    try:
        return dt.datetime.strptime(created_at, "%a %b %d %H:%M:%S %z %Y").astimezone(dt.timezone.utc).date()
    except (TypeError, ValueError):
        return None


def test_search_pages_to_archive(spark, root):
    pages = spark.read.parquet(f"{root}/search_pages.parquet").select("keyword", "since", "until").collect()
    names = {}
    for keyword, since, until in {tuple(r) for r in pages}:
        names.setdefault(f"{keyword.replace(' ', '_')}-st-{since}-ed-{until}.json", []).append((keyword, since, until))
    stored = {}
    for (f, i), p in sorted(archives(spark, root).items()):
        for g in names.get(os.path.basename(f), []):
            stored[(*g, i)] = (p.get("favorite_count"), p.get("text"), "stored")
    latest = {}
    for p in incoming_posts(spark, root):
        day = post_day(p["created_at"])
        if day is None or not (p["since"] <= day < p["until"]):
            continue
        k = (p["keyword"], p["since"], p["until"], p["id"])
        order = (p["fetched_at"], p["page_id"], p["position"])
        if k not in latest or order > latest[k][0]:
            latest[k] = (order, (p["favorite_count"], p["text"], "incoming"))
    assert stored and latest
    merged = dict(stored)
    merged.update({k: v for k, (_, v) in latest.items()})
    expected = [(*k, *v) for k, v in merged.items()]
    df = collection.search_pages_to_archive(spark, root)
    cols = ["keyword", "since", "until", "id", "favorite_count", "text", "source"]
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    assert_same_bag(got, expected, "search_pages_to_archive")


def test_search_pages_to_archive_rerun_changes_nothing(spark, roots, tmp_path):
    root = roots["sf0.01"]
    out = str(tmp_path / "archive")
    first = sorted(map(tuple, collection.search_pages_to_archive(spark, root, out).collect()))
    second = sorted(map(tuple, collection.search_pages_to_archive(spark, root, out).collect()))
    assert first == second and first
