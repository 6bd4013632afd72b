"""SimHash groups, SpotSigs fingerprints and byte shards against plain Python."""

import random
import zlib

import numpy as np
import pytest

from marketpulse.llm import byte_shards, simhash_groups, spot_signatures
from marketpulse.llm.components import components

SCHEMA = "doc_id bigint, text string, key string, size string"


def texts(seed=1, n=150):
    """Made-up prose with exact copies, copies with one word changed, and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(400)] + ["the", "of", "and"] * 40
    base = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(n)]
    long = rng.choices(words, k=300)
    for _ in range(60):
        changed = list(long)
        changed[rng.randrange(300)] = "swap"
        base.append(" ".join(changed))
    return base + base[:20] + [None, "", "  \n ", "one", "ONE", "the of and", "ß漢 \U00010348 ▁", "x " * 30000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, "clash", "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def brute_groups(pairs):
    prints = {k: np.uint64(simhash_groups.text_fingerprint(t.encode() if t is not None else None) % (1 << 64)) for k, t in pairs}
    group = {k: k for k in prints}

    def top(k):
        while group[k] != k:
            k = group[k]
        return k
    keys = sorted(prints)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if int(prints[a] ^ prints[b]).bit_count() <= 4:
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {k: top(k) for k in keys}


def test_near_duplicate_groups_equal_brute_force(docs):
    got = {r.doc_id: r.component_id for r in simhash_groups.near_duplicates(docs, "doc_id", "text").collect()}
    want = brute_groups([(r.doc_id, r.text) for r in docs.collect()])
    assert got == want
    kept = simhash_groups.keep_one_of_each(docs, "doc_id", "text")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_thresholds_cover_the_distance(spark):
    rng = np.random.default_rng(0)
    bits = rng.integers(0, 2, (500, 64))
    for rows in (500, 10 ** 9):
        both = (bits.T @ bits) * (rows / 500)
        for distance in (1, 4, 6):
            plan = simhash_groups.plan_parts(rows, both, distance)
            assert sum(t + 1 for _, t in plan) == distance + 1
            used = [b for part, _ in plan for b in part]
            assert len(used) == len(set(used))


def test_repeated_rows_and_null_keys_keep_one(spark):
    rows = [(None, "a b c d e", "", "")] * 2 + [(7, "q r s t u v w", "", "")] * 3 + [(7, "entirely different words here now", "", "")]
    kept = simhash_groups.keep_one_of_each(spark.createDataFrame(rows, SCHEMA), "doc_id", "text").collect()
    assert sorted(r.text for r in kept) == ["a b c d e", "entirely different words here now", "q r s t u v w"]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_similar_texts_equal_brute_force(docs, least):
    sets = {}
    for r in spot_signatures.with_signatures(docs, "text", "s").collect():
        sets.setdefault(frozenset(r.s), []).append(r.doc_id)
    sets.pop(frozenset())
    want = {}
    for a, keys in sets.items():
        asked = [k for k in keys if k % 7 == 0]
        for b, others in sets.items() if asked else ():
            alike = len(a & b) / len(a | b)
            if alike >= least:
                want[min(asked), min(others)] = (len(others), pytest.approx(alike))
    found = spot_signatures.find_similar(docs.where("doc_id % 7 = 0"), docs, "doc_id", "text", least).collect()
    assert {(r.doc_id, r.match): (r.copies, r.likeness) for r in found} == want
    assert len(found) == len(want) > 100


def test_signatures_follow_common_words(spark):
    df = spark.createDataFrame([("Red of the big house and dog",), ("the of",), (None,)], "text string")
    sizes = [len(r.s) for r in spot_signatures.with_signatures(df, "text", "s").collect()]
    assert sizes == [3, 1, 0]  # the start, "the", "and"; all its words; none


def test_byte_shards_are_even_and_gapless(docs):
    rows = byte_shards.shard_by_bytes(docs, "doc_id", "text", shards=4).toPandas()
    want = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == len(want)
    assert all(len(want[k].encode()) + 8 == n and zlib.crc32(want[k].encode()) == c
               for k, n, c in zip(rows.doc_id, rows["size"], rows.text_crc32, strict=True))
    sums = rows["size"].groupby(rows.shard).sum()
    assert (sums - rows["size"].sum() / 4).abs().max() <= rows["size"].max()
    for _, slots in rows.slot.groupby(rows.shard):
        assert sorted(slots) == list(range(len(slots)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert simhash_groups.near_duplicates(none, "doc_id", "text").count() == 0
    assert spot_signatures.find_similar(none, none, "doc_id", "text").count() == 0
    assert byte_shards.shard_by_bytes(none, "doc_id", "text").count() == 0
