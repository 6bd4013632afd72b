"""Sequence packing, vector codes and conversation tries against plain Python."""

import collections
import os
import random

import numpy as np
import pytest

from marketpulse.llm import conversation_trie, sequence_packing, vector_codes


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit(counts, capacity):
    rooms = []
    for size in sorted(counts, reverse=True):
        for _ in range(counts[size]):
            fitting = [r for r in rooms if r >= size]
            if fitting:
                rooms[rooms.index(min(fitting))] -= size
            else:
                rooms.append(capacity - size)
    return sorted(rooms)


def assert_packed(places, capacity):
    """``places`` are (sequence, offset, size); returns the room left in each sequence."""
    filled = collections.Counter()
    for sequence, offset, size in sorted(places):
        assert offset == filled[sequence]
        filled[sequence] += size
    assert max(filled.values(), default=0) <= capacity
    return sorted(capacity - n for n in filled.values())


def test_plan_is_best_fit_decreasing():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.choice([5, 16, 37, 100])
        sizes = rng.sample(range(1, capacity + 1), rng.randint(1, min(capacity, 12)))
        counts = {size: rng.choice([1, 2, 3, 7, 20]) for size in sizes}
        plan = sequence_packing.packing_plan(counts, capacity).tolist()
        places = []
        for size, n in counts.items():
            for row in range(n):
                _, start, first, offset, per = max(r for r in plan if r[0] == size and r[1] <= row)
                places.append((first + (row - start) // per, offset + (row - start) % per * size, size))
        assert assert_packed(places, capacity) == best_fit(counts, capacity)


def test_rows_are_packed_whole(spark):
    rng = random.Random(2)
    sizes = [rng.choice([3, 3, 3, rng.randint(1, 20)]) for _ in range(500)]
    rows = [(i, s, 0, "clash") for i, s in enumerate(sizes)] + [(None, 4, 0, None), (1, 4, 0, None), (9, None, 0, ""), (9, 0, 0, ""), (9, 21, 0, "")]
    df = spark.createDataFrame(rows, "id bigint, size bigint, part int, nth string").repartition(7)
    got = sequence_packing.pack_rows(df, "size", ["id"], 20).collect()
    assert sorted(map(repr, (tuple(r)[:4] for r in got))) == sorted(map(repr, rows))
    assert sorted(r["size"] or 0 for r in got if r.sequence_id is None) == [0, 0, 21]
    placed = [(r.sequence_id, r.offset, r["size"]) for r in got if r.sequence_id is not None]
    assert assert_packed(placed, 20) == best_fit(collections.Counter(s for *_, s in placed), 20)
    assert sequence_packing.pack_rows(df.where("id < 0"), "size", ["id"], 20).collect() == []


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    rng = random.Random(3)
    signs = "aB'sS.,!?≠́é٣…—1²ßΣςİǅ漢\U0001f600ª​  \x85\x1c\x0b\n<|>"
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(3000)]
    texts += [None, "", " \n", "It's the END. <|endoftext|> it's", "word " * 30000, "x" * 5000]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id bigint, text string, ids string")
    found = collections.defaultdict(list)
    for r in sequence_packing.encode_pieces(df, "id", "text", tokenizer_path(), capacity=50).collect():
        found[r.id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for i, text in enumerate(texts):
        pieces = sorted(found[i])
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [x for _, _, ids in pieces for x in ids] == want
        assert [(p, s) for p, s, _ in pieces] == [(n, 50 * n) for n in range(-(-len(want) // 50))]


def test_tree_search_finds_the_nearest_entry_and_breaks_ties():
    rng = np.random.default_rng(4)
    for entries in (1, 3, 16, 200):
        book = rng.integers(-4, 5, (entries, 3))  # few values: many ties and repeated entries
        vectors = rng.integers(-6, 7, (500, 3))
        entry, best = vector_codes.nearest_entries(vectors, book[None])
        gaps = ((vectors[:, None] - book[None]) ** 2).sum(axis=2)
        assert (entry[:, 0] == gaps.argmin(axis=1)).all()
        assert (best[:, 0] == gaps.min(axis=1)).all()


def test_vectors_are_compressed_as_by_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 8)).astype(np.float32).tolist()
    vectors += [vectors[0]] * 150  # one vector holds a third of the rows
    rows = [(i, v, "clash", i % 3 or None) for i, v in enumerate(vectors)]
    odd = [(900, None, "", 1), (901, [None] + [0.0] * 7, "", 1), (902, [float("nan")] * 8, "", 1), (903, [float("-inf")] * 8, "", 1)]
    df = spark.createDataFrame(odd + rows, "id bigint, v array<float>, code string, label int").repartition(6)
    got, books = vector_codes.compress(df, "id", "v", parts=2, entries=5, rounds=3)
    whole = np.floor(np.array(vectors) * 4096).astype(np.int64)
    codes, errors = [], np.zeros(len(whole), np.int64)
    for part in range(2):
        values = whole[:, 4 * part:4 * part + 4]
        book = values[:5].copy()
        for last in (False, False, False, True):
            gaps = ((values[:, None] - book[None]) ** 2).sum(axis=2)
            entry = gaps.argmin(axis=1)
            for e in set(entry.tolist()) if not last else ():
                book[e] = values[entry == e].sum(axis=0) // (entry == e).sum()
        assert (books[part] == book).all()
        codes.append(entry)
        errors += gaps.min(axis=1)
    found = {r.id: (r.code_, r.error, r.code) for r in got.collect()}
    assert found == {i: ([int(c[i]) for c in codes], int(errors[i]), "clash") for i in range(len(whole))}
    nothing, books = vector_codes.compress(df.where("id = 900"), "id", "v")
    assert nothing.collect() == [] and books.size == 0


def brute_trie(talks):
    members = collections.defaultdict(list)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
    children, leaves, saved = (collections.Counter() for _ in range(3))
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    nodes = {(c[0], len(n), members[n[:-1]][0] if n else None, len(c), children[n], leaves[n], saved[n]) for n, c in members.items()}
    return nodes, {(conv, members[tuple(t)][0], len(t)) for conv, t in talks.items()}


@pytest.mark.parametrize("block", [3, 4096])
def test_trie_equals_brute_force(spark, monkeypatch, block):
    """Made-up chats over few phrases, so that many share their beginnings."""
    monkeypatch.setattr(conversation_trie, "BLOCK", block)
    rng = random.Random(6)
    talks = {}
    for conv in range(0, 360, 3):
        start = talks[rng.choice(list(talks))] if talks and rng.random() < 0.7 else []
        more = [(rng.choice(["user", ""]), rng.choice(["yes", "no", "é", ""])) for _ in range(rng.randint(1, 9))]
        talks[conv] = start[:rng.randint(0, len(start))] + more
    for conv in range(1000, 1060):
        talks[conv] = talks[0]  # a third of all conversations are one text
    talks[5000] = [("user", "yes")] * 300
    rows = [(conv, n if n else None, role or None, text or None, 1) for conv, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", 1))
    df = spark.createDataFrame(rows, "conv bigint, turn bigint, role string, text string, size int").repartition(5)
    turns = conversation_trie.numbered_turns(df, "conv", "turn", "role", "text")
    silent = spark.createDataFrame([(7000, 0)], "conv bigint, depth bigint")
    nodes, ends = conversation_trie.prefix_trie(turns.unionByName(silent, allowMissingColumns=True))
    want_nodes, want_ends = brute_trie(talks | {7000: []})
    columns = ["path", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved"]
    assert {tuple(r) for r in nodes.select(columns).collect()} == want_nodes
    assert {tuple(r) for r in ends.select("conv", "path", "depth").collect()} == want_ends


def test_no_conversations_give_no_nodes(spark):
    none = spark.createDataFrame([], "conv bigint, turn bigint, role string, text string")
    nodes, ends = conversation_trie.prefix_trie(conversation_trie.numbered_turns(none, "conv", "turn", "role", "text"))
    assert nodes.collect() == [] and ends.collect() == []
