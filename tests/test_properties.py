"""Properties of the keyed merges and the latest-row reduction."""

from hypothesis import given, settings
from hypothesis import strategies as st

from marketpulse.operators.merge import latest_by_key, merge_keep_existing, merge_keep_incoming

rows = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3), st.one_of(st.none(), st.integers(-9, 9))),
                max_size=25)


def frame(spark, data, parts=3):
    with_seq = [(k, s, v, i) for i, (k, s, v) in enumerate(data)]
    return spark.createDataFrame(with_seq, "k int, s int, v int, seq bigint").repartition(parts)


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=15, deadline=None)
@given(stored=rows, incoming=rows)
def test_merges_keep_their_side_and_are_idempotent(spark, stored, incoming):
    keys = ["k"]
    s = latest_by_key(frame(spark, stored), keys, ["seq"])
    i = latest_by_key(frame(spark, incoming), keys, ["seq"])
    kept = merge_keep_existing(s, i, keys)
    assert as_set(merge_keep_existing(kept, i, keys)) == as_set(kept)
    stored_rows = {r["k"]: tuple(r) for r in s.collect()}
    for r in kept.collect():
        if r["k"] in stored_rows:
            assert tuple(r) == stored_rows[r["k"]]
    replaced = merge_keep_incoming(s, i, keys)
    assert as_set(merge_keep_incoming(replaced, i, keys)) == as_set(replaced)
    incoming_rows = {r["k"]: tuple(r) for r in i.collect()}
    for r in replaced.collect():
        if r["k"] in incoming_rows:
            assert tuple(r) == incoming_rows[r["k"]]
    assert {r["k"] for r in kept.collect()} == {r["k"] for r in replaced.collect()} \
        == set(stored_rows) | set(incoming_rows)


@settings(max_examples=15, deadline=None)
@given(data=rows)
def test_latest_row_does_not_depend_on_partitioning(spark, data):
    one = latest_by_key(frame(spark, data, 1), ["k", "s"], ["seq"])
    many = latest_by_key(frame(spark, data, 7), ["k", "s"], ["seq"])
    assert as_set(one) == as_set(many)
    expected = {}
    for i, (k, s, v) in enumerate(data):
        expected[(k, s)] = (k, s, v, i)
    assert as_set(one) == sorted(expected.values())
