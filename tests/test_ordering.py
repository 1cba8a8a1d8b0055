"""The bucketed ordered helpers against plain sequential computation."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorgrid.operators.ordering import number_bucket, positions, previous_row, running_max_before, running_sum

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 60), st.integers(-5, 5)),
    min_size=1,
    max_size=40,
)


def frame(spark, rows):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, t long, seq long, v long")


def expected(rows):
    by_key: dict[str, list] = {}
    for i, (k, t, v) in enumerate(rows):
        by_key.setdefault(k, []).append((t, i, v))
    out = {}
    for k, items in by_key.items():
        items.sort()
        total, best = 0, None
        for n, (t, i, v) in enumerate(items):
            prev = items[n - 1][2] if n else None
            total += v
            out[i] = (prev, total, best, n + 1)
            best = v if best is None else max(best, v)
    return out


@settings(max_examples=20, deadline=None)
@given(rows_strategy, st.sampled_from([1, 3, 7, 100]))
def test_helpers_match_sequential(spark, rows, width):
    df = frame(spark, rows)
    bucket = number_bucket("t", width)
    order = ["t", "seq"]
    got_prev = {r.seq: r.prev_v for r in previous_row(df, ["k"], order, ["v"], bucket).collect()}
    got_sum = {r.seq: r.s for r in running_sum(df, ["k"], order, F.col("v"), bucket, "s").collect()}
    got_max = {r.seq: r.m for r in running_max_before(df, ["k"], order, "v", bucket, "m").collect()}
    got_pos = {r.seq: r.p for r in positions(df, ["k"], order, bucket, "p").collect()}
    want = expected(rows)
    assert got_prev == {i: w[0] for i, w in want.items()}
    assert got_sum == {i: w[1] for i, w in want.items()}
    assert got_max == {i: w[2] for i, w in want.items()}
    assert got_pos == {i: w[3] for i, w in want.items()}


@settings(max_examples=10, deadline=None)
@given(rows_strategy, st.sampled_from([1, 5]))
def test_global_positions_are_dense_and_ordered(spark, rows, width):
    df = frame(spark, rows)
    got = sorted((r.p, r.t, r.seq) for r in positions(df, [], ["t", "seq"], number_bucket("t", width), "p").collect())
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert [g[1:] for g in got] == sorted(g[1:] for g in got)
