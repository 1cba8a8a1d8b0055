"""Topic-filter classification and matching against a Python model."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from sensorgrid.functions.topics import filter_kind, filter_matches
from sensorgrid.operators.routing import filter_topic_pairs

import models

CASES = [
    ("temp/e1", "temp/e1", True),
    ("temp/e1", "Temp/e1", False),
    ("temp/e1", "temp/e1/x", False),
    ("temp/+", "temp/e1", True),
    ("temp/+", "temp/", True),
    ("temp/+", "temp", False),
    ("temp/+", "temp/e1/x", False),
    ("temp/#", "temp", True),
    ("temp/#", "temp/e1", True),
    ("temp/#", "temp/e1/x", True),
    ("temp/#", "temperature/e1", False),
    ("+/e1", "hum/e1", True),
    ("+/e1", "/e1", True),
    ("+/e1", "$SYS/e1", False),
    ("#", "$SYS/x", False),
    ("$SYS/#", "$SYS/x", True),
    ("a.b/+", "a.b/e1", True),
    ("a.b/+", "axb/e1", False),
    ("+/#", "x", True),
    ("+/+", "x", False),
]


def test_hand_written_matches(spark):
    rows = spark.createDataFrame(CASES, "f string, t string, want boolean")
    got = rows.select("f", "t", "want", filter_matches("f", "t").alias("got")).collect()
    assert [(r.f, r.t, r.got) for r in got] == [(r.f, r.t, r.want) for r in got]


def test_filter_kinds(spark):
    cases = ["temp/e1", "temp/+", "vib/#", "#/e1", "temp/e+", "", "/", "+", "#", "a/#/b", "a/##", "temp /x"]
    got = spark.createDataFrame([(c,) for c in cases], "t string").select("t", filter_kind("t").alias("k")).collect()
    assert {r.t: r.k for r in got} == {c: models.filter_kind(c) for c in cases}


LEVEL = st.sampled_from(["a", "b", "", "+", "#", "$s", "a+", "x y", "A"])


def _join(parts):
    return "/".join(parts)


@settings(max_examples=25, deadline=None)
@given(
    filters=st.lists(st.lists(LEVEL, min_size=1, max_size=4).map(_join), min_size=1, max_size=12, unique=True),
    topics=st.lists(
        st.lists(st.sampled_from(["a", "b", "", "$s", "A", "x y"]), min_size=1, max_size=4).map(_join),
        min_size=1,
        max_size=12,
        unique=True,
    ),
)
def test_pairs_equal_brute_force(spark, filters, topics):
    f = spark.createDataFrame([(x,) for x in filters], "topic_filter string")
    t = spark.createDataFrame([(x,) for x in topics], "topic string")
    got = {(r.topic_filter, r.topic) for r in filter_topic_pairs(f, t).collect()}
    want = {
        (a, b) for a in filters for b in topics if models.filter_kind(a) != "bad_filter" and models.matches(a, b)
    }
    assert got == want


def test_pairs_plan_has_no_nested_loop(spark):
    f = spark.createDataFrame([("a/+",), ("#",), ("a/b",)], "topic_filter string")
    t = spark.createDataFrame([("a/b",)], "topic string")
    plan = filter_topic_pairs(f, t)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
