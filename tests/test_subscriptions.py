"""Id-list parsing, resolution and interval building against the Python models."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from sensorgrid.operators import subscriptions
from sensorgrid.sources.registry_store import REGISTRY_SCHEMA
from sensorgrid.sources.tables import REQUEST_SCHEMA

import models

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
LISTS = ["1,2", "+1, 002", "1,1", None, "", "1,", "1,x", "1.0", "1_0", "１", " \t7\t ", "-3", "1,9,2",
         "99999999999999999999", "9223372036854775807"]


def requests(spark, lists, action="subscribe"):
    rows = [(i, T0 + timedelta(hours=i), action, s) for i, s in enumerate(lists)]
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def test_parse_cases(spark):
    parsed = subscriptions.parse_sensor_ids(requests(spark, LISTS)).collect()
    for i, text in enumerate(LISTS):
        mine = sorted((r.pos, r.sensor_id, r.status) for r in parsed if r.seq == i)
        want = models.parse_ids(text)
        if want is None:
            assert mine == []
        elif want == "malformed":
            assert mine == [(0, None, "malformed")]
        else:
            assert mine == [(p + 1, v, "ok") for p, v in enumerate(want)]


def test_resolution_stops_at_first_failure(spark):
    reg = spark.createDataFrame(
        [(1, "a", "t", "1", "t/1", True), (2, "b", "t", "2", "t/2", True), (3, "c", "t", "#", "#/e1", True)],
        REGISTRY_SCHEMA,
    )
    parsed = subscriptions.parse_sensor_ids(requests(spark, ["1,9,2", "1,3,2", "2,1"]))
    got = sorted((r.seq, r.pos, r.status, r.topic) for r in subscriptions.resolve_requests(parsed, reg).collect())
    assert got == [
        (0, 1, "ok", "t/1"), (0, 2, "not_found", None), (0, 3, "skipped", None),
        (1, 1, "ok", "t/1"), (1, 2, "bad_filter", None), (1, 3, "skipped", None),
        (2, 1, "ok", "t/2"), (2, 2, "ok", "t/1"),
    ]


event = st.tuples(st.sampled_from(["subscribe", "unsubscribe"]), st.sampled_from(["a/1", "b/+", "c/#"]),
                  st.integers(0, 5))


@settings(max_examples=20, deadline=None)
@given(st.lists(event, min_size=1, max_size=30))
def test_intervals_match_state_machine(spark, drawn):
    rows = []
    for seq, (action, topic, hour) in enumerate(drawn):
        rows.append((seq, T0 + timedelta(hours=hour), 1, action, topic))
    resolved = spark.createDataFrame(
        [(seq, ts, pos, action, 1, topic, "ok") for seq, ts, pos, action, topic in rows],
        "seq long, ts timestamp, pos int, action string, sensor_id long, topic string, status string",
    )
    got = sorted(
        (r.topic_filter, r.open_seq, r.start_ts, r.end_ts, r.close_seq)
        for r in subscriptions.subscription_intervals(resolved, bucket_micros=3_600_000_000).collect()
    )
    events = [((ts, seq, pos), topic, action, seq, ts) for seq, ts, pos, action, topic in rows]
    want = sorted(models.intervals(events), key=lambda x: (x[0], x[1]))
    assert [tuple(_naive(x) for x in g) for g in got] == [tuple(_naive(x) for x in w) for w in want]


def _naive(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def test_deletion_closes_subscription(spark):
    from sensorgrid.operators import registry

    reg = spark.createDataFrame(
        [(1, "a", "t", "1", "t/1", True), (2, "b", "t", "2", "t/2", True)], REGISTRY_SCHEMA
    )
    reqs = spark.createDataFrame(
        [(1, T0 + timedelta(hours=1), "subscribe", "1,2"), (2, T0 + timedelta(hours=5), "subscribe", "1")],
        REQUEST_SCHEMA,
    )
    commands = spark.createDataFrame(
        [
            (10, T0 + timedelta(hours=2), "update", 1, "a", "u", "9"),
            (11, T0 + timedelta(hours=3), "delete", 1, None, None, None),
            (12, T0 + timedelta(hours=4), "delete", 2, None, None, None),
        ],
        "seq long, ts timestamp, op string, sensor_id long, sensor_name string, sensor_type string, "
        "sensor_eqp_id string",
    )
    resolved = subscriptions.resolve_requests(subscriptions.parse_sensor_ids(reqs), reg)
    log = registry.apply_commands(reg, commands)
    got = sorted(
        (r.topic_filter, r.open_seq, r.close_seq, r.closed_by)
        for r in subscriptions.intervals_with_deletions(resolved, registry.deletion_topics(reg, log)).collect()
    )
    # sensor 1 was moved to u/9 before its delete, so t/1 stays open; t/2 closes at the delete
    assert got == [("t/1", 1, None, None), ("t/2", 1, 12, "delete")]
