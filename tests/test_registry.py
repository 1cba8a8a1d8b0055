"""Registry commands: hand-written history and random histories against the sequential model."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from sensorgrid.operators import registry
from sensorgrid.sources.registry_store import REGISTRY_SCHEMA
from sensorgrid.sources.tables import COMMAND_SCHEMA

import models

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def cmd(seq, op, sensor_id=None, name=None, typ=None, eqp=None, ts=None):
    return dict(
        seq=seq,
        ts=ts or T0 + timedelta(minutes=seq),
        op=op,
        sensor_id=sensor_id,
        sensor_name=name,
        sensor_type=typ,
        sensor_eqp_id=eqp,
    )


HISTORY = [
    cmd(1, "create", None, "boiler", "temp", "e1"),
    cmd(2, "update", 2, "early", "temp", "e9"),
    cmd(3, "create", None, "온도", "temp", "e1"),
    cmd(4, "create", None, None, "temp", "e3"),
    cmd(5, "update", 1, "boiler", "hum", "e2"),
    cmd(6, "delete", 1),
    cmd(7, "update", 1, "ghost", "temp", "e1"),
    cmd(8, "delete", 1),
    cmd(9, "create", None, "", "", ""),
    cmd(10, "create", None, "long", "a" * 128, "b" * 127),
]


def frame(spark, rows, schema):
    cols = schema.fieldNames()
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def test_hand_written_history(spark):
    log = registry.apply_commands(frame(spark, [], REGISTRY_SCHEMA), frame(spark, HISTORY, COMMAND_SCHEMA))
    status = {r.seq: r.status for r in log.statuses.collect()}
    assert status == {
        1: "ok", 2: "not_found", 3: "ok", 4: "missing_field", 5: "ok",
        6: "ok", 7: "not_found", 8: "not_found", 9: "ok", 10: "too_long",
    }
    final = sorted((r.sensor_id, r.sensor_name, r.topic, r.active) for r in log.registry.collect())
    assert final == [(1, "boiler", "hum/e2", False), (2, "온도", "temp/e1", True), (3, "", "/", True)]


def test_history_versions(spark):
    base = frame(spark, [], REGISTRY_SCHEMA)
    log = registry.apply_commands(base, frame(spark, HISTORY, COMMAND_SCHEMA))
    rows = sorted(
        (r.sensor_id, r.version, r.seq, r.topic, r.active, r.valid_to is None)
        for r in registry.history(base, log).collect()
    )
    assert rows == [
        (1, 1, 1, "temp/e1", True, False),
        (1, 2, 5, "hum/e2", True, False),
        (1, 3, 6, "hum/e2", False, True),
        (2, 1, 3, "temp/e1", True, True),
        (3, 1, 9, "/", True, True),
    ]


SNAPSHOT = [
    dict(sensor_id=1, sensor_name="a", sensor_type="t", eqp_id="1", topic="t/1", active=True),
    dict(sensor_id=2, sensor_name="b", sensor_type="t", eqp_id="2", topic="t/2", active=False),
    dict(sensor_id=5, sensor_name="c", sensor_type="t", eqp_id="5", topic="stale", active=True),
]

command = st.builds(
    dict,
    op=st.sampled_from(["create", "update", "delete", "delete"]),
    sensor_id=st.one_of(st.none(), st.integers(1, 9)),
    sensor_name=st.one_of(st.none(), st.sampled_from(["n", "", "센서", "x" * 256])),
    sensor_type=st.sampled_from(["temp", "", "t" * 200]),
    sensor_eqp_id=st.sampled_from(["e", "e" * 60]),
    minute=st.integers(0, 30),
)


@settings(phases=[Phase.explicit, Phase.reuse, Phase.generate], max_examples=15, deadline=None)
@given(st.lists(command, min_size=1, max_size=25))
def test_random_histories_match_sequential_model(spark, drawn):
    commands = []
    for seq, c in enumerate(drawn, start=1):
        minute = c.pop("minute")
        commands.append(cmd(seq, c["op"], c["sensor_id"], c["sensor_name"], c["sensor_type"], c["sensor_eqp_id"],
                            T0 + timedelta(minutes=minute)))
    commands.append(dict(commands[0]))  # a retried request: the same row twice
    versions: dict = {}
    want_rows, want_status = models.apply_log(SNAPSHOT, commands, versions)
    base = frame(spark, SNAPSHOT, REGISTRY_SCHEMA)
    log = registry.apply_commands(base, frame(spark, commands, COMMAND_SCHEMA))
    hist: dict = {}
    for r in sorted(registry.history(base, log).collect(), key=lambda r: (r.sensor_id, r.version)):
        hist.setdefault(r.sensor_id, []).append((r.seq, r.topic, r.active))
    assert hist == versions
    got_rows = {r.sensor_id: r.asDict() for r in log.registry.collect()}
    assert got_rows == want_rows
    got_status = {r.seq: {k: r[k] for k in ("seq", "op", "status", "sensor_id", "topic")} for r in log.statuses.collect()}
    assert got_status == want_status
