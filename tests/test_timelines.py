"""Readings over time on whole tables equal plain Python over the same rows."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from itertools import combinations
from statistics import correlation

import pytest
from conftest import norm, tables
from models import apply_log, reading_value

from sensorgrid.operators import timelines
from sensorgrid.operators.archive import ARCHIVE_COLUMNS
from sensorgrid.plans import jobs
from sensorgrid.sources.registry_store import apply_changes, from_store_columns, to_store_columns
from sensorgrid.sources.tables import KAFKA_RECORD, read_table
from sensorgrid.sources.workspace import fresh_dir

UTC = timezone.utc
SCALES = ["sf0.001", "odd"]


def aware(ts):
    return ts and ts.astimezone(UTC)


@pytest.fixture(scope="module", params=SCALES)
def where(request):
    return tables(request.param)


@pytest.fixture(scope="module")
def messages(spark, where):
    return {r.seq: r for r in jobs.messages_of(spark, where, "ts", "topic", "payload").collect()}


@pytest.fixture(scope="module")
def values(messages):
    """(seq, ts, topic, value, unit) of every message with a reading."""
    read = ((m, reading_value(bytes(m.payload))) for m in messages.values())
    return [(m.seq, aware(m.ts), m.topic, v[3], v[4]) for m, v in read if v[0] != "bad"]


def test_sensor_reading_history(spark, where, values):
    by_topic = defaultdict(list)
    for v in jobs.registry_history(spark, where).collect():
        if v.active:
            by_topic[v.topic].append((v, aware(v.valid_from), aware(v.valid_to)))
    expected = {
        (seq, v.sensor_id, v.version, norm(ts), topic, v.sensor_name, v.sensor_type, v.eqp_id, norm(value))
        for seq, ts, topic, value, _ in values
        for v, start, end in by_topic.get(topic, [])
        if (start is None or start <= ts) and (end is None or ts < end)
    }
    found = [tuple(norm(x) if isinstance(x, (float, datetime)) else x for x in r) for r in jobs.sensor_reading_history(spark, where).select(
        "seq", "sensor_id", "version", "ts", "topic", "sensor_name", "sensor_type", "eqp_id", "value").collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_sensor_that_returns_to_its_topic(spark):
    """Made-up versions: a sensor that leaves and takes up a topic again and again."""
    at = lambda s: datetime(2026, 3, 2, tzinfo=UTC) + timedelta(seconds=s)
    rows = [(1, n, None if n == 0 else at(10 * n), at(10 * n + 10) if n < 40 else None, "n", "t", "e", "a" if n % 2 == 0 else "b", n % 6 != 4) for n in range(41)]
    rows += [(2, 0, None, at(5), "n", "t", "e", "a", True), (2, 1, at(5), at(5), "n", "t", "e", "a", True), (2, 2, at(5), None, "m", "t", "e", "a", True)]
    schema = "sensor_id long, version int, valid_from timestamp, valid_to timestamp, sensor_name string, sensor_type string, eqp_id string, topic string, active boolean"
    readings = [(i, at(i * 5 - 20), "ab"[i % 3 == 0], float(i)) for i in range(100)]
    found = timelines.credit_sensors(spark.createDataFrame(readings, "seq long, ts timestamp, topic string, value double"), spark.createDataFrame(rows, schema))
    expected = sorted(
        (seq, r[0], r[1]) for seq, ts, topic, _ in readings for r in rows if r[7] == topic and r[8] and (r[2] is None or r[2] <= ts) and (r[3] is None or ts < r[3])
    )
    assert sorted((r.seq, r.sensor_id, r.version) for r in found.collect()) == expected


def test_equipment_timeline(spark, where, values):
    series, hours = defaultdict(list), defaultdict(set)
    for seq, ts, topic, value, _ in values:
        if "/" in topic and topic[0] != "$":
            kind, machine = topic.split("/", 1)
            series[machine, kind].append((ts, seq, value))
            hours[machine].add(ts.replace(minute=0, second=0, microsecond=0))
    expected = set()
    for (machine, kind), rows in series.items():
        rows.sort(key=lambda r: r[:2])
        for hour in hours[machine]:
            n = bisect_right([r[0] for r in rows], hour + timedelta(hours=1) - timedelta(microseconds=1))
            if n:
                expected.add((machine, norm(hour), kind, norm(rows[n - 1][2]), norm(rows[n - 1][0])))
    found = [(r.eqp_id, norm(r.hour), r.sensor_type, norm(r.value), norm(r.value_ts)) for r in jobs.equipment_timeline(spark, where).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_equipment_timeline_of_odd_rows(spark):
    """Made-up readings: missing topics, times and values, copies, empty names, and a type silent for months."""
    at = lambda day, minute=0: datetime(2026, 3, 2, tzinfo=UTC) + timedelta(days=day, minutes=minute)
    rows = [
        (1, at(0), "heat/m", 1.0), (1, at(0), "heat/m", 1.0), (2, at(0, 5), "load/m", 2.0), (3, at(100), "load/m", 3.0), (4, at(100), "load/m", None),
        (5, at(0, 90), "/", 5.0), (6, None, "heat/m", 6.0), (7, None, "wear/m", 7.0), (8, at(1), None, 8.0), (9, at(1), "plain", 9.0), (10, at(1), "$SYS/m", 10.0),
    ]
    readings = spark.createDataFrame(rows, "seq long, ts timestamp, topic string, value double")
    found = [(r.eqp_id, aware(r.hour), r.sensor_type, r.value, aware(r.value_ts)) for r in timelines.equipment_timeline(readings).collect()]
    assert sorted(found, key=str) == sorted([
        ("m", at(0), "heat", 1.0, at(0)), ("m", at(0), "load", 2.0, at(0, 5)), ("m", at(100), "heat", 1.0, at(0)), ("m", at(100), "load", None, at(100)),
        ("", at(0, 60), "", 5.0, at(0, 90)),
    ], key=str)


def test_machine_correlations(spark, where, values):
    hourly = defaultdict(list)
    for _, ts, topic, value, _ in values:
        if "/" in topic and topic[0] != "$" and math.isfinite(value):
            kind, machine = topic.split("/", 1)
            hourly[machine, kind, ts.replace(minute=0, second=0, microsecond=0)].append(Fraction(value))
    series = defaultdict(lambda: defaultdict(dict))
    for (machine, kind, hour), found in hourly.items():
        series[machine][kind][hour] = sum(found) / len(found)
    expected = {}
    for machine, kinds in series.items():
        for a, b in combinations(sorted(kinds, key=str.encode), 2):
            pairs = [(kinds[a][h], kinds[b][h]) for h in kinds[a].keys() & kinds[b].keys()]
            if len(pairs) >= 12 and all(len({p[i] for p in pairs}) > 1 for i in (0, 1)):
                expected[machine, a, b] = (len(pairs), correlation(*[[float(p[i]) for p in pairs] for i in (0, 1)]))
    rows = jobs.machine_correlations(spark, where).collect()
    assert len(rows) == len(expected)
    for r in rows:
        hours, value = expected[r.eqp_id, r.type_a, r.type_b]
        assert r.hours == hours and r.correlation == pytest.approx(value, abs=1e-9) and abs(r.correlation) <= 1


def test_correlations_of_constant_huge_and_tiny_values(spark):
    start = datetime(2026, 3, 2, tzinfo=UTC)
    rows = []
    for i in range(36):  # three readings an hour
        ts, up = start + timedelta(minutes=20 * i), 1.0 + i // 3
        rows += [(ts, i, f"{kind}/m", value) for kind, value in (("huge", 1e307 * up), ("tiny", -1e-280 * up), ("same", 0.1))]
        rows += [(ts, i, "short/m", up)] * (i < 33) + [(ts, i, "$SYS/m", up), (ts, i, "plain", up), (ts, i, "huge/m", math.inf)]
    found = timelines.machine_correlations(spark.createDataFrame(rows, "ts timestamp, seq long, topic string, value double")).collect()
    assert [(r.eqp_id, r.type_a, r.type_b, r.hours, round(r.correlation, 9)) for r in found] == [("m", "huge", "tiny", 12, -1.0)]


def test_energy_daily(spark, where, values):
    series, held = defaultdict(list), defaultdict(lambda: [0.0, 0.0])
    for seq, ts, topic, value, unit in values:
        if unit == "kW" and math.isfinite(value):
            series[topic].append((ts, seq, value))
    for topic, rows in series.items():
        rows.sort()
        for (start, _, value), (end, _, _) in zip(rows, rows[1:]):
            while start < end:
                midnight = datetime.combine(start.date() + timedelta(days=1), datetime.min.time(), UTC)
                hours = (min(end, midnight) - start) / timedelta(hours=1)
                held[topic, start.date()][0] += value * hours
                held[topic, start.date()][1] += hours
                start = min(end, midnight)
    found = {(r.topic, r.day): (r.kwh, r.covered_h) for r in jobs.energy_daily(spark, where).collect()}
    assert found.keys() == held.keys() and found
    for key, (kwh, covered) in found.items():
        assert kwh == pytest.approx(held[key][0], rel=1e-9, abs=1e-9) and covered == pytest.approx(held[key][1]) and covered <= 24


def test_telemetry_archive(spark, where, messages):
    expected, known = {}, {(m.topic, m.ts, bytes(m.payload)) for m in messages.values()}
    for m in messages.values():
        expected[f"mqtt:{m.seq}"] = ("mqtt", m.ts, m.topic, reading_value(bytes(m.payload)))
    copies = {}
    for r in read_table(spark, where, KAFKA_RECORD).collect():
        try:
            key = (bytes(r.key).decode(), r.timestamp, bytes(r.value))
        except (TypeError, UnicodeDecodeError):
            continue
        copies[key] = min(copies.get(key, (math.inf, 0)), (r.partition, r.offset))
    for (topic, ts, payload), (partition, offset) in copies.items():
        if (topic, ts, payload) not in known:
            expected[f"kafka:{partition}:{offset}"] = ("kafka", ts, topic, reading_value(payload))
    folder = fresh_dir(spark, "archive-test")
    jobs.telemetry_archive(spark, where, folder)
    found = [tuple(map(norm, r)) for r in jobs.telemetry_archive(spark, where, folder).select(*ARCHIVE_COLUMNS).collect()]
    good = {tuple(map(norm, (name, source, ts, topic, *v[1:]))) for name, (source, ts, topic, v) in expected.items() if v[0] != "bad"}
    assert len(found) == len(good) and set(found) == good
    assert spark.read.parquet(f"{folder}/undecodable").count() == sum(v[0] == "bad" for *_, v in expected.values())


def test_registry_store_changes(spark, where):
    store = to_store_columns(jobs.registry_of(spark, where))
    changes = jobs.registry_store_changes(spark, where)
    after = {tuple(r) for r in jobs.registry_apply_commands(spark, where).collect()}
    assert {tuple(r) for r in from_store_columns(apply_changes(store, changes)).collect()} == after
    before = {r.sensor_id: r.asDict() for r in jobs.registry_of(spark, where).collect()}
    final, _ = apply_log(list(before.values()), [r.asDict() for r in jobs.commands_of(spark, where).collect()])
    expected = {i: "update" if i in before else "insert" for i, row in final.items() if row != before.get(i)}
    assert {r.id: r.change for r in changes.collect()} == expected and changes.count() == len(expected)
    assert changes.columns == ["change", "id", "sensorName", "sensorTopic", "sensorType", "sensorEqpId", "sensorDeleteYN"]
