"""Payload decoding: UTF-8, Protobuf ``Reading`` and JSON readings against independent decoders."""

from __future__ import annotations

import math
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorgrid.functions.protobuf import decode_reading, decode_readings
from sensorgrid.plans import jobs
from sensorgrid.sources.tables import read_table

import models
from conftest import tables


def varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out)


def field(num: int, wire: int, body: bytes) -> bytes:
    return varint(num << 3 | wire) + body


def text(num: int, s: bytes) -> bytes:
    return field(num, 2, varint(len(s)) + s)


GOOD = text(1, b"eq-1") + field(2, 0, varint(1700000000123)) + field(3, 1, struct.pack("<d", 21.5)) + text(
    4, "㎍/㎥".encode()
) + field(5, 0, varint(87))


@pytest.mark.parametrize(
    "payload, want",
    [
        (b"", (True, "", 0, 0.0, "", 0)),
        (GOOD, (True, "eq-1", 1700000000123, 21.5, "㎍/㎥", 87)),
        (GOOD + field(15, 0, varint(3)), (True, "eq-1", 1700000000123, 21.5, "㎍/㎥", 87)),
        (GOOD + field(5, 0, varint(12)), (True, "eq-1", 1700000000123, 21.5, "㎍/㎥", 12)),
        (field(2, 0, varint(-5)), (True, "", -5, 0.0, "", 0)),
        (field(5, 0, varint(2**32 + 7)), (True, "", 0, 0.0, "", 7)),
        (GOOD[:-1], (False, None, None, None, None, None)),
        (field(2, 2, varint(1) + b"x"), (False, None, None, None, None, None)),
        (text(1, b"\xff"), (False, None, None, None, None, None)),
        (b"\x08\x96", (False, None, None, None, None, None)),
        (field(16, 3, b"") + field(16, 4, b"") + field(2, 0, varint(9)), (True, "", 9, 0.0, "", 0)),
        (b"\x00\x01", (False, None, None, None, None, None)),
        (field(7, 6, b""), (False, None, None, None, None, None)),
    ],
)
def test_decoder_cases(payload, want):
    assert decode_reading(payload) == want


def test_nan_value_is_kept_by_decoder():
    ok, *_, value, _, _ = decode_reading(field(3, 1, struct.pack("<d", float("nan"))))
    assert ok and math.isnan(value)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reading_values_match_python_model(spark, scale):
    folder = tables(scale)
    got = {r.seq: r for r in jobs.reading_values(spark, folder).collect()}
    raw = {r.seq: bytes(r.payload) for r in read_table(spark, folder, "broker_message").select("seq", "payload").collect()}
    assert set(got) == set(raw)
    for seq, payload in raw.items():
        fmt, eqp, ms, value, unit, battery = models.reading_value(payload)
        row = got[seq]
        assert (row.format, row.eqp_id, row.sample_ms, row.unit, row.battery) == (fmt, eqp, ms, unit, battery), seq
        assert (row.value is None and value is None) or row.value == value


def test_decode_protobuf_skips_json_and_keeps_nan(spark):
    folder = tables("sf0.01")
    got = {r.seq: r for r in jobs.decode_protobuf(spark, folder).collect()}
    raw = {r.seq: bytes(r.payload) for r in read_table(spark, folder, "broker_message").select("seq", "payload").collect()}
    binary = {s: p for s, p in raw.items() if p[:1] != b"{"}
    assert set(got) == set(binary)
    for seq, payload in binary.items():
        want = models.reading(payload)
        row = got[seq]
        assert row.status == ("ok" if want is not None else "bad_protobuf")
        if want is not None:
            assert (row.eqp_id, row.sample_ms, row.unit, row.battery) == (
                want["eqp_id"], want["sample_ms"], want["unit"], want["battery"])
            assert (math.isnan(row.value) and math.isnan(want["value"])) or row.value == want["value"]


def test_decode_text_strictness(spark):
    rows = [(1, bytearray(b"\xef\xbb\xbfA")), (2, bytearray(b"")), (3, bytearray(b"\xff\x41")),
            (4, bytearray(b"\xc0\x80")), (5, bytearray(b"\xed\xa0\x80")), (6, bytearray("센".encode()))]
    from sensorgrid.functions.text import utf8_status, utf8_text

    df = spark.createDataFrame(rows, "seq long, payload binary")
    got = {r.seq: (r.s, r.t) for r in df.select("seq", utf8_status("payload").alias("s"), utf8_text("payload").alias("t")).collect()}
    assert got == {1: ("ok", "﻿A"), 2: ("ok", ""), 3: ("bad_utf8", None), 4: ("bad_utf8", None),
                   5: ("bad_utf8", None), 6: ("ok", "센")}


def assert_batch_equals_single(payloads, skip_json=True):
    column = pa.array(payloads, pa.binary())
    got = [c.to_pylist() for c in decode_readings(column, skip_json)]
    bad = (False, None, None, None, None, None)
    want = [bad if p is None or (skip_json and p[:1] == b"{") else decode_reading(p) for p in payloads]
    assert [repr(row) for row in zip(*got)] == [repr(row) for row in want]
    sliced = [c.to_pylist() for c in decode_readings(column.slice(1), skip_json)]
    assert repr(sliced) == repr([c[1:] for c in got])


def test_batch_decoder_on_damaged_records():
    """Records made up for the test: odd fields, cut, repeated and with changed bytes."""
    rng = random.Random(3)
    parts = [GOOD, text(1, b"eq-2"), text(1, b"\xff"), text(4, b""), field(15, 0, varint(3)), field(9, 5, b"abcd"), field(200, 1, b"12345678"),
             field(2, 0, varint(-5)), field(5, 0, varint(2**40)), field(3, 1, struct.pack("<d", math.nan)), field(6, 3, b"") + field(6, 4, b""),
             b"\x10" + b"\xff" * 9 + b"\x01", b"\x10" + b"\xff" * 11, b"\x0a\xff\xff\xff\xff\xff\xff\xff\xff\xff\x01"]
    payloads = [None, b"", b"{}", b"{", GOOD * 9]
    for _ in range(5000):
        record = bytearray(b"".join(rng.choices(parts, weights=[9] + [1] * (len(parts) - 1), k=rng.randint(1, 4))))
        if rng.random() < 0.4:
            record[rng.randrange(len(record))] = rng.randrange(256)
        payloads.append(bytes(record[: rng.randint(0, len(record))] if rng.random() < 0.3 else record))
    assert_batch_equals_single(payloads)
    assert_batch_equals_single(payloads, skip_json=False)
    assert [len(c) for c in decode_readings(pa.array([], pa.binary()))] == [0] * 6


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batch_decoder_on_whole_tables(scale):
    for name, column in (("broker_message", "payload"), ("kafka_record", "value")):
        assert_batch_equals_single(pq.read_table(f"{tables(scale)}/{name}.parquet", columns=[column])[column].to_pylist())
