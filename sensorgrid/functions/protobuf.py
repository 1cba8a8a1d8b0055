"""Decoding of the proto3 ``Reading`` record carried in binary payloads.

Schema (field number, name, type)::

    1 eqp_id     string
    2 sample_ms  int64
    3 value      double
    4 unit       string
    5 battery    uint32

Standard wire format.  Unknown fields are skipped, absent fields take their
proto3 defaults (``''``, ``0``, ``0.0``) and a repeated scalar keeps its last
value.  Truncated data, a wrong wire type for a known field, or a string that
is not UTF-8 make the record undecodable.

Spark has no built-in Protobuf reader without an extra jar, so the wire
decoding runs per partition over Arrow record batches (``mapInArrow``);
everything around it (routing, grouping, filtering) stays in Spark SQL.
"""

from __future__ import annotations

import struct
import sys

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Python workers may not have this package on their path; ship the decoder by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MASK64 = (1 << 64) - 1


class WireError(ValueError):
    """The bytes are not a well-formed ``Reading`` record."""


def _varint(buf: bytes, i: int) -> tuple[int, int]:
    result = 0
    shift = 0
    n = len(buf)
    for _ in range(10):
        if i >= n:
            raise WireError("truncated varint")
        b = buf[i]
        i += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return result & _MASK64, i
        shift += 7
    raise WireError("varint longer than ten bytes")


def _skip(buf: bytes, i: int, field: int, wire_type: int) -> int:
    n = len(buf)
    if wire_type == 0:
        return _varint(buf, i)[1]
    if wire_type == 1:
        end = i + 8
    elif wire_type == 5:
        end = i + 4
    elif wire_type == 2:
        length, i = _varint(buf, i)
        end = i + length
    elif wire_type == 3:
        open_groups = [field]
        while open_groups:
            key, i = _varint(buf, i)
            inner_field, inner_type = key >> 3, key & 7
            if inner_type == 4:
                if inner_field != open_groups.pop():
                    raise WireError("mismatched end group")
            elif inner_field == 0:
                raise WireError("field number 0")
            elif inner_type == 3:
                open_groups.append(inner_field)
            else:
                i = _skip(buf, i, inner_field, inner_type)
        return i
    else:
        raise WireError("invalid wire type")
    if end > n:
        raise WireError("truncated field")
    return end


def decode_reading(buf: bytes) -> tuple:
    """``(ok, eqp_id, sample_ms, value, unit, battery)``; the fields are None when not ok."""
    eqp_id, sample_ms, value, unit, battery = "", 0, 0.0, "", 0
    i = 0
    n = len(buf)
    try:
        while i < n:
            key, i = _varint(buf, i)
            field, wire_type = key >> 3, key & 7
            if field == 0:
                raise WireError("field number 0")
            if field in (1, 4):
                if wire_type != 2:
                    raise WireError("string field with wrong wire type")
                length, i = _varint(buf, i)
                if i + length > n:
                    raise WireError("truncated string")
                text = bytes(buf[i : i + length]).decode("utf-8")
                i += length
                if field == 1:
                    eqp_id = text
                else:
                    unit = text
            elif field in (2, 5):
                if wire_type != 0:
                    raise WireError("varint field with wrong wire type")
                raw, i = _varint(buf, i)
                if field == 2:
                    sample_ms = raw - (1 << 64) if raw >= (1 << 63) else raw
                else:
                    battery = raw & 0xFFFFFFFF
            elif field == 3:
                if wire_type != 1:
                    raise WireError("double field with wrong wire type")
                if i + 8 > n:
                    raise WireError("truncated double")
                value = struct.unpack_from("<d", buf, i)[0]
                i += 8
            else:
                i = _skip(buf, i, field, wire_type)
    except (WireError, UnicodeDecodeError):
        return (False, None, None, None, None, None)
    return (True, eqp_id, sample_ms, value, unit, battery)


READING_COLUMNS = ["_pb_ok", "_pb_eqp_id", "_pb_sample_ms", "_pb_value", "_pb_unit", "_pb_battery"]
_ARROW_TYPES = [pa.bool_(), pa.string(), pa.int64(), pa.float64(), pa.string(), pa.int64()]


#: Fields of a record that are decoded for a whole batch at once; records with more are decoded one by one.
_MOST_FIELDS = 16
#: Wire type of each known field.
_WIRE_TYPES = {1: 2, 2: 0, 3: 1, 4: 2, 5: 0}


def _varints(data: np.ndarray, at: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The varints that begin at ``at``, where they end, and which of them are complete."""
    value, at, complete = np.zeros(len(at), np.uint64), at.copy(), np.zeros(len(at), bool)
    left = np.arange(len(at))
    for shift in range(0, 70, 7):
        left = left[at[left] < ends[left]]
        if not len(left):
            break
        byte = data[at[left]]
        value[left] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
        at[left] += 1
        complete[left[byte < 0x80]] = True
        left = left[byte >= 0x80]
    return value, at, complete


def _slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One binary value for each range of the buffer."""
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    picked = data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(picked)])


def _as_text(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Binary values as strings, and which of them are UTF-8; the others come back empty."""
    try:
        return values.cast(pa.large_string()).cast(pa.string()), np.ones(len(values), bool)
    except pa.ArrowInvalid:
        coded = values.dictionary_encode()
    texts = []
    for value in coded.dictionary.to_pylist():
        try:
            texts.append(value.decode("utf-8"))
        except UnicodeDecodeError:
            texts.append(None)
    text = pa.array(texts, pa.string()).take(coded.indices)
    return text.fill_null(""), text.is_valid().to_numpy(zero_copy_only=False)


def decode_readings(payloads: pa.Array, skip_json: bool = True) -> list[pa.Array]:
    """The columns of ``decode_reading`` for a whole column of payloads.

    Each step decodes the next field of every record.  Records that are broken
    or use a rare form of the format go through ``decode_reading``.
    """
    payloads = payloads.cast(pa.large_binary())
    n = len(payloads)
    offsets = np.frombuffer(payloads.buffers()[1], np.int64)[payloads.offset : payloads.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(payloads.buffers()[2] or b"", np.uint8) if n else np.zeros(0, np.uint8)
    ends = offsets[1:]
    ok = payloads.is_valid().to_numpy(zero_copy_only=False).copy()
    rows = np.flatnonzero(ok & (ends > offsets[:-1]))
    if skip_json:
        json = data[offsets[rows]] == ord("{")
        ok[rows[json]] = False
        rows = rows[~json]

    at, rare = offsets[:-1].copy(), np.zeros(n, bool)
    numbers = {2: np.zeros(n, np.uint64), 5: np.zeros(n, np.uint64)}
    value = np.zeros(n, np.float64)
    texts = {field: (np.zeros(n, np.int64), np.zeros(n, np.int64)) for field in (1, 4)}
    for _ in range(_MOST_FIELDS):
        if not len(rows):
            break
        key = data[at[rows]]
        at[rows] += 1
        field, wire = key >> 3, key & 7
        usual = (key < 0x80) & (field > 0) & np.isin(wire, (0, 1, 2, 5))
        for known, wire_type in _WIRE_TYPES.items():
            usual &= (field != known) | (wire == wire_type)
        number = np.zeros(len(rows), np.uint64)
        counted = np.flatnonzero(usual & ((wire == 0) | (wire == 2)))
        number[counted], at[rows[counted]], usual[counted] = _varints(data, at[rows[counted]], ends[rows[counted]])
        size = np.select([wire == 1, wire == 5, wire == 2], [np.uint64(8), np.uint64(4), number], np.uint64(0))
        usual &= size <= (ends[rows] - at[rows]).astype(np.uint64)
        rare[rows[~usual]] = True
        rows, field, number, size = rows[usual], field[usual], number[usual], size[usual].astype(np.int64)
        for known, column in numbers.items():
            column[rows[field == known]] = number[field == known]
        doubles = rows[field == 3]
        value[doubles] = data[at[doubles][:, None] + np.arange(8)].view("<f8").ravel()
        for known, (start, length) in texts.items():
            found = rows[field == known]
            rare[found[length[found] > 0]] = True  # every repeat has to be text, not only the last
            start[found], length[found] = at[found], size[field == known]
        at[rows] += size
        rows = rows[at[rows] < ends[rows]]
    rare[rows] = True

    strings = {}
    for field, (start, length) in texts.items():
        strings[field], is_text = _as_text(_slices(data, start, np.where(ok & ~rare, length, 0)))
        rare |= ~is_text
    one_by_one = np.flatnonzero(rare)
    decoded = [decode_reading(payloads[int(i)].as_py()) for i in one_by_one]
    ok[one_by_one] = [row[0] for row in decoded]
    battery = (numbers[5] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    plain = [strings[1], pa.array(numbers[2].view(np.int64)), pa.array(value, from_pandas=False), strings[4], pa.array(battery)]
    columns = [pa.array(ok)]
    for position, (column, kind) in enumerate(zip(plain, _ARROW_TYPES[1:]), 1):
        column = pc.if_else(pa.array(ok), column, pa.scalar(None, kind))
        if decoded:
            column = pc.replace_with_mask(column, pa.array(rare), pa.array([row[position] for row in decoded], kind))
        columns.append(column)
    return columns


def _decode_batches(batches: Iterator[pa.RecordBatch], payload: str, skip_json: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = decode_readings(batch.column(payload), skip_json)
        yield pa.RecordBatch.from_arrays(batch.columns + columns, names=batch.schema.names + READING_COLUMNS)


def with_decoded_readings(df: DataFrame, payload: str = "payload", skip_json: bool = True) -> DataFrame:
    """``df`` plus ``_pb_ok, _pb_eqp_id, _pb_sample_ms, _pb_value, _pb_unit, _pb_battery``.

    Runs per partition over Arrow record batches.  As an operator (not an
    expression) it is evaluated exactly once per row: filters on its output
    stay above it, and identical sub-plans that contain it can still share a
    shuffle.  With ``skip_json`` payloads starting with ``{`` are not decoded
    and come back not ok.  NaN values stay NaN.
    """
    extra = T.StructType(
        [
            T.StructField("_pb_ok", T.BooleanType()),
            T.StructField("_pb_eqp_id", T.StringType()),
            T.StructField("_pb_sample_ms", T.LongType()),
            T.StructField("_pb_value", T.DoubleType()),
            T.StructField("_pb_unit", T.StringType()),
            T.StructField("_pb_battery", T.LongType()),
        ]
    )
    schema = T.StructType(df.schema.fields + extra.fields)
    return df.mapInArrow(lambda it: _decode_batches(it, payload, skip_json), schema)
