"""Streaming jobs: split inputs, stop and restart from the checkpoint, compare with batch results."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta, timezone

from sensorgrid.operators import registry
from sensorgrid.sources.tables import  MESSAGE_SCHEMA, distinct_messages

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def at(minutes: float) -> datetime:
    return T0 + timedelta(minutes=minutes)


def folder() -> str:
    return tempfile.mkdtemp(prefix="sensorgrid-stream-")


def land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def stream(spark, schema, path):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(path)


def as_set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


MESSAGES = [
    (1, at(0), "t/1", bytearray(b"one"), 0, False),
    (2, at(1), "t/2", bytearray(b"\xff"), 1, False),
    (3, at(2), "t/1", bytearray(b"three"), 2, True),
    (1, at(0), "t/1", bytearray(b"one"), 0, False),
    (4, at(-30), "t/1", bytearray(b"late"), 0, False),
    (None, at(3), "t/1", bytearray(b"no seq"), 0, False),
    (5, at(4), None, bytearray(b"no topic"), 0, False),
]


def intervals_fixture(spark):
    return spark.createDataFrame(
        [("t/1", 1, at(-60), at(1.5), 2), ("t/+", 3, at(-60), None, None)],
        "topic_filter string, open_seq long, start_ts timestamp, end_ts timestamp, close_seq long",
    )


def command(seq, minutes, op, sid=None, name="n", typ="t", eqp="e"):
    return (seq, at(minutes), op, sid, name if op != "delete" else None,
            typ if op != "delete" else None, eqp if op != "delete" else None)


def test_date_store_rewrite_is_idempotent(spark):
    from sensorgrid.operators import traffic

    base = folder()
    msgs = distinct_messages(spark.createDataFrame(MESSAGES[:5], MESSAGE_SCHEMA))
    traffic.store_by_date(msgs, base)
    first = sorted(tuple(r) for r in spark.read.parquet(base).collect())
    traffic.store_by_date(msgs, base)
    assert sorted(tuple(r) for r in spark.read.parquet(base).collect()) == first
    assert len(first) == 4
