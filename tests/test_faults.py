"""Cases that once lost rows or stopped a job: folder tables, very late rows, long chains, hostile payloads."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import tables
from sensorgrid.functions.protobuf import decode_reading
from sensorgrid.operators import registry, subscriptions
from sensorgrid.plans import jobs
from sensorgrid.sources.tables import read_table

NAMES = ["sensor", "sensor_command", "stream_request", "broker_message", "kafka_record"]


def test_a_long_chain_of_sensors_is_one_group(spark):
    chain = spark.range(1, 301).select(
        F.col("id").alias("sensor_id"),
        F.lit("n").alias("sensor_name"),
        F.concat(F.lit("t/"), F.expr("id div 2")).alias("topic"),
        F.lit("t").alias("sensor_type"),
        F.concat(F.lit("e"), F.expr("(id + 1) div 2")).alias("eqp_id"),
        F.lit(True).alias("active"),
    )
    assert {(r.group_id, r.group_size) for r in registry.sensor_groups(chain).collect()} == {(1, 300)}


def test_id_tokens_with_line_breaks_are_malformed(spark):
    lists = spark.createDataFrame([("1,2\n",), ("1\r,2",), (" 1,\t2 ",)], "ids string")
    assert [r[0] for r in lists.select(subscriptions.parse_id_list(F.col("ids"))["malformed"]).collect()] == [True, True, False]


def test_nested_groups_in_a_payload():
    assert decode_reading(b"\x33" * 3000)[0] is False
    assert decode_reading(b"\x33" * 3000 + b"\x34" * 3000)[0] is True
    assert decode_reading(b"\x33\x3b\x34\x3c")[0] is False


def test_deleted_versions_keep_a_stored_topic(spark):
    """Made from the given tables: a delete of an untouched sensor leaves its stored topic."""
    folder = tables("sf0.01")
    history = jobs.registry_history(spark, folder)
    first = history.where("version = 0").select("sensor_id", F.col("topic").alias("stored"))
    deleted = history.where("version = 1 AND NOT active").join(first, "sensor_id")
    assert deleted.count() > 0 and deleted.where("topic != stored").isEmpty()
