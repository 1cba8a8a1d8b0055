"""One archive of decoded readings from the MQTT bridge and Kafka, stored by UTC date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.functions.readings import BAD, with_reading
from sensorgrid.operators.traffic import store_by_date
from sensorgrid.sources import kafka
from sensorgrid.sources.workspace import cut_lineage

ARCHIVE_COLUMNS = ["message_id", "source", "ts", "topic", "eqp_id", "sample_ms", "value", "unit", "battery"]


def merge_sources(messages: DataFrame, records: DataFrame) -> DataFrame:
    """(message_id, source, ts, topic, payload) of distinct broker messages and of Kafka messages that aren't among them."""
    same = ["topic", "ts", "payload"]
    both = kafka.to_messages(records).join(messages.select(*same), same, "left_anti")
    name = lambda source, *parts: F.concat_ws(":", F.lit(source), *[F.col(p).cast("string") for p in parts]).alias("message_id")
    return messages.select(name("mqtt", "seq"), F.lit("mqtt").alias("source"), *same).unionByName(
        both.select(name("kafka", "partition", "offset"), F.lit("kafka").alias("source"), *same)
    )


def archive_readings(messages: DataFrame, records: DataFrame, root: str) -> None:
    """Add the readings of both feeds to the archive under ``root``.

    Dates that the input holds are replaced and others are kept, so a rerun changes
    nothing.  Kafka records without a usable key and payloads without a reading are
    kept apart, by date as well.
    """
    decoded = cut_lineage(with_reading(merge_sources(messages, records)), "decoded-feeds")
    store_by_date(decoded.filter(F.col("format") != BAD).select(*ARCHIVE_COLUMNS), f"{root}/readings")
    store_by_date(decoded.filter(F.col("format") == BAD).select("message_id", "source", "ts", "topic", "payload"), f"{root}/undecodable")
    store_by_date(kafka.quarantined(records).withColumn("ts", F.col("timestamp")), f"{root}/unroutable")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/readings").select(*ARCHIVE_COLUMNS)
