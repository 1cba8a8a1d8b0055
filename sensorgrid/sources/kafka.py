"""Broker traffic bridged to Kafka, in Spark's Kafka record layout.

The record key is the MQTT topic and the value the payload.  Producers retry,
which lands the same key, value and timestamp again at a later offset of the
same partition; the first copy is the message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.functions.text import utf8_text

MESSAGE_COLUMNS = ["partition", "offset", "ts", "topic", "payload"]


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str, **options: str) -> DataFrame:
    """Subscribe to Kafka topics (needs the Spark Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def with_topic(records: DataFrame) -> DataFrame:
    """Records with ``topic`` decoded from the key (NULL for a NULL or non-UTF-8 key)."""
    return records.withColumn("_mqtt_topic", utf8_text("key"))


def quarantined(records: DataFrame) -> DataFrame:
    """Records whose key is missing or not UTF-8: they cannot be routed."""
    return with_topic(records).filter(F.col("_mqtt_topic").isNull()).drop("_mqtt_topic")


def first_copies(messages: DataFrame) -> DataFrame:
    """One row per distinct ``(topic, payload, ts)``, from its lowest ``(partition, offset)``.

    A grouped minimum (combined map-side) rather than a window, so a hot key
    is not sorted in one task.
    """
    first = messages.groupBy("topic", "payload", "ts").agg(F.min(F.struct("partition", "offset")).alias("_first"))
    return first.select("_first.*", "ts", "topic", "payload")


def to_messages(records: DataFrame) -> DataFrame:
    """One message per distinct ``(key, value, timestamp)`` of records with a usable key."""
    usable = with_topic(records.drop("topic")).filter(F.col("_mqtt_topic").isNotNull())
    return first_copies(usable.select("partition", "offset", F.col("timestamp").alias("ts"), F.col("_mqtt_topic").alias("topic"), F.col("value").alias("payload")))
