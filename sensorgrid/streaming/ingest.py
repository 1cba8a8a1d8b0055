"""Restartable ingestion of broker traffic landed as files or bridged through Kafka."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorgrid.functions.time import utc_day
from sensorgrid.sources import kafka
from sensorgrid.sources.tables import MESSAGE_SCHEMA
from sensorgrid.streaming.batches import ensure_table, once, read_batches, unseen, write_batch

_STORED_MESSAGE = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField("day", T.DateType())])


def ingest_broker_files(
    messages: DataFrame, target: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Land a stream of broker messages into a clean message table, partitioned by day.

    ``messages`` is a streaming DataFrame with the broker message schema.
    Rows missing ``seq``, ``ts`` or ``topic`` go to ``quarantine``.  Of the rest,
    copies share ``seq`` and ``ts``; those already stored for their day are
    dropped.  Messages count as new however late they are.
    """
    spark = messages.sparkSession
    ensure_table(spark, target, _STORED_MESSAGE, ("day",))
    ensure_table(spark, quarantine, MESSAGE_SCHEMA)
    complete = F.col("seq").isNotNull() & F.col("ts").isNotNull() & F.col("topic").isNotNull()

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.filter(~complete), quarantine, batch_id)
        clean = batch.filter(complete).withColumn("day", utc_day("ts"))
        write_batch(unseen(clean, target, _STORED_MESSAGE, batch_id, ["seq"]), target, batch_id, ("day",))

    writer = messages.writeStream.foreachBatch(once(handle)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return [writer.start()]


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The six message columns of an ingested table."""
    return read_batches(spark, target, _STORED_MESSAGE).select(*MESSAGE_SCHEMA.fieldNames())


KAFKA_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

_STORED_KAFKA_MESSAGE = T.StructType(KAFKA_MESSAGE_SCHEMA.fields + [T.StructField("day", T.DateType())])


def ingest_kafka(records: DataFrame, target: str, quarantine: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Turn a stream of Kafka records into message rows.

    Per micro-batch, records without a usable key go to ``quarantine``, and copies of
    a message are stored once, at their lowest ``(partition, offset)``.  Copies may
    arrive in any order and in different batches, so ``read_kafka_messages`` settles
    which of the stored ones is the first.  Each batch writes its own partition, so a
    replayed batch rewrites the same rows.
    """
    ensure_table(records.sparkSession, target, _STORED_KAFKA_MESSAGE, ("day",))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(kafka.quarantined(batch), quarantine, batch_id)
        write_batch(kafka.to_messages(batch).withColumn("day", utc_day("ts")), target, batch_id, ("day",))

    writer = records.writeStream.foreachBatch(once(handle)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_kafka_messages(spark: SparkSession, target: str) -> DataFrame:
    """One row per message, from the lowest ``(partition, offset)`` of all its copies."""
    return kafka.first_copies(read_batches(spark, target, _STORED_KAFKA_MESSAGE))
