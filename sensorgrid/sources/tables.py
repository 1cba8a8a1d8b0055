"""Readers for the platform's tables, each with an explicit schema.

Every table is one Parquet dataset ``<name>.parquet`` inside a directory that
the caller names.  Nothing is inferred: the schemas below are what the
registry exporter and the broker bridge write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

SENSOR = "sensor"
SENSOR_COMMAND = "sensor_command"
STREAM_REQUEST = "stream_request"
BROKER_MESSAGE = "broker_message"
KAFKA_RECORD = "kafka_record"
DATA_REQUEST = "data_request"
COMMAND_LANDING = "command_landing"

# Registry rows exactly as the relational store exports them.
SENSOR_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sensor_name", T.StringType()),
        T.StructField("sensor_topic", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("sensor_eqp_id", T.StringType()),
        T.StructField("sensor_delete_yn", T.StringType()),
    ]
)

COMMAND_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("op", T.StringType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("sensor_name", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("sensor_eqp_id", T.StringType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("sensor_ids", T.StringType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("qos", T.IntegerType()),
        T.StructField("retain", T.BooleanType()),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("landed_ts", T.TimestampType()),
        T.StructField("client_id", T.StringType()),
    ]
)

# Spark's Kafka source record layout.
KAFKA_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

DATA_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("params", T.StringType()),
    ]
)

SCHEMAS = {
    SENSOR: SENSOR_SCHEMA,
    SENSOR_COMMAND: COMMAND_SCHEMA,
    STREAM_REQUEST: REQUEST_SCHEMA,
    BROKER_MESSAGE: MESSAGE_SCHEMA,
    KAFKA_RECORD: KAFKA_SCHEMA,
    DATA_REQUEST: DATA_REQUEST_SCHEMA,
    COMMAND_LANDING: LANDING_SCHEMA,
}


#: Input that a micro-batch takes at most, unless a single file is larger.
BATCH_BYTES = "100000000000"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def _limited(reader: DataStreamReader, max_files: int | None) -> DataStreamReader:
    """Bound each micro-batch, so that a first run over a full table takes it in steps."""
    if max_files:
        return reader.option("maxFilesPerTrigger", str(max_files))
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming scan of one table, stored as a single file or as a folder of part files.

    A plain path to a single file is no valid stream source, but a pattern that
    matches just this name is, and it covers both layouts.
    """
    reader = _limited(spark.readStream.schema(SCHEMAS[name]), max_files_per_trigger)
    return reader.parquet(table_path(tables_dir, name)[:-1] + "[t]")


def stream_files(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming scan of a landing directory of Parquet files holding table ``name``."""
    reader = _limited(spark.readStream.schema(SCHEMAS[name]), max_files_per_trigger)
    return reader.parquet(path)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message.

    The bridge may land a message more than once; copies share ``seq`` and are
    identical, so a plain ``distinct`` over the projected columns is exact and
    runs as a hash aggregate with map-side combine.  Project the needed
    columns first: the shuffle then carries only those.
    """
    return messages.distinct()


def distinct_commands(commands: DataFrame) -> DataFrame:
    """One row per registry command; retried requests repeat the same ``seq`` and row."""
    return commands.dropDuplicates(["seq"])
