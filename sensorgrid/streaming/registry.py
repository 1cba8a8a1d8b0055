"""Applying registry commands as they stream in.

Each micro-batch keeps only commands not seen before (a repeated row or a
replayed batch has a known ``seq``), stores them in the day-partitioned
command log, and writes one registry version named by the batch id.  When every new command
comes after everything applied so far, the batch is applied on top of the
previous version; otherwise (a command arrived out of order) the registry is
rebuilt from the starting snapshot and the whole log.  Both give the registry
that applying the full log in ``(ts, seq)`` order gives, whatever the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorgrid.functions.time import utc_day
from sensorgrid.operators import registry as reg
from sensorgrid.sources import registry_store
from sensorgrid.sources.tables import COMMAND_SCHEMA, distinct_commands

# The starting snapshot is stored as the version before the first batch.
STARTING_VERSION = -1

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("full", T.BooleanType()),
    ]
)


_LOGGED = T.StructType(COMMAND_SCHEMA.fields + [T.StructField("day", T.DateType())])
_PROGRESS = T.StructType([T.StructField("last_ts", T.TimestampType()), T.StructField("last_seq", T.LongType())])


def latest_registry(spark: SparkSession, root: str) -> DataFrame:
    return registry_store.read_latest(spark, f"{root}/registry")
