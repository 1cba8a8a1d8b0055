"""Durable registry storage: versioned Parquet, stored-layout export, and JDBC.

A registry root holds one partition per version (``version=<n>``).  A new
version is written with dynamic partition overwrite, so rewriting the same
version number replaces only that version and leaves the others readable;
readers take the highest version.  Version numbers are chosen by callers
from their input (the last command applied, or a streaming batch id), which
makes reruns idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorgrid.operators.registry import from_stored, to_stored
from sensorgrid.sources.tables import SENSOR_SCHEMA

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("sensor_name", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("eqp_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)
#: The relational store's names for the exported columns.
STORE_COLUMNS = {
    "id": "id",
    "sensor_name": "sensorName",
    "sensor_topic": "sensorTopic",
    "sensor_type": "sensorType",
    "sensor_eqp_id": "sensorEqpId",
    "sensor_delete_yn": "sensorDeleteYN",
}
VERSIONED_SCHEMA = T.StructType(REGISTRY_SCHEMA.fields + [T.StructField("version", T.LongType())])


def to_store_columns(registry: DataFrame) -> DataFrame:
    """Registry rows as the relational store keeps them, under its own column names."""
    return to_stored(registry).withColumnsRenamed(STORE_COLUMNS)


def from_store_columns(rows: DataFrame) -> DataFrame:
    """Registry rows from rows of the relational store."""
    return from_stored(rows.select(*[F.col(own).alias(name) for name, own in STORE_COLUMNS.items()]))


def write_changes(changes: DataFrame, target: str) -> None:
    """Write changed registry rows (with ``change``) as Parquet, ready to insert or update by id."""
    marks = changes.select(F.col("sensor_id").alias("id"), "change")
    to_store_columns(changes).join(marks, "id").select("change", *STORE_COLUMNS.values()).write.parquet(target)


def apply_changes(store: DataFrame, changes: DataFrame) -> DataFrame:
    """The store's rows after inserting and updating ``changes`` by id."""
    return store.join(changes.select("id"), "id", "left_anti").unionByName(changes.drop("change"))


def load_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry in the stored layout with its explicit schema."""
    return from_stored(spark.read.schema(SENSOR_SCHEMA).parquet(path))


def init_registry(spark: SparkSession, target: str) -> DataFrame:
    """Create an empty registry at ``target`` unless one is there; return what is there.

    ``ignore`` mode writes nothing when data already exists, so running this
    twice, or against an existing registry, changes nothing.
    """
    spark.createDataFrame([], REGISTRY_SCHEMA).write.mode("ignore").parquet(target)
    return spark.read.schema(REGISTRY_SCHEMA).parquet(target)


def write_version(registry: DataFrame, root: str, version: Column | int) -> None:
    """Write ``registry`` as version ``version`` under ``root``."""
    v = F.lit(version) if isinstance(version, int) else version
    (
        registry.select(*REGISTRY_SCHEMA.fieldNames())
        .withColumn("version", v.cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(root)
    )


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored version, with its ``version`` column."""
    return spark.read.schema(VERSIONED_SCHEMA).parquet(root)


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The highest version under ``root``."""
    versions = read_versions(spark, root)
    newest = versions.select(F.max("version")).scalar()
    return versions.filter(F.col("version") == newest).drop("version")


def read_latest_before(spark: SparkSession, root: str, version: int) -> DataFrame:
    """The highest version under ``root`` that is lower than ``version``."""
    versions = read_versions(spark, root).filter(F.col("version") < version)
    newest = versions.select(F.max("version")).scalar()
    return versions.filter(F.col("version") == newest).drop("version")


def export_stored(registry: DataFrame, target: str) -> None:
    """Write the registry in the stored layout, ``Y``/``N`` flag included, as Parquet."""
    to_stored(registry).write.mode("overwrite").parquet(target)


def export_jdbc(registry: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Write the stored layout to a relational table; string columns are sized as in the store."""
    (
        to_store_columns(registry)
        .write.option(
            "createTableColumnTypes",
            "sensorName VARCHAR(255), sensorTopic VARCHAR(255), sensorType VARCHAR(255), "
            "sensorEqpId VARCHAR(255), sensorDeleteYN VARCHAR(1)",
        )
        .jdbc(url, table, mode="overwrite", properties=properties)
    )


def load_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    lower_id: int,
    upper_id: int,
    partitions: int,
) -> DataFrame:
    """Parallel read of the relational table, split on ``id`` ranges."""
    stored = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=lower_id,
        upperBound=upper_id,
        numPartitions=partitions,
        properties=properties,
    )
    return from_store_columns(stored)
