"""A table that streams append to, kept in few files.

Every micro-batch adds small files.  ``merge_small_files`` rewrites them as
larger ones while batches keep arriving and readers keep reading:

* ``batches`` holds what the batches wrote, by day and batch;
* ``merged`` holds rewritten files, by day and merge;
* ``log`` tells which files each merge added and which it replaced.  A merge
  takes effect with its log entry, which is a single file.

No file is changed or removed by a merge.  A reader takes the log first and
then the files that it leaves, so it finds each row exactly once even if merges
end meanwhile.  ``replaced_files`` lists what no new reader needs any more, for
the retention job of the storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorgrid.streaming.batches import BATCH, ensure_table, write_batch

#: A file below this size is small.
SMALL_BYTES = 64_000_000
#: Small files that a day may have between merges.
SMALL_FILES = 8
DAY = T.StructType([T.StructField("day", T.DateType())])
LOG_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("added", T.BooleanType())])


def create(spark: SparkSession, root: str, schema: T.StructType) -> None:
    """Create an empty table at ``root`` unless there is one."""
    for part in ("batches", "merged"):
        ensure_table(spark, f"{root}/{part}", T.StructType(schema.fields + DAY.fields), ("day",))
    spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(f"{root}/log")


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    """``path, length, day`` of the data files under a folder; their content isn't read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder)
    return found.select("path", "length", _day(F.col("path"))).filter("day IS NOT NULL")


def current_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, length, day`` of the files that hold the table now."""
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log")  # before the files: later merges then don't count
    added, replaced = log.filter("added").select("path"), log.filter("NOT added").select("path")
    merged = _listed(spark, f"{root}/merged").join(added, "path", "left_semi")
    return _listed(spark, f"{root}/batches").unionByName(merged).join(replaced, "path", "left_anti")


def replaced_files(spark: SparkSession, root: str) -> DataFrame:
    """``path`` of the files whose rows merges have written elsewhere."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log").filter("NOT added").select("path")


def _paths(files: DataFrame) -> list[str]:
    return [r.path for r in files.select("path").collect()]


def _day(path: Column) -> Column:
    return F.regexp_extract(path, r"/day=([0-9-]+)/", 1).cast("date").alias("day")


def read_files(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """The rows of some of the table's files, with their ``day``."""
    if not paths:
        return spark.createDataFrame([], T.StructType(schema.fields + DAY.fields))
    return spark.read.schema(schema).parquet(*paths).select("*", _day(F.col("_metadata.file_path")))


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows stored so far, each once."""
    return read_files(spark, _paths(current_files(spark, root)), schema)


def append_batch(rows: DataFrame, root: str, schema: T.StructType, keys: list[str], batch_id: int) -> None:
    """Store a batch's rows (``schema`` and ``day``) whose ``keys`` the table doesn't have yet.

    A replayed batch replaces what it wrote before, except for rows that a merge
    has taken over; these count as stored.
    """
    spark = rows.sparkSession
    days = [r.day for r in rows.select("day").distinct().collect()]
    others = current_files(spark, root).filter(F.col("day").isin(days) & ~F.col("path").contains(f"/{BATCH}={batch_id}/"))
    stored = read_files(spark, _paths(others), schema).select("day", *keys)
    fresh = rows.dropDuplicates(["day", *keys]).join(stored, ["day", *keys], "left_anti")
    write_batch(fresh.select(*schema.fieldNames(), "day"), f"{root}/batches", batch_id, ("day",))


def merge_small_files(spark: SparkSession, root: str, schema: T.StructType, allowed: int = SMALL_FILES, small_bytes: int = SMALL_BYTES) -> int:
    """Rewrite the small files of each day that has more than ``allowed`` of them; returns how many files were replaced.

    A day's small files become files of about twice ``small_bytes``, or one file
    if there is less, so no task writes more than that.  One merge may run at a time.
    """
    small = current_files(spark, root).filter(F.col("length") < small_bytes)
    crowded = small.groupBy("day").agg(F.count("*").alias("files"), F.sum("length").alias("bytes")).filter(F.col("files") > allowed)
    crowded = {r.day: max(1, r.bytes // (2 * small_bytes)) for r in crowded.collect()}  # one entry per day
    if not crowded:
        return 0
    replaced = _paths(small.filter(F.col("day").isin(list(crowded))))
    parts = F.create_map(*[F.lit(x) for day in crowded.items() for x in day])
    rows = read_files(spark, replaced, schema)
    merge = uuid.uuid4().hex
    (
        rows.withColumn("merge", F.lit(merge))
        .repartition("day", F.pmod(F.xxhash64(*schema.fieldNames()), parts[F.col("day")]))
        .write.mode("append")
        .partitionBy("day", "merge")
        .parquet(f"{root}/merged")
    )
    added = _listed(spark, f"{root}/merged").filter(F.col("path").contains(f"/merge={merge}/")).select("path", F.lit(True).alias("added"))
    gone = spark.createDataFrame([(p, False) for p in replaced], LOG_SCHEMA)
    added.unionByName(gone).coalesce(1).write.mode("append").parquet(f"{root}/log")
    return len(replaced)


def merge_all(spark: SparkSession, root: str, schema: T.StructType, small_bytes: int = SMALL_BYTES) -> None:
    """Merge until each day has at most one small file."""
    while merge_small_files(spark, root, schema, 1, small_bytes):
        pass


def storage_report(spark: SparkSession, root: str, schema: T.StructType, small_bytes: int = SMALL_BYTES) -> DataFrame:
    """Per day: ``deliveries`` stored, the ``files`` that hold them, and how many of these are small."""
    paths = _paths(current_files(spark, root))
    if not paths:
        return spark.createDataFrame([], "day date, deliveries long, files long, small_files long")
    files = spark.read.schema(schema).parquet(*paths).groupBy(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes")).count()
    return files.groupBy(_day(F.col("path"))).agg(
        F.sum("count").alias("deliveries"), F.count("*").alias("files"), F.count_if(F.col("bytes") < small_bytes).alias("small_files")
    )
