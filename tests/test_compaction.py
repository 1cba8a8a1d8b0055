"""Delivery tables that are merged while batches arrive: few files, each row exactly once."""

from __future__ import annotations

import tempfile
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql import types as T
from sensorgrid.sources.tables import read_table
from sensorgrid.streaming import compaction

from conftest import tables

SCHEMA = T.StructType([T.StructField("key", T.LongType()), T.StructField("text", T.StringType())])


def rows(spark, keys):
    return spark.createDataFrame([(k, f"text {k}", date(2026, 3, 2 + k % 2)) for k in keys], "key long, text string, day date")


def keys(df):
    return sorted(r.key for r in df.collect())


def new_table(spark):
    root = tempfile.mkdtemp(prefix="sensorgrid-compaction-") + "/table"
    compaction.create(spark, root, SCHEMA)
    return root


def test_merges_replays_and_readers(spark):
    root = new_table(spark)
    assert compaction.storage_report(spark, root, SCHEMA).count() == compaction.read_current(spark, root, SCHEMA).count() == 0
    for batch in range(4):
        compaction.append_batch(rows(spark, range(batch * 5, batch * 5 + 8)), root, SCHEMA, ["key"], batch)
    reader = compaction.read_current(spark, root, SCHEMA)
    assert compaction.merge_small_files(spark, root, SCHEMA, allowed=1) >= 8
    assert keys(reader) == keys(compaction.read_current(spark, root, SCHEMA)) == list(range(23))
    # The last batch runs again after a merge has taken its rows over, and once more with nothing merged since.
    for _ in range(2):
        compaction.append_batch(rows(spark, range(15, 25)), root, SCHEMA, ["key"], 3)
        assert keys(compaction.read_current(spark, root, SCHEMA)) == list(range(25))
    compaction.merge_all(spark, root, SCHEMA)
    report = compaction.storage_report(spark, root, SCHEMA).collect()
    assert sorted((r.day.day, r.deliveries, r.files, r.small_files) for r in report) == [(2, 13, 1, 1), (3, 12, 1, 1)]
    current = {r.path for r in compaction.current_files(spark, root).collect()}
    assert not current & {r.path for r in compaction.replaced_files(spark, root).collect()}


def test_large_files_stay_and_small_ones_are_split_by_size(spark):
    root = new_table(spark)
    for batch in range(6):
        compaction.append_batch(rows(spark, range(batch * 3000, batch * 3000 + 3000)), root, SCHEMA, ["key"], batch)
    small = 10_000
    compaction.merge_all(spark, root, SCHEMA, small)
    report = compaction.storage_report(spark, root, SCHEMA, small).collect()
    assert all(r.small_files <= 1 and r.files > 1 and r.deliveries == 9000 for r in report)
    large = {r.path for r in compaction.current_files(spark, root).filter(F.col("length") >= small).collect()}
    compaction.append_batch(rows(spark, range(18_000, 18_010)), root, SCHEMA, ["key"], 6)
    compaction.merge_all(spark, root, SCHEMA, small)
    assert large <= {r.path for r in compaction.current_files(spark, root).collect()}
