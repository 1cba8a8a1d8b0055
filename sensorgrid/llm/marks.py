"""A bit table that tells which rows may belong to a set, small enough for every task.

It lets a scan settle most rows on the spot, so that only the rest, and not the
texts of a whole corpus, must move to be joined with the set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def with_marks(rows: DataFrame, key: Column, members: DataFrame, name: str, bits: int = BITS) -> DataFrame:
    """``rows`` with a boolean ``name``: false where ``key`` is surely none of ``members`` (one column of hashes).

    The table has ``bits`` / 64 rows at most, whatever the number of members.
    """
    bit = lambda value: F.pmod(value, F.lit(bits))
    hashes = members.select(bit(F.col(members.columns[0])).alias("bit"))
    table = hashes.groupBy(F.shiftright("bit", 6).alias("__word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("__marks"))
    placed = rows.withColumn("__bit", bit(key)).withColumn("__word", F.shiftright("__bit", 6))
    marked = placed.join(F.broadcast(table), "__word", "left")
    found = F.coalesce(F.getbit("__marks", F.col("__bit").bitwiseAND(63).cast("int")) == 1, F.lit(False))
    return marked.select(*[F.col(c) for c in rows.columns if c != name], found.alias(name))


def without(rows: DataFrame, id_col: str, dropped: DataFrame, bits: int = BITS) -> DataFrame:
    """``rows`` but for those whose id is in ``dropped`` (one column of ids); only likely ones are joined."""
    ids = dropped.select(F.col(dropped.columns[0]).alias("__id"))
    marked = with_marks(rows, F.xxhash64(id_col), ids.select(F.xxhash64("__id")), "__maybe", bits)
    rest = marked.where("__maybe").join(ids, F.col(id_col) == F.col("__id"), "left_anti")
    return marked.where("NOT __maybe").unionByName(rest).select(*rows.columns)
