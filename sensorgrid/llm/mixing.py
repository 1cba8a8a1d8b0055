"""Mix the sources of a corpus to target weights by balanced sampling.

Each source gets a target size.  A document is taken ``target / source size``
times: the whole part of that number is certain, the fraction is an inclusion
probability.  The cube method settles the fractions: it keeps moving them along
directions that change neither the words nor the number of documents a source
is expected to give, until nearly all are 0 or 1.

The moves run in blocks of bounded size.  Each block leaves at most two open
documents; those meet in new blocks until a source has one block left, whose
last open documents are rounded so that the total comes nearest (the landing).
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sensorgrid.llm.marks import with_marks
from sensorgrid.sources.workspace import cut_lineage

MOST = 3.0
BLOCK_ROWS = 1000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def numbered_sources(sizes: DataFrame) -> DataFrame:
    """``sizes`` (source, source_size) with ``place``: 0 for the least source by code point, null last.

    The order is built from sorted partitions and their row counts, so sources
    may be as many as documents.
    """
    ordered = sizes.repartitionByRange(F.asc_nulls_last("source")).withColumn("part", F.spark_partition_id())
    ordered = cut_lineage(ordered, "sources")
    parts = ordered.groupBy("part").agg(F.count("*").alias("n"))
    before = parts.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))
    within = F.row_number().over(W.partitionBy("part").orderBy(F.asc_nulls_last("source"))) - 1
    return ordered.withColumn("within", within).join(before, "part").select("source", "source_size", (F.col("before") + F.col("within")).alias("place"))


def source_targets(sizes: DataFrame, weight: Column, most: float = MOST) -> DataFrame:
    """``sizes`` with ``target``: shares by ``weight`` of the total size, none above ``most`` times its source.

    What a capped source can't take goes to the others by weight, again and
    again until none is above.  Every round caps at least one more source.
    """
    sizes = cut_lineage(sizes.withColumn("weight", weight.cast("double")), "source-weights")
    level = 0.0
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    above = F.lit(False)
    while True:
        row = sizes.agg(
            F.sum(F.when(above, F.col("source_size"))).alias("capped"), F.sum(F.when(~above, F.col("weight"))).alias("open")
        ).first()
        rest = (total - most * (row.capped or 0)) / row.open if row.open else level
        if rest <= level:
            break
        level = rest
        above = F.col("weight") * level > F.col("source_size") * most
    return sizes.withColumn("target", F.least(F.col("weight") * level, F.col("source_size") * most)).drop("weight")


def move_fractions(chance: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The flight of the cube method: at most two of the chances stay strictly between 0 and 1.

    Three open documents always have a direction that keeps both their expected
    words and their expected number; a random step along it settles one of them.
    """
    chance, open_ = chance.astype(float).tolist(), []
    sizes, draws = sizes.tolist(), iter(rng.random(len(chance) + 1).tolist())
    for new in range(len(chance)):
        if not 0 < chance[new] < 1:
            continue
        open_.append(new)
        if len(open_) < 3:
            continue
        a, b, c = open_
        move = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
        if move == (0, 0, 0):
            move = (1, -1, 0)
        up = min((1 - chance[i]) / m if m > 0 else chance[i] / -m for i, m in zip(open_, move) if m)
        down = min(chance[i] / m if m > 0 else (1 - chance[i]) / -m for i, m in zip(open_, move) if m)
        step = up if next(draws) * (up + down) < down else -down
        for i, m in zip(open_, move):
            chance[i] += step * m
            if min(chance[i], 1 - chance[i]) < 1e-9:
                chance[i] = float(round(chance[i]))
        open_ = [i for i in open_ if 0 < chance[i] < 1]
    return np.array(chance)


def land(chance: np.ndarray, sizes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Round the last open chances, then swap single documents in or out while that brings
    the words taken nearer to those expected ``before`` the flight.  Sure ones stay."""
    taken = np.round(chance)
    missing = float(before @ sizes - taken @ sizes)
    while True:
        left = np.abs(missing - np.where(taken > 0, -sizes, sizes))
        left[(before == 0) | (before == 1)] = np.inf
        if not len(left) or left.min() >= abs(missing) - 1e-6:
            return taken
        best = int(left.argmin())
        missing += sizes[best] if taken[best] else -sizes[best]
        taken[best] = 1 - taken[best]


def _settle_block(last: bool, level: int, seed: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """One block's moves, largest documents first, so that small ones are left open."""

    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "id"], ascending=[False, True], kind="stable").drop(columns="block")
        rng = np.random.default_rng(zlib.crc32(repr((key[0], int(key[1]), level, seed)).encode()))
        sizes = rows["size"].to_numpy()
        before = rows["chance"].to_numpy()
        chance = move_fractions(before, sizes, rng)
        rows["chance"] = land(chance, sizes, before) if last else chance
        return rows

    return settle


def sample_balanced(units: DataFrame, stratum: str = "source", block_rows: int = BLOCK_ROWS, seed: int = 0) -> DataFrame:
    """``units`` (id, stratum, size, chance) with ``chance`` settled to 0 or 1, balanced within each stratum.

    The result depends on the rows and the seed alone, not on partitions.
    """
    schema = units.schema
    settled: list[DataFrame] = []
    counts = units.groupBy(stratum).agg(F.count("*").alias("rows"))
    largest = counts.agg(F.max("rows")).first()[0] or 0
    level = 0
    while largest:
        last = largest <= block_rows
        blocks = F.ceil(F.col("rows") / block_rows)
        spread = F.pmod(F.xxhash64("id", "size", F.lit(seed + level)), blocks).alias("block")
        marked = units.join(counts.withColumnRenamed(stratum, "_s"), F.col(stratum).eqNullSafe(F.col("_s"))).select(*units.columns, spread)

        moved = cut_lineage(marked.groupBy(stratum, "block").applyInPandas(_settle_block(last, level, seed), schema), "moved")
        done = F.col("chance").isin(0.0, 1.0)
        settled.append(moved.where(done))
        units = moved.where(~done)
        counts = units.groupBy(stratum).agg(F.count("*").alias("rows"))
        largest = 0 if last else counts.agg(F.max("rows")).first()[0] or 0
        level += 1
    out = settled[0] if settled else units
    for more in settled[1:]:
        out = out.unionByName(more)
    return out


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", most: int = int(MOST), weights: int = 3, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document: (id, source, size, source_size, target, copies, n_rows).

    Sources in code point order, null last, weigh 1 to ``weights`` in turn and
    share the size of the corpus; none is taken more than ``most`` times.  Rows
    equal in id, source and size share one fate and one result row, whose
    ``n_rows`` counts them.  Texts without words are as likely as others.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("words"))
    rows = cut_lineage(rows.groupBy("id", "source", "words").agg(F.count("*").alias("n_rows")), "mix-units")
    sizes = rows.groupBy("source").agg(F.sum(F.col("words") * F.col("n_rows")).alias("source_size"))
    sources = cut_lineage(source_targets(numbered_sources(sizes), 1 + F.col("place") % weights, most), "source-targets")
    sources = sources.select(F.col("source").alias("_source"), "source_size", "target")
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    units = rows.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn("rate", rate)
    units = units.withColumns({"size": F.col("words") * F.col("n_rows"), "sure": F.floor("rate"), "chance": F.col("rate") - F.floor("rate")})
    taken = sample_balanced(units.select("id", "source", "size", "chance", "words", "n_rows", "source_size", "target", "sure"), seed=seed)
    return taken.select(
        F.col("id").alias(id_col),
        F.col("source").alias(source_col),
        F.col("words").alias("size"),
        "source_size",
        "target",
        (F.col("sure") + F.col("chance")).cast("long").alias("copies"),
        "n_rows",
    )


def take_mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", **options: int) -> DataFrame:
    """The documents of the mix: each row as often as ``mix_sources`` takes it, with its own columns.

    Most documents of a source are taken equally often, so only the others are
    joined with what was decided for them.
    """
    taken = cut_lineage(mix_sources(docs, id_col, source_col, text_col, **options), "mix")
    taken = taken.toDF("__id", "__source", "__size", "__source_size", "__target", "__copies", "__rows")
    usual = taken.groupBy("__source").agg(F.mode("__copies", True).alias("__usual"))
    usual = cut_lineage(usual, "usual-copies")
    others = taken.join(usual.withColumnRenamed("__source", "__s"), F.col("__source").eqNullSafe(F.col("__s"))).where("__copies != __usual")
    others = cut_lineage(others.select("__id", "__source", "__size", "__copies"), "unusual-copies")

    same_source = F.col(source_col).eqNullSafe(F.col("__source"))
    marked = with_marks(docs, F.xxhash64(id_col), others.select(F.xxhash64("__id")), "__maybe").join(usual, same_source).drop("__source")
    same = F.col(id_col).eqNullSafe(F.col("__id")) & same_source & (word_count(F.col(text_col)) == F.col("__size"))
    settled = marked.where("NOT __maybe").select(*docs.columns, F.col("__usual").alias("__copies"))
    joined = marked.where("__maybe").join(others, same, "left").select(*docs.columns, F.coalesce("__copies", "__usual").alias("__copies"))
    rows = settled.unionByName(joined).where("__copies > 0")
    return rows.select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), "__copies")).alias("__copy")).drop("__copy")
