"""Near duplicates: classes of documents linked by a Jaccard similarity of word shingles.

1. Every text gets a DartMinHash signature; texts with the same words form one
   node from here on, however many there are.
2. Bands of the signature are bucket keys.  In a bucket the signatures are
   compared in memory, and only a spanning tree over the most similar pairs leaves
   it, so a bucket of n texts gives n edges at most and not n * n.  Whatever may be
   connected in the bucket is so in its tree.  A bucket too large for a task ties
   its texts to the first one instead.
3. Edges whose estimate is beyond doubt count at once.  Where they leave a group of
   likely duplicates in several pieces, the whole texts of the group are compared,
   as far as it takes to know what is connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.llm.dart_minhash import band_keys, mix, signatures
from sensorgrid.llm.jaccard_join import join_regions, texts_of
from sensorgrid.llm.words import repeat_ranges, shards, split_words, text_bytes
from sensorgrid.operators.components import connected_components
from sensorgrid.sources.workspace import cut_lineage

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 28, 8
PART_ROWS = 2000


def shingles(column: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (row, hash, count), and a hash of each text's words.

    A text of fewer words than ``size``, but not none, is one shingle.
    """
    words, at = split_words(column)
    coded = words.dictionary_encode()
    known = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), object), categorize=False)
    hashes = known[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    n_words = np.diff(at)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    rows, starts = np.repeat(np.arange(len(counts)), counts), repeat_ranges(at[:-1], counts)
    ends, found = np.repeat(at[1:], counts), np.zeros(len(starts), np.uint64)
    for step in range(size):
        here = starts + step
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + np.where(here < ends, hashes[np.minimum(here, len(hashes) - 1)], np.uint64(step)))
    place = np.arange(len(words), dtype=np.uint64) - np.repeat(at[:-1], n_words).astype(np.uint64)
    total = np.append(np.uint64(0), np.cumsum(mix(hashes + mix(place)), dtype=np.uint64))
    order = np.lexsort((found, rows))
    rows, found = rows[order], found[order]
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (found[1:] != found[:-1]))) if len(rows) else np.zeros(0, np.int64)
    return rows[first], found[first], np.diff(np.append(first, len(rows))), total[at[1:]] - total[at[:-1]] + n_words.astype(np.uint64)


def _wordless(column: pa.Array) -> np.ndarray:
    """A hash of each text's bytes, to tell texts without words apart."""
    data, at = text_bytes(column)
    place = np.arange(len(data), dtype=np.uint64) - np.repeat(at[:-1], np.diff(at)).astype(np.uint64)
    total = np.append(np.uint64(0), np.cumsum(mix(data + (place << np.uint64(8))), dtype=np.uint64))
    return total[at[1:]] - total[at[:-1]]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, digest, bands, sketch) of each text; the sketch has a byte for each coordinate."""
    for batch in batches:
        for shard in shards(batch, "text"):
            rows, found, counts, digest = shingles(shard.column("text"))
            empty = np.bincount(rows, minlength=shard.num_rows) == 0
            second = np.bincount(rows, minlength=shard.num_rows).astype(np.uint64)
            if empty.any():
                bare = np.flatnonzero(empty)
                digest[bare] = _wordless(shard.column("text").take(pa.array(bare)))
            _, first, where = np.unique(np.column_stack([digest, second]), axis=0, return_index=True, return_inverse=True)
            number = np.full(shard.num_rows, -1)
            number[first] = np.arange(len(first))
            own = number[rows] >= 0  # equal texts are signed once
            signed = signatures(number[rows[own]], found[own], np.ones(int(own.sum())), len(first), BANDS * ROWS)
            bands, sketch = band_keys(signed, BANDS)[where.ravel()], signed.astype(np.uint8)[where.ravel()]
            keys = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.where(empty, 0, BANDS))), pa.int32()), pa.array(bands[~empty].ravel()))
            sketches = pa.FixedSizeBinaryArray.from_buffers(pa.binary(BANDS * ROWS), len(sketch), [None, pa.py_buffer(np.ascontiguousarray(sketch))])
            columns = [shard.column("id"), pa.array(digest.view(np.int64)), pa.array(second.view(np.int64)), keys, sketches.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "n_shingles", "bands", "sketch"])


def agreement(sketches: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Estimated similarity to ``one``, less what equal bytes by chance add."""
    return ((sketches == one).mean(axis=1) - 1 / 256) / (1 - 1 / 256)


def spanning_edges(sketches: np.ndarray, least: float) -> list[tuple[int, int, float]]:
    """Edges of a spanning forest over the most similar pairs."""
    n, edges = len(sketches), []
    nearest, partner, open_ = np.full(n, -1.0), np.zeros(n, int), np.ones(n, bool)
    at = 0
    for _ in range(n - 1):
        open_[at] = False
        alike = agreement(sketches, sketches[at])
        better = open_ & (alike > nearest)
        nearest[better], partner[better] = alike[better], at
        at = int(np.where(open_, nearest, -2).argmax())
        if nearest[at] >= least:
            edges.append((int(partner[at]), at, float(nearest[at])))
    return edges


def _compare(least: float):
    """Edges (a, b, likeness) within runs of equal keys, which may go on in the next batch."""

    def edges_of(ids: np.ndarray, sketches: np.ndarray, cuts: np.ndarray) -> list[tuple[int, int, float]]:
        found, sizes = [], np.diff(cuts)
        pairs = cuts[:-1][sizes == 2]
        alike = ((sketches[pairs] == sketches[pairs + 1]).mean(axis=1) - 1 / 256) / (1 - 1 / 256) if len(pairs) else np.zeros(0)
        close = alike >= least
        found += zip(ids[pairs[close]], ids[pairs[close] + 1], alike[close].tolist())
        for first, last in zip(cuts[:-1][sizes > 2], cuts[1:][sizes > 2]):
            found += [(ids[first + a], ids[first + b], s) for a, b, s in spanning_edges(sketches[first:last], least)]
        return found

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        names = ["a", "b", "likeness"]

        def give(table: pa.Table, cuts: np.ndarray) -> pa.RecordBatch:
            ids = table.column("id").to_numpy()
            sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(ids), BANDS * ROWS)
            found = edges_of(ids, sketches, cuts)
            a, b, alike = zip(*found) if found else ((), (), ())
            low, high = np.minimum(a, b).astype(np.int64), np.maximum(a, b).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(low), pa.array(high), pa.array(alike, pa.float64())], names)

        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            key = table.column("key").to_numpy()
            cuts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(1, int)
            if cuts[-1] > 0:
                yield give(table.slice(0, cuts[-1]), cuts)
            held = table.slice(cuts[-1]).combine_chunks()
        if held is not None and held.num_rows:
            yield give(held, np.array([0, held.num_rows]))

    return compare


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in shards(batch, "text"):
            rows, found, _, _ = shingles(shard.column("text"))
            sizes = np.bincount(rows, minlength=shard.num_rows)
            at = np.append(0, np.cumsum(sizes)).astype(np.int64) * 8
            sets = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(found))])
            yield pa.RecordBatch.from_arrays([shard.column("id"), pa.array(sizes), sets.cast(pa.binary())], ["id", "n", "shingles"])


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY, part_rows: int = PART_ROWS
) -> DataFrame:
    """(id, class_id) of every document; a class is named by its least id.

    Documents are linked if the sets of their five-word shingles have a Jaccard
    similarity of at least ``similarity``, and classes are what links connect.
    Ids are integers.  Null counts as the empty text; texts without words are
    alike only if they are equal.  Repeated rows give one result row each.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = texts.mapInArrow(_sign, "id long, digest long, n_shingles long, bands array<long>, sketch binary")
    signed = cut_lineage(signed, "signatures")
    nodes = cut_lineage(signed.groupBy("digest", "n_shingles").agg(F.min("id").alias("node")), "text-nodes")
    alone = signed.join(nodes.select(F.col("node").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    keyed = alone.select("id", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    members = cut_lineage(keyed.join(shared, "key"), "bucket-members")
    # An estimate this far from the threshold is wrong less than once in a million times.
    doubt = 5 * (similarity * (1 - similarity) / (BANDS * ROWS)) ** 0.5
    small = members.where(F.col("n") <= part_rows).select("key", "id").join(alone.select("id", "sketch"), "id")
    edges = small.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_compare(similarity - doubt), "a long, b long, likeness double")
    tied = members.where((F.col("n") > part_rows) & (F.col("first") != F.col("id"))).select(F.col("first").alias("a"), F.col("id").alias("b"), F.lit(0.0).alias("likeness"))
    edges = cut_lineage(edges.unionByName(tied).groupBy("a", "b").agg(F.max("likeness").alias("likeness")), "likely-edges")
    sure = edges.where(F.col("likeness") >= similarity + doubt).select("a", "b")

    groups = connected_components(edges.select("a", "b")).withColumnRenamed("component", "region")
    pieces = groups.join(connected_components(sure), "node", "left").withColumn("piece", F.coalesce("component", "node"))
    split = pieces.groupBy("region").agg(F.min("piece").alias("low"), F.max("piece").alias("high")).where("low < high")
    open_ = cut_lineage(groups.join(split, "region", "left_semi").select("region", F.col("node").alias("id")), "open-groups")
    sets = cut_lineage(texts_of(texts, open_.select("id")).mapInArrow(_whole_sets, "id long, n long, shingles binary"), "whole-sets")
    classes = connected_components(sure.unionByName(join_regions(open_, sets, similarity)))
    named = nodes.join(classes, "node", "left").select("digest", "n_shingles", F.coalesce("component", "node").alias("class_id"))
    return signed.select("id", "digest", "n_shingles").join(named, ["digest", "n_shingles"]).select(F.col("id").alias(id_col), "class_id")
