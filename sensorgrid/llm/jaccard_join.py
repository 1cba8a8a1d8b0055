"""An exact join of similar texts in the metric space of Jaccard distances between their word shingles.

1. Shingles are ordered from rare to common.  Two linked sets must share one of
   their first few, so texts that share one form a region around a pivot, the
   text with the least id; all other pairs are at a distance that rules out a link.
2. In a region, distances to some pivots are computed and each text belongs to the
   cell of its nearest pivot.  By the triangle inequality, a text can only have links
   into those cells whose pivot is at most twice the longest link farther away than
   its nearest one, so it visits these cells too.  Cells are joined in the same way.
3. Regions too large for a task are cut into such cells by a job of their own,
   in parts of bounded size, before tasks join the cells.

A region whose texts are already connected is finished, so a group of copies costs
a few distances each and not one per pair.  Nothing is estimated: every text that a
link reaches is in the right component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorgrid.llm.dart_minhash import mix
from sensorgrid.llm.marks import with_marks
from sensorgrid.llm.words import NOT_SPACE, repeat_ranges, shards, split_words
from sensorgrid.operators.components import connected_components
from sensorgrid.sources.workspace import cut_lineage

SHINGLE = 5
SIMILARITY = 0.8
#: Counters of the rarity table, whatever the size of the corpus; more of them tell common shingles apart better.
COUNTERS, BLOCKS = 1 << 21, 64
#: What a task joins at once.
PART_ROWS, PART_SHINGLES = 1000, 1 << 20
PIVOTS = 8
#: Up to so many texts with a common shingle are counted as pairs, so that chance meetings can be told before sets are fetched.
FEW = 12


def shingle_hashes(column: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every shingle, repeats included, and the offsets of the texts in them."""
    words, at = split_words(column, NOT_SPACE)
    n_words = np.diff(at)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    offsets = np.append(0, np.cumsum(counts))
    if not len(words):
        return np.zeros(0, np.uint64), offsets
    coded = words.dictionary_encode()
    known = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), object), categorize=False)
    hashes = np.append(known[coded.indices.to_numpy()], np.zeros(size, np.uint64))
    starts = repeat_ranges(at[:-1], counts)
    found = np.zeros(len(hashes) - size, np.uint64)
    for step in range(size):
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + hashes[step : step + len(found)])
    found = found[starts]
    short = np.flatnonzero((n_words > 0) & (n_words < size))  # these texts are one shingle each
    one = n_words[short].astype(np.uint64)
    for step in range(size - 1):
        live = n_words[short] > step
        one[live] = mix(one[live] * np.uint64(0x9E3779B97F4A7C15) + hashes[at[short[live]] + step])
    found[offsets[short]] = one
    return found, offsets


def _rarity(texts: DataFrame) -> np.ndarray:
    """For each of the counters a rank from 0 (rare) to 255 that grows with the logarithm of its shingles."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for shard in shards(batch, "text"):
                total += np.bincount((shingle_hashes(shard.column("text"))[0] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        pieces = np.minimum(total, 0xFFFF).astype("<u2").reshape(BLOCKS, -1)
        used = np.flatnonzero(pieces.any(axis=1))
        yield pa.RecordBatch.from_pydict({"block": pa.array(used), "counts": pa.array([pieces[b].tobytes() for b in used], pa.binary())})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(COUNTERS // BLOCKS, np.int64)
        for counts in rows["counts"]:
            total += np.frombuffer(counts, "<u2")
        ranks = np.minimum(np.ceil(8 * np.log2(1 + total)), 255).astype(np.uint8)
        return pd.DataFrame({"block": rows["block"][:1], "ranks": [ranks.tobytes()]})

    counted = texts.mapInArrow(count, "block long, counts binary").groupBy("block").applyInPandas(add, "block long, ranks binary")
    table = np.zeros((BLOCKS, COUNTERS // BLOCKS), np.uint8)
    for row in counted.collect():  # one byte a counter
        table[row.block] = np.frombuffer(row.ranks, np.uint8)
    return table.ravel()


def shingle_sets(column: pa.Array, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, rare ones first, and the offsets of the texts in them.

    A shingle is a number: its rank, then 56 bits of its hash.
    """
    hashes, offsets = shingle_hashes(column)
    values = ranks[(hashes % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64) << np.uint64(56) | hashes >> np.uint64(8)
    for first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[first:last].sort()
    fresh = np.append(True, values[1:] != values[:-1])[: len(values)]
    fresh[offsets[:-1][np.diff(offsets) > 0]] = True
    return values[fresh], np.append(0, np.cumsum(fresh))[offsets]


def _describe(ranks: Callable[[], np.ndarray], similarity: float):
    """(id, n_shingles, digests of the set, the shingles of which linked sets share one) of each text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in shards(batch, "text"):
                values, at = shingle_sets(shard.column("text"), ranks())
                sizes = np.diff(at)
                totals = [np.append(np.uint64(0), np.cumsum(mix(values + salt), dtype=np.uint64)) for salt in (np.uint64(0), np.uint64(1))]
                one, two = ((t[at[1:]] - t[at[:-1]]).view(np.int64) for t in totals)
                leading = np.where(sizes > 0, sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1, 0)
                keys = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(leading)), pa.int32()), pa.array(values[repeat_ranges(at[:-1], leading)].view(np.int64)))
                yield pa.RecordBatch.from_arrays([shard.column("id"), *map(pa.array, (sizes, one, two)), keys], ["id", "n_shingles", "one", "two", "keys"])

    return describe


def _whole_sets(ranks: Callable[[], np.ndarray]):
    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in shards(batch, "text"):
                values, at = shingle_sets(shard.column("text"), ranks())
                sets = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64) * 8), pa.py_buffer(values)])
                yield pa.RecordBatch.from_arrays([shard.column("id"), pa.array(np.diff(at)), sets.cast(pa.binary())], ["id", "n", "shingles"])

    return give


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Who meets whom among rows sorted by (key, id) that share a key.

    A key of few rows gives its pairs (region, id) with the number of such keys and
    the most shingles that are left to both from one on.  Any other gives (region, id)
    without these, where the region is named by the key's first id.
    """
    last_key, pivot = None, 0
    for batch in batches:
        key, ids, size, left = (batch.column(c).to_numpy() for c in ("key", "id", "n", "left"))
        if not len(key):
            continue
        run = np.cumsum(np.append(True, key[1:] != key[:-1]))
        few = (np.bincount(run)[run] <= FEW) & (run != run[0]) & (run != run[-1])  # those at the edges may go on
        ones = [np.flatnonzero((run[step:] == run[:-step]) & few[step:]) for step in range(1, min(FEW, len(key)))]
        one = np.concatenate([*ones, np.zeros(0, np.int64)])
        two = one + np.repeat(np.arange(1, len(ones) + 1), [len(o) for o in ones])
        pairs = pd.DataFrame({"region": ids[one], "id": ids[two], "n_region": size[one], "n": size[two], "shared": 1, "left": np.minimum(left[one], left[two])})
        pairs = pairs.groupby(["region", "id", "n_region", "n"], as_index=False).agg({"shared": "sum", "left": "max"})

        key, ids = key[~few], ids[~few]
        first = np.maximum.accumulate(np.where(np.append(key[0] != last_key, key[1:] != key[:-1]), np.arange(len(key)), -1))
        pivots = np.where(first >= 0, ids[first], pivot)
        last_key, pivot = key[-1], pivots[-1]
        found = pd.DataFrame({"region": pivots, "id": ids})[pivots != ids].drop_duplicates()
        yield pa.RecordBatch.from_pandas(pd.concat([pairs, found]).astype({c: "Int64" for c in pairs}), pa.schema([(c, pa.int64()) for c in pairs]), False)


def _possible(similarity: float) -> Column:
    """Whether a pair that only meets at keys of few rows shares enough of them for a link.

    A link needs a number of common shingles.  From the first one on, as many must be
    left to both; and those that aren't among the first shingles of one set are too few.
    """
    needed = F.ceil(F.lit(similarity / (1 + similarity)) * (F.col("n_region") + F.col("n")) - 1e-9)
    later = F.ceil(F.lit(similarity) * F.greatest("n_region", "n") - 1e-9) - 1
    return F.col("shared").isNull() | ((F.col("left") >= needed) & (F.col("shared") >= needed - later))


class Region:
    """Sets of one region, held as numbers from 0 on."""

    def __init__(self, sets: list[bytes], similarity: float):
        self.sizes = np.array([len(s) // 8 for s in sets])
        self.at = np.append(0, np.cumsum(self.sizes))
        values, codes = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
        self.codes, self.marked, self.similarity = codes, np.zeros(len(values), bool), similarity

    def likeness(self, pivots: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Jaccard similarities, a row per pivot."""
        sizes = self.sizes[members]
        codes = self.codes[repeat_ranges(self.at[members], sizes)]
        starts = np.append(0, np.cumsum(sizes)[:-1])
        out = np.empty((len(pivots), len(members)))
        for row, pivot in enumerate(pivots):
            own = self.codes[self.at[pivot] : self.at[pivot + 1]]
            self.marked[own] = True
            shared = np.add.reduceat(self.marked[codes], starts, dtype=np.int64)
            self.marked[own] = False
            out[row] = shared / (sizes + len(own) - shared)
        return out

    def visits(self, likeness: np.ndarray) -> np.ndarray:
        """Which cells each member must enter, home included; a row per pivot."""
        return likeness >= likeness.max(axis=0) - 2 * (1 - self.similarity) - 1e-9

    def links(self) -> list[tuple[int, int]]:
        """Links that connect whatever is connected in the region."""
        label, found, open_ = np.arange(len(self.sizes)), [], [np.arange(len(self.sizes))]
        while open_:
            members = open_.pop()
            if (label[members] == label[members[0]]).all():
                continue
            pivots = members[:PIVOTS]
            likeness = self.likeness(pivots, members)
            for pivot, alike in zip(pivots, likeness >= self.similarity - 1e-12):
                for other in members[alike & (label[members] != label[pivot])]:
                    if label[other] != label[pivot]:
                        found.append((int(pivot), int(other)))
                        label[label == label[other]] = label[pivot]
            rest, likeness = members[PIVOTS:], likeness[:, PIVOTS:]
            if len(rest) > 1:
                cells = self.visits(likeness)
                # Where nearly all members enter all cells, cutting the region gains nothing.
                open_ += [rest[cell] for cell in cells if cell.any()] if cells.sum() <= 1.5 * len(rest) else [rest]
        return found


def _grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Runs of rows with equal ``keys``, which may go on in the next batch."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        rows = batch.to_pandas()
        if not len(rows):
            continue
        values = rows[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if held and (held[-1][keys].to_numpy()[-1] != values[0]).any():
            yield pd.concat(held)
            held = []
        bounds = [0, *cuts.tolist(), len(rows)]
        for first, last in zip(bounds[:-1], bounds[1:]):
            held.append(rows.iloc[first:last])
            if last < len(rows):
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
    if held:
        yield pd.concat(held)


def _pairs(ids: np.ndarray, found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([int(ids[p[side]]) for p in found], pa.int64()) for side in (0, 1)], ["a", "b"])


def _join_regions(similarity: float):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _grouped(batches, ["region", "cell"]):
            yield _pairs(rows["id"].to_numpy(), Region(list(rows["shingles"]), similarity).links())

    return join


def _measure(similarity: float):
    """The cells that each member of a part enters, and the pivots that it is linked to."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _grouped(batches, ["region", "cell", "part"]):
            region, ids = Region(list(rows["shingles"]), similarity), rows["id"].to_numpy()
            n = int(rows["is_pivot"].sum())  # pivots come first
            members = np.arange(n, len(rows))
            if not len(members):
                continue
            likeness = region.likeness(np.arange(n), members)
            cells, linked = region.visits(likeness), likeness >= similarity - 1e-12
            lists = lambda table, values: [values[column].tolist() for column in table.T]
            columns = [pa.array(np.full(len(members), rows[c].iloc[0])) for c in ("region", "cell")]
            columns += [pa.array(ids[members]), pa.array(lists(cells, np.arange(n)), pa.list_(pa.int64())), pa.array(lists(linked, ids[:n]), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["region", "cell", "id", "cells", "linked"])

    return measure


def _with_parts(members: DataFrame) -> DataFrame:
    """Members (region, cell, id, n) with the number of ``parts`` of bounded size that their cell needs."""
    sizes = members.groupBy("region", "cell").agg(F.count("*").alias("rows"), F.sum("n").alias("shingles"))
    parts = F.ceil(F.greatest(F.col("rows") / PART_ROWS, F.col("shingles") / PART_SHINGLES))
    return members.join(sizes.select("region", "cell", parts.alias("parts")), ["region", "cell"])


def _cut_large(members: DataFrame, sets: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Cells that fit in a task, and links found on the way, from cells that don't."""
    links, small = members.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0), []
    while not members.isEmpty():
        deal = lambda n: F.pmod(F.xxhash64("id", "cell"), n)
        pivots = members.groupBy("region", "cell", "parts", deal(F.lit(PIVOTS)).alias("turn")).agg(F.min("id").alias("id")).drop("turn")
        pivots = cut_lineage(pivots, "pivots")
        rest = members.join(pivots.select("region", "cell", "id"), ["region", "cell", "id"], "left_anti")
        dealt = rest.select("region", "cell", deal(F.col("parts")).alias("part"), "id", F.lit(False).alias("is_pivot"))
        copies = pivots.select("region", "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "id", F.lit(True).alias("is_pivot"))
        rows = dealt.unionByName(copies).join(sets.drop("n"), "id").repartition("region", "cell", "part")
        rows = rows.sortWithinPartitions("region", "cell", "part", F.col("is_pivot").desc(), "id")
        met = rows.mapInArrow(_measure(similarity), "region long, cell long, id long, cells array<long>, linked array<long>")
        met = cut_lineage(met, "measured")
        # Pivots meet each other as a small region of their own.
        among = pivots.select("region", "cell", "id").join(sets, "id").repartition("region", "cell").sortWithinPartitions("region", "cell")
        links = links.unionByName(met.select(F.explode("linked").alias("a"), F.col("id").alias("b"))).unionByName(among.mapInArrow(_join_regions(similarity), "a long, b long"))
        links = cut_lineage(links, "links")

        named = met.join(connected_components(links).withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
        spread = named.groupBy("region", "cell").agg((F.sum(F.size("cells")) <= 1.5 * F.count("*")).alias("cut"))
        cells = named.join(spread, ["region", "cell"]).join(sets.select("id", "n"), "id")
        # A cell that can't be cut is joined part by part, each with each.
        cut = cells.where("cut").select("region", F.explode("cells").alias("pivot"), "cell", "id", "n", "component")
        cut = cut.select("region", F.xxhash64("cell", "pivot").alias("cell"), "id", "n", "component")
        whole = _with_parts(cells.where("NOT cut").select("region", "cell", "id", "n", "component"))
        part, halves = deal(2 * F.col("parts")), F.sequence(F.lit(0).cast("long"), 2 * F.col("parts") - 1)
        pairs = whole.withColumn("part", part).withColumn("other", F.explode(halves)).where("parts > 1 OR other = 0")
        block = F.when(F.col("parts") > 1, F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other"))).otherwise(F.col("cell"))
        pairs = pairs.select("region", block.alias("cell"), "id", "n", "component")

        def several(rows: DataFrame) -> DataFrame:
            """Cells that still hold more than one component."""
            left = rows.groupBy("region", "cell").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
            return rows.join(left.select("region", "cell"), ["region", "cell"], "left_semi").drop("component")

        next_ = cut_lineage(_with_parts(several(cut)), "cells")
        small += [next_.where("parts = 1").select("region", "cell", "id"), cut_lineage(several(pairs).select("region", "cell", "id"), "cells")]
        members = next_.where("parts > 1")
    done = small[0] if small else members.select("region", "cell", "id")
    for more in small[1:]:
        done = done.unionByName(more)
    return done, links


def join_regions(seen: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect whatever is connected among the members of each region.

    ``seen`` has (region, id) and ``sets`` (id, n, shingles): n distinct 64-bit numbers.
    """
    members = cut_lineage(_with_parts(seen.withColumn("cell", F.lit(0).cast("long")).join(sets.select("id", "n"), "id")), "region-members")
    cells, links = _cut_large(members.where("parts > 1"), sets, similarity)
    cells = members.where("parts = 1").select("region", "cell", "id").unionByName(cells)
    rows = cells.join(sets.select("id", "shingles"), "id").repartition("region", "cell").sortWithinPartitions("region", "cell", "id")
    return links.unionByName(rows.mapInArrow(_join_regions(similarity), "a long, b long"))


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """One row (id, text) for each of ``ids``; texts that are surely none of them aren't moved."""
    likely = with_marks(texts, F.xxhash64("id"), ids.select(F.xxhash64("id")), "likely").where("likely").drop("likely")
    return likely.join(ids, "id", "left_semi").dropDuplicates(["id"])


def similar_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(id, n_shingles, component_id) of every document; a component is named by its least id.

    Documents are linked if the sets of their five-word shingles have a Jaccard
    similarity of at least ``similarity`` (more than 0.5).  Words are what stands
    between white space, with A-Z lower-cased; fewer than five are one shingle.
    Documents without words, or null, are linked with nothing.  Ids are integers
    that name one text each.  Repeated rows give one result row each.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    table = docs.sparkSession.sparkContext.broadcast(_rarity(texts))
    ranks = lambda: table.value
    described = texts.mapInArrow(_describe(ranks, similarity), "id long, n_shingles long, one long, two long, keys array<long>")
    described = cut_lineage(described, "shingle-sets")
    same = ["one", "two", "n_shingles"]
    nodes = cut_lineage(described.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("node")), "distinct-sets")

    alone = described.select("id", "n_shingles", "keys").join(nodes.select(F.col("node").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    keyed = alone.select("id", F.col("n_shingles").cast("int").alias("n"), F.posexplode("keys").alias("place", "key"))
    keyed = keyed.select("key", "id", "n", (F.col("n") - F.col("place")).alias("left")).repartition("key").sortWithinPartitions("key", "id")
    met = keyed.mapInArrow(_meet, "region long, id long, n_region long, n long, shared long, left long")
    met = met.groupBy("region", "id", "n_region", "n").agg(F.sum("shared").alias("shared"), F.max("left").alias("left"))
    seen = cut_lineage(met.where(_possible(similarity)).select("region", "id").distinct(), "regions")
    seen = seen.unionByName(seen.select("region", F.col("region").alias("id")).distinct())

    needed = cut_lineage(seen.select("id").distinct(), "region-ids")
    sets = cut_lineage(texts_of(texts, needed).mapInArrow(_whole_sets(ranks), "id long, n long, shingles binary"), "whole-sets")
    links = join_regions(seen, sets, similarity)
    named = nodes.join(connected_components(links), "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return described.select("id", *same).join(named, same, "left").select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
