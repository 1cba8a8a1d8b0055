"""Benchmark decontamination: find benchmark passages in documents and the spans to remove.

Every ``window`` consecutive words of a benchmark item form a phrase; a shorter
item is one phrase.  Each task turns its documents into shards of bounded size,
builds an FM-index per shard, searches all phrases in it and merges the places
where they occur into spans.  Documents are neither shuffled nor gathered.

The benchmark is a query set that is held against all documents.  It travels in
blocks of at most ``block_bytes``; each block is broadcast and searched in one
pass, and later passes add to the spans of earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorgrid.llm.fm_index import FMIndex
from sensorgrid.llm.words import SHARD_BYTES, repeat_ranges, shards, split_words
from sensorgrid.sources.workspace import cut_lineage

WINDOW = 13
BLOCK_BYTES = 32 << 20

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
FOUND = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("spans", SPANS),
    T.StructField("items", T.ArrayType(T.StringType())),
]


def benchmark_phrases(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Distinct (phrase, item) rows; a phrase is its words joined by spaces.  Null ids read as empty."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, at = split_words(batch.column(1))
            words, phrases, items = words.to_pylist(), [], []
            for item, start, end in zip(batch.column(0).to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                for first in range(start, max(end - window, start) + 1 if end > start else start):
                    phrases.append(" ".join(words[first : min(first + window, end)]))
                    items.append(item or "")
            yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.string()), pa.array(items, pa.string())], ["phrase", "item"])

    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return items.mapInArrow(cut, "phrase string, item string").distinct()


class PhraseBlock:
    """One block of phrases, numbered by its own vocabulary and grouped by length."""

    def __init__(self, rows: list[tuple[str, str]]):
        by_phrase: dict[str, list[str]] = {}
        for phrase, item in sorted(rows):
            by_phrase.setdefault(phrase, []).append(item)
        names = sorted({item for _, item in rows})
        number = {name: i for i, name in enumerate(names)}
        self.items = np.array(names, dtype=object)
        vocabulary = {word: i + 1 for i, word in enumerate(sorted({w for p in by_phrase for w in p.split(" ")}))}
        self.vocabulary = list(vocabulary)
        by_length: dict[int, list[tuple[list[int], list[int]]]] = {}
        for phrase, items in by_phrase.items():
            words = [vocabulary[w] for w in phrase.split(" ")]
            by_length.setdefault(len(words), []).append((words, [number[i] for i in items]))
        self.groups = []
        for length, found in sorted(by_length.items()):
            ends = np.cumsum([0] + [len(items) for _, items in found])
            self.groups.append((length, np.array([w for w, _ in found]), np.concatenate([i for _, i in found]), ends))
        self.shortest = min(by_length, default=0)


def occurrences(words: pa.Array, at: np.ndarray, block: PhraseBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the block's phrases occur in one shard: first words, lengths, and (document, item) pairs.

    Words outside the vocabulary can't be part of a phrase, so they act as
    separators, and a stretch too short for any phrase is left out of the index.
    """
    none = np.zeros(0, np.int64)
    symbols = pc.index_in(words, value_set=pa.array(block.vocabulary, words.type)).fill_null(-1).to_numpy(zero_copy_only=False) + 1
    known = symbols > 0
    first = known.copy()
    first[1:] &= ~known[:-1]
    heads = at[:-1][at[:-1] < len(symbols)]
    first[heads] = known[heads]
    starts = np.flatnonzero(first)
    if not block.groups or not len(starts):
        return none, none, np.zeros((0, 2), np.int64)
    sizes = np.add.reduceat(known, starts, dtype=np.int64)
    starts, sizes = starts[sizes >= block.shortest], sizes[sizes >= block.shortest]
    if not len(starts):
        return none, none, np.zeros((0, 2), np.int64)
    source = repeat_ranges(starts, sizes + 1)
    text = np.zeros(len(source), np.int64)
    inner = np.ones(len(source), bool)
    inner[np.cumsum(sizes + 1) - 1] = False
    text[inner] = symbols[source[inner]]
    index = FMIndex(text, len(block.vocabulary))
    places, lengths, pairs = [], [], []
    for length, phrases, items, ends in block.groups:
        low, high = index.search(phrases)
        hits = np.flatnonzero(high > low)
        counts = (high - low)[hits]
        where = source[index.locate(repeat_ranges(low[hits], counts))]
        places.append(where)
        lengths.append(np.full(len(where), length))
        document = np.searchsorted(at, where, side="right") - 1
        key = np.unique(document * len(phrases) + np.repeat(hits, counts))
        document, phrase = key // len(phrases), key % len(phrases)
        each = ends[phrase + 1] - ends[phrase]
        pairs.append(np.column_stack([np.repeat(document, each), items[repeat_ranges(ends[phrase], each)]]))
    return np.concatenate(places), np.concatenate(lengths), np.unique(np.concatenate(pairs), axis=0)


def _search_shard(batch: pa.RecordBatch, text_col: str, block: PhraseBlock) -> list[pa.Array]:
    """The FOUND columns for one shard; spans and items of earlier passes are added to."""
    words, at = split_words(batch.column(text_col))
    places, lengths, pairs = occurrences(words, at, block)
    rows, items = pairs[:, 0], block.items[pairs[:, 1]].tolist()
    if "spans" in batch.schema.names:
        spans, earlier = batch.column("spans"), batch.column("items")
        owner = pc.list_parent_indices(spans).to_numpy()
        begin, end = (f.to_numpy() for f in spans.flatten().flatten())
        places, lengths = np.concatenate([places, at[owner] + begin]), np.concatenate([lengths, end - begin])
        both = sorted({*zip(rows.tolist(), items), *zip(pc.list_parent_indices(earlier).to_pylist(), earlier.flatten().to_pylist())})
        rows, items = np.array([row for row, _ in both], np.int64), [item for _, item in both]
    depth = np.bincount(places, minlength=len(words) + 1) - np.bincount(places + lengths, minlength=len(words) + 1)
    hit = np.cumsum(depth)[: len(words)] > 0
    total = np.append(0, np.cumsum(hit))
    edge = np.zeros(len(words) + 1, bool)
    edge[at] = True
    begins = np.flatnonzero(hit & (edge[:-1] | ~np.append(False, hit[:-1])))
    ends = np.flatnonzero(hit & (edge[1:] | ~np.append(hit[1:], False))) + 1
    owner = np.searchsorted(at, begins, side="right") - 1
    span_ends = np.searchsorted(owner, np.arange(len(at)))
    item_ends = np.searchsorted(rows, np.arange(len(at)))
    spans = pa.StructArray.from_arrays([pa.array(begins - at[owner]), pa.array(ends - at[owner])], ["start", "end"])
    return [
        pa.array(np.diff(at)),
        pa.array(total[at[1:]] - total[at[:-1]]),
        pa.ListArray.from_arrays(pa.array(span_ends, pa.int32()), spans),
        pa.ListArray.from_arrays(pa.array(item_ends, pa.int32()), pa.array(items, pa.string())),
    ]


def find_contamination(
    docs: DataFrame,
    phrases: DataFrame,
    text_col: str = "text",
    carry: list[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """The ``carry`` columns of every document (default: all), and what of it the phrases cover.

    ``n_words`` counts its words and ``n_hit`` those inside a phrase; ``spans``
    are the covered stretches as word positions, ready to be cut; ``items`` are
    the benchmark items found.  Null and empty texts have no words.  Repeated
    rows each get their own result.  Columns of ``docs`` named like a result
    are replaced.  Without phrases nothing is hit.
    """
    spark = docs.sparkSession
    results = {f.name for f in FOUND}
    kept = [c for c in (docs.columns if carry is None else carry) if c not in results]
    fields = {f.name: f for f in docs.schema.fields}
    phrases = cut_lineage(phrases, "phrases")
    size = phrases.agg(F.sum(F.octet_length("phrase") + F.octet_length("item") + 16)).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    hidden = "text" if text_col in results else text_col
    while hidden in kept and hidden != text_col:
        hidden += "_"
    extra = [hidden] if hidden not in kept else []  # a carried text is not sent a second time
    found = docs.select(*[F.col(c) for c in kept], *[F.col(text_col).alias(c) for c in extra])
    for number in range(blocks):
        part = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == number)
        block = spark.sparkContext.broadcast(PhraseBlock([tuple(r) for r in part.collect()]))
        names = kept + extra * (number < blocks - 1)

        def search(batches: Iterator[pa.RecordBatch], block=block, names=names) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in shards(batch, hidden, shard_bytes):
                    columns = [shard.column(c) for c in names] + _search_shard(shard, hidden, block.value)
                    yield pa.RecordBatch.from_arrays(columns, names + [f.name for f in FOUND])

        carried = [T.StructField(c, T.StringType() if c in extra else fields[c].dataType) for c in names]
        found = found.mapInArrow(search, T.StructType(carried + FOUND))
    return found


def is_contaminated(share: int = 20) -> F.Column:
    """True where at least one word in ``share`` is covered by benchmark phrases."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))
