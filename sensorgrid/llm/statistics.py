"""Statistics of whole texts that tell prose from junk, computed per Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorgrid.llm.words import shards, split_words, text_bytes

#: Shares of a text's bytes, by the bytes they count.
SHARES = {
    "upper_share": bytes(range(65, 91)),
    "digit_share": bytes(range(48, 58)),
    "space_share": b" \t\r\f\v",
    "stop_share": b".,;:?",
    "mark_share": b"!#$%&*@^~=+<>|\\/_{}[]",
    "non_ascii_share": bytes(range(128, 256)),
}
STATISTICS = [*SHARES, "n_words", "word_length", "distinct_words", "line_length", "distinct_lines"]


def _distinct(coded: pa.DictionaryArray, at: np.ndarray) -> np.ndarray:
    """How many different values each row's stretch holds."""
    rows = np.repeat(np.arange(len(at) - 1), np.diff(at))
    if not len(rows):
        return np.zeros(len(at) - 1)
    key = np.unique(rows * len(coded.dictionary) + coded.indices.to_numpy())
    return np.bincount(key // len(coded.dictionary), minlength=len(at) - 1)


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    cut = data == 10
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    bounds = np.append(starts, len(data)).astype(np.int64)
    lines = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
    return lines, np.searchsorted(starts, offsets)


def statistics_of(column: pa.Array) -> list[np.ndarray]:
    """STATISTICS of each text; all are 0 for an empty one."""
    data, offsets = text_bytes(column)
    size = np.diff(offsets)
    ratio = lambda part, whole: np.divide(part, whole, out=np.zeros(len(whole)), where=whole > 0)
    out = []
    for members in SHARES.values():
        table = np.zeros(256, np.int8)
        table[list(members)] = 1
        total = np.append(0, np.cumsum(table[data], dtype=np.int64))
        out.append(ratio(np.diff(total[offsets]), size))
    words, at = split_words(column)
    n_words = np.diff(at)
    letters = np.frombuffer(words.buffers()[1], np.int64)[at]
    lines, line_at = _lines(data, offsets)
    n_lines = np.diff(line_at)
    out += [n_words.astype(float), ratio(np.diff(letters), n_words), ratio(_distinct(words.dictionary_encode(), at), n_words)]
    return out + [ratio(size, n_lines), ratio(_distinct(lines.dictionary_encode(), line_at), n_lines)]


def text_statistics(docs: DataFrame, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The ``carry`` columns (default: all) with STATISTICS, which replace columns of that name."""
    kept = [c for c in (docs.columns if carry is None else carry) if c not in STATISTICS]
    known = {f.name: f.dataType for f in docs.schema.fields}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (shard for whole in batches for shard in shards(whole, "__text")):
            values = statistics_of(batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(kept))] + [pa.array(v, pa.float64()) for v in values], kept + STATISTICS)

    shape = T.StructType([T.StructField(c, known[c]) for c in kept] + [T.StructField(c, T.DoubleType()) for c in STATISTICS])
    return docs.select(*kept, F.col(text_col).alias("__text")).mapInArrow(measure, shape)
