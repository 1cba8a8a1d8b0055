"""Words of whole texts as flat Arrow and NumPy arrays.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters; A-Z
are lower-cased.  Everything here works on the byte buffer of a whole column
at once, so the cost per byte is a handful of array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text that a task works on at once; its arrays take about 30 times as much.
SHARD_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[ord("0") : ord("9") + 1] = True
_IN_WORD[ord("A") : ord("Z") + 1] = True
_IN_WORD[ord("a") : ord("z") + 1] = True
_IN_WORD[128:] = True
#: For words that are anything between white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (null: empty) and the offsets of its rows in them."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, in_word: np.ndarray = _IN_WORD) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column in order, and the offsets of its rows in them.

    ``in_word`` tells for each byte value whether it belongs to a word.
    """
    data, offsets = text_bytes(column)
    inside = in_word[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    starts[firsts] = inside[firsts]
    letters = _LOWER[data[inside]]
    word_starts = np.flatnonzero(starts[inside])
    bounds = np.append(word_starts, len(letters)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(word_starts), pa.py_buffer(bounds), pa.py_buffer(letters))
    at = np.searchsorted(np.flatnonzero(starts), offsets)
    return words, at


def repeat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each pair, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def shards(batch: pa.RecordBatch, text_col: str, shard_bytes: int = SHARD_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``shard_bytes`` of text each; one longer document stands alone."""
    _, ends = text_bytes(batch.column(text_col))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + shard_bytes, side="right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop
