"""Token ids of documents in length-delimited binary record files.

A file is a row of frames: the payload's length (8 bytes), a masked CRC-32C of
those bytes, the payload, and a masked CRC-32C of it, all little-endian.  The
payload is one byte with the width of an id (2 or 4) and then the ids.

An index table, written beside the files, has a row per document with its file,
offset and length, so readers can fetch records in any order.  Files carry a
random name part: if a task runs twice, only the files of the run that ended
well are in the index.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import AddedToken, Tokenizer

from sensorgrid.llm.checksums import masked_crc32c
from sensorgrid.llm.words import repeat_ranges, shards, text_bytes

END_ID = 0
FILE_BYTES = 256 << 20
READ_BYTES = 4 << 20
FRAME_BYTES = 16
MOST_PIECES = 300_000
#: Texts given to the tokenizer at once; what it returns takes about a kilobyte a word until it is reduced to ids.
ENCODED_AT_ONCE = 8192
#: Pieces that the tokenizer gets as one text.
JOINED_AT_ONCE = 512
#: Text whose new pieces are looked up and encoded together; a lookup first goes through all known pieces.
LEARNT_BYTES = 4 << 20

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z")) & (_BYTES < 128)
_VISIBLE = (_BYTES > 32) & (_BYTES < 127)
_PUNCTUATION = _VISIBLE & ~_LETTER & ~((_BYTES >= ord("0")) & (_BYTES <= ord("9")))
#: First bytes of characters that are surely no white space; some characters under C2 and E1 to E3 are.
_SOLID = _VISIBLE | ((_BYTES >= 0xC3) & ~np.isin(_BYTES, [0xE1, 0xE2, 0xE3]))


def split_pieces(column: pa.Array, whole: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """Texts cut where a byte-level tokenizer always cuts too, and the offsets of rows in the pieces.

    That is before a space that leads a word, between an ASCII letter and a
    punctuation mark, and on both sides of a single line break.  Rows in ``whole`` stay whole.
    """
    data, offsets = text_bytes(column)
    data = np.ascontiguousarray(data)
    cut = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    cut[:-2] |= (before == 32) & _SOLID[after]
    cut[1:-1] |= _LETTER[before] & _PUNCTUATION[after]
    breaks = np.flatnonzero(data[1:-1] == 10) + 1
    breaks = breaks[_VISIBLE[data[breaks - 1]] & _SOLID[data[breaks + 1]]]
    cut[breaks] = cut[breaks + 1] = True
    for row in whole if whole is not None else ():
        cut[offsets[row] : offsets[row + 1]] = False
    cut[offsets] = True
    cut[-1] = False
    starts = np.flatnonzero(cut)
    bounds = np.append(starts, len(data)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data)), np.searchsorted(starts, offsets)


def _separates(token: AddedToken) -> bool:
    """Whether the token's name, put between two texts without it, is always found there and changes neither."""
    name = token.content
    overlaps = any(name.endswith(name[:size]) for size in range(1, len(name)))
    return not (token.normalized or token.single_word or token.lstrip or token.rstrip or overlaps)


class TextEncoder:
    """Whole texts to ids, as the tokenizer gives them: the name of a special token in a text is that token."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        added = self.tokenizer.get_added_tokens_decoder()
        self.names = [token.content for token in added.values()]
        joins = len(added) == 1 and self.tokenizer.truncation is None
        self.separator = next((number for number, token in added.items() if joins and _separates(token)), None)
        splitter = self.tokenizer.pre_tokenizer
        by_word = splitter is not None and "ByteLevel(add_prefix_space=False" in repr(splitter) and "use_regex=True" in repr(splitter)
        self._forget()
        self.by_piece = by_word and self.tokenizer.normalizer is None and self.tokenizer.post_processor is None

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts with END_ID after each, and the offsets of the texts in them."""
        return next(self.encode_each([column]))

    def encode_each(self, columns: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The same for each column.

        Where the tokenizer cuts words apart, pieces that come again aren't encoded again.
        """
        if self.by_piece:
            coded = [self._pieces(column) for column in columns]
            numbers = self._learn(pa.concat_arrays([pieces.dictionary for pieces, _ in coded]))
            first = 0
            for pieces, at in coded:
                yield self._joined(numbers[first:][pieces.indices.to_numpy()], at)
                first += len(pieces.dictionary)
        else:
            for column in columns:
                self._forget()
                self._encode(column.fill_null("").to_pylist())
                yield self._joined(np.arange(1, len(column) + 1), np.arange(len(column) + 1))

    def _pieces(self, column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        named = np.zeros(len(column), bool)
        for name in self.names:
            named |= pc.match_substring(column, name).fill_null(False).to_numpy(zero_copy_only=False)
        pieces, at = split_pieces(column, np.flatnonzero(named))
        return pieces.dictionary_encode(), at

    def _joined(self, numbers: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts from the numbers of their pieces and the offsets of the texts in these."""
        numbers = np.insert(numbers, at[1:], 0)
        sizes = self.sizes[numbers]
        ends = np.append(0, np.cumsum(sizes))
        return self.flat[repeat_ranges((np.cumsum(self.sizes) - self.sizes)[numbers], sizes)], ends[at + np.arange(len(at))]

    def _forget(self) -> None:
        """Known pieces, their ids one after the other, and how many each has and how often it was met; END_ID comes first."""
        self.known, self.flat, self.sizes, self.met = pa.array([], pa.large_string()), np.array([END_ID], np.uint32), np.array([1]), np.array([0])

    def _forget_rare(self) -> None:
        """Keep the half of the known pieces that was met most often."""
        keep = np.sort(np.argsort(-self.met[1:], kind="stable")[: len(self.known) // 2])
        self.known, keep = self.known.take(pa.array(keep)), np.append(0, keep + 1)
        self.flat = self.flat[repeat_ranges((np.cumsum(self.sizes) - self.sizes)[keep], self.sizes[keep])]
        self.sizes, self.met = self.sizes[keep], self.met[keep] // 2

    def _encode(self, texts: list[str]) -> None:
        sizes, ids = [self.sizes], [self.flat]
        for start in range(0, len(texts), ENCODED_AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[start : start + ENCODED_AT_ONCE], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        self.sizes, self.flat = np.concatenate(sizes), np.concatenate(ids)

    def _encode_joined(self, pieces: list[str]) -> None:
        """The same for pieces without the special token, which is put between them and keeps them apart."""
        name, sizes, ids = self.names[0], [self.sizes], [self.flat]
        for start in range(0, len(pieces), JOINED_AT_ONCE):
            text = name.join(pieces[start : start + JOINED_AT_ONCE]) + name
            found = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(found == self.separator)
            sizes.append(np.diff(ends, prepend=-1) - 1)
            ids.append(np.delete(found, ends))
        self.sizes, self.flat = np.concatenate(sizes), np.concatenate(ids)

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Numbers of the pieces; those met before aren't encoded again."""
        if len(self.known) > MOST_PIECES:
            self._forget_rare()
        numbers = pc.index_in(pieces, value_set=self.known).fill_null(-1).to_numpy().astype(np.int64) + 1
        unknown = numbers == 0
        new = pieces.filter(pa.array(unknown)).dictionary_encode()
        numbers[unknown] = new.indices.to_numpy() + np.int64(len(self.known) + 1)
        apart = self.separator is None or pc.any(pc.match_substring(new.dictionary, self.names[0])).as_py()
        (self._encode if apart else self._encode_joined)(new.dictionary.to_numpy(zero_copy_only=False).tolist())
        self.known = pa.concat_arrays([self.known, new.dictionary])
        self.met = np.append(self.met, np.zeros(len(new.dictionary), np.int64)) + np.bincount(numbers, minlength=len(self.sizes))
        return numbers


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """The encoder of this Python worker, which keeps the pieces that earlier tasks have met."""
    return TextEncoder(definition)


def frame(ids: np.ndarray, offsets: np.ndarray, width: int) -> tuple[bytes, np.ndarray]:
    """Frames of all sequences as one byte string, and the offsets of the frames in it."""
    sizes = np.diff(offsets) * width + 1
    starts = np.append(0, np.cumsum(sizes + FRAME_BYTES))
    out = np.zeros(int(starts[-1]), np.uint8)
    put = lambda at, values: out.__setitem__((at[:, None] + np.arange(values.itemsize)).ravel(), values.view(np.uint8))
    lengths = sizes.astype("<u8")
    put(starts[:-1], lengths)
    put(starts[:-1] + 8, masked_crc32c(lengths.view(np.uint8), np.arange(len(sizes) + 1) * 8).astype("<u4"))
    out[starts[:-1] + 12] = width
    out[repeat_ranges(starts[:-1] + 13, sizes - 1)] = ids.astype(f"<u{width}").view(np.uint8)
    payload = out[repeat_ranges(starts[:-1] + 12, sizes)]
    put(starts[1:] - 4, masked_crc32c(payload, np.append(0, np.cumsum(sizes))).astype("<u4"))
    return out.tobytes(), starts


def unframe(data: bytes) -> tuple[list[np.ndarray], list[int]]:
    """The id sequences and frame lengths of whole frames; an error names a damaged one."""
    view, at, heads = np.frombuffer(data, np.uint8), 0, []
    while at + FRAME_BYTES <= len(view):
        heads.append(at)
        at += int.from_bytes(data[at : at + 8], "little") + FRAME_BYTES
    heads = np.array(heads, np.int64)
    lengths = view[(heads[:, None] + np.arange(12)).ravel()].reshape(-1, 12)
    sums = masked_crc32c(np.ascontiguousarray(lengths[:, :8]).ravel(), np.arange(len(heads) + 1) * 8)
    wrong = np.flatnonzero(sums != np.ascontiguousarray(lengths[:, 8:]).view("<u4").ravel())
    if len(wrong) or at != len(view):
        raise ValueError(f"damaged record length at byte {heads[wrong[0]] if len(wrong) else heads[-1] if len(heads) else 0}")
    starts, ends = heads + 12, np.append(heads[1:], at)[: len(heads)] - 4
    payload = view[repeat_ranges(starts, ends - starts)]
    stored = view[(ends[:, None] + np.arange(4)).ravel()].view("<u4")
    wrong = np.flatnonzero(masked_crc32c(payload, np.append(0, np.cumsum(ends - starts))) != stored)
    if len(wrong):
        raise ValueError(f"damaged record at byte {starts[wrong[0]] - 12}")
    return [np.frombuffer(data, f"<u{view[a]}", (b - a - 1) // int(view[a]), a + 1) for a, b in zip(starts.tolist(), ends.tolist())], (ends - starts + FRAME_BYTES).tolist()


def _store(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write ``docs`` in ascending id order under ``folder`` and return the index.

    The index, also kept as Parquet in ``folder``/index, has (id, start,
    n_tokens, file, offset, length); ``start`` counts the ids of all documents
    before.  Null and empty texts give the end id alone.  Repeated ids follow
    each other; an empty table gives an empty index.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType
    names = ["id", "part", "number", "within", "n_tokens", "file", "offset", "length"]
    shape = T.StructType([T.StructField("id", id_type)] + [T.StructField(c, T.StringType() if c == "file" else T.LongType()) for c in names[1:]])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder = worker_encoder(definition.value)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        store, root = _store(folder)
        part, number, within, stream = TaskContext.get().partitionId(), 0, 0, None
        try:
            for batch in batches:
                parts = (list(shards(learnt, "text")) for learnt in shards(batch, "text", LEARNT_BYTES))
                for shard, (ids, at) in chain.from_iterable(zip(p, encoder.encode_each([s.column("text") for s in p])) for p in parts):
                    data, starts = frame(ids, at, width)
                    if stream is None:
                        name, place = f"{part:06}-{number:04}-{uuid.uuid4().hex}.records", 0
                        store.create_dir(root, recursive=True)
                        stream = store.open_output_stream(f"{root}/{name}")
                    stream.write(data)
                    n = shard.num_rows
                    columns = [np.full(n, part), np.full(n, number), within + at[:-1], np.diff(at), [name] * n, place + starts[:-1], np.diff(starts)]
                    yield pa.RecordBatch.from_arrays([shard.column("id"), *map(pa.array, columns)], names)
                    within, place = within + int(at[-1]), place + len(data)
                    if place >= file_bytes:
                        stream.close()
                        stream, number, within = None, number + 1, 0
        finally:
            if stream is not None:
                stream.close()

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    spark = docs.sparkSession
    ordered.mapInArrow(write, shape).write.parquet(f"{folder}/written")
    written = spark.read.schema(shape).parquet(f"{folder}/written")
    files = written.groupBy("part", "number").agg(F.sum("n_tokens").alias("ids"))
    before = files.select("part", "number", (F.sum("ids").over(W.orderBy("part", "number")) - F.col("ids")).alias("before"))
    index = written.join(before, ["part", "number"]).select(
        F.col("id").alias(id_col), (F.col("before") + F.col("within")).alias("start"), "n_tokens", "file", "offset", "length"
    )
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str, index: DataFrame | None = None) -> DataFrame:
    """The index rows (default: all) with ``ids_crc32``, computed from the records as they are read.

    Records that follow each other in a file are fetched together.  A damaged
    record is an error.
    """
    index = spark.read.parquet(f"{folder}/index") if index is None else index
    shape = T.StructType([*index.schema.fields, T.StructField("ids_crc32", T.LongType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            files = np.array(batch.column("file").to_pylist(), object)
            offsets, lengths = (batch.column(c).to_numpy() for c in ("offset", "length"))
            order = np.lexsort((offsets, files))
            sums = np.zeros(batch.num_rows, np.int64)
            first = 0
            while first < len(order):
                last, start = first + 1, offsets[order[first]]
                while (
                    last < len(order)
                    and files[order[last]] == files[order[first]]
                    and offsets[order[last]] == offsets[order[last - 1]] + lengths[order[last - 1]]
                    and offsets[order[last]] + lengths[order[last]] - start <= READ_BYTES
                ):
                    last += 1
                with store.open_input_file(f"{root}/{files[order[first]]}") as file:
                    data = file.read_at(int(offsets[order[last - 1]] + lengths[order[last - 1]] - start), int(start))
                sums[order[first:last]] = [zlib.crc32(ids.astype("<u4")) for ids in unframe(data)[0]]
                first = last
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums)], [*batch.schema.names, "ids_crc32"])

    return index.repartition("file", F.expr(f"offset div {READ_BYTES}")).mapInArrow(read, shape)
