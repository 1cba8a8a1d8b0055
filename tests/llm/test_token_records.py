"""Token records: checksums, whole-text equality with the tokenizer, round trips through files."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorgrid.llm import token_records
from sensorgrid.llm.checksums import crc32c
from sensorgrid.llm.token_records import TextEncoder, frame, read_token_records, unframe, write_token_records
from sensorgrid.sources.workspace import fresh_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WHOLE = Tokenizer.from_file(FILE)
PIECES = TextEncoder(open(FILE, encoding="utf-8").read())


def slow_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 * (crc & 1))
    return crc ^ 0xFFFFFFFF


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(max_size=300), max_size=5))
def test_checksums(parts):
    data = np.frombuffer(b"".join(parts), np.uint8)
    offsets = np.append(0, np.cumsum([len(p) for p in parts])).astype(np.int64)
    assert crc32c(data, offsets).tolist() == [slow_crc32c(p) for p in parts]


def test_known_checksum():
    assert crc32c(np.frombuffer(b"123456789", np.uint8), np.array([0, 9])).tolist() == [0xE3069283]


PARTS = st.sampled_from([" ", "  ", "\n", "\t", "a", "Word", "'s", "'", ".", "!!", "é", "\u00a0", "\u2003", "\u3000", "7", "|", "<|endoftext|>", "漢", "\x1c", "\r\n", "€", "ß"])


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.lists(PARTS, max_size=12).map("".join), st.text(max_size=12), st.none()), min_size=1, max_size=4))
def test_pieces_give_the_tokens_of_the_whole_text(texts):
    assert PIECES.by_piece
    ids, at = PIECES.encode(pa.array(texts, pa.string()))
    for text, first, last in zip(texts, at[:-1], at[1:]):
        assert ids[first:last].tolist() == WHOLE.encode(text or "", add_special_tokens=False).ids + [0]


def test_special_names_are_tokens():
    text = "a<|endoftext|>b and <|endoftext|>"
    ids, _ = PIECES.encode(pa.array(["plain", text, None]))
    assert ids.tolist() == [*WHOLE.encode("plain").ids, 0, *WHOLE.encode(text, add_special_tokens=False).ids, 0, 0]
    assert (ids == WHOLE.token_to_id("<|endoftext|>")).sum() == 2


def test_pieces_are_encoded_once_and_common_ones_stay_known(monkeypatch):
    monkeypatch.setattr(token_records, "MOST_PIECES", 100)
    encoder = TextEncoder(open(FILE, encoding="utf-8").read())
    encoded = []
    for name in ("_encode", "_encode_joined"):
        monkeypatch.setattr(encoder, name, lambda pieces, encode=getattr(encoder, name): (encoded.extend(pieces), encode(pieces)))
    for turn in range(12):
        columns = [pa.array([f"The common words {turn}x{part}y{i}" for i in range(10)] + [None]) for part in range(2)]
        if turn % 5 == 4:
            columns.append(pa.array(["", "The<|endoftext|> common", f"words<|endoftext|>{turn}"]))
        for column, (ids, at) in zip(columns, encoder.encode_each(columns), strict=True):
            for text, first, last in zip(column.to_pylist(), at[:-1], at[1:]):
                assert ids[first:last].tolist() == WHOLE.encode(text or "", add_special_tokens=False).ids + [0]
    assert [encoded.count(piece) for piece in ("The", " common", " words")] == [1, 1, 1]
    assert len(encoder.known) < 200 < len(encoded)


@pytest.mark.parametrize("width", [2, 4])
def test_frames(width):
    ids, at = np.arange(10, dtype=np.uint32), np.array([0, 3, 3, 10])
    data, starts = frame(ids, at, width)
    found, sizes = unframe(data)
    assert [f.tolist() for f in found] == [[0, 1, 2], [], [3, 4, 5, 6, 7, 8, 9]] and sizes == np.diff(starts).tolist()
    for byte in (1, 9, 13, len(data) - 1):
        damaged = bytearray(data)
        damaged[byte] ^= 1
        with pytest.raises(ValueError):
            unframe(bytes(damaged))


def test_files(spark):
    texts = [None, "", "One two.", "One two.", "x " * 60_000] + [f"Text {i}, line\nand more" for i in range(200)]
    rows = [(i * 7 % 205, t, "own") for i, t in enumerate(texts)]
    rows.append(rows[3])
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    folder = fresh_dir(spark, "records-test")
    index = write_token_records(docs, folder, FILE, file_bytes=20_000)
    got = sorted(read_token_records(spark, folder).collect(), key=lambda r: (r.doc_id, r.start))
    start = 0
    for row, (doc_id, text, _) in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = np.array(WHOLE.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)
    some = index.where("doc_id % 5 = 2")
    assert read_token_records(spark, folder, some).count() == some.count() > 0
    assert write_token_records(docs.limit(0), fresh_dir(spark, "records-test"), FILE).count() == 0
