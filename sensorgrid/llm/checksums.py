"""CRC-32C of many byte strings at once.

The checksum is linear, so it can be built from blocks: table lookups give the
remainder of each 64-byte block, and neighbouring remainders are merged pairwise
by tables that append 64, 128, ... zero bytes.
"""

from __future__ import annotations

from functools import cache

import numpy as np

POLYNOMIAL = 0x82F63B78  # Castagnoli, bits reversed
BLOCK = 64


@cache
def _byte_table() -> np.ndarray:
    values = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        values = np.where(values & 1, (values >> 1) ^ np.uint32(POLYNOMIAL), values >> 1).astype(np.uint32)
    return values


def _apply(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    return tables[0][values & 255] ^ tables[1][values >> 8 & 255] ^ tables[2][values >> 16 & 255] ^ tables[3][values >> 24]


@cache
def _shift(power: int) -> np.ndarray:
    """Tables that append ``2 ** power`` zero bytes to a remainder."""
    every = (np.arange(256, dtype=np.uint32)[None, :] << np.array([0, 8, 16, 24], np.uint32)[:, None]).astype(np.uint32)
    if power == 0:
        return _byte_table()[every & 255] ^ (every >> 8)
    half = _shift(power - 1)
    return _apply(half, _apply(half, every))


@cache
def _block_tables() -> np.ndarray:
    """For each place in a block, the remainder that a byte there leaves at the block's end."""
    tables = [_byte_table()]
    for _ in range(BLOCK - 1):
        tables.append(_apply(_shift(0), tables[-1]))
    return np.array(tables[::-1])


def crc32c(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """CRC-32C of each stretch ``data[offsets[i]:offsets[i + 1]]`` of a byte array."""
    sizes = np.diff(offsets)
    blocks = -(-sizes // BLOCK)
    ends = np.cumsum(blocks)
    padded = np.zeros(int(ends[-1]) * BLOCK if len(ends) else 0, np.uint8)
    shift = np.repeat(ends * BLOCK - offsets[1:], sizes)
    padded[np.arange(offsets[0], offsets[-1]) + shift] = data[offsets[0] : offsets[-1]]
    padded = padded.reshape(-1, BLOCK)
    rest = np.zeros(len(padded), np.uint32)
    for place, table in enumerate(_block_tables()):
        rest ^= table[padded[:, place]]
    power = BLOCK.bit_length() - 1
    while len(blocks) and blocks.max() > 1:
        halves = -(-blocks // 2)
        after, before = np.cumsum(halves), np.cumsum(blocks)
        even = np.zeros(2 * int(after[-1]), np.uint32)
        even[np.arange(len(rest)) + np.repeat(2 * after - before, blocks)] = rest
        rest, blocks = _apply(_shift(power), even[0::2]) ^ even[1::2], halves
        power += 1
    out = np.zeros(len(sizes), np.uint32)
    out[blocks > 0] = rest
    start = np.full(len(sizes), 0xFFFFFFFF, np.uint32)
    for bit in range(int(sizes.max()).bit_length() if len(sizes) else 0):
        start = np.where(sizes >> bit & 1, _apply(_shift(bit), start), start)
    return out ^ start ^ np.uint32(0xFFFFFFFF)


def masked_crc32c(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The checksum rotated and moved, so that checksums of stored checksums stay meaningful."""
    crc = crc32c(data, offsets)
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)
