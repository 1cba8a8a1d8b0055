"""DartMinHash: weighted MinHash signatures from randomly thrown darts.

Each element owns a strip as wide as its weight.  Hashing the element throws
darts at the strip, one after the other, each with a rank and a coordinate of
the signature.  A coordinate keeps the dart with the lowest rank.  Two sets
agree in a coordinate with the probability of their weighted Jaccard similarity,
and the work is the number of elements plus the darts needed to fill all
coordinates, not their product.
"""

from __future__ import annotations

import numpy as np

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _strips(rows: np.ndarray, elements: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Strips cut at 1, 2, 4, ... so that equal parts of two weights get the same darts."""
    parts, low, wide = [], 0.0, 1.0
    live = np.arange(len(rows))
    while len(live):
        salt = mix(elements[live] + np.array([int(low)], np.uint64) * _GOLDEN)
        parts.append((rows[live], salt, np.full(len(live), wide), (weights[live] - low) / wide))
        low, wide = low + wide, max(1.0, low + wide)
        live = live[weights[live] > low]
    return tuple(map(np.concatenate, zip(*parts))) if parts else (rows, elements, weights, weights)


def signatures(rows: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_rows: int, k: int) -> np.ndarray:
    """An ``n_rows`` x ``k`` array; ``elements`` (distinct 64-bit hashes in a row) belong to ``rows``.

    Rows without weight keep the largest number in every coordinate.
    """
    best = np.full(n_rows * k, np.iinfo(np.uint64).max, np.uint64)
    total = np.bincount(rows, weights, minlength=n_rows)
    limit = np.divide(k * (np.log(k) + 2), total, out=np.zeros(n_rows), where=total > 0)
    rows, salt, wide, share = _strips(rows, elements, weights)
    rank, turn = np.zeros(len(rows)), 0
    late: list[tuple[np.ndarray, ...]] = []
    while True:
        while len(rows):
            turn_salt = mix(salt + _GOLDEN)
            step = ((turn_salt >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
            rank = rank - np.log(step) / wide
            over = rank > limit[rows]
            if over.any():
                late.append((rows[over], turn_salt[over], wide[over], share[over], rank[over]))
                keep = ~over
                rows, turn_salt, wide, share, rank = rows[keep], turn_salt[keep], wide[keep], share[keep], rank[keep]
            _keep_first(best, rows, turn_salt, share, rank, k)
            salt, turn = turn_salt, turn + 1
        empty = (best.reshape(n_rows, k) == np.iinfo(np.uint64).max).any(axis=1) & (total > 0)
        if not empty.any():
            return best.reshape(n_rows, k)
        limit = np.where(empty, limit * 2, limit)
        rows, salt, wide, share, rank = map(np.concatenate, zip(*late))
        again = empty[rows]
        rows, salt, wide, share, rank = rows[again], salt[again], wide[again], share[again], rank[again]
        within = rank <= limit[rows]
        late = [(rows[~within], salt[~within], wide[~within], share[~within], rank[~within])]
        rows, salt, wide, share, rank = rows[within], salt[within], wide[within], share[within], rank[within]
        _keep_first(best, rows, salt, share, rank, k)


def _keep_first(best: np.ndarray, rows: np.ndarray, salt: np.ndarray, share: np.ndarray, rank: np.ndarray, k: int) -> None:
    """Enter darts that hit their element's weight; a dart is its rank, then bits of its hash."""
    dart = mix(salt ^ np.uint64(0xD1B54A32D192ED03))
    hit = np.flatnonzero((dart >> np.uint64(40)).astype(np.float64) * 2.0**-24 < share)
    dart, rank = dart[hit], rank[hit].astype(np.float32).view(np.uint32).astype(np.uint64)
    coordinate = (dart & np.uint64(0xFFFFF)) % np.uint64(k)
    np.minimum.at(best, rows[hit] * k + coordinate.astype(np.int64), rank << np.uint64(32) | (dart >> np.uint64(20)) & np.uint64(0xFFFFFFFF))


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of equally many coordinates."""
    n, k = signature.shape
    keys = np.zeros((n, bands), np.uint64) + np.arange(bands, dtype=np.uint64)
    for place in range(k // bands):
        keys = mix(keys * _GOLDEN + signature[:, place :: k // bands][:, :bands])
    return keys.view(np.int64)
