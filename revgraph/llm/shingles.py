"""Hashes of the five-word shingles of whole texts, computed batch-wise with numpy."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: A random value for every byte, the capitals A to Z sharing that of their small letters.
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_EXACT_BYTES = np.random.default_rng(12).integers(1, 1 << 63, 256, dtype=np.uint64)
#: An odd multiplier and its inverse modulo 2**64.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_BLOCK = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits count."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    small = np.cumprod(np.r_[np.uint64(1), np.full(_BLOCK - 1, base)], dtype=np.uint64)
    leap = np.uint64(int(small[-1]) * int(base) % (1 << 64))
    large = np.cumprod(np.r_[np.uint64(1), np.full(n // _BLOCK, leap)], dtype=np.uint64)
    return (large[:, None] * small[None, :]).reshape(-1)[:n]


def rolling_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any stretch of the bytes follows."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_EXACT_BYTES[data] * powers(_STEP, len(data)), out=total[1:])
    return total, powers(_BACK, len(data) + 1)


def rolling_hashes(total: np.ndarray, back: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all strings of ``width`` bytes, by where they start."""
    n = len(total) - width
    return mix((total[width:] - total[:n]) * back[:n]) if n > 0 else total[:0]


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in a byte array; words are parted by white space."""
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edge[::2], edge[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers(_STEP, len(data)), out=total[1:])
    back = powers(_BACK, len(data) + 1)
    return starts, mix((total[ends] - total[starts]) * back[starts])


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text of fewer than five words is one shingle; one without words has none.
    """
    parts = [(t or "").encode() + b" " for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    starts, words = word_hashes(data)
    cuts = np.searchsorted(starts, np.cumsum([0] + [len(p) for p in parts]))
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    rows = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        rows = mix(rows * _STEP + words[k:k + n])
    found = []
    for low, high in zip(cuts[:-1], cuts[1:]):
        if high - low >= SHINGLE_WORDS:
            one = rows[low:high - SHINGLE_WORDS + 1]
            found.append(np.unique(one))
        elif high > low:
            short = np.full(1, np.uint64(high - low))
            for word in words[low:high]:
                short = mix(short * _STEP + word)
            found.append(short)
        else:
            found.append(np.zeros(0, np.uint64))
    return found
