"""Words, shingles and MinHash signatures of texts, computed in batches.

Words are runs of characters other than ASCII white space, with A-Z
lower-cased; both rules act on bytes, so they hold for any language.
"""

import numpy as np
import xxhash

SHINGLE_WORDS = 5
# Odd multiplier of the polynomial that joins word hashes into a shingle hash.
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text; none for null."""
    return text.encode("utf-8", "replace").lower().split() if text else []


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound per Python worker."""

    limit = 1_000_000

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.limit:
            self[word] = value
        return value


_HASHES = WordHashes()


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words. A text with
    fewer words has its whole sequence as one shingle, an empty one none."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    window = min(size, len(hashes))
    joined = hashes[: len(hashes) - window + 1].copy()
    for k in range(1, window):
        joined = joined * _STEP + hashes[k : len(hashes) - window + 1 + k]
    joined ^= joined >> np.uint64(32)
    joined *= np.uint64(0xD6E8FEB86659FD93)
    joined ^= joined >> np.uint64(32)
    return np.unique(joined)


class MinHasher:
    """Minima of ``hashes`` universal hash functions a*x + b (mod 2^32)."""

    def __init__(self, hashes: int = 128, seed: int = 17):
        draw = np.random.default_rng(seed)
        self.a = draw.integers(0, 2**31, hashes, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.b = draw.integers(0, 2**32, hashes, dtype=np.uint32)

    def signature(self, shingles: np.ndarray, block: int = 2048) -> np.ndarray:
        """One minimum per hash function, for a non-empty shingle set."""
        low = (shingles >> np.uint64(32)).astype(np.uint32)
        best = np.full(len(self.a), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(low), block):
            values = low[start : start + block] * self.a[:, None]
            values += self.b[:, None]
            np.minimum(best, values.min(axis=1), out=best)
        return best


def band_buckets(minima: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit bucket for each band of ``rows`` minima."""
    bands = minima.reshape(-1, rows).astype(np.uint64)
    mixed = np.arange(1, len(bands) + 1, dtype=np.uint64) * _STEP
    for k in range(rows):
        mixed = (mixed ^ bands[:, k]) * _STEP
        mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64)


def jaccard_at_least(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union of two sorted distinct sets."""
    common = len(np.intersect1d(left, right, assume_unique=True))
    return common > 0 and 100 * common >= percent * (len(left) + len(right) - common)
