"""Word shingling and one-permutation MinHash with optimal densification.

Each shingle is hashed once. The hash range is split into bins, and each bin's minimum is one entry
of the signature. An empty bin copies the first non-empty bin in its own random probe order
(Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# Odd constants with well-mixed bits, from the SplitMix64 generator.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def _tokenize(text: bytes) -> list[bytes]:
    """Lowercase and split into words. The bytes methods only handle ASCII case and whitespace."""
    return text.lower().split()


def extract_shingles(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``size`` consecutive words.

    Shorter texts produce a single shingle, and texts with no words produce an empty set.
    """
    words = _tokenize(text)
    return set(zip(*(words[offset:] for offset in range(min(size, len(words))))))


def hash_shingles(text: bytes, size: int) -> np.ndarray:
    """Return sorted, distinct 64-bit hashes of the shingles defined by ``extract_shingles``."""
    words = _tokenize(text)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = max(min(size, len(words)), 1)
    shingle_hashes = word_hashes[: len(words) - size + 1].copy()
    for offset in range(1, size):
        shingle_hashes *= _HASH_STEP
        shingle_hashes += word_hashes[offset : offset + len(shingle_hashes)]
    shingle_hashes ^= shingle_hashes >> 32
    shingle_hashes *= _HASH_MIX_MULTIPLIER
    shingle_hashes.sort()
    unique_mask = np.ones(len(shingle_hashes), bool)
    unique_mask[1:] = shingle_hashes[1:] != shingle_hashes[:-1]
    return shingle_hashes[unique_mask]


class MinHasher:
    """Compute MinHash signatures of ``bands * rows`` bins for locality-sensitive hashing (LSH).

    Sets with Jaccard similarity ``s`` share a bucket with probability ``1 - (1 - s**rows)**bands``.
    With the defaults, this is 0.99998 at ``s = 0.75`` and 0.01 at ``s = 0.2``.
    """

    def __init__(
        self, shingle_words: int = 5, bands: int = 40, rows: int = 5, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        num_bins = bands * rows
        self.shingle_words = shingle_words
        self._bin_starts = np.array(
            [(index << 64) // num_bins for index in range(num_bins)], np.uint64
        )
        # Row i holds each bin's rank in the probe order used when bin i is empty.
        self._attempts = np.array(
            [rng.permutation(num_bins) for _ in range(num_bins)], np.uint16
        )
        self._band_weights = (
            rng.integers(2**64, size=(bands, rows), dtype=np.uint64) | 1
        )

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the densified MinHash signature. ``hashes`` must be sorted and non-empty."""
        min_indices = hashes.searchsorted(self._bin_starts)
        is_empty = min_indices == np.append(min_indices[1:], len(hashes))
        non_empty_bins = np.flatnonzero(~is_empty)
        source_indices = (
            self._attempts[is_empty].take(non_empty_bins, axis=1).argmin(axis=1)
        )
        min_indices[is_empty] = min_indices[non_empty_bins[source_indices]]
        return hashes[min_indices]

    def sketch(self, text: bytes) -> tuple[int, bytes, np.ndarray]:
        """Return the size and digest of the text's shingle set, and its LSH bucket in each band."""
        hashes = hash_shingles(text, self.shingle_words)
        buckets = hashes
        if len(hashes):
            bands = self.signature(hashes).reshape(self._band_weights.shape)
            buckets = (bands * self._band_weights).sum(axis=1)
        return len(hashes), xxh3_128_digest(hashes.tobytes()), buckets.view(np.int64)
