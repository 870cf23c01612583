"""Word shingling, min-max hash signatures and exact Jaccard clustering within a block."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bookwatch.llm.batches import split_words

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 4096


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than `shingle_size` words has one shingle, and one without words has none.
    """
    text_indices, words = split_words(pc.ascii_lower(texts))
    vocabulary = words.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    end_offsets = np.cumsum(np.bincount(text_indices, minlength=len(texts)))
    for word_hashes in np.split(hashes[words.indices.to_numpy()], end_offsets)[:-1]:
        width = min(shingle_size, len(word_hashes))
        count = len(word_hashes) - width + 1
        shingles = (
            np.sort(_combine_hashes([word_hashes[i : i + count] for i in range(width)]))
            if width
            else word_hashes
        )
        yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def _combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine `columns` into one order-sensitive hash per row."""
    combined = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        combined = (combined ^ column) * _MULTIPLIER
        combined ^= combined >> np.uint64(29)
    return combined


class MinMaxHash:
    """Min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013), with LSH `bands` of `rows` values each.

    Under a random permutation, two sets share a minimum with probability equal to their Jaccard
    similarity, and likewise a maximum. Using both halves the number of permutations. The two
    collisions are negatively correlated, so the estimate also has lower variance than MinHash.
    """

    def __init__(self, bands: int, rows: int, seed: int = 0):
        if bands % 2:
            raise ValueError(
                "Half of the bands are minima and half maxima, so they must be even."
            )
        coeffs = np.random.default_rng(seed).integers(
            2**32, size=(2, bands * rows // 2, 1)
        )
        # An odd multiplier makes each affine hash a permutation of the 32-bit integers.
        self._factors = coeffs[0].astype(np.uint32) | 1
        self._shifts = coeffs[1].astype(np.uint32)
        self._bands = bands

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minima of a non-empty set under each permutation, followed by the maxima."""
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        minima = []
        maxima = []
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = (
                self._factors * values[start : start + _SHINGLE_BATCH_SIZE]
                + self._shifts
            )
            minima.append(permuted.min(axis=1))
            maxima.append(permuted.max(axis=1))
        return np.concatenate([np.minimum.reduce(minima), np.maximum.reduce(maxima)])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per band, or no buckets for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        banded = self.signature(shingles).reshape(self._bands, -1)
        band_ids = np.arange(self._bands, dtype=np.uint64)
        return _combine_hashes([band_ids, *banded.T]).view(np.int64)


def merge_similar_sets(
    sets: Sequence[np.ndarray], labels: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Merge the `labels` of sets whose Jaccard similarity is at least `threshold_pct` percent.

    The first set is compared with all others, then only sets outside its cluster are. Skipped
    pairs are already connected, so a block of duplicates takes a single pass.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = np.cumsum(sizes) - sizes
    _, codes, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_candidate = (
        100 * np.add.reduceat(doc_freq[codes] > 1, offsets, dtype=np.int64)
        >= threshold_pct * sizes
    )
    labels = labels.copy()
    in_current_set = np.zeros(len(doc_freq), bool)
    for row in np.flatnonzero(is_candidate):
        if row and labels[row] == labels[0]:
            continue
        current_codes = codes[offsets[row] : offsets[row] + sizes[row]]
        in_current_set[current_codes] = True
        overlap = np.add.reduceat(in_current_set[codes], offsets, dtype=np.int64)
        in_current_set[current_codes] = False
        matched_labels = labels[
            100 * overlap >= threshold_pct * (sizes + sizes[row] - overlap)
        ]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels
