"""Word n-gram sets, MinHash LSH band keys, and exact set intersection sizes."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from marketlake.llm.words import lengths_to_offsets, concat_ranges, split_words

# The multipliers of the SplitMix64 finalizer, and the 64-bit golden ratio.
_MIX_1, _MIX_2, _GOLDEN = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15], np.uint64
)
_COLUMN_CHUNK_SIZE = 4096


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets are a candidate pair if all `rows` MinHash values match in any of the `bands` bands."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Choose the most rows per band that still achieve `recall` at `threshold`, to minimize false positives."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        required_hashes = math.ceil(math.log1p(-recall) / math.log1p(-threshold))
        raise ValueError(
            f"a recall of {recall} at similarity {threshold} takes at least {required_hashes} hashes"
        )


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's distinct word n-grams as sorted 64-bit hashes. A text under `n` words yields one n-gram."""
    words = split_words(texts)
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Pad each text with zeros so that n-grams do not cross text boundaries.
    starts = lengths_to_offsets(words.counts + n)
    padded = np.zeros(starts[-1] + n, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = word_hashes[words.codes]
    ngram_hashes = np.zeros(starts[-1], np.uint64)
    for position in range(n):
        ngram_hashes = (
            ngram_hashes * _GOLDEN + padded[position : position + len(ngram_hashes)]
        )
    ngram_hashes = _mix_hash(ngram_hashes)
    ends = starts[:-1] + np.maximum(words.counts - n + 1, 1)
    return [
        _distinct(ngram_hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def band_keys(sets: list[np.ndarray], banding: Banding) -> np.ndarray:
    """Return one 64-bit key per set and band. Keys are seeded with the band index, so they differ across bands."""
    starts = lengths_to_offsets([len(hashes) for hashes in sets])[:-1]
    hashes = (np.concatenate(sets) >> 32).astype(np.uint32) | 1
    multipliers = (
        _mix_hash(
            np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
        ).astype(np.uint32)
        | 1
    )
    keys = np.tile(np.arange(banding.bands, dtype=np.uint64), (len(sets), 1))
    permuted = np.empty_like(hashes)
    for index, multiplier in enumerate(multipliers):
        minhashes = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts
        )
        band = index // banding.rows
        keys[:, band] = _mix_hash(keys[:, band] * _GOLDEN + minhashes)
    return keys.view(np.int64)


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact intersection size of `sets[left[i]]` and `sets[right[i]]` for every `i`."""
    if len(left) <= 4 * len(sets):
        return np.array(
            [
                len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                for a, b in zip(left, right)
            ],
            int,
        )

    # With many pairs per set, multiplying incidence matrices is far cheaper. Only shared n-grams affect the result.
    set_ids = np.repeat(
        np.arange(len(sets), dtype=np.int32), [len(hashes) for hashes in sets]
    )
    codes = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    set_ids = set_ids[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    (left_ids, left_idx), (right_ids, right_idx) = np.unique(
        left, return_inverse=True
    ), np.unique(right, return_inverse=True)
    sizes = np.zeros(len(left), np.int64)
    num_shared = int(is_shared.sum())
    for start in range(0, num_shared, _COLUMN_CHUNK_SIZE):
        in_chunk = (columns >= start) & (columns < start + _COLUMN_CHUNK_SIZE)
        incidence = np.zeros(
            (len(sets), min(_COLUMN_CHUNK_SIZE, num_shared - start)), np.float32
        )
        incidence[set_ids[in_chunk], columns[in_chunk] - start] = 1
        sizes += (incidence[left_ids] @ incidence[right_ids].T)[
            left_idx, right_idx
        ].astype(np.int64)
    return sizes
