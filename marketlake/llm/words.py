"""Arrow utilities for batching and tokenizing text in Python workers."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from marketlake.functions.sql import quoted

# Bytes of text a task tokenizes at a time. Bounds memory usage without affecting results.
SLICE_BYTES = 2**20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str) -> str:
    """Return a SQL expression that replaces null with an empty string and malformed UTF-8 with U+FFFD."""
    return f"make_valid_utf8(coalesce(string({quoted(column)}), ''))"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about `SLICE_BYTES`, unless the session already sets a limit.

    By default a batch may hold 64 MB, and each task keeps several off-heap copies of it. The setting must remain in
    place, because Spark reads it when a DataFrame is evaluated.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SLICE_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Python workers are reused across tasks and would otherwise retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def to_contiguous(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def iter_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `slice_bytes` bytes, without splitting any text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // slice_bytes)) + 1
    for start, end in itertools.pairwise([0, *boundaries, len(texts)]):
        yield to_contiguous(texts[start:end])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens for a batch of texts. Text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on Unicode whitespace and lowercase. Dictionary encoding avoids repeating per-word computations."""
    token_lists = pc.utf8_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(token_lists.value_lengths().to_numpy())
    ]
    return TokenizedTexts(
        pc.utf8_lower(encoded.dictionary), encoded.indices.to_numpy(), offsets
    )
