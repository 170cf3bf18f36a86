"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from marketlake.functions.sql import quoted
from marketlake.llm.words import (
    SLICE_BYTES,
    to_contiguous,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    iter_slices,
    limit_arrow_batch_size,
    sanitize_text,
)
from marketlake.operators.frames import project

_MAX_CACHE_BYTES = 2**21
_WORDS_PER_CALL = 256

# Each encoder call rehashes the cached words, so pass several slices at once to amortize the cost.
_MAX_CONCURRENT_SLICES = 3

# Bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


class CachingEncoder:
    """A tokenizer wrapper that caches ids per word. Output matches the tokenizer's, with no special tokens added.

    A byte-level tokenizer never merges across the space before a word, or between a letter and a following comma or
    period, so texts can safely be split there. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self._tokenizer.normalizer is None
            and all(
                token.content.isascii() and " " not in token.content
                for token in added_tokens
            )
            and not any(token.lstrip or token.rstrip for token in added_tokens)
        )
        self._begins_word = np.ones(256, bool)
        self._begins_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ]
        ] = False
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._marks = [
            ord(char)
            for char in ".,"
            if not any(char in token.content for token in added_tokens)
        ]
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        words, text_offsets = self._cut(texts)
        n_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        all_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(dict_encoded.dictionary[n_cached:])]
        )
        # Cache the words seen first, since they tend to be the most frequent.
        cache_size = np.searchsorted(
            _to_byte_buffers(dict_encoded.dictionary)[1][1:], _MAX_CACHE_BYTES
        )
        self._known_words, self._known_ids = (
            dict_encoded.dictionary[:cache_size],
            all_ids[:cache_size],
        )
        ids = all_ids.take(dict_encoded.indices[n_cached:])
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces that precede a word, with one entry per byte plus one for the end offset."""
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = (data[:-1] == 0x20) & self._begins_word[data[1:]]
        return is_word_start

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = _to_byte_buffers(texts)
        is_boundary = self._word_starts(data)
        is_boundary[offsets] = True
        for punctuation in self._marks:
            is_boundary[1:-1] |= (
                (data[1:] == punctuation)
                & (data[:-1] >= ord("a"))
                & (data[:-1] <= ord("z"))
            )
        boundaries = np.flatnonzero(is_boundary)
        return _from_byte_buffers(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each run of concatenated words in one call, then split the ids per word using token byte lengths."""
        data, offsets = _to_byte_buffers(words)
        joins_previous = self._word_starts(data)[offsets] & (
            np.diff(offsets, append=0) > 1
        )
        joins_previous[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_each(
            _from_byte_buffers(data, offsets[~joins_previous]).to_pylist()
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def _to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _pieces(
    keys: pa.Array, ids: np.ndarray, offsets: np.ndarray, eos_id: int, max_length: int
) -> pa.RecordBatch:
    ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // max_length)
    ends = np.repeat(doc_lengths, chunk_counts) + max_length * concat_ranges(
        1 - chunk_counts, chunk_counts
    )
    starts = np.maximum(ends - max_length, 0)
    chunks = _from_byte_buffers(
        ids_with_eos.view(np.uint8),
        4 * lengths_to_offsets(ends - starts),
        pa.large_binary(),
    )
    return pa.record_batch(
        {
            "key": keys.take(np.repeat(np.arange(len(keys)), chunk_counts)),
            "piece": concat_ranges(np.zeros_like(chunk_counts), chunk_counts).astype(
                np.int32
            ),
            "start": starts,
            "length": ends - starts,
            "ids": chunks.cast(pa.binary()),
        }
    )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_length: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split the result into chunks of at most `max_length` tokens.

    Returns `key`, `piece` (zero-based chunk index), `start` (token offset in the document), `length`, and `ids` as
    little-endian unsigned 32-bit integers. Only a document's first chunk can be shorter than `max_length`.

    A null or empty text yields just `eos_id`. Each row is chunked independently, even if its key is null or duplicated.
    Other columns are ignored. The tokenizer file is read by the submitting process and shipped to the executors.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for table in map(
            pa.Table.from_batches, itertools.batched(batches, _MAX_CONCURRENT_SLICES)
        ):
            encoder = encoder or CachingEncoder(tokenizer_json)
            keys = to_contiguous(table["key"])
            row_offset = 0
            for texts in iter_slices(
                table["text"], (_MAX_CONCURRENT_SLICES + 1) * SLICE_BYTES
            ):
                yield _pieces(
                    keys.slice(row_offset, len(texts)),
                    *encoder.encode(texts),
                    eos_id,
                    max_length,
                )
                row_offset += len(texts)
        del encoder
        release_memory()

    limit_arrow_batch_size(docs.sparkSession)
    input_df = project(docs, key=quoted(key), text=sanitize_text(text))
    schema = f"key {input_df.schema['key'].dataType.simpleString()}, piece int, start bigint, length bigint, ids binary"
    return input_df.mapInArrow(tokenize, schema).withColumnRenamed("key", key)
