"""Word and character n-gram features for the toxicity network."""

from __future__ import annotations

import string
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    iter_slices,
    split_words,
)

_NGRAM_LENGTHS = range(3, 8)
_PUNCTUATION = string.punctuation + "«»“”„‘’¿¡…–—"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_MIN_TOXIC_COUNT = 3
_MARGIN = 4.0
_VOCABULARY_SLICE_BYTES = 2**17


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words and strip leading and trailing punctuation."""
    chunks, counts = [], []
    for words in map(split_words, iter_slices(texts)):
        trimmed_vocabulary = pc.utf8_trim(
            words.vocabulary.cast(pa.string()), _PUNCTUATION
        )
        chunks.append(trimmed_vocabulary.dictionary_encode().take(words.codes))
        counts.append(words.counts)
    tokens = pa.concat_arrays(chunks, pa.system_memory_pool())
    return TokenizedTexts(
        tokens.dictionary,
        tokens.indices.to_numpy(),
        lengths_to_offsets(np.concatenate(counts)),
    )


def _iter_char_ngram_hashes(
    vocabulary: pa.Array, lengths: Collection[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of character n-gram hashes and their word ids. Words are padded with a space at both ends."""
    offset = 0
    for chunk in iter_slices(vocabulary, _VOCABULARY_SLICE_BYTES):
        padded = pc.binary_join_element_wise(" ", chunk, " ", "")
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(padded)], padded), "")[
            0
        ].as_py()
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        word_ids = np.repeat(
            np.arange(offset, offset + len(chunk), dtype=np.int32),
            pc.utf8_length(padded).to_numpy(),
        )
        hashes = code_points.astype(np.uint64)
        offset = offset + len(chunk)
        for length in range(2, max(lengths) + 1):
            hashes = hashes[:-1] * _HASH_MULTIPLIER + code_points[length - 1 :]
            if length in lengths:
                within_word = word_ids[: len(hashes)] == word_ids[length - 1 :]
                yield hashes[within_word], word_ids[: len(hashes)][within_word]


def _iter_ngram_occurrences(
    vocabulary: pa.Array, ngrams: np.ndarray, lengths: Collection[int]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of indices into `ngrams` and the ids of the words that contain them."""
    for hashes, word_ids in _iter_char_ngram_hashes(vocabulary, lengths):
        yield _drop_unmatched(pc.index_in(hashes, pa.array(ngrams)), word_ids)


def _drop_unmatched(
    indices: pa.Array, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (
        indices.drop_null().to_numpy(),
        word_ids[indices.is_valid().to_numpy(zero_copy_only=False)],
    )


def _count_ngrams(
    vocabulary: pa.Array, word_counts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of `length` that recur in toxic texts, and the summed counts of the words containing them."""
    repeats = np.minimum(word_counts[1], _MIN_TOXIC_COUNT).astype(int)
    toxic_hashes = np.concatenate(
        [
            hashes.repeat(repeats[word_ids])
            for hashes, word_ids in _iter_char_ngram_hashes(vocabulary, [length])
        ]
    )
    toxic_hashes.sort()
    shifted = toxic_hashes[_MIN_TOXIC_COUNT - 1 :]
    ngrams = np.unique(shifted[shifted == toxic_hashes[: len(shifted)]])
    ngram_counts = np.zeros((2, len(ngrams)))
    for ngram_ids, word_ids in _iter_ngram_occurrences(vocabulary, ngrams, [length]):
        ngram_counts += [
            np.bincount(ngram_ids, class_counts[word_ids], len(ngrams))
            for class_counts in word_counts
        ]
    return ngrams, ngram_counts


def _compute_association_scores(
    counts: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's G statistic and toxic-to-clean log rate ratio; both are 0 unless significantly toxic."""
    expected = counts.sum(axis=0) * (totals / totals.sum())[:, None]
    g_statistic = 2 * (counts * np.log((counts + 1e-9) / (expected + 1e-9))).sum(axis=0)
    rates = (counts + 2 * (totals / totals.sum())[:, None]) / totals[:, None]
    # Under the null hypothesis, the largest of n such statistics stays below about 2 ln n.
    has_min_count = counts[1] >= _MIN_TOXIC_COUNT
    is_significant = (
        has_min_count
        & (g_statistic >= 2 * np.log(has_min_count.sum() + 1) + _MARGIN)
        & (rates[1] > 2 * rates[0])
    )
    return g_statistic * is_significant, np.log(rates[1] / rates[0]) * is_significant


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    order = np.argsort(-scores, kind="stable")[:k]
    return order[scores[order] > 0]


@dataclass(frozen=True)
class Lexicon:
    """The words and hashed character n-grams that have an embedding. Words come first in the embedding table."""

    words: list[str]
    grams: np.ndarray

    def rows_of(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened embedding row indices and per-word offsets, with an extra empty entry for padding."""
        matches = [
            _drop_unmatched(
                pc.index_in(vocabulary, pa.array(self.words, pa.string())),
                np.arange(len(vocabulary)),
            )
        ]
        for ngram_ids, word_ids in _iter_ngram_occurrences(
            vocabulary, self.grams, _NGRAM_LENGTHS
        ):
            matches.append((len(self.words) + ngram_ids, word_ids))
        rows, word_ids = map(np.concatenate, zip(*matches))
        return rows[np.argsort(word_ids, kind="stable")], lengths_to_offsets(
            np.bincount(word_ids, minlength=len(vocabulary) + 1)
        )


def build_lexicon(
    words: TokenizedTexts,
    clean_indices: np.ndarray,
    toxic_indices: np.ndarray,
    max_common_words: int,
    max_toxic_features: int,
) -> tuple[Lexicon, np.ndarray]:
    """Build a lexicon of frequent words and of the words and n-grams associated with toxic texts.

    Selects the top `max_common_words` by document frequency, plus up to `max_toxic_features` each of toxic words and
    n-grams. Also returns each row's log rate ratio, used to initialize its embedding. Embedding every rare word would
    let the network overfit its few toxic examples.
    """
    word_counts = np.zeros((2, len(words.vocabulary)))
    for class_counts, text_indices in zip(word_counts, (clean_indices, toxic_indices)):
        for text_idx in text_indices:
            class_counts[
                words.codes[words.offsets[text_idx] : words.offsets[text_idx + 1]]
            ] += 1
    totals = word_counts.sum(axis=1) + 1
    g_statistic, word_ratios = _compute_association_scores(word_counts, totals)
    selected_word_ids = np.union1d(
        _top_k_indices(word_counts.sum(axis=0), max_common_words),
        _top_k_indices(g_statistic, max_toxic_features),
    )

    candidates = []
    for length in _NGRAM_LENGTHS:
        ngrams, ngram_counts = _count_ngrams(words.vocabulary, word_counts, length)
        g_statistic, ratios = _compute_association_scores(ngram_counts, totals)
        top_indices = _top_k_indices(g_statistic, max_toxic_features)
        candidates.append(
            (ngrams[top_indices], g_statistic[top_indices], ratios[top_indices])
        )
    ngrams, g_statistic, ngram_ratios = map(np.concatenate, zip(*candidates))
    top_indices = _top_k_indices(g_statistic, max_toxic_features)
    lexicon = Lexicon(
        words.vocabulary.take(selected_word_ids).to_pylist(), ngrams[top_indices]
    )
    return lexicon, np.concatenate(
        [word_ratios[selected_word_ids], ngram_ratios[top_indices]]
    )
