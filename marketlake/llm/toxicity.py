"""Toxicity scoring using a bidirectional GRU with attention pooling.

Each word is represented by its embedding concatenated with the pooled embeddings of its character n-grams. The full
text is split into overlapping windows and takes the maximum window score, so a toxic passage is not diluted by long
clean text around it. Labels are document-level, so training also backpropagates through the highest-scoring window.
The loss accounts for label noise, which would otherwise make a benign window of a mislabelled text look toxic.

The model is trained on a bounded sample. Scoring is a single pass over the texts with no shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.sql import quoted
from marketlake.llm.gru import ForwardPass, init_weights
from marketlake.llm.lexicon import Lexicon, tokenize_words, build_lexicon
from marketlake.llm.minhash import ngram_sets
from marketlake.llm.training import Adam, Weights, noisy_label_gradient, sigmoid
from marketlake.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    iter_slices,
    limit_arrow_batch_size,
    sanitize_text,
)
from marketlake.operators.frames import aggregate, with_columns, project, union_all

_WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The sample is capped at `sample_texts` full texts and `sample_bytes` bytes per class. `label_noise` is the assumed
    fraction of incorrect labels.
    """

    sample_texts: int = 4000
    sample_bytes: int = 2**24
    window: int = 192
    stride: int = 160
    embedding: int = 8
    hidden: int = 12
    common_words: int = 500
    telling_inputs: int = 20000
    steps: int = 300
    batch_toxic: int = 8
    batch_clean: int = 24
    rate: float = 0.01
    penalty: float = 0.003
    label_noise: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: Weights
    window: int
    stride: int

    def score(self, texts: pa.Array) -> np.ndarray:
        encoded = _EncodedTexts(self, tokenize_words(texts))
        windows, offsets = encoded.windows(np.arange(len(texts)))
        return sigmoid(
            np.maximum.reduceat(encoded.logits(windows), offsets[:-1]).astype(
                np.float64
            )
        )


class _EncodedTexts:
    """A batch of texts encoded as model input. Words with no word or n-gram embedding use the padding code, 0."""

    def __init__(self, model: ToxicityModel, words: TokenizedTexts):
        self._model, self._offsets = model, words.offsets
        self._rows, offsets = model.lexicon.rows_of(words.vocabulary)
        sizes = np.diff(offsets)
        codes = (np.cumsum(sizes > 0) * (sizes > 0)).astype(np.int32)
        self._codes = np.append(codes[words.codes], 0)
        self._size = codes.max() + 1
        # Each word has two slots: one for its word embedding and one for its pooled n-gram embeddings.
        self._slots = 2 * np.repeat(codes, sizes) + (
            self._rows >= len(model.lexicon.words)
        )
        self._scales = (
            np.bincount(self._slots)[self._slots, None].astype(np.float32) ** -0.5
        )

    def windows(self, text_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected texts' word codes, one column per sliding window, and each text's column offset."""
        window = self._model.window
        stride = self._model.stride
        starts = self._offsets[text_indices]
        ends = self._offsets[text_indices + 1]
        counts = 1 + np.maximum(ends - starts - window + stride - 1, 0) // stride
        positions = (
            np.repeat(starts, counts)
            + stride * concat_ranges(np.zeros_like(counts), counts)
            + np.arange(window)[:, None]
        )
        return self._codes[
            np.where(positions < np.repeat(ends, counts), positions, -1)
        ], lengths_to_offsets(counts)

    def _vectors(self) -> np.ndarray:
        scaled_embeddings = self._model.weights["embedding"][self._rows] * self._scales
        return _scatter_add(self._slots, scaled_embeddings, 2 * self._size).reshape(
            self._size, -1
        )

    def logits(self, windows: np.ndarray) -> np.ndarray:
        vectors = self._vectors()
        split_indices = range(_WINDOW_BATCH_SIZE, windows.shape[1], _WINDOW_BATCH_SIZE)
        inputs = (
            vectors.take(batch, axis=0).swapaxes(1, 2)
            for batch in np.split(windows, split_indices, axis=1)
        )
        return np.concatenate(
            [ForwardPass(self._model.weights, batch).logits for batch in inputs]
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray, label_noise: float
    ) -> Weights:
        weights = self._model.weights
        forward = ForwardPass(
            weights, self._vectors()[windows].swapaxes(1, 2), traced=True
        )
        gradients, d_inputs = forward.gradients(
            noisy_label_gradient(forward.logits, labels, label_noise) / len(labels)
        )
        d_words = _scatter_add(
            windows.ravel(),
            d_inputs.swapaxes(1, 2).reshape(windows.size, -1),
            self._size,
        )
        d_embeddings = d_words.reshape(2 * self._size, -1)[self._slots] * self._scales
        return {
            **gradients,
            "embedding": _scatter_add(
                self._rows, d_embeddings, len(weights["embedding"])
            ),
        }


def _scatter_add(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(indices, column, size) for column in rows.T]
    ).astype(np.float32)


def _deduplicate_by_minhash(
    texts: pa.Array | pa.ChunkedArray, labels: np.ndarray
) -> np.ndarray:
    """Return one text index per (MinHash, label), so the words of a heavily duplicated text do not look predictive."""
    min_hashes = [
        shingles[0]
        for text_slice in iter_slices(texts)
        for shingles in ngram_sets(text_slice, 5)
    ]
    keys = np.column_stack([np.array(min_hashes, np.uint64), labels.astype(np.uint64)])
    return np.unique(keys, axis=0, return_index=True)[1]


def train(
    texts: pa.Array | pa.ChunkedArray,
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train the model. If either class is missing, return a constant model that predicts the smoothed class prior."""
    rng = np.random.default_rng(config.seed)
    unique_indices = _deduplicate_by_minhash(texts, labels)
    words = tokenize_words(texts)
    clean = unique_indices[labels[unique_indices] == 0]
    toxic = unique_indices[labels[unique_indices] == 1]
    release_memory()
    lexicon, feature_scores = build_lexicon(
        words, clean, toxic, config.common_words, config.telling_inputs
    )
    weights = init_weights(2 * config.embedding, config.hidden, rng)
    weights["embedding"] = rng.normal(
        0, 0.02, (len(feature_scores), config.embedding)
    ).astype(np.float32)
    weights["embedding"][:, 0] += feature_scores / 2
    weights["output_bias"][:] = np.log((len(toxic) + 0.5) / (len(clean) + 1.5))
    model = ToxicityModel(lexicon, weights, config.window, config.stride)
    if not (len(clean) and len(toxic)):
        weights["output"][:] = 0
        return model

    encoded = _EncodedTexts(model, words)
    optimizer = Adam(weights)
    initial_embeddings = weights["embedding"].copy()
    for step in range(config.steps):
        batch = np.concatenate(
            [
                rng.choice(toxic, config.batch_toxic),
                rng.choice(clean, config.batch_clean),
            ]
        )
        windows, offsets = encoded.windows(batch)
        top_windows = offsets[:-1] + [
            logits.argmax()
            for logits in np.split(encoded.logits(windows), offsets[1:-1])
        ]
        gradients = encoded.gradients(
            windows[:, top_windows], labels[batch], config.label_noise
        )
        # Regularize towards the initial embeddings, or benign words drift and inflate window scores in long texts.
        gradients["embedding"] += config.penalty * (
            weights["embedding"] - initial_embeddings
        )
        optimizer.step(gradients, config.rate * (1 - step / config.steps))
    return model


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit the model on labelled documents, sampled by key hash up to the limits in `config`.

    Labels other than 0 and 1, null keys and labels with no matching document are ignored. A key with conflicting
    labels is treated as toxic.
    """
    int_labels_df = project(
        labels, key=quoted(key), label=f"try_cast({quoted(label)} AS int)"
    )
    valid_labels_df = aggregate(
        int_labels_df.filter("label IN (0, 1)"), ["key"], label="max(label)"
    )
    matched_df = with_columns(
        valid_labels_df.join(project(docs, key=quoted(key)).distinct(), "key"),
        draw="xxhash64(key)",
    )
    sampled_keys_df = union_all(
        matched_df.filter(f"label = {value}")
        .orderBy("draw", "key")
        .limit(config.sample_texts)
        for value in (0, 1)
    )
    texts_df = project(docs, key=quoted(key), text=sanitize_text(text)).join(
        F.broadcast(sampled_keys_df), "key"
    )
    within_limit_df = texts_df.filter(f"octet_length(text) <= {config.sample_bytes}")
    deduped_df = aggregate(within_limit_df, ["label", "text"], draw="min(draw)")
    window = "OVER (PARTITION BY label ORDER BY draw, text)"
    ranked_df = with_columns(
        deduped_df,
        place=f"row_number() {window}",
        bytes=f"sum(octet_length(text)) {window}",
    )
    sample_df = ranked_df.filter(
        f"place <= {config.sample_texts} AND bytes <= {config.sample_bytes}"
    )
    return _train_on_executor(
        sample_df.repartition(1).sortWithinPartitions("label", "place"), config
    )


def _train_on_executor(sample_df: DataFrame, config: TrainingConfig) -> ToxicityModel:
    """Train on an executor and collect only the model, so the driver never holds the sample in memory."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            table = pa.Table.from_batches(all_batches)
            model = train(table["text"], table["label"].to_numpy(), config)
            del all_batches, table
            release_memory()
            yield pa.record_batch(
                {
                    "model": [
                        pickle.dumps(
                            (model.lexicon.words, model.lexicon.grams, model.weights)
                        )
                    ]
                }
            )

    model_rows = (
        sample_df.select("text", "label").mapInArrow(fit, "model binary").collect()
    )
    if not model_rows:
        return train(pa.array([], pa.string()), np.zeros(0), config)
    words, ngrams, weights = pickle.loads(model_rows[0].model)
    return ToxicityModel(Lexicon(words, ngrams), weights, config.window, config.stride)


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Return a column with the probability, from 0 to 1, that the text as a whole is toxic.

    The score depends only on the text, so duplicate rows get the same score and other columns are ignored. A null or
    empty text is scored as a single window of padding.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [model.score(text_slice) for text_slice in iter_slices(texts)]
                )
            )

    limit_arrow_batch_size(SparkSession.active())
    # The UDF is deterministic. The flag only stops Spark from inlining the call into every expression that uses it.
    return score.asNondeterministic()(F.expr(sanitize_text(text)))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Keep rows scoring strictly below `threshold`, with all columns unchanged. Empty input yields empty output."""
    return docs.filter(toxicity_score(model, text) < threshold)
