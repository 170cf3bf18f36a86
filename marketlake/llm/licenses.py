"""Licence detection with a trained paragraph classifier.

Sparse logistic regressions on n-grams of up to three words predict whether a paragraph contains licence terms, and of
which families. A family is reported only if its calibrated probability meets a threshold tuned on licences outside
the catalogue and one of its templates matches the paragraph. Terms that match no family are reported as `unknown`.

The weights are compiled into SQL, so a corpus is scanned in one pass of built-in expressions, without a shuffle and
without Python on the executors.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.sql import literal, is_in
from marketlake.llm import license_texts
from marketlake.llm.license_texts import FAMILIES, STOP_WORDS, UNKNOWN
from marketlake.llm.spans import bind_variables
from marketlake.llm.training import fit_platt_scaling, sigmoid
from marketlake.llm.words import sanitize_text
from marketlake.operators.frames import with_columns, from_rows, project

# A paragraph ends at a blank line or a line that ends a sentence, so line-wrapped notices are not split.
_PARAGRAPH_END = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|[ \t\r]*+\n)\s*+"
_WORDS = f"regexp_extract_all(lower(paragraph), {literal(r'[\p{L}\p{N}]+')}, 0)"
_NGRAMS = """array_distinct(concat(
    words,
    transform(slice(words, 2, size(words)), (word, nth) -> concat_ws(' ', words[nth], word)),
    transform(slice(words, 3, size(words)), (word, nth) -> concat_ws(' ', words[nth], words[nth + 1], word))))"""

_DEFAULT_EXAMPLES = 8000
_MAX_FEATURES = 4096
_STEPS = 1500
_BATCH_SIZE = 128
_L1 = 3e-5
_MIN_WEIGHT = 0.05


@dataclass(frozen=True)
class LicenseModel:
    """Classifier parameters as calibrated log odds: index 0 is for any licence terms, followed by one per family."""

    families: list[str]
    bias: list[float]
    weights: dict[str, list[float]]
    threshold: float
    templates: dict[str, list[list[str]]]


def _build_presence_matrix(
    ngram_lists: Sequence[list[str]], feature_index: dict[str, int]
) -> np.ndarray:
    matrix = np.zeros((len(ngram_lists), len(feature_index)), bool)
    for row, ngrams in zip(matrix, ngram_lists):
        row[[feature_index[ngram] for ngram in ngrams if ngram in feature_index]] = True
    return matrix


def _fit_sparse_regressions(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one L1-regularized logistic regression per target using proximal AdaGrad."""
    rng = np.random.default_rng(0)
    design_matrix = np.column_stack([features, np.ones(len(features), bool)])
    weights = np.zeros((design_matrix.shape[1], targets.shape[1]), np.float32)
    squared_gradient_sum = np.full_like(weights, 1e-3)
    for _ in range(_STEPS):
        batch_indices = rng.integers(len(design_matrix), size=_BATCH_SIZE)
        batch = design_matrix[batch_indices].astype(np.float32)
        gradient = (
            batch.T @ (sigmoid(batch @ weights) - targets[batch_indices]) / _BATCH_SIZE
        )
        squared_gradient_sum += gradient**2
        learning_rates = 1 / np.sqrt(squared_gradient_sum)
        weights -= learning_rates * gradient
        weights[:-1] -= np.clip(
            weights[:-1], -_L1 * learning_rates[:-1], _L1 * learning_rates[:-1]
        )
    # Prune small weights from the last batches that the L1 penalty has not yet shrunk to zero.
    return weights[:-1] * (np.abs(weights[:-1]) >= _MIN_WEIGHT), weights[-1]


def _with_ngrams(paragraphs: DataFrame) -> DataFrame:
    return project(
        paragraphs,
        "label",
        grams=bind_variables(_NGRAMS, paragraph=sanitize_text("text"), words=_WORDS),
    )


def fit_licenses(
    examples: DataFrame,
    templates: Mapping[str, Sequence[str]],
    max_examples: int = 20_000,
    max_false_positive_rate: float = 0.01,
) -> LicenseModel:
    """Fit a model on `text` paragraphs whose `label` is a family in `templates`, another licence, or null for prose.

    At most `max_examples` rows are sampled by hash. A quarter are held out to calibrate the probabilities and set the
    threshold, so that at most `max_false_positive_rate` of the other licences are misclassified as a known family.
    """
    rows = (
        with_columns(_with_ngrams(examples), draw="xxhash64(grams)")
        .orderBy("draw", "label")
        .limit(max_examples)
        .collect()
    )
    is_holdout = np.array([row.draw % 4 == 0 for row in rows], bool)
    if is_holdout.all() or not is_holdout.any():
        raise ValueError("there are too few examples to fit and calibrate a model")
    counts = Counter(
        ngram
        for row in rows
        for ngram in row.grams
        if not STOP_WORDS.issuperset(ngram.split())
    )
    frequent_ngrams = (
        ngram for ngram, count in counts.most_common(_MAX_FEATURES) if count >= 8
    )
    feature_index = {ngram: column for column, ngram in enumerate(frequent_ngrams)}
    families = list(templates)
    features = _build_presence_matrix([row.grams for row in rows], feature_index)
    targets = np.array(
        [
            [row.label is not None, *(row.label == family for family in families)]
            for row in rows
        ]
    )

    weights, bias = _fit_sparse_regressions(features[~is_holdout], targets[~is_holdout])
    features, targets = features[is_holdout], targets[is_holdout]
    slopes, intercepts = np.array(
        [
            fit_platt_scaling(*head)
            for head in zip((features @ weights + bias).T, targets.T)
        ]
    ).T
    weights, bias = weights * slopes, bias * slopes + intercepts
    unknown_license_probs = sigmoid(
        features[targets[:, 0] & ~targets[:, 1:].any(axis=1)] @ weights + bias
    )[:, 1:].max(axis=1)
    threshold = max(
        0.5,
        (
            float(np.quantile(unknown_license_probs, 1 - max_false_positive_rate))
            if len(unknown_license_probs)
            else 0
        ),
    )

    template_texts = [
        (text, family) for family in families for text in templates[family]
    ]
    template_rows = _with_ngrams(
        from_rows(examples.sparkSession, template_texts, "text string, label string")
    ).collect()
    return LicenseModel(
        families,
        bias.round(4).tolist(),
        {
            ngram: row.round(4).tolist()
            for ngram, row in zip(feature_index, weights)
            if row.any()
        },
        threshold,
        {
            family: [row.grams for row in template_rows if row.label == family]
            for family in families
        },
    )


@functools.lru_cache(maxsize=1)
def default_license_model(spark: SparkSession) -> LicenseModel:
    """Fit a model for the families in `license_texts` on paragraphs generated from their names and wording."""
    examples = from_rows(
        spark,
        license_texts.generate_examples(_DEFAULT_EXAMPLES),
        "text string, label string",
    )
    return fit_licenses(
        examples,
        {name: family.names + family.wording for name, family in FAMILIES.items()},
    )


def _array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _findings_expr(model: LicenseModel, min_overlap: float) -> str:
    """Build the SQL expression for a paragraph's findings, given its `words` and its index, `place`."""
    # Encode the weights as one literal so they add a single node to the query plan instead of thousands.
    weights_literal = literal(
        ",".join(
            f"{ngram}:{' '.join(map(repr, row))}"
            for ngram, row in model.weights.items()
        )
    )
    log_odds = f"""aggregate(
        filter(grams, gram -> {is_in("gram", model.weights)}), {_array(map(literal, model.bias))},
        (sums, gram) -> zip_with(sums, split(str_to_map({weights_literal})[gram], ' '), (sum, term) -> sum + double(term)))"""
    templates = _array(
        _array(_array(map(literal, ngrams)) for ngrams in model.templates[family])
        for family in model.families
    )
    overlap = f"""array_max(transform(
        {templates}[nth], template -> try_divide(size(array_intersect(grams, template)), size(template))))"""
    candidate_findings = f"""transform({_array(map(literal, model.families))}, (family, nth) -> struct(
        place AS paragraph, family AS family, chances[nth + 1] AS chance,
        if(chances[nth + 1] >= {model.threshold!r}D, {overlap}, NULL) AS template_overlap))"""
    unknown_finding = f"""struct(
        place AS paragraph, '{UNKNOWN}' AS family, chances[0] AS chance, double(NULL) AS template_overlap)"""
    return bind_variables(
        f"CASE WHEN size(confirmed) > 0 THEN confirmed WHEN chances[0] >= 0.5 THEN array({unknown_finding}) ELSE array() END",
        grams=_NGRAMS,
        chances=f"transform({log_odds}, odds -> 1 / (1 + exp(-odds)))",
        confirmed=f"filter({candidate_findings}, finding -> finding.template_overlap >= {float(min_overlap)!r}D)",
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel | None = None,
    min_overlap: float = 0.6,
    text_col: str = "text",
    output: str = "licenses",
) -> DataFrame:
    """Add or replace the `output` column with the licences detected in each paragraph of the full text.

    Each finding has `paragraph` (0-based), `family`, `chance` (the probability) and `template_overlap`, the fraction
    of the closest template's n-grams found in the paragraph (null for `unknown`). A paragraph may match several
    families, which are listed in the model's order.

    Null and empty texts have no findings. Rows are scored independently, so all are kept, including duplicates and
    nulls. Empty input produces empty output.
    """
    model = model or default_license_model(docs.sparkSession)
    # Every weighted n-gram contains an anchor word. A paragraph with none scores only the bias, which means no licence.
    anchors = sorted(
        {
            max(sorted(set(ngram.split()) - STOP_WORDS), key=len)
            for ngram in model.weights
        }
    )
    has_anchor = f"exists(words, word -> {is_in('word', anchors)})"
    findings = bind_variables(
        f"if({has_anchor}, {_findings_expr(model, min_overlap)}, array())", words=_WORDS
    )
    paragraphs = f"split({sanitize_text(text_col)}, {literal(_PARAGRAPH_END)})"
    return with_columns(
        docs,
        **{
            output: f"flatten(transform({paragraphs}, (paragraph, place) -> {findings}))"
        },
    )
