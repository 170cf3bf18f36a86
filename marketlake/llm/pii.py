"""PII detection and redaction using gradient boosting over candidate spans.

High-recall matchers generate candidate spans, which may overlap. Boosted trees score each candidate on its format and
context, and those that meet a calibrated per-kind threshold are added to the unambiguous matches. The trees are
compiled to SQL, so a corpus is processed in one pass of built-in expressions, with no shuffle and no Python on the
executors.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.sql import literal, quoted
from marketlake.llm import pii_examples
from marketlake.llm.boosting import BoostedTrees
from marketlake.llm.pii_candidates import (
    CERTAIN_FINDERS,
    TEXT_PRECHECKS,
    FEATURES,
    KINDS,
    CANDIDATE_FINDERS,
)
from marketlake.llm.spans import (
    find_all_matches,
    bind_variables,
    drop_contained_spans,
    replace_spans,
)
from marketlake.llm.training import fit_platt_scaling, sigmoid
from marketlake.llm.words import sanitize_text
from marketlake.operators.frames import with_columns, from_rows, project

_FEATURES = f"array({', '.join(f'int({feature})' for feature in FEATURES.values())})"
_DEFAULT_EXAMPLES = 8000


@dataclass(frozen=True)
class PiiModel:
    """Classifier that accepts a candidate if sigmoid(slope * margin + shift) meets the threshold for its kind."""

    trees: BoostedTrees
    slope: float
    shift: float
    thresholds: dict[str, float]


def _select_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """Return the lowest threshold of at least 0.5 that achieves `precision` on the held-out candidates."""
    for threshold in np.arange(50, 100) / 100:
        accepted_labels = labels[probs >= threshold]
        if accepted_labels.sum() >= precision * len(accepted_labels):
            return float(threshold)
    return 1.0


def fit_pii(
    examples: DataFrame, precision: float = 0.95, max_candidates: int = 100_000
) -> PiiModel:
    """Fit a PII model on rows of `text` and ground-truth `spans`, each a struct of `start`, `end` and `kind`.

    Up to `max_candidates` candidates are sampled by hash. Candidates from about 75% of the texts train the trees. The
    rest are held out to calibrate the probabilities and choose each kind's threshold for the target precision.
    """
    texts = project(
        examples, text=sanitize_text("text"), truth="coalesce(spans, array())"
    )
    matches = project(
        texts,
        "truth",
        draw="xxhash64(text)",
        hit=f"explode_outer({bind_variables(find_all_matches(CANDIDATE_FINDERS), **TEXT_PRECHECKS)})",
    )
    labelled = project(
        matches.filter("hit IS NOT NULL"),
        "draw",
        kind="hit.kind",
        label="exists(truth, span -> span.start = hit.start AND span.end = hit.end AND span.kind = hit.kind)",
        features=_FEATURES,
    )
    rows = labelled.orderBy(*labelled.columns).limit(max_candidates).collect()
    if len({row.draw % 4 == 0 for row in rows}) < 2:
        raise ValueError(
            "the examples hold too few candidates to fit and calibrate a model"
        )
    text_hashes, kinds, labels, features = map(np.array, zip(*rows))
    held_out = text_hashes % 4 == 0
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    margins, kinds, labels = (
        trees.margins(features[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(probs[kinds == kind], labels[kinds == kind], precision)
        for kind in KINDS
    }
    return PiiModel(trees, slope, intercept, thresholds)


@functools.lru_cache(maxsize=1)
def default_pii_model(spark: SparkSession) -> PiiModel:
    """Fit a model for common Western formats on synthetic text. Training on your own labelled data works better."""
    return fit_pii(
        from_rows(
            spark,
            pii_examples.generate_examples(_DEFAULT_EXAMPLES),
            pii_examples.SCHEMA,
        )
    )


def _spans_expr(model: PiiModel) -> str:
    """Return a SQL expression for all PII spans in the non-null `text`, sorted by position."""

    def build_span_struct(certain: bool, prob_expr: str) -> str:
        return f"struct(hit.start AS start, hit.end AS end, hit.kind AS kind, {certain} AS certain, {prob_expr} AS chance)"

    logit_expr = (
        f"{model.slope!r}D * {model.trees.as_sql('features')} + {model.shift!r}D"
    )
    prob_expr = bind_variables(f"1 / (1 + exp(-({logit_expr})))", features=_FEATURES)
    scored_candidates = f"transform({find_all_matches(CANDIDATE_FINDERS)}, hit -> {build_span_struct(False, prob_expr)})"
    thresholds = ", ".join(
        f"{literal(kind)}, {threshold!r}D"
        for kind, threshold in model.thresholds.items()
    )
    return bind_variables(
        f"sort_array(concat(sure, {drop_contained_spans('likely', 'sure')}))",
        **TEXT_PRECHECKS,
        sure=f"transform({find_all_matches(CERTAIN_FINDERS)}, hit -> {build_span_struct(True, '1D')})",
        likely=f"filter({scored_candidates}, proposal -> proposal.chance >= map({thresholds})[proposal.kind])",
    )


def find_pii(
    docs: DataFrame,
    model: PiiModel | None = None,
    text: str = "text",
    output: str = "pii",
) -> DataFrame:
    """Add or replace the `output` column with the PII spans found in the full text, sorted by position.

    Each span has `start`, `end`, `kind`, `certain` and `chance`. All unambiguous matches are reported, even if they
    overlap. Candidates contained in another span are dropped; if two have the same bounds, the first by kind is kept.

    Null and empty texts have no spans. Rows are processed independently and all are preserved, including duplicates
    and nulls. Empty input returns an empty DataFrame.
    """
    spans = _spans_expr(model or default_pii_model(docs.sparkSession))
    return with_columns(
        docs, **{output: bind_variables(spans, text=sanitize_text(text))}
    )


def redact_pii(
    docs: DataFrame, model: PiiModel | None = None, text: str = "text"
) -> DataFrame:
    """Replace the spans detected by `find_pii` with placeholders such as `[EMAIL]`, merging overlapping spans.

    All rows and all other columns are preserved. Null text remains null.
    """
    spans = _spans_expr(model or default_pii_model(docs.sparkSession))
    redacted = bind_variables(
        replace_spans("text", "found", "concat('[', upper(span.kind), ']')"),
        text=sanitize_text(text),
        found=spans,
    )
    return with_columns(docs, **{text: f"if({quoted(text)} IS NULL, NULL, {redacted})"})
