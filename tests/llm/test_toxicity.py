from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from marketlake.llm import queries
from marketlake.llm.gru import ForwardPass, init_weights
from marketlake.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    toxicity_score,
)
from marketlake.llm.training import noisy_label_gradient, sigmoid
from marketlake.operators.frames import with_columns, from_rows
from tests.llm.corpus import (
    make_documents,
    write_input_tables,
    physical_plan,
    prose,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir, values

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic insults used as toxic vocabulary in the tests.
INSULTS = ["zorgwit", "zorgnut", "zorgpox", "squonk"]


def insulting(draw: random.Random, words: int) -> str:
    return " ".join(
        f"{prose(draw, words // 3)} {draw.choice(INSULTS)}" for _ in range(3)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        (prose if doc_id % 4 else insulting)(rng, rng.randint(9, 200))
        for doc_id in range(400)
    ]
    docs_df = make_documents(spark, enumerate(texts))
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(410)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
        (5, 0),
    ]
    return fit_toxicity(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(from_rows(spark, label_rows, LABELS_SCHEMA)),
        TrainingConfig(sample_texts=200),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(value, 0.1) for name, value in init_weights(4, 3, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 2))
    logit_gradients = np.array([0.7, -1.3])
    weight_gradients, input_gradients = ForwardPass(
        weights, inputs, traced=True
    ).gradients(logit_gradients)
    for value, gradient in [
        (inputs, input_gradients),
        *((weights[name], weight_gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(value.shape):
            baseline = ForwardPass(weights, inputs).logits @ logit_gradients
            value[index] += 1e-7
            assert (
                ForwardPass(weights, inputs).logits @ logit_gradients - baseline
            ) / 1e-7 == pytest.approx(gradient[index], abs=1e-4)


@pytest.mark.parametrize("noise", [0, 0.03])
def test_noisy_label_gradient_matches_finite_differences(noise):
    logits = np.array([-9, -1, 0.5, 4, -2, 9])
    labels = np.array([1, 1, 1, 0, 0, 0])

    def compute_loss(input_logits: np.ndarray) -> np.ndarray:
        toxic_label_prob = noise + (1 - 2 * noise) * sigmoid(input_logits)
        return -np.log(np.where(labels, toxic_label_prob, 1 - toxic_label_prob))

    gradients = noisy_label_gradient(logits, labels, noise)
    assert gradients == pytest.approx(
        (compute_loss(logits + 1e-5) - compute_loss(logits)) / 1e-5, abs=1e-4
    )
    assert (np.abs(gradients[[0, -1]]) < 0.01).all() == (noise > 0)


def test_recall_and_false_positive_rate_on_held_out_documents(spark):
    result_df = queries.toxicity_scores(spark, sample_dir("sf0.1"))
    assert physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(result_df)
    rows = result_df.collect()
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in sample_rows("labels", "sf0.1")
    }
    assert len(rows) == len(sample_rows("documents", "sf0.1"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    predictions_and_labels = [
        (row.predicted, labels_by_id[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    predicted, actual = np.array(predictions_and_labels).T
    assert (
        predicted[actual == 1].mean() >= 0.88 and predicted[actual == 0].mean() <= 0.005
    )


def test_scores_ignore_held_out_labels_and_other_columns(spark, tmp_path):
    original_dir = sample_dir("sf0.01")
    docs_df, labels_df = (
        queries.read_corpus_table(spark, original_dir, name)
        for name in ("documents", "labels")
    )
    modified_dir = write_input_tables(
        tmp_path,
        documents=with_columns(docs_df, lang="'xx'", source="string(NULL)"),
        labels=with_columns(
            labels_df, toxic=f"if({queries.HELD_OUT}, 1 - toxic, toxic)"
        ),
    )
    assert_same_rows(
        *(
            queries.toxicity_scores(spark, input_dir).collect()
            for input_dir in (modified_dir, original_dir)
        )
    )


def test_detects_toxic_passage_at_any_position_in_long_text(spark, model):
    rng = random.Random(1)
    clean_text = prose(rng, 50_000)
    toxic_text = insulting(rng, 30)
    texts = [
        clean_text,
        None,
        "",
        "?!",
        f"{toxic_text} {clean_text}",
        f"{clean_text} {toxic_text} {clean_text}",
        f"{clean_text} {toxic_text}",
    ]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*enumerate(texts), (None, "ab"), (None, "ab")])
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and values(filtered_df, "doc_id") == [
        (None,),
        (None,),
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_character_features_generalize_to_unseen_spellings(spark, model):
    docs_df = make_documents(spark, [(1, "abc ZORGWITS, def «zorgling» ghi zorgnutty")])
    assert docs_df.select(toxicity_score(model)).first()[0] > 0.5


@pytest.mark.parametrize(
    ("rows", "marks"),
    [([], []), ([(1, "text"), (None, None)], []), ([(1, ""), (2, "a")], [(1, 0)])],
)
def test_predicts_non_toxic_when_a_label_class_is_missing(spark, tmp_path, rows, marks):
    input_dir = write_input_tables(
        tmp_path,
        documents=make_documents(spark, rows),
        labels=from_rows(spark, marks, LABELS_SCHEMA),
    )
    assert values(queries.toxicity_scores(spark, input_dir), "predicted") == [
        (0,)
    ] * len(rows)
