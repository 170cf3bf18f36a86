from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm import queries, queries_sql
from marketlake.llm.components import connected_components
from marketlake.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join
from marketlake.llm.minhash import Banding, band_keys, ngram_sets
from marketlake.operators.frames import from_rows
from tests.llm.corpus import make_documents, prose, with_conflicting_columns
from tests.support import assert_matches_sql, sample_dir, values, work_done


def brute_force(texts: list[str], n: int, threshold: float) -> list[tuple]:
    tokenized = [text.lower().split() for text in texts]
    ngrams = [
        {
            tuple(tokens[start : start + n])
            for start in range(max(len(tokens) - n + 1, 1))
        }
        for tokens in tokenized
    ]
    labels, degrees = list(range(len(texts))), [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(ngrams[a] & ngrams[b]) / len(ngrams[a] | ngrams[b]) >= threshold:
            degrees[a], degrees[b], (low, high) = (
                degrees[a] + 1,
                degrees[b] + 1,
                sorted((labels[a], labels[b])),
            )
            labels = [low if label == high else label for label in labels]
    return list(zip(range(len(texts)), labels, degrees))


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose(rng, 1)
    return " ".join(words)


def test_banding_maximizes_rows_per_band_for_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 128) == Banding(bands=24, rows=5)
    assert Banding(21, 6).recall(0.8) < 0.9999 and Banding(23, 5).recall(0.8) < 0.9999
    with pytest.raises(ValueError, match="at least 88 hashes"):
        Banding.for_recall(0.1, 0.9999, 16)


def test_band_collisions_match_binomial_mean_and_variance():
    rng = random.Random(0)
    parts = [(prose(rng, 10), prose(rng, 84), prose(rng, 10)) for _ in range(3000)]
    sides = (
        [f"{prefix} {shared}" for prefix, shared, _ in parts],
        [f"{shared} {suffix}" for _, shared, suffix in parts],
    )
    left, right = (
        band_keys(ngram_sets(pa.array(side), 5), Banding(24, 5)) for side in sides
    )
    collisions = (left == right).sum(axis=1)
    probability = 0.8**5
    assert collisions.mean() == pytest.approx(24 * probability, rel=0.03)
    assert collisions.var() == pytest.approx(
        24 * probability * (1 - probability), rel=0.1
    )


def test_near_duplicate_classes_match_reference_sql(spark):
    input_dir = sample_dir("sf0.01")
    assert_matches_sql(
        queries.near_duplicate_classes(spark, input_dir),
        input_dir,
        queries_sql.NEAR_DUPLICATE_CLASSES,
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(n=3, threshold=0.7, block_texts=20)],
)
def test_clusters_edit_chains_and_shared_passages_match_brute_force(spark, similarity):
    rng = random.Random(1)
    base = prose(rng, 150)
    passage = prose(rng, 60)
    chain = [prose(rng, 100)]
    for _ in range(60):
        chain.append(apply_random_edits(chain[-1], rng, 1))
    texts = (
        [apply_random_edits(base, rng, rng.randint(0, 4)) for _ in range(150)]
        + chain
        + chain[:5]
    )
    texts += [f"{passage} {prose(rng, rng.randint(3, 30))}" for _ in range(80)] + [
        prose(rng, 50) for _ in range(30)
    ]
    rng.shuffle(texts)
    actual = values(jaccard_join(make_documents(spark, enumerate(texts)), similarity))
    assert actual == brute_force(texts, similarity.n, similarity.threshold)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    """Comparing all pairs of 10-text blocks would shuffle each of the 3000 texts 300 times."""
    rng = random.Random(3)
    base = prose(rng, 100)
    texts = [f"{base} visitor {number}" for number in range(3000)] + [
        f"{base} {prose(rng, 15)}",
        prose(rng, 100),
    ]
    with work_done(spark) as metrics:
        actual = values(
            jaccard_join(
                make_documents(spark, enumerate(texts)),
                SimilarityConfig(block_texts=10),
            )
        )
    assert actual == [*((doc_id, 0, 3000) for doc_id in range(3001)), (3001, 3001, 0)]
    assert metrics["shuffled_records"] < 3000 * 100


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    rng = random.Random(2)
    long_text = prose(rng, 100_000)
    other_text = prose(rng, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two WORDS "),
        (6, "two"),
        (7, "again"),
        (7, "again"),
    ]
    rows += [
        (None, "again"),
        (None, "alone"),
        (8, long_text),
        (9, f"new start {long_text}"),
        (10, f"{long_text} {other_text}"),
    ]
    rows += [
        (11, "a b c d e f g h"),
        (12, "a b c d e f g h i"),
        (12, "same key, other text"),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    assert values(jaccard_join(docs_df)) == [
        (None, None, 0),
        (None, 7, 2),
        (1, 1, 2),
        (2, 1, 2),
        (3, 1, 2),
        (4, 4, 1),
        (5, 4, 1),
        (6, 6, 0),
        (7, 7, 2),
        (7, 7, 2),
        (8, 8, 1),
        (9, 8, 1),
        (10, 10, 0),
        (11, 11, 1),
        (12, 11, 1),
        (12, 12, 0),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and set(deduped_df.collect()) <= set(
        docs_df.collect()
    )
    assert values(deduped_df, "doc_id") == [
        (None,),
        (1,),
        (4,),
        (6,),
        (7,),
        (8,),
        (10,),
        (11,),
        (12,),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join(make_documents(spark, [])).isEmpty()


def test_each_long_chain_forms_one_connected_component(spark):
    edges = [(node, node + 2) for node in range(120)]
    nodes, components = np.array(
        values(connected_components(from_rows(spark, edges, "a bigint, b bigint")))
    ).T
    assert nodes.tolist() == list(range(122))
    assert (
        len(set(components[::2])) == len(set(components[1::2])) == 1
        and components[0] != components[1]
    )
