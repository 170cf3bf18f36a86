from __future__ import annotations

import math

import numpy as np
import pytest

from marketlake.llm import learned_index, queries, queries_sql, vectors
from marketlake.llm.router import partition_graph, build_knn_graph
from marketlake.llm.vectors import select_valid_vectors
from marketlake.llm.voronoi import TilingConfig, exact_top_k, route_to_tiles
from marketlake.operators.frames import from_rows
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    write_input_tables,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, sample_dir, values

EDGE_CASE_ROWS = [
    (0, [1.0, 0.0]),
    (1, [0.5, 0.5]),
    (1, [0.5, 0.5]),
    (2, [0.5, -2.0]),
    (3, [2.0]),
    (4, [-0.001, 1.0, 9.0]),
    (5, None),
    (6, [1.0, None]),
    (7, [math.nan, 1.0]),
    (8, [math.inf, 1.0]),
    (9, [1e300, 1e300]),
    (None, [5.0, 5.0]),
    (100, [0.0, 0.0]),
    (200, None),
]


def brute_force(points: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    rows = []
    for query_id in range(0, len(points), query_stride):
        scores = (points * points[query_id]).sum(axis=1)
        top_k_ids = [
            neighbour_id
            for neighbour_id in np.argsort(-scores, kind="stable").tolist()
            if neighbour_id != query_id
        ][:k]
        rows += [
            (query_id, rank, neighbour_id, scores[neighbour_id].item())
            for rank, neighbour_id in enumerate(top_k_ids, 1)
        ]
    return rows


def make_clustered_points(count: int, cluster_std: float) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(20, 16))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(20, size=count)] + cluster_std * rng.normal(
        size=(count, 16)
    )


def make_search_vectors(spark, points: np.ndarray, scale: int | None = None):
    return select_valid_vectors(
        from_rows(spark, enumerate(points.tolist()), EMBEDDINGS_SCHEMA),
        "vec_id",
        "embedding",
        scale,
    )


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_exact_neighbours_match_reference_sql(spark):
    input_dir = sample_dir("sf0.1")
    assert_matches_sql(
        queries.exact_neighbours(spark, input_dir),
        input_dir,
        queries_sql.EXACT_NEIGHBOURS,
    )


def test_exact_search_handles_ties_varying_norms_skew_and_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(vectors, "_LISTS_PER_MERGE", 3)
    points = make_clustered_points(1500, 0.05) * np.random.default_rng(1).uniform(
        0.2, 3, (1500, 1)
    )
    points[::3] = points[0]
    vectors_df = make_search_vectors(spark, points, scale=4)
    result_df = exact_top_k(
        vectors_df.filter("id % 7 = 0"), vectors_df, 5, TilingConfig(tile_rows=100)
    )
    assert values(result_df) == brute_force(np.floor(4 * points).astype(int), 7, 5)


def test_bounds_prune_most_query_groups_for_clustered_vectors(spark):
    points = make_clustered_points(3000, 0.01)
    tiling = TilingConfig(tile_rows=150)
    vectors_df = make_search_vectors(spark, points)
    routed_df = route_to_tiles(
        vectors_df.filter("id % 2 = 0"), vectors_df, 5, tiling
    ).vectors
    assert routed_df.select(
        "block"
    ).distinct().count() == 10 and routed_df.count() < 0.3 * 10 * len(points)
    assert_same_rows(
        values(exact_top_k(vectors_df.filter("id % 2 = 0"), vectors_df, 5, tiling)),
        brute_force(points, 2, 5),
    )


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    large_value = 2.0**30
    vectors_df = make_search_vectors(
        spark,
        np.array(
            [[large_value, 1], [large_value, 2], [large_value, 4], [large_value, 3]]
        ),
        scale=1,
    )
    assert values(exact_top_k(vectors_df.filter("id = 0"), vectors_df, 2)) == [
        (0, 1, 2, 2**60 + 4),
        (0, 2, 3, 2**60 + 3),
    ]


def test_exact_and_approximate_search_handle_edge_case_vectors(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        embeddings=with_conflicting_columns(
            from_rows(spark, EDGE_CASE_ROWS, EMBEDDINGS_SCHEMA)
        ),
    )
    assert values(queries.exact_neighbours(spark, input_dir)) == [
        (0, 1, 3, 131072),
        (0, 2, 1, 32768),
        (0, 3, 2, 32768),
        (0, 4, 100, 0),
        (0, 5, 4, -256),
        *((100, neighbour_id + 1, neighbour_id, 0) for neighbour_id in range(5)),
    ]
    expected = [(0, 1, 3, 2.0), (0, 2, 1, 0.5), (0, 3, 2, 0.5), (0, 4, 4, -0.001)]
    assert values(queries.approximate_neighbours(spark, input_dir)) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_search_returns_no_rows_without_queries_or_candidates(spark, tmp_path, rows):
    input_dir = write_input_tables(
        tmp_path, embeddings=from_rows(spark, rows, EMBEDDINGS_SCHEMA)
    )
    assert (
        queries.exact_neighbours(spark, input_dir).isEmpty()
        and queries.approximate_neighbours(spark, input_dir).isEmpty()
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = make_clustered_points(2000, 0.1)
    graph = build_knn_graph(points)
    labels = partition_graph(points, graph, 10, np.random.default_rng(0))
    assert 180 <= np.bincount(labels).min() and np.bincount(labels).max() <= 221
    assert (labels[graph] != labels[:, None]).mean() < 0.15


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_neighbours_meet_recall_target_with_exact_scores(spark, scale):
    rows = sorted(sample_rows("embeddings", scale), key=lambda row: row["vec_id"])
    points = np.array([row["embedding"] for row in rows])
    actual = values(queries.approximate_neighbours(spark, sample_dir(scale)))
    expected = brute_force(points, 20, 20)
    assert recall(actual, expected) >= 0.95 and [row[:2] for row in actual] == [
        row[:2] for row in expected
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        score == pytest.approx(points[query_id] @ points[neighbour_id], abs=1e-14)
        for query_id, _, neighbour_id, score in actual
    )


def test_index_needs_few_probes_for_clustered_vectors_and_splits_skewed_partitions(
    spark,
):
    points = make_clustered_points(3000, 0.05)
    points[::3] = points[0]
    vectors_df = make_search_vectors(spark, points)
    index = learned_index.build_index(vectors_df, sample_rows=1500)
    queries_df = vectors_df.filter("id % 20 = 0")
    probes = learned_index.probes_for_recall(index, queries_df, 10, 0.95)
    assert index.rows.count() == len(points) and probes <= index.router.parts / 5
    actual = values(learned_index.search(index, queries_df, 10, probes))
    assert recall(actual, brute_force(points, 20, 10)) >= 0.95
    assert (
        values(learned_index.search(index, queries_df, 10, probes, tile_rows=30))
        == actual
    )
