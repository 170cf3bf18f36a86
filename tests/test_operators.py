"""Compare operators with brute-force results, with input rows spread across many tasks."""

from __future__ import annotations

import itertools
import random
import statistics

import numpy as np
import pytest

from marketlake.operators.bloom import bloom_might_contain
from marketlake.operators.dedup import keep_first
from marketlake.operators.frames import from_rows, merge_on_keys
from marketlake.operators.geometric_median import compute_geometric_medians
from marketlake.operators.joins import KeySkew, broadcast_if_small, lookup
from marketlake.operators.kmeans import nearest_centre, fit_centres
from marketlake.operators.least_squares import fit_linear
from marketlake.operators.ordering import (
    with_dense_ranks,
    exact_median,
    with_running_total,
    top_k,
)
from tests.support import final_plan, find_min_mean_distance, values


@pytest.fixture(autouse=True)
def many_small_tasks(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="module")
def sales():
    """Return sales rows where about half tie at an amount of 5 and one group has a null key."""
    rng = random.Random(3)
    return [
        (
            sale_id,
            rng.choice(["a", "a", "a", "b", None]),
            rng.choice([5.0, rng.randrange(40) / 4]),
        )
        for sale_id in range(400)
    ]


@pytest.fixture
def sales_frame(spark, sales):
    return from_rows(spark, sales, "id INT, shop STRING, amount DOUBLE")


def test_keep_first_treats_null_keys_as_one_group(sales, sales_frame):
    last_id_by_shop = {shop: sale_id for sale_id, shop, _ in sales}
    assert (
        dict(values(keep_first(sales_frame, ["shop"], ["id DESC"]), "shop", "id"))
        == last_id_by_shop
    )


def test_top_k_breaks_ties_at_limit_by_key_and_sorts_nulls_last(spark):
    df = from_rows(
        spark, [("d", None), ("c", 1), ("b", 1), ("a", 2)], "name STRING, amount INT"
    )
    assert values(top_k(df, ["amount DESC", "name"], 2)) == [(1, "a", 2), (2, "b", 1)]
    assert values(top_k(df, ["amount", "name"], 9))[-1] == (4, "d", None)


def test_dense_ranks_preserve_ties_across_range_partitions(sales, sales_frame):
    def expected_rank(amount, shops):
        return 1 + len(
            {other for _, shop, other in sales if other > amount and shop in shops}
        )

    ranked_df = with_dense_ranks(
        sales_frame, "amount", "id", overall=(), in_shop=["shop"]
    )
    expected = [
        (
            sale_id,
            expected_rank(amount, ["a", "b", None]),
            expected_rank(amount, [shop]),
        )
        for sale_id, shop, amount in sales
    ]
    assert values(ranked_df, "id", "overall", "in_shop") == expected


def test_running_total_per_group(sales, sales_frame):
    def expected_total(shop, max_id):
        return sum(
            amount
            for sale_id, sale_shop, amount in sales
            if sale_shop == shop and sale_id <= max_id
        )

    actual = values(
        with_running_total(sales_frame, "so_far", "amount", ["id"], ["shop"]),
        "id",
        "so_far",
        "so_far_of",
    )
    assert actual == [
        (sale_id, expected_total(shop, sale_id), expected_total(shop, len(sales)))
        for sale_id, shop, _ in sales
    ]


def test_exact_median_of_even_odd_and_tied_groups(spark):
    rng = random.Random(5)
    groups = {
        size: [rng.randrange(size * 2) / 2 for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 6, 50, 201)
    }
    groups[None] = [1.0, 1.0, 9.0, 9.0]
    rows = [
        (key, value)
        for key, group_values in groups.items()
        for value in [*group_values, None]
    ]
    df = from_rows(spark, rows, "key INT, value DOUBLE")
    assert dict(values(exact_median(df, "median", "value", ["key"]))) == {
        key: statistics.median(group_values) for key, group_values in groups.items()
    }
    assert values(exact_median(df, "median", "value")) == [
        (statistics.median(itertools.chain(*groups.values())),)
    ]
    assert values(exact_median(df.limit(0), "median", "value")) == [(None,)]


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, sales_frame, how):
    owners_df = from_rows(
        spark,
        [("a", "x"), ("a", "y"), (None, "z"), ("unused", "w")],
        "shop STRING, owner STRING",
    )
    salted_df = lookup(
        sales_frame,
        owners_df,
        "shop",
        skew=KeySkew({"a": 0.6, "b": 0.01, None: 0.2}, ["id"]),
        how=how,
    )
    assert (
        values(salted_df)
        == values(lookup(sales_frame, owners_df, "shop", how=how))
        != []
    )


def test_broadcast_if_small_respects_row_limit(sales_frame):
    ids_df = sales_frame.select("id")
    assert "Broadcast" in final_plan(
        sales_frame.join(broadcast_if_small(ids_df, row_limit=400), "id")
    )
    assert "Broadcast" not in final_plan(
        sales_frame.join(broadcast_if_small(ids_df, row_limit=399), "id")
    )


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, count):
    filtered_df = spark.range(100_000).filter(
        bloom_might_contain(spark.range(count), "id", count)
    )
    assert (
        filtered_df.filter(f"id < {count}").count() == count
        and filtered_df.count() <= count + 1000
    )


def test_merge_on_keys_matches_null_keys_and_keeps_unmatched_rows(spark):
    left_df = from_rows(spark, [(None, 1), ("a", 2)], "key STRING, x INT")
    right_df = from_rows(spark, [(None, 3), ("b", 4)], "key STRING, y INT")
    assert values(merge_on_keys([left_df, right_df], ["key"])) == [
        (None, 1, 3),
        ("a", 2, None),
        ("b", None, 4),
    ]


def test_least_squares_matches_numpy_with_large_offset(spark):
    rng = np.random.default_rng(1)
    group = rng.integers(3, size=300)
    a = rng.normal(size=300)
    b = rng.normal(size=300)
    y = group * 4 + 2 * a - b + rng.normal(size=300)
    df = from_rows(
        spark, zip(group.tolist(), a + 1e7, b, y), "g INT, a DOUBLE, b DOUBLE, y DOUBLE"
    )
    fit = fit_linear(df, "y", ["a", "b"], "g")
    design_matrix = np.column_stack([a, b, np.eye(3)[group]])
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, y)
    assert fit.unique and fit.rows == 300
    assert [*fit.slopes.values(), fit.residual_squares] == pytest.approx(
        [*coefficients[:2], rss], rel=1e-6
    )
    predictions = [row[0] for row in df.selectExpr(fit.prediction("g")).collect()]
    assert predictions == pytest.approx(design_matrix @ coefficients, abs=1e-5)


@pytest.mark.parametrize("second", ["0.1D", "3 * a + 1"], ids=["constant", "collinear"])
def test_least_squares_detects_rank_deficiency(spark, second):
    df = (
        spark.range(50)
        .selectExpr("sqrt(id) AS a", "id % 7 AS y")
        .selectExpr("*", f"{second} AS b")
    )
    fit = fit_linear(df, "y", ["a", "b"])
    assert not fit.unique and fit.r_squared is None


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(2).normal(size=(1500, 2)),
        np.array(
            [[0, 0]] * 500 + [[step * 1e-4, 0] for step in range(1, 5)] + [[30, 30]]
        ),
        np.array([[0.1, 0.7]] * 7 + [[0.1, 0.71]] * 3 + [[2, 2]]),
        np.zeros((3, 2)),
    ],
    ids=["shapeless", "crowded", "three distinct", "one distinct"],
)
def test_kmeans_converges_without_empty_clusters(spark, points):
    df = from_rows(spark, points.astype(float).tolist(), "x DOUBLE, y DOUBLE")
    assignments = np.array(
        df.selectExpr(
            "x", "y", nearest_centre("xy", fit_centres(df, "xy", 5))
        ).collect()
    )
    coords = assignments[:, :2]
    labels = assignments[:, 2]
    cluster_ids = np.unique(labels)
    assert len(cluster_ids) == min(5, len(np.unique(points, axis=0)))
    centroids = np.array(
        [coords[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    assert (
        cluster_ids[np.linalg.norm(coords[:, None] - centroids, axis=2).argmin(axis=1)]
        == labels
    ).mean() >= 0.99


def test_geometric_medians_are_within_one_percent_of_min_mean_distance(spark):
    rng = np.random.default_rng(4)
    groups = [
        np.array([[-23.5, -46.6]]),
        np.array([[0, 0], [1, 1.0]]),
        np.array([[0, 0], [0, 1], [1, 0.0]]),
        np.array([[0, 0], [1, 0], [2, 0], [3, 0], [90, 0.0]]),
        np.array([[0, 0], [10, 0.1], [-10, 0.1]]),
        np.vstack(
            [rng.normal(size=(3000, 2)) * 0.01, rng.uniform(-90, 90, size=(5, 2))]
        ),
        np.vstack(
            [
                rng.normal(size=(40, 2)) * 1e-5 + corner
                for corner in ([0, 0], [0, 1], [1, 0])
            ]
        ),
        *(
            rng.standard_cauchy(size=(size, 2)) * 10.0 ** rng.integers(-6, 1)
            for size in [3, 4, 5, 8, 20] * 30
        ),
    ]
    rows = [(key, x, y) for key, points in enumerate(groups) for x, y in points]
    medians = values(
        compute_geometric_medians(
            from_rows(spark, rows, "key INT, lat DOUBLE, lng DOUBLE"),
            "key",
            "lat",
            "lng",
        )
    )
    assert medians[0] == (0, 1, -23.5, -46.6, 0)
    for points, (_, size, x, y, mean_distance) in zip(groups, medians, strict=True):
        assert size == len(points)
        assert mean_distance == pytest.approx(
            np.linalg.norm(points - [x, y], axis=1).mean()
        )
        assert mean_distance <= 1.01 * find_min_mean_distance(points) + 1e-6


def test_geometric_median_raises_when_not_converged(spark):
    corners_df = from_rows(
        spark,
        [(0, 0.0, 0.0), (0, 0.0, 1.0), (0, 1.0, 0.0)],
        "key INT, x DOUBLE, y DOUBLE",
    )
    with pytest.raises(Exception, match="did not settle in 4 steps"):
        compute_geometric_medians(corners_df, "key", "x", "y", max_steps=4).collect()
