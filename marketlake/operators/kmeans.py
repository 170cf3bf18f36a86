"""K-means for low-dimensional, standardised features.

Spark ML's k-means converges on centre movement and may leave clusters empty. This implementation converges when
cluster assignments stabilise, and leaves no cluster empty as long as there are enough distinct points.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row

from marketlake.functions.sql import literal
from marketlake.operators.frames import aggregate, project

Centre = Sequence[float]

MAX_PASSES = 200

# Centres are initialised from a grid with this step and this extent around 0: at most 41 cells per dimension.
_GRID_STEP = 0.2
_GRID_REACH = 4
_GRID_STARTS = 5
_GRID_PASSES = 60


def nearest_centre(features: Sequence[str], centres: Sequence[Centre]) -> str:
    """Return a SQL expression for the 1-based index of a row's nearest centre."""
    distances = _squared_distances(features, centres)
    return f"array_position({distances}, array_min({distances}))"


def fit_centres(
    points: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    tolerance: float = 0.005,
) -> list[Centre]:
    """Fit centres such that no cluster is empty and at most a `tolerance` fraction of points would be reassigned.

    Each iteration aggregates all points into one row per cluster, so `points` should be materialised.
    """
    centres = _init_centres(points, features, num_clusters)
    candidate = None
    if not centres:
        return []
    for _ in range(MAX_PASSES):
        stats = _summarise_clusters(
            points, features, centres, candidate or centres, len(centres) < num_clusters
        )
        if candidate and sum(cluster.moved for cluster in stats) <= tolerance * sum(
            cluster.size for cluster in stats
        ):
            return candidate
        new_centres = [cluster.outpost for cluster in stats if cluster.outpost][:1]
        is_complete = len(stats) == len(centres) and not new_centres
        candidate = centres if is_complete else None
        centres = [cluster.mean for cluster in stats] + new_centres
    raise RuntimeError(f"the clusters did not settle in {MAX_PASSES} passes")


def _summarise_clusters(
    points: DataFrame,
    features: Sequence[str],
    centres: Sequence[Centre],
    previous_centres: Sequence[Centre],
    split: bool,
) -> list[Row]:
    """Return each non-empty cluster's size, mean and number of points reassigned since `previous_centres`.

    With `split`, a cluster whose points differ also returns its farthest point as `outpost`, to seed a new cluster.
    """
    assigned_df = project(
        points,
        *features,
        cluster=nearest_centre(features, centres),
        former=nearest_centre(features, previous_centres),
        distance=f"array_min({_squared_distances(features, centres)})",
    )
    has_distinct_points = " OR ".join(f"min({name}) < max({name})" for name in features)
    farthest_point = f"CASE WHEN {has_distinct_points} THEN max_by(array({', '.join(features)}), distance) END"
    summary_df = aggregate(
        assigned_df,
        ["cluster"],
        size="count(*)",
        moved="count_if(cluster != former)",
        mean=f"array({', '.join(f'avg({name})' for name in features)})",
        outpost=farthest_point if split else "NULL",
    )
    return sorted(summary_df.collect())


def _squared_distances(features: Sequence[str], centres: Sequence[Centre]) -> str:
    distances = (
        " + ".join(
            f"pow({name} - {literal(value)}, 2)"
            for name, value in zip(features, centre)
        )
        for centre in centres
    )
    return f"array({', '.join(distances)})"


def _init_centres(
    points: DataFrame, features: Sequence[str], num_clusters: int
) -> list[Centre]:
    """Initialise centres by clustering a coarse histogram, so the full data needs only one or two iterations."""
    cell_exprs = {
        f"_cell_{name}": f"rint(greatest(least({name}, {_GRID_REACH}), -{_GRID_REACH}) / {_GRID_STEP})"
        for name in features
    }
    mean_exprs = {name: f"avg({name})" for name in features}
    grid = sorted(
        aggregate(
            project(points, *features, **cell_exprs),
            list(cell_exprs),
            **mean_exprs,
            size="count(*)",
        ).collect()
    )
    cell_means = np.array([[cell[name] for name in features] for cell in grid])
    if len(grid) <= num_clusters:
        return cell_means.tolist()

    weights = np.array([cell.size for cell in grid], dtype=float)
    rng, runs = np.random.default_rng(0), []
    for _ in range(_GRID_STARTS):
        centres = rng.choice(
            cell_means, num_clusters, replace=False, p=weights / weights.sum()
        )
        for _ in range(_GRID_PASSES):
            distances = ((cell_means[:, None] - centres) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centres = (
                member_weights @ cell_means / member_weights.sum(axis=1, keepdims=True)
            )
        runs.append(
            (
                round(weights @ distances.min(axis=1) / weights.sum(), 9),
                centres.tolist(),
            )
        )
    return min(runs)[1]
