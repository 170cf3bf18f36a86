"""Per-group geometric median of 2D points: the location that minimises the mean distance to them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from marketlake.operators.frames import aggregate, with_columns, project
from marketlake.operators.joins import broadcast_if_small, lookup
from marketlake.operators.reuse import checkpoint
from marketlake.session import get_shuffle_partitions

# The width of a grid cell as a fraction of its distance from the anchor, and the radius of the innermost ring.
_CELL_WIDTH = 0.01
_MIN_RESOLUTION = 2e-7

# The iteration converges when the gradient (the mean of the unit vectors from the points) is near zero. At gradient
# norm g, the mean distance is within a factor (1 + g) / (1 - g) of the minimum.
_GRADIENT_TOLERANCE = 0.001


def compute_geometric_medians(
    points: DataFrame, key: str, x: str, y: str, max_steps: int = 40_000
) -> DataFrame:
    """Return one row per key with `points`, `median_x`, `median_y` and a `mean_distance` within 1% of the minimum.

    No task collects all of a group's points. They are pre-aggregated into a polar grid anchored at the group's
    coordinate-wise median, with cells that grow with distance. The number of cells a task iterates over is thus
    bounded by the grid rather than the data size. The mean distance is computed on the original points. The job
    fails if the iteration has not converged after about `max_steps`; an unconverged result is never returned.
    """
    points_df = checkpoint(project(points, key, x=x, y=y))
    anchors_df = aggregate(
        points_df,
        [key],
        anchor_x="percentile_approx(x, 0.5, 1000)",
        anchor_y="percentile_approx(y, 0.5, 1000)",
    )
    anchored_df = lookup(points_df, broadcast_if_small(checkpoint(anchors_df)), key)
    binned_df = with_columns(
        with_columns(
            anchored_df, radius=_euclidean_norm("x - anchor_x", "y - anchor_y")
        ),
        ring=f"floor(ln(greatest(radius, {_MIN_RESOLUTION})) / {_CELL_WIDTH})",
        sector=f"floor(atan2(y - anchor_y, x - anchor_x) / {_CELL_WIDTH})",
    )
    cells_df = aggregate(
        binned_df,
        [key, "ring", "sector"],
        x="avg(x)",
        y="avg(y)",
        size="count(*)",
        radius="avg(radius)",
    )
    # The iteration is far more expensive than the data size suggests, so these partitions must not be coalesced.
    groups_df = aggregate(
        cells_df.repartition(get_shuffle_partitions(points.sparkSession), key),
        [key],
        cells="collect_list(struct(x, y, double(size) AS size))",
        points="sum(size)",
        start="min_by(struct(x, y, false AS settled), struct(ring, sector))",
        softening=f"{_GRADIENT_TOLERANCE} * sum(size * radius) / sum(size) + {_MIN_RESOLUTION}",
    )
    medians_df = checkpoint(project(groups_df, key, median=_weiszfeld(max_steps)))
    return aggregate(
        lookup(points_df, broadcast_if_small(medians_df), key),
        [key],
        points="count(*)",
        median_x="max(median.x)",
        median_y="max(median.y)",
        mean_distance=f"avg({_euclidean_norm('x - median.x', 'y - median.y')})",
    )


def _euclidean_norm(dx: str, dy: str) -> str:
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def _weiszfeld(max_steps: int) -> str:
    """Return SQL for Weiszfeld's algorithm: move to the inverse-distance-weighted mean of `cells` until convergence.

    Distances are floored at `softening`, so the estimate can both move off a cell and converge on one.
    """
    weight_expr = f"cell.size / greatest({_euclidean_norm('cell.x - place.x', 'cell.y - place.y')}, softening)"
    step_expr = f"""aggregate(
        cells,
        struct(0D AS x, 0D AS y, 0D AS weight),
        (pull, cell) -> struct(
            pull.x + (cell.x - place.x) * {weight_expr} AS x,
            pull.y + (cell.y - place.y) * {weight_expr} AS y,
            pull.weight + {weight_expr} AS weight),
        pull -> struct(
            place.x + pull.x / pull.weight AS x,
            place.y + pull.y / pull.weight AS y,
            {_euclidean_norm('pull.x', 'pull.y')} <= {_GRADIENT_TOLERANCE}D * points AS settled))"""
    # SQL `aggregate` cannot exit early, so steps run in nested loops and the inner loop is skipped once converged.
    loop_range = f"sequence(1, {math.isqrt(max_steps)})"
    inner_loop = f"aggregate({loop_range}, so_far, (place, step) -> if(place.settled, place, {step_expr}))"
    convergence_check = f"if(found.settled, found, raise_error('a geometric median did not settle in {max_steps} steps'))"
    return f"aggregate({loop_range}, start, (so_far, lap) -> if(so_far.settled, so_far, {inner_loop}), found -> {convergence_check})"
