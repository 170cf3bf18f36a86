"""Exact top-k search by inner product, as a Voronoi kNN join (after Lu, Shen, Chen and Ooi, VLDB 2012).

Queries and vectors are assigned to the cell of their nearest pivot. For a vector x at distance d from its pivot p,
the score q.x lies within |q| d of q.p. Each cell's radius and k + 1 smallest distances therefore give a lower bound
on a query's k-th best score, and in turn the minimum pivot distance a vector in any cell needs to be a candidate.
A vector is replicated only to the query blocks whose distance bound it meets.

The sample used to fit the pivots only affects how much is pruned. Unclustered vectors allow little pruning, and the
join then degrades to an evenly tiled brute-force search.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.staging import stored
from marketlake.llm.vectors import to_matrix, sample_vectors, search_tiles
from marketlake.llm.words import lengths_to_offsets
from marketlake.operators.frames import aggregate, from_rows, project
from marketlake.operators.joins import broadcast_if_small, lookup

_LLOYD_STEPS = 5
_MIN_TILES_PER_SIDE = 4
_QUERY_BATCH_SIZE = 256

# Bounds are relaxed by this fraction of the largest vector norm, which far exceeds any rounding error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TilingConfig:
    """Up to `max_pivots` pivots are fitted on `sample_rows` vectors. A task gets about `tile_rows` rows per side."""

    max_pivots: int = 1024
    sample_rows: int = 16384
    tile_rows: int = 32768


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return ((pivots**2).sum(axis=1) - 2 * points @ pivots.T).argmin(axis=1)


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Fit k-means centres and order them along a nearest-neighbour tour so consecutive cells are close together."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = np.unique(sample[:num_pivots], axis=0)
    for _ in range(_LLOYD_STEPS):
        cells = _find_nearest_pivots(sample, pivots)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    for i in range(1, len(pivots)):
        nearest_idx = i + _find_nearest_pivots(pivots[[i - 1]], pivots[i:])[0]
        pivots[[i, nearest_idx]] = pivots[[nearest_idx, i]]
    return pivots


def _assign_cells(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    @F.arrow_udf("struct<cell: bigint, distance: double>")
    def find_nearest_cell(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors, pivots.shape[1]).astype(np.float64)
        cells = _find_nearest_pivots(points, pivots)
        return pa.StructArray.from_arrays(
            [cells, np.linalg.norm(points - pivots[cells], axis=1)],
            ["cell", "distance"],
        )

    return stored(
        df.withColumn("place", find_nearest_cell("vector")).select(
            "id", "vector", "place.*"
        )
    )


def _assign_tiles(
    df: DataFrame, output_col: str, tile_rows: int
) -> tuple[DataFrame, int]:
    """Bucket rows into evenly sized tiles in cell order, merging small cells and splitting large ones."""
    cell_counts = sorted(aggregate(df, ["cell"], members="count(*)").collect())
    *starts, total_rows = lengths_to_offsets([size for _, size in cell_counts]).tolist()
    num_tiles = max(_MIN_TILES_PER_SIDE, math.ceil(total_rows / tile_rows))
    cell_ranges = [(*row, start) for row, start in zip(cell_counts, starts)]
    ranges_df = F.broadcast(
        from_rows(
            df.sparkSession, cell_ranges, "cell bigint, members bigint, start bigint"
        )
    )
    tile_expr = (
        f"(start + pmod(xxhash64(id, cell), members)) DIV {total_rows // num_tiles + 1}"
    )
    return (
        project(df.join(ranges_df, "cell"), *df.columns, **{output_col: tile_expr}),
        num_tiles,
    )


def _summarise_cells(
    assigned_df: DataFrame, num_cells: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's radius and k + 1 smallest pivot distances. The extra one allows for a self-match."""
    radii = np.full(num_cells, -np.inf)
    nearest_distances = np.full((num_cells, k + 1), np.inf)
    for cell, radius in aggregate(
        assigned_df, ["cell"], radius="max(distance)"
    ).collect():
        radii[cell] = radius
    ranked_df = project(
        assigned_df,
        "cell",
        "distance",
        place="row_number() OVER (PARTITION BY cell ORDER BY distance)",
    )
    for cell, distance, rank in ranked_df.filter(f"place <= {k + 1}").collect():
        nearest_distances[cell, rank - 1] = distance
    return radii, nearest_distances


def _compute_distance_lower_bounds(
    queries: np.ndarray, pivots: np.ndarray, nearest_distances: np.ndarray
) -> np.ndarray:
    """Return, per cell, the minimum pivot distance a vector needs to be a top-k candidate for any of the queries."""
    norms = np.linalg.norm(queries, axis=1, keepdims=True)
    if not norms.all():
        return np.full(len(pivots), -np.inf)
    pivot_scores = queries / norms @ pivots.T
    score_bounds = (pivot_scores[:, :, None] - nearest_distances).reshape(
        len(queries), -1
    )
    thresholds = np.partition(score_bounds, -nearest_distances.shape[1], axis=1)[
        :, -nearest_distances.shape[1]
    ]
    return (thresholds[:, None] - pivot_scores).min(axis=0)


@dataclass(frozen=True)
class TileAssignments:
    """Queries and vectors, replicated to one row per assigned tile."""

    queries: DataFrame
    vectors: DataFrame
    width: int
    shards: int


def route_to_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    tiling: TilingConfig = TilingConfig(),
) -> TileAssignments:
    """Route each vector to the query blocks it is a candidate for, and each block to the shards it must search."""
    vectors = stored(vectors)
    num_vectors, width = aggregate(
        vectors, total="count(*)", width="greatest(max(size(vector)), 1)"
    ).first()
    sample = to_matrix(
        sample_vectors(vectors, tiling.sample_rows).toArrow()["vector"], width
    ).astype(np.float64)
    pivots = _fit_pivots(sample, min(tiling.max_pivots, math.isqrt(num_vectors)))

    assigned_df = _assign_cells(vectors, pivots)
    radii, nearest_distances = _summarise_cells(assigned_df, len(pivots), k)
    tolerance = _TOLERANCE * (np.linalg.norm(pivots, axis=1) + radii).max(initial=0)
    vector_shards_df, num_shards = _assign_tiles(assigned_df, "shard", tiling.tile_rows)
    query_blocks_df, _ = _assign_tiles(
        _assign_cells(queries, pivots), "block", tiling.tile_rows
    )

    def compute_block_bounds(
        block_key: tuple[pa.Scalar], query_table: pa.Table
    ) -> pa.Table:
        points = to_matrix(query_table["vector"], width).astype(np.float64)
        batches = np.array_split(points, math.ceil(len(points) / _QUERY_BATCH_SIZE))
        lower_bounds = (
            np.min(
                [
                    _compute_distance_lower_bounds(batch, pivots, nearest_distances)
                    for batch in batches
                ],
                axis=0,
            )
            - tolerance
        )
        cells = np.flatnonzero(lower_bounds <= radii)
        return pa.table(
            {
                "block": pa.repeat(block_key[0], len(cells)),
                "cell": cells,
                "least": lower_bounds[cells],
            }
        )

    bounds_df = stored(
        query_blocks_df.groupBy("block").applyInArrow(
            compute_block_bounds, "block bigint, cell bigint, least double"
        )
    )
    candidates_df = lookup(
        vector_shards_df, broadcast_if_small(bounds_df), "cell", how="inner"
    ).filter("distance >= least")
    tiles_df = (
        bounds_df.join(vector_shards_df.select("cell", "shard").distinct(), "cell")
        .select("block", "shard")
        .distinct()
    )
    return TileAssignments(
        lookup(
            query_blocks_df, broadcast_if_small(stored(tiles_df)), "block", how="inner"
        ),
        candidates_df,
        width,
        num_shards,
    )


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's `k` highest inner products as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs come from `select_valid_vectors`, which documents how invalid rows are handled. Scores have the
    vectors' element type. Self-matches are excluded, ties go to the smaller id, and a query with fewer than `k`
    candidates returns them all. Zero vectors always score 0. If either input is empty, so is the result.
    """
    assignments = route_to_tiles(queries, vectors, k, tiling)
    return search_tiles(
        assignments.queries,
        assignments.vectors,
        k,
        assignments.width,
        assignments.shards,
    )
