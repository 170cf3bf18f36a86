"""Approximate nearest neighbour search by inner product over learned partitions.

A router is fitted on a bounded sample and assigns every vector to its most probable partition. Each query is routed to
its most probable partitions and scored exactly against all their vectors. The number of probes is tuned against brute
force because it depends on the data: clustered vectors need a few partitions, uniform noise more than half of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.router import Router, fit_router
from marketlake.llm.staging import stored
from marketlake.llm.vectors import (
    find_top_k_matches,
    to_matrix,
    sample_vectors,
    search_tiles,
)
from marketlake.llm.words import lengths_to_offsets
from marketlake.operators.frames import aggregate, with_columns, from_rows

_SAMPLES_PER_PARTITION = 16
_GRID_SCHEMA = "part bigint, blocks bigint, base bigint, shards bigint"


@dataclass(frozen=True)
class Index:
    """A fitted router, the materialized vectors (`id`, `vector`, `part`), and the size of each partition."""

    router: Router
    rows: DataFrame
    sizes: np.ndarray


def _drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter("exists(vector, x -> x != 0)")


def _count_by(df: DataFrame, column: str, num_values: int) -> np.ndarray:
    counts = dict(aggregate(df, [column], size="count(*)").collect())
    return np.array([counts.get(value, 0) for value in range(num_values)])


def build_index(
    vectors: DataFrame, sample_rows: int = 16384, partitions: int | None = None
) -> Index:
    """Index the output of `select_valid_vectors`, excluding zero vectors, which have no direction.

    The router is fitted on at most `sample_rows` vectors. The partition count defaults to half the square root of
    the row count, and is capped at one per 16 distinct sampled vectors.
    """
    nonzero_vectors = stored(_drop_zero_vectors(vectors))
    row_count, dim = aggregate(
        nonzero_vectors, total="count(*)", width="coalesce(max(size(vector)), 1)"
    ).first()
    sample = np.unique(
        to_matrix(
            sample_vectors(nonzero_vectors, sample_rows).toArrow()["vector"], dim
        ),
        axis=0,
    )
    num_partitions = min(
        partitions or math.isqrt(row_count) // 2, len(sample) // _SAMPLES_PER_PARTITION
    )
    router = fit_router(sample, max(num_partitions, 1))

    @F.arrow_udf("bigint")
    def assign_partition(batch: pa.Array) -> pa.Array:
        return pa.array(router.most_probable(to_matrix(batch, dim)))

    indexed_vectors = stored(
        nonzero_vectors.withColumn("part", assign_partition("vector"))
    )
    return Index(
        router, indexed_vectors, _count_by(indexed_vectors, "part", router.parts)
    )


def search(
    index: Index, queries: DataFrame, k: int, num_probes: int, tile_rows: int = 32768
) -> DataFrame:
    """Find each query's top `k` matches in its `num_probes` most probable partitions.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`. More partitions are probed if needed to reach `k`
    candidates. Scores are exact, ties go to the smaller id, and a query never matches its own id. Zero-vector queries
    return no rows, as does an empty index. A partition with more than `tile_rows` vectors or queries is split across
    several tasks.
    """
    router, sizes = index.router, index.sizes

    @F.arrow_udf("array<bigint>")
    def select_partitions(batch: pa.Array) -> pa.Array:
        ranking = router.ranking(to_matrix(batch, router.width))
        ranked_sizes = sizes[ranking]
        probe_mask = (ranked_sizes > 0) & (
            (np.arange(router.parts) < num_probes)
            | (ranked_sizes.cumsum(axis=1) - ranked_sizes <= k)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(probe_mask.sum(axis=1)), ranking[probe_mask]
        )

    routed_queries = stored(
        _drop_zero_vectors(queries).withColumn("parts", select_partitions("vector"))
    )
    probes = routed_queries.selectExpr("id", "vector", "explode(parts) AS part")
    block_counts = -(-_count_by(probes, "part", router.parts) // tile_rows)
    shard_counts = -(-sizes // tile_rows)
    layout = np.column_stack(
        [
            np.arange(router.parts),
            block_counts,
            lengths_to_offsets(shard_counts)[:-1],
            shard_counts,
        ]
    )
    grid = F.broadcast(
        from_rows(queries.sparkSession, layout[block_counts > 0].tolist(), _GRID_SCHEMA)
    )
    tiled_queries = with_columns(
        probes.join(grid, "part"),
        block="pmod(xxhash64(id), blocks)",
        shard="explode(sequence(base, base + shards - 1))",
    )
    tiled_vectors = with_columns(
        index.rows.join(grid, "part"),
        block="explode(sequence(0, blocks - 1))",
        shard="base + pmod(xxhash64(id), shards)",
    )
    return search_tiles(
        tiled_queries, tiled_vectors, k, router.width, int(shard_counts.sum())
    )


def recall_by_probes(
    index: Index, queries: DataFrame, k: int, sample_size: int = 512
) -> np.ndarray:
    """Estimate recall@k for 1, 2, ... probes from a sample of the queries.

    The sample is scored map-side against every indexed vector, so no vectors are shuffled.
    """
    router = index.router
    sample = sample_vectors(_drop_zero_vectors(queries), sample_size).toArrow()
    query_ids = sample["id"].to_numpy()
    query_matrix = to_matrix(sample["vector"], router.width)
    probe_ranks = np.argsort(router.ranking(query_matrix))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            partition_ids = batch["part"].to_numpy()
            query_idx, vector_idx, scores = find_top_k_matches(
                query_ids,
                query_matrix,
                ids,
                to_matrix(batch["vector"], router.width),
                k,
            )
            columns = (
                query_idx,
                ids[vector_idx],
                scores.astype(float),
                probe_ranks[query_idx, partition_ids[vector_idx]],
            )
            yield pa.record_batch(list(columns), ["query", "id", "score", "turn"])

    if not len(sample):
        return np.ones(router.parts)
    matches = index.rows.mapInArrow(
        score_batches, "query bigint, id bigint, score double, turn bigint"
    )
    ground_truth = with_columns(
        matches, rank="row_number() OVER (PARTITION BY query ORDER BY score DESC, id)"
    ).filter(f"rank <= {k}")
    hits_per_probe = _count_by(ground_truth, "turn", router.parts)
    return (
        hits_per_probe.cumsum() / hits_per_probe.sum()
        if hits_per_probe.any()
        else np.ones(router.parts)
    )


def probes_for_recall(
    index: Index, queries: DataFrame, k: int, target_recall: float
) -> int:
    """Return the minimum number of probes whose measured recall reaches `target_recall`."""
    return 1 + int(np.searchsorted(recall_by_probes(index, queries, k), target_recall))
