"""Tiled inner-product search. Each tile compares a bounded block of queries with a bounded shard of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from marketlake.functions.sql import literal, quoted
from marketlake.llm.words import to_contiguous, lengths_to_offsets, concat_ranges
from marketlake.operators.frames import aggregate, with_columns, project

_SCORES_AT_ONCE = 2**21
_LISTS_PER_MERGE = 1024


def select_valid_vectors(
    df: DataFrame, key: str, vector: str, scale: int | None = None
) -> DataFrame:
    """Return valid rows as `id` and `vector`, as doubles or, with `scale`, quantised to floor(scale * x).

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm large enough to overflow a
    score. Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored. When vectors of
    different dimensions are compared, the shorter one is zero-padded.
    """
    vectors_df = project(
        df,
        id=f"bigint({quoted(key)})",
        vector=f"CAST({quoted(vector)} AS array<double>)",
    )
    squared_norm = "aggregate(vector, 0D, (total, x) -> total + x * x)"
    limit = 2.0**1023 if scale is None else 2.0**62 / scale**2
    deduped_df = aggregate(
        vectors_df.filter(f"id IS NOT NULL AND {squared_norm} < {literal(limit)}"),
        ["id"],
        vector="max(vector)",
    )
    return (
        deduped_df
        if scale is None
        else with_columns(
            deduped_df, vector=f"transform(vector, x -> floor({scale} * x))"
        )
    )


def sample_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of at most `size` rows, selected by id hash."""
    return (
        with_columns(vectors, draw="xxhash64(id)")
        .orderBy("draw", "id")
        .limit(size)
        .drop("draw")
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a vector column to a matrix with `width` columns, zero-padding or truncating each row."""
    vectors = to_contiguous(vectors)
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values[
        concat_ranges(lengths_to_offsets(lengths)[:-1], np.minimum(lengths, width))
    ]
    return matrix


def find_top_k_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector indices and scores for each query's top `k` matches, best first.

    Self-matches are excluded. The matrix product is only a prefilter: candidates within rounding error of the k-th
    best are rescored left to right in the vectors' dtype, so equal vectors tie exactly and the smaller id wins.
    """
    vectors_t = vectors.T.astype(np.float64, order="C")
    error_bound = (
        4
        * np.finfo(float).eps
        * (len(vectors_t) + 2)
        * np.linalg.norm(vectors_t, axis=0).max()
    )
    results = []
    batch_size = max(1, _SCORES_AT_ONCE // len(ids))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        is_not_self = query_ids[start : start + batch_size, None] != ids
        approx_scores = np.where(
            is_not_self, batch.astype(np.float64) @ vectors_t, -np.inf
        )
        kth = max(len(ids) - k, 0)
        threshold = np.partition(approx_scores, kth, axis=1)[
            :, kth
        ] - error_bound * np.linalg.norm(batch, axis=1)
        query_idx, vector_idx = np.nonzero(
            is_not_self & (approx_scores >= threshold[:, None])
        )
        scores = np.zeros(len(query_idx), vectors.dtype)
        for query_components, vector_components in zip(batch.T, vectors.T):
            scores += query_components[query_idx] * vector_components[vector_idx]
        order = np.lexsort((ids[vector_idx], -scores, query_idx))[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        results.append((start + query_idx[order], vector_idx[order], scores[order]))
    return tuple(np.concatenate(parts) for parts in zip(*results))


def search_tiles(
    queries: DataFrame, vectors: DataFrame, k: int, width: int, num_shards: int
) -> DataFrame:
    """Search each tile and merge the results into `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have `id`, `vector`, and the `block` and `shard` of each tile the row is assigned to. Shard ids must
    be below `num_shards`, and each query-vector pair may occur at most once. Per-query match lists are merged by
    tree aggregation, so group sizes stay bounded as the data grows.
    """
    score_type = vectors.schema["vector"].dataType.elementType.simpleString()

    def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        query_ids = query_table["id"].to_numpy()
        ids = vector_table["id"].to_numpy()
        matrix = to_matrix(vector_table["vector"], width)
        query_idx = np.zeros(0, int)
        vector_idx = np.zeros(0, int)
        scores = np.zeros(0, matrix.dtype)
        if len(query_table) and len(vector_table):
            query_idx, vector_idx, scores = find_top_k_matches(
                query_ids, to_matrix(query_table["vector"], width), ids, matrix, k
            )
        matches = pa.StructArray.from_arrays(
            [-scores, ids[vector_idx]], ["cost", "vec_id"]
        )
        match_lists = pa.ListArray.from_arrays(
            np.searchsorted(query_idx, np.arange(len(query_table) + 1)), matches
        )
        return pa.table(
            {
                "query_id": query_ids,
                "shard": query_table["shard"],
                "matches": match_lists,
            }
        )

    def group_by_tile(df: DataFrame) -> GroupedData:
        return project(
            df, "id", "vector", block="bigint(block)", shard="bigint(shard)"
        ).groupBy("block", "shard")

    schema = f"query_id bigint, shard bigint, matches array<struct<cost: {score_type}, vec_id: bigint>>"
    matches_df = (
        group_by_tile(queries)
        .cogroup(group_by_tile(vectors))
        .applyInArrow(search_tile, schema)
    )
    while num_shards > 1:
        merge_expr = f"slice(sort_array(flatten(collect_list(matches))), 1, {k})"
        matches_df = aggregate(
            with_columns(matches_df, shard=f"shard DIV {_LISTS_PER_MERGE}"),
            ["query_id", "shard"],
            matches=merge_expr,
        )
        num_shards = -(-num_shards // _LISTS_PER_MERGE)
    ranked_df = matches_df.selectExpr(
        "query_id", "posexplode(matches) AS (place, found)"
    )
    return project(
        ranked_df,
        "query_id",
        rank="place + 1",
        vec_id="found.vec_id",
        score="0 - found.cost",
    )
