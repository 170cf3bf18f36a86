"""Jaccard similarity self-join on word n-grams, using MinHash LSH.

1. Compute a sketch of every text in one pass. Duplicates (texts with the same n-gram set) collapse into one node.
2. Shuffle the nodes by band key, without their texts, to find buckets with more than one node.
3. Fetch the texts of those nodes only, and verify each pair that shares a bucket once, on the full n-gram sets.
4. Cluster the verified pairs into connected components.

A group of near-duplicates shares a bucket in most bands. To shuffle its texts once instead of once per band, each
node is assigned a home bucket, the largest in its neighbourhood. Pairs with the same home are verified there, and
band buckets only handle pairs with different homes.

Large home and band buckets are split into blocks. Each pair of blocks (a tile) is a task of bounded size that returns
link counts and a spanning forest, never the pairs themselves. In a large home bucket, the texts within half the
distance threshold of its most representative text form a core. By the triangle inequality they are all linked, so
their pairs are counted without being compared, and a very large group of near-identical texts takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.sql import quoted
from marketlake.llm.components import connected_components, find_local_roots
from marketlake.llm.minhash import Banding, band_keys, ngram_sets, intersection_sizes
from marketlake.llm.staging import stored
from marketlake.llm.words import (
    SLICE_BYTES,
    release_memory,
    iter_slices,
    limit_arrow_batch_size,
    sanitize_text,
)
from marketlake.operators.bloom import bloom_might_contain
from marketlake.operators.frames import aggregate, with_columns, project
from marketlake.operators.joins import among, lookup

_HOME_BAND = -1
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose word `n`-gram sets have a Jaccard similarity of at least `threshold`.

    Texts are lowercased and split on whitespace. A pair exactly at the threshold is found with probability `recall`,
    and more similar pairs with higher probability. `block_texts` and `block_bytes` affect task size, not results.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_texts: int = 512
    block_bytes: int = 2**23

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's n-gram set `digest` and band `keys`, keeping the `row` hash to join its text back later."""
    banding = config.banding

    def sketch_chunk(chunk: pa.Array) -> pa.Array:
        shingle_sets = ngram_sets(chunk, config.n)
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        )
        keys = pa.FixedSizeListArray.from_arrays(
            band_keys(shingle_sets, banding).ravel(), banding.bands
        )
        return pa.StructArray.from_arrays(
            [digests, keys.cast(pa.list_(pa.int64()))], ["digest", "keys"]
        )

    @F.arrow_udf("struct<digest: binary, keys: array<bigint>>")
    def sketch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays(
                [sketch_chunk(chunk) for chunk in iter_slices(batch)]
            )

    limit_arrow_batch_size(texts.sparkSession)
    sketches = texts.select(
        "key",
        "row",
        F.octet_length("text").alias("bytes"),
        sketch_udf("text").alias("sketch"),
    )
    return stored(sketches.select("key", "row", "bytes", "sketch.*"))


def _assign_buckets(nodes: DataFrame) -> DataFrame:
    """Return `node`, `home`, `band` and `bucket` for every bucket in which a candidate node must be compared.

    Home bucket rows also have `typical`, the total size of the node's buckets.
    """
    band_entries = nodes.selectExpr("node", "posexplode(keys) AS (band, bucket)")
    shared_buckets = aggregate(band_entries, ["bucket"], size="count(*)").filter(
        "size > 1"
    )
    # The home id is a single number that ranks larger buckets higher. A collision only merges two homes.
    ranked_buckets = with_columns(
        shared_buckets,
        home="shiftleft(bigint(2 * log2(size)), 56) + shiftrightunsigned(bucket, 8)",
    )
    ranked_memberships = stored(
        lookup(band_entries, ranked_buckets, "bucket", how="inner")
    )
    memberships = ranked_memberships.drop("home")

    node_homes = aggregate(ranked_memberships, ["node"], home="max(home)")
    bucket_homes = aggregate(
        memberships.join(node_homes, "node"), ["bucket"], home="max(home)"
    )
    node_homes = stored(
        aggregate(
            lookup(memberships, bucket_homes, "bucket"),
            ["node"],
            home="max(home)",
            typical="sum(size)",
        )
    )

    memberships_with_home = memberships.join(node_homes, "node")
    mixed_buckets = (
        aggregate(memberships_with_home, ["bucket"], mixed="min(home) < max(home)")
        .filter("mixed")
        .select("bucket")
    )
    cross_home_assignments = lookup(
        memberships_with_home, mixed_buckets, "bucket", how="left_semi"
    ).drop("size")
    return stored(
        with_columns(node_homes, band=str(_HOME_BAND), bucket="home").unionByName(
            cross_home_assignments
        )
    )


def _join_candidate_texts(
    bucket_assignments: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join each candidate node to its text, pruning non-candidates and duplicate rows before the shuffle."""
    node_homes = bucket_assignments.filter(f"band = {_HOME_BAND}").select(
        "node", "home", "typical"
    )
    candidates = stored(
        node_homes.join(
            nodes.select("node", "lead.key", "lead.row", "keys", "copies", "bytes"),
            "node",
        )
    )
    prefiltered_texts = texts.filter(
        bloom_might_contain(candidates, "key", candidates.count())
    ).drop("key")
    return stored(_deduplicate_by_row_hash(prefiltered_texts).join(candidates, "row"))


def _compute_similarities(
    texts: pa.Array | pa.ChunkedArray, left: np.ndarray, right: np.ndarray, n: int
) -> np.ndarray:
    shingle_sets = [
        shingles for chunk in iter_slices(texts) for shingles in ngram_sets(chunk, n)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    overlaps = intersection_sizes(shingle_sets, left, right)
    return overlaps / (sizes[left] + sizes[right] - overlaps)


def _find_cluster_cores(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each core `node` of a large home bucket, its number of `links` within the core, and the core's `root`."""

    @F.arrow_udf("double")
    def similarity_udf(texts: pa.Array, centres: pa.Array) -> pa.Array:
        pairs = map(pa.array, zip(texts, centres))
        left = np.array([0])
        right = np.array([1])
        return pa.array(
            [_compute_similarities(pair, left, right, config.n)[0] for pair in pairs],
            pa.float64(),
        )

    home_stats = aggregate(
        candidates, ["home"], members="count(*)", node="max_by(node, typical)"
    )
    large_homes = stored(home_stats.filter(f"members > {config.block_texts}"))
    centres = project(among(candidates, large_homes, "node"), "home", centre="text")
    with_centres = lookup(among(candidates, large_homes, "home"), centres, "home")
    near_centre = with_centres.filter(
        similarity_udf("text", "centre") > (1 + config.threshold) / 2 + _EPSILON
    )
    core_nodes = stored(near_centre.select("node", "home", "copies"))
    core_stats = aggregate(
        core_nodes, ["home"], root="min(node)", all_copies="sum(copies)"
    )
    return stored(
        project(
            lookup(core_nodes, core_stats, "home"),
            "node",
            "root",
            links="all_copies - copies",
        )
    )


def _assign_blocks(
    bucket_assignments: DataFrame,
    candidates: DataFrame,
    cores: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Assign each node a `block` per bucket, to be compared with the first `partners` blocks. Core blocks come last."""

    def block_count_expr(condition: str) -> str:
        blocks_by_bytes = f"sum(if({condition}, bytes, 0)) / {config.block_bytes}"
        required_blocks = f"ceil(greatest(count_if({condition}) / {config.block_texts}, {blocks_by_bytes}))"
        return f"int(least({required_blocks}, count_if({condition})))"

    joined = bucket_assignments.join(candidates.select("node", "bytes"), "node").join(
        cores, "node", "left"
    )
    members = stored(
        project(
            joined,
            "node",
            "bucket",
            "band",
            "bytes",
            core=f"band = {_HOME_BAND} AND root IS NOT NULL",
        )
    )
    bucket_stats = aggregate(
        members,
        ["bucket", "band"],
        members="count(*)",
        plain=block_count_expr("NOT core"),
        of_core=block_count_expr("core"),
    )
    return project(
        lookup(
            members,
            bucket_stats.filter("members > 1 AND plain > 0"),
            "bucket",
            "band",
            how="inner",
        ),
        "node",
        "bucket",
        "band",
        block="int(if(core, plain + pmod(xxhash64(node), of_core), pmod(xxhash64(node), plain)))",
        partners="if(core, plain, plain + of_core)",
    )


def _candidate_pairs(
    tile: pa.Table, band: int, low_block: int, high_block: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs to verify in this tile. Each pair sharing a band key belongs to exactly one tile."""
    blocks = tile["block"].to_numpy()
    homes = tile["home"].to_numpy()
    keys = tile["keys"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    compared_keys = keys if band == _HOME_BAND else keys[:, :band]
    shares_key = (compared_keys[left, None] == compared_keys[right]).any(axis=2)
    pair_mask = (
        shares_key
        if band == _HOME_BAND
        else ~shares_key & (homes[left, None] != homes[right])
    )
    rows, columns = np.nonzero(
        np.triu(pair_mask, 1) if low_block == high_block else pair_mask
    )
    return left[rows], right[columns]


def _verify_candidates(
    candidates: DataFrame, block_assignments: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs and return, per tile, each linked node's matching row count and spanning tree `root`."""

    def verify_tile(group_key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        left, right = _candidate_pairs(
            tile, *(value.as_py() for value in group_key[1:])
        )
        is_match = (
            _compute_similarities(tile["text"], left, right, config.n)
            >= config.threshold
        )
        left, right = left[is_match], right[is_match]
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        links = np.zeros(len(tile), np.int64)
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        roots = nodes[find_local_roots(len(tile), left, right)]
        if tile.nbytes > SLICE_BYTES:
            release_memory()
        return pa.table(
            {
                "node": nodes[links > 0],
                "root": roots[links > 0],
                "links": links[links > 0],
            }
        )

    with_blocks = candidates.select("node", "home", "keys", "copies", "text").join(
        block_assignments, "node"
    )
    block_pairs = with_columns(with_blocks, other="explode(sequence(0, partners - 1))")
    tiles = with_columns(
        block_pairs, low="least(block, other)", high="greatest(block, other)"
    ).drop("partners", "other")
    grouped = tiles.groupBy("bucket", "band", "low", "high")
    return stored(
        grouped.applyInArrow(verify_tile, "node bigint, root bigint, links bigint")
    )


def _deduplicate_by_row_hash(df: DataFrame) -> DataFrame:
    return (
        with_columns(df, copy="row_number() OVER (PARTITION BY row ORDER BY row)")
        .filter("copy = 1")
        .drop("copy")
    )


def _with_row_hash(
    docs: DataFrame, key_col: str, text_col: str, **extra_columns: str
) -> DataFrame:
    """Select `key`, `text` and `row`, a hash of both that distinguishes rows even with null or duplicate keys."""
    row_hash = f"unhex(md5(concat_ws(':', xxhash64({sanitize_text(text_col)}), string({quoted(key_col)}))))"
    return project(
        docs,
        key=quoted(key_col),
        text=sanitize_text(text_col),
        row=row_hash,
        **extra_columns,
    )


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, key_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the sketches of all rows, and the `lead` row, number of `links` and `component` of each `digest`."""
    texts = _with_row_hash(docs, key_col, text_col)
    sketches = _compute_sketches(texts, config)
    distinct_sketches = aggregate(
        sketches,
        ["digest"],
        lead="min(struct(key IS NULL AS unnamed, key, row))",
        copies="count(*)",
        bytes="max(bytes)",
        keys="first(keys)",
    )
    nodes = stored(
        with_columns(distinct_sketches, node="monotonically_increasing_id()")
    )
    bucket_assignments = _assign_buckets(nodes)
    candidates = _join_candidate_texts(bucket_assignments, nodes, texts)
    cores = _find_cluster_cores(candidates, config)
    matches = cores.union(
        _verify_candidates(
            candidates,
            _assign_blocks(bucket_assignments, candidates, cores, config),
            config,
        )
    )

    components = connected_components(
        project(matches.filter("node != root"), a="root", b="node")
    )
    linked_nodes = aggregate(matches, ["node"], links="sum(links)").join(
        components, "node"
    )
    clustered = project(
        nodes.join(linked_nodes, "node", "left"),
        "digest",
        "lead",
        links="copies - 1 + coalesce(links, 0)",
        component="coalesce(component, node)",
    )
    return sketches, stored(clustered)


def jaccard_join(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster similar documents and return `key_col`, `class_id` and `n_links` for each input row.

    `n_links` counts the other rows that meet the similarity threshold, including duplicates. A cluster is a connected
    component of linked rows, and its `class_id` is its smallest key.

    A text with fewer than `n` words is a single n-gram, so it only matches its duplicates; null, empty and blank texts
    are duplicates of each other. Rows with null or duplicate keys are processed normally, and a cluster with only null
    keys has a null id. Other columns are ignored, and empty input produces empty output.
    """
    sketches, clustered = _cluster_documents(docs, config, key_col, text_col)
    with_class_ids = lookup(
        clustered,
        aggregate(clustered, ["component"], class_id="min(lead.key)"),
        "component",
    )
    return project(
        lookup(sketches, with_class_ids, "digest"),
        **{key_col: "key"},
        class_id="class_id",
        n_links="links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row with the smallest key from each `jaccard_join` cluster, with all columns unchanged."""
    sketches, clustered = _cluster_documents(docs, config, key_col, text_col)
    linked_keys = stored(
        lookup(
            sketches, clustered.filter("links > 0"), "digest", how="left_semi"
        ).select("key")
    )
    hashed_docs = _with_row_hash(docs, key_col, text_col, doc="struct(*)")
    maybe_duplicate = bloom_might_contain(linked_keys, "key", linked_keys.count())
    representatives = aggregate(clustered, ["component"], row="min(lead).row")
    # Rows rejected by the Bloom filter have no links, so they pass through without a shuffle.
    deduplicated = _deduplicate_by_row_hash(
        hashed_docs.filter(maybe_duplicate).select("row", "doc")
    ).join(representatives, "row")
    return (
        hashed_docs.filter(~maybe_duplicate)
        .select("doc")
        .union(deduplicated.select("doc"))
        .select("doc.*")
    )
