"""Corpus queries that run each operator with its production settings, called as `query(spark, data_dir)`.

The input tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic), `pages` (page_id,
url, html) and `embeddings` (vec_id, embedding), each stored at `<data_dir>/<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import credentials, learned_index, mixing, pii_candidates
from marketlake.llm.jaccard import jaccard_join
from marketlake.llm.licenses import scan_licenses
from marketlake.llm.main_text import extract_main_text
from marketlake.llm.packing import pack
from marketlake.llm.pii import find_pii
from marketlake.llm.spans import format_spans
from marketlake.llm.staging import stored
from marketlake.llm.tokens import tokenize_and_chunk
from marketlake.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from marketlake.llm.vectors import select_valid_vectors
from marketlake.llm.voronoi import exact_top_k
from marketlake.operators.frames import with_columns, project

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_LENGTH = 1024
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
TARGET_RECALL = 0.95

# Selects the 20% of documents whose labels are held out from training.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _span_count_exprs(spans: str, kinds: tuple[str, ...]) -> dict[str, str]:
    return {
        f"n_{kind}": f"bigint(size(filter({spans}, span -> span.kind = '{kind}')))"
        for kind in kinds
    }


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license `families`, sorted and comma-separated, with the supporting findings."""
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    families = "array_join(sort_array(array_distinct(licenses.family)), ',')"
    return project(
        scanned_df,
        "doc_id",
        families=families,
        n_findings="bigint(size(licenses))",
        findings="licenses",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours for every 20th vector, using enough probes for 0.95 recall."""
    vectors_df = select_valid_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    index = learned_index.build_index(vectors_df)
    query_df = index.rows.filter("id % 20 = 0").select("id", "vector")
    return learned_index.search(
        index,
        query_df,
        20,
        learned_index.probes_for_recall(index, query_df, 20, TARGET_RECALL),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at a word 5-gram Jaccard threshold of 0.8."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into chunks of token ids, each with a checksum. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return with_columns(
        tokenize_and_chunk(docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_LENGTH),
        ids_crc32="crc32(ids)",
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the 1024-token training sequences and a checksum of its token ids."""
    return pack(
        token_pieces(read_corpus_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_LENGTH,
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th vector, after quantizing each x to floor(256 x)."""
    vectors_df = stored(
        select_valid_vectors(
            read_corpus_table(spark, data_dir, "embeddings"),
            "vec_id",
            "embedding",
            scale=256,
        )
    )
    return exact_top_k(vectors_df.filter("id % 50 = 0"), vectors_df, 5)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of high-confidence secrets, plus all spans as `kind:start:end`."""
    scanned_df = credentials.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    strong_spans = "filter(secrets, part -> part.strong)"
    return project(
        scanned_df,
        "doc_id",
        **_span_count_exprs(
            strong_spans, credentials.KINDS[: len(credentials.STRONG_RULES)]
        ),
        base_sha256=f"sha2({format_spans(strong_spans, credentials.KINDS, by_kind=False)}, 256)",
        spans=format_spans("secrets", credentials.KINDS, by_kind=False),
    )


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of high-confidence PII, plus all spans as `kind:start:end`."""
    scanned_df = find_pii(read_corpus_table(spark, data_dir, "documents"))
    certain_spans = "filter(pii, found -> found.certain)"
    return project(
        scanned_df,
        "doc_id",
        **_span_count_exprs(
            certain_spans, pii_candidates.KINDS[: len(pii_candidates.CERTAIN_FINDERS)]
        ),
        base_sha256=f"sha2({format_spans(certain_spans, pii_candidates.KINDS, by_kind=True)}, 256)",
        spans=format_spans("pii", pii_candidates.KINDS, by_kind=True),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return project(
        extracted_df, "page_id", "url", "text", n_chars="bigint(length(text))"
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model, excluding the held-out labels."""
    return fit_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
            f"NOT {HELD_OUT}"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = docs.select(
        "doc_id", toxicity_score(toxicity_model(docs, data_dir)).alias("score")
    )
    return project(
        scored_df,
        "doc_id",
        held_out=HELD_OUT,
        score="score",
        predicted="int(score >= 0.5)",
    )


def source_mix_plan(sizes_df: DataFrame) -> DataFrame:
    """Plan a corpus-sized mix with round-robin source weights of 5, 2, 1 and at most three epochs per source."""
    return mixing.plan_mix(
        sizes_df,
        mixing.assign_round_robin_weights(sizes_df, SOURCE_WEIGHTS),
        max_epochs=MAX_EPOCHS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and how many words it contributes to the mix."""
    sizes_df = mixing.measure_documents(read_corpus_table(spark, data_dir, "documents"))
    mixed_df = mixing.count_copies(sizes_df, source_mix_plan(sizes_df))
    return mixed_df.selectExpr(
        "key AS doc_id", "size", "source_size", "target", "size * copies AS taken"
    )
