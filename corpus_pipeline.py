"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except
the last preserve the columns of `docs`. Null and empty texts are treated as duplicates of each other, and the
mixing stage drops the remaining one. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import queries
from marketlake.llm.jaccard import drop_near_duplicates
from marketlake.llm.mixing import apply_mix, measure_documents
from marketlake.llm.packing import pack
from marketlake.llm.pii import redact_pii
from marketlake.llm.staging import stored
from marketlake.llm.toxicity import drop_toxic
from marketlake.operators.frames import with_columns


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher, using a model trained on `labels` in `sf_dir`."""
    return drop_toxic(docs, queries.toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    return with_columns(redact_pii(docs), n_chars="bigint(length(text))")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their id."""
    return apply_mix(docs, queries.source_mix_plan(measure_documents(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and position. `packing.assemble_sequences` combines them into training rows."""
    return pack(queries.token_pieces(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing intermediate results in the shared directory."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
