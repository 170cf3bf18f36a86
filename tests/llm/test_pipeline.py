from __future__ import annotations

import re
from collections import Counter

import pytest

import corpus_pipeline
from marketlake.llm import queries
from marketlake.llm.staging import stored
from marketlake.operators.frames import from_rows
from tests.llm.corpus import (
    make_documents,
    write_input_tables,
    sample_rows,
    with_conflicting_columns,
)
from tests.llm.test_packing import count_sequences, expected_pieces
from tests.llm.test_pii import passes_luhn
from tests.support import sample_dir, values


def test_each_stage_processes_full_output_of_previous_stage(spark):
    input_dir = sample_dir("sf0.01")
    edge_cases_df = make_documents(
        spark,
        [
            (-1, None, None),
            (-2, "", None),
            (None, "no id"),
            (-3, "twice"),
            (-3, "twice"),
        ],
    )
    stage_dfs = [
        with_conflicting_columns(
            queries.read_corpus_table(spark, input_dir, "documents").unionByName(
                edge_cases_df
            )
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], input_dir)))
    raw, non_toxic, deduplicated, redacted, mixed, packed = (
        df.collect() for df in stage_dfs
    )

    retained_ids = {row.doc_id for row in non_toxic}
    outcomes = Counter(
        (row["toxic"], row["doc_id"] in retained_ids) for row in sample_rows("labels")
    )
    assert set(non_toxic) <= set(raw)
    assert (
        outcomes[1, False] > 5 * outcomes[1, True]
        and outcomes[0, True] > 50 * outcomes[0, False]
    )

    assert set(deduplicated) < set(non_toxic) and len(deduplicated) > 0.8 * len(
        non_toxic
    )
    assert (
        len({row.text or "" for row in deduplicated})
        == len(deduplicated)
        < len({row.text or "" for row in non_toxic})
    )

    original_texts = {row.doc_id: row.text for row in deduplicated}
    assert len(redacted) == len(deduplicated) and any(
        "[EMAIL]" in (row.text or "") for row in redacted
    )
    for row in redacted:
        text = row.text or ""
        assert (
            row.text == original_texts[row.doc_id]
            or re.search("[0-9@]", original_texts[row.doc_id])
            and row.n_chars == len(text)
        )
        assert not re.search(r"\w@\w|[0-9]{3}-[0-9]{4}", text)
        assert not any(map(passes_luhn, re.findall(r"\b[0-9]{16}\b", text)))

    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) in (2, 3)
    pieces = Counter((*row[:4], row.ids_crc32) for row in packed)
    assert pieces == expected_pieces([(row.doc_id, row.text) for row in mixed])
    assert (
        count_sequences(packed, 1024) <= 1.01 * sum(row.length for row in packed) / 1024
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([(1, "one two"), (2, "one two"), (3, None)], [(1, 3, 0, 0)])],
)
def test_pipeline_runs_on_small_unlabeled_corpus(spark, tmp_path, rows, expected):
    labels_df = from_rows(spark, [], "doc_id bigint, toxic int")
    result_df = corpus_pipeline.run(
        spark,
        write_input_tables(
            tmp_path, documents=make_documents(spark, rows), labels=labels_df
        ),
    )
    assert values(result_df, "doc_id", "length", "sequence_id", "offset") == expected
