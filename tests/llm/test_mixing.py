from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marketlake.llm import queries
from marketlake.llm.mixing import apply_mix, measure_documents, plan_mix
from marketlake.operators.frames import from_rows
from tests.llm.corpus import (
    make_documents,
    write_input_tables,
    prose,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_dir, values


def compute_redistributed_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    while weights:
        budget_per_weight = (source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        if not (
            capped_sources := [
                source
                for source in weights
                if budget_per_weight * weights[source] > 3 * source_sizes[source]
            ]
        ):
            break
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]
    return targets | {
        source: budget_per_weight * weight for source, weight in weights.items()
    }


def assert_mix_matches_targets(result_rows: list, input_rows: list[tuple]) -> None:
    doc_sizes = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        for doc_id, text, _ in input_rows
    }
    doc_sources = {doc_id: source for doc_id, _, source in input_rows}
    source_sizes = Counter()
    sampled_sizes = Counter()
    assert Counter(row.doc_id for row in result_rows) == Counter(
        doc_id for doc_id, _, _ in input_rows
    )
    for row in result_rows:
        source_sizes[doc_sources[row.doc_id]] += doc_sizes[row.doc_id]
        sampled_sizes[doc_sources[row.doc_id]] += row.taken
    targets = compute_redistributed_targets(source_sizes)
    for row in result_rows:
        source = doc_sources[row.doc_id]
        assert (row.size, row.source_size, row.target) == (
            doc_sizes[row.doc_id],
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
    assert (
        source_sizes.total() - max(doc_sizes.values())
        <= sampled_sizes.total()
        <= source_sizes.total()
    )
    for source, target in targets.items():
        max_doc_size = max(
            doc_sizes[doc_id] for doc_id in doc_sizes if doc_sources[doc_id] == source
        )
        assert abs(sampled_sizes[source] - target) <= max(max_doc_size, 0.05 * target)


def test_sample_corpus_mix_matches_targets_within_tolerance(spark):
    rows = [
        (row["doc_id"], row["text"], row["source"]) for row in sample_rows("documents")
    ]
    assert_mix_matches_targets(
        queries.source_mix(spark, sample_dir("sf0.01")).collect(), rows
    )


def test_handles_edge_case_rows_skew_and_exhausted_sources(spark, tmp_path, configure):
    rng = random.Random(0)
    sources = ["hot"] * 600 + ["é"] * 100 + [None] * 60 + ["Z"] * 3 + [""] * 2
    rows = [
        (doc_id, prose(rng, rng.randint(1, 20)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (900, None, "silent"),
        (901, "", "hot"),
        (902, "a b\x0bc", "é"),
        (None, "no id", "hot"),
        rows[0],
        rows[0],
    ]
    input_dir = write_input_tables(
        tmp_path, documents=with_conflicting_columns(make_documents(spark, rows))
    )
    baseline_df = queries.source_mix(spark, input_dir)
    assert_mix_matches_targets(baseline_df.collect(), rows)
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert values(queries.source_mix(spark, input_dir)) == values(baseline_df)


def test_selects_documents_by_finish_time_until_budget_is_exhausted(spark):
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [(doc_id, "two words", "abc"[doc_id % 3]) for doc_id in range(12)]
        )
    )
    weights_df = from_rows(
        spark, [("a", 3.0), ("b", 1.0), ("c", None)], "source string, weight double"
    )

    def collect_mix(budget: int) -> list:
        result_df = apply_mix(
            docs_df,
            plan_mix(measure_documents(docs_df), weights_df, budget, max_epochs=2),
        )
        assert result_df.columns == docs_df.columns
        return result_df.collect()

    # Source a's third document ties with source b's first on finish time; source order breaks the tie.
    assert Counter(row.source for row in collect_mix(7)) == {"a": 3}
    rows = collect_mix(16)
    assert sorted(
        Counter(row.doc_id for row in rows if row.source == "a").values()
    ) == [1, 1, 2, 2]
    assert set(rows) <= set(docs_df.collect()) and Counter(
        row.source for row in rows
    ) == {"a": 6, "b": 2}
    assert Counter(row.source for row in collect_mix(1000)) == {"a": 8, "b": 8}


def test_counts_all_words_in_long_text(spark):
    assert values(
        measure_documents(make_documents(spark, [(1, "word " * 500_000)])), "size"
    ) == [(500_000,)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_samples_nothing_from_corpus_without_words(spark, tmp_path, rows):
    result_df = queries.source_mix(
        spark, write_input_tables(tmp_path, documents=make_documents(spark, rows))
    )
    assert values(result_df) == [(doc_id, 0, 0, 0.0, 0) for doc_id, _ in rows]
