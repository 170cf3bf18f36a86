"""Tests for PII detection and redaction. All addresses and numbers here are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from marketlake.llm import pii_examples, queries
from marketlake.llm.boosting import BoostedTrees
from marketlake.llm.pii import find_pii, redact_pii
from marketlake.operators.frames import from_rows
from tests.llm.corpus import (
    make_documents,
    write_input_tables,
    physical_plan,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_dir, values


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def assert_high_confidence_spans(result_rows: list, texts: dict[int, str]) -> None:
    assert len(result_rows) == len(texts)
    for row in result_rows:
        spans_by_type = [
            [
                f"{pii_type}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, texts[row.doc_id])
                if is_valid(match[0])
            ]
            for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        expected_spans = sum(spans_by_type, [])
        assert list(row[1:6]) == [
            *map(len, spans_by_type),
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        ]
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans


def redact_texts(spark, texts: list[str | None]) -> list[str | None]:
    return [
        text
        for _, text in values(
            redact_pii(make_documents(spark, enumerate(texts))), "doc_id", "text"
        )
    ]


def test_pii_scan_finds_sample_spans_without_shuffle_or_udf(spark):
    result_df = queries.pii_scan(spark, sample_dir("sf0.1"))
    assert not re.search("Exchange|Python|Arrow", physical_plan(result_df))
    rows = result_df.collect()
    assert_high_confidence_spans(
        rows, {row["doc_id"]: row["text"] for row in sample_rows("documents", "sf0.1")}
    )
    assert sum(bool(row.spans) and not any(row[1:5]) for row in rows) <= 0.001 * len(
        rows
    )


def test_high_confidence_spans_match_reference_rules_on_random_text(spark, tmp_path):
    rng = random.Random(0)
    symbols = [
        *"a1 .@+-_(\n😀",
        "a@b.c",
        "255",
        "256",
        "1.2.",
        "0000000000007",
        "4111 1111",
        "11111111",
        "+4 ",
        "٣",
    ]
    texts = {
        doc_id: "".join(rng.choices(symbols, k=rng.randint(0, 40)))
        for doc_id in range(5000)
    }
    input_dir = write_input_tables(
        tmp_path, documents=make_documents(spark, texts.items())
    )
    assert_high_confidence_spans(queries.pii_scan(spark, input_dir).collect(), texts)


def test_trees_compiled_to_sql_match_model_margins(spark):
    features = np.random.default_rng(0).integers(10, size=(500, 3))
    labels = (features[:, 0] > 4) ^ (features[:, 1] > 2)
    trees = BoostedTrees.fit(features, labels, trees=10)
    features_df = from_rows(
        spark, [(row,) for row in features.tolist()], "features array<int>"
    )
    margins = np.array(
        [row[0] for row in features_df.selectExpr(trees.as_sql("features")).collect()]
    )
    assert (
        np.allclose(margins, trees.margins(features))
        and ((margins > 0) == labels).all()
    )


def test_recall_and_false_positive_rate_on_unseen_generated_sentences(spark):
    rows = find_pii(
        from_rows(
            spark, pii_examples.generate_examples(3000, seed=1), pii_examples.SCHEMA
        )
    ).collect()
    covered = [
        any(
            detected.start <= expected.start and detected.end >= expected.end
            for detected in row.pii
        )
        for row in rows
        for expected in row.spans
    ]
    false_positives = [
        any(not span.certain for span in row.pii) for row in rows if not row.spans
    ]
    assert np.mean(covered) >= 0.97 and np.mean(false_positives) <= 0.02


def test_classifies_candidates_by_format_and_context(spark):
    cases = {
        "Please call 4155550132 today.": "Please call [PHONE] today.",
        "Our office: (415) 555-0132.": "Our office: [PHONE].",
        "jo.doe [at] example [dot] org wrote": "[EMAIL] wrote",
        "She was born on 1984-03-09 in Lyon.": "She was born on [BIRTH_DATE] in Lyon.",
        "SSN 219-09-9999, IBAN DE89 3704 0044 0532 0130 00.": "SSN [NATIONAL_ID], IBAN [IBAN].",
        "Seen from 2001:db8::8a2e:7334 twice": "Seen from [IP] twice",
        "It runs at 10.20.30.40 now": "It runs at [IP] now",
        "amex 378282246310005": "amex [CARD]",
        "+1 (269) 555-0196 4111111111111111 run together": "[PHONE] [CARD] run together",
    }
    non_pii_texts = [
        "Your order 4155550132 has shipped.",
        "It took 4155550132 bytes.",
        "Published 1984-03-09 at 12:30:45.",
    ]
    non_pii_texts += [
        "The manual is available at example.com.",
        "Version 2.0, pi is 3.14159265358979.",
    ]
    assert redact_texts(spark, [*cases, *non_pii_texts]) == [
        *cases.values(),
        *non_pii_texts,
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [None, "", "😀 a@b.cd﻿é 10.0.0.1", "x@1.2.3.4.org!", "a@b.c_d@e.f"]
    assert redact_texts(spark, texts) == [
        None,
        "",
        "😀 [EMAIL]﻿é [IP]",
        "[EMAIL]!",
        "[EMAIL][EMAIL]",
    ]


def test_handles_long_repetitive_texts_and_many_spans(spark):
    repetitive_texts = [
        "7" * 200_000,
        "7 " * 100_000,
        "a" * 200_000 + "@",
        "a." * 100_000,
    ]
    texts = [*repetitive_texts, "x@" + "a." * 100_000 + "b", "é a@b.cd " * 20_000]
    assert redact_texts(spark, texts) == [
        *repetitive_texts,
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_preserves_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, [(None, "a@b.cd"), (None, "a@b.cd"), (1, None)])
    )
    assert redact_pii(docs_df).columns == docs_df.columns
    result_df = find_pii(docs_df, output="span").selectExpr(
        "doc_id", "size(span)", "hit"
    )
    assert values(result_df) == [(None, 1, "kept"), (None, 1, "kept"), (1, 0, "kept")]
    assert find_pii(make_documents(spark, [])).isEmpty()
