"""Tests for secret detection. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re

from marketlake.llm import queries
from marketlake.llm.credentials import find_secrets
from tests.llm.corpus import (
    make_documents,
    write_input_tables,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_dir, values

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_TOKEN = "m4D3uPf0Rt3sTz9QxW7vK2nJ5hG8"


def assert_high_confidence_spans(result: list, texts: dict[int, str]) -> None:
    assert len(result) == len(texts)
    for row in result:
        matches = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, group, min_length)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[group]) >= min_length
        )
        expected_spans, counts = [span for *_, span in matches], [
            sum(match[1] == rank for match in matches) for rank in range(3)
        ]
        assert list(row[1:5]) == [
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        ]
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans


def extract_detected_secrets(spark, texts: list[str], **options) -> list[list[str]]:
    rows = sorted(
        find_secrets(make_documents(spark, enumerate(texts)), **options).collect()
    )
    return [
        [text[span.start : span.end] for span in row.secrets]
        for text, row in zip(texts, rows, strict=True)
    ]


def test_sample_corpus_flags_only_documents_with_high_confidence_secrets(spark):
    rows = queries.secret_scan(spark, sample_dir("sf0.1")).collect()
    assert_high_confidence_spans(
        rows, {row["doc_id"]: row["text"] for row in sample_rows("documents", "sf0.1")}
    )
    assert all(any(row[1:4]) for row in rows if row.spans)


def test_high_confidence_spans_match_reference_regexes_on_random_text(spark, tmp_path):
    rng = random.Random(0)
    symbols = [*"  ==:\"'\nx😀", "token", "API_key", "ſecret", "toKen", "Passwd"]
    symbols += ["AKIA", "ABCD1234", "abcdef012345", "ab"]
    texts = {
        doc_id: "".join(rng.choices(symbols, k=rng.randint(0, 40)))
        for doc_id in range(5000)
    }
    input_dir = write_input_tables(
        tmp_path, documents=make_documents(spark, texts.items())
    )
    assert_high_confidence_spans(queries.secret_scan(spark, input_dir).collect(), texts)


def test_low_confidence_matches_require_a_complementary_match(spark):
    cases = {
        f"see {FAKE_TOKEN} for more": [],
        "user: jo\nhost: db.example.org": [],
        f"pwd=hunter2 {FAKE_TOKEN}": [],
        f"https://example.org/watch?v={FAKE_TOKEN} https://example.org/{FAKE_TOKEN}": [],
        "user=jo password=${SECRET}": [],
        f"{FAKE_ACCESS_KEY},{FAKE_TOKEN}": [FAKE_ACCESS_KEY, FAKE_TOKEN],
        "Server=db.example.org;Uid=jo;Pwd=x!9z;": [
            "Server=db.example.org",
            "Uid=jo",
            "Pwd=x!9z",
        ],
        "postgres://jo:s3cr!t@db.example.org:5432/shop": [
            "jo",
            "s3cr!t",
            "db.example.org:5432",
        ],
        "token=abcdef at 10.0.0.1:8080": ["token=abcdef", "10.0.0.1:8080"],
        "login: jo, password: abcdefg": ["login: jo", "password: abcdefg"],
    }
    assert extract_detected_secrets(spark, list(cases)) == list(cases.values())


def test_matches_are_linked_only_within_scope_and_max_distance(spark):
    cross_scope_texts = [
        "user=jo\n \r\npwd=x!9z",
        "user=jo\n[other]\npwd=x!9z",
        "user=jo\n---\npwd=x!9z",
    ]
    assert extract_detected_secrets(spark, cross_scope_texts) == [[], [], []]
    gap_cases = [
        (f"{' ' * indent}user=jo{' ' * gap}pwd=x!9z", gap)
        for indent in range(25)
        for gap in (1, 20, 21)
    ]
    actual = extract_detected_secrets(spark, [text for text, _ in gap_cases], reach=20)
    assert actual == [["user=jo", "pwd=x!9z"] * (gap <= 20) for _, gap in gap_cases]


def test_edge_case_rows_are_scanned_independently(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "user=jo"),
        (3, "pwd=x!9z"),
        (None, FAKE_ACCESS_KEY),
        (None, FAKE_ACCESS_KEY),
    ]
    rows += [
        (4, "user=jo pwd=x!9z\n" * 5000),
        (5, "z" * 300_000 + "://" + "a." * 100_000 + " token=abcdef"),
    ]
    counts_df = find_secrets(
        with_conflicting_columns(make_documents(spark, rows))
    ).selectExpr("doc_id", "size(secrets)")
    assert values(counts_df) == [
        (None, 1),
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 0),
        (4, 10_000),
        (5, 2),
    ]
    assert find_secrets(make_documents(spark, [])).isEmpty()
