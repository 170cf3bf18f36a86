from __future__ import annotations

import re

import numpy as np

from marketlake.llm import license_texts, queries
from marketlake.llm.licenses import default_license_model, scan_licenses
from tests.llm.corpus import (
    make_documents,
    physical_plan,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_dir, values

SAMPLE_NOTICES = {
    "Apache": "Apache License",
    "CC-BY-NC": "CC BY-NC",
    "GPL": "GNU General Public License",
    "MIT": "MIT License",
    "proprietary": "All rights reserved",
}


def families(spark, texts: list[str | None]) -> list[list[str]]:
    scanned_df = scan_licenses(make_documents(spark, enumerate(texts)))
    return [detected for _, detected in values(scanned_df, "doc_id", "licenses.family")]


def test_license_scan_finds_sample_notices_without_shuffle_or_udf(spark):
    result_df = queries.license_scan(spark, sample_dir("sf0.1"))
    assert not re.search("Exchange|Python|Arrow", physical_plan(result_df))
    assert values(result_df, "doc_id", "families") == sorted(
        (
            row["doc_id"],
            ",".join(
                family
                for family, notice in SAMPLE_NOTICES.items()
                if notice in row["text"]
            ),
        )
        for row in sample_rows("documents", "sf0.1")
    )


def test_model_is_sparse_and_defaults_to_no_license(spark):
    model = default_license_model(spark)
    assert np.count_nonzero(list(model.weights.values())) < 0.2 * len(
        model.weights
    ) * len(model.bias)
    assert max(model.bias) < 0


def test_accuracy_on_unseen_generated_paragraphs(spark):
    texts, labels = zip(*license_texts.generate_examples(2000, seed=1))
    assert (
        np.mean(
            [
                detected == [label] * bool(label)
                for detected, label in zip(families(spark, texts), labels)
            ]
        )
        >= 0.98
    )


def test_classifies_paraphrased_notices_unknown_licenses_and_hard_negatives(spark):
    cases = {
        "# This library is free software; you may share it under the\n# GNU Lesser General Public License.": [
            "LGPL"
        ],
        "The photo may be reused (CC BY-SA 3.0).": ["CC-BY-SA"],
        "Dual licensed under the MIT license or the Apache License 2.0, at your option.": [
            "Apache",
            "MIT",
        ],
        "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software": [
            "MIT"
        ],
        "© 2020 Example Ltd. ALL RIGHTS RESERVED": ["proprietary"],
        "Licensed under the Quokka Public License, version 7.": ["unknown"],
        "Released under the Artistic License 2.0.": ["unknown"],
        "Wir gehen mit Freunden aus, und mit dem Hund.": [],
        "His fishing license expired while the general spoke in public.": [],
    }
    assert families(spark, list(cases)) == list(cases.values())


def test_prediction_without_template_match_is_unknown(spark):
    docs_df = make_documents(spark, [(1, "Released under the MIT License.")])
    assert values(scan_licenses(docs_df, min_overlap=1.1), "licenses.family") == [
        (["unknown"],)
    ]


def test_handles_edge_case_rows_and_long_texts(spark):
    long_text = "Plain words here.\n" * 50_000 + "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (None, "All rights reserved."),
        (None, "All rights reserved."),
        (4, long_text),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(make_documents(spark, rows)), output="score"
    )
    assert values(scanned_df, "doc_id", "score.paragraph", "words") == [
        (None, [0], "kept"),
        (None, [0], "kept"),
        (1, [], "kept"),
        (2, [], "kept"),
        (3, [], "kept"),
        (4, [50_000], "kept"),
    ]
    assert scan_licenses(make_documents(spark, [])).isEmpty()
