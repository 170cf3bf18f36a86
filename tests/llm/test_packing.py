from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlake.llm import queries
from marketlake.llm.packing import Pattern, assemble_sequences, pack, plan_patterns
from marketlake.llm.tokens import CachingEncoder
from marketlake.operators.frames import from_rows
from tests.llm.corpus import (
    make_documents,
    prose,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_dir, values


def read_tokenizer_definition(filename: str = queries.TOKENIZER_FILE) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / filename).read_text(encoding="utf-8")


def expected_pieces(rows: list[tuple]) -> Counter:
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    pieces = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -1024))):
            start = max(end - 1024, 0)
            pieces[
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(token_ids[start:end].tobytes()),
            ] += 1
    return pieces


def count_sequences(packed_rows: list, capacity: int) -> int:
    """Return the sequence count, asserting that sequences have no gaps, fit the capacity and have consecutive IDs."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    encoder = CachingEncoder(read_tokenizer_definition(name))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    symbols = [
        *"    \n\t\r\x0b\x1c\x00aé'1.<",
        "'s",
        "the",
        " ",
        "\u0085",
        " ",
        "　",
        "语",
        "😀",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(symbols, k=rng.randint(0, 14))) for _ in range(20_000)]
    token_ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    actual = [part.tolist() for part in np.split(token_ids, offsets[1:-1])]
    assert actual == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_prefers_exact_fit_over_best_fit():
    # Best fit would pack 4 with 5 and need a third sequence.
    assert plan_patterns({5: 1, 4: 1, 3: 3, 2: 1}, 10) == [
        Pattern((5, 3, 2), 1),
        Pattern((4, 3, 3), 1),
    ]
    assert plan_patterns({11: 4, 8: 1, 3: 12}, 20)[0] == Pattern((11, 3, 3, 3), 4)


def test_falls_back_to_best_fit_when_exact_fit_is_unavailable():
    assert plan_patterns({6: 2, 2: 1, 3: 1}, 10) == [
        Pattern((6, 3), 1),
        Pattern((6, 2), 1),
    ]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_packs_all_pieces_with_bounded_pattern_count(length_counts):
    patterns = plan_patterns(length_counts, 40)
    packed_counts = Counter()
    for pattern in patterns:
        assert sum(pattern.lengths) <= 40
        for length in pattern.lengths:
            packed_counts[length] += pattern.repeats
    assert packed_counts == length_counts and len(patterns) <= 4 * 40


def test_sample_corpus_is_split_correctly_and_packed_near_optimally(spark):
    packed_rows = queries.packing_layout(spark, sample_dir("sf0.01")).collect()
    expected = expected_pieces(
        [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    )
    assert Counter(tuple(row)[:5] for row in packed_rows) == expected
    assert (
        count_sequences(packed_rows, 1024)
        <= 1.003 * sum(row.length for row in packed_rows) / 1024 + 1
    )


def test_edge_case_documents_round_trip_through_sequences(spark):
    long_text = prose(random.Random(0), 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
    ]
    rows += [(5, " a" * 1023), (6, " a" * 1024)]
    packed_df = pack(
        queries.token_pieces(with_conflicting_columns(make_documents(spark, rows))),
        1024,
    )
    pieces = packed_df.collect()
    sequences = dict(values(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert count_sequences(pieces, 1024) == len(sequences)

    def reconstruct_piece(row) -> tuple:
        return (
            *row[:4],
            zlib.crc32(
                sequences[row.sequence_id][
                    4 * row.offset : 4 * (row.offset + row.length)
                ]
            ),
        )

    assert Counter(map(reconstruct_piece, pieces)) == expected_pieces(rows)


def test_pack_preserves_other_columns_and_pieces_with_invalid_lengths(spark):
    pieces_df = from_rows(
        spark,
        [(length, "old") for length in (None, 0, 11, 5, 5)],
        "length int, offset string",
    )
    packed_df = pack(with_conflicting_columns(pieces_df), 10)
    assert values(packed_df, "length", "sequence_id", "offset", "rank") == [
        (None, None, None, "kept"),
        (0, None, None, "kept"),
        (5, 0, 0, "kept"),
        (5, 0, 5, "kept"),
        (11, None, None, "kept"),
    ]


def test_empty_input_produces_no_pieces(spark):
    assert pack(queries.token_pieces(make_documents(spark, [])), 1024).isEmpty()
