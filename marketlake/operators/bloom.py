"""A Bloom filter column expression for prefiltering a large table before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.sql import quoted
from marketlake.operators.frames import aggregate, project

# Four keys per 64-bit word give a false positive rate of about 1 in 200. The filter is capped at 64 MB; beyond that,
# more keys raise the false positive rate but never cause false negatives.
_KEYS_PER_WORD = 4
_MAX_WORDS = 2**23


def bloom_might_contain(keys_df: DataFrame, key: str, expected_keys: int) -> Column:
    """Return a predicate that is true if a row's `key` is in `keys_df`, with rare false positives.

    `expected_keys` is the approximate number of keys. The key must have the same type on both sides.
    """
    num_words = min(expected_keys // _KEYS_PER_WORD + 1, _MAX_WORDS)
    hash_expr = f"xxhash64({quoted(key)})"
    word_idx = f"int(pmod(shiftright({hash_expr}, 24), {num_words}))"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    zero_words_df = project(
        keys_df.sparkSession.range(num_words), word="int(id)", bits="0L"
    )
    words_df = aggregate(
        project(keys_df, word=word_idx, bits=bitmask).union(zero_words_df),
        ["word"],
        bits="bit_or(bits)",
    )
    bitset = aggregate(
        words_df, table="sort_array(collect_list(struct(word, bits))).bits"
    ).scalar()
    return bitset[F.expr(word_idx)].bitwiseAND(F.expr(bitmask)) == F.expr(bitmask)
