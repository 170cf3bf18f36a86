"""Best-fit bin packing of pieces into training sequences using exact-complement hashing.

Pieces of equal length are interchangeable, so packing is planned from a length histogram, which has at most
`capacity` rows regardless of corpus size. Spark builds the histogram, ranks the pieces within each length, and joins
the ranks to the slots in the plan. Packing efficiency is the same as on a single machine.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.sql import quoted
from marketlake.llm.staging import stored
from marketlake.operators.frames import aggregate, from_rows, project

# Filling a gap exactly can consume short pieces that would be more useful later. One plan is tried per tolerance:
# a single piece that leaves fewer unused tokens than the tolerance is preferred to an exact combination.
_TOLERANCES = (0, 2, 16)


@dataclass(frozen=True)
class Pattern:
    """A combination of piece lengths used by `repeats` sequences."""

    lengths: tuple[int, ...]
    repeats: int


class _PiecePool:
    """Counts of unpacked pieces, indexed by length so that finding the complement of a partial sum is one lookup."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())

    def longest(self, max_length: int) -> int:
        """Return the longest available length up to `max_length`, or 0 if nothing fits."""
        return int(np.flatnonzero(self.counts[: max_length + 1]).max(initial=0))

    def take(self, lengths: list[int], repeats: int = 1) -> list[int]:
        np.subtract.at(self.counts, lengths, repeats)
        return lengths

    def complement(self, gap: int) -> list[int]:
        """Return the lengths of up to three available pieces that sum to `gap`, or an empty list.

        Prefers fewer pieces, then the largest minimum length. Short pieces fit most gaps, so they are used last.
        """
        if self.counts[gap]:
            return [gap]
        if pair := self._pair(gap, 1):
            return pair
        for shortest in np.flatnonzero(self.counts[: gap // 3 + 1])[::-1].tolist():
            self.counts[shortest] -= 1
            pair = self._pair(gap - shortest, shortest)
            self.counts[shortest] += 1
            if pair:
                return [*pair, shortest]
        return []

    def _pair(self, total: int, min_length: int) -> list[int]:
        shorter = np.arange(min_length, total // 2 + 1)
        matches = shorter[
            (self.counts[shorter] > (2 * shorter == total))
            & (self.counts[total - shorter] > 0)
        ]
        return [total - int(matches[-1]), int(matches[-1])] if len(matches) else []


def _greedy_patterns(
    counts: Mapping[int, int], capacity: int, tolerance: int
) -> list[Pattern]:
    """Start each pattern with the longest piece, then add best-fit pieces until an exact complement fills the gap.

    Each pattern is repeated until its pieces run out, so the running time depends on `capacity`, not on the counts.
    """
    pool, patterns = _PiecePool(counts, capacity), []
    while first_length := pool.longest(capacity):
        lengths = pool.take([first_length])
        while best_fit := pool.longest(gap := capacity - sum(lengths)):
            exact_fit = pool.complement(gap) if gap - best_fit >= tolerance else []
            lengths += pool.take(exact_fit or [best_fit])
        extra_repeats = min(
            int(pool.counts[length]) // count
            for length, count in Counter(lengths).items()
        )
        patterns.append(
            Pattern(tuple(pool.take(lengths, extra_repeats)), 1 + extra_repeats)
        )
    return patterns


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack the length histogram `counts` once per tolerance and return the plan with the fewest sequences."""
    plans = (_greedy_patterns(counts, capacity, tolerance) for tolerance in _TOLERANCES)
    return min(plans, key=lambda patterns: sum(pattern.repeats for pattern in patterns))


_SLOTS_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, first_offset bigint, width bigint"


def _slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks assigned to each length in each pattern, with `width` pieces per sequence."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, width in Counter(pattern.lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + width * pattern.repeats, sequence_id, offset, width
            next_rank[length] += width * pattern.repeats
            offset += width * length
        sequence_id += pattern.repeats


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Assign each piece a dense, zero-based `sequence_id` and a contiguous `offset` within that sequence.

    Existing columns with those names are replaced; all others are preserved. Duplicate rows are separate pieces.
    Pieces whose length is null, below 1 or above `capacity` are kept with a null `sequence_id` and `offset`.
    Empty input returns an empty DataFrame.
    """
    length_expr = f"bigint({quoted(length)})"
    passthrough_columns = [
        quoted(name)
        for name in pieces.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    staged = stored(
        project(
            pieces,
            piece=f"struct({', '.join(passthrough_columns)})",
            length=f"if({length_expr} BETWEEN 1 AND {capacity}, {length_expr}, 0)",
            part="spark_partition_id()",
            place="monotonically_increasing_id()",
        )
    )
    counts = dict(
        aggregate(staged.filter("length > 0"), ["length"], pieces="count(*)").collect()
    )
    slots = from_rows(
        pieces.sparkSession, _slots(plan_patterns(counts, capacity)), _SLOTS_SCHEMA
    )

    # Rank within each input partition and add a partition offset, to avoid skew from very common lengths.
    partition_offsets = project(
        aggregate(staged, ["length", "part"], pieces="count(*)"),
        "length",
        "part",
        shift="sum(pieces) OVER (PARTITION BY length ORDER BY part) - pieces",
    )
    ranked = project(
        staged.join(partition_offsets, ["length", "part"]),
        "place",
        size="length",
        rank="shift - 1 + row_number() OVER (PARTITION BY length, part ORDER BY place)",
    )
    join_condition = F.expr("size = length AND rank >= first_rank AND rank < end_rank")
    assignments = project(
        ranked.join(F.broadcast(slots), join_condition),
        "place",
        sequence_id="first_sequence + (rank - first_rank) DIV width",
        offset="first_offset + (rank - first_rank) % width * length",
    )
    return staged.join(assignments, "place", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per `sequence_id`, with concatenated token `ids` and the start `offsets` of its pieces."""
    grouped = aggregate(
        packed.filter("sequence_id IS NOT NULL"),
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(offset, ids)))",
    )
    concat_expr = (
        "aggregate(pieces.ids, binary(''), (before, more) -> concat(before, more))"
    )
    return project(grouped, "sequence_id", ids=concat_expr, offsets="pieces.offset")
