"""Row-level SQL expression builders for text spans. Offsets are zero-based code points, and ends are exclusive.

All expressions run in near-linear time in the text length, regardless of the number of spans.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from marketlake.functions.sql import literal

_CONTEXT_CHARS = 40


def bind_variables(body: str, /, **values: str) -> str:
    """Evaluate each value once and bind it to a name that later values and `body` can reference.

    A column is not enough: Spark may inline it into a lambda, which then recomputes it for every element.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(values: str, combine_template: str) -> str:
    """Build an inclusive prefix scan over non-negative integers using recursive doubling.

    `combine_template` must have two `{}` placeholders and treat 0 as its identity.
    """
    step = combine_template.format(
        "so_far", "coalesce(get(partial, item - shiftleft(1, doubling)), 0)"
    )
    exponents = f"sequence(0, int(log2(size({values}) + 1)))"
    return f"aggregate({exponents}, {values}, (partial, doubling) -> transform(partial, (so_far, item) -> {step}))"


@dataclass(frozen=True)
class RegexMatcher:
    """Finds the leftmost non-overlapping matches of a Java regex.

    `needs` is a cheap prefilter on `text` that must hold whenever there is a match. `accepts` is a predicate on
    `hit.value`; a match that fails it is dropped and not retried.
    """

    kind: str
    pattern: str
    needs: str = "true"
    accepts: str = "true"

    def hits(self) -> str:
        """Return SQL for an array of match structs with `start`, `end`, `kind`, `value`, `before` and `after`.

        The context in `before` and `after` stops at the adjacent match.
        """
        match_struct = f"""named_struct(
            'start', ends[nth] - length(matched), 'end', ends[nth], 'kind', {literal(self.kind)}, 'value', matched,
            'before', right(gaps[nth], {_CONTEXT_CHARS}), 'after', left(gaps[nth + 1], {_CONTEXT_CHARS}))"""
        spans = bind_variables(
            f"filter(transform(matches, (matched, nth) -> {match_struct}), hit -> {self.accepts})",
            gaps=f"split(text, {literal(self.pattern)}, -1)",
            strides="transform(matches, (matched, nth) -> length(gaps[nth]) + length(matched))",
            ends=prefix_scan("strides", "{} + {}"),
        )
        matches = f"regexp_extract_all(text, {literal(self.pattern)}, 0)"
        spans_or_empty = bind_variables(
            f"if(size(matches) > 0, {spans}, array())", matches=matches
        )
        return f"if({self.needs}, {spans_or_empty}, array())"


def find_all_matches(matchers: Iterable[RegexMatcher]) -> str:
    """Concatenate all matches in the non-null `text` column, in matcher order."""
    return f"concat({', '.join(matcher.hits() for matcher in matchers)})"


def drop_contained_spans(spans: str, covering_spans: str) -> str:
    """Drop spans contained in another span or in one of `covering_spans`, and return the rest in text order."""

    def tag_spans(span_array: str, optional: bool) -> str:
        entry = f"struct(each.start AS start, -each.end AS negated_end, {optional} AS optional, each AS span)"
        return f"transform({span_array}, each -> {entry})"

    return bind_variables(
        "filter(entries, (each, nth) -> each.optional AND each.span.end > coalesce(get(reaches, nth - 1), 0)).span",
        entries=f"sort_array(concat({tag_spans(covering_spans, False)}, {tag_spans(spans, True)}))",
        reaches=prefix_scan("entries.span.end", "greatest({}, {})"),
    )


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Replace each group of overlapping spans with `replacement`, an expression on the group's first `span`."""

    def slice_text(start: str, end: str) -> str:
        # Prepend a space so the decoder does not treat a leading U+FEFF as a byte-order mark.
        return f"substr(decode(concat(X'00000020', substr(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32'), 2)"

    prev_max_end = "coalesce(get(reaches, nth - 1), 0)"
    segment = f"if(span.start >= {prev_max_end}, concat({slice_text(prev_max_end, 'span.start')}, {replacement}), '')"
    suffix = slice_text("element_at(reaches, -1)", f"length({text})")
    replaced_text = bind_variables(
        f"concat(array_join(transform(ordered, (span, nth) -> {segment}), ''), {suffix})",
        # UTF-32 is fixed-width, so taking a substring does not require scanning from the start of the text.
        wide=f"encode({text}, 'UTF-32')",
        ordered=f"sort_array({spans})",
        reaches=prefix_scan("ordered.end", "greatest({}, {})"),
    )
    return f"if(size({spans}) > 0, {replaced_text}, {text})"


def format_spans(spans: str, kinds: Iterable[str], by_kind: bool) -> str:
    """Format spans as comma-separated `kind:start:end` entries.

    Entries are sorted by (kind, start) if `by_kind`, otherwise by (start, kind). Kinds follow the order of `kinds`.
    """
    sort_keys = [
        f"array_position(array({', '.join(map(literal, kinds))}), span.kind) AS rank",
        "span.start AS start",
    ]
    entry = f"struct({', '.join(sort_keys if by_kind else sort_keys[::-1])}, span.end AS end, span.kind AS kind)"
    sorted_spans = f"sort_array(transform({spans}, span -> {entry}))"
    return f"array_join(transform({sorted_spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
