"""Mix data sources to target weights using weighted fair queueing.

Each source queues its documents in pseudorandom order, once per allowed epoch. A document's virtual finish time is
its source's cumulative word count, including that document, divided by the source's weight. All queues are
range-sorted by finish time and truncated at the budget. When a source is exhausted, its unused share is redistributed
to the remaining sources by weight.

The selected documents form a prefix of each queue, so one cutoff per source describes the whole mix. Only ids and
sizes are sorted. The texts are joined to the cutoffs, which needs no shuffle unless there are too many sources to
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlake.functions.sql import literal, quoted
from marketlake.llm.staging import stored
from marketlake.operators.frames import aggregate, with_columns, project
from marketlake.operators.joins import broadcast_if_small, lookup
from marketlake.operators.ordering import with_running_total


def word_count(text: str) -> str:
    """Return a SQL expression that counts words separated by ASCII whitespace. Null text counts as 0."""
    return f"bigint(coalesce(regexp_count({quoted(text)}, {literal(r'[^\x20\x09-\x0D]+')}), 0))"


def measure_documents(
    docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text"
) -> DataFrame:
    """Scan the texts once and materialize the columns needed to plan a mix: `key`, `source` and `size` in words."""
    return stored(
        project(docs, key=quoted(key), source=quoted(source), size=word_count(text))
    )


def assign_round_robin_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources in ascending order, nulls last."""
    ranked = with_running_total(
        sizes.select("source").distinct(), "rank", "1", ["source"]
    )
    weights_sql = ", ".join(literal(float(weight)) for weight in weights)
    return project(
        ranked,
        "source",
        weight=f"array({weights_sql})[int((rank - 1) % {len(weights)})]",
    )


def _shuffle_key(epoch: str) -> str:
    """Return a SQL expression for a document's pseudorandom sort key within its source. It changes every epoch."""
    return f"xxhash64(seed, {epoch}, key, size)"


def _allocate_budget(sources: DataFrame, budget: int) -> DataFrame:
    """Add each source's `target` by water-filling: its weight times a common fill level, capped at its supply.

    Sources are exhausted in order of supply / weight. Each source yields a candidate level that assumes only the
    preceding sources are exhausted. No candidate exceeds the true level and one equals it, so the maximum is used.
    """
    order_by = ["supply / weight", "source"]
    running_supply = with_running_total(
        sources.filter("weight > 0"), "supplied", "supply", order_by
    )
    running_totals = with_running_total(running_supply, "weighed", "weight", order_by)
    candidate_level = f"({budget} - supplied + supply) / greatest(weighed_of - weighed + weight, weight)"
    fill_level = (
        aggregate(running_totals, level=f"coalesce(max({candidate_level}), 0D)")
        .first()
        .level
    )
    return with_columns(
        sources, target=f"least(double(supply), weight * {literal(fill_level)})"
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return one row per source in `sizes` with its `source_size`, `target` word count and queue cutoff.

    `weights` has `source` and `weight` columns; duplicate entries for a source are summed. The budget is in words and
    defaults to the corpus size. It is never exceeded, and no document is selected more than `max_epochs` times.

    Null sources and keys are treated as ordinary values. Texts with no words and sources without a positive, finite
    weight are never selected. Rows with the same source, key and size are queued together and selected equally often.
    Ties in finish time are broken by source order. Empty input returns an empty plan. The plan depends only on the
    rows and the seed, not on row order or partitioning.
    """
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    totals = aggregate(
        sizes, ["source"], source_size="sum(size)", supply=f"{max_epochs} * sum(size)"
    )
    weighted = lookup(
        totals,
        aggregate(valid_weights, ["source"], weight="sum(double(weight))"),
        "source",
    )
    sources = stored(
        with_columns(weighted, weight="coalesce(weight, 0)", seed=f"{seed}L")
    )
    if budget is None:
        budget = aggregate(sources, words="coalesce(sum(source_size), 0)").first()[0]

    entries = aggregate(
        sizes.filter("size > 0"), ["source", "key", "size"], words="sum(size)"
    )
    active_sources = broadcast_if_small(
        sources.filter("weight > 0").select("source", "weight", "seed")
    )
    exploded = with_columns(
        lookup(entries, active_sources, "source", how="inner"),
        epoch=f"explode(sequence(1, {max_epochs}))",
    )
    queues = project(
        exploded, "source", "weight", "epoch", "words", ticket=_shuffle_key("epoch")
    )
    finish_times = project(
        with_running_total(
            queues, "queued", "words", ["epoch", "ticket"], keys=["source"]
        ),
        "source",
        "epoch",
        "ticket",
        "words",
        finish="queued / weight",
    )
    selected = with_running_total(
        finish_times, "spent", "words", ["finish", "source", "epoch", "ticket"]
    ).filter(f"spent <= {budget}")
    epoch_cutoffs = aggregate(selected, ["source", "epoch"], ticket="max(ticket)")
    cutoffs = aggregate(
        epoch_cutoffs,
        ["source"],
        last_epoch="max(epoch)",
        last_ticket="max_by(ticket, epoch)",
    )
    return stored(
        lookup(_allocate_budget(sources, budget), cutoffs, "source").drop("supply")
    )


def count_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Join `sizes` to the plan by source and add `copies`, the number of times each row is selected (possibly 0)."""
    joined = lookup(sizes, broadcast_if_small(plan), "source")
    copies_expr = f"last_epoch - int({_shuffle_key('last_epoch')} > last_ticket)"
    return with_columns(
        joined, copies=f"if(size > 0 AND last_epoch IS NOT NULL, {copies_expr}, 0)"
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the mixed corpus, repeating each row of `docs` as often as the plan selects it. Columns are unchanged."""
    sizes = project(
        docs,
        doc="struct(*)",
        key=quoted(key),
        source=quoted(source),
        size=word_count(text),
    )
    return project(
        count_copies(sizes, plan), "doc", copy="explode(array_repeat(0, copies))"
    ).select("doc.*")
