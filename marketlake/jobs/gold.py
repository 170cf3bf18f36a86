"""Silver to Gold: build and write the marts, and publish them as views."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlake.cleaning.tables import TABLES
from marketlake.functions.ids import pack_id, unpack_id
from marketlake.functions.sql import literal, quoted
from marketlake.jobs.silver import read_silver
from marketlake.jobs.stages import (
    FAILED,
    SUCCESS,
    Outcome,
    run_with_error_isolation,
    format_error,
    finalize_stage,
    run_concurrently,
)
from marketlake.operators.frames import aggregate, transform_columns
from marketlake.operators.ordering import sort_by
from marketlake.operators.reuse import cached
from marketlake.plans.facts import INPUT_TABLES, Facts
from marketlake.plans.marts import MARTS, Mart
from marketlake.sources.bronze import utc_now
from marketlake.sources.lake import Lake, folder
from marketlake.sources.logs import GOLD_LOG
from marketlake.sources.tables import read_table, write_table

VIEW_NAMESPACE = "gold"

_ID_COLUMNS = {column for name in INPUT_TABLES for column in TABLES[name].id_columns}


@dataclass(frozen=True)
class GoldOutcome(Outcome):
    """Result of building one mart. `orders_total` is a control total: the sum of the written `total_orders`."""

    orders_total: int = 0


def run_gold(
    spark: SparkSession,
    lake: Lake,
    marts: Mapping[str, Mart] = MARTS,
    *,
    facts: Facts | None = None,
    partial: bool = False,
) -> list[GoldOutcome]:
    """Rebuild the marts from the Silver tables or the supplied `facts`, and overwrite the Gold log.

    If an input is missing or the shared facts cannot be built, `StageFailed` is raised before any mart is
    written. Otherwise every mart is attempted, and it is raised at the end if any of them failed. A `partial` run
    preserves the log entries of other marts.
    """
    started_at = utc_now()
    usage_counts = Counter(
        fact for mart in marts.values() for fact in mart.shared_facts
    )
    packed = facts is None and all(mart.opaque_ids for mart in marts.values())
    with ExitStack() as stack:
        try:
            facts = facts or load_facts(spark, lake, packed=packed)
            stack.enter_context(
                sharing(
                    spark,
                    facts,
                    [fact for fact in usage_counts if usage_counts[fact] > 1],
                )
            )
        except Exception as error:
            return finalize_stage(
                spark,
                lake,
                "gold",
                [GoldOutcome("all", FAILED, error=format_error(error))],
            )
        outcomes = run_with_error_isolation(
            spark,
            lambda name: _store_mart(marts[name], facts, lake, packed),
            marts,
            GoldOutcome,
        )
    log_entries = [
        (outcome.name, outcome.rows, outcome.status, outcome.error, started_at)
        for outcome in outcomes
    ]
    GOLD_LOG.replace(spark, lake, log_entries, marts if partial else None)
    return finalize_stage(spark, lake, "gold", outcomes)


@contextmanager
def sharing(
    spark: SparkSession, facts: Facts, names: Iterable[str] = Facts.SHARED
) -> Iterator[None]:
    """Cache the shared facts for reuse by all marts built within the context.

    The facts are materialized sequentially in dependency order.
    """
    build_order = {name: index for index, name in enumerate(Facts.SHAREABLE)}
    with ExitStack() as stack:
        for name in sorted(
            names, key=lambda name: build_order.get(name, len(build_order))
        ):
            stack.enter_context(
                cached(getattr(facts, name), for_joins=name == "order_figures")
            ).count()
        yield


def load_facts(spark: SparkSession, lake: Lake, *, packed: bool = False) -> Facts:
    """Load facts from the Silver tables, verifying that every input to the built-in marts exists."""
    inputs = {name: read_silver(spark, lake, TABLES[name]) for name in INPUT_TABLES}
    if packed:
        inputs = {
            name: transform_columns(df, TABLES[name].id_columns, pack_id)
            for name, df in inputs.items()
        }
    return Facts(
        lambda name: (
            inputs[name]
            if name in inputs
            else read_table(spark, folder(lake.silver, name))
        )
    )


def _store_mart(mart: Mart, facts: Facts, lake: Lake, packed: bool) -> GoldOutcome:
    mart_df = mart.build(facts)
    packed_cols = _ID_COLUMNS.intersection(mart_df.columns) if packed else ()
    sort_keys = [unpack_id(key) if key in packed_cols else key for key in mart.order]
    written_df = write_table(
        transform_columns(sort_by(mart_df, sort_keys), packed_cols, unpack_id),
        folder(lake.gold, mart.name),
    )
    orders_expr = (
        "sum(total_orders)" if "total_orders" in written_df.columns else "NULL"
    )
    counts = aggregate(
        written_df, rows="count(*)", orders=f"coalesce({orders_expr}, 0)"
    ).first()
    return GoldOutcome(mart.name, SUCCESS, counts.rows, orders_total=counts.orders)


def load_mart(
    spark: SparkSession, lake: Lake, name: str, marts: Mapping[str, Mart] = MARTS
) -> DataFrame:
    """Read a Gold mart. Raises `KeyError` for an unknown name and `FileNotFoundError` if it was never written."""
    return read_table(spark, folder(lake.gold, marts[name].name))


def load_marts(
    spark: SparkSession, lake: Lake, marts: Mapping[str, Mart] = MARTS
) -> dict[str, DataFrame]:
    return run_concurrently(
        spark, lambda name: load_mart(spark, lake, name, marts), marts
    )


def publish_views(
    spark: SparkSession,
    lake: Lake,
    marts: Mapping[str, Mart] = MARTS,
    namespace: str = VIEW_NAMESPACE,
) -> dict[str, str]:
    """Create or replace a view over each Gold mart in the session catalog, and return the view names.

    The views copy no data, so they reflect later Gold runs without being republished.
    """
    mart_dfs = load_marts(spark, lake, marts)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)} LOCATION {literal(f'{lake.gold}/_views')}"
    )

    def create_view(name: str) -> str:
        view = f"{quoted(namespace)}.{quoted(name)}"
        columns = ", ".join(map(quoted, mart_dfs[name].columns))
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.{quoted(folder(lake.gold, name))}"
        )
        return view

    return run_concurrently(spark, create_view, mart_dfs)
