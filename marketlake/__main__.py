"""Command-line entry point. Run `python -m marketlake JOB LAKE`, or pass this file to spark-submit."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from marketlake.cleaning.tables import ORDERS, TABLES
from marketlake.jobs import incremental
from marketlake.jobs.all_layers import run_all_layers
from marketlake.jobs.bronze import run_bronze
from marketlake.jobs.gold import publish_views, run_gold
from marketlake.jobs.reload import reload_table
from marketlake.jobs.replay import replay_quarantine
from marketlake.jobs.report import refresh_report
from marketlake.jobs.silver import run_silver
from marketlake.jobs.stages import StageFailed
from marketlake.session import build_session
from marketlake.sources.bronze import (
    Batch,
    renumber_by_arrival,
    list_ingestion_dates,
    read_dates,
    read_latest,
)
from marketlake.sources.lake import Lake, folder

JOBS = {
    "bronze": "append the CSV sources to Bronze",
    "silver": "clean the newest Bronze partitions",
    "gold": "build the marts",
    "all": "run bronze, silver and gold; the same --batch-id and --date resume a stopped run",
    "views": "publish the marts in the catalog",
    "report": "rebuild the report's datasets",
    "backfill": "store a snapshot of the orders for every Bronze date, or for --date",
    "merge": "merge the orders of the newest Bronze date, or of --date, and refresh the days they touch",
    "reload": "carry a late delivery of --table for --date through to the marts that depend on it",
    "replay": "release the quarantined items, payments and reviews whose parents have arrived",
}

logger = logging.getLogger("marketlake")


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        "marketlake",
        epilog="\n".join(
            f"{name:9} {description}" for name, description in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "lake", type=Lake.under, help="the folder or URI that holds the zones"
    )
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the ingestion date; loads default to today",
    )
    parser.add_argument("--batch-id", help="the id of the load; a new one by default")
    parser.add_argument(
        "--source", nargs=2, action="append", default=[], metavar=("TABLE", "FILE")
    )
    parser.add_argument(
        "--foreign-keys",
        action="store_true",
        help="also quarantine rows without a parent",
    )
    parser.add_argument(
        "--table", choices=TABLES, metavar="TABLE", help="the table to reload"
    )
    args = parser.parse_args(argv)
    if args.job == "reload" and not (args.table and args.date):
        parser.error("reload needs --table and --date")
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    lake, sources = args.lake, dict(args.source)
    batch = Batch.start(ingestion_date=args.date, batch_id=args.batch_id)
    orders_path = folder(lake.bronze, ORDERS.name)
    match args.job:
        case "bronze":
            run_bronze(spark, lake, batch, source_files=sources)
        case "silver":
            run_silver(spark, lake, foreign_keys=args.foreign_keys)
        case "gold":
            run_gold(spark, lake)
        case "all":
            run_all_layers(
                spark, lake, batch, source_files=sources, foreign_keys=args.foreign_keys
            )
        case "views":
            publish_views(spark, lake)
        case "report":
            refresh_report(spark, lake)
        case "backfill":
            dates = (
                [args.date] if args.date else list_ingestion_dates(spark, orders_path)
            )
            incremental.backfill_orders(
                renumber_by_arrival(read_dates(spark, orders_path, dates)), lake
            )
        case "merge":
            bronze_df = (
                read_dates(spark, orders_path, [args.date])
                if args.date
                else read_latest(spark, orders_path)
            )
            incremental.start_incremental(spark, lake)
            affected_days = incremental.merge_orders(
                renumber_by_arrival(bronze_df), lake, foreign_keys=args.foreign_keys
            )
            incremental.refresh_daily_sales(spark, lake, affected_days)
        case "reload":
            reload_table(
                spark,
                lake,
                args.table,
                batch,
                source_files=sources,
                foreign_keys=args.foreign_keys,
            )
        case "replay":
            replay_quarantine(spark, lake)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and return the exit code, which is 1 if any table failed."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        run(SparkSession.getActiveSession() or build_session(), args)
    except StageFailed as exc:
        logger.error("%s", exc)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
