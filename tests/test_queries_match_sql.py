"""Compare every query expressible in SQL with its DuckDB reference on sample extracts with injected dirty data."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from marketlake.queries import (
    analyses,
    analyses_sql,
    cleaning,
    cleaning_sql,
    facts,
    facts_sql,
    ingest,
    ingest_sql,
    insights,
    insights_sql,
    jobs,
    jobs_sql,
    marts,
    marts_sql,
    reports,
    reports_sql,
)
from tests.support import assert_matches_sql


def dq_report_without_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        cleaning.dq_report(spark, data_dir)
        .filter("execution_timestamp IS NOT NULL")
        .drop("execution_timestamp")
    )


REFERENCE_SQL = {
    dq_report_without_time: cleaning_sql.RULE_RESULTS,
    jobs.run_gold: jobs_sql.MART_SIZES,
    jobs.publish_gold_views: jobs_sql.FILLED_MART_COLUMNS,
    jobs.refresh_report: jobs_sql.REPORT_DATASET_SIZES,
    jobs.sliced_report: jobs_sql.SLICED_REPORT_CELLS,
    cleaning.quarantine_replay: ingest_sql.RECHECKED_ORPHANS,
    cleaning.discarded_records: cleaning_sql.DISCARDED_RECORDS,
    ingest.silver_backfill: ingest_sql.ORDER_SNAPSHOTS,
    ingest.extract_changes: ingest_sql.SNAPSHOT_CHANGES,
    ingest.orders_upsert: ingest_sql.MERGED_ORDERS,
    ingest.daily_sales_refresh: ingest_sql.REFRESHED_DAILY_SALES,
    cleaning.clean_customers: cleaning_sql.CLEAN_CUSTOMERS,
    cleaning.clean_orders: cleaning_sql.CLEAN_ORDERS,
    cleaning.clean_order_items: cleaning_sql.CLEAN_ORDER_ITEMS,
    cleaning.clean_products: cleaning_sql.CLEAN_PRODUCTS,
    cleaning.clean_sellers: cleaning_sql.CLEAN_SELLERS,
    cleaning.clean_payments: cleaning_sql.CLEAN_PAYMENTS,
    cleaning.clean_reviews: cleaning_sql.CLEAN_REVIEWS,
    cleaning.clean_geolocation: cleaning_sql.CLEAN_GEOLOCATION,
    cleaning.clean_product_category_translation: cleaning_sql.CLEAN_PRODUCT_CATEGORY_TRANSLATION,
    cleaning.custom_cleaner: cleaning_sql.CLEAN_GEO_POINTS,
    cleaning.dq_foreign_keys: cleaning_sql.MISSING_PARENTS,
    cleaning.cell_profile: cleaning_sql.CELL_PROFILE,
    cleaning.duplicate_keys: cleaning_sql.DUPLICATE_KEYS,
    reports.mart_reconciliation: reports_sql.MART_RECONCILIATION,
    facts.product_dim: facts_sql.PRODUCT_DIM,
    facts.payments_by_order: facts_sql.PAYMENTS_BY_ORDER,
    facts.items_by_order: facts_sql.ITEMS_BY_ORDER,
    facts.reviews_by_order: facts_sql.REVIEWS_BY_ORDER,
    facts.orders_enriched: facts_sql.ORDERS_ENRICHED,
    facts.order_items_enriched: facts_sql.ORDER_ITEMS_ENRICHED,
    marts.daily_sales: marts_sql.DAILY_SALES,
    marts.monthly_revenue: marts_sql.MONTHLY_REVENUE,
    marts.customer_lifetime_value: marts_sql.CUSTOMER_LIFETIME_VALUE,
    marts.product_performance: marts_sql.PRODUCT_PERFORMANCE,
    marts.seller_performance: marts_sql.SELLER_PERFORMANCE,
    marts.delivery_delay_analysis: marts_sql.DELIVERY_DELAY_ANALYSIS,
    marts.payment_behavior: marts_sql.PAYMENT_BEHAVIOR,
    marts.review_score_analysis: marts_sql.REVIEW_SCORE_ANALYSIS,
    marts.regional_sales: marts_sql.REGIONAL_SALES,
    marts.custom_mart: marts_sql.CATEGORY_MONTHLY_SALES,
    analyses.monthly_trend: analyses_sql.MONTHLY_TREND,
    analyses.top_days: analyses_sql.TOP_DAYS,
    analyses.top_customers: analyses_sql.TOP_CUSTOMERS,
    analyses.clv_by_state: analyses_sql.CLV_BY_STATE,
    analyses.top_sellers: analyses_sql.TOP_SELLERS,
    analyses.sellers_by_state: analyses_sql.SELLERS_BY_STATE,
    analyses.top_categories: analyses_sql.TOP_CATEGORIES,
    analyses.top_products: analyses_sql.TOP_PRODUCTS,
    analyses.review_patterns: analyses_sql.REVIEW_PATTERNS,
    analyses.worst_delays: analyses_sql.WORST_DELAYS,
    analyses.installment_mix: analyses_sql.INSTALLMENT_MIX,
    analyses.payment_mix: analyses_sql.PAYMENT_MIX,
    analyses.sales_by_state: analyses_sql.SALES_BY_STATE,
    analyses.top_cities: analyses_sql.TOP_CITIES,
    reports.rank_states: reports_sql.RANK_STATES,
    reports.rank_sellers: reports_sql.RANK_SELLERS,
    reports.rank_categories: reports_sql.RANK_CATEGORIES,
    reports.kpi_sales: reports_sql.KPI_SALES,
    reports.kpi_customers: reports_sql.KPI_CUSTOMERS,
    reports.kpi_delivery: reports_sql.KPI_DELIVERY,
    reports.kpi_catalog: reports_sql.KPI_CATALOG,
    reports.kpi_payments: reports_sql.KPI_PAYMENTS,
    reports.kpi_reviews: reports_sql.KPI_REVIEWS,
    reports.sliced_measures: reports_sql.SLICED_MEASURES,
    reports.customer_measures_by_slice: reports_sql.CUSTOMER_MEASURES_BY_SLICE,
    reports.monthly_growth: reports_sql.MONTHLY_GROWTH,
    reports.clv_histogram: reports_sql.CLV_HISTOGRAM,
    reports.revenue_share: reports_sql.REVENUE_SHARE,
    reports.delay_crosstab: reports_sql.DELAY_CROSSTAB,
    reports.installment_crosstab: reports_sql.INSTALLMENT_CROSSTAB,
    reports.regional_drilldown: reports_sql.REGIONAL_DRILLDOWN,
    insights.cohort_retention: insights_sql.COHORT_RETENTION,
    insights.delivery_by_distance: insights_sql.DELIVERY_BY_DISTANCE,
    insights.revenue_seasonality: insights_sql.REVENUE_SEASONALITY,
    facts.payments_with_order: facts_sql.PAYMENTS_WITH_ORDER,
    facts.reviews_with_order: facts_sql.REVIEWS_WITH_ORDER,
    ingest.batch_profile: ingest_sql.BATCH_PROFILE,
    reports.payment_gaps: reports_sql.PAYMENT_GAPS,
    insights.late_delivery_causes: insights_sql.LATE_DELIVERY_CAUSES,
}


@pytest.fixture(scope="module")
def comparisons(spark, rough_dir, request):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    selected_queries = [
        test.callspec.params["query"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]

    def compare(query: Callable) -> None:
        assert_matches_sql(query(spark, rough_dir), rough_dir, REFERENCE_SQL[query])

    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(compare, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(query, comparisons):
    comparisons[query].result()


def test_comparison_detects_one_cent_difference(spark, rough_dir):
    incorrect_sql = f"SELECT * REPLACE (payment_value + 0.01 AS payment_value) FROM ({facts_sql.PAYMENTS_BY_ORDER})"
    with pytest.raises(AssertionError, match="expected"):
        assert_matches_sql(
            facts.payments_by_order(spark, rough_dir), rough_dir, incorrect_sql
        )
