"""Geospatial analytics: ZIP prefix locations and delivery metrics by seller-to-customer distance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.functions.geo import great_circle_km, is_valid_coordinate
from marketlake.functions.money import mean
from marketlake.operators.frames import aggregate, with_columns, project
from marketlake.operators.geometric_median import compute_geometric_medians
from marketlake.operators.joins import broadcast_if_small, lookup
from marketlake.operators.reuse import checkpoint
from marketlake.plans.facts import DELIVERY_METRICS

UNKNOWN_DISTANCE = -1


def delivery_by_distance(
    order_items_enriched: DataFrame, geolocation: DataFrame, band_km: int = 250
) -> DataFrame:
    """Aggregate freight, delivery time and lateness of delivered items by seller-to-customer distance band."""
    geo_cols = ("zip_code_prefix", "lat", "lng")
    points_df = project(
        geolocation, **{column: f"geolocation_{column}" for column in geo_cols}
    )
    zip_lookup_df = broadcast_if_small(
        checkpoint(
            points_df.filter(
                f"zip_code_prefix IS NOT NULL AND {is_valid_coordinate('lat', 'lng')}"
            )
        )
    )
    items_df = order_items_enriched.filter("order_delivered_customer_date IS NOT NULL")
    for role in ("seller", "customer"):
        items_df = lookup(
            items_df,
            zip_lookup_df.toDF(*(f"{role}_{column}" for column in geo_cols)),
            f"{role}_zip_code_prefix",
        )
    distance_km = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    band_expr = (
        f"coalesce(floor({distance_km} / {band_km}) * {band_km}, {UNKNOWN_DISTANCE})"
    )
    return aggregate(
        with_columns(items_df, band_start_km=band_expr, **DELIVERY_METRICS),
        ["band_start_km"],
        item_rows="count(*)",
        late_item_rows="count_if(is_late_delivery)",
        avg_delivery_days="avg(delivery_days)",
        avg_freight_value=mean("freight_value"),
    )


def zip_median_points(geo_points: DataFrame) -> DataFrame:
    """Compute each ZIP prefix's geometric median, which is robust to outliers. Distances are in degrees."""
    medians_df = compute_geometric_medians(
        geo_points, "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"
    )
    return medians_df.withColumnsRenamed(
        {"median_x": "median_lat", "median_y": "median_lng"}
    )
