"""Specs for the nine marketplace tables. Data quality rules are listed in evaluation order."""

from __future__ import annotations

from marketlake.cleaning.specs import (
    ID,
    LOWER_TEXT,
    NUMBER,
    TEXT,
    TIMESTAMP,
    UPPER_TEXT,
    WHOLE_NUMBER,
    ZIP_PREFIX,
    ForeignKey,
    TableSpec,
)
from marketlake.functions.sql import is_in
from marketlake.operators.rules import Rule, not_null
from marketlake.registry import Registry

# Allowed values for state codes (Brazil's 27 federal units), order statuses and payment types.
STATES = (
    "AC",
    "AL",
    "AM",
    "AP",
    "BA",
    "CE",
    "DF",
    "ES",
    "GO",
    "MA",
    "MG",
    "MS",
    "MT",
    "PA",
    "PB",
    "PE",
    "PI",
    "PR",
    "RJ",
    "RN",
    "RO",
    "RR",
    "RS",
    "SC",
    "SE",
    "SP",
    "TO",
)
ORDER_STATUSES = (
    "approved",
    "canceled",
    "created",
    "delivered",
    "invoiced",
    "processing",
    "shipped",
    "unavailable",
)
PAYMENT_TYPES = ("boleto", "credit_card", "debit_card", "not_defined", "voucher")

CUSTOMERS = TableSpec(
    "customers",
    columns={
        "customer_id": ID,
        "customer_unique_id": ID,
        "customer_zip_code_prefix": ZIP_PREFIX,
        "customer_city": LOWER_TEXT,
        "customer_state": UPPER_TEXT,
    },
    keeps_order=True,
    primary_key=("customer_id",),
    rules=(
        not_null("DQ-CUST-001", "customer_id"),
        not_null("DQ-CUST-002", "customer_unique_id"),
        Rule(
            "DQ-CUST-003",
            "customer_state must be a valid Brazilian state code",
            f"customer_state IS NULL OR {is_in('customer_state', STATES)}",
        ),
    ),
)

ORDERS = TableSpec(
    "orders",
    columns={
        "order_id": ID,
        "customer_id": ID,
        "order_status": LOWER_TEXT,
        "order_purchase_timestamp": TIMESTAMP,
        "order_approved_at": TIMESTAMP,
        "order_delivered_carrier_date": TIMESTAMP,
        "order_delivered_customer_date": TIMESTAMP,
        "order_estimated_delivery_date": TIMESTAMP,
    },
    first_per=("order_id",),
    rules=(
        not_null("DQ-ORD-001", "order_id"),
        not_null("DQ-ORD-002", "customer_id"),
        Rule(
            "DQ-ORD-003",
            "order_status must be a known value",
            is_in("order_status", ORDER_STATUSES),
        ),
        not_null("DQ-ORD-004", "order_purchase_timestamp"),
        Rule(
            "DQ-ORD-005",
            "delivered date must be >= purchase date",
            "order_delivered_customer_date IS NULL OR order_delivered_customer_date >= order_purchase_timestamp",
        ),
    ),
    foreign_keys=(ForeignKey("DQ-ORD-006", "customer_id", "customers"),),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    columns={
        "order_id": ID,
        "order_item_id": WHOLE_NUMBER,
        "product_id": ID,
        "seller_id": ID,
        "shipping_limit_date": TIMESTAMP,
        "price": NUMBER,
        "freight_value": NUMBER,
    },
    primary_key=("order_id", "order_item_id"),
    rules=(
        not_null("DQ-ITM-001", "order_id"),
        not_null("DQ-ITM-002", "product_id"),
        not_null("DQ-ITM-003", "seller_id"),
        Rule("DQ-ITM-004", "price must be >= 0", "price IS NULL OR price >= 0"),
        Rule(
            "DQ-ITM-005",
            "freight_value must be >= 0",
            "freight_value IS NULL OR freight_value >= 0",
        ),
    ),
    foreign_keys=(
        ForeignKey("DQ-ITM-006", "order_id", "orders"),
        ForeignKey("DQ-ITM-007", "product_id", "products"),
        ForeignKey("DQ-ITM-008", "seller_id", "sellers"),
    ),
)

PRODUCTS = TableSpec(
    "products",
    columns={
        "product_id": ID,
        "product_category_name": LOWER_TEXT,
        "product_name_lenght": WHOLE_NUMBER,
        "product_description_lenght": WHOLE_NUMBER,
        "product_photos_qty": WHOLE_NUMBER,
        "product_weight_g": NUMBER,
        "product_length_cm": NUMBER,
        "product_height_cm": NUMBER,
        "product_width_cm": NUMBER,
    },
    first_per=("product_id",),
    rules=(
        not_null("DQ-PRD-001", "product_id"),
        Rule(
            "DQ-PRD-002",
            "product_weight_g must be > 0 if present",
            "product_weight_g IS NULL OR product_weight_g > 0",
        ),
    ),
)

SELLERS = TableSpec(
    "sellers",
    columns={
        "seller_id": ID,
        "seller_zip_code_prefix": ZIP_PREFIX,
        "seller_city": LOWER_TEXT,
        "seller_state": UPPER_TEXT,
    },
    first_per=("seller_id",),
    rules=(not_null("DQ-SEL-001", "seller_id"),),
)

PAYMENTS = TableSpec(
    "payments",
    columns={
        "order_id": ID,
        "payment_sequential": WHOLE_NUMBER,
        "payment_type": LOWER_TEXT,
        "payment_installments": WHOLE_NUMBER,
        "payment_value": NUMBER,
    },
    primary_key=("order_id", "payment_sequential"),
    rules=(
        not_null("DQ-PAY-001", "order_id"),
        Rule(
            "DQ-PAY-002",
            "payment_value must be >= 0",
            "payment_value IS NULL OR payment_value >= 0",
        ),
        Rule(
            "DQ-PAY-003",
            "payment_installments must be >= 1",
            "payment_installments IS NULL OR payment_installments >= 1",
        ),
        Rule(
            "DQ-PAY-004",
            "payment_type must be a known value",
            is_in("payment_type", PAYMENT_TYPES),
        ),
    ),
    foreign_keys=(ForeignKey("DQ-PAY-005", "order_id", "orders"),),
)

REVIEWS = TableSpec(
    "reviews",
    columns={
        "review_id": ID,
        "order_id": ID,
        "review_score": WHOLE_NUMBER,
        "review_comment_title": TEXT,
        "review_comment_message": TEXT,
        "review_creation_date": TIMESTAMP,
        "review_answer_timestamp": TIMESTAMP,
    },
    first_per=("review_id",),
    rules=(
        not_null("DQ-REV-001", "review_id"),
        not_null("DQ-REV-002", "order_id"),
        Rule(
            "DQ-REV-003",
            "review_score must be between 1 and 5",
            "review_score BETWEEN 1 AND 5",
        ),
    ),
    foreign_keys=(ForeignKey("DQ-REV-004", "order_id", "orders"),),
)

GEOLOCATION = TableSpec(
    "geolocation",
    columns={
        "geolocation_zip_code_prefix": ZIP_PREFIX,
        "geolocation_lat": NUMBER,
        "geolocation_lng": NUMBER,
        "geolocation_city": LOWER_TEXT,
        "geolocation_state": UPPER_TEXT,
    },
    first_per=("geolocation_zip_code_prefix",),
    rules=(Rule("DQ-GEO-001", "geolocation_zip_code_prefix deduplication", "true"),),
)

CATEGORY_TRANSLATION = TableSpec(
    "product_category_translation",
    columns={
        "product_category_name": LOWER_TEXT,
        "product_category_name_english": LOWER_TEXT,
    },
    primary_key=("product_category_name",),
    rules=(Rule("DQ-CAT-001", "All records valid", "true"),),
)

TABLES = Registry(
    CUSTOMERS,
    ORDERS,
    ORDER_ITEMS,
    PRODUCTS,
    SELLERS,
    PAYMENTS,
    REVIEWS,
    GEOLOCATION,
    CATEGORY_TRANSLATION,
)

# Optional table, not registered by default: all distinct, valid points from the geolocation source.
GEO_POINTS = TableSpec(
    "geo_points",
    source="geolocation",
    columns=GEOLOCATION.columns,
    first_per=("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
    rules=(
        not_null("DQ-PNT-001", "geolocation_zip_code_prefix"),
        Rule(
            "DQ-PNT-002",
            "geolocation_lat must be between -90 and 90",
            "abs(geolocation_lat) <= 90",
        ),
        Rule(
            "DQ-PNT-003",
            "geolocation_lng must be between -180 and 180",
            "abs(geolocation_lng) <= 180",
        ),
    ),
)
