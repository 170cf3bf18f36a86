"""DuckDB reference SQL for the cleaning and data quality queries."""

from __future__ import annotations

from marketlake.queries.common_sql import (
    normalize_for_comparison,
    cells,
    number,
    zero_pad,
    strip,
    timestamp,
    union,
    with_ctes,
    whole,
)

_STATES = (
    "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO"
)
_STATUSES = (
    "approved canceled created delivered invoiced processing shipped unavailable"
)
_PAYMENT_TYPES = "boleto credit_card debit_card not_defined voucher"

# Rules per table in evaluation order, as (rule ID, failure reason, failure condition).
_RULES = {
    "customers": [
        ("DQ-CUST-001", "customer_id must not be null", "customer_id IS NULL"),
        (
            "DQ-CUST-002",
            "customer_unique_id must not be null",
            "customer_unique_id IS NULL",
        ),
        (
            "DQ-CUST-003",
            "customer_state must be a valid Brazilian state code",
            f"customer_state NOT IN split('{_STATES}', ' ')",
        ),
    ],
    "orders": [
        ("DQ-ORD-001", "order_id must not be null", "order_id IS NULL"),
        ("DQ-ORD-002", "customer_id must not be null", "customer_id IS NULL"),
        (
            "DQ-ORD-003",
            "order_status must be a known value",
            f"concat(order_status) NOT IN split('{_STATUSES}', ' ')",
        ),
        (
            "DQ-ORD-004",
            "order_purchase_timestamp must not be null",
            "order_purchase_timestamp IS NULL",
        ),
        (
            "DQ-ORD-005",
            "delivered date must be >= purchase date",
            "order_delivered_customer_date < order_purchase_timestamp",
        ),
    ],
    "order_items": [
        ("DQ-ITM-001", "order_id must not be null", "order_id IS NULL"),
        ("DQ-ITM-002", "product_id must not be null", "product_id IS NULL"),
        ("DQ-ITM-003", "seller_id must not be null", "seller_id IS NULL"),
        ("DQ-ITM-004", "price must be >= 0", "price < 0"),
        ("DQ-ITM-005", "freight_value must be >= 0", "freight_value < 0"),
    ],
    "products": [
        ("DQ-PRD-001", "product_id must not be null", "product_id IS NULL"),
        (
            "DQ-PRD-002",
            "product_weight_g must be > 0 if present",
            "product_weight_g <= 0",
        ),
    ],
    "sellers": [("DQ-SEL-001", "seller_id must not be null", "seller_id IS NULL")],
    "payments": [
        ("DQ-PAY-001", "order_id must not be null", "order_id IS NULL"),
        ("DQ-PAY-002", "payment_value must be >= 0", "payment_value < 0"),
        ("DQ-PAY-003", "payment_installments must be >= 1", "payment_installments < 1"),
        (
            "DQ-PAY-004",
            "payment_type must be a known value",
            f"concat(payment_type) NOT IN split('{_PAYMENT_TYPES}', ' ')",
        ),
    ],
    "reviews": [
        ("DQ-REV-001", "review_id must not be null", "review_id IS NULL"),
        ("DQ-REV-002", "order_id must not be null", "order_id IS NULL"),
        (
            "DQ-REV-003",
            "review_score must be between 1 and 5",
            "coalesce(review_score, 0) NOT BETWEEN 1 AND 5",
        ),
    ],
    "geolocation": [
        ("DQ-GEO-001", "geolocation_zip_code_prefix deduplication", "false")
    ],
    "product_category_translation": [("DQ-CAT-001", "All records valid", "false")],
    "geo_points": [
        (
            "DQ-PNT-001",
            "geolocation_zip_code_prefix must not be null",
            "geolocation_zip_code_prefix IS NULL",
        ),
        (
            "DQ-PNT-002",
            "geolocation_lat must be between -90 and 90",
            "(geolocation_lat BETWEEN -90 AND 90) IS NOT TRUE",
        ),
        (
            "DQ-PNT-003",
            "geolocation_lng must be between -180 and 180",
            "(geolocation_lng BETWEEN -180 AND 180) IS NOT TRUE",
        ),
    ],
}


def with_dq_results(table: str, query: str) -> str:
    id_cases = " ".join(
        f"WHEN {fail_condition} THEN '{rule_id}'"
        for rule_id, _, fail_condition in _RULES[table]
    )
    reason_cases = " ".join(
        f"WHEN {fail_condition} THEN '{reason}'"
        for _, reason, fail_condition in _RULES[table]
    )
    return f"SELECT *, CASE {id_cases} END AS dq_rule_id, CASE {reason_cases} END AS dq_failure_reason FROM ({query})"


def filter_passed(query: str) -> str:
    return f"SELECT * EXCLUDE (dq_rule_id, dq_failure_reason) FROM ({query}) WHERE dq_rule_id IS NULL"


ORDER_COLUMNS = f"""
    order_id, customer_id, lower({strip("order_status")}) AS order_status,
    {timestamp("order_purchase_timestamp")} AS order_purchase_timestamp,
    {timestamp("order_approved_at")} AS order_approved_at,
    {timestamp("order_delivered_carrier_date")} AS order_delivered_carrier_date,
    {timestamp("order_delivered_customer_date")} AS order_delivered_customer_date,
    {timestamp("order_estimated_delivery_date")} AS order_estimated_delivery_date"""

CLEAN_CUSTOMERS = with_dq_results(
    "customers",
    f"""
    SELECT file_row, customer_id, customer_unique_id,
        {zero_pad("customer_zip_code_prefix")} AS customer_zip_code_prefix,
        lower({strip("customer_city")}) AS customer_city, upper({strip("customer_state")}) AS customer_state
    FROM (
        SELECT DISTINCT ON (
            customer_id, customer_unique_id, {normalize_for_comparison("customer_zip_code_prefix")}, customer_city, customer_state
        ) * FROM {cells("raw_customers")} ORDER BY file_row)""",
)

_ALL_ORDERS = with_dq_results(
    "orders", f"SELECT file_row, {ORDER_COLUMNS} FROM {cells('raw_orders')}"
)

CLEAN_ORDERS = f"SELECT DISTINCT ON (order_id) * FROM ({_ALL_ORDERS}) ORDER BY file_row"

CLEAN_ORDER_ITEMS = with_dq_results(
    "order_items",
    f"""
    SELECT order_id, {whole("order_item_id")} AS order_item_id, product_id, seller_id,
        {timestamp("shipping_limit_date")} AS shipping_limit_date,
        {number("price")} AS price, {number("freight_value")} AS freight_value
    FROM (
        SELECT DISTINCT ON (
            order_id, product_id, seller_id, shipping_limit_date,
            {normalize_for_comparison("order_item_id", "price", "freight_value")}
        ) * FROM {cells("raw_order_items")})""",
)

_ALL_PRODUCTS = with_dq_results(
    "products",
    f"""
    SELECT file_row, product_id,
        lower({strip("product_category_name")}) AS product_category_name,
        {whole("product_name_lenght")} AS product_name_lenght,
        {whole("product_description_lenght")} AS product_description_lenght,
        {whole("product_photos_qty")} AS product_photos_qty,
        {number("product_weight_g")} AS product_weight_g, {number("product_length_cm")} AS product_length_cm,
        {number("product_height_cm")} AS product_height_cm, {number("product_width_cm")} AS product_width_cm
    FROM {cells("raw_products")}""",
)

CLEAN_PRODUCTS = (
    f"SELECT DISTINCT ON (product_id) * FROM ({_ALL_PRODUCTS}) ORDER BY file_row"
)

_ALL_SELLERS = with_dq_results(
    "sellers",
    f"""
    SELECT file_row, seller_id, {zero_pad("seller_zip_code_prefix")} AS seller_zip_code_prefix,
        lower({strip("seller_city")}) AS seller_city, upper({strip("seller_state")}) AS seller_state
    FROM {cells("raw_sellers")}""",
)

CLEAN_SELLERS = (
    f"SELECT DISTINCT ON (seller_id) * FROM ({_ALL_SELLERS}) ORDER BY file_row"
)

CLEAN_PAYMENTS = with_dq_results(
    "payments",
    f"""
    SELECT order_id, {whole("payment_sequential")} AS payment_sequential,
        lower({strip("payment_type")}) AS payment_type,
        {whole("payment_installments")} AS payment_installments, {number("payment_value")} AS payment_value
    FROM (
        SELECT DISTINCT ON (
            order_id, payment_type, {normalize_for_comparison("payment_sequential", "payment_installments", "payment_value")}
        ) * FROM {cells("raw_payments")})""",
)

_ALL_REVIEWS = with_dq_results(
    "reviews",
    f"""
    SELECT file_row, review_id, order_id, {whole("review_score")} AS review_score,
        {strip("review_comment_title")} AS review_comment_title,
        {strip("review_comment_message")} AS review_comment_message,
        {timestamp("review_creation_date")} AS review_creation_date,
        {timestamp("review_answer_timestamp")} AS review_answer_timestamp
    FROM {cells("raw_reviews")}""",
)

CLEAN_REVIEWS = (
    f"SELECT DISTINCT ON (review_id) * FROM ({_ALL_REVIEWS}) ORDER BY file_row"
)

_POINTS = f"""
    SELECT file_row, {zero_pad("geolocation_zip_code_prefix")} AS geolocation_zip_code_prefix,
        {number("geolocation_lat")} AS geolocation_lat, {number("geolocation_lng")} AS geolocation_lng,
        lower({strip("geolocation_city")}) AS geolocation_city, upper({strip("geolocation_state")}) AS geolocation_state
    FROM {cells("raw_geolocation")}"""

CLEAN_GEOLOCATION = f"SELECT DISTINCT ON (geolocation_zip_code_prefix) * FROM ({_POINTS}) ORDER BY file_row"

CLEAN_GEO_POINTS = with_dq_results(
    "geo_points",
    f"""
    SELECT DISTINCT ON (geolocation_zip_code_prefix, geolocation_lat, geolocation_lng) *
    FROM ({_POINTS}) ORDER BY file_row""",
)

CLEAN_PRODUCT_CATEGORY_TRANSLATION = f"""
    SELECT lower({strip("product_category_name")}) AS product_category_name,
        lower({strip("product_category_name_english")}) AS product_category_name_english
    FROM (SELECT DISTINCT * FROM {cells("raw_product_category_translation")})"""

CHECKED_TABLES = {
    "customers": CLEAN_CUSTOMERS,
    "orders": CLEAN_ORDERS,
    "order_items": CLEAN_ORDER_ITEMS,
    "products": CLEAN_PRODUCTS,
    "sellers": CLEAN_SELLERS,
    "payments": CLEAN_PAYMENTS,
    "reviews": CLEAN_REVIEWS,
    "geolocation": with_dq_results("geolocation", CLEAN_GEOLOCATION),
    "product_category_translation": with_dq_results(
        "product_category_translation", CLEAN_PRODUCT_CATEGORY_TRANSLATION
    ),
}
SILVER = {table: filter_passed(query) for table, query in CHECKED_TABLES.items()}


def with_silver_ctes(body: str, *tables: str, **extra_ctes: str) -> str:
    """Wrap `body` in a query that exposes the valid rows of `tables` as `silver_<table>` CTEs."""
    return with_ctes(
        body, **{f"silver_{table}": SILVER[table] for table in tables}, **extra_ctes
    )


_RULE_COUNTS = union(
    *(
        f"""SELECT '{table}' AS table_name, '{rule_id}' AS rule_id, '{reason}' AS rule_description,
        count(*) AS total_records, count(*) FILTER (dq_rule_id IS DISTINCT FROM '{rule_id}') AS passed_records,
        count(*) FILTER (dq_rule_id = '{rule_id}') AS failed_records
    FROM checked_{table} WHERE dq_rule_id IS NULL OR dq_rule_id >= '{rule_id}'"""
        for table in CHECKED_TABLES
        for rule_id, reason, _ in _RULES[table]
    )
)

# The data quality report, excluding the execution timestamp.
RULE_RESULTS = with_ctes(
    f"""
    SELECT *, coalesce(round_even(10000 * passed_records / nullif(total_records, 0), 0) / 100, 0) AS pass_rate_pct,
        CASE WHEN pass_rate_pct >= 99 THEN 'PASS' WHEN pass_rate_pct >= 95 THEN 'WARN' ELSE 'FAIL' END AS status
    FROM ({_RULE_COUNTS})""",
    **{f"checked_{table}": query for table, query in CHECKED_TABLES.items()},
)

MISSING_PARENTS = with_silver_ctes(
    """
    WITH parents AS (SELECT order_id FROM silver_orders SEMI JOIN silver_customers USING (customer_id)),
    with_order AS (FROM silver_order_items SEMI JOIN parents USING (order_id)),
    with_product AS (FROM with_order SEMI JOIN silver_products USING (product_id)),
    orphans(table_name, dq_rule_id, missing_key) AS (
        SELECT 'orders', 'DQ-ORD-006', customer_id FROM silver_orders ANTI JOIN silver_customers USING (customer_id)
        UNION ALL
        SELECT 'order_items', 'DQ-ITM-006', order_id FROM silver_order_items ANTI JOIN parents USING (order_id)
        UNION ALL
        SELECT 'order_items', 'DQ-ITM-007', product_id FROM with_order ANTI JOIN silver_products USING (product_id)
        UNION ALL
        SELECT 'order_items', 'DQ-ITM-008', seller_id FROM with_product ANTI JOIN silver_sellers USING (seller_id)
        UNION ALL SELECT 'payments', 'DQ-PAY-005', order_id FROM silver_payments ANTI JOIN parents USING (order_id)
        UNION ALL SELECT 'reviews', 'DQ-REV-004', order_id FROM silver_reviews ANTI JOIN parents USING (order_id))
    SELECT *, count(*) AS rejected_rows FROM orphans GROUP BY ALL
""",
    "customers",
    "orders",
    "order_items",
    "products",
    "sellers",
    "payments",
    "reviews",
)

_PARSED_COLUMNS = [
    (
        "orders",
        "timestamp",
        "order_purchase_timestamp order_approved_at order_delivered_carrier_date",
    ),
    (
        "orders",
        "timestamp",
        "order_delivered_customer_date order_estimated_delivery_date",
    ),
    ("order_items", "whole_number", "order_item_id"),
    ("order_items", "timestamp", "shipping_limit_date"),
    ("order_items", "number", "price freight_value"),
    (
        "products",
        "whole_number",
        "product_name_lenght product_description_lenght product_photos_qty",
    ),
    (
        "products",
        "number",
        "product_weight_g product_length_cm product_height_cm product_width_cm",
    ),
    ("payments", "whole_number", "payment_sequential payment_installments"),
    ("payments", "number", "payment_value"),
    ("reviews", "whole_number", "review_score"),
    ("reviews", "timestamp", "review_creation_date review_answer_timestamp"),
    ("geolocation", "number", "geolocation_lat geolocation_lng"),
]
_PARSERS = {"number": number, "whole_number": whole, "timestamp": timestamp}

CELL_PROFILE = union(
    *(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{value_type}' AS value_type, count(*) AS total_cells,
        count(*) - count({column}) AS missing_cells, count({_PARSERS[value_type](column)}) AS parsed_cells,
        total_cells - missing_cells - parsed_cells AS unreadable_cells
    FROM {cells(f"raw_{table}")}"""
        for table, value_type, columns in _PARSED_COLUMNS
        for column in columns.split()
    )
)

DUPLICATE_KEYS = with_silver_ctes(
    """
    WITH keyed(table_name, key_text, key_number, content) AS (
        SELECT 'customers', customer_id, NULL::BIGINT, hash(c) FROM (SELECT * EXCLUDE file_row FROM silver_customers) c
        UNION ALL SELECT 'order_items', order_id, order_item_id, hash(i) FROM silver_order_items i
        UNION ALL SELECT 'payments', order_id, payment_sequential, hash(p) FROM silver_payments p
        UNION ALL SELECT 'product_category_translation', product_category_name, NULL, hash(t)
        FROM silver_product_category_translation t)
    SELECT table_name, key_text, key_number, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
    FROM keyed GROUP BY ALL HAVING count(*) > 1
""",
    "customers",
    "order_items",
    "payments",
    "product_category_translation",
)

DISCARDED_RECORDS = union(
    *(
        f"""WITH records AS (SELECT *, min(file_row) OVER (PARTITION BY {key}) AS kept_file_row FROM ({query})),
    cells AS (
        FROM (SELECT file_row, kept_file_row, COLUMNS('^(order|customer|product|seller|review)_')::VARCHAR FROM records)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (file_row, kept_file_row))))),
    differences AS (
        SELECT d.file_row, string_agg(d.name, ',' ORDER BY d.name) AS differing_columns
        FROM cells d JOIN cells k ON k.file_row = d.kept_file_row AND k.name = d.name
        WHERE d.cell IS DISTINCT FROM k.cell GROUP BY 1)
    SELECT '{table}' AS table_name, d.file_row, d.{key} AS record_id, d.kept_file_row, differing_columns, d.dq_rule_id,
        k.dq_rule_id AS kept_rule_id, d.dq_rule_id IS NULL AND k.dq_rule_id IS NOT NULL AS is_valid_but_lost
    FROM records d JOIN records k ON k.file_row = d.kept_file_row LEFT JOIN differences c ON c.file_row = d.file_row
    WHERE d.file_row != k.file_row"""
        for table, key, query in (
            ("orders", "order_id", _ALL_ORDERS),
            ("products", "product_id", _ALL_PRODUCTS),
            ("sellers", "seller_id", _ALL_SELLERS),
            ("reviews", "review_id", _ALL_REVIEWS),
        )
    )
)
