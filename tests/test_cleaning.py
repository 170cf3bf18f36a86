from __future__ import annotations

import json
from collections import Counter
from datetime import date, datetime

import pytest

from marketlake.cleaning import quality, tables
from marketlake.cleaning.cleaner import clean_table
from marketlake.cleaning.history import diff_snapshots
from marketlake.cleaning.specs import ID, TableSpec
from marketlake.cleaning.tables import TABLES
from marketlake.operators.frames import from_rows
from marketlake.operators.rules import Rule
from marketlake.queries.cleaning import union_rejects
from marketlake.queries.cleaning_sql import CHECKED_TABLES
from tests.support import (
    assert_same_rows,
    customer,
    item,
    order,
    order_extracts,
    payment,
    make_raw_rows,
    run_sql,
    values,
)

# Per table: a valid record and single-column overrides as (column, value, violated rule ID or None).
VALIDATION_CASES = {
    "customers": (
        customer("a", "ana"),
        [
            ("customer_id", None, "DQ-CUST-001"),
            ("customer_unique_id", "N/A", "DQ-CUST-002"),
            ("customer_state", "QQ", "DQ-CUST-003"),
            ("customer_state", " ", "DQ-CUST-003"),
            ("customer_state", None, None),
            ("customer_state", " rj", None),
        ],
    ),
    "orders": (
        order("a"),
        [
            ("order_id", None, "DQ-ORD-001"),
            ("customer_id", "", "DQ-ORD-002"),
            ("order_status", "lost", "DQ-ORD-003"),
            ("order_status", None, "DQ-ORD-003"),
            ("order_status", " Shipped", None),
            ("order_purchase_timestamp", "soon", "DQ-ORD-004"),
            ("order_delivered_customer_date", "2024-01-10 11:59:59", "DQ-ORD-005"),
            ("order_delivered_customer_date", "2024-01-10 12:00", None),
            ("order_delivered_customer_date", "soon", None),
        ],
    ),
    "order_items": (
        item("a", "20"),
        [
            ("order_id", None, "DQ-ITM-001"),
            ("product_id", None, "DQ-ITM-002"),
            ("seller_id", None, "DQ-ITM-003"),
            ("price", "-0.01", "DQ-ITM-004"),
            ("price", "0", None),
            ("price", "?", None),
            ("freight_value", "-3", "DQ-ITM-005"),
            ("freight_value", None, None),
        ],
    ),
    "products": (
        {"product_id": "lamp", "product_weight_g": "250"},
        [
            ("product_id", None, "DQ-PRD-001"),
            ("product_weight_g", "0", "DQ-PRD-002"),
            ("product_weight_g", "2 kg", None),
        ],
    ),
    "sellers": (
        {"seller_id": "shop"},
        [("seller_id", None, "DQ-SEL-001"), ("seller_state", "QQ", None)],
    ),
    "payments": (
        payment("a", "20"),
        [
            ("order_id", None, "DQ-PAY-001"),
            ("payment_value", "-1", "DQ-PAY-002"),
            ("payment_value", "0", None),
            ("payment_installments", "0", "DQ-PAY-003"),
            ("payment_installments", "0.5", None),
            ("payment_type", "shells", "DQ-PAY-004"),
            ("payment_type", None, "DQ-PAY-004"),
            ("payment_type", "NOT_DEFINED", None),
        ],
    ),
    "reviews": (
        {"review_id": "r", "order_id": "a", "review_score": "3"},
        [
            ("review_id", None, "DQ-REV-001"),
            ("order_id", None, "DQ-REV-002"),
            *(
                ("review_score", score, "DQ-REV-003")
                for score in ("0", "6", "4.5", None)
            ),
            *(("review_score", score, None) for score in ("1", "2", "3", "4", "5.0")),
        ],
    ),
}


def clean_records(spark, spec, records, *columns):
    return values(clean_table(spec, make_raw_rows(spark, spec, records)), *columns)


@pytest.mark.parametrize("table", VALIDATION_CASES)
def test_each_rule_rejects_only_violating_rows(spark, table):
    spec, (valid_record, cases) = TABLES[table], VALIDATION_CASES[table]
    key = next(iter(spec.columns))
    records = [
        {**valid_record, key: f"key-{index}", column: value}
        for index, (column, value, _) in enumerate(cases)
    ]
    reasons = {rule.id: rule.reason for rule in spec.rules}
    expected = {
        (record[key], rule_id, reasons.get(rule_id))
        for record, (*_, rule_id) in zip(records, cases)
    }
    assert (
        set(clean_records(spark, spec, records, key, "dq_rule_id", "dq_failure_reason"))
        == expected
    )
    assert {rule_id for *_, rule_id in cases} == {None, *reasons}


def test_rejected_row_reports_first_failing_rule(spark):
    invalid_payment = payment("a", "-1", payment_type="shells")
    assert clean_records(spark, tables.PAYMENTS, [invalid_payment], "dq_rule_id") == [
        ("DQ-PAY-002",)
    ]


def test_dedup_keeps_first_record_even_if_invalid_and_treats_null_keys_as_equal(spark):
    records = [order("a", order_status="lost"), order("a"), order(None), order("NA")]
    assert clean_records(spark, tables.ORDERS, records, "file_row", "dq_rule_id") == [
        (1, "DQ-ORD-003"),
        (3, "DQ-ORD-001"),
    ]


def test_full_row_dedup_compares_numbers_by_value_and_text_verbatim(spark):
    records = [
        payment("same", value, payment_sequential=number)
        for value, number in [("1.0", "2.5"), ("1e0", "2.50")]
    ]
    records += [
        payment("case", "1", payment_type=payment_type)
        for payment_type in ("boleto", "BOLETO")
    ]
    records += [payment("unreadable", value) for value in ("?", "??", None, "NA")]
    row_counts = Counter(
        order_id
        for (order_id,) in clean_records(spark, tables.PAYMENTS, records, "order_id")
    )
    assert row_counts == {"same": 1, "case": 2, "unreadable": 3}


def test_customer_dedup_keeps_first_zip_prefix_format(spark):
    records = [
        {**customer("a", "ana"), "customer_zip_code_prefix": prefix}
        for prefix in ("123.00", "00123", "123")
    ]
    assert clean_records(
        spark, tables.CUSTOMERS, records, "file_row", "customer_zip_code_prefix"
    ) == [(1, "123.00")]


def test_geolocation_pads_zip_prefix_before_dedup(spark):
    points = [("1234", "north"), ("01234", "-20"), (None, "1"), ("", "2")]
    records = [
        {"geolocation_zip_code_prefix": prefix, "geolocation_lat": lat}
        for prefix, lat in points
    ]
    actual = clean_records(
        spark,
        tables.GEOLOCATION,
        records,
        "geolocation_zip_code_prefix",
        "geolocation_lat",
    )
    assert actual == [(None, 1), ("01234", None)]


def test_accepts_typed_input_without_file_row_or_unvalidated_columns(spark):
    schema = "product_id STRING, product_weight_g DOUBLE, batch_id STRING"
    input_df = from_rows(spark, [("p", 0.0, "x"), ("p", 5.0, "y")], schema)
    cleaned_df = clean_table(tables.PRODUCTS, input_df)
    assert cleaned_df.columns == [
        "file_row",
        *tables.PRODUCTS.columns,
        "dq_rule_id",
        "dq_failure_reason",
    ]
    assert values(
        cleaned_df, "product_weight_g", "product_photos_qty", "dq_rule_id"
    ) == [(0, None, "DQ-PRD-002")]


def test_raises_when_validated_column_is_missing(spark):
    with pytest.raises(ValueError, match="review_score"):
        clean_table(
            tables.REVIEWS, from_rows(spark, [], "review_id STRING, order_id STRING")
        )


@pytest.mark.parametrize(
    ("passed", "failed", "rate", "status"),
    [
        (99, 1, 99, "PASS"),
        (19_799, 201, 99, "PASS"),
        (95, 5, 95, "WARN"),
        (94, 6, 94, "FAIL"),
        (1, 31, 3.12, "FAIL"),
        (0, 0, 0, "FAIL"),
    ],
)
def test_status_uses_rounded_pass_rate(passed, failed, rate, status):
    [result] = quality.rule_results(
        "t", [Rule("R", "why", "true")], Counter({None: passed, "R": failed})
    )
    assert (result.pass_rate_pct, result.status) == (rate, status)


def test_rule_counts_exclude_rows_rejected_by_earlier_rules():
    results = quality.rule_results(
        "t",
        [Rule(rule_id, "", "true") for rule_id in "AB"],
        Counter({None: 5, "A": 3, "B": 2}),
    )
    assert [result[3:6] for result in results] == [(10, 7, 3), (7, 5, 2)]


def test_register_does_not_mutate_builtin_registry():
    extended = TABLES.register(tables.GEO_POINTS)
    assert list(extended) == [*TABLES, "geo_points"] and len(TABLES) == 9
    with pytest.raises(ValueError, match="already registered"):
        extended.register(tables.ORDERS)
    with pytest.raises(ValueError, match="must start with a letter"):
        TABLES.register(TableSpec("../elsewhere", {"id": ID}))


def test_diff_compares_cleaned_values_with_previous_snapshot(spark):
    extracts_df = order_extracts(
        spark,
        {
            datetime(2024, 9, 1): [
                order("same"),
                order("moved", order_status="shipped"),
                order("gone"),
            ],
            datetime(2024, 9, 4, 1): [
                order("same", "2024-01-10T12:00"),
                order("moved", order_approved_at="2024-01-11"),
            ],
            datetime(2024, 9, 4, 9): [
                order("same", order_status="canceled"),
                order("new"),
            ],
            datetime(2024, 9, 5): [order("same", order_status="lost")],
        },
    )
    sep_4, sep_5 = date(2024, 9, 4), date(2024, 9, 5)
    assert values(diff_snapshots(extracts_df)) == [
        (sep_4, "gone", "removed", "delivered", None, None),
        (
            sep_4,
            "moved",
            "changed",
            "shipped",
            "delivered",
            "order_approved_at,order_status",
        ),
        (sep_4, "new", "added", None, "delivered", None),
        *(
            (sep_5, order_id, "removed", "delivered", None, None)
            for order_id in ("moved", "new", "same")
        ),
    ]


def test_quarantine_includes_rejects_from_all_tables(spark, rough_dir):
    rejects = values(union_rejects(spark, rough_dir))
    for name, spec in TABLES.items():
        key = next(iter(spec.columns))
        expected = run_sql(
            rough_dir,
            f"SELECT dq_rule_id, {key} FROM ({CHECKED_TABLES[name]}) WHERE dq_rule_id IS NOT NULL",
        )
        actual = [
            (rule_id, json.loads(record).get(key))
            for table, rule_id, _, record in rejects
            if table == name
        ]
        assert_same_rows(actual, [tuple(row.values()) for row in expected.to_pylist()])
