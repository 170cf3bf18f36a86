from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from marketlake.functions import cells, money
from marketlake.functions.dates import elapsed_days, month_number, month_of
from marketlake.functions.geo import great_circle_km
from marketlake.functions.sql import literal, is_in, quoted
from marketlake.operators.frames import aggregate, from_rows
from marketlake.plans.marts import DELAY_BUCKETS, INSTALLMENT_BUCKETS


def apply_to_inputs(spark, build_expr, inputs, sql_type="STRING"):
    df = from_rows(spark, [(value,) for value in inputs], f"cell {sql_type}")
    return dict(df.repartition(2).selectExpr("cell", build_expr("cell")).collect())


PARSING_CASES = {
    cells.null_if_missing: {
        "": None,
        "NA": None,
        "#N/A N/A": None,
        None: None,
        " NA": " NA",
        "none": "none",
        " ": " ",
    },
    cells.strip: {
        "\t a b\xa0\u3000\r\n": "a b",
        " \t": "",
        " NA ": "NA",
        "\u200bx": "\u200bx",
        None: None,
    },
    cells.lower_text: {" SÃO Paulo ": "são paulo", "E\u0301": "e\u0301"},
    cells.upper_text: {"sp\t": "SP", "ß": "SS"},
    cells.zip_prefix: {
        "1234": "01234",
        "12345": "12345",
        "1234567": "1234567",
        " 12": "00 12",
        None: None,
    },
    cells.number: {
        "12.90": 12.9,
        "-.5": -0.5,
        "1290e-2": 12.9,
        "+7.": 7.0,
        "\xa03 ": 3.0,
        "1E3": 1000.0,
        **dict.fromkeys(
            [
                "12,90",
                "R$ 5",
                "inf",
                "Infinity",
                "NaN",
                "1e999",
                "2d",
                "0x1p3",
                ".",
                "1 2",
                "٣",
                "",
                None,
            ]
        ),
    },
    cells.whole_number: {
        "3": 3,
        "3.0": 3,
        "-4": -4,
        "1e2": 100,
        "250e-1": 25,
        " 7\n": 7,
        "-0.00": 0,
        "0e999999999": 0,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.0": -(2**63),
        **dict.fromkeys(
            [
                "3.5",
                "3x",
                "9223372036854775808",
                "1e-999999999",
                "1e999999999",
                "1.0000000000000001",
            ]
        ),
        **dict.fromkeys(
            [
                "0.99999999999999999999",
                f"1.{'0' * 60}1",
                "12e-1",
                f"1e-{'9' * 400}",
                None,
            ]
        ),
        f"7.{'0' * 60}": 7,
        f"0.{'0' * 60}25e62": 25,
        "100.": 100,
        ".5E+1": 5,
    },
    cells.timestamp: {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        " 2024-01-05T07:08\t": datetime(2024, 1, 5, 7, 8),
        "2024-01-05 07:08:09.25": datetime(2024, 1, 5, 7, 8, 9, 250_000),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-1-5",
                "2024",
                "2024-01-05 07",
                "2024-01-05 24:00:00",
                "2024-01-05 07:08:60",
                "2024-01-05 07:08:09Z",
                "2024-01-05 07:08:09.1234567",
                "0000-01-01",
                "now",
                "pending",
                None,
            ]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", PARSING_CASES, ids=lambda reader: reader.__name__)
def test_parsing_is_independent_of_ansi_mode(spark, configure, reader, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert (
        apply_to_inputs(spark, reader, PARSING_CASES[reader]) == PARSING_CASES[reader]
    )


def test_equivalent_numeric_strings_normalize_to_same_value(spark):
    normalized = apply_to_inputs(
        spark, cells.one_spelling, ["1.0", "1.00", " 1e0", "0", "-0.0", "x", " x"]
    )
    assert normalized["1.0"] == normalized["1.00"] == normalized[" 1e0"]
    assert normalized["0"] == normalized["-0.0"]
    assert normalized["x"] != normalized[" x"]


def test_strip_does_not_truncate_long_strings(spark):
    text = "a" + " " * 200_000 + "z"
    assert list(apply_to_inputs(spark, cells.strip, [f" {text}\n"]).values()) == [text]


@pytest.mark.parametrize("places", [2, 4])
def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(spark, places):
    rng = random.Random(places)
    amounts = [
        Decimal(rng.randrange(10 ** (places + 2))).scaleb(-places) for _ in range(3000)
    ]
    df = from_rows(
        spark, [(float(amount),) for amount in amounts] + [(None,)], "amount DOUBLE"
    )
    for num_partitions in (1, 7):
        assert aggregate(
            df.repartition(num_partitions), sum=money.exact_sum("amount")
        ).first()[0] == float(sum(amounts))


@pytest.mark.parametrize("amount", [0.1234567891234, 1e-10, 1e20, 1e307])
def test_exact_sum_preserves_precision_without_overflow(spark, amount):
    df = from_rows(spark, [(amount,), (amount,)], "amount DOUBLE")
    assert aggregate(df, sum=money.exact_sum("amount")).first()[0] == 2 * amount


def test_sums_and_mean_of_all_null_input(spark):
    df = from_rows(spark, [(None,)], "amount DOUBLE")
    actual = aggregate(
        df, a=money.exact_sum("amount"), b=money.total("amount"), c=money.mean("amount")
    ).first()
    assert tuple(actual) == (None, 0, None)


def test_rounding_ignores_floating_point_error(spark):
    inexact_tie = 0.105 * 3 / 3 - 1e-16
    inputs = [0.125, -0.125, 0.135, 1.005, inexact_tie, None]
    half_up = [0.13, -0.13, 0.14, 1.01, 0.11, None]
    half_even = [0.12, -0.12, 0.14, 1, 0.1, None]
    assert apply_to_inputs(spark, money.round_half_up, inputs, "DOUBLE") == dict(
        zip(inputs, half_up)
    )
    assert apply_to_inputs(spark, money.round_half_even, inputs, "DOUBLE") == dict(
        zip(inputs, half_even)
    )


def test_percentage_is_null_for_zero_denominator(spark):
    expected = {0: None, 3: 33.33, 32: 3.12}
    assert (
        apply_to_inputs(
            spark,
            lambda denominator: money.percentage("1", denominator),
            expected,
            "BIGINT",
        )
        == expected
    )


def test_elapsed_days_rounds_down_across_dst_transition(spark):
    start = datetime(2024, 3, 9, 12)
    deltas = [timedelta(hours=hours) for hours in (-25, -24, -1, 0, 23, 24, 72)] + [
        timedelta(microseconds=-1)
    ]
    expected = {start + delta: delta.days for delta in deltas} | {None: None}
    assert (
        apply_to_inputs(
            spark,
            lambda end: elapsed_days(literal(start), end),
            expected,
            "TIMESTAMP_NTZ",
        )
        == expected
    )


def test_month_numbers_are_consecutive_across_year_boundary(spark):
    december = date(2023, 12, 31)
    january = date(2024, 1, 1)
    month_numbers = apply_to_inputs(
        spark, lambda day: month_number(month_of(day)), [december, january], "DATE"
    )
    assert month_numbers[january] - month_numbers[december] == 1


def test_bucket_upper_bounds_are_inclusive(spark):
    delays = {
        -10_000: None,
        -9999: "on_time_or_early",
        0: "on_time_or_early",
        1: "late_1_3_days",
        3: "late_1_3_days",
    }
    delays |= {
        4: "late_4_7_days",
        7: "late_4_7_days",
        8: "late_8_plus_days",
        10_001: None,
        None: None,
    }
    assert apply_to_inputs(spark, DELAY_BUCKETS.label, delays, "BIGINT") == delays
    installments = {
        0: None,
        1: "1",
        3: "2-3",
        6: "4-6",
        12: "7-12",
        13: "13+",
        10_000: "13+",
        99_999: None,
    }
    assert (
        apply_to_inputs(spark, INSTALLMENT_BUCKETS.label, installments, "BIGINT")
        == installments
    )
    assert apply_to_inputs(spark, INSTALLMENT_BUCKETS.position, ["13+", "2-3"]) == {
        "13+": 5,
        "2-3": 2,
    }


def test_great_circle_distances(spark):
    pairs = [
        ("0", "0", "0", "1"),
        ("10", "20", "-10", "-160"),
        ("5", "5", "5", "5"),
        ("double(NULL)", "0", "0", "0"),
    ]
    distances = (
        spark.range(1).selectExpr(*(great_circle_km(*pair) for pair in pairs)).first()
    )
    assert tuple(distances) == pytest.approx((111.195, 20_015.087, 0, None), abs=1e-3)


def test_edge_case_identifiers_and_literals_round_trip_through_sql(spark):
    for value in [
        "it's \\ ${env:HOME}\n",
        1e-7,
        -3,
        True,
        date(2024, 1, 2),
        datetime(2024, 3, 10, 2, 30, 0, 5),
        None,
    ]:
        assert (
            spark.range(1)
            .selectExpr(f"{literal(value)} AS {quoted('a `b`.c')}")
            .first()["a `b`.c"]
            == value
        )
    expected = {"a": True, "b": False, None: True}
    assert (
        apply_to_inputs(spark, lambda column: is_in(column, ["a", None]), expected)
        == expected
    )
    assert apply_to_inputs(spark, lambda column: is_in(column, []), ["a"]) == {
        "a": False
    }
