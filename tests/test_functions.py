"""Unit tests for column expressions."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.builders import create_df
from tillhouse.functions.dates import parse_date, to_utc_date
from tillhouse.functions.measures import DISCOUNT_BANDS, discount_band, profit_margin
from tillhouse.functions.numbers import (
    validate_amount_text,
    is_fractional,
    validate_number_text,
    to_decimal,
    to_double,
    to_bigint,
)
from tillhouse.functions.text import (
    WHITE_SPACE,
    column_name,
    normalise_name,
    normalise_schema_column_name,
    trim_white_space,
)
from tillhouse.schemas import MONEY

VALUE_COLUMN = "value"


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, configure, request):
    """Return a helper that checks an expression on the ``value`` column against a dict of inputs to expected outputs."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_expression_results(expression, expected, value_type="string"):
        input_df = create_df(
            spark, f"{VALUE_COLUMN} {value_type}", [(value,) for value in expected]
        ).repartition(1)
        assert dict(input_df.select(VALUE_COLUMN, expression).collect()) == expected

    return assert_expression_results


def test_trimming_strips_all_unicode_white_space_and_nothing_else(check):
    zero_width_text = "\N{ZERO WIDTH SPACE}x"
    check(
        trim_white_space(VALUE_COLUMN),
        {
            f"{WHITE_SPACE}a  b{WHITE_SPACE}": "a  b",
            " \tplain\r\n": "plain",
            zero_width_text: zero_width_text,
            " ": "",
            None: None,
        },
    )


def test_headers_normalise_to_same_snake_case_in_data_and_schemas(check):
    expected = {
        " Order Date ": "order_date",
        "Sub-Category": "sub_category",
        "__A--b  C__": "a_b_c",
        "\N{BYTE ORDER MARK}Row ID": "row_id",
        "Région": "r_gion",
        "?!": "",
    }
    check(column_name(F.col(VALUE_COLUMN)), expected)
    assert {
        header: normalise_schema_column_name(header) for header in expected
    } == expected


def test_name_keys_ignore_case_and_white_space_but_not_accents(check):
    check(
        normalise_name(VALUE_COLUMN),
        {
            " Zoë\N{NO-BREAK SPACE}BIRCH ": "zoëbirch",
            "ЮЛИЯ Орлова": "юлияорлова",
            "\t": "",
        },
    )


def test_money_is_parsed_exactly_and_rounded_half_away_from_zero(check):
    valid_amounts = {
        "1.005": "1.01",
        "-0.125": "-0.13",
        "1,234.567": "1234.57",
        "1e2": "100",
        ".5": "0.5",
        "+7.": "7",
    }
    valid_amounts |= {
        "9999999999.994": "9999999999.99",
        "0e99": "0",
        "1e-9999999999": "0",
        "0.004" + "9" * 60: "0",
    }
    invalid_amounts = [
        "9999999999.995",
        "1e9999999999",
        "abc",
        "nan",
        "inf",
        "1d",
        "$5",
        "1 000",
        "",
        ".",
        "1e",
        "٣",
        "5\n",
        None,
    ]
    expected = {
        text: Decimal(value) for text, value in valid_amounts.items()
    } | dict.fromkeys(invalid_amounts)
    check(to_decimal(validate_amount_text(F.col(VALUE_COLUMN)), MONEY), expected)


def test_to_double_returns_finite_values_or_null(check):
    check(
        to_double(validate_amount_text(F.col(VALUE_COLUMN))),
        {"1,234.5678": 1234.5678, "1e300": 1e300, "1e999": None, "NaN": None},
    )


def test_to_bigint_is_exact_across_64_bit_range(check):
    valid_integers = {
        "007": 7,
        "7.0": 7,
        "+70e-1": 7,
        "0.7e1": 7,
        "-0.0": 0,
        f"{2**63 - 1}.00": 2**63 - 1,
    }
    invalid_integers = [
        "7.5",
        "1,000",
        "Total",
        str(2**63),
        "1e19",
        "7." + "0" * 50 + "1",
    ]
    check(
        to_bigint(validate_number_text(F.col(VALUE_COLUMN))),
        valid_integers | dict.fromkeys(invalid_integers),
    )


def test_distinguishes_fractions_from_integers_at_any_magnitude(check):
    fractions = ["2.5", "-.5", "1e-999", "9" * 50 + ".5", "+15E-1"]
    integers = ["1e999", "-1.5E+1", "-0e-5", "100e-2", "9" * 50]
    check(
        is_fractional(F.col(VALUE_COLUMN)),
        dict.fromkeys(fractions, True) | dict.fromkeys(integers, False),
    )


@pytest.mark.parametrize(
    ("layout", "third_of_february", "unreadable"),
    [
        (
            "M/D/Y",
            ["2/3/2024", "02/03/2024"],
            ["13/1/2024", "2/29/2023", "2/3/24", "2/3/2024 9:00", "1/1/0000", ""],
        ),
        ("D/M/Y", ["3/2/2024"], ["1/13/2024", "2024-02-03"]),
        ("Y-M-D", ["2024-2-3", "2024-02-03"], ["2024", "2024-02-03T10", "2/3/2024"]),
        ("YYYY-MM-DD", ["2024-02-03"], ["2024-2-3", "NaT", None]),
    ],
)
def test_parse_date_accepts_only_the_given_format(
    check, layout, third_of_february, unreadable
):
    expected = dict.fromkeys(third_of_february, date(2024, 2, 3)) | dict.fromkeys(
        unreadable
    )
    check(parse_date(F.col(VALUE_COLUMN), layout), expected)


def test_to_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        datetime(2024, 2, 3, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    dates_df = create_df(
        spark, "at timestamp", [(timestamp,) for timestamp in timestamps]
    ).select(to_utc_date("at"))
    assert [utc_date for (utc_date,) in dates_df.collect()] == [
        timestamp.date() for timestamp in timestamps
    ]


def test_discount_bands_include_their_upper_bounds(check):
    bands = {
        "0": "0%",
        "-0.1": "0–10%",
        "0.1": "0–10%",
        "0.1001": "10–20%",
        "0.2": "10–20%",
        "0.3": "20–30%",
    }
    expected = {Decimal(value): band for value, band in bands.items()} | {
        Decimal("0.3001"): "30%+",
        None: "30%+",
    }
    check(discount_band(VALUE_COLUMN), expected, "decimal(6,4)")


def test_band_labels_sort_in_band_order():
    assert sorted(DISCOUNT_BANDS) == list(DISCOUNT_BANDS)


def test_margins_round_half_away_from_zero_and_are_null_for_zero_sales(spark):
    totals = [("1", "20000"), ("-1", "20000"), ("1", "3"), ("5", "0"), (None, "5")]
    margins_df = create_df(
        spark, "total_profit decimal(22,2), total_sales decimal(22,2)", totals
    ).select(profit_margin())
    assert [margin and str(margin) for (margin,) in margins_df.collect()] == [
        "0.0001",
        "-0.0001",
        "0.3333",
        None,
        None,
    ]
