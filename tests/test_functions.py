"""Tests for column expressions. All malformed amounts, dates and CSV lines are synthetic."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, transform

from tests.builders import to_datetime, make_df
from tillsight.functions import csv_fields, dates, labels, numbers, parsing
from tillsight.functions.profit import DEFAULT_PROFIT_MODEL, ProfitModel


def assert_maps(spark, data_type: str, column_fn, cases: dict) -> None:
    df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(df.select("value", column_fn("value")).collect()) == cases


def test_with_thousands_rounds_half_to_even(spark):
    cases = {
        "1234.5": "1,234",
        "1235.5": "1,236",
        "-0.4": "-0",
        "9007199254740993": "9,007,199,254,740,993",
    }
    decimal_cases = {Decimal(amount): text for amount, text in cases.items()}
    assert_maps(
        spark,
        "decimal(18,2)",
        numbers.with_thousands,
        {None: None, Decimal("999.5"): "1,000", **decimal_cases},
    )


def test_exact_percent_rounds_ties_away_from_zero(spark):
    cases = {
        Decimal("0.29"): 7.3,
        Decimal("-0.29"): -7.3,
        Decimal("0.28"): 7.0,
        None: None,
    }
    assert_maps(
        spark,
        "decimal(18,2)",
        lambda numerator: numbers.exact_percent(numerator, lit(4)),
        cases,
    )


def test_exact_percent_avoids_double_rounding(spark):
    cases = {
        ("123499999.99", "1000000000"): 12.3,
        ("123500000", "1000000000"): 12.4,
        ("-123499999.99", "1000000000"): -12.3,
        ("123500000", "-1000000000"): -12.4,
        ("49999999999", "100000000000000"): 0.0,
        ("50000000000", "100000000000000"): 0.1,
        ("1" + "0" * 25, "3" + "0" * 25): 33.3,
        ("1", "0"): None,
    }
    df = make_df(
        spark,
        "part decimal(28,2), whole decimal(28,2)",
        [tuple(map(Decimal, pair)) for pair in cases],
    )
    assert [
        row[0] for row in df.select(numbers.exact_percent("part", "whole")).collect()
    ] == list(cases.values())


def test_ratios_return_null_for_invalid_denominator(spark):
    assert_maps(
        spark,
        "int",
        lambda n: numbers.ratio(lit(1), n),
        {2: 0.5, -2: -0.5, 0: None, None: None},
    )
    assert_maps(
        spark,
        "int",
        lambda n: numbers.ratio_to_positive(lit(1), n),
        {2: 0.5, -2: None, 0: None},
    )


def test_date_functions_preserve_wall_clock_time_in_dst_gap(spark):
    dst_gap_time = to_datetime("2024-03-10 02:30")
    assert_maps(
        spark, "timestamp_ntz", dates.hour_of_day, {dst_gap_time: 2, None: None}
    )
    assert_maps(
        spark,
        "timestamp_ntz",
        dates.hour_start,
        {dst_gap_time: to_datetime("2024-03-10 02:00")},
    )
    assert_maps(
        spark,
        "timestamp_ntz",
        dates.month_label,
        {to_datetime("2023-12-31 23:59:59.999999"): "Dec 2023", None: None},
    )


def test_time_slots_have_equal_width_across_unix_epoch(spark):
    cases = {
        to_datetime("1969-12-31 19:59:59"): -2,
        to_datetime("1969-12-31 23:59:59.5"): -1,
        to_datetime("1970-01-01 03:59"): 0,
    }
    assert_maps(
        spark,
        "timestamp_ntz",
        lambda timestamp: dates.time_slot(timestamp, dt.timedelta(hours=4)),
        cases,
    )


def test_hour_label(spark):
    assert_maps(
        spark, "int", dates.hour_label, {0: "0000", 8: "0800", 23: "2300", None: None}
    )


def test_only_null_categories_are_filled(spark):
    assert_maps(
        spark,
        "string",
        labels.fill_category,
        {None: "Unknown category", "": "", "B ": "B "},
    )


def test_unknown_installment_count_is_treated_as_single_payment(spark):
    assert_maps(
        spark,
        "int",
        labels.in_installments,
        {None: False, -1: False, 1: False, 2: True, 999: True},
    )


def test_parse_amount_enforces_strict_format(spark):
    valid_cases = {
        " 12.5 ": Decimal("12.5"),
        "-0.01": Decimal("-0.01"),
        "9" * 16 + ".99": Decimal("9" * 16 + ".99"),
    }
    invalid_inputs = [
        None,
        "",
        "n/a",
        "1,5",
        "$1",
        "+1",
        "1.",
        ".5",
        "1.234",
        "1e3",
        "9" * 17,
        "1\n",
        "\t1",
        "٣",
    ]
    assert_maps(
        spark,
        "string",
        parsing.parse_amount,
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_parse_timestamp_enforces_strict_format(spark):
    valid_cases = {
        text: to_datetime(text.strip())
        for text in ["2024-02-29", " 2025-03-09T02:30:00 ", "1582-10-10 23:59:59"]
    }
    invalid_inputs = [None, "", "2025-02-30", "0000-01-01", "2025-3-1", "01/03/2025"]
    invalid_inputs += ["2025-03-01 24:00:00", "2025-03-01 10:00"]
    assert_maps(
        spark,
        "string",
        parsing.parse_timestamp,
        {**valid_cases, **dict.fromkeys(invalid_inputs)},
    )


def test_csv_fields(spark):
    cases = {
        "a,,b,": ["a", None, "b", None],
        '"a,b","",c': ["a,b", None, "c"],
        '"say \\"hi\\", ok",back\\slash': ['say "hi", ok', "back\\slash"],
        ' "a", b ': [' "a"', " b "],
        'a,"cut, off': ["a", "cut, off"],
        '"' + 'x\\"' * 50_000 + '",end': ['x"' * 50_000, "end"],
    }
    assert_maps(
        spark,
        "string",
        lambda line: transform(csv_fields.split_fields(line), csv_fields.unquote_field),
        cases,
    )


def test_unclosed_quotes(spark):
    cases = {
        'a,"b': True,
        'a,"': True,
        'a,"b\\"': True,
        'a,""': False,
        'a,b"': False,
        '"a",': False,
    }
    assert_maps(
        spark,
        "string",
        lambda line: csv_fields.has_unclosed_quote(csv_fields.split_fields(line)),
        cases,
    )


def test_profit_model(spark):
    metrics = DEFAULT_PROFIT_MODEL.figures(lit(1000), lit(400))
    assert tuple(spark.range(1).select(*metrics.values()).first()) == pytest.approx(
        (250, 11.45, 238.55)
    )


def test_profit_model_rejects_out_of_range_rate():
    with pytest.raises(ValueError, match="default_rate"):
        ProfitModel(default_rate=22.9)
