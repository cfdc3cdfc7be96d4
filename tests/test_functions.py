"""Tests for column cleaning and parsing functions. All names and national IDs are synthetic."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clientela.functions.dates import age_in_years, period_start
from clientela.functions.parsing import (
    as_amount,
    as_date,
    as_integer,
    as_key,
    as_positive_amount,
)
from clientela.functions.text import is_placeholder, lower_cased, title_cased, trimmed
from clientela.operators.frames import create_local_df
from clientela.operators.projection import fill_defaults
from clientela.quality.values import with_rut_validation
from tests.compare import assert_rows
from tests.tables import session_settings

# For each rule: valid inputs mapped to their expected results, and invalid inputs that return null.
CASES = {
    trimmed: ({" a  B ": "a  B", "\ta\xa0": "\ta\xa0", "  ": ""}, []),
    title_cased: (
        {" ANA-MARÍA o'higgins ": "Ana-maría O'higgins", "ñu\tño": "Ñu\tño"},
        [],
    ),
    lower_cased: ({" CATÓLICA ": "católica", "NULL": "null"}, []),
    as_key: (
        {"007": 7, " +7\t": 7, "-2147483648": -(2**31), "0" * 30 + "7": 7},
        ["", "7.0", "C-7", "1e2", "2147483648", "\xa07", "\x017", "\u0667", "- 7"],
    ),
    as_integer: ({"007": 7, "-7": -7}, ["7 ", " 7", "7.0"]),
    as_date: (
        {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
        [
            "2023-02-29",
            "2024-2-9",
            "2024-02-09 ",
            "2024-02-09T10:00",
            "09-02-2024",
            "NULL",
            "",
        ],
    ),
    as_amount: (
        {" 12.5 ": Decimal("12.50"), "-3": Decimal(-3), "9" * 12: Decimal("9" * 12)},
        [
            "12,50",
            "1.20E+04",
            "NaN",
            "35 min",
            "+1",
            "1.",
            ".5",
            "1.234",
            "9" * 13,
            "\t1",
        ],
    ),
    as_positive_amount: (
        {"0.01": Decimal("0.01"), "010": Decimal(10)},
        ["0", "0.00", "-1"],
    ),
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("rule", CASES)
def test_rule_with_and_without_ansi_mode(spark, rule, ansi):
    valid_cases, invalid_inputs = CASES[rule]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, None])
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        texts_df = create_local_df(spark, zip(expected), "text string")
        assert_rows(texts_df.select("text", rule(F.col("text"))), expected.items())


def test_detects_placeholders(spark):
    expected = {None: True, "": True, "NuLL": True, " ": False, "nullo": False}
    texts_df = create_local_df(spark, zip(expected), "text string")
    assert_rows(
        texts_df.select("text", is_placeholder(F.col("text"))), expected.items()
    )


def test_numeric_default_preserves_string_column_type(spark):
    amounts_df = create_local_df(
        spark, [(None,), ("12.50",), ("abc",), ("",)], "amount string"
    )
    filled_df = fill_defaults(amounts_df, {"amount": 0, "absent": "x"})
    assert_rows(filled_df, [("0",), ("12.50",), ("abc",), ("",)])


def test_validates_national_ids(spark):
    expected = [
        (" 12.345.678-5", "valid", "12345678-5"),
        ("1000005k", "valid", "1000005-K"),
        ("1000013-0", "valid", "1000013-0"),
        ("12345678-K", "wrong_check", None),
        ("01234567-4", "malformed", None),
        ("0-0", "malformed", None),
        ("- .", "missing", None),
        ("Null", "missing", None),
        (None, "missing", None),
    ]
    ruts_df = create_local_df(spark, [row[:1] for row in expected], "rut string")
    assert_rows(with_rut_validation(ruts_df), expected)


def test_age_increments_on_birthday(spark):
    expected = {date(2000, 2, 28): 26, date(2000, 2, 29): 25, date(2026, 3, 1): -1}
    birth_dates_df = create_local_df(spark, zip(expected), "birth date")
    age = age_in_years(F.col("birth"), date(2026, 2, 28))
    assert_rows(birth_dates_df.select("birth", age), expected.items())


def test_period_start_ignores_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        hour_start = period_start(
            F.lit(datetime(2026, 1, 5, 9, 45, tzinfo=UTC)), timedelta(hours=1)
        )
        assert_rows(
            spark.range(1).select(hour_start), [(datetime(2026, 1, 5, 9, tzinfo=UTC),)]
        )
