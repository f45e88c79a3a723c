"""Tests for amount parsing, date parsing and label cleaning. The malformed values are synthetic."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from spendlens.functions.labels import (
    normalize_name,
    normalize_ascii_name,
    value_pattern,
)
from spendlens.functions.money import rounded_ratio_sql
from spendlens.operators import cleaning
from spendlens.schemas import EXPENSES_RAW
from tests.support import to_multiset, make_expense, frame

VALID_AMOUNTS = {
    "$1,234.56": "1234.56",
    " $ 9,159.74 ": "9159.74",
    "-$50.00": "-50.00",
    "\t+5.\r\n": "5.00",
    ".5": "0.50",
    "1.005": "1.01",
    "-1.005": "-1.01",
    "1.234,56": "1.23",
    "1.23E+04": "12300.00",
    "5e-3": "0.01",
    "0e99": "0.00",
    "1e-999999999999": "0.00",
    "9999999999999.994": "9999999999999.99",
    "0" * 50 + "1." + "4" * 60: "1.44",
}
INVALID_AMOUNTS = [
    "",
    "$",
    "-",
    ".",
    "N/A",
    "NaN",
    "inf",
    "12d",
    "($5.00)",
    "1 000",
    "1_000",
    "1e",
    "- 5",
    "1.2.3",
]
INVALID_AMOUNTS += [
    "9999999999999.995",
    "1e13",
    "1e999999999999",
    "١٢",
    " 5",
    "\x015",
    None,
]

VALID_DATES = {
    "2024-03-05": date(2024, 3, 5),
    "2024-3-5": date(2024, 3, 5),
    "5/3/2024": date(2024, 3, 5),
    "29/02/2024": date(2024, 2, 29),
    "05/Abr/2024": date(2024, 4, 5),
    "1/fEB/2024": date(2024, 2, 1),
    "30/Dic/2011": date(2011, 12, 30),
    "0001-01-01": date(1, 1, 1),
    "10/10/1582": date(1582, 10, 10),
    "31/12/9999": date(9999, 12, 31),
}
TWO_DIGIT_YEAR_DATES = {
    "1-Jun-24": date(2024, 6, 1),
    "7/3/24": date(2024, 3, 7),
    "31-DEC-69": date(2069, 12, 31),
    "01/01/70": date(1970, 1, 1),
    "29/2/00": date(2000, 2, 29),
}
INVALID_DATES = [
    "",
    "29/02/2023",
    "1/15/2024",
    "0/1/2024",
    "0000-01-01",
    "1/1/0000",
    "1/ENE/2024",
    "1/dic/2024",
    None,
]
INVALID_DATES += [
    " 2024-03-05",
    "2024-03-05\n",
    "2024-03-05 00:00",
    "1/2/2024/x",
    "123/1/2024",
    "5-3-2024",
    "٥/3/2024",
]
INVALID_DATES += ["1-Ene-24", "30/2/23", "1/Jun/24", "1-6-24", "7/3/24 ", "1/Xyz/2024"]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_sql_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def collect_parsed_values(spark, parser, raw_values, **options) -> dict:
    df = frame(spark, "text string", [(text,) for text in raw_values])
    return dict(to_multiset(parser(df, "text", "value", **options)).keys())


def test_parses_amounts(spark, either_sql_mode):
    expected = {
        text: Decimal(value) for text, value in VALID_AMOUNTS.items()
    } | dict.fromkeys(INVALID_AMOUNTS)
    assert collect_parsed_values(spark, cleaning.parse_money, expected) == expected


def test_parse_money_matches_decimal_reference_on_random_strings(spark):
    def parse_reference_amount(text):
        number = re.sub("[$,]", "", text).strip()
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", number):
            return None
        rounded = Decimal(number).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=15, traps=[])
        )
        return None if rounded.is_nan() else rounded

    rng = random.Random(1)
    raw_values = {
        "".join(rng.choices("0123459995..,$ eE+-", k=rng.randint(1, 12)))
        for _ in range(5000)
    }
    assert collect_parsed_values(spark, cleaning.parse_money, raw_values) == {
        text: parse_reference_amount(text) for text in raw_values
    }


def test_parses_dates(spark, either_sql_mode):
    expected = VALID_DATES | dict.fromkeys([*TWO_DIGIT_YEAR_DATES, *INVALID_DATES])
    assert collect_parsed_values(spark, cleaning.parse_dates, expected) == expected


def test_parses_two_digit_year_dates(spark, either_sql_mode):
    expected = TWO_DIGIT_YEAR_DATES | dict.fromkeys([*VALID_DATES, *INVALID_DATES])
    assert (
        collect_parsed_values(spark, cleaning.parse_short_dates, expected) == expected
    )


def test_parsers_accept_custom_format_options(spark):
    assert collect_parsed_values(
        spark, cleaning.parse_money, ["€1'000"], strip="€'"
    ) == {"€1'000": Decimal(1000)}
    assert collect_parsed_values(
        spark, cleaning.parse_dates, ["5/3/2024"], formats=["iso"]
    ) == {"5/3/2024": None}
    assert collect_parsed_values(
        spark, cleaning.parse_short_dates, ["1/1/55"], century_start=1950
    ) == {"1/1/55": date(1955, 1, 1)}
    assert collect_parsed_values(
        spark, cleaning.translate_months, ["1/Mai"], mapping={"Mai": "May"}
    ) == {"1/Mai": "1/May"}


def test_fill_labels_fills_only_missing_values_and_is_idempotent(spark):
    label_columns = ["cost_center", "expense_type", "approver"]
    input_rows = [
        (None, None, None),
        ("  ", " ", "Pending"),
        ("\t", "", "pending"),
        (" x ", "y", "Pending "),
    ]
    expected = [
        ("9999-Desconocido", "Sin Clasificar", "Pendiente de Aprobación"),
        ("9999-Desconocido", " ", "Pendiente de Aprobación"),
        *input_rows[2:],
    ]
    filled = cleaning.fill_labels(
        frame(
            spark,
            EXPENSES_RAW,
            [make_expense(**dict(zip(label_columns, row))) for row in input_rows],
        )
    )
    assert (
        to_multiset(filled.select(label_columns))
        == to_multiset(cleaning.fill_labels(filled).select(label_columns))
        == to_multiset(expected)
    )


def test_name_normalization_and_value_pattern(spark):
    name = F.lit('Ñandú "KK" S.A. 7 東京')
    actual = (
        spark.range(1)
        .select(normalize_ascii_name(name), normalize_name(name), value_pattern(name))
        .first()
    )
    assert tuple(actual) == ("nanduksa7", "nandukksa7東京", 'ÑAAAú "AK" A.A. 9 東京')


def test_ratios_avoid_double_rounding(spark):
    pairs = [
        ("1", "8"),
        ("-1", "8"),
        ("1", "-8"),
        ("2", "3"),
        ("49999999999.99", "10000000000000"),
        ("1e22", "0.01"),
    ]
    pairs += [
        ("-49999999999.99", "1e13"),
        ("149999999999.99", "-1e13"),
        ("50000000000.01", "1e13"),
        ("0", "5"),
    ]
    rows = [
        (Decimal(numerator), Decimal(denominator)) for numerator, denominator in pairs
    ]

    def round_ratio(numerator, denominator):
        ratio = Fraction(numerator) / Fraction(denominator)
        return Fraction(
            int(abs(ratio) * 100 + Fraction(1, 2)), 100 if ratio > 0 else -100
        )

    df = frame(
        spark, "a decimal(25,2), b decimal(25,2)", [*rows, (Decimal(1), Decimal(0))]
    )
    actual = [
        ratio for (ratio,) in df.selectExpr(rounded_ratio_sql("a", "b", 2)).collect()
    ]
    assert actual == [*[round_ratio(*row) for row in rows], None]
