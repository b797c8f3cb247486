"""Tests for column expressions and limit validation."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import values
from tieout.functions.amounts import percent_of, rounded_quotient, sum_amounts
from tieout.functions.csv_text import parse_value, plain_amount, split_fields
from tieout.functions.grading import highlight
from tieout.functions.periods import month_start
from tieout.functions.words import distinct_words
from tieout.limits import BudgetLimits, LedgerLimits, PriceLimits
from tieout.schemas import DATE, MONEY, TIMESTAMP, LONG


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(values(df.select("text", column_fn(F.col("text")))))


def round_half_away(fraction, places):
    unscaled = int(abs(fraction) * 10**places + Fraction(1, 2))
    return Fraction(unscaled if fraction >= 0 else -unscaled, 10**places)


def generate_near_ties(digits, scale, tie_unit):
    """Yield (dividend, divisor) pairs whose quotients are at or adjacent to a rounding tie."""
    rng = random.Random(1)
    for _ in range(300):
        divisor = rng.choice([rng.randrange(1, 10**digits), tie_unit * 4])
        tie_dividend = divisor * (2 * rng.randrange(40) + 1) // tie_unit
        for dividend in (tie_dividend - 1, tie_dividend, tie_dividend + 1):
            signed_pair = [
                unscaled * rng.choice([1, -1]) for unscaled in (dividend, divisor)
            ]
            yield tuple(Decimal(unscaled).scaleb(-scale) for unscaled in signed_pair)


def test_percent_of_prices_rounds_exactly(spark):
    pairs = list(generate_near_ties(digits=12, scale=4, tie_unit=2_000_000))
    df = spark.createDataFrame(pairs, "part decimal(13,4), whole decimal(12,4)")
    for part, whole, result in values(df.select("*", percent_of(df.part, df.whole, 4))):
        assert result == round_half_away(Fraction(part) * 100 / Fraction(whole), 4)


def test_quotient_of_high_precision_totals_rounds_exactly(spark):
    pairs = list(generate_near_ties(digits=24, scale=2, tie_unit=2000))
    df = spark.createDataFrame(pairs, "part decimal(24,2), whole decimal(24,2)")
    quotients_df = df.select("*", rounded_quotient(df.part * 100, df.whole, 1))
    for part, whole, result in values(quotients_df):
        assert result == round_half_away(Fraction(part) * 100 / Fraction(whole), 1)


def test_sums_are_exact_beyond_long_range(spark):
    max_amount = Decimal("999999999999.99")
    df = spark.range(300_000).withColumns(
        {"a": F.lit(max_amount), "b": F.lit(None).cast(MONEY)}
    )
    sums_df = df.agg(sum_amounts("a"), sum_amounts(-df.a), sum_amounts("b"))
    assert values(sums_df) == [(max_amount * 300_000, -max_amount * 300_000, None)]


def test_month_start_parses_only_exact_labels(spark):
    expected = {
        "Jan-25": date(2025, 1, 1),
        "Dec-99": date(2099, 12, 1),
        "May-00": date(2000, 5, 1),
    }
    expected |= dict.fromkeys(
        ["JAN-25", " Feb-25", "Jan-25\n", "Sept-24", "Jan-2025", "", None]
    )
    assert apply_to_texts(spark, month_start, expected) == expected


def test_highlight_uses_first_matching_keyword(spark):
    expected = {"CRITICAL BREAK": "FF0000", "BREAK": "FF9900", "Unfavorable": "FFE0E0"}
    expected |= dict.fromkeys(["Favorable", "NO GL ENTRY", None])
    assert apply_to_texts(spark, highlight, expected) == expected


def test_split_fields_requires_valid_quoting(spark):
    expected = {
        "a, b,": ["a", " b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"' + 'long "", ' * 50_000 + '"': ['long ", ' * 50_000],
        '""' + ",x" * 50_000: [""] + ["x"] * 50_000,
    }
    expected |= dict.fromkeys(['a"b', '"open', '"a"b', ' "a"', '"a" '])
    assert apply_to_texts(spark, split_fields, expected) == expected


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            MONEY,
            {"-1234.5": Decimal("-1234.50"), "0" * 40 + "7": 7, "9" * 12: 10**12 - 1},
            [
                "1.234",
                "1.230",
                "9" * 13,
                "1,234",
                "+1",
                ".5",
                "5.",
                " 5",
                "5\n",
                "1e3",
                "٣",
                "-",
            ],
        ),
        (LONG, {"-9223372036854775808": -(2**63)}, ["9223372036854775808", "12.0"]),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-3-4", "0000-01-01", "2025"],
        ),
        (
            TIMESTAMP,
            {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)},
            [
                "2025-03-09",
                "2025-03-09 24:00:00",
                "2025-03-09 23:59:60",
                "2025-03-09 01:00:00.5",
            ],
        ),
    ],
)
def test_values_are_parsed_strictly(spark, data_type, valid, invalid):
    expected = valid | dict.fromkeys(invalid)
    assert (
        apply_to_texts(spark, lambda text: parse_value(text, data_type), expected)
        == expected
    )


def test_plain_amount_strips_currency_formatting(spark):
    expected = {
        "$1,234.50": "1234.50",
        "• £ 7": "7",
        "€(12.00)": "-12.00",
        "(-5)": "--5",
    }
    assert apply_to_texts(spark, plain_amount, expected) == expected


def test_distinct_words_supports_unicode_letters(spark):
    expected = {
        "Fee, fee 12 Rück\n調整": ["fee", "rück", "調整"],
        "42": [""],
        None: [""],
    }
    assert apply_to_texts(spark, distinct_words, expected) == expected


@pytest.mark.parametrize(
    ("limits", "setting"),
    [
        (PriceLimits, {"high_pct": 11}),
        (PriceLimits, {"large_move_pct": 0}),
        (LedgerLimits, {"aging_days": 9}),
        (BudgetLimits, {"material_pct": 1}),
    ],
)
def test_rejects_out_of_order_limits(limits, setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        limits(**setting)
