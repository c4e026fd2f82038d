"""Parsing of raw amounts and dates, keyword word boundaries and text search."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kontobook.functions.values import date_status, date_value, parse_amount, amount_parsed
from kontobook.operators.categorize import Rule, match_priority
from kontobook.operators.listings import search_transactions

AMOUNTS = [
    ("-1,234.56", Decimal("-1234.56"), True),
    ("+5", Decimal("5.00"), True),
    (" 5 ", Decimal("5.00"), True),
    (" 5\t", Decimal("5.00"), True),
    (".5", Decimal("0.50"), True),
    ("1e3", Decimal("1000.00"), True),
    ("12,50", Decimal("1250.00"), True),
    ("0.125", Decimal("0.13"), True),
    ("-0.125", Decimal("-0.13"), True),
    ("1.234,56", Decimal("1.23"), True),
    (None, Decimal("0.00"), False),
    ("NA", Decimal("0.00"), False),
    ("(5)", Decimal("0.00"), False),
    ("5-", Decimal("0.00"), False),
    ("€5", Decimal("0.00"), False),
    ("1_000", Decimal("0.00"), False),
    ("inf", Decimal("0.00"), False),
    ("oops", Decimal("0.00"), False),
    ("12345678901234567", Decimal("0.00"), False),
    ("1e400", Decimal("0.00"), False),
]


def test_amounts(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in AMOUNTS], "t string")
    got = df.select(parse_amount(F.col("t")).alias("a"), amount_parsed(F.col("t")).alias("p")).collect()
    assert [(r.a, r.p) for r in got] == [(a, p) for _, a, p in AMOUNTS]


DATES = [
    ("01.02.2025", dt.date(2025, 2, 1), "ok"),
    ("1.2.2025", dt.date(2025, 2, 1), "ok"),
    ("29.02.2024", dt.date(2024, 2, 29), "ok"),
    ("31.02.2025", None, "malformed"),
    ("2025-02-01", None, "malformed"),
    ("01.02.25", None, "malformed"),
    ("01.02.20250", None, "malformed"),
    (" 01.02.2025", None, "malformed"),
    ("01.02.2025\n", None, "malformed"),
    (None, None, "missing"),
    ("N/A", None, "missing"),
    ("", None, "missing"),
]


def test_dates(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DATES], "t string")
    status = date_status(F.col("t"))
    got = df.select(
        F.when(status == "ok", date_value(F.col("t"))).alias("d"), status.alias("s")
    ).collect()
    assert [(r.d, r.s) for r in got] == [(d, s) for _, d, s in DATES]


@pytest.mark.parametrize(
    "keyword, text, hit",
    [
        ("mart", "mart", True),
        ("mart", "mart-1", True),
        ("mart", "(mart)", True),
        ("mart", "city mart nord", True),
        ("mart", "smart", False),
        ("mart", "ömart", False),
        ("mart", "martö", False),
        ("mart", "mart1", False),
        ("mart", "mart_1", False),
        ("mart", "mart²", False),
        ("mart", "smart mart", True),
        ("a.b", "a.b", True),
        ("a.b", "axb", False),
        ("tv+", "tv+ fee", False),
        ("tv+", "tv+x", True),
        (" hilfswerk ", "x hilfswerk y", True),
        (" hilfswerk ", "hilfswerk", False),
        ("s&k moden", "s&k moden süd", True),
        ("no.1 grill", "no.1 grill", True),
        ("zone#1", "zone#12", False),
        ("zone#1", "zone#1 ticket", True),
    ],
)
def test_whole_word_keywords(spark, keyword, text, hit):
    df = spark.createDataFrame([(text,)], "mt string")
    got = df.select(match_priority("mt", [Rule(7, "X", None, keyword)]).alias("p")).first().p
    assert (got == 7) is hit


def test_lowest_priority_wins_not_position(spark):
    rules = [Rule(3, "Food", "Groceries", "mart"), Rule(5, "Shopping", None, "megashop"),
             Rule(6, "Subscriptions", None, "megashop plus")]
    df = spark.createDataFrame([("megashop mart",), ("megashop plus",), ("nothing",)], "mt string")
    got = [r.p for r in df.select(match_priority("mt", rules).alias("p")).collect()]
    assert got == [3, 5, None]


def test_search_is_literal_and_case_insensitive(spark):
    ledger = spark.createDataFrame(
        [
            (1, 1, 1, None, "100% Bio", Decimal("-1.00"), "Food", None),
            (1, 1, 2, None, "a_b", Decimal("-1.00"), "Food", None),
            (1, 1, 3, None, "axb", Decimal("-1.00"), "Food", "A.B"),
            (1, 1, 4, None, None, Decimal("-1.00"), "Food", "MARKT 3"),
        ],
        "account_id bigint, file_id bigint, line_no int, date date, partner_name string, "
        "amount decimal(18,2), category string, booking_details string",
    )
    lines_of = lambda q: sorted(r.line_no for r in search_transactions(ledger, q).collect())
    assert lines_of("%") == [1]
    assert lines_of("_") == [2]
    assert lines_of(".") == [3]
    assert lines_of("Markt") == [4]
    assert lines_of("") == []
