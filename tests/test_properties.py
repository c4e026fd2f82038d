"""Properties: ties, rounding, rejection, repartitioning and approximate answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kontobook.operators import listings, spend
from kontobook.operators.ledger import build_ledger_parts
from kontobook.plans import reports
from landing_rows import files_frame, lines_frame, rules_frame

LEDGER_DDL = (
    "account_id bigint, file_id bigint, line_no int, date date, partner_name string, "
    "amount decimal(18,2), currency string, booking_details string, category string, "
    "subcategory string, type string, year_month date"
)


def test_top_k_ties_are_stable_under_repartitioning(spark):
    day = dt.date(2025, 1, 5)
    rows = [(1, 1, i, day, f"p{i:02d}", Decimal("-10.00"), "EUR", None, "Food", "", "expense",
             dt.date(2025, 1, 1)) for i in range(11)]
    ledger = spark.createDataFrame(rows, LEDGER_DDL)
    picks = set()
    for n in (1, 3, 7):
        picks.add(tuple(sorted(r.partner_name for r in listings.top_expenses(ledger.repartition(n)).collect())))
    assert picks == {tuple(f"p{i:02d}" for i in range(10))}


def test_shares_round_half_even(spark):
    rows = [(1, 1, i, dt.date(2025, 1, 5), None, Decimal(a), "EUR", None, c, "", "expense",
             dt.date(2025, 1, 1)) for i, (a, c) in enumerate([("-1.00", "A"), ("-15.00", "B")])]
    got = {r.category: r.pct_of_total for r in spend.category_spend(spark.createDataFrame(rows, LEDGER_DDL)).collect()}
    assert got == {"A": 6.2, "B": 93.8}


def test_malformed_date_rejects_whole_account_only(spark):
    lines = lines_frame(spark, [
        (1, 1, "01.01.2025", "a", "-1.00", "EUR", None),
        (1, 2, "31.02.2025", "b", "-1.00", "EUR", None),
        (2, 1, "01.01.2025", "c", "-1.00", "EUR", None),
        (2, 2, None, "d", "-1.00", "EUR", None),
        (3, 1, "2025-01-01", "e", "-1.00", "EUR", None),
    ])
    files = files_frame(spark, [(1, 10, "a.csv"), (2, 20, "b.csv"), (3, 30, "old.txt")])
    ledger, rejected = build_ledger_parts(lines, files, rules_frame(spark, []))
    assert sorted((r.account_id, r.line_no) for r in ledger.collect()) == [(20, 1), (20, 2)]
    assert [(r.account_id, r.malformed_rows, r.first_bad_text) for r in rejected.collect()] == [(10, 1, "31.02.2025")]


def test_latest_delivery_of_a_name_wins(spark):
    lines = lines_frame(spark, [
        (1, 1, "01.01.2025", "a", "-1.00", "EUR", None),
        (2, 1, "01.01.2025", "a", "-2.00", "EUR", None),
    ])
    files = files_frame(spark, [
        (1, 10, "s.csv", dt.datetime(2025, 2, 1)),
        (2, 10, "s.csv", dt.datetime(2025, 3, 1)),
    ])
    ledger, _ = build_ledger_parts(lines, files, rules_frame(spark, []))
    assert [r.amount for r in ledger.collect()] == [Decimal("-2.00")]


def _rank_ok(values, answer, q, tol):
    n = len(values)
    below = sum(v < answer for v in values)
    above = sum(v > answer for v in values)
    return below <= (q + tol) * n and above <= (1 - q + tol) * n and answer in values


def test_quantiles_within_rank_error(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    summary = reports.monthly_summary(spark, source).where(F.col("income") > 0).collect()
    by_month = {}
    for r in summary:
        by_month.setdefault(r.year_month, []).append(r.savings_rate)
    for r in reports.savings_rate_quantiles(spark, source).collect():
        values = by_month[r.year_month]
        assert r.n_accounts == len(values)
        for q, answer in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(values, answer, q, 0.01)
