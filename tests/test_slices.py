"""Slices, shares and budget lookup."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from kontobook.operators.ledger import classify_type, with_month
from kontobook.operators.slices import month_slice, recent_months_slice, type_slice, ytd_slice
from kontobook.operators.spend import attach_budgets, share_of_total
from landing_rows import budgets_frame

DDL = "account_id bigint, date date, amount decimal(18,2), category string"


def _ledger(spark):
    rows = [
        (1, dt.date(2024, 12, 3), Decimal("-5.00"), "Food"),
        (1, dt.date(2025, 1, 3), Decimal("7.00"), "Salary"),
        (1, dt.date(2025, 3, 3), Decimal("-2.00"), "Savings/Transfers"),
        (1, None, Decimal("-1.00"), "Food"),
    ]
    return classify_type(with_month(spark.createDataFrame(rows, DDL)))


def test_month_slices(spark):
    ledger = _ledger(spark)
    jan = dt.date(2025, 1, 15)
    assert [r.amount for r in month_slice(ledger, jan).collect()] == [Decimal("7.00")]
    assert [r.amount for r in month_slice(ledger, jan, -1).collect()] == [Decimal("-5.00")]
    assert sorted(r.amount for r in ytd_slice(ledger, dt.date(2025, 3, 1)).collect()) == [
        Decimal("-2.00"), Decimal("7.00")]
    assert [r.type for r in type_slice(ledger, "transfer").collect()] == ["transfer"]
    assert sorted(r.year_month for r in recent_months_slice(ledger, 2).collect()) == [
        dt.date(2025, 1, 1), dt.date(2025, 3, 1)]


def test_share_and_budgets(spark):
    df = spark.createDataFrame([("a", 1), ("a", 15), ("b", 0)], "k string, v int")
    got = {(r.k, r.v): r.pct for r in share_of_total(df, "v", ["k"]).collect()}
    assert got == {("a", 1): 6.2, ("a", 15): 93.8, ("b", 0): 0.0}
    spend = spark.createDataFrame([("Food",), ("Travel",), ("Kids",)], "category string")
    budgets = budgets_frame(spark, [("Food", 100), ("Kids", None)])
    got = {r.category: r.budget for r in attach_budgets(spend, budgets).collect()}
    assert got == {"Food": Decimal("100.00"), "Travel": Decimal("0.00"), "Kids": Decimal("0.00")}
