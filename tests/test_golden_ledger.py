"""A hand-checked fourteen-row statement through the ledger and the reports.

The rows, keywords and budgets are made up for the test; expected values
were worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kontobook.operators import listings, periods, spend, summaries, trends
from kontobook.operators.ledger import build_ledger
from landing_rows import budgets_frame, files_frame, lines_frame, rules_frame

D = Decimal
JAN, MAR, APR = dt.date(2025, 1, 1), dt.date(2025, 3, 1), dt.date(2025, 4, 1)

RULES = [
    (0, "Adjustments", None, "correction"),
    (1, "Salary", None, "payroll"),
    (2, "Savings/Transfers", None, "own-account"),
    (3, "Food", "Groceries", "mart"),
    (4, "Food", "Cafes", "bäckerei"),
    (5, "Shopping", None, "megashop"),
    (6, "Subscriptions", None, "megashop plus"),
    (7, "Cash Withdrawal", None, "cashpoint"),
]

# (line_no, booking date, partner, amount, details)
ROWS = [
    (1, "15.11.2024", "City Mart", "-30.00", "card"),
    (2, "31.12.2024", "Acme Payroll", "1,000.00", "december"),
    (3, "02.01.2025", "Acme Payroll", "2,000.00", "january"),
    (4, "3.1.2025", "CITY MART", "-80.00", "card"),
    (5, "04.01.2025", "BÄCKEREI Nord", "-40.00", None),
    (6, "05.01.2025", "Megashop Plus", "-50.00", "monthly"),
    (7, "06.01.2025", "Smartphones Ltd", "-25.00", "city mart"),
    (8, "07.01.2025", None, "-100.00", "Cashpoint 12"),
    (9, "08.01.2025", "  ", "-500.00", "own-account"),
    (10, "09.01.2025", "City Mart", "10.00", "refund"),
    (11, "10.01.2025", None, "-300.00", "correction"),
    (12, "11.01.2025", "Ömart", "oops", None),
    (13, "10.03.2025", None, "-200.00", "own-account"),
    (14, "10.04.2025", "Megashop Mart", "-65.00", "card"),
]

EXPECTED = {
    1: ("Food", "Groceries", "expense"),
    2: ("Salary", "", "income"),
    3: ("Salary", "", "income"),
    4: ("Food", "Groceries", "expense"),
    5: ("Food", "Cafes", "expense"),
    6: ("Shopping", "", "expense"),
    7: ("Uncategorized", "", "expense"),
    8: ("Cash Withdrawal", "", "expense"),
    9: ("Savings/Transfers", "", "transfer"),
    10: ("Food", "Groceries", "income"),
    11: ("Adjustments", "", "transfer"),
    12: ("Uncategorized", "", "income"),
    13: ("Savings/Transfers", "", "transfer"),
    14: ("Food", "Groceries", "expense"),
}


@pytest.fixture(scope="module")
def ledger(spark):
    lines = lines_frame(spark, [(1, n, d, p, a, "EUR", det) for n, d, p, a, det in ROWS])
    # A landing copy of one row must not double it.
    lines = lines.unionByName(lines_frame(spark, [(1, 4, "3.1.2025", "CITY MART", "-80.00", "EUR", "card")]))
    files = files_frame(spark, [(1, 100, "export.csv")])
    return build_ledger(lines, files, rules_frame(spark, RULES)).cache()


def test_categories_and_types(ledger):
    got = {r.line_no: (r.category, r.subcategory, r.type) for r in ledger.collect()}
    assert got == EXPECTED
    assert ledger.count() == 14


def test_monthly_summary(ledger):
    rows = {r.year_month: r for r in summaries.monthly_summary(ledger).collect()}
    jan = rows[JAN]
    assert (jan.income, jan.expenses, jan.net_savings) == (D("2010.00"), D("295.00"), D("1715.00"))
    assert jan.savings_rate == pytest.approx(1715 / 2010 * 100)
    apr = rows[APR]
    assert (apr.income, apr.expenses, apr.net_savings, apr.savings_rate) == (0, D("65.00"), D("-65.00"), 0.0)
    assert rows[MAR].income == 0 and rows[MAR].expenses == 0


def test_month_over_month_compares_calendar_months(ledger):
    rows = {r.year_month: r for r in summaries.month_over_month(ledger).collect()}
    jan = rows[JAN]
    assert (jan.delta_income, jan.delta_expenses, jan.delta_net) == (D("1010.00"), D("295.00"), D("715.00"))
    assert jan.delta_rate == pytest.approx(1715 / 2010 * 100 - 100.0)
    mar = rows[MAR]
    assert (mar.delta_income, mar.delta_expenses, mar.delta_net, mar.delta_rate) == (0, 0, 0, 0.0)


def test_ytd(ledger):
    apr = {r.year_month: r for r in summaries.ytd_summary(ledger).collect()}[APR]
    assert (apr.income, apr.expenses, apr.net_savings, apr.n_months) == (
        D("2010.00"), D("360.00"), D("1650.00"), 3)
    assert apr.avg_monthly_expenses == pytest.approx(120.0)
    cats = {r.category: (r.ytd_spent, r.monthly_avg, r.pct_of_total)
            for r in spend.ytd_by_category(ledger).collect() if r.year_month == APR}
    assert cats == {
        "Food": (D("185.00"), 61.67, 51.4),
        "Cash Withdrawal": (D("100.00"), 33.33, 27.8),
        "Shopping": (D("50.00"), 16.67, 13.9),
        "Uncategorized": (D("25.00"), 8.33, 6.9),
    }


def test_category_spend_and_budget(spark, ledger):
    cats = {r.category: (r.spent, r.pct_of_total)
            for r in spend.category_spend(ledger).collect() if r.year_month == JAN}
    assert cats == {"Food": (D("120.00"), 40.7), "Cash Withdrawal": (D("100.00"), 33.9),
                    "Shopping": (D("50.00"), 16.9), "Uncategorized": (D("25.00"), 8.5)}
    budgets = budgets_frame(spark, [("Food", 100), ("Shopping", 50), ("Cash Withdrawal", 0), ("Travel", 200)])
    var = {r.category: (r.variance, r.over_budget)
           for r in spend.budget_variance(ledger, budgets).collect() if r.year_month == JAN}
    assert var == {"Food": (D("20.00"), True), "Shopping": (D("0.00"), False),
                   "Cash Withdrawal": (None, False), "Uncategorized": (None, False)}


def test_subcategories(ledger):
    rows = {(r.category, r.subcategory): (r.spent, r.pct_of_category)
            for r in spend.subcategory_spend(ledger).collect() if r.year_month == JAN}
    assert rows == {("Food", "Groceries"): (D("80.00"), 66.7), ("Food", "Cafes"): (D("40.00"), 33.3)}


def test_rolling_spend_skips_months_without_expenses(ledger):
    got = {r.month: r.rolling_avg for r in trends.rolling_spend(ledger).collect()}
    assert got == {"2024-11": 30.0, "2025-01": 162.5, "2025-04": 130.0}
    got3 = {r.month: r.rolling_avg for r in trends.rolling_spend(ledger, n=3).collect()}
    assert got3 == {"2025-01": 295.0, "2025-04": 180.0}


def test_lists(ledger):
    top_in = [r.amount for r in listings.top_income(ledger).collect() if r.year_month == JAN]
    assert sorted(top_in, reverse=True) == [D("2000.00"), D("10.00")]
    top_out = sorted((r.rank, r.amount) for r in listings.top_expenses(ledger).collect() if r.year_month == JAN)
    assert [a for _, a in top_out] == [D("-300.00"), D("-80.00"), D("-50.00"), D("-40.00"), D("-25.00")]
    cash = [(r.n, r.total) for r in listings.cash_summary(ledger).collect()]
    assert cash == [(1, D("-100.00"))]
    food = {r.year_month: (r.n, r.total) for r in listings.category_summary(ledger).collect() if r.category == "Food"}
    assert food[JAN] == (3, D("-110.00"))
    unc = sorted(r.line_no for r in listings.uncategorized_transactions(ledger).collect() if r.year_month == JAN)
    assert unc == [7, 12]
    found = listings.search_transactions(ledger, "MART").collect()
    assert sorted(r.line_no for r in found) == [1, 4, 7, 10, 12, 14]
    assert listings.search_summary(ledger, "MART").first().total == D("-190.00")


def test_months(ledger):
    months = sorted(r.year_month for r in periods.list_months(ledger).collect())
    assert [m.isoformat()[:7] for m in months] == ["2024-11", "2024-12", "2025-01", "2025-03", "2025-04"]
    missing = sorted(r.year_month for r in periods.missing_months(ledger).collect())
    assert missing == [dt.date(2025, 2, 1)]


def test_newest_first_positions(ledger):
    rows = sorted((r.position, r.line_no) for r in listings.ledger_newest_first(ledger).collect())
    assert [line for _, line in rows] == [14, 13, 12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1]
