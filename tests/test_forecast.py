"""Spending forecasts against a plain version on made-up rows, and against repeating the last month on whole tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal
from statistics import median

import pytest

from kontobook.operators.trends import spending_forecast
from kontobook.plans import reports


def test_forecasts_are_medians_of_earlier_observed_months(spark):
    rng = random.Random(3)
    rows = []
    for account in range(4):
        for number in sorted(rng.sample(range(30), 5 * account + 2)):
            month = dt.date(2022 + number // 12, number % 12 + 1, 1)
            rows.append((account, month, "Salary", "income", Decimal(900)))
            for category in rng.sample(["Food", "Rent", "Fun"], rng.randrange(4)):
                rows += [(account, month, category, "expense", Decimal(-rng.randrange(1, 500))) for _ in range(2)]
    rows.append((0, None, "Food", "expense", Decimal(-70)))

    expected = {}
    for account in range(4):
        own = [r for r in rows if r[0] == account and r[1]]
        months = sorted({r[1] for r in own})
        coming = (months[-1] + dt.timedelta(32)).replace(day=1)
        for category in {r[2] for r in own if r[3] == "expense"}:
            spent = [-sum(r[4] for r in own if r[1:4] == (m, category, "expense")) for m in months]
            for at, month in list(enumerate([*months, coming]))[-13:]:
                if any(spent[:at]):
                    predicted = math.expm1(median(math.log1p(s) for s in spent[max(0, at - 6) : at]))
                    expected[account, month, category] = (spent[at] if at < len(months) else None, pytest.approx(predicted))
    ledger = spark.createDataFrame(rows, "account_id long, year_month date, category string, type string, amount decimal(18,2)")
    found = spending_forecast(ledger).collect()
    assert len(found) == len(expected) > 60
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected


def test_forecasts_are_closer_than_the_month_before(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    spent = {(r.account_id, r.year_month, r.category): float(r.spent) for r in reports.category_spend(spark, source).collect()}
    before, last = {}, {}
    for account, month in sorted((r.account_id, r.year_month) for r in reports.list_months(spark, source).collect()):
        before[account, month] = last.get(account)
        last[account] = month
    forecasts = reports.spending_forecast(spark, source).where("actual IS NOT NULL").collect()
    assert len(forecasts) > 500

    def error(guess, row):
        return abs(math.log1p(guess) - math.log1p(float(row.actual)))

    repeated = sum(error(spent.get((r.account_id, before[r.account_id, r.year_month], r.category), 0.0), r) for r in forecasts)
    assert sum(error(r.predicted, r) for r in forecasts) < 0.9 * repeated
