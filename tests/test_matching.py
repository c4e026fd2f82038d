"""Transfers, misspelt names and lasting changes against plain searches, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations

import numpy as np

from kontobook.operators.misspellings import likely_names
from kontobook.operators.shifts import level_changes, spending_shifts
from kontobook.operators.transfers import match_transfers

DAY = dt.date(2025, 3, 1)


def test_transfers_are_matched_once_and_in_order(spark):
    rng = random.Random(4)

    def bookings(n):
        return [
            (rng.randrange(3), DAY + dt.timedelta(rng.randrange(12)), Decimal(rng.choice([5, 5, 5, 20])), rng.randrange(4), i)
            for i in range(n)
        ]

    out, back = bookings(150), bookings(130)
    pairs = sorted(
        ((b[1] - a[1]).days, a[1], a[3], a[4], b[3], b[4], a[0], b[1], a[2])
        for a in out for b in back
        if (a[0], a[2]) == (b[0], b[2]) and 0 <= (b[1] - a[1]).days <= 3
    )
    expected, gone, come = [], set(), set()
    for _, date, *rows, account, arrived, amount in pairs:
        left, right = tuple(rows[:2]), tuple(rows[2:])
        if left not in gone and right not in come:
            gone.add(left)
            come.add(right)
            expected.append((account, *left, date, *right, arrived, amount))
    assert len({(e[6] - e[3]).days for e in expected}) == 4
    schema = "account_id long, date date, amount decimal(18,2), file_id long, line_no int"
    lost = (1, None, Decimal(5), 9, 9)
    found = match_transfers(spark.createDataFrame([*out, lost], schema), spark.createDataFrame([*back, lost], schema))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_names_match_all_pairs(spark):
    rng = random.Random(5)
    names = {"Bäckerei Öz", "kiosk", "velmora markt", "velmora", "a", "b", "ab", "🥖 bäcker", "aaaaaaaaaa"}
    for _ in range(300):
        name = list(rng.choice(sorted(names)))
        for _ in range(rng.randrange(1, 3)):
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.randrange(2)] = rng.choice(["", "x", "ä", "🥖"])
        names.add("".join(name))
    rows = {n: rng.randrange(1, 9) for n in names}
    expected = set()
    for name in names - {""}:
        near = [(distance(name, o), -rows[o], o) for o in names - {""} if rows[o] > rows[name]]
        near = [n for n in near if n[0] <= (2 if min(len(name), len(n[2])) >= 8 else 1)]
        if near:
            d, n, other = min(near)
            expected.add((name, rows[name], other, -n, d))
    found = likely_names(spark.createDataFrame(list(rows.items()), "partner_key string, n_rows long"))
    assert set(map(tuple, found.collect())) == expected and len(expected) > 50


def all_cuts(n):
    places = range(6, n - 5)
    for count in range(n // 6):
        yield from (c for c in combinations(places, count) if all(b - a >= 6 for a, b in zip(c, c[1:])))


def test_level_changes_are_the_best_cuts():
    rng = np.random.default_rng(2)
    for n in (11, 12, 19, 26):
        for steady in range(4):
            x = np.round(np.exp(rng.normal(4, 0.3, n) + (np.arange(n) >= n // 2) * rng.choice([0, 2])), 2) * (steady < 3)
            y = np.log1p(x)
            price = 3 * np.log(n) * np.mean(np.diff(y) ** 2) / 2

            def cost(cuts):
                runs = np.split(y, cuts)
                return sum(((r - r.mean()) ** 2).sum() for r in runs) + price * len(cuts)

            best = min(map(cost, all_cuts(n))) if n >= 12 else 0
            expected = min((c for c in all_cuts(n) if cost(c) <= best + 1e-9), key=lambda c: (len(c), c)) if n >= 12 else ()
            assert tuple(level_changes(x)) == expected


def test_planted_shifts_are_found_and_steady_spending_gives_none(spark):
    months = [dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(24)]
    rows = [(1, m, "Rent", "expense", Decimal(-500 - i % 2 - 300 * (i >= 10))) for i, m in enumerate(months)]
    rows += [(1, m, "Food", "expense", Decimal(-90 - i % 3)) for i, m in enumerate(months)]
    rows += [(1, m, "Club", "expense", Decimal(-20)) for m in months[15:]]
    rows += [(2, m, "Rent", "expense", Decimal(-500 - 300 * (i >= 5))) for i, m in enumerate(months[:11])]
    rows += [(1, None, "Rent", "expense", Decimal(-9999)), (1, months[3], "Rent", "income", Decimal(7))]
    ledger = spark.createDataFrame(rows, "account_id long, year_month date, category string, type string, amount decimal(18,2)")
    found = sorted((r.category, r.year_month, r.before_avg, r.after_avg) for r in spending_shifts(ledger).collect())
    assert found == [("Club", months[15], 0, 20), ("Rent", months[10], 500.5, 800.5)]
