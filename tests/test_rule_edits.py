"""After a rule edit the stored ledger equals one built with the edited rules. Bookings are made up for the test."""

from __future__ import annotations

import datetime as dt

from compare import rows_equal
from kontobook.operators.categorize import usable_rules
from kontobook.operators.ledger import build_ledger
from kontobook.plans.rule_edits import apply_rule_edit, apply_rules, store_ledger
from landing_rows import files_frame, lines_frame, rules_frame

RULES = [(1, "Food", None, "mart"), (2, "Savings/Transfers", None, "own"), (3, "Leisure", "Books", "paper"), (4, "Office", None, "paper mart")]
LINES = [
    (1, 1, "03.01.2025", "City Mart", "-10.00", "EUR", None),
    (1, 2, "04.02.2025", "Paper Mart", "-4.00", "EUR", None),
    (1, 3, "04.03.2025", " ", "7.00", "EUR", "own account"),
    (1, 4, None, "Paper & Pen", "-5.00", "EUR", None),
    (1, 5, "05.04.2025", "NA", "-5.00", "EUR", "News"),
]


def test_edits_rewrite_only_months_that_change(spark, tmp_path):
    lines, files = lines_frame(spark, LINES), files_frame(spark, [(1, 10, "jan.csv")])
    old = usable_rules(rules_frame(spark, RULES))

    def built(rules):
        return build_ledger(lines, files, rules).collect()

    store = store_ledger(build_ledger(lines, files, old), str(tmp_path / "ledger"))

    def stored():
        return store.read().drop("held")

    def check(rules):
        ok, message = rows_equal(stored().collect(), built(rules), stored().columns)
        assert ok, message

    january, february, march, april = (dt.date(2025, m, 1) for m in (1, 2, 3, 4))
    edits = [
        (RULES[1:], {january, february}),  # the first rule goes: another one takes the paper mart
        (RULES[:1] + RULES[2:], {january, february, march}),
        ([(9, "Media", None, "news"), *RULES], {march, april}),
        ([*RULES, (20, "Never", None, "mart"), (21, "Never", None, "absent")], {april}),
        ([(0, "Paper", "x", "paper"), *RULES], {february, None}),
        (RULES, {february, None}),
    ]
    for rows, months in edits:
        new = usable_rules(rules_frame(spark, rows))
        version = store.version()
        assert {m for _, m in apply_rules(store, old, new)} == months
        check(new)
        assert apply_rules(store, new, new) == []
        assert store.version() == version + 1
        old = new


def test_default_edit_equals_a_new_ledger(spark, data_dir):
    from kontobook.sources.landing import Landing

    source = f"{data_dir}/odd"
    src = Landing(spark, source)
    expected = build_ledger(src.lines(), src.files(), src.rules().where("priority <> 15"))
    found = apply_rule_edit(spark, source)
    ok, message = rows_equal(found.collect(), expected.collect(), found.columns)
    assert ok, message
