"""Rule checks and rule statistics on a made-up rule table."""

from __future__ import annotations

from kontobook.operators.rules import validate_rules
from landing_rows import rules_frame

RULES = [
    (0, "Adjustments", None, None),
    (1, None, None, "orphan"),
    (2, "A", None, "  "),
    (3, "B", None, " padded "),
    (4, "C", None, "mart"),
    (5, "D", None, "Mart"),
    (6, "E", None, "city mart"),
    (7, "F", None, "smart"),
    (8, "G", "Sub", "tv+"),
    (9, "H", None, "tv+x"),
]


def test_each_problem_is_reported_once(spark):
    got = sorted((r.priority, r.reason, r.shadowed_by)
                 for r in validate_rules(rules_frame(spark, RULES)).collect())
    assert got == [
        (0, "no_keyword", None),
        (1, "null_category", None),
        (2, "blank_keyword", None),
        (3, "padded_keyword", None),
        (5, "shadowed", 4),
        (6, "shadowed", 4),
        (9, "shadowed", 8),
    ]
