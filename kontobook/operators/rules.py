"""Checks and statistics on the keyword rules themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontobook.functions.text import strip_unicode
from kontobook.operators.categorize import (
    Rule,
    match_priority,
    matched_rule,
    rule_label,
    transaction_type,
    usable_rules,
)
from kontobook.schema import EXPENSE, TOTAL


def validate_rules(rules: DataFrame) -> DataFrame:
    """One row per rule and problem: null_category, no_keyword, blank_keyword,
    padded_keyword, or shadowed (an earlier usable rule matches this rule's
    keyword taken as the text, so this rule can never win).

    The shadow test runs the ordered rule expression over the rule table's own
    keywords: a projection, not a pairing of every rule with every other.
    """
    keyword = F.col("keyword")
    stripped = strip_unicode(keyword)
    non_blank = [r for r in usable_rules(rules) if r.keyword.strip() != ""]
    first = F.col("_first")
    shadow_by = F.when(keyword.isNotNull() & (first < F.col("priority")), first)
    checks = [
        ("null_category", F.col("category").isNull(), F.lit(None)),
        ("no_keyword", keyword.isNull(), F.lit(None)),
        ("blank_keyword", keyword.isNotNull() & (stripped == ""), F.lit(None)),
        ("padded_keyword", keyword.isNotNull() & (stripped != "") & (stripped != keyword), F.lit(None)),
        ("shadowed", shadow_by.isNotNull(), shadow_by),
    ]
    problems = F.filter(
        F.array(
            *[
                F.struct(F.lit(name).alias("reason"), cond.alias("hit"), by.cast("bigint").alias("by"))
                for name, cond, by in checks
            ]
        ),
        lambda p: p["hit"],
    )
    with_first = rules.withColumn("_first", match_priority("lower(keyword)", non_blank))
    return with_first.select("priority", "category", "keyword", F.explode(problems).alias("p")).select(
        "priority", "category", "keyword", F.col("p.reason").alias("reason"),
        F.col("p.by").alias("shadowed_by"),
    )


def rule_hits(rules: DataFrame, ledger_with_rule: DataFrame) -> DataFrame:
    """Ledger rows each usable rule categorised, and the spending they carry.

    ``ledger_with_rule`` is the ledger with its ``rule_priority`` column.
    """
    hits = ledger_with_rule.where(F.col("rule_priority").isNotNull()).groupBy("rule_priority").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum(F.when(F.col("type") == EXPENSE, F.col("amount"))).alias("expense_sum"),
    )
    usable = rules.where(F.col("category").isNotNull() & F.col("keyword").isNotNull())
    return usable.join(hits, usable.priority == hits.rule_priority, "left").select(
        "priority",
        "category",
        "keyword",
        F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"),
        F.abs(F.coalesce(F.col("expense_sum"), F.lit(0))).cast(TOTAL).alias("spent"),
    )


def rule_change_impact(rules: DataFrame, ledger_with_rule: DataFrame, priority: int = 15) -> DataFrame:
    """Ledger rows whose category, subcategory or type changes if rule ``priority`` is removed.

    Only rows the removed rule categorised can change: an earlier match still
    wins, and a later one never lost to it. Those rows are re-categorised with
    the remaining rules.
    """
    remaining: list[Rule] = [r for r in usable_rules(rules) if r.priority != priority]
    affected = (
        ledger_with_rule.where(F.col("rule_priority") == priority)
        .withColumn("_rule", matched_rule("match_text", remaining))
        .withColumn("_new", rule_label(F.col("_rule")))
    )
    new_type = transaction_type(F.col("_new.category"), F.col("amount"))
    out = affected.select(
        "file_id",
        "line_no",
        "account_id",
        F.col("category").alias("old_category"),
        F.col("_new.category").alias("new_category"),
        F.col("subcategory").alias("old_subcategory"),
        F.col("_new.subcategory").alias("new_subcategory"),
        F.col("type").alias("old_type"),
        new_type.alias("new_type"),
    )
    return out.where(
        (F.col("old_category") != F.col("new_category"))
        | (F.col("old_subcategory") != F.col("new_subcategory"))
        | (F.col("old_type") != F.col("new_type"))
    )
