"""Ordered keyword rules: the first matching rule gives a row its category.

Rules are a configuration table written by hand. They are read once on the
driver and become a lookup table inside a column expression (see matched_rule). Each row is then categorised by a
narrow projection: no join, no shuffle, and usable unchanged on a stream.
"""

from __future__ import annotations

import json
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontobook.functions.text import WORD_CHAR, is_word_char, keyword_regex, match_text
from kontobook.schema import EXPENSE, INCOME, TRANSFER, TRANSFER_CATEGORIES, UNCATEGORIZED

@dataclass(frozen=True)
class Rule:
    priority: int
    category: str
    subcategory: str | None
    keyword: str

    @property
    def needle(self) -> str:
        return self.keyword.lower()


def usable_rules(rules: DataFrame) -> list[Rule]:
    """Rules with a category and a keyword, lowest priority first.

    The rule table is written by hand and doesn't grow with the statements.
    """
    rows = (
        rules.where(F.col("category").isNotNull() & F.col("keyword").isNotNull())
        .select("priority", "category", "subcategory", "keyword")
        .orderBy("priority")
        .collect()
    )
    return [Rule(int(r.priority), r.category, r.subcategory, r.keyword) for r in rows]


def first_word(keyword: str) -> str:
    """The keyword's first maximal run of word characters ('' if it has none)."""
    run = []
    for ch in keyword:
        if is_word_char(ch):
            run.append(ch)
        elif run:
            break
    return "".join(run)


def _kept(rules: list[Rule]) -> list[Rule]:
    kept: list[Rule] = []
    seen: set[str] = set()
    for rule in rules:
        if rule.needle not in seen:
            seen.add(rule.needle)
            kept.append(rule)
    return kept


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


_WINNER = "struct<priority:bigint,category:string,subcategory:string,regex:string,word:string>"


def matched_rule(text: str, rules: list[Rule]) -> Column:
    """The first rule whose keyword is a whole word of ``text`` (a column name or SQL expression).

    A struct with the rule's priority, category and subcategory; null if no rule
    matches. A keyword with a word character can match only where its first word
    is a word of the text. So the text is cut into words, each word is looked up
    in a hash table of the keywords' first words, and candidates with more than
    that word are confirmed with their own regular expressions. The cost follows the text's
    length, however many rules there are. A keyword that a later rule repeats
    can't win there and is left out.
    """
    kept = _kept(rules)
    size = 2 * len(kept) + 1
    slots: list[list[dict]] = [[] for _ in range(size)]
    anywhere = []
    for rule in kept:
        entry = {
            "priority": rule.priority,
            "category": rule.category,
            "subcategory": rule.subcategory or "",
            # The lookup alone tells whether a single word is there.
            "regex": "" if rule.needle == first_word(rule.needle) else keyword_regex(rule.needle),
            "word": first_word(rule.needle),
        }
        (slots[zlib.crc32(entry["word"].encode()) % size] if entry["word"] else anywhere).append(entry)
    slots_sql = f"from_json({sql_string(json.dumps(slots))}, 'array<array<{_WINNER}>>')"
    anywhere_sql = f"from_json({sql_string(json.dumps(anywhere))}, 'array<{_WINNER}>')"
    words = f"array_distinct(regexp_extract_all({text}, {sql_string(WORD_CHAR + '+')}, 0))"
    slot = f"get({slots_sql}, cast(crc32(cast(w as binary)) % {size} as int))"
    found = f"flatten(transform({words}, w -> filter({slot}, r -> r.word = w)))"
    if anywhere:
        found = f"concat({found}, {anywhere_sql})"
    return F.expr(f"array_min(filter({found}, r -> r.regex = '' OR {text} RLIKE r.regex))")


def match_priority(text: str, rules: list[Rule]) -> Column:
    """Priority of the first rule matching ``text``; null when none does."""
    return matched_rule(text, rules)["priority"]


def rule_label(rule: Column) -> Column:
    """Struct (category, subcategory) of a matched rule: ('Uncategorized', '') if there is none, '' for flat rules."""
    return F.struct(
        F.coalesce(rule["category"], F.lit(UNCATEGORIZED)).alias("category"),
        F.coalesce(rule["subcategory"], F.lit("")).alias("subcategory"),
    )


def categorize(df: DataFrame, rules: DataFrame | list[Rule]) -> DataFrame:
    """Add match_text, category, subcategory and rule_priority.

    ``df`` needs raw ``partner_name`` and ``booking_details`` text. The partner
    name decides; details are used only when the partner is missing or blank.
    """
    rule_list = rules if isinstance(rules, list) else usable_rules(rules)
    out = df.select("*", match_text(F.col("partner_name"), F.col("booking_details")).alias("match_text"))
    matched = out.select("*", matched_rule("match_text", rule_list).alias("_rule"))
    label = rule_label(F.col("_rule"))
    return matched.select(
        "*",
        F.col("_rule.priority").alias("rule_priority"),
        label["category"].alias("category"),
        label["subcategory"].alias("subcategory"),
    ).drop("_rule")


def transaction_type(category: Column, amount: Column) -> Column:
    """'transfer' for savings transfers and adjustments, else income (amount >= 0) or expense."""
    return (
        F.when(category.isin(*TRANSFER_CATEGORIES), F.lit(TRANSFER))
        .when(amount >= 0, F.lit(INCOME))
        .otherwise(F.lit(EXPENSE))
    )
