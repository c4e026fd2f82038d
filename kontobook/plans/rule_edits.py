"""Bring a stored ledger up to date after the keyword rules were edited."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontobook.functions.text import match_text
from kontobook.operators.categorize import Rule, matched_rule, rule_label, transaction_type, usable_rules
from kontobook.plans.common import landing, ledger_of
from kontobook.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from kontobook.session import checkpoint_root, cut_lineage
from kontobook.sources.month_store import MonthStore, Partition, partitions_of


def edited_rules(old: list[Rule], new: list[Rule]) -> list[Rule]:
    """Rules that only one of the two tables has. A row that none of them matches keeps its category."""
    return sorted(set(old) ^ set(new), key=lambda r: (r.priority, r.keyword, r.category, r.subcategory or ""))


def _relabelled(rows: DataFrame, edited: list[Rule], rules: list[Rule]) -> tuple[DataFrame, Column]:
    """Rows with their new ``label`` where an edited rule matches, and a condition for those that change."""
    texts = rows.withColumn("_text", match_text(F.col("partner_name"), F.col("booking_details")))
    concerned = matched_rule("_text", edited).isNotNull()
    labelled = texts.withColumn("label", F.when(concerned, rule_label(matched_rule("_text", rules))))
    differs = (F.col("label.category") != F.col("category")) | (F.col("label.subcategory") != F.col("subcategory"))
    return labelled, F.coalesce(differs, F.lit(False))


def apply_rules(store: MonthStore, old: list[Rule], new: list[Rule]) -> list[Partition]:
    """Gives every stored row its category, subcategory and type under the rules ``new``; it has those under ``old``.

    Only rows that an edited rule matches are categorised again, and only months
    in which one changes are written. Returns these months. A run that stops
    leaves the ledger as it was; doing it again ends in the same ledger.
    """
    edited = edited_rules(old, new)
    if not edited:
        return []
    labelled, changes = _relabelled(store.read(), edited, new)
    months = partitions_of(labelled.where(changes))
    labelled, changes = _relabelled(store.read(months), edited, new)
    category = F.when(changes, F.col("label.category")).otherwise(F.col("category"))
    rows = labelled.withColumns(
        {
            "category": category,
            "subcategory": F.when(changes, F.col("label.subcategory")).otherwise(F.col("subcategory")),
            "type": F.when(changes, transaction_type(category, F.col("amount"))).otherwise(F.col("type")),
        }
    )
    store.replace(months, rows.select(*store.schema.names, "held"))
    return months


def store_ledger(ledger: DataFrame, path: str) -> MonthStore:
    """Stores a whole ledger by month, in a new folder."""
    store = MonthStore(ledger.sparkSession, path, LEDGER_SCHEMA)
    rows = cut_lineage(ledger.select(*LEDGER_COLUMNS, F.lit(0).alias("held")))
    store.replace(partitions_of(rows), rows)
    return store


def apply_rule_edit(spark: SparkSession, source_dir: str, edited: DataFrame | None = None) -> DataFrame:
    """Stores the ledger under the present rules, applies the edited ones (default: without rule 15), and returns it."""
    rules = landing(spark, source_dir).rules()
    store = store_ledger(ledger_of(spark, source_dir), f"{checkpoint_root(spark)}/edited-ledger-{uuid4().hex}")
    edited = rules.where(F.col("priority") != 15) if edited is None else edited
    apply_rules(store, usable_rules(rules), usable_rules(edited))
    return store.read().select(*LEDGER_COLUMNS)
