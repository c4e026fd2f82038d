"""Account-level views: overview lines and counterparty clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontobook.functions.text import partner_key, strip_unicode
from kontobook.operators.components import connected_components
from kontobook.operators.deliveries import current_deliveries
from kontobook.session import cut_lineage


def account_overview(
    accounts: DataFrame, files: DataFrame, ledger: DataFrame, rejected: DataFrame
) -> DataFrame:
    """One line per account: holder, product, deliveries, rejection, activity span."""
    deliveries = current_deliveries(files).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    activity = ledger.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        F.count_distinct("year_month").alias("n_months"),
    )
    flagged = rejected.select("account_id", F.lit(True).alias("_rejected"))
    return (
        accounts.join(deliveries, "account_id", "left")
        .join(flagged, "account_id", "left")
        .join(activity, "account_id", "left")
        .select(
            "account_id",
            "holder_name",
            "product",
            F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
            F.coalesce(F.col("_rejected"), F.lit(False)).alias("rejected"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            "first_month",
            "last_month",
            F.coalesce(F.col("n_months"), F.lit(0)).cast("bigint").alias("n_months"),
        )
    )


def counterparty_clusters(ledger_with_iban: DataFrame) -> DataFrame:
    """Connected components of counterparty keys linked by a shared partner account number.

    Nodes are non-empty partner keys. All keys seen with one account number are
    linked to the smallest of them, so a number shared by very many keys gives
    as many links, not pairs of all.
    """
    keyed = cut_lineage(
        ledger_with_iban.select(
            partner_key(F.col("partner_name")).alias("key"),
            F.upper(strip_unicode(F.col("partner_iban"))).alias("iban"),
        )
        .where(F.col("key") != "")
        .distinct()
    )
    least = keyed.where(F.col("iban").isNotNull()).groupBy("iban").agg(F.min("key").alias("least"))
    groups = connected_components(keyed.join(least, "iban"), "key", "least").withColumnRenamed("node", "key")
    labels = (
        keyed.select("key").distinct().join(groups, "key", "left").select("key", F.coalesce("component", "key").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("key").alias("partner_key"),
        F.col("label").alias("cluster_key"),
        F.col("cluster_size").cast("bigint").alias("cluster_size"),
    )
