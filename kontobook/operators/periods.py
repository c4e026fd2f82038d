"""Month lists, recent-month windows and month gaps per account.

Each works on the distinct (account, month) pairs, a table of at most a few
hundred rows per account, so windows over an account stay small even when
the account itself holds a large share of all transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def monthly_by_category_type(ledger: DataFrame) -> DataFrame:
    """(account_id, year_month, category, type, amount_sum, n_rows) over dated rows.

    One grouped pass over the ledger from which observed months, spending and
    type totals are all derived, so a report needing several of them reads
    the ledger once (the branches share one exchange).
    """
    return (
        ledger.where(F.col("year_month").isNotNull())
        .groupBy("account_id", "year_month", "category", "type")
        .agg(F.sum("amount").alias("amount_sum"), F.count(F.lit(1)).alias("n_rows"))
    )



def observed_months(ledger: DataFrame) -> DataFrame:
    """(account_id, year_month) for every month with any dated row, of any type."""
    return (
        ledger.where(F.col("year_month").isNotNull())
        .select("account_id", "year_month")
        .distinct()
    )


def list_months(ledger: DataFrame) -> DataFrame:
    return observed_months(ledger)


def list_categories(ledger: DataFrame) -> DataFrame:
    """(account_id, category) for every category on any of the account's rows."""
    return ledger.select("account_id", "category").distinct()


def recent_months(ledger: DataFrame, n: int = 12, months: DataFrame | None = None) -> DataFrame:
    """The last ``n`` observed months per account, ranked 1 (latest) to n.

    ``months`` may pass precomputed (account_id, year_month) pairs.
    """
    order = Window.partitionBy("account_id").orderBy(F.col("year_month").desc())
    pairs = months if months is not None else observed_months(ledger)
    return (
        pairs
        .withColumn("recency", F.row_number().over(order))
        .where(F.col("recency") <= n)
        .select("account_id", "year_month", F.col("recency").cast("int").alias("recency"))
    )



def missing_months(ledger: DataFrame) -> DataFrame:
    """Calendar months strictly between an account's first and last observed month with no rows."""
    months = observed_months(ledger)
    span = months.groupBy("account_id").agg(
        F.min("year_month").alias("first"), F.max("year_month").alias("last")
    )
    between = span.where(F.col("last") > F.add_months(F.col("first"), 1)).select(
        "account_id",
        F.explode(
            F.sequence(
                F.add_months(F.col("first"), 1),
                F.add_months(F.col("last"), -1),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("year_month"),
    )
    return between.join(months, ["account_id", "year_month"], "left_anti")
