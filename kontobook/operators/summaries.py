"""Monthly and year-to-date measures per account, and portfolio totals.

All measures come from one grouped aggregate over the ledger (partial
aggregation before the shuffle, so a very large account costs nothing extra);
comparisons and running totals then work on the small per-month table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontobook.functions.values import rate_pct
from kontobook.schema import EXPENSE, INCOME, TOTAL, TRANSFER


def _sum_of(type_name: str) -> Column:
    return F.coalesce(
        F.sum(F.when(F.col("type") == type_name, F.col("amount"))), F.lit(0)
    ).cast(TOTAL)


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """(account_id, year_month, income, expenses) for every observed month.

    Observed months are those with any dated row, transfers included.
    Expenses are shown as a positive magnitude.
    """
    return (
        ledger.where(F.col("year_month").isNotNull())
        .groupBy("account_id", "year_month")
        .agg(_sum_of(INCOME).alias("income"), F.abs(_sum_of(EXPENSE)).cast(TOTAL).alias("expenses"))
    )


def _with_savings(df: DataFrame) -> DataFrame:
    return df.withColumn("net_savings", (F.col("income") - F.col("expenses")).cast(TOTAL)).withColumn(
        "savings_rate", rate_pct(F.col("net_savings"), F.col("income"))
    )


def monthly_summary(ledger: DataFrame) -> DataFrame:
    """Income, expenses, net savings and savings rate per account and observed month."""
    return _with_savings(monthly_totals(ledger)).select(
        "account_id", "year_month", "income", "expenses", "net_savings", "savings_rate"
    )


def month_over_month(ledger: DataFrame) -> DataFrame:
    """Monthly measures and their change against the previous calendar month.

    The previous month is always the calendar month before, so a month after
    a gap is compared with zeros. Each monthly row is emitted twice, as itself
    and as the "previous" of the following month, and one grouping pairs
    them: a single pass over the ledger, no self-join.
    """
    monthly = monthly_summary(ledger)
    measures = ["income", "expenses", "net_savings", "savings_rate"]
    as_self = F.struct(F.col("year_month").alias("m"), F.lit(True).alias("own"))
    as_previous = F.struct(F.add_months(F.col("year_month"), 1).alias("m"), F.lit(False).alias("own"))
    both = monthly.select("account_id", *measures, F.explode(F.array(as_self, as_previous)).alias("e"))
    paired = both.groupBy("account_id", F.col("e.m").alias("year_month")).agg(
        *[F.max(F.when(F.col("e.own"), F.col(c))).alias(c) for c in measures],
        *[F.max(F.when(~F.col("e.own"), F.col(c))).alias(f"p_{c}") for c in measures],
        F.max(F.col("e.own").cast("int")).alias("_own"),
    )
    zero = F.lit(0).cast(TOTAL)
    return paired.where(F.col("_own") == 1).select(
        "account_id",
        "year_month",
        "income",
        "expenses",
        "net_savings",
        "savings_rate",
        (F.col("income") - F.coalesce(F.col("p_income"), zero)).cast(TOTAL).alias("delta_income"),
        (F.col("expenses") - F.coalesce(F.col("p_expenses"), zero)).cast(TOTAL).alias("delta_expenses"),
        (F.col("net_savings") - F.coalesce(F.col("p_net_savings"), zero)).cast(TOTAL).alias("delta_net"),
        (F.col("savings_rate") - F.coalesce(F.col("p_savings_rate"), F.lit(0.0))).alias("delta_rate"),
    )


def ytd_summary(ledger: DataFrame) -> DataFrame:
    """Year-to-date measures through each observed month.

    n_months counts observed months of the year so far (any row, even only
    transfers); the running sums run over at most twelve monthly rows.
    """
    monthly = monthly_totals(ledger)
    ytd = (
        Window.partitionBy("account_id", F.year("year_month"))
        .orderBy("year_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = monthly.select(
        "account_id",
        "year_month",
        F.sum("income").over(ytd).cast(TOTAL).alias("income"),
        F.sum("expenses").over(ytd).cast(TOTAL).alias("expenses"),
        F.count(F.lit(1)).over(ytd).cast("bigint").alias("n_months"),
    )
    return _with_savings(running).select(
        "account_id",
        "year_month",
        "income",
        "expenses",
        "net_savings",
        "savings_rate",
        "n_months",
        (F.col("expenses").cast("double") / F.greatest(F.col("n_months"), F.lit(1))).alias(
            "avg_monthly_expenses"
        ),
    )


def portfolio_monthly_totals(ledger: DataFrame) -> DataFrame:
    """Per month across all accounts: active accounts, income, expenses, net, transfer volume."""
    per_account = (
        ledger.where(F.col("year_month").isNotNull())
        .groupBy("year_month", "account_id")
        .agg(
            _sum_of(INCOME).alias("income"),
            _sum_of(EXPENSE).alias("expense_sum"),
            F.coalesce(
                F.sum(F.when(F.col("type") == TRANSFER, F.abs(F.col("amount")))), F.lit(0)
            ).cast(TOTAL).alias("transfer_volume"),
        )
    )
    totals = per_account.groupBy("year_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_accounts"),
        F.sum("income").cast(TOTAL).alias("income"),
        F.abs(F.sum("expense_sum")).cast(TOTAL).alias("expenses"),
        F.sum("transfer_volume").cast(TOTAL).alias("transfer_volume"),
    )
    return totals.select(
        "year_month",
        "active_accounts",
        "income",
        "expenses",
        (F.col("income") - F.col("expenses")).cast(TOTAL).alias("net_savings"),
        "transfer_volume",
    )
