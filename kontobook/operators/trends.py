"""Trend series over each account's last twelve observed months.

"Last twelve" counts observed months (any row, transfers included), chosen
before filtering on type. Series are aggregated first and only then cut to
the recent months, so the semi join works on per-month rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontobook.functions.values import month_label
from kontobook.operators.periods import monthly_by_category_type
from kontobook.schema import EXPENSE, INCOME, TOTAL


def recent_base(ledger: DataFrame, n: int = 12) -> DataFrame:
    """Monthly sums by category and type over each account's last ``n`` observed months.

    The month rank is a dense rank over the account's monthly aggregate rows
    (months x categories x types, however large the account), so a single
    pass over the ledger serves both the choice of months and the sums.
    """
    order = Window.partitionBy("account_id").orderBy(F.col("year_month").desc())
    return (
        monthly_by_category_type(ledger)
        .withColumn("recency", F.dense_rank().over(order))
        .where(F.col("recency") <= n)
    )


def category_trend(ledger: DataFrame, n: int = 12) -> DataFrame:
    """Spent per recent month and category (pairs without expenses have no row)."""
    spend = (
        recent_base(ledger, n)
        .where(F.col("type") == EXPENSE)
        .groupBy("account_id", "year_month", "category")
        .agg(F.abs(F.sum("amount_sum")).cast(TOTAL).alias("spent"))
    )
    return spend.select(
        "account_id", month_label(F.col("year_month")).alias("month"), "category", "spent"
    )


def monthly_spend(ledger: DataFrame, n: int = 12) -> DataFrame:
    """Total spent per recent month with expenses (the sum of category_trend)."""
    spend = (
        recent_base(ledger, n)
        .where(F.col("type") == EXPENSE)
        .groupBy("account_id", "year_month")
        .agg(F.abs(F.sum("amount_sum")).cast(TOTAL).alias("spent"))
    )
    return spend.select("account_id", month_label(F.col("year_month")).alias("month"), "spent")


def rolling_spend(ledger: DataFrame, n: int = 12, window: int = 3) -> DataFrame:
    """Trailing mean of monthly_spend over this and up to ``window - 1`` earlier rows.

    Rows, not calendar months: months without expenses are skipped. The mean
    is the exact decimal sum, as a double, divided by the number of rows.
    """
    spend = monthly_spend(ledger, n)
    frame = Window.partitionBy("account_id").orderBy("month").rowsBetween(-(window - 1), 0)
    return spend.select(
        "account_id",
        "month",
        "spent",
        (F.sum("spent").over(frame).cast("double") / F.count(F.lit(1)).over(frame)).alias(
            "rolling_avg"
        ),
    )


def income_vs_expenses(ledger: DataFrame, n: int = 12) -> DataFrame:
    """Income and expense magnitudes per recent month, one row per type present."""
    totals = (
        recent_base(ledger, n)
        .where(F.col("type").isin(INCOME, EXPENSE))
        .groupBy("account_id", "year_month", "type")
        .agg(F.abs(F.sum("amount_sum")).cast(TOTAL).alias("total"))
    )
    return totals.select(
        "account_id", month_label(F.col("year_month")).alias("month"), "type", "total"
    )


def spending_forecast(ledger: DataFrame, n: int = 12, window: int = 6) -> DataFrame:
    """Forecast of each category's spending for the coming month and, to compare, for the last ``n`` observed ones.

    A forecast is the median of what the account spent on the category in the
    ``window`` observed months before, on a logarithmic scale, where months
    without expenses count as 0. Categories appear from the month after their
    first expense; ``actual`` is null for the coming month.
    """
    order = Window.partitionBy("account_id").orderBy("year_month")
    monthly = monthly_by_category_type(ledger).withColumn("number", F.dense_rank().over(order))
    months = monthly.groupBy("account_id").agg(F.array_sort(F.collect_set("year_month")).alias("months"))
    entry = F.struct("number", F.abs("amount_sum").cast(TOTAL).alias("spent"))
    spent = monthly.where(F.col("type") == EXPENSE).groupBy("account_id", "category").agg(
        F.min("number").alias("first"), F.map_from_entries(F.collect_list(entry)).alias("by_month")
    )
    latest = F.size("months")
    begin = F.greatest(F.col("first") + 1, latest - n + 1)
    rows = spent.join(months, "account_id").withColumn("number", F.explode(F.sequence(begin, latest + 1)))

    def spent_in(number: Column) -> Column:
        return F.coalesce(F.try_element_at("by_month", number), F.lit(0).cast(TOTAL))

    before = F.sequence(F.greatest(F.lit(1), F.col("number") - window), F.col("number") - 1)
    rows = rows.withColumn("past", F.array_sort(F.transform(before, lambda i: F.log1p(spent_in(i).cast("double")))))
    size = F.size("past")
    middle = (F.get("past", F.floor((size - 1) / 2).cast("int")) + F.get("past", F.floor(size / 2).cast("int"))) / 2
    coming = F.col("number") > latest
    return rows.select(
        "account_id",
        F.when(coming, F.add_months(F.element_at("months", -1), 1))
        .otherwise(F.get("months", F.col("number") - 1))
        .alias("year_month"),
        "category",
        F.when(~coming, spent_in(F.col("number"))).alias("actual"),
        F.expm1(middle).alias("predicted"),
    )
