"""Spending by category, subcategory and budget.

"Spent" is the magnitude of the summed amounts of expense rows; refunds are
income and never reduce it. Shares are computed with a window over one
account-month's categories, which is a handful of rows after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontobook.functions.values import (
    euro_text,
    month_label,
    round_half_even,
    share_pct,
    signed_euro_text,
)
from kontobook.operators.listings import category_summary
from kontobook.operators.periods import monthly_by_category_type
from kontobook.schema import EXPENSE, MONEY, TOTAL


def expense_rows(ledger: DataFrame) -> DataFrame:
    return ledger.where((F.col("type") == EXPENSE) & F.col("year_month").isNotNull())


def spent_of(amount: str = "amount") -> F.Column:
    return F.abs(F.sum(amount)).cast(TOTAL)


def category_spend(ledger: DataFrame) -> DataFrame:
    """Spent per account, month and category, with its share of the month's spending."""
    spend = expense_rows(ledger).groupBy("account_id", "year_month", "category").agg(
        spent_of().alias("spent")
    )
    return share_of_total(spend, "spent", ["account_id", "year_month"], "pct_of_total")


def budget_variance(ledger: DataFrame, budgets: DataFrame) -> DataFrame:
    """category_spend against the monthly budget of each category.

    A missing, zero or negative budget means no budget; spending exactly the
    budget is not over it. Budgets are a small configuration table, broadcast
    after a size check.
    """
    joined = attach_budgets(category_spend(ledger), budgets)
    budget = F.col("budget")
    return joined.select(
        "account_id",
        "year_month",
        "category",
        "spent",
        "pct_of_total",
        budget.alias("budget"),
        F.when(budget > 0, F.col("spent") - budget).cast(TOTAL).alias("variance"),
        ((budget > 0) & (F.col("spent") > budget)).alias("over_budget"),
    )


def subcategory_spend(ledger: DataFrame) -> DataFrame:
    """Spent per subcategory of two-level categories, with its share of the category.

    A category takes part in a month only when one of its expense rows has a
    subcategory; its rows without one then form the '' group.
    """
    spend = expense_rows(ledger).groupBy("account_id", "year_month", "category", "subcategory").agg(
        spent_of().alias("spent")
    )
    group = Window.partitionBy("account_id", "year_month", "category")
    return (
        spend.withColumn("_two_level", F.bool_or(F.col("subcategory") != "").over(group))
        .where(F.col("_two_level"))
        .select(
            "account_id",
            "year_month",
            "category",
            "subcategory",
            "spent",
            share_pct(F.col("spent"), F.sum("spent").over(group)).alias("pct_of_category"),
        )
    )


def ytd_by_category(ledger: DataFrame) -> DataFrame:
    """Year-to-date spending per category through each observed month.

    One pass over the ledger: monthly sums by category and type, then a
    window over each account-year (at most twelve months of aggregate rows)
    lists its observed months. Every monthly category sum is carried forward
    to the observed months at or after it in the same year, and n_months is
    the number of observed months up to that month.
    """
    year = Window.partitionBy("account_id", F.year("year_month"))
    base = monthly_by_category_type(ledger).withColumn(
        "_months", F.collect_set("year_month").over(year)
    )
    carried = base.where(F.col("type") == EXPENSE).select(
        "account_id",
        "category",
        "amount_sum",
        "_months",
        F.explode(F.filter("_months", lambda m: m >= F.col("year_month"))).alias("through"),
    )
    ytd = carried.groupBy("account_id", "through", "category").agg(
        F.abs(F.sum("amount_sum")).cast(TOTAL).alias("ytd_spent"),
        F.first(F.size(F.filter("_months", lambda m: m <= F.col("through")))).alias("n_months"),
    )
    period = Window.partitionBy("account_id", "through")
    return ytd.select(
        "account_id",
        F.col("through").alias("year_month"),
        "category",
        "ytd_spent",
        round_half_even(
            F.col("ytd_spent").cast("double") / F.greatest(F.col("n_months"), F.lit(1)), 2
        ).alias("monthly_avg"),
        share_pct(F.col("ytd_spent"), F.sum("ytd_spent").over(period)).alias("pct_of_total"),
    )


def over_budget_streaks(variance: DataFrame) -> DataFrame:
    """Runs of consecutive calendar months over budget per account and category.

    Gaps and islands: a month index minus its rank within the over-budget
    months is constant along a run.
    """
    over = variance.where(F.col("over_budget")).select(
        "account_id", "category", "year_month", "variance"
    )
    order = Window.partitionBy("account_id", "category").orderBy("year_month")
    index = F.year("year_month") * 12 + F.month("year_month")
    runs = over.withColumn("_run", index - F.row_number().over(order))
    return runs.groupBy("account_id", "category", "_run").agg(
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("variance").cast(TOTAL).alias("total_over"),
    ).drop("_run")


def format_category_report(variance: DataFrame) -> DataFrame:
    """budget_variance as display text: euro amounts, signed variance, percentages, dashes."""
    dash = F.lit("—")
    budgeted = F.col("budget") > 0
    return variance.select(
        "account_id",
        "year_month",
        "category",
        month_label(F.col("year_month")).alias("month_label"),
        euro_text(F.col("spent")).alias("spent_text"),
        F.format_string("%.1f", F.col("pct_of_total")).alias("pct_text"),
        F.when(budgeted, euro_text(F.col("budget"))).otherwise(dash).alias("budget_text"),
        F.when(budgeted, signed_euro_text(F.col("variance"))).otherwise(dash).alias("variance_text"),
        "over_budget",
    )


def share_of_total(df: DataFrame, value: str, keys: list[str], name: str = "pct") -> DataFrame:
    """Add each row's percentage of ``value`` summed over rows with equal ``keys``.

    Rounded half to even to one place; 0 unless that sum is positive. Meant for
    aggregated rows, so the window holds a handful of rows per key.
    """
    group = Window.partitionBy(*keys)
    return df.withColumn(name, share_pct(F.col(value), F.sum(value).over(group)))


def attach_budgets(df: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add ``budget``: the category's monthly limit, 0 when it has none."""
    limits = budgets.select("category", F.col("monthly_limit").cast(MONEY).alias("monthly_limit"))
    joined = df.join(limits, "category", "left")
    return joined.withColumn(
        "budget", F.coalesce(F.col("monthly_limit"), F.lit(0).cast(MONEY)).cast(MONEY)
    ).drop("monthly_limit")


def category_drilldown(ledger: DataFrame) -> DataFrame:
    """Transactions of categories that have a subcategory split, with that split and the category's totals.

    ``ledger`` is read three times and should be stored.
    """
    group = ["account_id", "year_month", "category"]
    split = subcategory_spend(ledger).withColumnRenamed("spent", "subcategory_spent")
    totals = category_summary(ledger).select(*group, F.col("n").alias("category_rows"), F.col("total").alias("category_total"))
    totals = totals.join(split.select(*group).distinct(), group, "left_semi")
    return ledger.join(totals, group).join(split, [*group, "subcategory"], "left").select(
        *group,
        "subcategory",
        "subcategory_spent",
        "pct_of_category",
        "category_rows",
        "category_total",
        "file_id",
        "line_no",
        "date",
        "partner_name",
        "amount",
        "booking_details",
    )
