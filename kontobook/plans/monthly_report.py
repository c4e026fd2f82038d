"""The monthly report job: build and store the ledger once, then run every report on it.

Categorising statement rows is the expensive step; the job does it once and
writes the ledger partitioned by month. One pass over it makes the sums that
most reports need; only lists of transactions and searches read its rows. Each
report is written to its own folder, several at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontobook.operators import listings, partners, periods, spend, summaries, trends
from kontobook.plans.common import landing, store_path, write_ledger
from kontobook.sources.ledger_store import write_table

Report = Callable[[DataFrame, DataFrame], DataFrame]

# Report name -> how it is computed from (monthly totals, budgets). These reports need sums only.
FROM_TOTALS: dict[str, Report] = {
    "list_months": lambda led, b: periods.list_months(led),
    "list_categories": lambda led, b: periods.list_categories(led),
    "monthly_summary": lambda led, b: summaries.monthly_summary(led),
    "month_over_month": lambda led, b: summaries.month_over_month(led),
    "ytd_summary": lambda led, b: summaries.ytd_summary(led),
    "ytd_by_category": lambda led, b: spend.ytd_by_category(led),
    "category_spend": lambda led, b: spend.category_spend(led),
    "budget_variance": lambda led, b: spend.budget_variance(led, b),
    "format_category_report": lambda led, b: spend.format_category_report(spend.budget_variance(led, b)),
    "subcategory_spend": lambda led, b: spend.subcategory_spend(led),
    "category_trend": lambda led, b: trends.category_trend(led),
    "monthly_spend": lambda led, b: trends.monthly_spend(led),
    "rolling_spend": lambda led, b: trends.rolling_spend(led),
    "income_vs_expenses": lambda led, b: trends.income_vs_expenses(led),
    "cash_summary": lambda led, b: listings.cash_summary(led, F.col("n")),
    "category_summary": lambda led, b: listings.category_summary(led, F.col("n")),
}

# Report name -> how it is computed from (stored ledger, budgets).
FROM_ROWS: dict[str, Report] = {
    "top_income": lambda led, b: listings.top_income(led),
    "top_expenses": lambda led, b: listings.top_expenses(led),
    "cash_withdrawals": lambda led, b: listings.cash_withdrawals(led),
    "uncategorized_transactions": lambda led, b: listings.uncategorized_transactions(led),
    "search_summary": lambda led, b: listings.search_summary(led),
    "partner_spend": lambda led, b: partners.partner_spend(led),
}

# Report name -> how it is computed from (rows of partner_spend, budgets).
FROM_PARTNERS: dict[str, Report] = {"recurring_payments": lambda spend, b: partners.payment_runs(spend)}

#: Reports written at the same time. Most are small, and leave executors idle while they are planned.
AT_ONCE = 4

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """Amounts summed per account, month, category and type, in the ledger's columns, with the number ``n`` of transactions."""
    return ledger.groupBy("account_id", "year_month", "category", "subcategory", "type").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")
    )


def monthly_report_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the ledger, write every report below ``output_dir``; return (report, path, rows)."""
    out = (output_dir or store_path(spark, source_dir, "reports")).rstrip("/")
    stored = write_ledger(spark, source_dir, out)
    budgets = landing(spark, source_dir).budgets()
    write_table(monthly_totals(stored), f"{out}/monthly_totals")

    @inheritable_thread_target(spark)
    def write(name: str, make: Report, rows: DataFrame) -> tuple[str, str, int]:
        path = f"{out}/{name}"
        write_table(make(rows, budgets), path)
        return name, path, spark.read.parquet(path).count()

    def write_all(reports: dict[str, Report], rows: DataFrame) -> list[Future]:
        return [pool.submit(write, name, make, rows) for name, make in reports.items()]

    with ThreadPoolExecutor(AT_ONCE) as pool:
        written = write_all(FROM_ROWS, stored) + write_all(FROM_TOTALS, spark.read.parquet(f"{out}/monthly_totals"))
        status = [report.result() for report in written]
        status += [r.result() for r in write_all(FROM_PARTNERS, spark.read.parquet(f"{out}/partner_spend"))]
    return spark.createDataFrame(status, STATUS_SCHEMA)
