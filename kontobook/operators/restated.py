"""Monthly figures that changed after their report was issued."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontobook.functions.values import DATE_MALFORMED
from kontobook.operators.categorize import Rule
from kontobook.operators.deliveries import is_statement_name
from kontobook.operators.ledger import malformed_lines, rows_of
from kontobook.schema import EXPENSE, INCOME, TOTAL


def restated_reports(lines: DataFrame, files: DataFrame, rules: DataFrame | list[Rule]) -> DataFrame:
    """Account-months whose income or expenses today differ from those of the report when it was issued.

    A month's report is issued on the first day of the second month after it, at
    midnight UTC, from the deliveries received before. A delivery counts from its
    arrival until the next one of its name; an account with a malformed date in
    a delivery that counts has no figures, which are null then. Each delivery's
    sums per month are made once and serve both dates.
    """
    order = Window.partitionBy("account_id", "file_name").orderBy("received_at", "file_id")
    spans = files.where(is_statement_name("file_name")).select(
        "file_id", "account_id", F.col("received_at").alias("comes"), F.lead("received_at").over(order).alias("goes")
    )
    deliveries = spans.select("file_id", "account_id")
    issued = F.add_months("year_month", 2).cast("timestamp")

    def amount_of(kind: str) -> Column:
        return F.sum(F.when(F.col("type") == kind, F.col("amount_value")).otherwise(0))

    def counts(at: Column | None) -> Column:
        """Whether a delivery counts at a time, or today."""
        if at is None:
            return F.col("goes").isNull()
        return (F.col("comes") < at) & (F.col("goes").isNull() | (F.col("goes") >= at))

    sums = (
        rows_of(lines, deliveries, rules)
        .where(F.col("year_month").isNotNull())
        .groupBy("file_id", "year_month")
        .agg(amount_of(INCOME).alias("income"), amount_of(EXPENSE).alias("expenses"))
    )
    figures = sums.join(spans, "file_id").groupBy("account_id", "year_month").agg(
        *[
            F.abs(F.sum(F.when(counts(at), F.col(value)))).cast(TOTAL).alias(f"{name}_{value}")
            for name, at in (("first", issued), ("final", None))
            for value in ("income", "expenses")
        ]
    )
    bad = rows_of(malformed_lines(lines), deliveries, None).where(F.col("date_status") == DATE_MALFORMED)
    bad_spans = spans.join(bad.select("file_id").distinct(), "file_id", "left_semi").drop("file_id")
    rejected = figures.select("account_id", "year_month").join(bad_spans, "account_id").groupBy("account_id", "year_month").agg(
        F.bool_or(counts(issued)).alias("first_out"), F.bool_or(counts(None)).alias("final_out")
    )
    values = [f"{name}_{value}" for name in ("first", "final") for value in ("income", "expenses")]
    shown = figures.join(rejected, ["account_id", "year_month"], "left").select(
        "account_id",
        "year_month",
        *[F.when(~F.coalesce(F.col(f"{v.split('_')[0]}_out"), F.lit(False)), F.col(v)).alias(v) for v in values],
    )
    same = F.col("first_income").eqNullSafe(F.col("final_income"))
    return shown.where(~(same & F.col("first_expenses").eqNullSafe(F.col("final_expenses"))))
