"""Budget alerts raised as deliveries arrive.

Extends the ingestion stream. Each micro-batch also stores, per delivery, its
expense sums per month and category. A delivery adds its sums to the account's
spending when it arrives and takes them back when the next one of its name
replaces it, so running sums over these changes give the spending after every
delivery. The first time it exceeds the budget while no current delivery of the
account holds a malformed date, an alert carries that delivery's received_at.
Alerts are written per batch and replaced if the batch re-runs, so a restart
never raises one twice.

The result keeps the triples still over budget at the end, with their first
alert time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kontobook.operators.categorize import Rule, usable_rules
from kontobook.operators.spend import budget_variance
from kontobook.schema import EXPENSE, MONEY, TOTAL
from kontobook.streaming.ingest import DELIVERY_SCHEMA, LedgerIngest, read_ingested_ledger, read_state


class BudgetAlerts(LedgerIngest):
    def __init__(self, lines: DataFrame, rules: list[Rule], budgets: DataFrame, state_dir: str):
        super().__init__(lines, rules, state_dir)
        self.budgets = budgets.select(
            "category", F.col("monthly_limit").cast(MONEY).alias("budget")
        ).where(F.col("budget") > 0)

    def process(self, deliveries: DataFrame, batch_id: int) -> None:
        super().process(deliveries, batch_id)
        spark = deliveries.sparkSession
        rows = self._read_upto(spark, "rows", batch_id).where(F.col("batch") == batch_id)
        sums = (
            rows.where((F.col("type") == EXPENSE) & F.col("year_month").isNotNull())
            .groupBy("file_id", "year_month", "category")
            .agg(F.sum("amount").cast(TOTAL).alias("expense_sum"))
        )
        sums.write.mode("overwrite").parquet(self._path("delivery_spend", batch_id))

        touched = self._read_upto(spark, "touched", batch_id).where(F.col("batch") == batch_id).select("account_id")
        log = self._read_upto(spark, "deliveries", batch_id).join(touched, "account_id", "left_semi")
        first = first_alerts(log, self._read_upto(spark, "delivery_spend", batch_id), self.budgets)
        if batch_id > 0:
            earlier = self._read_upto(spark, "alerts", batch_id - 1).drop("batch")
            first = first.join(earlier, ["account_id", "year_month", "category"], "left_anti")
        first.write.mode("overwrite").parquet(self._path("alerts", batch_id))


def first_alerts(log: DataFrame, spend: DataFrame, budgets: DataFrame) -> DataFrame:
    """When each account first exceeded a month's budget of a category (account_id, year_month, category, alerted_at).

    ``log`` has all deliveries of the accounts, ``spend`` each delivery's
    expense_sum per month and category, ``budgets`` the positive budgets.
    """
    arrived = F.struct("received_at", "file_id")
    replaced = F.lead(arrived).over(Window.partitionBy("account_id", "file_name").orderBy(arrived))
    changes = (
        log.select("account_id", "file_id", "malformed_rows", arrived.alias("comes"), replaced.alias("goes"))
        .select(
            "account_id",
            "file_id",
            "malformed_rows",
            F.inline(
                F.array(
                    F.struct(F.col("comes").alias("at"), F.lit(1).alias("sign")),
                    F.struct(F.col("goes").alias("at"), F.lit(-1).alias("sign")),
                )
            ),
        )
        .where(F.col("at").isNotNull())
    )

    # From when to when an account is left out because of malformed dates.
    own = Window.partitionBy("account_id").orderBy("at")
    bad = changes.where(F.col("malformed_rows") > 0).groupBy("account_id", "at").agg(
        F.sum(F.col("sign") * F.col("malformed_rows")).alias("change")
    )
    left_out = (
        bad.select("account_id", "at", (F.sum("change").over(own) > 0).alias("out"))
        .withColumn("was", F.coalesce(F.lag("out").over(own), F.lit(False)))
        .where(F.col("out") != F.col("was"))
        .select("account_id", "out", F.col("at").alias("begins"), F.lead("at").over(own).alias("ends"))
        .where("out")
        .drop("out")
    )

    triple = ["account_id", "year_month", "category"]
    running = Window.partitionBy(*triple).orderBy("at")
    over = (
        changes.join(spend.select("file_id", "year_month", "category", "expense_sum"), "file_id")
        .groupBy(*triple, "at")
        .agg(F.sum(F.col("sign") * F.col("expense_sum")).alias("change"))
        .select(*triple, "at", F.abs(F.sum("change").over(running)).alias("spent"), F.lead("at").over(running).alias("next"))
        .join(budgets, "category")
        .where(F.col("spent") > F.col("budget"))
    )
    inside = (over.account_id == left_out.account_id) & (over["at"] >= left_out.begins)
    inside &= left_out.ends.isNull() | (over["at"] < left_out.ends)
    alert = F.when(F.col("begins").isNull(), F.col("at")).when(
        F.col("next").isNull() | (F.col("ends") < F.col("next")), F.col("ends")
    )
    return (
        over.join(left_out, inside, "left")
        .select(*[over[c] for c in triple], alert.alias("alert"))
        .where(F.col("alert").isNotNull())
        .groupBy(*triple)
        .agg(F.min("alert")["received_at"].alias("alerted_at"))
    )


def start_budget_alerts(
    spark: SparkSession,
    deliveries_dir: str,
    lines: DataFrame,
    rules: DataFrame,
    budgets: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Start the ingestion stream with budget alerts; processes what has landed, then stops."""
    handler = BudgetAlerts(lines, usable_rules(rules), budgets, state_dir)
    stream = (
        spark.readStream.schema(DELIVERY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(deliveries_dir)
    )
    return (
        stream.writeStream.foreachBatch(handler.process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_budget_alerts(spark: SparkSession, state_dir: str, budgets: DataFrame) -> DataFrame:
    """Triples over budget in the final ledger, with their first alert time, spent and budget."""
    ledger = read_ingested_ledger(spark, state_dir)
    final = budget_variance(ledger, budgets).where(F.col("over_budget"))
    alerts = (
        read_state(spark, state_dir, "alerts")
        .groupBy("account_id", "year_month", "category")
        .agg(F.min("alerted_at").alias("alerted_at"))
    )
    return final.join(alerts, ["account_id", "year_month", "category"], "left").select(
        "account_id", "year_month", "category", "alerted_at", "spent", "budget"
    )
