"""Incremental ingestion: keep the stored ledger current as deliveries arrive.

Deliveries (statement_files records) arrive as a Structured Streaming file
source; each micro-batch is handled by ``foreachBatch``:

1. The batch's '.csv' deliveries are typed and categorised from their
   statement rows and appended to the row store, partitioned by year_month.
   A delivery's rows never change, so each is written once.
2. Its delivery records, with their count of malformed dates, are added to
   the delivery log.
3. The live set is recomputed from the delivery log: the latest delivery of
   each (account, file name), minus accounts whose live deliveries hold a
   malformed date. A replacing delivery thus removes the rows of the one it
   replaces, and an account comes back once its last malformed date is
   replaced.
4. The monthly summary of every account the batch touched is recomputed and
   written as that batch's update.

Every write goes to a folder named by the batch id and replaces it, so a
batch that is re-run after a failure overwrites its own output instead of
adding to it; the stream checkpoint records which batches are committed. No
watermark is used: a late delivery for an old month still counts.

The stored ledger is the row store restricted to live deliveries
(read_ingested_ledger); the maintained summary is each account's latest
update (read_live_summary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kontobook.operators.categorize import Rule, usable_rules
from kontobook.operators.deliveries import is_statement_name, lines_of
from kontobook.operators.ledger import ledger_columns, rows_of
from kontobook.operators.summaries import monthly_summary
from kontobook.schema import LEDGER_COLUMNS, LEDGER_SCHEMA

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("encoding", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("period_end", T.DateType()),
    ]
)


#: Schemas of the stored tables, which may hold no rows at first. Their batch folders add ``batch``.
STATE_SCHEMAS = {
    "rows": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LEDGER_SCHEMA.fields),
    "deliveries": "file_id long, account_id long, file_name string, received_at timestamp, malformed_rows long",
    "live": "file_id long, account_id long",
    "touched": "account_id long",
    "summary": "account_id long, year_month date, income decimal(38,2), expenses decimal(38,2), "
    "net_savings decimal(38,2), savings_rate double",
    "delivery_spend": "file_id long, year_month date, category string, expense_sum decimal(38,2)",
    "alerts": "account_id long, year_month date, category string, alerted_at timestamp",
}


def read_state(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    return spark.read.schema(f"{STATE_SCHEMAS[table]}, batch int").parquet(f"{state_dir.rstrip('/')}/{table}")


def _live(delivery_log: DataFrame) -> DataFrame:
    """(file_id, account_id) of live deliveries: latest per name, accounts without malformed dates."""
    latest = delivery_log.groupBy("account_id", "file_name").agg(
        F.max(F.struct("received_at", "file_id", "malformed_rows")).alias("d")
    )
    current = latest.select(
        "account_id", F.col("d.file_id").alias("file_id"), F.col("d.malformed_rows").alias("bad")
    )
    clean = current.groupBy("account_id").agg(F.sum("bad").alias("bad")).where(F.col("bad") == 0)
    return current.join(clean.select("account_id"), "account_id", "left_semi").select(
        "file_id", "account_id"
    )


class LedgerIngest:
    """The foreachBatch handler and the readers of its stored state."""

    def __init__(self, lines: DataFrame, rules: list[Rule], state_dir: str):
        self.lines = lines
        self.rules = rules
        self.state = state_dir.rstrip("/")

    def _path(self, table: str, batch_id: int) -> str:
        return f"{self.state}/{table}/batch={batch_id}"

    def process(self, deliveries: DataFrame, batch_id: int) -> None:
        spark = deliveries.sparkSession
        batch = deliveries.where(is_statement_name("file_name")).select(
            "file_id", "account_id", "file_name", "received_at"
        )
        rows = rows_of(lines_of(self.lines, batch), batch.select("file_id", "account_id"), self.rules)
        rows_path = self._path("rows", batch_id)
        ledger_columns(rows).write.mode("overwrite").partitionBy("year_month").parquet(rows_path)

        bad = rows.groupBy("file_id").agg(
            F.count_if(F.col("date_status") == "malformed").alias("malformed_rows")
        )
        log = batch.join(bad, "file_id", "left").select(
            "file_id", "account_id", "file_name", "received_at",
            F.coalesce(F.col("malformed_rows"), F.lit(0)).cast("bigint").alias("malformed_rows"),
        )
        log.write.mode("overwrite").parquet(self._path("deliveries", batch_id))

        history = self._read_upto(spark, "deliveries", batch_id)
        _live(history).write.mode("overwrite").parquet(self._path("live", batch_id))

        touched = batch.select("account_id").distinct()
        touched.write.mode("overwrite").parquet(self._path("touched", batch_id))
        ledger = self.ledger_at(spark, batch_id).join(touched, "account_id", "left_semi")
        monthly_summary(ledger).write.mode("overwrite").parquet(self._path("summary", batch_id))

    def _read_upto(self, spark: SparkSession, table: str, batch_id: int) -> DataFrame:
        """All batches of a stored table up to ``batch_id`` (pruned on the batch folder)."""
        return read_state(spark, self.state, table).where(F.col("batch") <= batch_id)

    def last_batch(self, spark: SparkSession) -> int | None:
        """Id of the last batch whose live set was written."""
        return read_state(spark, self.state, "deliveries").agg(F.max("batch")).first()[0]

    def ledger_at(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The ledger after ``batch_id``: stored rows of deliveries live at that batch."""
        live = read_state(spark, self.state, "live").where(F.col("batch") == batch_id).select("file_id")
        rows = self._read_upto(spark, "rows", batch_id)
        return rows.join(live, "file_id", "left_semi").select(*LEDGER_COLUMNS)


def start_ingest(
    spark: SparkSession,
    deliveries_dir: str,
    lines: DataFrame,
    rules: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion stream over delivery records landing as Parquet in ``deliveries_dir``.

    With ``available_now`` it processes what has landed and stops; restarted
    with the same ``checkpoint_dir`` it resumes after the last committed batch.
    """
    handler = LedgerIngest(lines, usable_rules(rules), state_dir)
    stream = (
        spark.readStream.schema(DELIVERY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(deliveries_dir)
    )
    writer = stream.writeStream.foreachBatch(handler.process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored ledger as of the last batch."""
    handler = LedgerIngest(None, [], state_dir)
    last = handler.last_batch(spark)
    return handler.ledger_at(spark, -1 if last is None else last)


def read_live_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained monthly summary: each account's rows from the last batch that touched it."""
    latest = (
        read_state(spark, state_dir, "touched").groupBy("account_id").agg(F.max("batch").alias("batch"))
    )
    summaries = read_state(spark, state_dir, "summary")
    return summaries.join(latest, ["account_id", "batch"], "left_semi").select(
        "account_id", "year_month", "income", "expenses", "net_savings", "savings_rate"
    )
