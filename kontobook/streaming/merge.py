"""Keep a month-partitioned ledger equal to the files that count, while files arrive in any order.

Every batch of files is merged into the stored months (see MonthStore):

1. The batch's rows are typed and categorised once.
2. The files of the accounts it touches are compared with how they stood before:
   a file counts if no later one of its name has arrived, and its rows are held
   back while any file of its account that counts has a malformed date.
3. Only months in which rows come, go or change sides are written anew, without
   replaced rows, and all of them change at once.
4. The monthly summary of the account-months concerned is compared with the one
   published before, and what differs is published.

A batch that stops anywhere can be repeated: it finds the same files and ends in
the same ledger.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kontobook.functions.values import DATE_MALFORMED
from kontobook.operators.categorize import Rule, usable_rules
from kontobook.operators.deliveries import is_statement_name, lines_of
from kontobook.operators.ledger import ledger_columns, rows_of, typed_rows
from kontobook.operators.summaries import monthly_summary
from kontobook.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from kontobook.session import cut_lineage
from kontobook.sources import arrivals
from kontobook.sources.month_store import MonthStore, partitions_of
from kontobook.sources.statement_csv import FILES_PER_TASK, parse_statement_files
from kontobook.streaming.ingest import DELIVERY_SCHEMA

_FILE = "file_id long, account_id long, file_name string, received_at timestamp"
STATE = {
    "files": f"{_FILE}, malformed_rows long, first_bad_text string, months array<struct<year_month: date>>",
    "summary": "account_id long, year_month date, income decimal(38,2), expenses decimal(38,2), "
    "net_savings decimal(38,2), savings_rate double, gone boolean",
}
SUMMARY = ["account_id", "year_month", "income", "expenses", "net_savings", "savings_rate"]
STORED = T.StructType([*LEDGER_SCHEMA.fields, T.StructField("file_name", T.StringType())])

INCOMING = T.StructType([*STORED.fields, *(T.StructField(c, T.StringType()) for c in ("date_status", "booking_date"))])


class MergedLedger:
    """The ledger below ``path`` with the list of files it was made from."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self.months = MonthStore(spark, f"{self.path}/ledger", STORED)

    def _state(self, table: str, before: int | None = None) -> DataFrame:
        """What batches wrote to a table, those before one batch or all."""
        try:
            rows = self.spark.read.schema(f"{STATE[table]}, batch int").parquet(f"{self.path}/{table}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = self.spark.createDataFrame([], f"{STATE[table]}, batch int")
        return rows if before is None else rows.where(F.col("batch") < before)

    def merge(self, files: DataFrame, rows: DataFrame, batch: int) -> None:
        """Adds a batch of files (file_id, account_id, file_name, received_at) and their typed rows.

        Rows without a ``file_name`` get it from ``files``.
        """
        self.months.drop_replaced()
        incoming = f"{self.path}/incoming"
        if "file_name" not in rows.columns:
            rows = rows.join(files.select("file_id", "file_name").distinct(), "file_id")
        typed = ledger_columns(rows, ("file_name", "date_status", "booking_date"))
        typed.write.mode("overwrite").parquet(incoming)
        rows = self.spark.read.schema(INCOMING).parquet(incoming)
        malformed = F.col("date_status") == DATE_MALFORMED
        found = rows.groupBy("file_id").agg(
            F.count_if(malformed).alias("malformed_rows"),
            F.min(F.when(malformed, F.col("booking_date"))).alias("first_bad_text"),
            F.collect_set(F.struct("year_month")).alias("months"),
        )
        files.join(found, "file_id", "left").select(
            "file_id", "account_id", "file_name", "received_at", "malformed_rows", "first_bad_text", "months"
        ).write.mode("overwrite").parquet(f"{self.path}/files/batch={batch}")

        accounts = self._state("files").where(F.col("batch") == batch).select("account_id").distinct()
        known = self._state("files", batch + 1).join(accounts, "account_id", "left_semi")
        before = standing(known.where(F.col("batch") < batch)).withColumnRenamed("held", "was_held")
        after = standing(known).select("file_id", "held", F.col("account_id").alias("_account"), F.col("months").alias("_months"))
        moves = cut_lineage(
            before.join(after, "file_id", "full")
            .where(~F.col("held").eqNullSafe(F.col("was_held")))
            .select(
                "file_id", "was_held", "held", F.coalesce("account_id", "_account").alias("account_id"),
                F.coalesce("months", "_months").alias("months"),
            )
        )
        sides = F.filter(F.array("was_held", "held"), lambda h: h.isNotNull())
        partitions = partitions_of(moves.select("months", F.explode(sides).alias("held")).select("held", F.inline("months")))

        stored = self.months.read(partitions)
        # Files that move are few beside stored rows: they go to every task, and rows stay where they are.
        arriving, moving, all_moves = (
            F.broadcast(moves.where(those).select("file_id", "held"))
            for those in ("was_held is null and held is not null", "was_held is not null and held is not null", "true")
        )
        new = rows.join(arriving, "file_id")
        moved = stored.drop("held").join(moving, "file_id")
        kept = stored.join(all_moves, "file_id", "left_anti")
        columns = [*STORED.names, "held"]
        self.months.replace(partitions, kept.select(*columns).union(moved.select(*columns)).union(new.select(*columns)))
        self._publish(moves, [p for p in partitions if p[0] == 0], batch)

    def _publish(self, moves: DataFrame, partitions: list, batch: int) -> None:
        """Writes the figures of account-months that differ from those published before."""
        concerned = moves.select("account_id", F.inline("months")).where("year_month is not null").distinct()
        keys = ["account_id", "year_month"]
        own = self.months.read(partitions).drop("held").join(concerned, keys, "left_semi")
        now = monthly_summary(own).withColumn("now", F.struct(*SUMMARY[2:])).select(*keys, "now")
        old = published(self._state("summary", batch)).withColumn("old", F.struct(*SUMMARY[2:])).select(*keys, "old")
        changed = concerned.join(now, keys, "left").join(old, keys, "left").where(~F.col("now").eqNullSafe(F.col("old")))
        changed.select(*keys, "now.*", F.col("now").isNull().alias("gone")).write.mode("overwrite").parquet(
            f"{self.path}/summary/batch={batch}"
        )

    def rows(self) -> DataFrame:
        """The ledger, with each row's ``file_name``."""
        return self.months.read().where(F.col("held") == 0).drop("held")

    def summary(self) -> DataFrame:
        """The monthly summary as published."""
        return published(self._state("summary"))

    def changes(self, batch: int) -> DataFrame:
        """What a batch published: new figures of account-months, or that they are ``gone``."""
        return self._state("summary").where(F.col("batch") == batch).drop("batch")

    def rejected_accounts(self) -> DataFrame:
        """Accounts left out because files that count hold malformed dates."""
        bad = standing(self._state("files")).where((F.col("held") == 1) & (F.col("malformed_rows") > 0))
        return bad.groupBy("account_id").agg(
            F.sum("malformed_rows").alias("malformed_rows"),
            F.count(F.lit(1)).alias("bad_files"),
            F.min("first_bad_text").alias("first_bad_text"),
        )


def standing(files: DataFrame) -> DataFrame:
    """The latest file of every name, and whether its account is held back (1) or not (0)."""
    latest = files.groupBy("account_id", "file_name").agg(
        F.max_by(F.struct("file_id", "malformed_rows", "first_bad_text", "months"), F.struct("received_at", "file_id")).alias("f")
    )
    current = latest.select("account_id", "file_name", "f.*")
    bad = current.where(F.col("malformed_rows") > 0).select("account_id").distinct().withColumn("held", F.lit(1))
    return current.join(bad, "account_id", "left").withColumn("held", F.coalesce("held", F.lit(0)))


def published(updates: DataFrame) -> DataFrame:
    """The latest figures of every account-month that isn't gone."""
    latest = updates.groupBy("account_id", "year_month").agg(F.max_by(F.struct(*SUMMARY[2:], "gone"), "batch").alias("s"))
    return latest.where(~F.col("s.gone")).select("account_id", "year_month", *[f"s.{c}" for c in SUMMARY[2:]])


def start_merging(
    spark: SparkSession,
    deliveries_dir: str,
    lines: DataFrame,
    rules: DataFrame | list[Rule],
    ledger_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Merges the deliveries whose records have landed as Parquet in ``deliveries_dir``, then stops.

    ``lines`` are all statement rows. Started again with the same folders, it
    goes on after the last batch that ended.
    """
    ledger = MergedLedger(spark, ledger_dir)
    usable = rules if isinstance(rules, list) else usable_rules(rules)

    def process(deliveries: DataFrame, batch: int) -> None:
        files = deliveries.where(is_statement_name("file_name")).select("file_id", "account_id", "file_name", "received_at")
        ledger.merge(files, rows_of(lines_of(lines, files), files.select("file_id", "account_id"), usable), batch)

    stream = spark.readStream.schema(DELIVERY_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(deliveries_dir)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True).start()


def merged_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The ledger's rows in their usual columns."""
    return MergedLedger(spark, ledger_dir).rows().select(*LEDGER_COLUMNS)


def start_merging_folders(
    spark: SparkSession, root: str, rules: DataFrame | list[Rule], ledger_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Merges the CSV files that have arrived in the folders ``root/<account_id>`` since the last run, then stops.

    Only these files are read. A file that takes another's name takes its place.
    """
    ledger = MergedLedger(spark, ledger_dir)
    usable = rules if isinstance(rules, list) else usable_rules(rules)
    arrivals.register(spark)

    def process(arrived: DataFrame, batch: int) -> None:
        files = cut_lineage(
            arrived.where(is_statement_name("file_name")).select(
                F.xxhash64("account_id", "file_name", "changed_ns").alias("file_id"),
                "account_id",
                "file_name",
                F.timestamp_micros(F.expr("changed_ns div 1000")).alias("received_at"),
            )
        )
        tasks = max(spark.sparkContext.defaultParallelism, -(-files.count() // FILES_PER_TASK))
        lines = parse_statement_files(root, files.repartition(tasks, "file_id"))
        ledger.merge(files, typed_rows(lines, usable, ("account_id", "file_name")), batch)

    stream = spark.readStream.format("statement_arrivals").load(root)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True).start()


def merged_folders(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The ledger's rows, known by account, file name and position in the file."""
    columns = [c for c in LEDGER_COLUMNS if c not in ("account_id", "file_id", "line_no")]
    rows = MergedLedger(spark, ledger_dir).rows()
    return rows.select("account_id", "file_name", F.col("line_no").alias("row_no"), *columns)
