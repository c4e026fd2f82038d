"""Ingestion and data-quality jobs over a landing folder.

Each job takes the session and the folder holding the landing tables and
returns a lazy DataFrame; jobs that own a stored table write it first and
return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontobook.operators import deliveries as dlv
from kontobook.operators import ledger as led
from kontobook.operators import rules as rls
from kontobook.operators.accounts import account_overview as overview_of
from kontobook.plans.common import landing, ledger_of, store_path, write_ledger
from kontobook.schema import LEDGER_COLUMNS
from kontobook.session import cut_lineage
from kontobook.sources.ledger_store import write_partitioned_by_month, write_table
from kontobook.sources.statement_csv import list_statement_files, read_statement_folders


def current_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery each account folder holds per '.csv' file name."""
    return dlv.current_deliveries(landing(spark, source_dir).files())


def file_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status, header problems, row count and lateness of every delivery."""
    src = landing(spark, source_dir)
    return dlv.file_inventory(src.files(), src.lines())


def missing_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months inside each account's delivered span that no read delivery covers."""
    return dlv.missing_statements(landing(spark, source_dir).files())


def replacement_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows changed, added or dropped by each re-delivered file."""
    src = landing(spark, source_dir)
    return dlv.replacement_changes(src.files(), src.lines())


def parse_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decimal amount of every statement row's amount text."""
    return led.parse_amounts(landing(spark, source_dir).lines())


def parse_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date, month and ok/missing/malformed status of every booking date text."""
    return led.parse_dates(landing(spark, source_dir).lines())


def categorize_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category and winning rule of every statement row."""
    src = landing(spark, source_dir)
    return led.categorize_lines(src.lines(), src.rules())


def rejected_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts left out of the ledger because a current row has a malformed date."""
    src = landing(spark, source_dir)
    return led.rejected_accounts(led.current_rows(led.malformed_lines(src.lines()), src.files()))


def validate_statement_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of current rows with a missing/malformed date or missing/junk amount.

    Writes the quarantine table next to the stored ledger and returns it.
    """
    src = landing(spark, source_dir)
    quarantine = led.validate_statement_lines(led.current_rows(led.suspicious_lines(src.lines()), src.files()))
    path = store_path(spark, source_dir, "quarantine")
    write_table(quarantine, path)
    return spark.read.parquet(path)


def validate_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unusable, malformed and shadowed keyword rules."""
    return rls.validate_rules(landing(spark, source_dir).rules())


def build_ledger(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the ledger, store it partitioned by month, store rejected accounts beside it.

    A rerun replaces both stored tables. Returns the stored ledger. Without
    ``output_dir`` each landing folder has a place of its own below the shared
    checkpoint folder; runs at the same time need different places.
    """
    return write_ledger(spark, source_dir, output_dir or store_path(spark, source_dir, "built"))


def ledger_from_folders(spark: SparkSession, root: str, rules: DataFrame, output_dir: str) -> DataFrame:
    """The ledger straight from account folders of CSV files, stored like build_ledger's.

    Rows are known by account, file name and position in the file. Files are
    parsed once; what was read is kept in the shared checkpoint folder while
    accounts with a malformed date are found.
    """
    files = cut_lineage(list_statement_files(spark, root))
    lines = cut_lineage(read_statement_folders(root, files).drop("headers", "account_id"))
    accounts = files.select("file_id", "account_id")
    rejected = led.rejected_accounts(led.rows_of(led.malformed_lines(lines), accounts, None))
    accepted = accounts.join(rejected, "account_id", "left_anti")
    ledger = led.ledger_columns(led.rows_of(lines, accepted, rules)).join(files.select("file_id", "file_name"), "file_id")
    columns = [c for c in LEDGER_COLUMNS if c not in ("account_id", "file_id", "line_no")]
    ledger = ledger.select("account_id", "file_name", F.col("line_no").alias("row_no"), *columns)
    path = f"{output_dir.rstrip('/')}/ledger"
    write_partitioned_by_month(ledger, path)
    write_table(rejected, f"{output_dir.rstrip('/')}/rejected_accounts")
    return spark.read.schema(ledger.schema).parquet(path).select(*ledger.columns)


def misread_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger rows whose amount was written with a decimal comma, with the amount that was meant."""
    src = landing(spark, source_dir)
    return led.misread_amounts(led.accepted_rows(led.decimal_comma_lines(src.lines()), src.lines(), src.files()))


def overlap_free_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger with each booking once, however many overlapping exports hold it."""
    return led.overlap_free(ledger_of(spark, source_dir))


def late_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read deliveries that landed more than a month after their period."""
    src = landing(spark, source_dir)
    ledger = ledger_of(spark, source_dir)
    rejected = led.rejected_account_ids(src.lines(), src.files())
    return dlv.late_deliveries(src.files(), ledger, rejected)


def account_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per account with activity span, counts and rejection."""
    src = landing(spark, source_dir)
    rejected = led.rejected_account_ids(src.lines(), src.files())
    return overview_of(src.accounts(), src.files(), ledger_of(spark, source_dir), rejected)
