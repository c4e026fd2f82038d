"""Shared steps of the jobs: the ledger from a landing folder and where outputs go."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from kontobook.operators.deliveries import current_deliveries
from kontobook.operators.ledger import (
    build_ledger_parts,
    current_rows,
    ledger_columns,
    malformed_lines,
    rejected_accounts,
    rows_of,
)
from kontobook.session import checkpoint_root
from kontobook.sources.landing import Landing
from kontobook.sources.ledger_store import read_ledger, write_partitioned_by_month, write_table


def landing(spark: SparkSession, source_dir: str) -> Landing:
    return Landing(spark, source_dir)


def ledger_of(spark: SparkSession, source_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ledger built lazily from the landing tables in ``source_dir``."""
    src = landing(spark, source_dir)
    return build_ledger_parts(src.lines(), src.files(), src.rules(), keep)[0]


def write_ledger(spark: SparkSession, source_dir: str, folder: str) -> DataFrame:
    """Stores the ledger by month as ``ledger``, and the accounts it leaves out as ``rejected_accounts``, below ``folder``.

    A rerun replaces both. Returns the stored ledger.
    """
    src, folder = landing(spark, source_dir), folder.rstrip("/")
    bad = rejected_accounts(current_rows(malformed_lines(src.lines()), src.files()))
    write_table(bad, f"{folder}/rejected_accounts")
    rejected = spark.read.schema(bad.schema).parquet(f"{folder}/rejected_accounts")
    accepted = current_deliveries(src.files()).select("file_id", "account_id").join(rejected, "account_id", "left_anti")
    write_partitioned_by_month(ledger_columns(rows_of(src.lines(), accepted, src.rules())), f"{folder}/ledger")
    return read_ledger(spark, f"{folder}/ledger")


def store_path(spark: SparkSession, source_dir: str, table: str) -> str:
    """Stable location of a stored table for one landing folder, below the checkpoint root.

    The same landing folder always maps to the same path, so a rerun replaces
    the earlier output instead of adding to it.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/kontobook-{tag}/{table}"
