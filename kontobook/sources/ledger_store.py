"""The stored ledger: a Parquet table partitioned by year_month.

Reports that run many times read the stored table instead of re-reading and
re-categorising statement rows; a filter on year_month prunes partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontobook.schema import LEDGER_SCHEMA


def write_partitioned_by_month(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``, one folder per year_month.

    Rows are gathered by month first, and months with very many rows are split
    over several tasks, so that every task writes few files of a good size.
    """
    (
        df.hint("rebalance", "year_month")
        .write.mode("overwrite")
        .partitionBy("year_month")
        .parquet(path)
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The stored ledger with its declared column order and types."""
    stored = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    return stored.select(*[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])


def write_table(df: DataFrame, path: str) -> None:
    """Replace the plain Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(path)
