"""The landing store: Parquet tables written by the system that receives statements.

``statement_files`` holds one row per delivered file, ``statement_lines`` one row
per CSV data row as text, and the configuration tables hold keyword rules,
monthly budgets, reviewer labels and account master data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Landing:
    """Lazy readers for the landing tables below one folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def lines(self) -> DataFrame:
        return self.table("statement_lines")

    def files(self) -> DataFrame:
        return self.table("statement_files")

    def balances(self) -> DataFrame:
        return self.table("statement_balances")

    def accounts(self) -> DataFrame:
        return self.table("accounts")

    def rules(self) -> DataFrame:
        return self.table("category_rules").select(
            F.col("priority").cast("bigint"), "category", "subcategory", "keyword"
        )

    def budgets(self) -> DataFrame:
        return self.table("budget_limits").select("category", "monthly_limit")

    def reviews(self) -> DataFrame:
        return self.table("category_reviews")
