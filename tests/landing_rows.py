"""Build small landing tables in memory for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kontobook.schema import RAW_LINE_SCHEMA, RULE_SCHEMA, STANDARD_HEADERS

FILE_SCHEMA = T.StructType(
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

BUDGET_SCHEMA = T.StructType(
    [T.StructField("category", T.StringType()), T.StructField("monthly_limit", T.DecimalType(18, 2))]
)


def lines_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (file_id, line_no, booking_date, partner_name, amount, currency, booking_details)."""
    full = [tuple(r) + (None,) * (9 - len(r)) for r in rows]
    return spark.createDataFrame(full, RAW_LINE_SCHEMA)


def files_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (file_id, account_id, file_name[, received_at, period_start, period_end])."""
    out = []
    for r in rows:
        file_id, account_id, name = r[:3]
        received = r[3] if len(r) > 3 else dt.datetime(2025, 5, 1, 12, 0)
        start = r[4] if len(r) > 4 else dt.date(2024, 11, 1)
        end = r[5] if len(r) > 5 else dt.date(2025, 4, 30)
        out.append((file_id, account_id, name, "utf-8", list(STANDARD_HEADERS), received, start, end))
    return spark.createDataFrame(out, FILE_SCHEMA)


def rules_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (priority, category, subcategory, keyword)."""
    return spark.createDataFrame(rows, RULE_SCHEMA)


def budgets_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        [(c, Decimal(str(v)) if v is not None else None) for c, v in rows], BUDGET_SCHEMA
    )
