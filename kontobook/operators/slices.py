"""Row slices of the ledger by month, type and period.

Filters on the stored ``year_month`` column reach the Parquet scan of a
month-partitioned ledger as partition filters, so a slice reads only its
months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontobook.operators.periods import recent_months


def month_slice(ledger: DataFrame, month: dt.date, offset: int = 0) -> DataFrame:
    """Rows of one calendar month; ``offset=-1`` gives the month before (across year ends)."""
    target = F.add_months(F.lit(month.replace(day=1)), offset)
    return ledger.where(F.col("year_month") == target)


def type_slice(ledger: DataFrame, *types: str) -> DataFrame:
    """Rows of the given transaction types ('income', 'expense', 'transfer')."""
    return ledger.where(F.col("type").isin(*types))


def ytd_slice(ledger: DataFrame, month: dt.date) -> DataFrame:
    """Rows from January of ``month``'s year through the end of ``month``."""
    first = dt.date(month.year, 1, 1)
    return ledger.where(F.col("year_month").between(F.lit(first), F.lit(month.replace(day=1))))


def recent_months_slice(ledger: DataFrame, n: int = 12) -> DataFrame:
    """Rows of each account's last ``n`` observed months (months with any row)."""
    recent = recent_months(ledger, n).select("account_id", "year_month")
    return ledger.join(recent, ["account_id", "year_month"], "left_semi")


def period_slice(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows whose ``year_month`` lies in a range of months, both ends included."""
    return df.where(F.col("year_month").between(F.lit(first.replace(day=1)), F.lit(last.replace(day=1))))
