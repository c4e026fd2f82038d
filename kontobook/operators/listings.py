"""Transaction lists, drill-downs, search and ranked listings.

Top lists rank inside each account-month with ``row_number`` and a filter on
the rank; Spark plans this as a partial group limit before the shuffle, so at
most ``k`` rows per group and map task move, however large an account is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontobook.schema import CASH_WITHDRAWAL, SAVINGS_TRANSFERS, TOTAL, UNCATEGORIZED
from kontobook.session import cut_lineage

_TOP_COLUMNS = ["date", "partner_name", "amount", "category", "booking_details"]
_TIE_BREAK = ["date", "partner_name", "category", "booking_details"]


def _top_k(rows: DataFrame, first_key: Column, k: int) -> DataFrame:
    ties = [F.col(c).asc_nulls_last() for c in _TIE_BREAK]
    order = Window.partitionBy("account_id", "year_month").orderBy(first_key, *ties)
    return (
        rows.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("account_id", "year_month", F.col("rank").cast("int").alias("rank"), *_TOP_COLUMNS)
    )


def top_income(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest positive amounts per account-month, savings transfers excluded.

    Filters on sign and category, not type, so adjustments can appear.
    """
    rows = ledger.where(
        F.col("year_month").isNotNull()
        & (F.col("amount") > 0)
        & (F.col("category") != SAVINGS_TRANSFERS)
    )
    return _top_k(rows, F.col("amount").desc(), k)


def top_expenses(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most negative amounts per account-month, savings transfers and cash excluded."""
    rows = ledger.where(
        F.col("year_month").isNotNull()
        & (F.col("amount") < 0)
        & ~F.col("category").isin(SAVINGS_TRANSFERS, CASH_WITHDRAWAL)
    )
    return _top_k(rows, F.col("amount").asc(), k)


def category_transactions(ledger: DataFrame, category: str = "Food") -> DataFrame:
    """Dated rows of one category, of any type, for a drill-down (list by date ascending)."""
    return ledger.where(
        (F.col("category") == category) & F.col("year_month").isNotNull()
    ).select(
        "account_id", "file_id", "line_no", "year_month", "date", "partner_name", "amount",
        "booking_details",
    )


def cash_withdrawals(ledger: DataFrame) -> DataFrame:
    """Dated cash withdrawal rows of either sign (list by date ascending)."""
    return category_transactions(ledger, CASH_WITHDRAWAL).select(
        "account_id", "file_id", "line_no", "year_month", "date", "amount", "booking_details"
    )


def uncategorized_transactions(ledger: DataFrame) -> DataFrame:
    """Dated rows no rule matched, for review (list by date descending)."""
    return category_transactions(ledger, UNCATEGORIZED)


def _count_and_total(df: DataFrame, keys: list[str], rows: Column | int = 1) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum(F.lit(rows)).cast("bigint").alias("n"), F.sum("amount").cast(TOTAL).alias("total")
    )


def cash_summary(ledger: DataFrame, rows: Column | int = 1) -> DataFrame:
    """Number and signed total of cash withdrawals per account-month.

    ``rows`` is the number of transactions that a row stands for, if ``ledger`` holds sums.
    """
    cash = ledger.where((F.col("category") == CASH_WITHDRAWAL) & F.col("year_month").isNotNull())
    return _count_and_total(cash, ["account_id", "year_month"], rows)


def category_summary(ledger: DataFrame, rows: Column | int = 1) -> DataFrame:
    """Number and signed total per account, month and category (refunds netted).

    ``rows`` is the number of transactions that a row stands for, if ``ledger`` holds sums.
    """
    return _count_and_total(
        ledger.where(F.col("year_month").isNotNull()), ["account_id", "year_month", "category"], rows
    )


def search_transactions(ledger: DataFrame, q: str = "markt") -> DataFrame:
    """Rows whose partner name or details contain ``q``, ignoring case, as a literal.

    Over all months and types, null dates included; an empty ``q`` finds nothing.
    """
    cols = ["account_id", "file_id", "line_no", "date", "partner_name", "amount", "category",
            "booking_details"]
    if q == "":
        return ledger.where(F.lit(False)).select(*cols)
    needle = F.lit(q.lower())
    hit = (F.instr(F.lower(F.coalesce(F.col("partner_name"), F.lit(""))), needle) > 0) | (
        F.instr(F.lower(F.coalesce(F.col("booking_details"), F.lit(""))), needle) > 0
    )
    return ledger.where(hit).select(*cols)


def search_summary(ledger: DataFrame, q: str = "markt") -> DataFrame:
    """Number and signed total of search matches per account."""
    return _count_and_total(search_transactions(ledger, q), ["account_id"])


def ledger_newest_first(ledger: DataFrame) -> DataFrame:
    """Position of every row in its account's listing: date descending, null dates last,
    then file_id and line_no.

    A plain row_number over an account would put a whole account in one task.
    Instead positions are built from offsets: rows per (account, date) give
    each date's offset inside the account, rows per (account, date, file)
    each file's offset inside the date, and only the rows of one file on one
    date are numbered one by one. The four narrow columns are checkpointed
    first, so the rows and their offsets come from one computation of the
    ledger.
    """
    rows = cut_lineage(ledger.select("account_id", "file_id", "line_no", "date"))
    per_file = rows.groupBy("account_id", "date", "file_id").agg(F.count(F.lit(1)).alias("n_file"))
    per_date = per_file.groupBy("account_id", "date").agg(F.sum("n_file").alias("n_date"))
    before = Window.unboundedPreceding
    date_order = (
        Window.partitionBy("account_id").orderBy(F.col("date").desc_nulls_last()).rowsBetween(before, -1)
    )
    date_offsets = per_date.select(
        F.col("account_id").alias("d_account"),
        F.col("date").alias("d_date"),
        F.coalesce(F.sum("n_date").over(date_order), F.lit(0)).alias("date_offset"),
    )
    file_order = Window.partitionBy("account_id", "date").orderBy("file_id").rowsBetween(before, -1)
    file_offsets = per_file.select(
        F.col("account_id").alias("f_account"),
        F.col("date").alias("f_date"),
        F.col("file_id").alias("f_file"),
        F.coalesce(F.sum("n_file").over(file_order), F.lit(0)).alias("file_offset"),
    )
    offsets = file_offsets.join(
        date_offsets,
        (F.col("f_account") == F.col("d_account")) & F.col("f_date").eqNullSafe(F.col("d_date")),
    ).select(
        "f_account", "f_date", "f_file", (F.col("date_offset") + F.col("file_offset")).alias("offset")
    )
    joined = rows.join(
        offsets,
        (F.col("account_id") == F.col("f_account"))
        & (F.col("file_id") == F.col("f_file"))
        & F.col("date").eqNullSafe(F.col("f_date")),
    ).select("account_id", "file_id", "line_no", "date", "offset")
    within = Window.partitionBy("account_id", "date", "file_id").orderBy("line_no")
    return joined.select(
        "account_id",
        (F.col("offset") + F.row_number().over(within)).cast("bigint").alias("position"),
        "file_id",
        "line_no",
        "date",
    )
