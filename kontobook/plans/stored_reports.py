"""Reports for a range of months on the stored ledger, reading only the months they need."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontobook.operators import listings, spend, summaries
from kontobook.operators.slices import period_slice
from kontobook.plans.common import landing, store_path
from kontobook.plans.ingestion import build_ledger
from kontobook.plans.monthly_report import monthly_totals
from kontobook.session import cut_lineage
from kontobook.sources.ledger_store import write_table
from kontobook.sources.text_index import index_texts, indexed_search

#: Columns that tell a report's rows apart, with their value in reports that lack them.
KEYS = {"account_id": None, "year_month": None, "category": "", "subcategory": "", "rank": 0}


#: Lists of transactions that are delivered with the figures.
LISTS = {
    "cash_withdrawals": listings.cash_withdrawals,
    "category_transactions": listings.category_transactions,
    "uncategorized_transactions": listings.uncategorized_transactions,
}


def _months(ledger: DataFrame, first: dt.date | None, last: dt.date | None) -> tuple[dt.date, dt.date]:
    """The range's first and last month; by default the latest month and January of its year."""
    last = last or ledger.agg(F.max("year_month")).first()[0] or dt.date(1, 1, 31)
    first = first or last.replace(month=1)
    return first.replace(day=1), last.replace(day=1)


def write_range_lists(
    ledger: DataFrame, output_dir: str, first: dt.date | None = None, last: dt.date | None = None
) -> None:
    """Writes the range's lists of transactions, each to a table of its name below ``output_dir``.

    Only the range's months are read. A rerun replaces the tables.
    """
    chosen = period_slice(ledger, *_months(ledger, first, last))
    for name, rows in LISTS.items():
        write_table(rows(chosen), f"{output_dir.rstrip('/')}/{name}")


def range_reports(
    ledger: DataFrame, budgets: DataFrame, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """The figures of nine reports for the months from ``first`` to ``last``, one row per figure.

    By default ``last`` is the ledger's latest month and ``first`` January of
    its year. The ledger is read from January of the first month's year, or from
    the month before, whichever is earlier: year-to-date figures and comparisons
    need no more. An empty range, or a ledger without dated rows, gives no rows.
    """
    first, last = _months(ledger, first, last)
    before = (first - dt.timedelta(days=1)).replace(day=1) if first > dt.date(1, 1, 1) else first
    # One pass over the ledger makes the sums; only the top lists read its rows again.
    needed = cut_lineage(monthly_totals(period_slice(ledger, min(before, first.replace(month=1)), last)))
    sums, chosen = period_slice(needed, first, last), period_slice(ledger, first, last)
    reports = {
        "month_over_month": summaries.month_over_month(needed),
        "ytd_summary": summaries.ytd_summary(needed),
        "ytd_by_category": spend.ytd_by_category(needed),
        "budget_variance": spend.budget_variance(sums, budgets),
        "subcategory_spend": spend.subcategory_spend(sums),
        "category_summary": listings.category_summary(sums, F.col("n")),
        "cash_summary": listings.cash_summary(sums, F.col("n")),
        "top_income": listings.top_income(chosen),
        "top_expenses": listings.top_expenses(chosen),
    }
    return reduce(DataFrame.union, [_figures(n, period_slice(r, first, last)) for n, r in reports.items()])


def _figures(name: str, report: DataFrame) -> DataFrame:
    """A report's numeric columns below each other."""
    # In the top lists, the category describes a transaction and isn't part of the key.
    own = [k for k in KEYS if k in report.columns and not (k == "category" and "rank" in report.columns)]
    keys = [(F.col(k) if k in own else F.lit(v)).alias(k) for k, v in KEYS.items()]
    measures = [f.name for f in report.schema if isinstance(f.dataType, T.NumericType) and f.name not in KEYS]
    figures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    return report.select(F.lit(name).alias("report"), *keys, F.inline(figures))


def stored_ledger_reports(
    spark: SparkSession, source_dir: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Stores the ledger by month, then reports on a range of its months.

    Returns the figures; the range's lists of transactions are stored in
    ``range_lists`` beside the ledger. The folder is this job's own, so that it
    doesn't replace a ledger that others read.
    """
    folder = store_path(spark, source_dir, "range_reports")
    ledger = build_ledger(spark, source_dir, folder)
    first, last = _months(ledger, first, last)
    write_range_lists(ledger, f"{folder}/range_lists", first, last)
    return range_reports(ledger, landing(spark, source_dir).budgets(), first, last)


def indexed_search_transactions(spark: SparkSession, source_dir: str, q: str = "markt") -> DataFrame:
    """Stores the ledger and an index of its texts, then finds the transactions that hold ``q``."""
    folder = store_path(spark, source_dir, "searched")
    build_ledger(spark, source_dir, folder)
    index_texts(spark, f"{folder}/ledger", f"{folder}/text_index")
    return indexed_search(spark, f"{folder}/ledger", f"{folder}/text_index", q)
