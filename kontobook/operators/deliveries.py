"""Which delivered files count, and what each delivery looks like.

An account's folder keeps one file per name: a later delivery under the same
name replaces the earlier one. Only names ending in exactly '.csv' are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontobook.functions.values import month_of, parse_amount, utc_date
from kontobook.schema import STANDARD_HEADERS, STATEMENT_SUFFIX

READ = "read"
REPLACED = "replaced"
IGNORED_NAME = "ignored_name"


def is_statement_name(column: str) -> F.Column:
    """The file name in ``column`` ends in exactly '.csv' (case-sensitive, byte for byte)."""
    return F.col(column).endswith(STATEMENT_SUFFIX)


def current_deliveries(files: DataFrame) -> DataFrame:
    """The delivery each folder holds per file name: latest received_at, then largest file_id.

    A max over a struct is a plain aggregate with a map-side partial step, so
    an account or name with very many deliveries never lands in one task.
    """
    latest = (
        files.where(is_statement_name("file_name"))
        .groupBy("account_id", "file_name")
        .agg(F.max(F.struct("received_at", "file_id", "encoding")).alias("d"))
    )
    return latest.select(
        "account_id",
        F.col("d.file_id").alias("file_id"),
        "file_name",
        F.col("d.received_at").alias("received_at"),
        F.col("d.encoding").alias("encoding"),
    )


def days_late(received_at: F.Column, period_end: F.Column) -> F.Column:
    """Calendar days from the period end to the UTC date the delivery landed."""
    return F.datediff(utc_date(received_at), period_end)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_id, line_no): the landing store may keep identical copies."""
    return lines.dropDuplicates(["file_id", "line_no"])


def lines_of(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The statement rows of one batch of deliveries.

    The batch's file ids go to every task, so that rows of other deliveries are
    dropped where they are read and never shuffled.
    """
    return lines.join(F.broadcast(deliveries.select("file_id")), "file_id", "left_semi")


def file_inventory(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every delivery with its status, header problems, data-row count and lateness."""
    current = current_deliveries(files).select(
        "account_id", "file_name", F.col("file_id").alias("current_file_id")
    )
    counts = (
        lines.select("file_id", "line_no")
        .distinct()
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("data_rows"))
    )
    standard = F.array(*[F.lit(h) for h in STANDARD_HEADERS])
    positions = F.filter(
        F.transform(standard, lambda h: F.array_position(F.col("header"), h)), lambda p: p > 0
    )
    status = (
        F.when(~is_statement_name("file_name"), F.lit(IGNORED_NAME))
        .when(F.col("current_file_id") != F.col("file_id"), F.lit(REPLACED))
        .otherwise(F.lit(READ))
    )
    return (
        files.join(current, ["account_id", "file_name"], "left")
        .join(counts, "file_id", "left")
        .select(
            "file_id",
            "account_id",
            "file_name",
            status.alias("status"),
            F.filter(standard, lambda h: ~F.array_contains(F.col("header"), h)).alias(
                "missing_headers"
            ),
            (F.array_sort(positions) != positions).alias("reordered"),
            F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
            F.greatest(days_late(F.col("received_at"), F.col("period_end")), F.lit(0))
            .cast("int")
            .alias("days_late"),
        )
    )


def missing_statements(files: DataFrame) -> DataFrame:
    """Calendar months inside an account's delivered span that no read delivery covers.

    A delivery whose period ends before it starts covers no month.
    """
    current = current_deliveries(files).select("file_id")
    covered = (
        files.where(month_of(F.col("period_start")) <= month_of(F.col("period_end")))
        .join(current, "file_id", "left_semi")
        .select(
            "account_id",
            F.explode(
                F.sequence(
                    month_of(F.col("period_start")),
                    month_of(F.col("period_end")),
                    F.expr("INTERVAL 1 MONTH"),
                )
            ).alias("year_month"),
        )
        .distinct()
    )
    span = covered.groupBy("account_id").agg(
        F.min("year_month").alias("first"), F.max("year_month").alias("last")
    )
    between = span.where(F.col("last") > F.add_months(F.col("first"), 1)).select(
        "account_id",
        F.explode(
            F.sequence(
                F.add_months(F.col("first"), 1),
                F.add_months(F.col("last"), -1),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("year_month"),
    )
    return between.join(covered, ["account_id", "year_month"], "left_anti")


_COMPARED = ["booking_date", "partner_name", "amount", "currency", "booking_details"]


def replacement_pairs(files: DataFrame) -> DataFrame:
    """(old_file_id, new_file_id) for each delivery that replaces the one before it.

    Deliveries of one name in one account are few, so a window over them is
    cheap; the partition key is the (account, name) pair, not the account.
    """
    order = Window.partitionBy("account_id", "file_name").orderBy("received_at", "file_id")
    return (
        files.select(
            "account_id",
            "file_name",
            F.lag("file_id").over(order).alias("old_file_id"),
            F.col("file_id").alias("new_file_id"),
        )
        .where(F.col("old_file_id").isNotNull())
    )


def replacement_changes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows that changed, appeared or disappeared when a file was delivered again.

    Each replacement pair tags its two deliveries as old and new; one join of
    the statement rows with those tags and one grouping per (new delivery,
    line) put both versions of a line side by side.
    """
    pairs = replacement_pairs(files)
    tags = pairs.select(
        "new_file_id",
        F.explode(
            F.array(
                F.struct(F.col("old_file_id").alias("file_id"), F.lit(True).alias("is_old")),
                F.struct(F.col("new_file_id").alias("file_id"), F.lit(False).alias("is_old")),
            )
        ).alias("t"),
    ).select("new_file_id", F.col("t.file_id").alias("file_id"), F.col("t.is_old").alias("is_old"))
    compared = lines.join(tags.select("file_id").distinct(), "file_id", "left_semi")
    rows = distinct_lines(compared).select("file_id", "line_no", *_COMPARED)
    tagged = rows.join(tags, "file_id")
    sides = tagged.groupBy("new_file_id", "line_no").agg(
        *[F.first(F.when(F.col("is_old"), F.struct(*_COMPARED)), ignorenulls=True).alias("old")],
        *[F.first(F.when(~F.col("is_old"), F.struct(*_COMPARED)), ignorenulls=True).alias("new")],
    )
    differs = F.lit(False)
    for c in _COMPARED:
        differs = differs | ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    changed = sides.where(F.col("old").isNull() | F.col("new").isNull() | differs)
    return changed.join(pairs, "new_file_id").select(
        "account_id",
        "file_name",
        "line_no",
        "old_file_id",
        "new_file_id",
        F.when(F.col("old").isNotNull(), parse_amount(F.col("old.amount"))).alias("old_amount"),
        F.when(F.col("new").isNotNull(), parse_amount(F.col("new.amount"))).alias("new_amount"),
    )


def late_deliveries(
    files: DataFrame, ledger: DataFrame, rejected: DataFrame, min_days: int = 31
) -> DataFrame:
    """Read deliveries that landed more than ``min_days`` after their period, with the months they touched."""
    current = current_deliveries(files).select("file_id")
    late = (
        files.join(current, "file_id", "left_semi")
        .join(rejected.select("account_id"), "account_id", "left_anti")
        .select(
            "account_id",
            "file_id",
            "file_name",
            "received_at",
            days_late(F.col("received_at"), F.col("period_end")).cast("int").alias("days_late"),
        )
        .where(F.col("days_late") > min_days)
    )
    months = (
        ledger.where(F.col("year_month").isNotNull())
        .select("file_id", "year_month")
        .join(late.select("file_id"), "file_id", "left_semi")
        .distinct()
        .groupBy("file_id")
        .agg(F.array_sort(F.collect_list("year_month")).alias("months"))
    )
    return late.join(months, "file_id", "left").select(
        "account_id",
        "file_id",
        "file_name",
        "received_at",
        "days_late",
        F.coalesce(F.col("months"), F.array().cast("array<date>")).alias("months"),
    )
