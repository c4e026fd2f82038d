"""Balances that banks state on their statements: whether bookings add up to them, and what lies between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontobook.functions.values import parse_amount
from kontobook.operators.deliveries import current_deliveries, distinct_lines
from kontobook.schema import TOTAL


def ledger_reconciliation(files: DataFrame, lines: DataFrame, balances: DataFrame) -> DataFrame:
    """Every delivery with the balances it states, the sum of its bookings, and what is missing between them.

    ``status`` is 'balanced', 'off', or 'unknown' where a balance isn't stated.
    Unreadable amounts count as 0, so they show up as differences.
    """
    booked = (
        distinct_lines(lines.select("file_id", "line_no", "amount"))
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum(parse_amount(F.col("amount"))).alias("booked"))
    )
    stated = balances.select("file_id", "opening_balance", "closing_balance")
    rows = files.select("file_id", "account_id").join(stated, "file_id", "left").join(booked, "file_id", "left")
    sums = F.coalesce("booked", F.lit(0)).cast(TOTAL)
    difference = (F.col("closing_balance") - F.col("opening_balance") - sums).cast(TOTAL)
    return rows.select(
        "file_id",
        "account_id",
        "opening_balance",
        "closing_balance",
        F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
        sums.alias("booked"),
        difference.alias("difference"),
        F.when(difference.isNull(), "unknown").when(difference == 0, "balanced").otherwise("off").alias("status"),
    )


def daily_balances(ledger: DataFrame, files: DataFrame, balances: DataFrame, rejected: DataFrame) -> DataFrame:
    """Each account's balance at the end of every day that a statement with an opening balance covers.

    Where several cover a day, the one with the shortest period counts, then the
    latest. Bookings dated before the period count from its first day, those
    without a date on its last day, and those dated after it never.
    """
    statements = (
        files.where(F.col("period_start") <= F.col("period_end"))
        .join(current_deliveries(files).select("file_id"), "file_id", "left_semi")
        .join(balances.where(F.col("opening_balance").isNotNull()).select("file_id", "opening_balance"), "file_id")
        .join(rejected.select("account_id"), "account_id", "left_anti")
        .select("account_id", "file_id", "received_at", "period_start", "period_end", "opening_balance")
    )
    periods = statements.select("file_id", "period_start", "period_end")
    day = F.greatest(F.coalesce("date", "period_end"), F.col("period_start"))
    booked = (
        ledger.select("file_id", "date", "amount")
        .join(periods, "file_id")
        .select("file_id", day.alias("day"), "amount", "period_end")
        .where(F.col("day") <= F.col("period_end"))
        .groupBy("file_id", "day")
        .agg(F.sum("amount").alias("booked"))
    )
    so_far = Window.partitionBy("file_id").orderBy("day")
    days = statements.withColumn("day", F.explode(F.sequence("period_start", "period_end")))
    balance = F.col("opening_balance") + F.coalesce(F.sum("booked").over(so_far), F.lit(0))
    shortest = F.struct(-F.datediff("period_end", "period_start"), "received_at", "file_id")
    return (
        days.join(booked, ["file_id", "day"], "left")
        .select("account_id", "day", shortest.alias("rank"), F.struct("file_id", balance.cast(TOTAL).alias("balance")).alias("b"))
        .groupBy("account_id", "day")
        .agg(F.max_by("b", "rank").alias("b"))
        .select("account_id", "day", "b.file_id", "b.balance")
    )
