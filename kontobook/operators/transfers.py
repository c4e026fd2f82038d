"""Transfers between accounts of one holder, found by amount and date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontobook.session import cut_lineage

_ROW = ["account_id", "amount", "date", "file_id", "line_no"]


def match_transfers(departures: DataFrame, arrivals: DataFrame, most_days: int = 3) -> DataFrame:
    """Pairs each departure with an arrival of the same amount up to ``most_days`` days later, each row once.

    Both frames have account_id (whose holder the rows belong to), date, a
    positive amount, file_id and line_no. Pairs with fewer days between them come
    first, then those with the earliest departure, and then the first arrival.

    With a given number of days between them, departures of one day can only pair
    with arrivals of one other day. So the first departure takes the first
    arrival, the second the second, and so on: one join for each number of days.
    """
    out, back = (cut_lineage(rows.where(F.col("date").isNotNull()).select(*_ROW)) for rows in (departures, arrivals))
    order = Window.partitionBy("account_id", "amount", "date").orderBy("file_id", "line_no")
    found = []
    for days in range(most_days + 1):
        first = out.withColumn("place", F.row_number().over(order))
        second = back.withColumn("place", F.row_number().over(order)).select(
            "account_id",
            "amount",
            "place",
            F.date_sub("date", days).alias("date"),
            F.col("date").alias("in_date"),
            F.col("file_id").alias("in_file_id"),
            F.col("line_no").alias("in_line_no"),
        )
        pairs = cut_lineage(first.join(second, ["account_id", "amount", "date", "place"]))
        found.append(pairs)
        out = out.join(pairs.select("file_id", "line_no"), ["file_id", "line_no"], "left_anti").select(*_ROW)
        taken = pairs.select(F.col("in_file_id").alias("file_id"), F.col("in_line_no").alias("line_no"))
        back = back.join(taken, ["file_id", "line_no"], "left_anti").select(*_ROW)
    return reduce(DataFrame.union, found).select(
        "account_id",
        F.col("file_id").alias("out_file_id"),
        F.col("line_no").alias("out_line_no"),
        F.col("date").alias("out_date"),
        "in_file_id",
        "in_line_no",
        "in_date",
        "amount",
    )
