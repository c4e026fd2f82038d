"""Lasting changes in monthly spending."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontobook.operators.periods import monthly_by_category_type
from kontobook.schema import EXPENSE, TOTAL

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHORTEST_RUN = 6


def level_changes(spent: np.ndarray, shortest: int = SHORTEST_RUN) -> list[int]:
    """Where a monthly series moves to another level: the first months of all runs but the first.

    The series is cut into runs so that the squared deviations from each run's
    mean, on a logarithmic scale, and a price for each cut are least together. The
    price grows with the noise between neighbours. Of equally good cuts the
    fewest count, then the earliest.
    """
    n = len(spent)
    if n < 2 * shortest:
        return []
    y = np.log1p(spent)
    price = 3 * np.log(n) * np.mean(np.diff(y) ** 2) / 2
    y = y - y.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (y, y * y))
    # Best cost of the first months, with number and places of the cuts.
    best: list[tuple[float, int, tuple[int, ...]] | None] = [None] * (n + 1)
    for end in range(shortest, n + 1):
        options = []
        for start in [0, *range(shortest, end - shortest + 1)]:
            length = end - start
            cost = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / length
            if start == 0:
                options.append((cost, 0, ()))
            else:
                before = best[start]
                options.append((before[0] + cost + price, before[1] + 1, (*before[2], start)))
        least = min(o[0] for o in options) + 1e-9 * (1 + squares[-1])
        best[end] = min((o for o in options if o[0] <= least), key=lambda o: o[1:])
    return list(best[n][2])


def _find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for account, category, months, spent in batch.itertuples(index=False):
            spent = np.asarray(spent, dtype=float)
            cuts = level_changes(spent)
            for before, start, end in zip([0, *cuts], cuts, [*cuts[1:], len(spent)]):
                rows.append((account, category, months[start], spent[before:start].mean(), spent[start:end].mean()))
        yield pd.DataFrame(rows, columns=["account_id", "category", "year_month", "before_avg", "after_avg"])


def spending_shifts(ledger: DataFrame) -> DataFrame:
    """Months from which an account spends lastingly more or less on a category, with the averages before and after.

    Months without expenses count as 0. Needs twelve observed months; a level
    has to last for six.
    """
    monthly = monthly_by_category_type(ledger)
    months = monthly.groupBy("account_id").agg(F.array_sort(F.collect_set("year_month")).alias("months"))
    entry = F.struct("year_month", F.abs("amount_sum").cast(TOTAL).alias("spent"))
    spent = monthly.where(F.col("type") == EXPENSE).groupBy("account_id", "category").agg(
        F.map_from_entries(F.collect_list(entry)).alias("by_month")
    )
    series = spent.join(months.where(F.size("months") >= 2 * SHORTEST_RUN), "account_id").select(
        "account_id",
        "category",
        "months",
        F.transform("months", lambda m: F.coalesce(F.try_element_at("by_month", m).cast("double"), F.lit(0.0))).alias("spent"),
    )
    return series.mapInPandas(
        _find, "account_id bigint, category string, year_month date, before_avg double, after_avg double"
    )
