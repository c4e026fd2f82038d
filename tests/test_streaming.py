"""Streaming ingestion ends equal to the batch ledger; re-run batches and restarts change nothing.

Deliveries and rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from compare import rows_equal
from kontobook.operators.categorize import usable_rules
from kontobook.operators.ledger import build_ledger
from kontobook.operators.summaries import monthly_summary
from kontobook.streaming.ingest import (
    LedgerIngest,
    read_ingested_ledger,
    read_live_summary,
    start_ingest,
)
from landing_rows import files_frame, lines_frame, rules_frame

RULES = [(1, "Food", None, "mart"), (2, "Savings/Transfers", None, "own transfer")]

LINES = [
    (1, 1, "03.01.2025", "City Mart", "-10.00", "EUR", None),
    (1, 2, "04.01.2025", "Acme", "100.00", "EUR", None),
    (2, 1, "03.01.2025", "City Mart", "-12.00", "EUR", None),   # corrected amount
    (2, 2, "04.01.2025", "Acme", "100.00", "EUR", None),
    (3, 1, "31.02.2025", "Shop", "-5.00", "EUR", None),          # malformed date
    (4, 1, "28.02.2025", "Shop", "-5.00", "EUR", None),          # replaces file 3
    (5, 1, "05.03.2025", None, "-7.00", "EUR", "own transfer"),
    (5, 1, "05.03.2025", None, "-7.00", "EUR", "own transfer"),  # landing copy
    (6, 1, "01.01.2019", "City Mart", "-1.00", "EUR", None),     # very late delivery
]

FILES = [
    (1, 10, "jan.csv", dt.datetime(2025, 2, 1)),
    (3, 20, "feb.csv", dt.datetime(2025, 3, 1)),
    (2, 10, "jan.csv", dt.datetime(2025, 3, 2)),
    (5, 10, "mar.csv", dt.datetime(2025, 4, 1)),
    (4, 20, "feb.csv", dt.datetime(2025, 4, 2)),
    (6, 10, "old.csv", dt.datetime(2025, 5, 1)),
]


def test_stream_equals_batch_and_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, state, checkpoint = (os.path.join(root, d) for d in ("landing", "state", "checkpoint"))
    lines = lines_frame(spark, LINES)
    rules = rules_frame(spark, RULES)
    files = files_frame(spark, FILES)
    for i, row in enumerate(FILES):
        files.where(f"file_id = {row[0]}").coalesce(1).write.parquet(os.path.join(landing, f"d{i}"))
        os.rename(
            next(os.path.join(landing, f"d{i}", n) for n in os.listdir(os.path.join(landing, f"d{i}"))
                 if n.endswith(".parquet")),
            os.path.join(landing, f"delivery-{i}.parquet"),
        )
        os.utime(os.path.join(landing, f"delivery-{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
        if i in (2, 5):
            start_ingest(spark, landing, lines, rules, state, checkpoint,
                         files_per_batch=2).awaitTermination()
    expected = build_ledger(lines, files, rules)
    got = read_ingested_ledger(spark, state)
    ok, message = rows_equal(got.collect(), expected.collect(), got.columns)
    assert ok, message
    ok, message = rows_equal(read_live_summary(spark, state).collect(),
                             monthly_summary(expected).collect(), expected.columns)
    assert ok, message

    # Re-running the last batch (as after a failure before its commit) changes nothing.
    handler = LedgerIngest(lines, usable_rules(rules), state)
    last = handler.last_batch(spark)
    ids = [r.file_id for r in spark.read.parquet(f"{state}/deliveries").where(f"batch = {last}").collect()]
    handler.process(files.where(files.file_id.isin(ids)), last)
    ok, message = rows_equal(read_ingested_ledger(spark, state).collect(), expected.collect(), got.columns)
    assert ok, message
