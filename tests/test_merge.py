"""Merging deliveries month by month ends in the ledger built at once. Deliveries are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import rows_equal
from kontobook.operators.deliveries import lines_of
from kontobook.operators.ledger import build_ledger
from kontobook.operators.summaries import monthly_summary
from kontobook.streaming.merge import MergedLedger, merged_ledger, start_merging
from landing_rows import files_frame, lines_frame, rules_frame
from test_streaming import FILES, LINES, RULES


@pytest.fixture
def landing(spark, tmp_path):
    """Lets delivery records land one by one."""
    files = files_frame(spark, FILES)

    def land(number):
        made = tmp_path / "made" / str(number)
        files.where(f"file_id = {FILES[number][0]}").coalesce(1).write.parquet(str(made))
        target = tmp_path / "landing" / f"delivery-{number}.parquet"
        target.parent.mkdir(exist_ok=True)
        os.rename(next(made.glob("*.parquet")), target)
        os.utime(target, (1_700_000_000 + number, 1_700_000_000 + number))

    return land


def same(found, expected):
    ok, message = rows_equal(found.collect(), expected.collect(), found.columns)
    assert ok, message


def test_merging_equals_building(spark, tmp_path, landing, monkeypatch):
    lines, rules = lines_frame(spark, LINES), rules_frame(spark, RULES)
    folders = [str(tmp_path / d) for d in ("landing", "ledger", "progress")]

    def run():
        start_merging(spark, folders[0], lines, rules, *folders[1:], files_per_batch=2).awaitTermination()

    ledger = MergedLedger(spark, folders[1])
    for number, row in enumerate(FILES):
        landing(number)
        if number == 3:
            # A batch that stops before its months are switched.
            with monkeypatch.context() as halted:
                halted.setattr("kontobook.sources.month_store.MonthStore._switch", lambda *_: 1 / 0)
                with pytest.raises(Exception, match="division by zero"):
                    run()
        if number != 2:
            run()
            arrived = files_frame(spark, FILES[: number + 1])
            expected = build_ledger(lines, arrived, rules)
            same(merged_ledger(spark, folders[1]), expected)
            same(ledger.summary(), monthly_summary(expected))
    assert ledger.rejected_accounts().count() == 0

    # Only what changed is published: the last delivery is for one old month.
    last = ledger._state("summary").agg({"batch": "max"}).first()[0]
    assert [(r.account_id, r.year_month) for r in ledger.changes(last).collect()] == [(10, dt.date(2019, 1, 1))]
    ledger.months.drop_replaced()
    kept = spark.read.parquet(f"{folders[1]}/ledger/rows").where("account_id is not null")
    assert {r.file_id for r in kept.collect()} == {2, 4, 5, 6}

    # The same batch again changes and publishes nothing.
    from kontobook.operators.ledger import rows_of

    files = files_frame(spark, FILES[-1:]).select("file_id", "account_id", "file_name", "received_at")
    ledger.merge(files, rows_of(lines, files.select("file_id", "account_id"), rules), last)
    same(merged_ledger(spark, folders[1]), expected)
    same(ledger.summary(), monthly_summary(expected))


def test_rows_of_other_deliveries_are_dropped_where_they_are_read(spark):
    lines = spark.range(100_000).selectExpr("id % 100 AS file_id", "cast(id AS int) AS line_no")
    batch = spark.createDataFrame([(7, 1), (8, 1), (8, 1)], "file_id long, account_id long")
    rows = lines_of(lines, batch)
    assert rows.count() == 2_000
    assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
