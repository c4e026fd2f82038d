"""Jobs around the stored ledger on small statements, with expected rows worked out by hand.

All statements, names and account numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from kontobook.functions.values import amount_parsed, parse_amount
from kontobook.operators import ledger as led
from kontobook.operators.accounts import counterparty_clusters
from kontobook.operators.categorize import Rule, match_priority
from kontobook.operators.deliveries import missing_statements
from kontobook.operators.listings import cash_summary, category_summary, top_expenses
from kontobook.operators.periods import list_months
from kontobook.operators.restated import restated_reports
from kontobook.operators.spend import category_drilldown, ytd_by_category
from kontobook.operators.summaries import monthly_summary
from kontobook.plans.ingestion import ledger_from_folders
from kontobook.plans.stored_reports import range_reports, write_range_lists
from kontobook.sources.ledger_store import read_ledger, write_partitioned_by_month
from kontobook.sources.statement_csv import read_statement_folders
from kontobook.streaming.alerts import first_alerts
from kontobook.streaming.ingest import read_ingested_ledger, read_live_summary, start_ingest
from landing_rows import budgets_frame, files_frame, lines_frame, rules_frame

RULES = [(1, "Food", "Groceries", "mart"), (2, "Food", "Cafes", "café"), (3, "Salary", None, "payroll")]
HEADER = "Booking Date,Partner Name,Amount,Currency,Booking details\r\n"


@pytest.fixture(scope="module")
def ledger(spark):
    lines = [
        (1, 1, "03.12.2024", "City Mart", "-10.00", "EUR", None),
        (1, 2, "04.01.2025", "City Mart", "-30.00", "EUR", None),
        (1, 3, "05.01.2025", "Café Nord", "-10.00", "EUR", None),
        (1, 4, "06.01.2025", "City Mart", "5.00", "EUR", "refund"),
        (1, 5, "07.02.2025", "Acme Payroll", "100.00", "EUR", None),
        (2, 1, "04.01.2025", "City Mart", "-30.00", "EUR", None),
        (2, 2, "08.02.2025", "Kiosk", "-1.00", "EUR", None),
        (2, 3, "08.02.2025", "Kiosk", "-1.00", "EUR", None),
    ]
    files = files_frame(spark, [(1, 10, "a.csv"), (2, 10, "b_full.csv")])
    return led.build_ledger(lines_frame(spark, lines), files, rules_frame(spark, RULES)).cache()


def test_overlaps_count_once(ledger):
    copies = {(r.date.isoformat(), r.partner_name): r.copies for r in led.overlap_free(ledger).collect()}
    assert copies["2025-01-04", "City Mart"] == 1 and copies["2025-02-08", "Kiosk"] == 2 and len(copies) == 6


def test_drilldown_shows_split_and_refunds(ledger):
    rows = category_drilldown(ledger).where("year_month = '2025-01-01'").collect()
    shown = {(r.file_id, r.line_no): (r.subcategory_spent, r.pct_of_category, r.category_rows, r.category_total) for r in rows}
    groceries, cafes = (D("60.00"), 85.7, 4, D("-65.00")), (D("10.00"), 14.3, 4, D("-65.00"))
    assert shown == {(1, 2): groceries, (1, 3): cafes, (1, 4): groceries, (2, 1): groceries}


def test_decimal_commas_are_found(spark):
    texts = ["12,50", " -7,5 ", ",50", "1.234,56", "0,00", "1,234", "1,234.50", "12,500", "1.23,4", "1" * 17 + ",5", None]
    lines = lines_frame(spark, [(1, i, "01.02.2025", "P", t, "EUR", None) for i, t in enumerate(texts)])
    files = files_frame(spark, [(1, 10, "a.csv")])
    found = led.misread_amounts(led.accepted_rows(led.decimal_comma_lines(lines), lines, files)).collect()
    assert {r.line_no: (r.amount, r.meant_amount) for r in found} == {
        0: (D("1250.00"), D("12.50")),
        1: (D("-75.00"), D("-7.50")),
        2: (D("50.00"), D("0.50")),
        3: (D("1.23"), D("1234.56")),
    }


def test_range_reports_read_only_needed_months(spark, ledger, tmp_path):
    write_partitioned_by_month(ledger, str(tmp_path))
    months = {n for n in os.listdir(tmp_path) if n.startswith("year_month")}
    assert months == {f"year_month={m}-01" for m in ("2024-12", "2025-01", "2025-02")}
    budgets = budgets_frame(spark, [("Food", 50)])
    stored = read_ledger(spark, str(tmp_path))
    rows = range_reports(stored, budgets, dt.date(2025, 1, 1), dt.date(2025, 1, 1)).collect()
    figure = {(r.report, r.category, r.subcategory, r["rank"], r.measure): r.value for r in rows}
    assert {r.year_month for r in rows} == {dt.date(2025, 1, 1)}
    assert figure["month_over_month", "", "", 0, "delta_expenses"] == 60.0
    assert figure["budget_variance", "Food", "", 0, "variance"] == 20.0
    assert figure["subcategory_spend", "Food", "Cafes", 0, "spent"] == 10.0
    assert figure["top_income", "", "", 1, "amount"] == 5.0
    assert {r.year_month.month for r in range_reports(stored, budgets).collect()} == {1, 2}
    assert range_reports(stored, budgets, dt.date(2025, 2, 1), dt.date(2025, 1, 1)).count() == 0


def test_range_lists_hold_the_months_transactions(spark, ledger, tmp_path):
    write_partitioned_by_month(ledger, str(tmp_path / "ledger"))
    stored = read_ledger(spark, str(tmp_path / "ledger"))

    def listed(name, first, last):
        write_range_lists(stored, str(tmp_path / "lists"), first, last)
        return sorted((r.file_id, r.line_no) for r in spark.read.parquet(str(tmp_path / "lists" / name)).collect())

    january, february = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert listed("category_transactions", january, january) == [(1, 2), (1, 3), (1, 4), (2, 1)]
    assert listed("uncategorized_transactions", None, None) == [(2, 2), (2, 3)]
    assert listed("uncategorized_transactions", january, january) == []
    assert listed("category_transactions", february, january) == []
    assert listed("cash_withdrawals", None, None) == []


def _write(root, account, name, text, encoding="utf-8"):
    folder = root / str(account)
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(text.encode(encoding))


def test_folders_become_a_stored_ledger(spark, tmp_path):
    root = tmp_path / "in"
    root.mkdir()
    _write(root, 1, "_a.csv", HEADER + "01.02.2025,Café Süd,-2.00,EUR,NA\r\n", "utf-16")
    _write(root, 1, "b.csv", "Amount,Booking Date,Partner Name\r\n-3.00,01.02.2025,Café Süd\r\n", "latin-1")
    _write(root, 1, "c.txt", HEADER + "01.02.2025,x,1.00,EUR,\r\n")
    _write(root, 2, "d.csv", HEADER + "31.02.2025,x,1.00,EUR,\r\n01.02.2025,y,1.00,EUR,\r\n")
    _write(root, 3, "e.csv", HEADER)
    for _ in range(2):
        stored = ledger_from_folders(spark, str(root), rules_frame(spark, RULES), str(tmp_path / "out"))
        rows = sorted((r.account_id, r.file_name, r.row_no, r.amount, r.subcategory, r.booking_details) for r in stored.collect())
        assert rows == [(1, "_a.csv", 1, D("-2.00"), "Cafes", None), (1, "b.csv", 1, D("-3.00"), "Cafes", None)]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected_accounts")).collect()
    assert [(r.account_id, r.malformed_rows) for r in rejected] == [(2, 1)]


def test_header_only_files_are_an_empty_statement(spark, tmp_path):
    _write(tmp_path, 1, "a.csv", HEADER)
    files = spark.createDataFrame([(1, 1, "a.csv")], "account_id long, file_id long, file_name string")
    assert read_statement_folders(str(tmp_path), files).count() == 0
    assert read_statement_folders(str(tmp_path), files.where("false")).count() == 0


def test_ten_thousand_rules(spark):
    rules = [Rule(i, f"c{i}", None, f"shop{i} branch") for i in range(10_000)]
    texts = spark.createDataFrame([("the shop9876 branch",), ("shop9876",), ("shop12 branch shop7 branch",)], "t string")
    assert [r[0] for r in texts.select(match_priority("t", rules)).collect()] == [9876, None, 7]


def test_long_chain_of_linked_names(spark):
    rows = [(f"n{i + d:03}", f"ZZ{i}") for i in range(500) for d in (0, 1)]
    clusters = counterparty_clusters(spark.createDataFrame(rows, "partner_name string, partner_iban string"))
    assert {(r.cluster_key, r.cluster_size) for r in clusters.collect()} == {("n000", 501)}


def test_row_copied_very_often_counts_once(spark):
    lines = lines_frame(spark, [(1, 1, "01.02.2025", "City Mart", "-1.00", "EUR", None)])
    many = spark.range(100_000).crossJoin(lines).drop("id")
    assert led.build_ledger(many, files_frame(spark, [(1, 10, "a.csv")]), rules_frame(spark, RULES)).count() == 1


def test_tiny_exponents_are_zero(spark):
    rows = spark.createDataFrame([("1e-3000000",), ("5e-1",), ("1e-0000001",), ("1e99999",)], "a string")
    got = rows.select(parse_amount(rows.a), amount_parsed(rows.a)).collect()
    assert [tuple(r) for r in got] == [(D("0.00"), True), (D("0.50"), True), (D("0.10"), True), (D("0.00"), False)]


def test_period_that_ends_before_it_starts_covers_nothing(spark):
    at = dt.datetime(2025, 5, 1)
    files = [(1, 1, "a.csv", at, dt.date(2025, 1, 1), dt.date(2025, 1, 31)), (2, 1, "b.csv", at, dt.date(2025, 2, 1), dt.date(2025, 1, 1)),
             (3, 1, "c.csv", at, dt.date(2025, 3, 1), dt.date(2025, 3, 31))]
    assert [r.year_month for r in missing_statements(files_frame(spark, files)).collect()] == [dt.date(2025, 2, 1)]


def test_stream_whose_first_batch_stores_nothing(spark, tmp_path):
    landing, state, progress = (str(tmp_path / n) for n in ("landing", "state", "progress"))
    lines = lines_frame(spark, [(2, 1, "01.02.2025", "City Mart", "-1.00", "EUR", None)])
    for number, file in enumerate([(1, 10, "notes.txt"), (2, 10, "a.csv")]):
        files_frame(spark, [file]).coalesce(1).write.mode("append").parquet(landing)
        start_ingest(spark, landing, lines, rules_frame(spark, RULES), state, progress).awaitTermination()
        assert read_ingested_ledger(spark, state).count() == read_live_summary(spark, state).count() == number


def test_budget_alerts_follow_every_delivery(spark):
    log = [  # account, file name, delivery, day it arrived, malformed rows
        (1, "a", 1, 1, 0), (1, "b", 2, 2, 0), (1, "b", 3, 3, 0), (1, "c", 4, 4, 0),
        (2, "a", 5, 1, 1), (2, "b", 6, 2, 0), (2, "a", 7, 5, 0),
        (3, "a", 8, 1, 1), (3, "b", 9, 2, 0),
    ]
    spent = {1: 60, 2: 50, 3: 10, 4: 40, 5: 10, 6: 150, 7: 10, 8: 10, 9: 150}
    month = dt.date(2025, 1, 1)
    deliveries = spark.createDataFrame(
        [(a, n, f, dt.datetime(2025, 2, d), m) for a, n, f, d, m in log],
        "account_id long, file_name string, file_id long, received_at timestamp, malformed_rows long",
    )
    sums = spark.createDataFrame([(f, month, "Food", D(-s)) for f, s in spent.items()],
                                 "file_id long, year_month date, category string, expense_sum decimal(18,2)")
    budgets = spark.createDataFrame([("Food", D(100))], "category string, budget decimal(18,2)")
    found = {r.account_id: r.alerted_at.day for r in first_alerts(deliveries, sums, budgets).collect()}
    # Account 1 is over budget with its second delivery; 2 once its malformed file is replaced; 3 never counts.
    assert found == {1: 2, 2: 5}


def test_restated_reports_match_ledgers_of_both_dates(spark):
    lines = lines_frame(spark, [
        (1, 1, "05.01.2025", "Payroll", "100.00", "EUR", None),
        (2, 1, "05.01.2025", "Payroll", "120.00", "EUR", None),   # replaces file 1 in time
        (3, 1, "06.01.2025", "City Mart", "-7.00", "EUR", None),  # late
        (4, 1, "05.02.2025", "Payroll", "50.00", "EUR", None),
        (5, 1, "05.02.2025", "Payroll", "50.00", "EUR", None),    # replaces file 4 late, with equal figures
        (6, 1, "07.01.2025", "Kiosk", "-1.00", "EUR", None),
        (7, 1, "31.02.2025", "Kiosk", "-1.00", "EUR", None),      # rejects account 2 later
    ])
    at = [dt.datetime(2025, m, d) for m, d in ((2, 1), (2, 20), (3, 1), (3, 2), (4, 9), (2, 1), (6, 1))]
    owners = [(1, "a.csv"), (1, "a.csv"), (1, "b.csv"), (1, "c.csv"), (1, "c.csv"), (2, "a.csv"), (2, "b.csv")]
    files = files_frame(spark, [(i + 1, *o, t) for i, (o, t) in enumerate(zip(owners, at))])
    rules = rules_frame(spark, RULES)
    found = {(r.account_id, r.year_month.month): tuple(r)[2:] for r in restated_reports(lines, files, rules).collect()}
    assert found == {
        (1, 1): (D("120.00"), D("0.00"), D("120.00"), D("7.00")),
        (2, 1): (D("0.00"), D("1.00"), None, None),
    }
