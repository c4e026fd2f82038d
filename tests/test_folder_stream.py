"""CSV files that arrive or are replaced in account folders. Their bookings are made up for the test."""

from __future__ import annotations

import os
import pickle
import time

from compare import rows_equal
from kontobook.plans.ingestion import ledger_from_folders
from kontobook.operators.ledger import typed_rows
from kontobook.sources.arrivals import ArrivalReader
from kontobook.sources.statement_csv import decode_statement, parse_statement, parse_statement_files
from kontobook.streaming.merge import MergedLedger, merged_folders, start_merging_folders
from landing_rows import rules_frame

HEADER = "Booking Date,Partner Name,Amount,Currency,Booking details"
ROUNDS = [
    {"10/jan.csv": "03.01.2025,City Mart,-10.00,EUR,", "20/_feb.csv": "31.02.2025,Shop,-5.00,EUR,", "20/old.csv": "01.01.2019,Ä,1,EUR,x"},
    {"10/jan.csv": "03.01.2025,City Mart,-12.00,EUR,\n04.02.2025,Acme,7,EUR,", "10/notes.txt": "x", "30/none.csv": ""},
    {"20/_feb.csv": "28.02.2025,Shop,-5.00,EUR,"},
    {"10/late.csv": "02.03.2020,City Mart,-1.00,EUR,"},
]


def test_stream_of_folders_equals_reading_them_at_once(spark, tmp_path):
    rules = rules_frame(spark, [(1, "Food", None, "mart")])
    root, ledger, progress = (str(tmp_path / d) for d in ("folders", "ledger", "progress"))
    for number, files in enumerate(ROUNDS):
        for name, rows in files.items():
            path = tmp_path / "folders" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(f"{HEADER}\n{rows}".encode("utf-16" if "jan" in name else "latin-1"))
        time.sleep(0.6)
        start_merging_folders(spark, root, rules, ledger, progress).awaitTermination()
        expected = ledger_from_folders(spark, root, rules, str(tmp_path / f"whole-{number}"))
        found = merged_folders(spark, ledger)
        assert found.columns == expected.columns
        ok, message = rows_equal(found.collect(), expected.collect(), found.columns)
        assert ok, message
        rejected = MergedLedger(spark, ledger).rejected_accounts().collect()
        assert [tuple(r) for r in rejected] == ([(20, 1, 1, "31.02.2025")] if number < 2 else [])
    # Every batch read its own files.
    batches = MergedLedger(spark, ledger)._state("files").select("batch", "file_name").collect()
    names = [sorted(r.file_name for r in batches if r.batch == b) for b in sorted({r.batch for r in batches})]
    assert names == [["_feb.csv", "jan.csv", "old.csv"], ["jan.csv", "none.csv"], ["_feb.csv"], ["late.csv"]]


def test_tasks_list_the_files_that_arrived(tmp_path):
    def arrive(number, changed):
        path = tmp_path / "10" / f"{number}.csv"
        path.parent.mkdir(exist_ok=True)
        path.write_text(HEADER)
        os.utime(path, ns=(changed, changed))

    reader, sizes = ArrivalReader(str(tmp_path), 0.5), []
    for numbers in (range(1, 3), range(3, 200)):
        for number in numbers:
            arrive(number, number)
        (part,) = reader.partitions({"until": 1}, {"until": 150})
        sizes.append(len(pickle.dumps(part)))
    # What the driver sends to a task doesn't grow with the files.
    assert sizes[0] == sizes[1]
    assert sorted(changed for *_, changed in reader.read(part)) == list(range(2, 151))
    assert reader.latestOffset() == {"until": 199}


def test_rows_of_files_are_typed_where_they_are_read(spark, tmp_path):
    (tmp_path / "10").mkdir()
    (tmp_path / "10" / "jan.csv").write_text(f"{HEADER}\n03.01.2025,City Mart,-10.00,EUR,\n,\u3000Mart\u00a0,x,EUR,")
    files = spark.createDataFrame([(10, 1, "jan.csv")], "account_id long, file_id long, file_name string")
    rules = rules_frame(spark, [(1, "Food", None, "mart")])
    rows = typed_rows(parse_statement_files(str(tmp_path), files), rules, ("account_id", "file_name"))
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    found = rows.orderBy("line_no").select("account_id", "file_name", "line_no", "match_text", "category", "date_status").collect()
    assert [tuple(r) for r in found] == [
        (10, "jan.csv", 1, "city mart", "Food", "ok"),
        (10, "jan.csv", 2, "mart", "Food", "missing"),
    ]


def test_damaged_files_and_long_fields_are_read():
    text = f"{HEADER}\n03.01.2025,Müller,1,EUR,{'long ' * 100_000}\n"
    row = parse_statement(text)[1][0]
    assert len(row["booking_details"]) == 500_000
    cut = decode_statement(text.encode("utf-16")[:-3])
    assert parse_statement(cut)[1][0]["partner_name"] == "Müller"
    damaged = b"\xef\xbb\xbf" + f"{HEADER}\n03.01.2025,Mueller,1,EUR,".encode() + b"caf\xe9\n"
    header, rows = parse_statement(decode_statement(damaged))
    assert header[0] == "Booking Date" and rows[0]["booking_details"] == "café"
