"""Statement files in mixed encodings, header orders and quoting read back by header name.

The statement rows below are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pytest

from kontobook.sources.statement_csv import (
    _parser,
    check_standard_headers,
    decode_statement,
    parse_statement,
    read_statement_folders,
)

HEADER = ["Booking Date", "Partner Name", "Amount", "Currency", "Booking details"]
ROWS = [
    ["01.02.2025", "Bäckerei Nord", "-1,234.56", "EUR", 'says "hi", twice'],
    ["2.2.2025", "NA", "12,50", "EUR", "line one\r\nline two"],
    ["", "  spaced\t", "oops", "", "€ only in unicode files"],
]


def _csv(header, rows) -> str:
    def field(v):
        return '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\r\n') else v
    return "".join(",".join(field(v) for v in r) + "\r\n" for r in [header, *rows])


def _write(folder, name, text, encoding):
    os.makedirs(folder, exist_ok=True)
    data = text.encode(encoding)
    if encoding == "utf-16-be":
        data = "\ufeff".encode("utf-16-be") + data
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)


@pytest.fixture(scope="module")
def tree():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    latin_rows = [r[:4] + [r[4].replace("€", "EUR")] for r in ROWS]
    reordered = [HEADER[i] for i in (4, 2, 0, 1, 3)]
    _write(f"{root}/1", "a.csv", _csv(HEADER, ROWS), "utf-16")
    _write(f"{root}/1", "b.csv", _csv(HEADER, ROWS), "utf-16-be")
    _write(f"{root}/1", "_c.csv", _csv(HEADER, ROWS), "utf-8-sig")
    _write(f"{root}/2", "d.csv", _csv(reordered, [[r[i] for i in (4, 2, 0, 1, 3)] for r in ROWS]), "utf-8")
    _write(f"{root}/2", "e.csv", _csv(HEADER, latin_rows), "latin-1")
    _write(f"{root}/2", "f.csv", _csv(HEADER[:3], [r[:3] for r in ROWS]), "utf-8")
    return root


def test_decode_detects_encodings():
    text = "Datum,Bäckerei €\r\n"
    for enc in ("utf-16", "utf-8-sig", "utf-8"):
        assert decode_statement(text.encode(enc)) == text
    assert decode_statement("\ufeff".encode("utf-16-be") + text.encode("utf-16-be")) == text
    assert decode_statement("Bäckerei".encode("latin-1")) == "Bäckerei"


def test_folders_read_by_header_name(spark, tree):
    deliveries = spark.createDataFrame(
        [(1, 11, "a.csv"), (1, 12, "b.csv"), (1, 13, "_c.csv"), (2, 21, "d.csv"), (2, 22, "e.csv"),
         (2, 23, "f.csv")],
        "account_id bigint, file_id bigint, file_name string",
    )
    rows = read_statement_folders(tree, deliveries)
    check_standard_headers(rows)
    got = {(r.file_id, r.line_no): (r.booking_date, r.partner_name, r.amount, r.currency, r.booking_details)
           for r in rows.collect()}
    expected_full = {i + 1: (r[0] or None, None if r[1] == "NA" else r[1], r[2], r[3] or None, r[4])
                     for i, r in enumerate(ROWS)}
    for file_id in (11, 12, 13, 21):
        assert {k[1]: v for k, v in got.items() if k[0] == file_id} == expected_full
    assert got[(22, 3)][4] == "EUR only in unicode files"
    assert {k[1]: v[3:] for k, v in got.items() if k[0] == 23} == {1: (None, None), 2: (None, None), 3: (None, None)}


def test_missing_header_everywhere_fails(spark, tree):
    deliveries = spark.createDataFrame([(2, 23, "f.csv")], "account_id bigint, file_id bigint, file_name string")
    with pytest.raises(ValueError):
        check_standard_headers(read_statement_folders(tree, deliveries))


def test_rows_of_small_files_travel_together(tree):
    files = pa.RecordBatch.from_pylist([{"account_id": 1, "file_id": i, "path": f"1/{'ab'[i % 2]}.csv"} for i in range(500)])
    batches = list(_parser(tree)(iter([files])))
    assert [b.num_rows for b in batches] == [500 * len(ROWS)]
    assert batches[0]["headers"].to_pylist() == [HEADER] * 500 * len(ROWS)


def test_large_files_travel_in_parts(tree):
    _write(f"{tree}/3", "large.csv", _csv(HEADER, ROWS * 9_000), "utf-8")
    file = pa.RecordBatch.from_pylist([{"account_id": 3, "file_id": 31, "path": "3/large.csv"}])
    batches = list(_parser(tree)(iter([file])))
    assert [b.num_rows for b in batches] == [10_000, 10_000, 7_000]
    assert [n for b in batches for n in b["line_no"].to_pylist()] == list(range(1, 27_001))


def test_of_columns_with_one_name_the_last_that_a_row_has_counts():
    rows = parse_statement("Amount,Currency,Amount\n1,EUR,2\n3,EUR\n\n4\n")[1]
    assert [(r["amount"], r["currency"], r["partner_name"]) for r in rows] == [("2", "EUR", None), ("3", "EUR", None), ("4", None, None)]
