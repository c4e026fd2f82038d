"""A search through the index finds what a search of all rows finds, and reads fewer files."""

from __future__ import annotations

import pyarrow as pa
from compare import rows_equal
from kontobook.operators.listings import search_transactions
from kontobook.plans.ingestion import build_ledger
from kontobook.plans.stored_reports import stored_ledger_reports
from kontobook.sources.text_index import _runs, files_with, index_texts, indexed_search


def test_indexed_search_equals_a_search_of_all_rows(spark, data_dir, tmp_path):
    source = f"{data_dir}/odd"
    ledger = build_ledger(spark, source, str(tmp_path))
    folders = str(tmp_path / "ledger"), str(tmp_path / "index")
    index_texts(spark, *folders)
    word = next(r.booking_details for r in ledger.where("length(booking_details) > 20").limit(1).collect())
    for q in ("markt", "MARKT", "Velmora M", word, "no such text", "rk", "é", "", "ß %"):
        found = indexed_search(spark, *folders, q)
        ok, message = rows_equal(found.collect(), search_transactions(ledger, q).collect(), found.columns)
        assert ok, (q, message)
    everything = len(ledger.inputFiles())
    assert files_with(spark, folders[1], "no such text") == []
    assert 0 < len(indexed_search(spark, *folders, word).inputFiles()) < everything


def test_reports_leave_a_built_ledger_alone(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    ledger = build_ledger(spark, source)
    stored_ledger_reports(spark, source)
    assert ledger.count() == build_ledger(spark, source).count() > 0


def test_a_run_is_listed_once_for_the_many_rows_that_hold_it():
    rows = pa.RecordBatch.from_pylist([{"file": f, "text": t} for f, t in [("a", "markt"), ("a", "markt"), ("b", "ärm"), ("b", "no"), ("b", "")] * 99])
    found = [tuple(r.values()) for batch in _runs(iter([rows])) for r in batch.to_pylist()]
    assert sorted(found) == [("a", "ark"), ("a", "mar"), ("a", "rkt"), ("b", "ärm")]
