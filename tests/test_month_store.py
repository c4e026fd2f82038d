"""Months are replaced together, and a stopped change leaves the ledger as it was. Rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontobook.sources.month_store import MonthStore, partitions_of

JAN, FEB, MAR = (dt.date(2025, m, 1) for m in (1, 2, 3))
SCHEMA = T.StructType(
    [T.StructField("account_id", T.LongType()), T.StructField("note", T.StringType()), T.StructField("year_month", T.DateType())]
)


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), T.StructType([*SCHEMA.fields, T.StructField("held", T.IntegerType())]))


def found(store, *partitions):
    return sorted(map(tuple, store.read(*partitions).collect()), key=repr)


def test_only_given_months_are_replaced(spark, tmp_path, monkeypatch):
    store = MonthStore(spark, str(tmp_path / "store"), SCHEMA)
    assert store.version() == -1 and found(store) == []
    first = frame(spark, (1, "a", JAN, 0), (2, "b", FEB, 0), (3, "c", None, 0), (4, "d", JAN, 1))
    store.replace(partitions_of(first), first)
    assert found(store) == sorted(map(tuple, first.collect()), key=repr)
    assert found(store, [(0, None), (0, MAR)]) == [(3, "c", None, 0)]
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "store" / "rows").rglob("*.parquet")}

    # January's rows come from the store itself; February becomes empty.
    change = store.read([(0, JAN)]).withColumn("note", F.lit("new")).union(frame(spark, (5, "e", MAR, 0)))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as halted:
        halted.setattr(store, "_switch", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            store.replace([(0, JAN), (0, FEB), (0, MAR)], change)
    assert found(store) == sorted(map(tuple, first.collect()), key=repr)
    store.replace([(0, JAN), (0, FEB), (0, MAR)], change)
    expected = [(1, "new", JAN, 0), (3, "c", None, 0), (4, "d", JAN, 1), (5, "e", MAR, 0)]
    assert found(store) == expected
    assert all(p.stat().st_mtime_ns == t for p, t in files.items()), "other months were written"

    store.drop_replaced()
    assert found(store) == expected
    stored = spark.read.parquet(str(tmp_path / "store" / "rows")).where("account_id is not null")
    assert {r.note for r in stored.collect()} == {"new", "c", "d", "e"}
    store.replace([(0, FEB)], frame(spark, (6, "f", FEB, 0)))
    assert found(store) == sorted([*expected, (6, "f", FEB, 0)], key=repr)
