"""An index of the texts in a stored ledger, so that a search reads only the files that can hold what it looks for."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontobook.operators.listings import search_transactions
from kontobook.schema import LEDGER_COLUMNS, LEDGER_SCHEMA

# Executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Characters of an indexed run.
RUN = 3
BUCKETS = 64


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different runs of three characters in the texts of each file, batch by batch."""
    for batch in batches:
        found = {}
        for file, text in zip(batch["file"].to_pylist(), batch["text"].to_pylist()):
            found.setdefault(file, set()).update(zip(*[text[i:] for i in range(RUN)]))
        pairs = [(file, "".join(run)) for file, runs in found.items() for run in runs]
        columns = [pa.array(values, pa.string()) for values in ([f for f, _ in pairs], [r for _, r in pairs])]
        yield pa.RecordBatch.from_arrays(columns, ["file", "run"])


def _bucket(run: Column) -> Column:
    return F.pmod(F.crc32(run.cast("binary")), F.lit(BUCKETS)).cast("int")


def index_texts(spark: SparkSession, ledger_dir: str, index_dir: str) -> None:
    """Lists, for each run of three characters, the ledger's files that hold it. Replaces an earlier index."""
    rows = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
    file = F.regexp_extract(F.col("_metadata.file_path"), "[^/]+/[^/]+$", 0)
    text = F.lower(F.concat_ws("\n", "partner_name", "booking_details"))
    found = rows.select(file.alias("file"), text.alias("text")).mapInArrow(_runs, "file string, run string").distinct()
    found.withColumn("bucket", _bucket(F.col("run"))).hint("rebalance", "bucket").write.mode("overwrite").partitionBy(
        "bucket"
    ).parquet(index_dir)


def files_with(spark: SparkSession, index_dir: str, q: str) -> list[str]:
    """The files, below the ledger's folder, that hold every run of ``q``: all that can hold ``q``, and few others.

    ``q`` has three characters or more. Only the buckets of its runs are read.
    """
    runs = sorted({q.lower()[i : i + RUN] for i in range(len(q.lower()) - RUN + 1)})
    buckets = spark.range(1).select(*[_bucket(F.lit(r)) for r in runs]).first()
    index = spark.read.schema("run string, file string, bucket int").parquet(index_dir)
    hits = index.where(F.col("bucket").isin(*buckets) & F.col("run").isin(*runs)).groupBy("file").count()
    return sorted(r.file for r in hits.where(F.col("count") == len(runs)).select("file").collect())


def indexed_search(spark: SparkSession, ledger_dir: str, index_dir: str, q: str) -> DataFrame:
    """The rows search_transactions finds, from those files alone that can hold ``q``.

    Texts of one or two characters are looked for in all files.
    """
    reader = spark.read.schema(LEDGER_SCHEMA).option("basePath", ledger_dir)
    if len(q.lower()) < RUN:
        return search_transactions(reader.parquet(ledger_dir).select(*LEDGER_COLUMNS), q)
    files = files_with(spark, index_dir, q)
    if not files:
        return search_transactions(spark.createDataFrame([], LEDGER_SCHEMA), q)
    return search_transactions(reader.parquet(*[f"{ledger_dir.rstrip('/')}/{f}" for f in files]).select(*LEDGER_COLUMNS), q)
