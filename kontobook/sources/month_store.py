"""A stored ledger in which single months can be replaced together, while the others stay as they are.

Below the store's folder, ``rows`` holds Parquet files partitioned by slot,
``held`` and ``year_month``, and ``manifest`` says which of a partition's two slots
counts. New contents go to the other slots; one small file then switches all of
them at once. A writer that stops before leaves the ledger as it was, and doing
the same again overwrites what it left.

``held`` is 1 for rows that are kept but aren't part of the ledger, such as those of
rejected accounts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: held, year_month
Partition = tuple[int, dt.date | None]
_MANIFEST = "held int, year_month date, slot int, replaced boolean, version int"


class MonthStore:
    """Reads and replaces the months stored below ``path``; ``schema`` has account_id and year_month."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType) -> None:
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _manifest(self) -> tuple[int, dict[Partition, tuple[int, bool]]]:
        """The latest version, and each partition's slot and whether the other slot holds replaced rows."""
        try:
            table = self.spark.read.schema(_MANIFEST).parquet(f"{self.path}/manifest")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1, {}
        version = table.agg(F.max("version")).first()[0]
        rows = table.where(F.col("version") == version).collect()
        return version, {(r.held, r.year_month): (r.slot, r.replaced) for r in rows}

    def version(self) -> int:
        """Grows with every switch; -1 if nothing has been stored."""
        return self._manifest()[0]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """The stored rows with ``held``, of the given partitions or of all; others aren't read.

        What it returns can be read until replaced rows are dropped.
        """
        slots = self._manifest()[1]
        chosen = slots if partitions is None else [p for p in partitions if p in slots]
        if not chosen:
            return self.spark.createDataFrame([], T.StructType([*self.schema.fields, T.StructField("held", T.IntegerType())]))
        wanted = _is_in([(slots[p][0], *p) for p in chosen])
        schema = T.StructType([*self.schema.fields, T.StructField("held", T.IntegerType()), T.StructField("slot", T.IntegerType())])
        stored = self.spark.read.schema(schema).parquet(f"{self.path}/rows").where(wanted & F.col("account_id").isNotNull())
        return stored.select(*self.schema.names, "held")

    def replace(self, partitions: Iterable[Partition], rows: DataFrame) -> None:
        """Makes ``rows`` the whole content of the partitions, which may also become empty.

        ``rows`` may come from this store.
        """
        partitions = list(partitions)
        if not partitions:
            return
        version, slots = self._manifest()
        new = {p: (1 - slots[p][0], True) if p in slots else (0, False) for p in partitions}
        self._write(rows, {p: slot for p, (slot, _) in new.items()})
        self._switch(version + 1, slots | new)

    def drop_replaced(self) -> None:
        """Takes rows that don't count any longer off the disk. Nobody may still be reading them."""
        version, slots = self._manifest()
        old = {p: 1 - slot for p, (slot, replaced) in slots.items() if replaced}
        if old:
            self._write(None, old)
            self._switch(version + 1, {p: (slot, False) for p, (slot, _) in slots.items()})

    def _write(self, rows: DataFrame | None, slots: dict[Partition, int]) -> None:
        """Overwrites slots. Each gets a row without an account, so that those without other rows are overwritten too."""
        table = self.spark.createDataFrame(
            [(*p, slot) for p, slot in slots.items()], "held int, year_month date, slot int"
        )
        content = table
        if rows is not None:
            at = F.broadcast(table.withColumnsRenamed({"held": "_held", "year_month": "_month"}))
            same = (F.col("held") == F.col("_held")) & F.col("year_month").eqNullSafe(F.col("_month"))
            content = rows.join(at, same).drop("_held", "_month").unionByName(table, allowMissingColumns=True)
        for field in self.schema:
            if field.name not in content.columns:
                content = content.withColumn(field.name, F.lit(None).cast(field.dataType))
        keys = ["slot", "held", "year_month"]
        (
            content.hint("rebalance", *keys)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*keys)
            .parquet(f"{self.path}/rows")
        )

    def _switch(self, version: int, slots: dict[Partition, tuple[int, bool]]) -> None:
        """One file holds the whole manifest, so readers see all of it or nothing."""
        rows = [(*p, *state) for p, state in slots.items()]
        manifest = self.spark.createDataFrame(rows, "held int, year_month date, slot int, replaced boolean")
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/manifest/version={version}")


def _is_in(partitions: list[tuple[int, int, dt.date | None]]) -> Column:
    """A condition on slot, held and year_month alone, by which Spark picks folders."""
    found = F.lit(False)
    for slot, held in sorted({p[:2] for p in partitions}):
        months = [m for *p, m in partitions if p == [slot, held]]
        month = F.col("year_month")
        inside = F.when(month.isNull(), F.lit(None in months)).otherwise(month.isin([m for m in months if m]))
        found = found | ((F.col("slot") == slot) & (F.col("held") == held) & inside)
    return found


def partitions_of(rows: DataFrame) -> list[Partition]:
    """The partitions that occur in a frame with held and year_month: a few for each calendar month."""
    return [tuple(r) for r in rows.select("held", "year_month").distinct().collect()]
