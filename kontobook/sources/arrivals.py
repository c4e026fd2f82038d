"""A streaming source of statement files as they arrive in account folders, or are replaced there.

Spark's own file sources take a path only once and skip names that begin with
'_'. Here a file that changes under its name arrives again.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from kontobook.sources import statement_csv

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLDERS_PER_TASK = 300


@dataclass
class Arrived(InputPartition):
    """Account folders whose files are listed by one task, and the times of change that a batch spans."""

    accounts: list[str]
    after: int
    until: int


class ArrivalReader(DataSourceStreamReader):
    """Offsets are times of change in nanoseconds; a batch has the files changed after one and until another."""

    def __init__(self, root: str, settled: float) -> None:
        self.root, self.settled = root, settled

    def _accounts(self) -> list[str]:
        from pyarrow import fs

        filesystem, folder = statement_csv._folder(self.root)
        found = filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return [f.base_name for f in found if f.type == fs.FileType.Directory and f.base_name.isdigit()]

    def _files(self, accounts: list[str]) -> Iterator[tuple[int, str, int]]:
        """The files of account folders, listed one folder at a time."""
        from pyarrow import fs

        filesystem, folder = statement_csv._folder(self.root)
        for account in accounts:
            for file in filesystem.get_file_info(fs.FileSelector(f"{folder}/{account}")):
                if file.type == fs.FileType.File:
                    yield int(account), file.base_name, file.mtime_ns

    def initialOffset(self) -> dict:
        return {"until": 0}

    def latestOffset(self) -> dict:
        # Others may still get the time of a file that has just changed.
        settled = time.time_ns() - int(self.settled * 1e9)
        return {"until": max((changed for *_, changed in self._files(self._accounts()) if changed <= settled), default=0)}

    def partitions(self, start: dict, end: dict) -> list[Arrived]:
        accounts = self._accounts()
        return [
            Arrived(accounts[at : at + FOLDERS_PER_TASK], start["until"], end["until"])
            for at in range(0, len(accounts), FOLDERS_PER_TASK)
        ]

    def read(self, partition: Arrived) -> Iterator[tuple[int, str, int]]:
        yield from (f for f in self._files(partition.accounts) if partition.after < f[2] <= partition.until)


class StatementArrivals(DataSource):
    """``spark.readStream.format("statement_arrivals").load(root)``: account_id, file_name, changed_ns of each file.

    Option ``settled``: for how many seconds a file must have been left alone
    (default 0.5).
    """

    @classmethod
    def name(cls) -> str:
        return "statement_arrivals"

    def schema(self) -> str:
        return "account_id bigint, file_name string, changed_ns bigint"

    def streamReader(self, schema: object) -> ArrivalReader:
        return ArrivalReader(self.options["path"].rstrip("/"), float(self.options.get("settled", 0.5)))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(StatementArrivals)
