"""Reading account folders of statement CSV exports in mixed encodings.

Each account has a folder of CSV files; files differ in encoding (UTF-16
either byte order with a byte-order mark, UTF-8 with or without one,
Latin-1) and in header order, and may lack some columns. The deliveries
table says which files are current, so the reader needs no folder listing:
a Spark job over the delivery rows opens each file on an executor through
PyArrow's filesystem layer (local, HDFS, S3, ...), detects its encoding from
its bytes, parses it with Python's csv module and emits one row per data row
with the standard fields matched by header name.
Spark's own file sources skip names starting with '_', which are valid
statement names here; this reader opens them like any other.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Callable, Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from kontobook.schema import HEADER_TO_COLUMN, NULL_TOKENS, STANDARD_HEADERS, STATEMENT_SUFFIX

RAW_ROW_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("booking_date", T.StringType()),
        T.StructField("partner_name", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("booking_details", T.StringType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
    ]
)

#: Rows that are known by their file's name.
FILE_ROW_SCHEMA = T.StructType([*RAW_ROW_SCHEMA.fields[:-1], T.StructField("file_name", T.StringType())])

_STANDARD_COLUMNS = [HEADER_TO_COLUMN[h] for h in STANDARD_HEADERS]
_MISSING = set(NULL_TOKENS)

#: Files that a task reads, unless there are too few for all tasks.
FILES_PER_TASK = 1000
ROWS_PER_BATCH = 10_000

# The parsing functions run in Python workers; ship them by value so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_statement(raw: bytes) -> str:
    """Text of a statement file: by its byte-order mark, else UTF-8 if valid, else Latin-1.

    Of a UTF-16 file that was cut off or damaged, all readable characters count;
    a damaged UTF-8 file is read as Latin-1.
    """
    if raw.startswith((b"\xff\xfe", b"\xfe\xff")):
        return raw[: len(raw) // 2 * 2].decode("utf-16", "replace")
    raw = raw.removeprefix(b"\xef\xbb\xbf")
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return raw.decode("latin-1")


def statement_columns(text: str) -> tuple[list[str], int, dict[str, list[str | None]]]:
    """(header names, number of data rows, values of each standard column) of one CSV statement.

    Fields are matched by header name; a whole-field missing marker or an
    absent column gives None. Quoted fields keep commas, quotes and line breaks.
    """
    csv.field_size_limit(sys.maxsize)  # details may be of any length
    records = csv.reader(io.StringIO(text, newline=""))
    header = next(records, [])
    rows = [record for record in records if record]
    fields = list(zip_longest(*rows))
    columns = {}
    for name, column in zip(STANDARD_HEADERS, _STANDARD_COLUMNS):
        values, *others = [f for f, title in zip(fields, header) if title == name][::-1] or [[None] * len(rows)]
        # Of several columns of one name, the last that a row has counts.
        for other in others:
            values = [earlier if value is None else value for value, earlier in zip(values, other)]
        columns[column] = [None if value in _MISSING else value for value in values]
    return header, len(rows), columns


def parse_statement(text: str) -> tuple[list[str], list[dict[str, str | None]]]:
    """(header names, data rows as {standard column: value}) of one CSV statement; see statement_columns."""
    header, _, columns = statement_columns(text)
    return header, [dict(zip(columns, values)) for values in zip(*columns.values())]


def _folder(root: str) -> tuple:
    """The file system that holds ``root``, and the folder's path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root)


def _parser(root: str, row: T.StructType = RAW_ROW_SCHEMA) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = to_arrow_schema(row)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows of each file; those of small files travel together, a large file's in several batches."""
        filesystem, folder = _folder(root)
        waiting, headers = {name: [] for name in schema.names}, []

        def rows() -> Iterator[pa.RecordBatch]:
            if "headers" in waiting:
                waiting["headers"] = pa.array(headers, pa.list_(pa.string())).take(pa.array(waiting["headers"], pa.int64()))
            yield from pa.Table.from_pydict(waiting, schema).to_batches(ROWS_PER_BATCH)

        for file in (file for batch in batches for file in batch.to_pylist()):
            with filesystem.open_input_stream(f"{folder}/{file['path']}") as stream:
                header, n, columns = statement_columns(decode_statement(stream.read()))
            same = {"account_id": file["account_id"], "file_id": file["file_id"], "headers": len(headers)}
            same["file_name"] = file["path"].partition("/")[2]
            columns |= {"line_no": range(1, n + 1)} | {name: [value] * n for name, value in same.items()}
            for name, values in waiting.items():
                values += columns[name]
            headers.append(header)
            if len(waiting["line_no"]) >= ROWS_PER_BATCH:
                yield from rows()
                waiting, headers = {name: [] for name in schema.names}, []
        yield from rows()

    return parse


def _header_reader(root: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The different headers of a task's files, from the beginning of each; the names looked for are plain ASCII."""
        filesystem, folder = _folder(root)
        headers = set()
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with filesystem.open_input_stream(f"{folder}/{path}") as stream:
                start = stream.read(1 << 16)
            wide = start[:2] in (b"\xff\xfe", b"\xfe\xff")
            text = start[: len(start) // 2 * 2].decode("utf-16", "replace") if wide else start.decode("latin-1")
            headers.add(tuple(next(csv.reader(io.StringIO(text.removeprefix("ï»¿"), newline="")), [])))
        if headers:
            yield pa.RecordBatch.from_pydict({"headers": [list(h) for h in headers]}, pa.schema({"headers": pa.list_(pa.string())}))

    return read


def read_statement_folders(root: str, deliveries: DataFrame, files_per_task: int = FILES_PER_TASK) -> DataFrame:
    """Raw text rows of every delivered file ``root/<account_id>/<file_name>``.

    ``deliveries`` holds (account_id, file_id, file_name) of the files to read,
    normally current_deliveries. Files are spread over tasks by their number,
    whatever the delivery table's partitioning. Raises when a standard header is
    absent from every file, since the ledger could not be built; a file without
    data rows counts with its headers. No files give no rows.
    """
    tasks = max(deliveries.sparkSession.sparkContext.defaultParallelism, -(-deliveries.count() // files_per_task))
    root = root.rstrip("/")
    path = F.concat_ws("/", F.col("account_id").cast("string"), "file_name")
    paths = deliveries.select("account_id", "file_id", path.alias("path")).repartition(tasks, "file_id")
    check_standard_headers(paths.select("path").mapInArrow(_header_reader(root), "headers array<string>"))
    return paths.mapInArrow(_parser(root, RAW_ROW_SCHEMA), RAW_ROW_SCHEMA)


def parse_statement_files(root: str, files: DataFrame) -> DataFrame:
    """Raw text rows of files (account_id, file_id, file_name) below ``root``, whatever headers they have.

    Each row has its file's name. Rows are numbered here, so there are no copies.
    """
    path = F.concat_ws("/", F.col("account_id").cast("string"), "file_name")
    paths = files.select("account_id", "file_id", path.alias("path"))
    return paths.mapInArrow(_parser(root.rstrip("/"), FILE_ROW_SCHEMA), FILE_ROW_SCHEMA)


def list_statement_files(spark: SparkSession, root: str) -> DataFrame:
    """(account_id, file_name, file_id) of every '.csv' file in the account folders below ``root``.

    The driver lists the account folders, executors the files in them. Names
    that begin with '_' count, which Spark's own listing would skip. ``file_id``
    is a hash of the other two.
    """
    from pyarrow import fs

    def names(path: str, kind: fs.FileType) -> list[str]:
        filesystem, folder = _folder(path)
        return [f.base_name for f in filesystem.get_file_info(fs.FileSelector(folder)) if f.type == kind]

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = pa.schema({"account_id": pa.int64(), "file_name": pa.string()})
        for account in (account for batch in batches for account in batch["account"].to_pylist()):
            found = [n for n in names(f"{root}/{account}", fs.FileType.File) if n.endswith(STATEMENT_SUFFIX)]
            yield pa.RecordBatch.from_pydict({"account_id": [int(account)] * len(found), "file_name": found}, listed)

    root = root.rstrip("/")
    accounts = [(n,) for n in names(root, fs.FileType.Directory) if n.isdigit()]
    listed = spark.createDataFrame(accounts, "account string").mapInArrow(files, "account_id long, file_name string")
    return listed.withColumn("file_id", F.xxhash64("account_id", "file_name"))


def check_standard_headers(rows: DataFrame) -> None:
    """Fail when there are files and a standard header appears in none of them."""
    seen = rows.select(F.explode(F.array_append("headers", F.lit(None))).alias("h")).distinct()
    seen = {r.h for r in seen.where(F.col("h").isNull() | F.col("h").isin(*STANDARD_HEADERS)).collect()}
    missing = set(STANDARD_HEADERS) - seen
    if seen and missing:
        raise ValueError(f"standard headers absent from every file: {sorted(missing)}")
