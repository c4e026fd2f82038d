"""Secret scanning with a ledger of scanned contents."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kind: pattern, and the group whose length must reach a minimum. A changed rule gets a new version.
RULE_VERSION = 1
RULES = {
    "assign": (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", re.ASCII, 0, 16),
    "hex": (r"[0-9a-f]+", re.ASCII, 0, 32),
}
SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER = f"blob string, rule_version int, spans {SPANS}"


def find_secrets(text: str, rules: dict = RULES) -> list[tuple[str, int, int]]:
    """Spans ``kind, start, end`` by start, then kind as listed; code points, end exclusive."""
    found = []
    for order, (kind, (pattern, flags, group, least)) in enumerate(rules.items()):
        # Only runs of a single class can skip short matches early: no other match begins inside them.
        if pattern.endswith("]+") and pattern.startswith("["):
            pattern = f"{pattern[:-1]}{{{least},}}"
        for match in re.compile(pattern, flags).finditer(text):
            if len(match[group]) >= least:
                found.append((match.start(), order, kind, match.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Everything scanned so far; empty if no scan has written to ``path``."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(path)


def scan_new_blobs(versions: DataFrame, ledger_path: str, text_col: str = "text", rule_version: int = RULE_VERSION) -> None:
    """Scans each distinct content the ledger lacks for this rule version, and adds it to the ledger.

    A content is named by its SHA-256; null counts as the empty text. However
    many paths or commits hold a content, it is scanned once, and copies merge
    before the shuffle. A scan that failed halfway leaves the ledger as it was:
    Spark commits the new files together.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] for t in frame["text"]]
            yield pd.DataFrame({"blob": frame["blob"], "rule_version": rule_version, "spans": spans})

    spark = versions.sparkSession
    known = read_ledger(spark, ledger_path).where(F.col("rule_version") == rule_version).select("blob")
    text = F.coalesce(F.col(text_col), F.lit(""))
    (
        versions.select(blob_name(text).alias("blob"), text.alias("text"))
        .dropDuplicates(["blob"])
        .join(known, "blob", "left_anti")
        .mapInPandas(scan, LEDGER)
        .write.mode("append")
        .parquet(ledger_path)
    )


def blob_name(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def findings_by_path(
    versions: DataFrame, ledger_path: str, text_col: str = "text", rule_version: int = RULE_VERSION
) -> DataFrame:
    """All rows and columns of ``versions`` with ``secret_spans``, what the ledger holds for their content.

    Contents without a secret, or not scanned yet, have an empty list. An older
    column ``secret_spans`` is replaced. Only contents with findings enter the join.
    """
    found = (
        read_ledger(versions.sparkSession, ledger_path)
        .where((F.col("rule_version") == rule_version) & (F.size("spans") > 0))
        .groupBy("blob")
        .agg(F.first("spans").alias("spans"))
    )
    rows = versions.drop("secret_spans").select(F.struct("*").alias("row"), blob_name(F.col(text_col)).alias("blob"))
    none = F.array().cast(SPANS)
    return rows.join(found, "blob", "left").select("row.*", F.coalesce("spans", none).alias("secret_spans"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span, overlapping ones merged, replaced by ``mark``."""

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_redacted(t, s, mark) for t, s in zip(texts, found)])

    # Spark would evaluate a deterministic function again for every use of its result.
    return F.when(F.size(spans) > 0, replaced.asNondeterministic()(text, spans)).otherwise(text)


def _redacted(text: str | None, spans: list, mark: str) -> str | None:
    if text is None:
        return None
    out, done = [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        if span["start"] >= done:
            out += [text[done : span["start"]], mark]
        done = max(done, span["end"])
    return "".join([*out, text[done:]])
