"""The training corpus, stage by stage: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents the stage before it kept,
and returns the columns of documents; the last one returns packed pieces.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontobook.llm.language_id import UNKNOWN, fit_filters, identify_language
from kontobook.llm.mixing import draw_mixture, write_order
from kontobook.llm.packing import pack_examples
from kontobook.llm.secret_scan import findings_by_path, redact, scan_new_blobs
from kontobook.llm.simhash_dedup import near_duplicate_groups
from kontobook.session import checkpoint_root

#: A text is rejected if its best language holds less than this share of its n-grams.
LEAST_LANGUAGE_SCORE = 0.2


def name_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets ``lang`` to the language found; texts without letters or in no known language go.

    The filters learn from the documents' own labels. Without any label no
    language is known, and nothing is rejected or renamed.
    """
    filters = fit_filters(docs)
    if not filters.languages:
        return docs
    found = docs.select(F.struct("*").alias("row"), identify_language(F.col("text"), filters).alias("found"))
    kept = found.where((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE))
    return kept.select(F.col("row").withField("lang", F.col("found.lang")).alias("row")).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group.

    Rows with an equal id are one document and stay together.
    """
    groups = near_duplicate_groups(docs, shingle_words=4, radius=4)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret with a mark; no document is dropped."""
    ledger = f"{checkpoint_root(spark)}/secret-ledger-{uuid4().hex}"
    scan_new_blobs(docs, ledger)
    clean = findings_by_path(docs, ledger).withColumn("text", redact(F.col("text"), F.col("secret_spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws the sources in weights 5, 2, 1: some documents repeat, some are left out, a few are cut."""
    draws, _ = draw_mixture(docs)
    return write_order(docs, draws).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096."""
    return pack_examples(docs, max_tokens=4096)


STAGES = [
    ("language ID", name_languages),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("secret scans", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored below the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    root = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
