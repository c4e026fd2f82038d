"""The operators applied to whole tables, with production parameters.

Every job takes ``(spark, source_dir)``, where ``source_dir`` is a folder of
Parquet tables, and returns one row per document or vector unless it says otherwise.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontobook.llm.embedding_dedup import near_duplicate_vectors
from kontobook.llm.exact_dedup import exact_duplicates, with_single_spaces
from kontobook.llm.katz_scoring import fit_katz, score_texts
from kontobook.llm.language_id import fit_filters, identify_language
from kontobook.llm.mixing import draw_mixture
from kontobook.llm.packing import pack_examples
from kontobook.llm.page_text import visible_text
from kontobook.llm.secret_scan import RULES, findings_by_path, scan_new_blobs
from kontobook.llm.sharding import draw_shard, number_in_shard
from kontobook.llm.simhash_dedup import near_duplicate_groups
from kontobook.session import checkpoint_root

#: Eight shards on four racks in two regions, and a ninth that opens a region of its own.
EIGHT_SHARDS = [(f"region{i // 4}", f"rack{i // 2}", i, 1.0) for i in range(8)]
NINE_SHARDS = [*EIGHT_SHARDS, ("region2", "rack4", 8, 1.0)]


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def id_remainder(id_col: str, divisor: int) -> Column:
    """Splits documents into folds by the CRC-32 of their id's digits."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = pack_examples(_table(spark, source_dir, "documents"), max_tokens=4096)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources in weights 5, 2, 1 takes, repeats counted, and for which shards."""
    draws, sizes = draw_mixture(_table(spark, source_dir, "documents"))
    taken = draws.groupBy("doc_id").agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("shard", "words"))).alias("shards")
    )
    return sizes.join(taken, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("shards", F.array().cast("array<struct<shard:int,words:bigint>>")).alias("shards"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is held out from learning."""
    docs = _table(spark, source_dir, "documents").withColumn("held_out", id_remainder("doc_id", 3) == 1)
    filters = fit_filters(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", identify_language(F.col("text"), filters).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of 0.98 or more."""
    return near_duplicate_vectors(_table(spark, source_dir, "embeddings"))


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: their number by kind, their spans and a digest of the spans."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    ledger = f"{checkpoint_root(spark)}/secret-ledger-{uuid4().hex}"
    scan_new_blobs(docs, ledger)
    spans = F.col("secret_spans")
    joined = F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return findings_by_path(docs, ledger).select(
        "doc_id",
        *[F.size(F.filter(spans, _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in RULES],
        F.sha2(joined, 256).alias("base_sha256"),
        joined.alias("spans"),
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard once there is one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = _table(spark, source_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        draw_shard(F.col("doc_id"), EIGHT_SHARDS).alias("shard"),
        draw_shard(F.col("doc_id"), NINE_SHARDS).alias("grown_shard"),
    )
    return number_in_shard(placed, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard"
    )


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by SimHash over four-word shingles, at most four bits apart."""
    return near_duplicate_groups(_table(spark, source_dir, "documents"), shingle_words=4, radius=4)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return _table(spark, source_dir, "pages").select("page_id", "url", visible_text(F.col("html")).alias("text"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document by a Katz model; a seventh of the documents is held out from it."""
    docs = _table(spark, source_dir, "documents").withColumn("held_out", id_remainder("doc_id", 7) == 2)
    model = fit_katz(docs.where(~F.col("held_out")), f"{checkpoint_root(spark)}/katz-{uuid4().hex}")
    return score_texts(docs, model).select(
        "doc_id",
        (id_remainder("doc_id", 7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def exact_document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with equal texts, however they are spaced, with a digest of each text."""
    docs = _table(spark, source_dir, "documents")
    digest = F.sha2(with_single_spaces(F.col("text")).cast("binary"), 256)
    return exact_duplicates(docs.select("doc_id", "text", digest.alias("text_sha256")), carry=["text_sha256"])
