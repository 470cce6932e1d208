"""Corpus jobs over a folder of tables, one Parquet file or folder each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freight_signals.llm.common import stored
from freight_signals.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates
from freight_signals.llm.hnsw import nearest_neighbours
from freight_signals.llm.language_id import fit_language_model, identify_languages
from freight_signals.llm.merge_dropout import encode_documents
from freight_signals.llm.packing import pack_documents
from freight_signals.llm.pii import KINDS, find_personal_data, span_labels
from freight_signals.llm.quality import document_statistics, fit_quality_model, score_quality
from freight_signals.llm.secret_ledger import finding_labels, scan_history
from freight_signals.llm.simhash_dedup import near_duplicates
from freight_signals.llm.spelling import spelling_variants
from freight_signals.llm.token_counts import token_counts
from freight_signals.llm.whitening import whiten_vectors
from freight_signals.llm.wrappers import extract_main_text
from freight_signals.session import work_folder

# Reference SQL that a job can be compared with.
__all__ = ["EXACT_DUPLICATES_SQL"]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Number of a document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of identical texts stays."""
    return exact_duplicates(_table(spark, tables_dir, "documents")).drop("row_no")


def simhash_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, tables_dir, "documents")).drop("row_no")


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of longest-match word pieces of every document."""
    return token_counts(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four folds of five; the fifth is held out."""
    documents = _table(spark, tables_dir, "documents")
    model = fit_language_model(documents, _fold(5) != 0)
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of several lengths."""
    return pack_documents(count_tokens(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is of good quality, fitted and calibrated on two folds of three; one is held out."""
    statistics = stored(document_statistics(_table(spark, tables_dir, "documents")))
    model = fit_quality_model(statistics, _table(spark, tables_dir, "labels"), _fold(3) == 0, _fold(3) == 2)
    return score_quality(statistics, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    spans = find_personal_data(_table(spark, tables_dir, "documents"))
    return spans.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(span_labels(KINDS), 256).alias("base_sha256"), span_labels((*KINDS, "other")).alias("spans"))


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as subword pieces, cut with merge dropout."""
    return encode_documents(_table(spark, tables_dir, "documents"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, tables_dir, "pages"))


def group_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frequent word with the form that it is probably a slip of."""
    return spelling_variants(_table(spark, tables_dir, "documents"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of secrets in every document, scanned with a new ledger."""
    ledger = f"{work_folder(spark, 'secrets')}/ledger"
    found = scan_history(_table(spark, tables_dir, "documents"), F.col("doc_id"), ledger)

    def of_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    kinds = ("assign", "access", "hex")
    return found.select(F.col("place").alias("doc_id"), *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
                        F.sha2(finding_labels(of_kind(*kinds)), 256).alias("base_sha256"), finding_labels(F.col("findings")).alias("spans"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading whitened coordinates of every embedding."""
    return whiten_vectors(_table(spark, tables_dir, "embeddings"), "embedding", ["vec_id"])
