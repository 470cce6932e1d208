"""From raw documents to packed training sequences.

Each stage works on what the one before it kept.  Between stages the documents
are stored as Parquet in the shared checkpoint folder, so a lost executor costs
no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freight_signals.llm.exact_dedup import drop_exact_duplicates
from freight_signals.llm.language_id import UNDETERMINED, fit_language_model, identify_languages
from freight_signals.llm.packing import pack_documents
from freight_signals.llm.pii import redact_documents
from freight_signals.llm.simhash_dedup import drop_near_duplicates
from freight_signals.llm.token_counts import token_counts
from freight_signals.session import work_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language and fill in missing languages.

    If no document has a language to learn from, all texts with a letter stay.
    """
    model = fit_language_model(docs, F.lit(True))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    labelled = identify_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return labelled.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of nearly identical texts."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    redacted = redact_documents(docs)
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the tokens of all documents to training sequences."""
    return pack_documents(token_counts(docs.select("doc_id", "text")))


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
