"""From raw documents to packed training sequences.

Each stage takes all rows that the one before it kept and returns the columns
of ``documents``; the last returns pieces of training sequences.  Between
stages the rows are written below the shared folder and read again, so a later
stage never repeats an earlier one.  What a stage stored for its own use is
removed once its rows are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import exact_dedup, packing, pii, quality, queries, simhash
from strata.llm.tokens import vocabulary_file
from strata.workspace import fresh_dir, temporary_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality ranking rejects."""
    return quality.keep_good(docs, queries.learned_quality(docs, folder))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew."""
    masked = pii.mask_personal_data(docs, pii.learn(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    # Worker processes live on for later stages and runs, and so does what they remember.
    return packing.pack_documents(docs, vocabulary_file("byte_bpe_50k.json"), kept_units=100_000)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = queries.documents(spark, folder)
    for name, stage in STAGES[:-1]:
        path = fresh_dir(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            kept = stage(spark, docs, folder)
            kept.write.parquet(path)
        docs = spark.read.schema(kept.schema).parquet(path)
    return STAGES[-1][1](spark, docs, folder)
