"""The text operators applied to whole tables: ``(spark, folder) -> DataFrame``.

``documents`` has ``doc_id`` and ``text``; ``pages`` has ``page_id`` and ``url``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, exact_dedup, packing, pii, quality, repeats, simhash, token_files, url_rules, warc, winnowing
from strata.llm.tokens import vocabulary_file
from strata.workspace import fresh_dir

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the document that stays of its group of equal texts."""
    return exact_dedup.mark_copies(documents(spark, folder))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host, path, deciding rule and verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, that of an edited copy, and their likeness."""
    return winnowing.fingerprint_edits(documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near copies."""
    return simhash.near_duplicates(documents(spark, folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each piece of a document in the training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(documents(spark, folder), vocabulary_file("byte_bpe_50k.json"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens and digests of its ids and of the decoded bytes."""
    rows = bpe.encode_documents(documents(spark, folder), vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and describe each one as read from them."""
    path = fresh_dir(spark, "token-files")
    token_files.write_tokens(documents(spark, folder), path, vocabulary_file("byte_bpe_50k.json"))
    return token_files.read_tokens(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of words, of those in repeated passages, and a digest of the rest."""
    return repeats.remove_repeats(documents(spark, folder)).drop("kept")


def learned_quality(docs: DataFrame, folder: str) -> quality.Ranking:
    """Quality ranking learned from four fifths of the labels; the other fifth is held out."""
    labels = docs.sparkSession.read.parquet(f"{folder}/labels.parquet")
    return quality.learn(docs, labels.filter(~held_out()))


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score and the verdict that follows from it."""
    docs = documents(spark, folder)
    scores = quality.score(docs, learned_quality(docs, folder))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= quality.CUT).cast("int").alias("predicted"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's personal data: counts and digest of the well-formed pieces, and all spans."""
    docs = documents(spark, folder)
    found = pii.find_personal_data(docs, pii.learn(docs))
    order = F.array(*[F.lit(kind) for kind in pii.KINDS])
    ranked = F.transform(
        F.concat("base", "added"), lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("rank"), s["end"], s["kind"])
    )
    return found.select(
        "doc_id",
        *[_count("base", kind).alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(ranked)).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and describe each record as read from them."""
    path = fresh_dir(spark, "web-archives")
    warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
