"""The operators applied to the tables of a folder.

Each function takes the session and a folder with one Parquet table per name
(``documents``, ``labels``, ``embeddings``) and returns one row per document, or per
result of a search, over the whole table.  Long texts and lists are returned as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickvault.llm import (
    bpe,
    exact_dedup,
    language,
    line_dedup,
    mixing,
    personal_data,
    quality,
    simhash,
    token_counts,
    vector_search,
    whitening,
)
from clickvault.session import read_table


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every text and the bytes they decode to: number and SHA-256 digests."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encoding_digests(bpe.decode(bpe.encode(docs)))


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens and digests of the columns ``ids`` and ``decoded``."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, and where it is."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    direct = F.filter("spans", lambda s: s["kind"] != personal_data.TERM)
    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(listed(direct).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return exact_dedup.mark_copies(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per document, lines dropped as repeated in ten or more documents, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight of every document and whether quality selection keeps it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    scored = quality.score_quality(docs, read_table(spark, tables_dir, "labels"))
    return scored.select("doc_id", "log_weight", "sample_key", "kept")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with the size and target of its source."""
    plan = mixing.plan_mix(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "fingerprint", "component_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is never learnt from."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify_language(docs, fold != 0)
    return found.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the four directions of largest variance, in standard deviations."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))
