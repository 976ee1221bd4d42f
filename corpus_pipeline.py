"""From raw documents to encoded training data in five stages.

``STAGES`` lists them in order.  Each takes the session, the documents that the stage
before it left, and the folder of the source tables; ``run`` writes every result to the
session's shared checkpoint folder and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickvault.llm import bpe, exact_dedup, mixing, quality, simhash
from clickvault.llm.queries import encoding_digests
from clickvault.session import new_run_dir, read_table


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that quality selection keeps."""
    scored = quality.score_quality(docs, read_table(spark, tables_dir, "labels"))
    return scored.where("kept").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the proportions of the source weights, repeated where a source is small."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded bytes."""
    return encoding_digests(bpe.decode(bpe.encode(docs.select("doc_id", "text"))))


STAGES = [
    ("select quality", select_quality),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "_"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
