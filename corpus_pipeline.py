"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables that
the stage needs beside the documents, and works on what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightdesk.llm import contamination, digests, quality, queries, simhash
from freightdesk.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines read like those of documents labelled good."""
    model = queries.quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.keep_good(docs, model)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return digests.without_copies(docs, queries.new_index(docs))


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id."""
    return simhash.without_near_duplicates(docs)


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return contamination.without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The places of all documents' tokens in training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("benchmark passages", unseen_by_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
