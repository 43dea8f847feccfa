"""Prepare a corpus for training: reject poor and toxic documents, keep one of near duplicates, remove
personal data and pack what is left into sequences.

Each stage takes (spark, docs, table_dir) and returns a DataFrame. It is written as Parquet and read again
before the next stage, which bounds what a lost executor costs. All stages but the last keep the columns of
``documents``; ``table_dir`` holds the labels that the two classifiers learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tejado.llm import near_duplicates, packing, personal_data, quality, toxicity
from tejado.llm.tables import documents, labels
from tejado.llm.word_tokens import tokenizer_path
from tejado.session import run_dir


def reject_poor(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    return quality.filter_documents(docs, labels(spark, table_dir))


def reject_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    return toxicity.filter_documents(docs, labels(spark, table_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.filter_documents(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of a fixed length."""
    return packing.pack_documents(docs, tokenizer=tokenizer_path())


STAGES = [
    ("quality", reject_poor),
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages applied to the documents of ``table_dir``."""
    docs, folder = documents(spark, table_dir), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, table_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
