"""Prepare a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
is written as Parquet and read again as the next stage's documents, so a lost
executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from premia.llm import bpe, decontamination, line_rules, near_duplicates, secrets
from premia.session import stage
from premia.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop short, repetitive and depleted documents, and the lines that a host repeats everywhere."""
    return line_rules.clean_documents(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_per_group(docs)


def benchmark_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold questions of the table ``benchmark``."""
    return decontamination.decontaminate(docs, read_table(spark, tables_dir, "benchmark"))


def secret_removal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return secrets.redact_secrets(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every text: ``doc_id`` and the token ids ``ids``."""
    return bpe.encode_documents(docs, bpe.read_ranks())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark removal", benchmark_removal),
    ("secret removal", secret_removal),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
