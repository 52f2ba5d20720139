"""Jobs on document tables: each takes ``(spark, tables_dir)`` and reads ``<tables_dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from premia.llm import (bpe, conversation_trie, decontamination, language_model, licences, line_rules, near_duplicates,
                        periodic_runs, quality_model, repeated_passages, secrets, surrogates, vector_duplicates)
from premia.sources.tables import read_table


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's byte-level BPE encoding and its decoding."""
    return bpe.round_trip_digests(read_table(spark, tables_dir, "documents"), bpe.read_ranks())


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, by fixed patterns and learned credential formats."""
    return secrets.secret_report(read_table(spark, tables_dir, "documents"))


def line_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return line_rules.judge_documents(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark questions, copied or with other values in them."""
    return decontamination.contaminated_documents(read_table(spark, tables_dir, "documents"),
                                                  read_table(spark, tables_dir, "benchmark"))


def surrogate_texts(spark: SparkSession, tables_dir: str, key: str = "premia") -> DataFrame:
    """Every document with its personal data replaced; outside trials ``key`` is a secret of the caller."""
    return surrogates.replace_personal_data(read_table(spark, tables_dir, "documents"), key)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Junk and toxicity scores of every document, learned from weak labellers and the table ``labels``."""
    return quality_model.classify(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under word counts and under the trained model."""
    return language_model.score_by_fold(read_table(spark, tables_dir, "documents"))


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of an earlier one."""
    return repeated_passages.passage_report(read_table(spark, tables_dir, "documents"))


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or granted in every document."""
    return licences.licence_report(read_table(spark, tables_dir, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The similar vectors of every vector in the table ``embeddings`` and its component."""
    return vector_duplicates.duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of the table ``conversations``."""
    return conversation_trie.prefix_trie(read_table(spark, tables_dir, "conversations"))


def text_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loops in every document: the number of runs, the longest lasting one and digests."""
    return periodic_runs.run_report(read_table(spark, tables_dir, "documents"))
