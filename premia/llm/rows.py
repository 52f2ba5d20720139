"""Document tables whose ids are missing or repeated, or whose other columns have any name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.session import stage

DOCUMENT_COLUMNS = ("doc_id", "text", "source", "n_chars")  # those that operators read or change


def ids_differ(docs: DataFrame) -> bool:
    """Whether ``doc_id`` tells all rows apart."""
    return docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("doc_id is null or n > 1").isEmpty()


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, a number for each row in the order of ``doc_id``, nulls last.

    The rows are written out, so every later reader sees the same numbers.
    """
    order = F.col("doc_id").asc_nulls_last(), F.xxhash64("text").asc()
    rows = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    return stage(rows.withColumn("row_key", F.monotonically_increasing_id()), "numbered-rows")


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_key``, which differs in every row: ``doc_id`` where that does, else a number."""
    return docs.withColumn("row_key", F.col("doc_id").cast("bigint")) if ids_differ(docs) else numbered(docs)


def keyed_by_row(rows: DataFrame) -> DataFrame:
    """The rows of :func:`with_row_key` with the key as their ``doc_id``."""
    return rows.withColumn("doc_id", F.col("row_key")).drop("row_key")


def report_rows(docs: DataFrame, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``report(docs)``, which has a row per document, also where documents share a ``doc_id`` or have none.

    Every row then counts as a document of its own and is reported under the ``doc_id`` it came with.
    """
    if ids_differ(docs):
        return report(docs)
    rows = numbered(docs)
    found = report(keyed_by_row(rows))
    ids = rows.select(F.col("row_key"), F.col("doc_id").alias("given_id"))
    return (found.withColumnRenamed("doc_id", "row_key").join(ids, "row_key")
            .select(F.col("given_id").alias("doc_id"), *[c for c in found.columns if c != "doc_id"]))


def change_rows(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)``, which returns documents, with all columns that it doesn't know carried along unseen.

    So a column of ``docs`` may have the name of one that the change works with.  A column
    that the change adds replaces one of that name.
    """
    others = [c for c in docs.columns if c not in DOCUMENT_COLUMNS]
    known = [c for c in docs.columns if c in DOCUMENT_COLUMNS]
    out = change(docs.select(*known, F.struct(*others).alias("others")) if others else docs)
    added = [c for c in out.columns if c not in (*known, "others")]
    carried = [F.col("others")[c].alias(c) if c in others else F.col(c) for c in docs.columns if c not in added]
    return out.select(*carried, *added)
