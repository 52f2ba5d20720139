"""Structured Streaming jobs over landed responses and the sales log.

Every job reads newly landed files, keeps its progress in a checkpoint, and
writes from ``foreachBatch`` with outputs keyed by the micro-batch (load id
or key bucket), so a replayed micro-batch overwrites its own output and a
restart neither loses nor doubles rows.  No watermark is used: a fetch
returns an item's whole history, so old sales are normal and must not be
dropped; the merge-on-read rule resolves versions whatever their arrival
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_for(job: str, output: str) -> str:
    """Checkpoint folder of a stream: beside the table it maintains.

    Progress and table then live and move together, so a restart under other
    session settings continues where the table stands.
    """
    return f"{output.rstrip('/')}-{job}-checkpoint"


def file_stream(spark: SparkSession, source: str, **options) -> DataFrame:
    """A stream of the Parquet files landing at ``source`` (a folder or a glob)."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    for k, v in options.items():
        if v is not None:
            reader = reader.option(k, v)
    return reader.parquet(source)


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
