"""The item catalog: rotation batch files and the daily rotation."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_SCHEMA = "batch_id int, entry_pos int, market_hash_name string, paint_index int"
_BATCH_FILE = re.compile(r"batch_(\d+)_skins\.ya?ml$")


def read_catalog(files: DataFrame) -> DataFrame:
    """Catalog entries from batch files ``batch_N_skins.yaml`` (``file_name``, ``content``).

    Each file is parsed as YAML inside the task that reads it; repeats are
    kept and ``entry_pos`` is the 0-based place in the file's list.
    """
    pattern = _BATCH_FILE.pattern

    # Defined here so that it is shipped to the workers by value.
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import re as _re

        import pandas as _pd
        import yaml

        batch_file = _re.compile(pattern)
        for pdf in batches:
            out = []
            for file_name, content in zip(pdf["file_name"], pdf["content"]):
                m = batch_file.search(file_name or "")
                if m is None:
                    continue
                doc = yaml.safe_load(content or "") or {}
                for pos, entry in enumerate(doc.get("skins") or []):
                    entry = entry or {}
                    name = entry.get("market_hash_name")
                    paint = entry.get("paint_index")
                    out.append((int(m.group(1)), pos, None if name is None else str(name),
                                None if paint is None else int(paint)))
            yield _pd.DataFrame(out, columns=["batch_id", "entry_pos", "market_hash_name", "paint_index"]).astype(
                {"batch_id": "int32", "entry_pos": "int32", "paint_index": "Int32"})

    return files.select("file_name", "content").mapInPandas(entries, CATALOG_SCHEMA)


def batch_count(files: DataFrame) -> int:
    """Number of rotation batch files."""
    return files.filter(F.col("file_name").rlike(_BATCH_FILE.pattern)).count()


def rotation_batch(runs: DataFrame, catalog: DataFrame, n_batches: int) -> DataFrame:
    """Catalog entries due on each run: batch ``day of month % n_batches`` of its interval end.

    The catalog is a few thousand entries; adaptive execution broadcasts it
    once its measured size allows.
    """
    due = runs.select("run_id", F.to_date("data_interval_end").alias("snapshot_date"),
                      F.pmod(F.dayofmonth("data_interval_end"), F.lit(n_batches)).cast("int").alias("batch_id"))
    return (due.join(catalog, "batch_id")
               .select("run_id", "snapshot_date", "batch_id", "entry_pos", "market_hash_name", "paint_index"))
