"""Row-multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duck_rows(tables_dir: str, sql: str, tables=("sale_log", "sale_responses", "listing_snapshots",
                                                  "catalog_files", "schedule_runs")):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(spark_df, duck_cols, duck_data, ignore=()):
    cols = [c for c in duck_cols if c not in ignore]
    s_rows = Counter(tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect())
    d_rows = Counter(tuple(_norm(r[duck_cols.index(c)]) for c in cols) for r in duck_data)
    only_s, only_d = s_rows - d_rows, d_rows - s_rows
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only in Spark, e.g. {list(only_s)[:2]}; "
        f"{sum(only_d.values())} only in DuckDB, e.g. {list(only_d)[:2]}")
