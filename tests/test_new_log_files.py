import os

from premia.plans import latest_table
from premia.sources.tables import read_table

from .conftest import data_dir


def test_merged_files_are_not_read_again(spark, tmp_path):
    log = read_table(spark, data_dir("sf0.001"), "sale_log")
    folder, table = str(tmp_path / "log"), str(tmp_path / "latest")
    read = lambda: spark.read.schema(log.schema).parquet(folder)
    log.filter("src_response_id % 2 = 0").coalesce(1).write.parquet(folder)
    latest_table.merge_new_files(read(), table)
    old = next(f for f in (tmp_path / "log").iterdir() if f.suffix == ".parquet")
    times = old.stat().st_atime_ns, old.stat().st_mtime_ns
    old.write_bytes(b"-" * old.stat().st_size)  # whoever opens it now fails
    (tmp_path / "log" / f".{old.name}.crc").unlink()
    os.utime(old, ns=times)
    log.filter("src_response_id % 2 = 1").coalesce(1).write.mode("append").parquet(folder)
    latest_table.merge_new_files(read(), table)
    latest_table.merge_new_files(read(), table)
    got = latest_table.read_latest(spark, table)
    assert got.count() == log.select("market_hash_name", "paint_index", "id").distinct().count()
