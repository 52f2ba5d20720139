"""Each job with reference SQL returns the same rows as DuckDB on the same tables."""

import os

import pytest

from premia import jobs
from premia.oracle import reference_sql

from .compare import assert_same_rows, duck_rows
from .conftest import data_dir

NAMES = sorted(reference_sql())
# Jobs that append return this load's rows read back from the written table.
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    tables_dir = data_dir(folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    cols, data = duck_rows(tables_dir, reference_sql()[name])
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), cols, data)
