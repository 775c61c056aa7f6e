"""Each job with a reference SQL file agrees with DuckDB running that SQL on the same tables."""

import os
from pathlib import Path

import pytest

import airpulse
from airpulse.plans import jobs

from frames import assert_same_rows, duckdb_result, rows_of, spark_rows

SQL_FILES = sorted(Path(airpulse.__file__).parent.rglob("sql/*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("path", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_job_matches_reference_sql(spark, path, folder):
    # "odd" is a small copy of the tables with nulls, repeated rows and repeated keys.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job = getattr(jobs, path.stem)
    cols, actual = spark_rows(job(spark, data_dir))
    expected_df = duckdb_result(path.read_text(), data_dir)
    assert list(expected_df.columns) == cols
    assert_same_rows(actual, rows_of(expected_df, cols))
