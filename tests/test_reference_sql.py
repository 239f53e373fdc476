"""Every job with reference SQL returns exactly what its SQL states."""

import pytest

from churnlens.plans import jobs, reference_sql

from helpers import duckdb_rows, same_rows, spark_rows

NAMES = reference_sql.available()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, small_dir, name):
    job = getattr(jobs, f"{name}_job")
    df = job(spark, small_dir)
    cols, expected = duckdb_rows(small_dir, reference_sql.load(name))
    assert df.columns == cols
    assert same_rows(spark_rows(df), expected), name
