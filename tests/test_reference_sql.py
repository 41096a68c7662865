"""Each query with reference SQL must return the same rows as that SQL run by
DuckDB over the same raw tables."""

import pytest

import frames
from starmart import jobs
from starmart.plans.reference_sql import ORACLE_SQL


@pytest.fixture(scope="module")
def con(tiny):
    return frames.duck(tiny)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, tiny, con, name):
    df = getattr(jobs, name)(spark, tiny)
    got = frames.rows_of_spark(df)
    want = frames.rows_of_sql(con, ORACLE_SQL[name], df.columns)
    assert not frames.diff(got, want), frames.diff(got, want)


@pytest.fixture(scope="module")
def odd_con(data_dir):
    return frames.duck(f"{data_dir}/odd")


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_odd_tables_match_reference_sql(spark, data_dir, odd_con, name):
    """Tables with NULLs, repeated rows and repeated keys, where every sales
    file and extract is rejected: empty marts must still answer correctly."""
    df = getattr(jobs, name)(spark, f"{data_dir}/odd")
    want = frames.rows_of_sql(odd_con, ORACLE_SQL[name], df.columns)
    assert not frames.diff(frames.rows_of_spark(df), want), frames.diff(frames.rows_of_spark(df), want)
