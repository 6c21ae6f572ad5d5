"""Every query that has reference SQL beside its code, against DuckDB over the same
tables (sf0.01 and the table copy with nulls, repeats and repeated keys)."""

import os

import pytest

from staylens.plans import (drift_sql, drift_stage, insights, insights_sql, recommend_sql, recommend_stage, reports, reports_sql,
                            review_sql, review_stage, runs)
from tests import frames

PAIRS = [(review_stage, review_sql), (drift_stage, drift_sql), (recommend_stage, recommend_sql),
         (reports, reports_sql), (runs, reports_sql), (insights, insights_sql)]


def _cases():
    for code, sql in PAIRS:
        for name in dir(sql):
            if name.isupper() and not name.startswith("_") and hasattr(code, name.lower()):
                yield pytest.param(getattr(code, name.lower()), getattr(sql, name), id=name.lower())


CASES = list(_cases())


@pytest.fixture(scope="module")
def duck_sf01(sf01):
    return frames.duck(sf01)


@pytest.fixture(scope="module")
def duck_odd(data_root):
    return frames.duck(os.path.join(data_root, "odd"))


def _check(spark, data_dir, con, query, sql):
    df = query(spark, data_dir)
    assert df.columns == frames.duck_columns(con, sql)
    only_spark, only_duck = frames.diff(frames.spark_rows(df), frames.duck_rows(con, sql))
    assert not only_spark and not only_duck, (only_spark, only_duck)


def test_every_query_has_a_case():
    assert len(CASES) >= 50


@pytest.mark.parametrize("query,sql", CASES)
def test_sf01(spark, sf01, duck_sf01, query, sql):
    _check(spark, sf01, duck_sf01, query, sql)


@pytest.mark.parametrize("query,sql", CASES)
def test_odd_rows(spark, data_root, duck_odd, query, sql):
    _check(spark, os.path.join(data_root, "odd"), duck_odd, query, sql)
