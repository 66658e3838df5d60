"""Every report with specification SQL gives the same rows in Spark and in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from silverline.plans import catalog, jobs
from silverline.plans.spec_sql import SPEC_SQL, SPEC_SQL_WITHOUT_RUN_TIME
from tests.conftest import assert_same_rows, duck_views

ORDERED = {"rejected_rows"}  # sorted by entity, then id with NULLs first


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SPEC_SQL))
def test_matches_spec_sql(spark, data_root, folder, name):
    sf_dir = os.path.join(data_root, folder)
    if not os.path.isdir(sf_dir):
        pytest.skip(f"{folder} is not present")
    module = catalog if hasattr(catalog, name) else jobs if hasattr(jobs, name) else None
    if module is None:
        pytest.skip(f"{name} needs input delivered over time; compared with its batch equivalent elsewhere")
    df = getattr(module, name)(spark, sf_dir)
    con = duckdb.connect()
    duck_views(con, sf_dir)
    expected = con.execute(SPEC_SQL[name]).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected)
    if name in ORDERED:
        keys = [(r[0], r[1] is not None, r[1] if r[1] is not None else 0) for r in actual]
        assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SPEC_SQL_WITHOUT_RUN_TIME))
def test_tables_match_without_run_time(spark, data_root, folder, name):
    sf_dir = os.path.join(data_root, folder)
    if not os.path.isdir(sf_dir):
        pytest.skip(f"{folder} is not present")
    df = getattr(catalog, name)(spark, sf_dir).drop("_ingested_at")
    con = duckdb.connect()
    duck_views(con, sf_dir)
    expected = con.execute(SPEC_SQL_WITHOUT_RUN_TIME[name]).fetchall()
    assert df.columns == [d[0] for d in con.description]
    assert_same_rows([tuple(r) for r in df.collect()], expected)
