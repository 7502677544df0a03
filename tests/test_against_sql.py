"""Check that every query with a reference SQL statement matches DuckDB's result for that statement."""

import importlib
import pkgutil

import pytest

from keelwatch import plans
from keelwatch.operators import staging
from tests.support import assert_same_rows, get_data_dir, run_sql


def discover_sql_queries():
    module_names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for module_name in sorted(
        name for name in module_names if f"{name}_sql" in module_names
    ):
        query_module = importlib.import_module(f"keelwatch.plans.{module_name}")
        for name, sql in vars(
            importlib.import_module(f"keelwatch.plans.{module_name}_sql")
        ).items():
            query = getattr(query_module, name.lower(), None)
            if name.isupper() and not name.startswith("_") and callable(query):
                yield pytest.param(query, sql, id=name.lower())


@pytest.mark.parametrize(("query", "sql"), list(discover_sql_queries()))
def test_matches_sql_on_dirty_tables(spark, dirty, query, sql):
    expected = run_sql(dirty, sql)
    assert expected
    assert_same_rows(query(spark, dirty), expected)


@pytest.mark.parametrize(("query", "sql"), list(discover_sql_queries()))
def test_matches_sql_on_small_groups_without_broadcasts(spark, query, sql, monkeypatch):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", -1)
    data_dir = get_data_dir("sf0.001")
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql))
