"""Test that each query with a reference SQL statement matches that statement's result in DuckDB."""

import pkgutil
from functools import partial
from importlib import import_module

import pytest

from candlemill import queries
from tests.comparing import assert_same_rows, connect_duckdb


def _queries_with_sql():
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not module.name.endswith("_sql"):
            statements = vars(import_module(f"{module.name}_sql"))
            for name, query in vars(import_module(module.name)).items():
                if (
                    callable(query)
                    and not name.startswith("_")
                    and name.upper() in statements
                ):
                    yield name, (query, statements[name.upper()])


CASES = dict(_queries_with_sql())


def _assert_agreement(spark, tables: str, name: str) -> None:
    query, sql = CASES[name]
    assert_same_rows(query(spark, tables), connect_duckdb(tables).sql(sql))


def test_discovers_reference_sql_statements():
    assert len(CASES) >= 69


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_sample_data(spark, sample_tables, with_siblings, name):
    with_siblings(partial(_assert_agreement, spark, sample_tables))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_edge_cases_with_large_scale_plans(
    spark, awkward_tables, with_siblings, name
):
    with_siblings(partial(_assert_agreement, spark, awkward_tables))
