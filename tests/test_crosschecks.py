"""Tests that each query with cross-check SQL matches the SQL's results on sample and dirty data."""

import importlib
import inspect
from pathlib import Path

import pytest

import askmill
from askmill.crosscheck import get_crosscheck_sql
from tests.comparison import start_comparisons

PACKAGE_DIR = Path(askmill.__file__).parent


def _discover_queries() -> dict:
    queries = {}
    for file in sorted(PACKAGE_DIR.rglob("queries.py")):
        module = importlib.import_module(
            ".".join(file.relative_to(PACKAGE_DIR.parent).with_suffix("").parts)
        )
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and get_crosscheck_sql(function):
                queries[name] = function
    return queries


QUERIES = _discover_queries()


@pytest.fixture(scope="module")
def outcomes(spark, request):
    yield from start_comparisons(spark, request, QUERIES)


def test_every_sql_file_has_a_matching_query():
    assert {file.stem for file in PACKAGE_DIR.rglob("*.sql")} - {"crosscheck"} == set(
        QUERIES
    )
