"""Test every query that has reference SQL against DuckDB, using both regular and edge-case rows."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_rows import copy_with_edge_case_rows
from tests.support import assert_same_table, run_sql
from visitcast.queries.catalog import all_queries

QUERIES = all_queries()

QUERIES_WITH_LOOKUPS = [
    "csv_header_inventory",
    "csv_session_ingest",
    "daily_visit_sequence",
    "geo_category_codes",
    "geo_repair_majority",
    "label_encode_sessions",
    "one_hot_encode_sessions",
    "returning_visitor_sessions",
    "session_features",
    "visitor_folds",
]


def statement_of(name):
    """Return the query's reference SQL constant from the sibling `_sql` module, or None if there is none."""
    module_name = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


@pytest.fixture(scope="module")
def tables(data_dir, tmp_path_factory):
    return copy_with_edge_case_rows(data_dir, tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="module")
def outcomes(spark, tables, request):
    """Return a completed future per selected query. They run concurrently as one small query leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, tables).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


@pytest.mark.parametrize("name", list(filter(statement_of, QUERIES)))
def test_query_matches_sql(outcomes, tables, name):
    expected = run_sql(statement_of(name), tables)
    assert expected.num_rows > 0
    assert_same_table(outcomes[name].result(), expected)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_query_matches_sql_without_broadcasts(spark, tables, name):
    assert_same_table(
        QUERIES[name](spark, tables).toArrow(), run_sql(statement_of(name), tables)
    )
