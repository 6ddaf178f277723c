"""Compare queries with their reference SQL on the shared tables and on edge-case tables with skew handling forced."""

import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module

import pytest

from claimwright import queries
from claimwright.queries import warehouse, warehouse_sql
from tests.support import assert_matches_sql, treating_small_groups_as_hot

SURROGATE_KEYS = (
    "surrogate_key",
    "claim_fact_key",
    "beneficiary_key",
    "policy_key",
    "plan_key",
    "provider_key",
    "claim_status_key",
    "denial_reason_key",
)
SQL_WITHOUT_SURROGATE_KEYS = {
    warehouse.star_dimensions_load: warehouse_sql.DIMENSION_MEMBERS_WITHOUT_KEYS,
    warehouse.star_fact_load: warehouse_sql.CLAIM_FACT_WITHOUT_KEYS,
    warehouse.claim_overview: warehouse_sql.CLAIM_OVERVIEW_WITHOUT_KEYS,
}
# These queries reject operations data that contains invalid amounts.
QUERIES_REQUIRING_VALID_AMOUNTS = (
    warehouse.warehouse_full_refresh,
    warehouse.warehouse_report_export,
)


def iter_query_sql_pairs():
    """Yield each query with the SQL statement of the same name from its sibling ``*_sql`` module."""
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.name.endswith("_sql"):
            query_module = import_module(module_info.name.removesuffix("_sql"))
            sql_module = import_module(module_info.name)
            for name, query in inspect.getmembers(query_module, inspect.isfunction):
                if query.__module__ == query_module.__name__ and hasattr(
                    sql_module, name.upper()
                ):
                    yield query, getattr(sql_module, name.upper())


REFERENCE_SQL = {
    query: sql for query, sql in iter_query_sql_pairs() if query.__name__[0] != "_"
} | SQL_WITHOUT_SURROGATE_KEYS


@pytest.fixture(scope="module", params=["shared", "awkward"])
def comparisons(request, spark, data_root, awkward_dir, awkward_dir_with_sound_amounts):
    """Return a completed future per selected query. Comparisons mostly wait on tiny jobs, so they run concurrently."""
    is_edge_case = request.param == "awkward"
    data_dir = awkward_dir if is_edge_case else str(data_root / "sf0.001")
    selected_queries = {
        test.callspec.params["query"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    }

    def compare_with_sql(query) -> None:
        ignored_cols = SURROGATE_KEYS if query in SQL_WITHOUT_SURROGATE_KEYS else ()
        input_dir = (
            awkward_dir_with_sound_amounts
            if is_edge_case and query in QUERIES_REQUIRING_VALID_AMOUNTS
            else data_dir
        )
        assert_matches_sql(
            query(spark, input_dir).drop(*ignored_cols), input_dir, REFERENCE_SQL[query]
        )

    with (
        treating_small_groups_as_hot(spark) if is_edge_case else nullcontext()
    ), ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(compare_with_sql, query) for query in selected_queries
        }


@pytest.mark.parametrize("query", list(REFERENCE_SQL))
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
