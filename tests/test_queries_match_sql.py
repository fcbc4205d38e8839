"""Tests that every query with a reference SQL statement returns the same rows as that SQL."""

import importlib
import pkgutil
from collections.abc import Callable

import pytest

import swipesift.queries
from swipesift.queries import deliveries, features, groups, splits, timelines
from tests.compare import assert_same_rows, run_sql
from tests.made_up import write_tables


def _collect_query_sql() -> dict[Callable, str]:
    sql_by_query = {}
    for module_info in pkgutil.iter_modules(
        swipesift.queries.__path__, "swipesift.queries."
    ):
        members = vars(importlib.import_module(module_info.name))
        for name, member in members.items():
            if callable(member) and f"{name.upper()}_SQL" in members:
                sql_by_query[member] = members[f"{name.upper()}_SQL"]
    return sql_by_query


SQL_BY_QUERY = _collect_query_sql()


def parametrize_queries(*queries: Callable):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_tables(data_dir, {})
    return str(data_dir)


@parametrize_queries(*SQL_BY_QUERY)
def test_matches_sql_on_edge_cases(spark, many_ranges, awkward_dir, query):
    assert_same_rows(
        query(spark, awkward_dir), run_sql(SQL_BY_QUERY[query], awkward_dir)
    )


@parametrize_queries(
    deliveries.ingest_csv_splits,
    features.span_zscores,
    groups.frozen_stats_features,
    splits.select_requested_transactions,
    splits.validate_transactions,
    timelines.chronological_gaps,
    timelines.trailing_window_features,
)
def test_matches_sql_with_broadcast_disabled(spark, as_if_huge, awkward_dir, query):
    assert_same_rows(
        query(spark, awkward_dir), run_sql(SQL_BY_QUERY[query], awkward_dir)
    )
