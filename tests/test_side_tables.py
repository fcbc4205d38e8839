"""Tests for the side tables that jobs write in addition to their main output."""

from swipesift.plans.scoring import check_requests
from swipesift.sources.tables import read_table, create_local_df
from tests.made_up import create_transactions_df


def test_missing_and_duplicate_keys_are_written_to_problem_keys(spark, tmp_path):
    transactions_df = create_transactions_df(
        spark, [{"txkey": key} for key in ("once", "twice", "twice", "unasked")]
    )
    requests_df = create_local_df(
        spark, zip(["once", "twice", "absent", "absent"]), "txkey string"
    )
    check_requests(transactions_df, requests_df, str(tmp_path))
    problem_keys = read_table(spark, f"{tmp_path}/problem_keys").collect()
    assert sorted(problem_keys) == [
        ("absent", 2, 0, "missing"),
        ("twice", 1, 2, "repeated"),
    ]
