import random
import statistics

import pytest
from pyspark.sql.functions import col, desc, lit

from swipesift.functions import moments
from swipesift.functions.clock import with_time
from swipesift.operators.history import add_prior_stats, add_trailing_features
from swipesift.operators.ordering import (
    RANGE_ID,
    cut_ranges,
    add_row_numbers,
    add_running_sums,
    shuffle_into_ranges,
)
from swipesift.sources.tables import create_local_df
from tests.made_up import create_transactions_df

pytestmark = pytest.mark.usefixtures("many_ranges")


@pytest.fixture(scope="module")
def entries() -> list[tuple]:
    """Return unsorted (group, unique position, weight) rows, about half of them in one hot group."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", "hot", None, f"g{rng.randrange(20)}"]),
            position,
            rng.randrange(9),
        )
        for position in rng.sample(range(-(10**15), 10**15), 400)
    ]


@pytest.mark.parametrize("cut", [cut_ranges, shuffle_into_ranges])
def test_hot_group_is_split_into_contiguous_ranges(spark, entries, cut):
    df = create_local_df(spark, entries, "g string, position long, weight long")
    rows = cut(df, ["g"], ["position"]).collect()
    range_ids = [
        row[RANGE_ID]
        for row in sorted(rows, key=lambda row: (row.g or "", row.position))
    ]
    assert range_ids == sorted(range_ids)
    assert max(map(range_ids.count, set(range_ids))) <= len(entries) / 6


def test_running_sums_continue_across_ranges(spark, entries):
    df = create_local_df(spark, entries, "g string, position long, weight long")
    actual = add_running_sums(df, ["g"], [desc("position")], ["weight"]).collect()
    assert len(actual) == len(entries)
    for row in actual:
        group = [(position, weight) for g, position, weight in entries if g == row.g]
        assert row.weight_before == sum(
            w for position, w in group if position > row.position
        )
        assert row.weight_total == sum(w for _, w in group)


def test_rows_are_numbered_without_gaps(spark, entries):
    df = create_local_df(spark, entries, "g string, position long, weight long")
    numbered_df, n_rows = add_row_numbers(df, ["position"])
    assert n_rows == len(entries)
    expected = enumerate(sorted(position for _, position, _ in entries), start=1)
    assert dict(numbered_df.select("row_no", "position").collect()) == dict(expected)


def test_prior_stats_preserve_precision_for_large_low_variance_amounts(spark):
    rng = random.Random(2)
    amounts = [1e8 + rng.randrange(100) / 4 for _ in range(60)]
    partial_stats_df = create_local_df(
        spark, enumerate(amounts), "seq long, x double"
    ).withColumns(
        {"g": lit("g"), "n_rows": lit(1), "amounts": moments.summarise_value(col("x"))}
    )
    prior_stats_df = add_prior_stats(partial_stats_df, ["g"], ["seq"]).filter(
        "seq >= 2"
    )
    for seq, n_rows, std in prior_stats_df.select(
        "seq", "past_rows", moments.std(col("past"))
    ).collect():
        assert n_rows == seq
        assert std == pytest.approx(statistics.stdev(amounts[:seq]), rel=1e-7)


def test_trailing_sum_is_exact_after_huge_amount_leaves_window(spark):
    purchases = [(0, 1e18), (5959, 0.25), (10000, 0.5), (10000, None)]
    df = create_transactions_df(
        spark, [{"locdt": 0, "loctm": hhmmss, "conam": x} for hhmmss, x in purchases]
    )
    actual = (
        add_trailing_features(with_time(df), ["cano"], {"hour": 3600})
        .orderBy("seq")
        .collect()
    )
    assert [row[3:] for row in actual] == [(1, 1e18), (2, 1e18), (3, 0.75), (3, 0.75)]
