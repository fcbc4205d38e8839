"""An amount whose square overflows must not cause non-finite statistics or false alerts."""

import math

import pytest

from swipesift.features.derive import derive_features
from swipesift.functions.clock import with_time
from swipesift.operators.distribution import describe, value_counts
from swipesift.operators.history import add_point_in_time_features
from swipesift.operators.timeline import find_amount_outliers
from swipesift.plans.stores import GroupStatsStore
from swipesift.streaming.cardholders import alert_on_amounts
from swipesift.streaming.feeds import write_replay_source
from tests.made_up import create_raw_df, create_transactions_df

TYPICAL_AMOUNTS = [10.0, 12.0, 11.0, 9.0, 13.0, 10.5, 11.5]


def purchases(amounts: list[float | None]) -> list[dict]:
    return [
        {"locdt": day, "loctm": 0, "conam": amount}
        for day, amount in enumerate(amounts)
    ]


@pytest.mark.parametrize("amounts", [[1e200, 1.0, 2.0], [1.5e308, -1.4e308, -1.4e308]])
def test_z_scores(spark, amounts):
    scores_df = derive_features(
        create_transactions_df(spark, purchases(amounts)), ["seq", "chid_conam_dev"]
    )
    actual = [z for _, z in sorted(scores_df.collect())]
    assert actual == pytest.approx([1.155, -0.577, -0.577], abs=1e-3)


def test_only_huge_amount_is_flagged_as_outlier(spark, many_ranges, tmp_path):
    records = purchases([*TYPICAL_AMOUNTS, 1e200, *TYPICAL_AMOUNTS])
    df = with_time(create_transactions_df(spark, records))
    assert [row.seq for row in find_amount_outliers(df).collect()] == [7]
    later_rows = add_point_in_time_features(df, ["chid"]).filter("seq > 7").collect()
    assert [row.chid_past_dev for row in later_rows] == pytest.approx(
        [-row.seq**-0.5 for row in later_rows]
    )
    source = write_replay_source(
        create_raw_df(spark, records), "seq", f"{tmp_path}/feed", n_batches=2
    )
    alerts_df = alert_on_amounts(spark, source, str(tmp_path)).result()
    assert [row.seq for row in alerts_df.collect()] == [7]


def test_incremental_stats_refresh_does_not_overflow(spark, tmp_path):
    store = GroupStatsStore(spark, str(tmp_path), ["chid"])
    for name, amounts in {"first": [1e200, 1.0], "second": [2.0]}.items():
        store.refresh({name: create_transactions_df(spark, purchases(amounts))})
    assert store.read().first().conam_std == pytest.approx(1e200 / math.sqrt(3))


def test_profile_counts_infinite_values_and_excludes_them_from_stats(spark):
    df = create_transactions_df(
        spark, purchases([1e200, 1.0, 2.0, math.inf, -math.inf, None])
    )
    profile = describe(value_counts(df, ["conam"], 6), ["conam"]).first()
    assert (profile.n_values, profile.n_infinite, profile.n_missing) == (3, 2, 1)
    assert (profile.std_value, profile.kurtosis) == pytest.approx(
        (1e200 / math.sqrt(3), -1.5)
    )
