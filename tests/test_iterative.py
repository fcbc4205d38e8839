"""Tests for sigma clipping and connected components against plain Python reference results."""

import random
import statistics
from collections import defaultdict

import pytest

from swipesift.operators.clipping import compute_clipped_stats
from swipesift.operators.components import find_linked_groups
from swipesift.queries.groups import clipped_amount_stats
from swipesift.sources.splits import read_splits
from tests.made_up import create_transactions_df


def reference_clip(amounts: list[float]) -> tuple:
    remaining, n_rounds = amounts, 0
    while len(remaining) > 1:
        mean, std = statistics.mean(remaining), statistics.stdev(remaining)
        inliers = [
            amount for amount in remaining if abs(amount - mean) <= 3 * std + 1e-9
        ]
        if len(inliers) == len(remaining):
            return len(amounts), len(remaining), n_rounds, mean, std
        remaining, n_rounds = inliers, n_rounds + 1
    return len(amounts), 1, n_rounds, remaining[0], None


@pytest.mark.parametrize(
    "max_prices", [1000, 20, 0], ids=["in tasks", "mixed", "across tasks"]
)
def test_clipping_iterates_until_convergence(spark, max_prices):
    rng = random.Random(5)
    groups = {
        "heavy tail": [rng.lognormvariate(3, 1) for _ in range(150)],
        "both sides": [-1e6, 1e7, *(rng.gauss(0, 1) for _ in range(40))],
        "price list": [round(rng.lognormvariate(2, 1)) for _ in range(300)],
        "one price": [0.1] * 30,
        "one price and an outlier": [19.9] * 30 + [500.0],
        "single": [3.0],
        "huge": [1e200, *(rng.gauss(5, 1) for _ in range(30))],
        None: [1e9 + rng.randrange(8) / 4 for _ in range(25)],
    }
    records = [
        {"mchno": name, "conam": x} for name in groups for x in [*groups[name], None]
    ]
    df = create_transactions_df(spark, [*records, {"mchno": "no amounts"}])
    actual = compute_clipped_stats(
        df, "mchno", max_prices_per_task=max_prices
    ).collect()
    assert len(actual) == len(groups)
    for name, *stats in actual:
        expected = reference_clip(groups[name])
        assert stats == pytest.approx(expected)
        assert (stats[-1] == 0) == (expected[-1] == 0)


@pytest.mark.parametrize("max_prices", [1000, 0], ids=["in tasks", "across tasks"])
def test_amounts_at_exactly_three_sigma_are_not_clipped(spark, max_prices):
    rng = random.Random(7)
    cases_in_cents = [
        (70124, 173),
        *((rng.randrange(10**7), rng.randrange(1, 999)) for _ in range(200)),
    ]
    records = [
        {"mchno": f"m{i}", "conam": (mean + sign * offset) / 100}
        for i, (mean, offset) in enumerate(cases_in_cents)
        for sign in [0] * 17 + [-1, 1]
    ]
    stats_df = compute_clipped_stats(
        create_transactions_df(spark, records), "mchno", max_prices_per_task=max_prices
    )
    assert stats_df.select("n_kept", "n_rounds").collect() == [(19, 0)] * len(
        cases_in_cents
    )


def test_clipped_merchant_stats_match_reference_on_edge_cases(spark, awkward_dir):
    amounts_by_merchant = defaultdict(list)
    for row in read_splits(spark, awkward_dir).dropna(subset="conam").collect():
        amounts_by_merchant[row.mchno].append(row.conam)
    actual = clipped_amount_stats(spark, awkward_dir).collect()
    assert len(actual) == len(amounts_by_merchant)
    for merchant, *stats in actual:
        assert stats == pytest.approx(reference_clip(amounts_by_merchant[merchant]))


def test_long_chain_and_star_each_form_one_connected_component(spark):
    cardholders = random.Random(6).sample(range(1000), 60)
    chain = [
        (f"h{cardholders[i + offset]:03}", f"link{i}")
        for i in range(59)
        for offset in (0, 1)
    ]
    star = [(f"s{i:03}", "shared") for i in range(200)]
    null_edges = [
        ("x", None),
        ("y", None),
        ("x", None),
        (None, "shared"),
        (None, "link0"),
    ]
    edges = chain + star + null_edges
    df = create_transactions_df(
        spark, [{"chid": chid, "cano": cano} for chid, cano in edges]
    )
    actual = find_linked_groups(df).collect()
    assert len(actual) == 262
    assert {(row.chid[0], *row[1:]) for row in actual} == {
        ("h", f"h{min(cardholders):03}", 60, 59, 118),
        ("s", "s000", 200, 1, 200),
        ("x", "x", 1, 0, 2),
        ("y", "y", 1, 0, 1),
    }
