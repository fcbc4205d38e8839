from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from swipesift.features.catalogue import (
    FeatureSpec,
    group_columns_by_family,
    get_family_columns,
    get_feature_names,
)
from swipesift.features.derive import derive_features, build_feature_table
from swipesift.features.pruning import (
    WEAK_FEATURES,
    prune_features_static,
    get_weak_features,
)
from swipesift.operators.reshape import drop_named_columns, select_by_regex
from swipesift.schema import SchemaError
from swipesift.sources.scratch import materialize
from swipesift.sources.splits import select_split
from tests.made_up import create_transactions_df

# A has out-of-order rows, B has one row, and C has tied timestamps, a constant amount and null flags.
_INPUT_COLUMNS = (
    "chid",
    "locdt",
    "loctm",
    "conam",
    "flam1",
    "stocn",
    "scity",
    "ecfg",
    "label",
)
_EXAMPLE_ROWS = [
    ("A", 0, 5, 10.0, 10.0, 1.0, 7.0, 0, 0),
    ("A", 1, 10203, 20.0, 15.0, 1.0, None, 1, 0),
    ("A", 0, 235959, 60.0, 60.0, None, None, 1, 1),
    ("B", 2, 0, 5.0, 5.0, None, 7.0, 0, 0),
    ("C", 0, 100, 8.0, 8.0, 1.0, 7.0, None, 0),
    ("C", 0, 100, 8.0, 0.0, 2.0, 9.0, None, 1),
]
_EXPECTED_FEATURES = {
    "first_time": [5, 5, 5, 172800, 60, 60],
    "last_time": [90123, 90123, 90123, 172800, 60, 60],
    "loctm": [0, 90118, 86394, 0, 0, 0],
    "rel_last_time": [90118, 90118, 90118, 0, 0, 0],
    "neg_loctm": [90118, 0, 3724, 0, 0, 0],
    "prev_loctm": [-3724, -3724, -3724, 0, 0, 0],
    "loctm_span": [43197, 43197, 43197, 0, 0, 0],
    "stocn_span_mean": [28798, 28798, 21598.5, 21598.5, 28798, 0],
    "stocn_span_std": [28798, 28798, 21598.5, 21598.5, 28798, 0],
    "stocn_span_dev": [0.5, 0.5, 1, -1, -1, None],
    "pay_diff": [0, 5, 0, 0, 0, 8],
    "chid_conam_mean": [30, 30, 30, 5, 8, 8],
    "chid_conam_std": [26.457513, 26.457513, 26.457513, None, 0, 0],
    "chid_conam_dev": [-0.755929, -0.377964, 1.133893, None, None, None],
    "stocn_count": [3, 3, 2, 2, 3, 1],
    "scity_in_stocn_count": [3, 3, 2, 2, 3, 1],
    "scity_is_NAs": [0, 1, 1, 0, 0, 0],
    "scity_in_stocn_NAs": [1, 1, 1, 1, 1, 0],
    "ecfg_in_chid_1": [2, 2, 2, 0, 0, 0],
}


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    return create_transactions_df(
        spark, [dict(zip(_INPUT_COLUMNS, row, strict=True)) for row in _EXAMPLE_ROWS]
    )


@pytest.fixture(scope="module")
def table(rows) -> DataFrame:
    return materialize(
        build_feature_table(rows.withColumn("channel", lit("web"))).coalesce(1)
    )


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in sorted(df.select("seq", name).collect())]


@pytest.mark.parametrize("name", _EXPECTED_FEATURES)
def test_feature_matches_expected_values(table, name):
    assert column(table, name) == pytest.approx(_EXPECTED_FEATURES[name], abs=1e-6)


def test_extra_columns_pass_through_and_label_is_last(rows, table):
    assert table.columns == [
        *rows.columns[:-1],
        "channel",
        *get_feature_names(),
        "label",
    ]


def test_catalogue_and_families_have_expected_sizes():
    names = get_feature_names()
    assert len(names) == 276
    assert len(get_family_columns(names)) == 270
    assert Counter(map(len, group_columns_by_family(names).values())) == {
        7: 1,
        20: 3,
        16: 8,
        15: 6,
    }


def test_static_pruning_keeps_126_features(table):
    assert [len(tier) for tier in WEAK_FEATURES.values()] == [48, 68, 34]
    assert len(set(get_weak_features())) == 150
    assert (
        len(set(prune_features_static(table).columns) & set(get_feature_names())) == 126
    )
    assert (
        len(prune_features_static(table, tiers=[1]).columns) == len(table.columns) - 48
    )


def test_chronological_gaps_are_never_negative(rows):
    features_df = derive_features(
        rows, ["seq", "prev_loctm"], FeatureSpec(chronological_gaps=True)
    )
    assert column(features_df, "prev_loctm") == [3724, 3724, 3724, 0, 0, 0]


@pytest.mark.parametrize(
    ("counted", "expected"),
    [("non_null", [2, 2, 1, 1, 2, 1]), ("distinct", [1, 1, 1, 1, 1, 1])],
)
def test_nested_count_supports_non_null_and_distinct_modes(rows, counted, expected):
    spec = FeatureSpec(nested_count=counted)
    features_df = derive_features(rows, ["seq", "scity_in_stocn_count"], spec)
    assert column(features_df, "scity_in_stocn_count") == expected


def test_two_large_lookups_on_same_join_key_match_expected_values(as_if_huge, rows):
    names = ["neg_loctm", "ecfg_in_chid_1"]
    features_df = materialize(derive_features(rows, ["seq", *names]))
    assert [column(features_df, name) for name in names] == [
        _EXPECTED_FEATURES[name] for name in names
    ]


def test_rejects_unknown_column_names(rows):
    with pytest.raises(ValueError, match="chid_cuont"):
        derive_features(rows, ["chid_cuont"])
    with pytest.raises(SchemaError, match="chid_cuont"):
        drop_named_columns(rows, ["chid", "chid_cuont"])


def test_rejects_input_column_that_collides_with_feature_name(rows):
    with pytest.raises(ValueError, match="pay_diff"):
        build_feature_table(rows.withColumn("pay_diff", lit(1)))


def test_select_by_regex_uses_case_sensitive_full_match(table):
    assert select_by_regex(table, "mcc_is.*").columns == ["mcc_is_NAs", "label"]
    assert select_by_regex(table, "mcc_is_nas|count").columns == ["label"]


def test_select_split_keeps_label_only_for_labelled_splits(table):
    assert select_split(table, "train").columns == table.columns[1:]
    assert select_split(table, "test").columns == table.columns[1:-1]
