"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from swipesift.features.derive import derive_features
from swipesift.functions.clock import with_time
from swipesift.model.holdout import split_tail_holdout
from swipesift.operators.group_stats import compute_mergeable_stats
from swipesift.operators.timeline import (
    add_chronological_gaps,
    aggregate_entity_segments,
)
from swipesift.queries.features import null_indicators
from swipesift.queries.groups import top_category_values
from swipesift.schema import IDS, input_order
from swipesift.sources.splits import read_splits, spread
from swipesift.sources.tables import write_table
from tests.compare import physical_plan

RANGE_SHUFFLE = "shufflepartitionidpassthrough"


def get_shuffle_types(df: DataFrame) -> list[str]:
    """Return the partitioning type of each shuffle in the physical plan, from the scans upwards."""
    return re.findall(r"\) Exchange\n.*\nArguments: (\w+)", physical_plan(df))


def test_row_features_avoid_shuffles_and_prune_unused_columns(spark, tiny_dir):
    indicators_df = null_indicators(spark, tiny_dir)
    assert get_shuffle_types(indicators_df) == []
    assert "conam" not in physical_plan(indicators_df)


def test_all_keys_share_one_shuffle(spark, tiny_dir):
    assert get_shuffle_types(
        compute_mergeable_stats(read_splits(spark, tiny_dir), IDS)
    ) == ["hashpartitioning"]


def test_only_aggregates_are_shuffled_by_cardholder(spark, tiny_dir):
    segments_df = aggregate_entity_segments(
        with_time(read_splits(spark, tiny_dir)), "chid", input_order()
    )
    assert get_shuffle_types(segments_df) == [RANGE_SHUFFLE, "hashpartitioning"]


@pytest.fixture
def stored_plans(monkeypatch) -> list[DataFrame]:
    """Capture the intermediate DataFrames written to Parquet during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return written_dfs


def test_chronological_gaps_shuffle_rows_once(
    spark, as_if_huge, tiny_dir, stored_plans
):
    gaps_df = add_chronological_gaps(with_time(read_splits(spark, tiny_dir)))
    assert [get_shuffle_types(df) for df in stored_plans] == [[RANGE_SHUFFLE]]
    assert get_shuffle_types(gaps_df) == ["hashpartitioning"]
    assert "EqualTo(opens,true)" in physical_plan(gaps_df)


def test_first_time_feature_alone_does_not_shuffle_input_rows(
    spark, tiny_dir, stored_plans
):
    features_df = derive_features(read_splits(spark, tiny_dir), ["first_time"])
    assert [get_shuffle_types(df) for df in (*stored_plans, features_df)] == [
        ["hashpartitioning"],
        [],
    ]


def test_timeline_is_joined_once_without_sampling(
    spark, as_if_huge, tiny_dir, stored_plans
):
    features_df = derive_features(
        read_splits(spark, tiny_dir), ["prev_loctm", "cano_span_dev"]
    )
    plans = "".join(map(physical_plan, (*stored_plans, features_df)))
    assert len(re.findall(r"Left keys .*chid.*_salt", plans)) == 1
    assert "Sample" not in plans


def test_large_lookups_on_same_join_key_shuffle_rows_once(spark, as_if_huge, tiny_dir):
    features_df = derive_features(
        read_splits(spark, tiny_dir), ["first_time", "chid_count"]
    )
    n_lookups = 2
    assert get_shuffle_types(features_df).count("hashpartitioning") == n_lookups + 1


def test_table_with_many_files_is_not_repartitioned(spark, tiny_dir, tmp_path):
    n_files = 2 * spark.sparkContext.defaultParallelism
    df = read_splits(spark, tiny_dir)
    assert get_shuffle_types(spread(df)) == ["rangepartitioning"]
    assert (
        get_shuffle_types(
            spread(write_table(df.repartition(n_files), str(tmp_path), "rows"))
        )
        == []
    )


def test_top_values_apply_partial_limit_before_shuffle(spark, tiny_dir):
    assert "row_number(), 10, Partial" in physical_plan(
        top_category_values(spark, tiny_dir)
    )


def test_holdout_uses_partition_pruning_without_shuffle(spark, tiny_dir, tmp_path):
    table_df = write_table(
        read_splits(spark, tiny_dir), str(tmp_path), "rows", ["split"]
    )
    holdout_df = split_tail_holdout(table_df).held_out
    assert get_shuffle_types(holdout_df) == []
    assert re.search(
        r"PartitionFilters: .*IN \(train,valid\)", physical_plan(holdout_df)
    )
