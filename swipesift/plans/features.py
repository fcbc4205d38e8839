"""Jobs that build, profile, screen and prune the feature table."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swipesift.features.catalogue import DEFAULT_FEATURE_SPEC, FeatureSpec
from swipesift.features.derive import build_feature_table
from swipesift.features.families import family_report
from swipesift.features.frozen import compute_frozen_stats, with_frozen_features
from swipesift.features.pruning import prune_features_static
from swipesift.features.screening import (
    WEAK_CORRELATION,
    score_features,
    select_by_correlation,
)
from swipesift.operators.group_stats import (
    StatsLookup,
    compute_mergeable_stats,
    finalise_stats,
)
from swipesift.sources.feature_tables import read_features, write_features
from swipesift.sources.splits import load_splits, spread
from swipesift.sources.tables import read_table, write_table


def read_train(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a table's train split without opening the other splits' files."""
    return read_features(spark, table_path, ["train"])


def build_features(
    spark: SparkSession,
    inputs: Mapping[str, str],
    out_dir: str,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    limit: int | None = None,
    extra_types: StructType | None = None,
    as_csv: bool = False,
) -> DataFrame:
    """Union the splits at ``inputs`` and write the ``features`` table, partitioned by split.

    ``limit`` takes only each split's first rows, for a trial run. ``extra_types`` is the schema of
    any additional CSV columns, whose types would otherwise be inferred.
    """
    features = build_feature_table(load_splits(spark, inputs, limit, extra_types), spec)
    return write_features(features, out_dir, "features", as_csv)


def profile_feature_families(
    spark: SparkSession,
    features_path: str,
    out_dir: str,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
) -> DataFrame:
    """Profile the train features and write the ``family_reports`` table, partitioned by family."""
    report = family_report(read_train(spark, features_path), spec)
    return write_table(
        report.repartition("family"), out_dir, "family_reports", ["family"]
    )


def screen_features(
    spark: SparkSession,
    features_path: str,
    out_dir: str,
    threshold: float = WEAK_CORRELATION,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
) -> DataFrame:
    """Score the features on the train split and write the ``scores`` table with their tiers."""
    scores = score_features(read_train(spark, features_path), threshold, spec)
    return write_table(scores, out_dir, "scores")


def prune_by_scores(
    spark: SparkSession,
    features_path: str,
    scores_path: str,
    out_dir: str,
    as_csv: bool = False,
) -> DataFrame:
    """Drop weakly correlated features from all splits and write the ``pruned`` table."""
    features = read_features(spark, features_path)
    scores = read_table(spark, scores_path)
    return write_features(
        select_by_correlation(features, scores), out_dir, "pruned", as_csv
    )


def prune_by_list(
    spark: SparkSession,
    features_path: str,
    out_dir: str,
    tiers: Iterable[int] = (1, 2, 3),
    as_csv: bool = False,
) -> DataFrame:
    """Drop the features on the static list from all splits and write the ``pruned`` table."""
    pruned_df = prune_features_static(read_features(spark, features_path), tiers)
    return write_features(pruned_df, out_dir, "pruned", as_csv)


def store_group_stats(
    df: DataFrame, out_dir: str, keys: Sequence[str] = DEFAULT_FEATURE_SPEC.keys
) -> DataFrame:
    """Write each key value's stats to the ``group_stats`` lookup table, partitioned by key name."""
    stats = finalise_stats(compute_mergeable_stats(spread(df), keys))
    return write_table(stats, out_dir, "group_stats", ["key_name"])


def save_frozen_stats(history_df: DataFrame, keys: Sequence[str], out_dir: str) -> None:
    """Write the ``frozen_stats`` table used to compute features for later transactions."""
    write_table(
        compute_frozen_stats(history_df, keys), out_dir, "frozen_stats", ["key_name"]
    )


def load_frozen_stats(spark: SparkSession, stats_dir: str) -> StatsLookup:
    return StatsLookup.measure(read_table(spark, f"{stats_dir}/frozen_stats"))


def build_frozen_stats_features(
    history_df: DataFrame, new_df: DataFrame, keys: Sequence[str], out_dir: str
) -> DataFrame:
    """Save frozen statistics from ``history_df`` and use them to add features to ``new_df``."""
    save_frozen_stats(history_df, keys, out_dir)
    return with_frozen_features(
        new_df, load_frozen_stats(new_df.sparkSession, out_dir), keys
    )
