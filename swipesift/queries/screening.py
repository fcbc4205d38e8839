"""Queries for label correlation and correlation-based feature selection."""

from pyspark.sql import DataFrame, SparkSession

from swipesift.features.catalogue import PROFILE_DECIMALS, get_feature_names
from swipesift.features.screening import (
    estimate_scores,
    score_features,
    select_nonredundant,
)
from swipesift.operators.rank_correlation import (
    correlate_per_split,
    correlate_with_label,
)
from swipesift.plans.features import prune_by_scores, screen_features
from swipesift.queries.common_sql import (
    WITH_POOLED,
    WITH_TRAIN_CELLS,
    average_rank_sql,
    corr_sql,
    format_each,
)
from swipesift.queries.workspace import features_path, read_train_features
from swipesift.schema import AMOUNTS, CODES, FLAGS, LABELLED_SPLITS
from swipesift.sources.scratch import new_scratch_dir
from swipesift.sources.splits import read_splits

_RAW_NUMERIC_COLUMNS = ("locdt", "loctm", "contp", *CODES, *AMOUNTS, *FLAGS)

WITH_SPEARMAN = f"""{WITH_TRAIN_CELLS}, ranked AS (
    SELECT feature, {average_rank_sql("value", "feature")} AS x, label AS y
    FROM cells WHERE value IS NOT NULL AND label IN (0, 1)
), correlations AS (
    SELECT feature, count(x) AS n_values, {corr_sql("x", "y")} AS spearman
    FROM (SELECT DISTINCT feature FROM cells WHERE feature NOT IN ('conam', 'flam1'))
    LEFT JOIN ranked USING (feature) GROUP BY feature
)"""


def spearman_vs_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman's rho between each of the 276 features and the label on the train split."""
    train_df = read_train_features(spark, data_dir)
    return correlate_with_label(train_df, get_feature_names(), PROFILE_DECIMALS).drop(
        "tau_b"
    )


SPEARMAN_VS_LABEL_SQL = f"{WITH_SPEARMAN} SELECT * FROM correlations"


def kendall_vs_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall's tau-b between each feature and the label to cross-check the screening."""
    train_df = read_train_features(spark, data_dir)
    return correlate_with_label(train_df, get_feature_names(), PROFILE_DECIMALS).drop(
        "spearman"
    )


KENDALL_VS_LABEL_SQL = f"""{WITH_SPEARMAN}, pair_counts AS (
    SELECT feature, count(*) AS n, sum(y) AS frauds, frauds * (n - frauds) AS label_pairs,
        2 * sum(x * y) - frauds * (n + 1) AS concordant_minus_discordant,
        sum(others) / 2 AS value_pairs
    FROM (
        SELECT *, count(*) OVER (PARTITION BY feature) - count(*) OVER (PARTITION BY feature, x)
            AS others
        FROM ranked
    )
    GROUP BY feature
)
SELECT feature, n_values,
    concordant_minus_discordant / nullif(sqrt(value_pairs * label_pairs), 0) AS tau_b
FROM correlations LEFT JOIN pair_counts USING (feature)"""


def screen_features_by_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature family member's tier and write all splits without the weak features."""
    input_path = features_path(spark, data_dir)
    output_dir = new_scratch_dir(spark, "screening")
    scores_df = screen_features(spark, input_path, output_dir)
    prune_by_scores(spark, input_path, f"{output_dir}/scores", output_dir)
    return scores_df


SCREEN_FEATURES_BY_CORRELATION_SQL = f"""{WITH_SPEARMAN}
SELECT *,
    CASE WHEN coalesce(abs(spearman), 0) < 1e-14 THEN 1 WHEN abs(spearman) <= 0.01 THEN 2
         WHEN abs(spearman) <= 0.02 THEN 3 ELSE 0 END AS tier,
    tier = 0 AS kept
FROM correlations WHERE feature IN (SELECT feature FROM members)"""


def approx_spearman_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen features by approximate Spearman's rho when exact ranking is too expensive."""
    return estimate_scores(read_train_features(spark, data_dir)).drop("tier")


def select_nonredundant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the strongest of each group of highly correlated features that pass screening."""
    train_df = read_train_features(spark, data_dir)
    return select_nonredundant(train_df, score_features(train_df))


def raw_column_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw numeric column's Pearson and Spearman label correlation per split."""
    labelled_df = read_splits(spark, data_dir, LABELLED_SPLITS)
    return correlate_per_split(labelled_df, _RAW_NUMERIC_COLUMNS, LABELLED_SPLITS)


RAW_COLUMN_SPEARMAN_SQL = f"""{WITH_POOLED}, raw_cells AS (
    SELECT split, label, unnest({list(_RAW_NUMERIC_COLUMNS)}) AS column_name,
        unnest([{format_each("{0}::DOUBLE", _RAW_NUMERIC_COLUMNS)}]) AS value
    FROM pooled WHERE label IN (0, 1)
), ranked AS (
    SELECT *, {average_rank_sql("value", "split, column_name")} AS value_rank
    FROM raw_cells WHERE value IS NOT NULL
)
SELECT split, column_name, count(value) AS n_values,
    {corr_sql("value", "label")} AS pearson, {corr_sql("value_rank", "label")} AS spearman
FROM (
    SELECT split, unnest({list(_RAW_NUMERIC_COLUMNS)}) AS column_name
    FROM (SELECT unnest({list(LABELLED_SPLITS)}) AS split)
) LEFT JOIN ranked USING (split, column_name) GROUP BY split, column_name"""
