"""Queries for the full feature table and for independently derived feature subsets."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from swipesift.features.catalogue import (
    DEFAULT_FEATURE_SPEC,
    get_family_patterns,
    get_feature_names,
)
from swipesift.features.derive import derive_features
from swipesift.features.pruning import get_weak_features
from swipesift.operators.group_stats import count_distinct_per_group
from swipesift.operators.lookup import Lookup, attach
from swipesift.operators.reshape import select_by_regex
from swipesift.queries.common_sql import (
    WITH_FEATURES,
    WITH_POOLED,
    WITH_TIMELINE,
    format_each,
    mean_sql,
    std_sql,
)
from swipesift.queries.workspace import features_path, pruned_path, read_train_features
from swipesift.schema import ROW_ID
from swipesift.sources.splits import read_splits
from swipesift.sources.tables import read_table


def build_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all splits with their 276 features."""
    return read_table(spark, features_path(spark, data_dir))


BUILD_FEATURE_TABLES_SQL = f"{WITH_FEATURES} SELECT * FROM features"


def prune_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table without the 150 predefined weak features."""
    return read_table(spark, pruned_path(spark, data_dir))


PRUNE_FEATURE_TABLES_SQL = f"""{WITH_FEATURES}
SELECT * EXCLUDE ({", ".join(get_weak_features())}) FROM features"""


def time_span_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ``time_span`` feature family and the label from the train split for profiling."""
    return select_by_regex(
        read_train_features(spark, data_dir), get_family_patterns()["time_span"]
    )


TIME_SPAN_FAMILY_SQL = f"""{WITH_FEATURES}
SELECT COLUMNS('span'), label FROM features WHERE split = 'train'"""


def _derive_matching_features(
    spark: SparkSession, data_dir: str, pattern: str
) -> DataFrame:
    return derive_features(
        read_splits(spark, data_dir), [*ROW_ID, *get_feature_names(pattern)]
    )


def _matching_features_sql(pattern: str) -> str:
    return f"{WITH_FEATURES} SELECT split, seq, COLUMNS('{pattern}') FROM features"


def pay_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each transaction amount and the amount actually paid."""
    return _derive_matching_features(spark, data_dir, "pay_diff")


PAY_DIFFERENCES_SQL = _matching_features_sql("pay_diff")


def null_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an indicator for each sparse column: 1 if null, otherwise 0."""
    return _derive_matching_features(spark, data_dir, ".*_is_NAs")


NULL_INDICATORS_SQL = _matching_features_sql("_is_NAs$")


def group_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency counts for each row's IDs, country and city."""
    return _derive_matching_features(spark, data_dir, ".*_count")


GROUP_FREQUENCIES_SQL = _matching_features_sql("_count$")


def group_amount_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean amount in each of a row's 15 groups."""
    return _derive_matching_features(spark, data_dir, ".*_conam_mean")


GROUP_AMOUNT_MEANS_SQL = _matching_features_sql("_conam_mean$")


def group_amount_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of the amounts in each of a row's 15 groups."""
    return _derive_matching_features(spark, data_dir, ".*_conam_std")


GROUP_AMOUNT_DEVIATIONS_SQL = _matching_features_sql("_conam_std$")


def group_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per sparse column in each of a row's 15 groups."""
    return _derive_matching_features(spark, data_dir, ".*_in_.*_NAs")


GROUP_NULL_COUNTS_SQL = _matching_features_sql("_in_.*_NAs$")


def group_flag_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each flag column in each of a row's 15 groups."""
    return _derive_matching_features(spark, data_dir, ".*_in_.*_1")


GROUP_FLAG_SUMS_SQL = _matching_features_sql("_in_.*_1$")


def span_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far a cardholder's mean transaction interval deviates from each group's mean.

    As in the feature table, the deviation is scaled by the group mean.
    """
    return _derive_matching_features(spark, data_dir, ".*span.*")


SPAN_DEVIATIONS_SQL = _matching_features_sql("span")


def span_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of a cardholder's mean transaction interval within each group.

    Unlike ``span_deviations``, this scales by the true standard deviation.
    """
    columns = [*ROW_ID, *get_feature_names(".*span.*")]
    spec = replace(DEFAULT_FEATURE_SPEC, true_span_std=True)
    return derive_features(read_splits(spark, data_dir), columns, spec)


_SPAN_ZSCORE = f"""
    {mean_sql("loctm_span", "OVER (PARTITION BY {0})")} AS {{0}}_span_mean,
    {std_sql("loctm_span", "OVER (PARTITION BY {0})")} AS {{0}}_span_std,
    (loctm_span - {{0}}_span_mean) / nullif({{0}}_span_std, 0) AS {{0}}_span_dev"""
SPAN_ZSCORES_SQL = f"""{WITH_TIMELINE}
SELECT split, seq, loctm_span, {format_each(_SPAN_ZSCORE, DEFAULT_FEATURE_SPEC.span_keys)} FROM timeline"""


def amount_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of a row's amount within each of its 15 groups."""
    columns = [*ROW_ID, "conam", *get_feature_names(".*_conam_dev")]
    return derive_features(read_splits(spark, data_dir), columns)


AMOUNT_ZSCORES_SQL = _matching_features_sql("^conam$|_conam_dev$")


def cities_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, rows with a non-null city and distinct cities for each row's country."""
    transactions_df = read_splits(spark, data_dir)
    country_lookup = Lookup.compute(
        count_distinct_per_group(transactions_df, "stocn", "scity"), "stocn"
    )
    joined_df = attach(transactions_df.select(*ROW_ID, "stocn"), country_lookup)
    return joined_df.withColumnsRenamed(
        {"n_non_null": "n_city_rows", "n_distinct": "n_cities"}
    )


CITIES_PER_COUNTRY_SQL = f"""{WITH_POOLED}
SELECT split, seq, stocn, count(*) OVER country AS n_rows,
    count(scity) OVER country AS n_city_rows, count(DISTINCT scity) OVER country AS n_cities
FROM pooled WINDOW country AS (PARTITION BY stocn)"""
