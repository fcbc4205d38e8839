"""Feature selection by rank correlation with the label and by pairwise redundancy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from swipesift.features.catalogue import (
    PROFILE_DECIMALS,
    DEFAULT_FEATURE_SPEC,
    FeatureSpec,
    get_family_columns,
)
from swipesift.functions.numbers import null_to_zero, build_round_sql
from swipesift.operators.correlation_matrix import pearson_matrix
from swipesift.operators.rank_correlation import correlate_with_label
from swipesift.operators.reshape import drop_named_columns
from swipesift.operators.sketches import approx_label_correlation
from swipesift.sources.tables import create_local_df

WEAK_CORRELATION = 0.02
REDUNDANT_CORRELATION = 0.95


def assign_tiers(
    scores_df: DataFrame, threshold: float = WEAK_CORRELATION
) -> DataFrame:
    """Assign each feature a tier based on the absolute value of ``spearman``.

    Tier 1 is undefined or 0, tier 2 at most half the threshold, tier 3 at most the threshold.
    Anything stronger is tier 0 and marked as ``kept``.
    """
    abs_corr = F.abs(null_to_zero("spearman"))
    tier = (
        when(abs_corr == 0, 1)
        .when(abs_corr <= threshold / 2, 2)
        .when(abs_corr <= threshold, 3)
    )
    return scores_df.withColumns(
        {"tier": tier.otherwise(0), "kept": abs_corr > threshold}
    )


def score_features(
    train_df: DataFrame,
    threshold: float = WEAK_CORRELATION,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
) -> DataFrame:
    """Compute each family column's exact Spearman correlation with the label and assign a tier."""
    scores_df = correlate_with_label(
        train_df, get_family_columns(train_df.columns, spec), PROFILE_DECIMALS
    )
    return assign_tiers(scores_df.drop("tau_b"), threshold)


def estimate_scores(
    train_df: DataFrame,
    threshold: float = WEAK_CORRELATION,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
) -> DataFrame:
    """Approximate ``score_features`` using binned ranks; correlations are accurate to 0.002."""
    family_cols = get_family_columns(train_df.columns, spec)
    return assign_tiers(
        approx_label_correlation(train_df, family_cols, PROFILE_DECIMALS), threshold
    )


def select_by_correlation(features_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Drop the scored features that are not ``kept``. Unscored columns are always retained."""
    weak_rows = scores_df.filter(~col("kept")).select("feature").collect()
    return drop_named_columns(features_df, [row.feature for row in weak_rows])


def select_nonredundant(
    train_df: DataFrame, scores_df: DataFrame, threshold: float = REDUNDANT_CORRELATION
) -> DataFrame:
    """Greedily select non-redundant ``kept`` features, strongest label correlation first.

    A feature is ``covered_by`` the strongest selected feature with which its absolute Pearson
    correlation exceeds ``threshold``. Only feature names, scores and correlated pairs are
    collected to the driver.
    """
    abs_corr = F.abs(expr(build_round_sql("spearman", PROFILE_DECIMALS))).alias(
        "strength"
    )
    candidates = (
        scores_df.filter("kept").select("feature", "spearman", abs_corr).collect()
    )
    candidates.sort(key=lambda row: (-row.strength, row.feature))

    correlated_pairs = set()
    if len(candidates) > 1:
        pairs_df = pearson_matrix(
            train_df, {"kept": [row.feature for row in candidates]}, PROFILE_DECIMALS
        )
        correlated_df = pairs_df.filter(F.abs("pearson") > threshold).select(
            "feature_a", "feature_b"
        )
        correlated_pairs = {frozenset(pair) for pair in correlated_df.collect()}

    selected, result_rows = [], []
    for rank_no, (feature, spearman, _) in enumerate(candidates, start=1):
        covered_by = next(
            (other for other in selected if {feature, other} in correlated_pairs), None
        )
        if covered_by is None:
            selected.append(feature)
        result_rows.append((feature, rank_no, spearman, covered_by is None, covered_by))
    return create_local_df(
        train_df.sparkSession,
        result_rows,
        "feature string, rank_no int, spearman double, selected boolean, covered_by string",
    )
