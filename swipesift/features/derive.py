"""Derive features from pooled transactions.

Statistics cover all input rows, including future and unlabelled ones, but never use the label.
For point-in-time features, see ``swipesift.operators.history``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from swipesift.features.catalogue import (
    NESTED_COUNT,
    DEFAULT_FEATURE_SPEC,
    Feature,
    FeatureSpec,
    build_catalogue,
)
from swipesift.functions.clock import with_time
from swipesift.operators.group_stats import (
    StatsLookup,
    count_aggregates,
    group_stats,
    count_distinct_per_group,
    mean_std_aggregates,
)
from swipesift.operators.lookup import Lookup, attach
from swipesift.operators.timeline import (
    GAP_COLUMNS,
    TIMELINE_COLUMNS,
    build_period_lookup,
    build_timeline_lookup,
)
from swipesift.sources.scratch import materialize
from swipesift.sources.splits import spread


def _get_required_stats_by_key(features: Sequence[Feature]) -> dict[str, list[str]]:
    stats_by_key: dict[str, set[str]] = {}
    for feature in features:
        if feature.key:
            stats_by_key.setdefault(feature.key, set()).update(feature.stats)
    return {key: sorted(stats) for key, stats in stats_by_key.items()}


def _build_nested_count_lookup(df: DataFrame, spec: FeatureSpec) -> Lookup:
    outer_key, inner_key = spec.nested_keys
    count_sql = f"n_{spec.nested_count} AS {NESTED_COUNT}"
    return Lookup.compute(
        count_distinct_per_group(df, outer_key, inner_key).selectExpr(
            outer_key, count_sql
        ),
        outer_key,
    )


def _with_feature_dependencies(
    df: DataFrame, features: Sequence[Feature], spec: FeatureSpec
) -> DataFrame:
    """Add the timeline columns and group statistics that the feature expressions depend on.

    Aggregates are always computed on the narrow input, never on the wide joined result.
    """
    stats_by_key = _get_required_stats_by_key(features)
    required_stats = {stat for stats in stats_by_key.values() for stat in stats}
    gap_aggs = mean_std_aggregates("loctm_span", "span")
    needs_gap_stats = not required_stats.isdisjoint(gap_aggs)

    timed_df = with_time(df)
    timeline_lookups = []
    nested_lookups = []
    if needs_gap_stats or any(feature.name in GAP_COLUMNS for feature in features):
        timeline_lookups = [
            build_timeline_lookup(timed_df, spec.entity, spec.chronological_gaps)
        ]
    elif any(feature.name in TIMELINE_COLUMNS for feature in features):
        timeline_lookups = [build_period_lookup(timed_df, spec.entity)]
    if any(feature.sql == NESTED_COUNT for feature in features):
        nested_lookups = [_build_nested_count_lookup(df, spec)]
    if not stats_by_key:
        return attach(timed_df, *timeline_lookups, *nested_lookups)

    timed_df = spread(timed_df)
    if needs_gap_stats:
        # Join the timeline once, since both the statistics and the output read it.
        # A cardholder's rows share many values and compress much better when stored together.
        sorted_df = attach(timed_df, *timeline_lookups).sortWithinPartitions(
            "split", spec.entity
        )
        timed_df = materialize(sorted_df)
        timeline_lookups = []
    all_aggs = (
        count_aggregates(spec.nullable, spec.flags)
        | mean_std_aggregates(spec.amount)
        | gap_aggs
    )
    required_aggs = {
        name: agg
        for name, agg in all_aggs.items()
        if name in {"n_rows", *required_stats}
    }
    stats_lookup = StatsLookup.compute(
        group_stats(timed_df, list(stats_by_key), required_aggs)
    )
    return stats_lookup.attach_to(
        timed_df,
        stats_by_key,
        *timeline_lookups,
        *nested_lookups,
        counts_them=True,
        together=True,
    )


def derive_features(
    df: DataFrame, columns: Sequence[str], spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> DataFrame:
    """Derive the requested feature table columns, computing only the statistics they need.

    As in the full table, ``loctm`` becomes the seconds since the cardholder's first purchase.
    """
    catalogue = build_catalogue(spec)
    conflicting_cols = [name for name in df.columns if name == "t" or name in catalogue]
    if conflicting_cols:
        raise ValueError(
            f"input columns have the names of derived ones: {', '.join(conflicting_cols)}"
        )
    available_features = {name: Feature(name, f"`{name}`") for name in df.columns}
    available_features |= {
        "loctm": Feature("loctm", TIMELINE_COLUMNS["loctm"]),
        **catalogue,
    }
    unknown_cols = [name for name in columns if name not in available_features]
    if unknown_cols:
        raise ValueError(
            f"neither input columns nor features: {', '.join(unknown_cols)}"
        )
    features = [available_features[name] for name in columns]
    enriched_df = _with_feature_dependencies(df, features, spec)
    return enriched_df.selectExpr(
        *(f"{feature.sql} AS `{feature.name}`" for feature in features)
    )


def build_feature_table(
    df: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> DataFrame:
    """Return one row per input row: the input columns, then every feature, then the label."""
    input_cols = [name for name in df.columns if name != "label"]
    return derive_features(df, [*input_cols, *build_catalogue(spec), "label"], spec)
