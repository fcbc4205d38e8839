"""Catalogue of derived features: names, column order, SQL expressions and families."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

from swipesift.operators.reshape import names_matching
from swipesift.operators.timeline import TIMELINE_COLUMNS
from swipesift.schema import FLAGS, IDS, SPARSE_COLUMNS

# Profiling rounds features to this many decimals so floating-point error does not break ties.
PROFILE_DECIMALS = 6

# Intermediate column read by feature expressions: the count of inner-key values per outer key.
NESTED_COUNT = "nested_count"

TIMELINE_FEATURES = (
    "last_time",
    "first_time",
    "rel_last_time",
    "neg_loctm",
    "prev_loctm",
    "loctm_span",
)


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles for feature derivation. The defaults produce the standard 276 features.

    Three defaults preserve the existing feature values, despite what the feature names suggest:

    * time gaps follow input order and can be negative, unless ``chronological_gaps`` is set;
    * ``<key>_span_std`` holds the mean, making ``<key>_span_dev`` a relative deviation, unless
      ``true_span_std`` is set;
    * ``scity_in_stocn_count`` counts rows per country, unless ``nested_count`` is set to count
      ``non_null`` or ``distinct`` cities.
    """

    entity: str = "chid"
    amount: str = "conam"
    paid: str = "flam1"
    # Grouping keys in three blocks: IDs, high-cardinality codes and low-cardinality codes.
    key_blocks: tuple[tuple[str, ...], ...] = (
        IDS,
        ("contp", "etymd", "mcc", "stocn", "csmcu"),
        ("ecfg", "insfg", "stscd", "ovrlt", "flbmk", "flg_3dsmk"),
    )
    span_keys: tuple[str, ...] = ("cano", "mchno", "acqic", "stocn", "scity")
    count_keys: tuple[str, ...] = ("chid", "cano", "mchno", "acqic", "stocn", "scity")
    nested_keys: tuple[str, str] = ("stocn", "scity")
    nullable: tuple[str, ...] = SPARSE_COLUMNS
    flags: tuple[str, ...] = FLAGS
    chronological_gaps: bool = False
    true_span_std: bool = False
    nested_count: Literal["rows", "non_null", "distinct"] = "rows"

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(key for block in self.key_blocks for key in block)


DEFAULT_FEATURE_SPEC = FeatureSpec()


@dataclass(frozen=True)
class Feature:
    """A SQL expression over input columns, timeline columns and ``stats`` grouped by ``key``."""

    name: str
    sql: str
    key: str | None = None
    stats: tuple[str, ...] = ()


def _build_stat_feature(name: str, key: str, stat: str) -> Feature:
    return Feature(name, f"{key}_{stat}", key, (stat,))


def _build_deviation_feature(
    name: str, value_col: str, key: str, mean_stat: str, scale_stat: str
) -> Feature:
    half_diff_sql = f"{value_col} * 0.5D - {key}_{mean_stat} * 0.5D"
    return Feature(
        name,
        f"try_divide({half_diff_sql}, {key}_{scale_stat}) * 2",
        key,
        (mean_stat, scale_stat),
    )


def _build_time_gap_features(spec: FeatureSpec) -> Iterator[Feature]:
    scale_stat = "span_std" if spec.true_span_std else "span_mean"
    for key in spec.span_keys:
        yield _build_stat_feature(f"{key}_span_mean", key, "span_mean")
        yield _build_stat_feature(f"{key}_span_std", key, scale_stat)
        yield _build_deviation_feature(
            f"{key}_span_dev", "loctm_span", key, "span_mean", scale_stat
        )


def _build_nested_count_feature(spec: FeatureSpec) -> Feature:
    outer_key, inner_key = spec.nested_keys
    name = f"{inner_key}_in_{outer_key}_count"
    if spec.nested_count == "rows":
        return _build_stat_feature(name, outer_key, "n_rows")
    return Feature(name, NESTED_COUNT)


def _build_group_features(spec: FeatureSpec, keys: Sequence[str]) -> list[Feature]:
    mean_stat = f"{spec.amount}_mean"
    std_stat = f"{spec.amount}_std"
    return [
        *(
            _build_stat_feature(f"{key}_{stat}", key, stat)
            for stat in (mean_stat, std_stat)
            for key in keys
        ),
        *(
            _build_deviation_feature(
                f"{key}_{spec.amount}_dev", spec.amount, key, mean_stat, std_stat
            )
            for key in keys
        ),
        *(
            _build_stat_feature(f"{column}_in_{key}_NAs", key, f"{column}_nulls")
            for key in keys
            for column in spec.nullable
        ),
        *(
            _build_stat_feature(f"{flag}_in_{key}_1", key, f"{flag}_sum")
            for key in keys
            for flag in spec.flags
        ),
    ]


def build_catalogue(spec: FeatureSpec = DEFAULT_FEATURE_SPEC) -> dict[str, Feature]:
    """Return all features keyed by name, in feature table column order."""
    features = [
        *(Feature(name, TIMELINE_COLUMNS[name]) for name in TIMELINE_FEATURES),
        *_build_time_gap_features(spec),
        Feature("pay_diff", f"{spec.amount} - {spec.paid}"),
        *(
            _build_stat_feature(f"{key}_count", key, "n_rows")
            for key in spec.count_keys
        ),
        _build_nested_count_feature(spec),
        *(
            Feature(f"{name}_is_NAs", f"CAST({name} IS NULL AS BIGINT)")
            for name in spec.nullable
        ),
        *(
            feature
            for keys in spec.key_blocks
            for feature in _build_group_features(spec, keys)
        ),
    ]
    return {feature.name: feature for feature in features}


def get_feature_names(
    pattern: str = ".*", spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> list[str]:
    return names_matching(build_catalogue(spec), pattern)


def get_family_patterns(spec: FeatureSpec = DEFAULT_FEATURE_SPEC) -> dict[str, str]:
    """Return the column name regex for each family of features that are profiled together."""
    return {
        **{suffix: f".*{suffix}" for suffix in ("count", "mean", "std", "dev")},
        **{f"{name}_NAs": f"{name}.*NAs" for name in spec.nullable},
        **{f"{name}_sum": f"{name}.*1" for name in spec.flags},
        "time_span": ".*span.*",
    }


def group_columns_by_family(
    columns: Sequence[str], spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> dict[str, list[str]]:
    """Group columns by feature family. Families can overlap, and empty ones are omitted."""
    families = {
        name: names_matching(columns, pattern)
        for name, pattern in get_family_patterns(spec).items()
    }
    return {name: matches for name, matches in families.items() if matches}


def get_family_columns(
    columns: Sequence[str], spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> list[str]:
    """Return the columns that belong to any family; only these are screened."""
    family_cols = {
        name
        for matches in group_columns_by_family(columns, spec).values()
        for name in matches
    }
    return [name for name in columns if name in family_cols]
