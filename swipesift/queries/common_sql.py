"""Common table expressions shared by the reference SQL queries.

Each ``WITH_*`` string is an open ``WITH`` clause: append further CTEs or a ``SELECT``.
"""

from collections.abc import Iterable

from swipesift.features.catalogue import DEFAULT_FEATURE_SPEC, get_feature_names
from swipesift.schema import CODES, RAW_SCHEMA, FLAGS, SPARSE_COLUMNS


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def mean_sql(expr: str, over: str = "") -> str:
    min_expr = f"min({expr}) {over}"
    return f"if({min_expr} < max({expr}) {over}, avg({expr}) {over}, {min_expr})"


def std_sql(expr: str, over: str = "") -> str:
    has_variance = f"min({expr}) {over} < max({expr}) {over}"
    return f"(stddev_samp({expr}) {over} * ({has_variance})::INT)"


def average_rank_sql(expr: str, partition_by: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, {expr})"
    return f"rank() OVER (PARTITION BY {partition_by} ORDER BY {expr}) + ({tie_count} - 1) / 2"


def corr_sql(a: str, b: str) -> str:
    return (
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    )


def stack_keys_sql(table: str, keys: Iterable[str]) -> str:
    """Return SQL that repeats each row once per key, adding ``key_name`` and ``key_value``."""
    select_template = f"SELECT '{{0}}' AS key_name, CAST({{0}} AS VARCHAR) AS key_value, * FROM {table}"
    return format_each(select_template, keys, " UNION ALL ")


RAW_COLUMNS_SQL = ", ".join(name for name in RAW_SCHEMA.names if name != "label")

WITH_POOLED = f"""
WITH pooled AS (
    SELECT * REPLACE ({format_each("TRY_CAST(trunc({0}) AS BIGINT) AS {0}", CODES)})
    FROM (
        SELECT 'train' AS split, 1 AS split_no, * FROM txn_train
        UNION ALL BY NAME SELECT 'valid' AS split, 2 AS split_no, * FROM txn_valid
        UNION ALL BY NAME SELECT 'valid2' AS split, 3 AS split_no, * FROM txn_valid2
        UNION ALL BY NAME SELECT 'test' AS split, 4 AS split_no, * FROM txn_test
    )
), timed AS (
    SELECT *, locdt * 86400 + digits[1:2]::BIGINT * 3600 + digits[3:4]::BIGINT * 60
              + digits[5:6]::BIGINT AS t
    FROM (SELECT *, CASE WHEN loctm >= 0 THEN printf('%06d', loctm) END AS digits FROM pooled)
)"""


def timeline_sql(table: str) -> str:
    return f"""
    SELECT * EXCLUDE (loctm),
        min(t) OVER holder AS first_time,
        max(t) OVER holder AS last_time,
        max(t) OVER holder - min(t) OVER holder AS rel_last_time,
        t - min(t) OVER holder AS loctm,
        max(t) OVER holder - t AS neg_loctm,
        coalesce(first(gap) OVER (holder ORDER BY split_no DESC, seq DESC), 0) AS prev_loctm,
        coalesce(sum(gap) OVER holder / nullif(count(gap) OVER holder, 0), 0) AS loctm_span
    FROM (
        SELECT *, t - lag(t) OVER (PARTITION BY chid ORDER BY split_no, seq) AS gap FROM {table}
    )
    WINDOW holder AS (PARTITION BY chid)"""


WITH_TIMELINE = f"{WITH_POOLED}, timeline AS ({timeline_sql('timed')})"

_BY_KEY = "OVER (PARTITION BY {0})"
_SPAN_MEAN = mean_sql("loctm_span", _BY_KEY)
_SPAN_FEATURES_TEMPLATE = f"""
    {_SPAN_MEAN} AS {{0}}_span_mean,
    {_SPAN_MEAN} AS {{0}}_span_std,
    (loctm_span - {_SPAN_MEAN}) / nullif({_SPAN_MEAN}, 0) AS {{0}}_span_dev"""
_KEY_FEATURES_TEMPLATE = f"""
    {mean_sql("conam", _BY_KEY)} AS {{0}}_conam_mean,
    {std_sql("conam", _BY_KEY)} AS {{0}}_conam_std,
    (conam - {{0}}_conam_mean) / nullif({{0}}_conam_std, 0) AS {{0}}_conam_dev,
    {", ".join(f"sum(({c} IS NULL)::INT) {_BY_KEY}::BIGINT AS {c}_in_{{0}}_NAs"
               for c in SPARSE_COLUMNS)},
    {", ".join(f"coalesce(sum({f}) {_BY_KEY}, 0)::BIGINT AS {f}_in_{{0}}_1" for f in FLAGS)}"""

WITH_FEATURES = f"""{WITH_TIMELINE}, features AS (
    SELECT split, seq, {RAW_COLUMNS_SQL}, {", ".join(get_feature_names())}, label
    FROM (
        SELECT *,
            {format_each(_SPAN_FEATURES_TEMPLATE, DEFAULT_FEATURE_SPEC.span_keys)},
            conam - flam1 AS pay_diff,
            {format_each(f"count(*) {_BY_KEY} AS {{0}}_count", DEFAULT_FEATURE_SPEC.count_keys)},
            count(*) OVER (PARTITION BY stocn) AS scity_in_stocn_count,
            {format_each("({0} IS NULL)::BIGINT AS {0}_is_NAs", SPARSE_COLUMNS)},
            {format_each(_KEY_FEATURES_TEMPLATE, DEFAULT_FEATURE_SPEC.keys)}
        FROM timeline
    )
)"""

_PROFILED_COLUMNS = [*get_feature_names(), "conam", "flam1", "label"]

# Unpivot the train split to one row per transaction and profiled column, and map features to
# families. An empty split yields one row of nulls, so rows are counted by ``seq``.
WITH_TRAIN_CELLS = f"""{WITH_FEATURES}, all_cells AS MATERIALIZED (
    SELECT *, round(exact_value, 6) + 0 AS value
    FROM (
        SELECT seq, label,
            unnest([{format_each("'{0}'", _PROFILED_COLUMNS)}]) AS feature,
            unnest([{format_each("{0}::DOUBLE", _PROFILED_COLUMNS)}]) AS exact_value
        FROM (SELECT 'train' AS split) LEFT JOIN features USING (split)
    )
), cells AS (
    SELECT * FROM all_cells WHERE feature != 'label'
), members AS (
    SELECT feature, unnest([
        {format_each("CASE WHEN feature LIKE '%{0}' THEN '{0}' END", ("count", "mean", "std", "dev"))},
        {format_each("CASE WHEN feature LIKE '{0}%NAs' THEN '{0}_NAs' END", SPARSE_COLUMNS)},
        {format_each("CASE WHEN feature LIKE '{0}%1' THEN '{0}_sum' END", FLAGS)},
        CASE WHEN contains(feature, 'span') THEN 'time_span' END
    ].list_filter(lambda name: name IS NOT NULL)) AS family
    FROM (SELECT DISTINCT feature FROM cells)
)"""
