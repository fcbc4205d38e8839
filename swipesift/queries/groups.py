"""Queries that aggregate and profile transactions by grouping key."""

from pyspark.sql import DataFrame, SparkSession

from swipesift.features.catalogue import DEFAULT_FEATURE_SPEC
from swipesift.features.frozen import get_frozen_feature_names
from swipesift.operators.clipping import compute_clipped_stats
from swipesift.operators.components import find_linked_groups
from swipesift.operators.key_profile import (
    compute_drift,
    compute_fraud_rates,
    top_values,
)
from swipesift.operators.sketches import approx_distinct, frequent_values
from swipesift.plans.features import build_frozen_stats_features, store_group_stats
from swipesift.queries.common_sql import (
    WITH_POOLED,
    format_each,
    stack_keys_sql,
    mean_sql,
    std_sql,
)
from swipesift.schema import (
    CODES,
    FLAGS,
    IDS,
    LABELLED_SPLITS,
    SPARSE_COLUMNS,
    ROW_ID,
    SPLITS,
)
from swipesift.sources.scratch import new_scratch_dir
from swipesift.sources.splits import read_splits

_LATER_SPLITS = SPLITS[1:]
_DISCRETE_COLUMNS = (*IDS, "contp", *CODES, "stscd", *FLAGS)


def group_stats_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the group statistics lookup table for all 15 keys.

    The table contains row counts, amount statistics, null counts and flag sums.
    """
    return store_group_stats(
        read_splits(spark, data_dir), new_scratch_dir(spark, "group-stats")
    )


GROUP_AGGREGATES_SQL = f"""
    key_name, key_value, count(*) AS n_rows,
    {mean_sql("conam")} AS conam_mean, {std_sql("conam")} AS conam_std,
    {format_each("count(*) FILTER ({0} IS NULL) AS {0}_nulls", SPARSE_COLUMNS)},
    {format_each("coalesce(sum({0}), 0)::BIGINT AS {0}_sum", FLAGS)}"""
GROUP_STATS_STORE_SQL = f"""{WITH_POOLED}
SELECT {GROUP_AGGREGATES_SQL} FROM ({stack_keys_sql("pooled", DEFAULT_FEATURE_SPEC.keys)}) GROUP BY key_name, key_value"""


def frozen_stats_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features for the later splits using only saved statistics from the train split."""
    features_df = build_frozen_stats_features(
        read_splits(spark, data_dir, ["train"]),
        read_splits(spark, data_dir, _LATER_SPLITS),
        IDS,
        new_scratch_dir(spark, "frozen-stats"),
    )
    return features_df.select(*ROW_ID, *get_frozen_feature_names(IDS))


_TRAIN_WINDOW = "FILTER (split = 'train') OVER (PARTITION BY {0})"
_FROZEN_FEATURES_TEMPLATE = f"""
    count(*) {_TRAIN_WINDOW} AS {{0}}_count, {mean_sql("conam", _TRAIN_WINDOW)} AS {{0}}_conam_mean,
    (conam - {{0}}_conam_mean) / nullif({std_sql("conam", _TRAIN_WINDOW)}, 0) AS {{0}}_conam_dev"""
FROZEN_STATS_FEATURES_SQL = f"""{WITH_POOLED}
SELECT split, seq, {format_each(_FROZEN_FEATURES_TEMPLATE, IDS)} FROM pooled QUALIFY split != 'train'"""


def top_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each ID, code and flag column in the train split."""
    return top_values(read_splits(spark, data_dir, ["train"]), _DISCRETE_COLUMNS)


TOP_CATEGORY_VALUES_SQL = f"""{WITH_POOLED}
SELECT key_name AS column_name,
    row_number() OVER (PARTITION BY key_name ORDER BY count(*) DESC, key_value)::INT AS rank_no,
    key_value AS value_text, count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY key_name) AS share
FROM ({stack_keys_sql("pooled", _DISCRETE_COLUMNS)}) WHERE split = 'train' AND key_value IS NOT NULL
GROUP BY key_name, key_value QUALIFY rank_no <= 10"""


def fraud_rate_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and its lift over the overall rate for each value of the 15 keys."""
    return compute_fraud_rates(
        read_splits(spark, data_dir, LABELLED_SPLITS), DEFAULT_FEATURE_SPEC.keys
    )


FRAUD_RATE_BY_KEY_SQL = f"""{WITH_POOLED}, labelled AS (FROM pooled WHERE label IN (0, 1))
SELECT key_name, key_value, count(*) AS n_rows, sum(label)::BIGINT AS n_fraud,
    avg(label) AS fraud_rate, avg(label) / (SELECT nullif(avg(label), 0) FROM labelled) AS lift
FROM ({stack_keys_sql("labelled", DEFAULT_FEATURE_SPEC.keys)}) GROUP BY key_name, key_value"""


def split_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each key's distribution drift between the train split and each later split."""
    return compute_drift(
        read_splits(spark, data_dir), DEFAULT_FEATURE_SPEC.keys, "train", _LATER_SPLITS
    )


def _drift_sql(split: str, key: str) -> str:
    return f"""
    SELECT '{split}' AS split, '{key}' AS key_name, sum(abs(p - q)) / 2 AS distance,
        count(*) FILTER (in_train = 0) AS n_new_values, sum(if(in_train = 0, q, 0 * q)) AS new_share
    FROM (
        SELECT count(*) FILTER (split = 'train') AS in_train,
            in_train / (SELECT nullif(count(*), 0) FROM txn_train) AS p,
            (count(*) - in_train) / (SELECT nullif(count(*), 0) FROM txn_{split}) AS q
        FROM pooled WHERE split IN ('train', '{split}') GROUP BY {key}
    )"""


SPLIT_DRIFT_SQL = WITH_POOLED + " UNION ALL ".join(
    _drift_sql(split, key)
    for split in _LATER_SPLITS
    for key in DEFAULT_FEATURE_SPEC.keys
)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transaction and ID counts per split and across all splits."""
    return approx_distinct(read_splits(spark, data_dir), ["txkey", *IDS], SPLITS)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cardholders, cards, merchants and acquirers that appear in at least 1% of rows."""
    return frequent_values(read_splits(spark, data_dir), IDS)


APPROX_FREQUENT_KEYS_SQL = f"""{WITH_POOLED}
SELECT key_name, key_value, sum(count(*)) OVER (PARTITION BY key_name)::BIGINT AS n_values,
    count(*) AS n_rows
FROM ({stack_keys_sql("pooled", IDS)}) WHERE key_value IS NOT NULL
GROUP BY key_name, key_value QUALIFY 100 * n_rows >= n_values"""


def clipped_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount statistics per merchant after clipping outliers."""
    return compute_clipped_stats(read_splits(spark, data_dir), "mchno")


def linked_cardholder_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of cardholders linked by shared cards."""
    return find_linked_groups(read_splits(spark, data_dir))


LINKED_CARDHOLDER_GROUPS_SQL = f"""
WITH RECURSIVE uses AS (
    {WITH_POOLED} SELECT chid, cano FROM pooled WHERE chid IS NOT NULL
), holdings AS (
    SELECT DISTINCT * FROM uses
), reach (chid, other) AS (
    SELECT chid, chid FROM holdings
    UNION
    SELECT reach.chid, far.chid
    FROM reach JOIN holdings near ON near.chid = reach.other JOIN holdings far USING (cano)
), grouped AS (
    SELECT chid, min(other) AS group_id FROM reach GROUP BY chid
)
SELECT chid, group_id, n_holders, n_cards, n_rows
FROM grouped JOIN (
    SELECT group_id, count(DISTINCT chid) AS n_holders, count(DISTINCT cano) AS n_cards,
        count(*) AS n_rows
    FROM uses JOIN grouped USING (chid) GROUP BY group_id
) USING (group_id)"""
