"""Queries that build a stored table from some splits and then update it incrementally."""

from pyspark.sql import DataFrame, SparkSession

from swipesift.features.catalogue import DEFAULT_FEATURE_SPEC
from swipesift.plans.stores import (
    GroupStatsStore,
    LabelStore,
    TimelineStore,
    TransactionStore,
)
from swipesift.queries.common_sql import RAW_COLUMNS_SQL, WITH_POOLED, stack_keys_sql
from swipesift.queries.groups import GROUP_AGGREGATES_SQL
from swipesift.queries.timelines import CARDHOLDER_TIMELINE_SQL
from swipesift.queries.workspace import read_auxiliary_table
from swipesift.schema import LABELLED_SPLITS, ROW_ID
from swipesift.sources.scratch import new_scratch_dir
from swipesift.sources.splits import read_splits, split_paths


def upsert_transaction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the four splits in order and return the latest record for each transaction."""
    store = TransactionStore(spark, new_scratch_dir(spark, "transaction-store"))
    for split, path in split_paths(data_dir).items():
        store.merge(spark.read.parquet(path), split, delivery=split)
    return store.read()


UPSERT_TRANSACTION_STORE_SQL = f"""{WITH_POOLED}
SELECT {RAW_COLUMNS_SQL}, last(label IGNORE NULLS) OVER so_far AS label, split, seq,
    count(*) OVER so_far AS n_versions
FROM pooled WINDOW so_far AS (PARTITION BY txkey ORDER BY split_no, seq)
QUALIFY n_versions = count(*) OVER (PARTITION BY txkey)"""


def merge_released_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge released labels into the stored splits and return each row's old and new label."""
    store = LabelStore(spark, new_scratch_dir(spark, "label-store"))
    store.add_rows(read_splits(spark, data_dir), "all splits")
    store.merge_releases(
        read_auxiliary_table(spark, data_dir, "label_releases"), "all releases"
    )
    return store.read().select(*ROW_ID, "txkey", "old_label", "label", "status")


MERGE_RELEASED_LABELS_SQL = f"""{WITH_POOLED}, verdicts AS (
    SELECT txkey, label AS verdict FROM label_releases WHERE label IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY txkey ORDER BY release_day DESC NULLS LAST, release_id DESC
    ) = 1
)
SELECT split, seq, txkey, pooled.label AS old_label, coalesce(verdict, old_label) AS label,
    CASE WHEN verdict IS NULL THEN 'untouched' WHEN old_label IS NULL THEN 'added'
         WHEN old_label = verdict THEN 'confirmed' ELSE 'changed' END AS status
FROM pooled LEFT JOIN verdicts USING (txkey)"""


def _refresh_with_test(
    store: GroupStatsStore | TimelineStore, spark: SparkSession, data_dir: str
) -> DataFrame:
    for batch_splits in (LABELLED_SPLITS, ["test"]):
        store.refresh(
            {split: read_splits(spark, data_dir, [split]) for split in batch_splits}
        )
    return store.read()


def refresh_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored group statistics with the test split without rereading other splits."""
    store = GroupStatsStore(spark, new_scratch_dir(spark, "stats-store"))
    return _refresh_with_test(store, spark, data_dir)


REFRESH_GROUP_STATS_SQL = f"""{WITH_POOLED}
SELECT {GROUP_AGGREGATES_SQL},
    CASE WHEN bool_and(split = 'test') THEN 'inserted' WHEN bool_or(split = 'test') THEN 'updated'
         ELSE 'untouched' END AS status
FROM ({stack_keys_sql("pooled", DEFAULT_FEATURE_SPEC.keys)}) GROUP BY key_name, key_value"""


def refresh_timeline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored timelines after refreshing the cardholders present in the test split."""
    store = TimelineStore(spark, new_scratch_dir(spark, "timeline-store"))
    return _refresh_with_test(store, spark, data_dir)


REFRESH_TIMELINE_FEATURES_SQL = f"""
SELECT *,
    CASE WHEN split = 'test' THEN 'inserted'
         WHEN bool_or(split = 'test') OVER (PARTITION BY chid) THEN 'refreshed'
         ELSE 'untouched' END AS status
FROM ({CARDHOLDER_TIMELINE_SQL})"""
