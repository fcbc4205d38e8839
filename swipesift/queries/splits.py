"""Queries that load, validate, encode and filter the dataset splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipesift.functions.clock import split_hhmmss, with_time, zero_pad
from swipesift.model.holdout import assign_holdout_split
from swipesift.operators.requests import STATUSES, key_semi_join
from swipesift.operators.validation import REQUIRED_COLUMNS, summarise_splits
from swipesift.plans.ingest import encode_splits, validate_splits
from swipesift.plans.scoring import check_requests
from swipesift.queries.common_sql import RAW_COLUMNS_SQL, WITH_POOLED, format_each
from swipesift.queries.workspace import read_auxiliary_table
from swipesift.schema import (
    CATEGORIES,
    FLAGS,
    ROW_ID,
    SCORING_SPLITS,
    SPLITS,
    TRAINING_SPLITS,
)
from swipesift.sources.feature_tables import export_splits
from swipesift.sources.scratch import new_scratch_dir
from swipesift.sources.splits import load_splits, read_splits, split_paths


def pooled_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all splits, with a ``split`` column, integer codes and null labels for test rows."""
    return load_splits(spark, split_paths(data_dir))


POOLED_SPLITS_SQL = (
    f"{WITH_POOLED} SELECT split, seq, {RAW_COLUMNS_SQL}, label FROM pooled"
)


def head_of_each_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 rows of each split for a trial run."""
    return load_splits(spark, split_paths(data_dir), limit=100)


HEAD_OF_EACH_SPLIT_SQL = f"""{POOLED_SPLITS_SQL}
QUALIFY row_number() OVER (PARTITION BY split ORDER BY seq) <= 100"""


def splits_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the splits through CSV, which renumbers ``seq`` in file order."""
    csv_paths = export_splits(
        read_splits(spark, data_dir), new_scratch_dir(spark, "export")
    )
    return load_splits(spark, csv_paths, multi_line=True)


SPLITS_THROUGH_CSV_SQL = f"""
SELECT * REPLACE (row_number() OVER (PARTITION BY split ORDER BY seq) AS seq)
FROM ({POOLED_SPLITS_SQL})"""


def purchase_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's zero-padded HHMMSS time, its components in seconds and absolute time."""
    hour_seconds, minute_seconds, seconds = split_hhmmss(col("loctm"))
    return with_time(read_splits(spark, data_dir)).select(
        *ROW_ID,
        zero_pad(col("loctm")).alias("clock"),
        hour_seconds.alias("hour_seconds"),
        minute_seconds.alias("minute_seconds"),
        seconds.alias("seconds"),
        "t",
    )


PURCHASE_TIMES_SQL = f"""{WITH_POOLED}
SELECT split, seq, printf('%06d', loctm) AS clock, digits[1:2]::BIGINT * 3600 AS hour_seconds,
    digits[3:4]::BIGINT * 60 AS minute_seconds, digits[5:6]::BIGINT AS seconds, t
FROM timed"""


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each split's size, day range and class balance as a post-load sanity check."""
    n_columns = {
        split: len(spark.read.parquet(path).drop("seq").columns)
        for split, path in split_paths(data_dir).items()
    }
    return summarise_splits(read_splits(spark, data_dir), n_columns)


SPLIT_SHAPES_SQL = f"""{WITH_POOLED}
SELECT split, count(seq) AS n_rows, if(split = 'test', 23, 24) AS n_columns,
    count(DISTINCT txkey) AS n_txkeys, count(DISTINCT chid) AS n_cardholders,
    count(*) FILTER (label IN (0, 1)) AS n_labelled, count(*) FILTER (label = 1) AS n_fraud,
    min(locdt) AS first_day, max(locdt) AS last_day
FROM (SELECT unnest({list(SPLITS)}) AS split) LEFT JOIN pooled USING (split) GROUP BY split"""


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows with a missing value, an invalid time, flag or label, or a duplicate key."""
    return validate_splits(
        spark, split_paths(data_dir), new_scratch_dir(spark, "validation")
    )


VALIDATE_TRANSACTIONS_SQL = f"""{WITH_POOLED}, checked AS (
    SELECT split, seq, txkey,
        {format_each("{0} IS NULL", REQUIRED_COLUMNS, " OR ")} AS missing_value,
        loctm NOT BETWEEN 0 AND 235959 OR loctm // 100 % 100 > 59 OR loctm % 100 > 59 AS bad_clock,
        {format_each("{0} NOT BETWEEN 0 AND 1", FLAGS, " OR ")} AS bad_flag,
        split != 'test' AND coalesce(label, -1) NOT IN (0, 1) AS bad_label,
        row_number() OVER (PARTITION BY txkey ORDER BY split_no, seq) > 1 AS repeated_key
    FROM pooled
)
SELECT split, seq, rule_name, txkey
FROM checked UNPIVOT (
    broken FOR rule_name IN (missing_value, bad_clock, bad_flag, bad_label, repeated_key)
)
WHERE broken"""


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the eight categorical columns with stored mappings shared by all splits."""
    encoded_df = encode_splits(
        read_splits(spark, data_dir), new_scratch_dir(spark, "categories")
    )
    return encoded_df.select(*ROW_ID, *(f"{name}_index" for name in CATEGORIES))


_CATEGORY_INDEX_TEMPLATE = """CASE WHEN {0} IS NOT NULL
    THEN (dense_rank() OVER (ORDER BY {0}::VARCHAR NULLS LAST) - 1)::INT END AS {0}_index"""
ENCODE_CATEGORIES_SQL = f"{WITH_POOLED} SELECT split, seq, {format_each(_CATEGORY_INDEX_TEMPLATE, CATEGORIES)} FROM pooled"


def tail_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled train and valid rows into a fit set and a holdout of the last rows."""
    training_df = read_splits(spark, data_dir, TRAINING_SPLITS)
    return assign_holdout_split(training_df.select(*ROW_ID, "txkey", "label"))


TAIL_HOLDOUT_SPLIT_SQL = f"""{WITH_POOLED}
SELECT split, seq, txkey, label, row_number() OVER (ORDER BY split_no, seq) AS row_no,
    if(count(*) OVER () - row_no < least(100000, count(*) OVER () // 5), 'holdout', 'fit') AS side
FROM pooled WHERE split IN ('train', 'valid') AND label IN (0, 1)"""


def select_requested_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid and test rows that match a requested key, without the label column."""
    scoring_df = read_splits(spark, data_dir, SCORING_SPLITS).drop("label")
    return key_semi_join(
        scoring_df, read_auxiliary_table(spark, data_dir, "requested_keys")
    )


SELECT_REQUESTED_TRANSACTIONS_SQL = f"""{WITH_POOLED}
SELECT split, seq, {RAW_COLUMNS_SQL} FROM pooled
WHERE split IN ('valid', 'test') AND txkey IN (SELECT txkey FROM requested_keys)"""


def requested_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, repeated, missing and unrequested keys, and write out the problem keys."""
    return check_requests(
        read_splits(spark, data_dir, SCORING_SPLITS),
        read_auxiliary_table(spark, data_dir, "requested_keys"),
        new_scratch_dir(spark, "coverage"),
    )


REQUESTED_KEY_COVERAGE_SQL = f"""{WITH_POOLED}, keys AS (
    SELECT asked, found,
        CASE WHEN asked IS NULL THEN 'unrequested' WHEN found IS NULL THEN 'missing'
             WHEN found = 1 THEN 'matched' ELSE 'repeated' END AS status
    FROM (SELECT txkey, count(*) AS asked FROM requested_keys GROUP BY txkey)
    FULL JOIN (
        SELECT txkey, count(*) AS found FROM pooled WHERE split IN ('valid', 'test') GROUP BY txkey
    ) USING (txkey)
)
SELECT status, count(coalesce(asked, found)) AS n_keys,
    coalesce(sum(asked), 0)::BIGINT AS n_requests, coalesce(sum(found), 0)::BIGINT AS n_rows
FROM (SELECT unnest({list(STATUSES)}) AS status) LEFT JOIN keys USING (status) GROUP BY status"""
