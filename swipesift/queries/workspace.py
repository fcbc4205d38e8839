"""Access to a data directory's tables and to intermediate results shared between queries.

The feature table, its pruned copy and the standard model are built on first use and reused
within the Spark application until the input files change.
"""

from pyspark.sql import DataFrame, SparkSession

from swipesift.model.boosting import Member
from swipesift.plans.end_to_end import Run
from swipesift.plans.features import read_train
from swipesift.plans.training import load_or_train
from swipesift.schema import LABEL_RELEASES_SCHEMA, split_schema
from swipesift.sources.scratch import scratch_root
from swipesift.sources.splits import split_paths

_SCHEMAS = {
    "txn_csv_lines": "line_id bigint, split string, file_name string, line_text string",
    "requested_keys": "txkey string",
    "label_releases": LABEL_RELEASES_SCHEMA,
    "member_scores": "txkey string, model_name string, score double",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_auxiliary_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an auxiliary (non-split) table with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read a split without applying any transformations."""
    return spark.read.schema(split_schema(split)).parquet(split_paths(data_dir)[split])


def _shared_run(spark: SparkSession, data_dir: str) -> Run:
    return Run(spark, split_paths(data_dir), f"{scratch_root(spark)}/shared")


def features_path(spark: SparkSession, data_dir: str) -> str:
    return _shared_run(spark, data_dir).features().table


def read_train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_train(spark, features_path(spark, data_dir))


def pruned_path(spark: SparkSession, data_dir: str) -> str:
    run = _shared_run(spark, data_dir)
    return run.pruned(run.features()).table


def standard_model_dir(pruned_table_path: str) -> str:
    return f"{pruned_table_path}-model"


def get_standard_model(spark: SparkSession, pruned_table_path: str) -> list[Member]:
    return load_or_train(
        spark, pruned_table_path, standard_model_dir(pruned_table_path)
    )
