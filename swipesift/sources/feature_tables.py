"""Feature table I/O between pipeline stages: Parquet partitioned by split, or one CSV per split."""

import posixpath
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipesift.operators.reshape import union_all
from swipesift.schema import CODES, RAW_SCHEMA, LABELLED_SPLITS, SPLITS
from swipesift.session import session_settings
from swipesift.sources import files
from swipesift.sources.csv_files import infer_types, is_csv, read_csv, write_csv
from swipesift.sources.scratch import materialize
from swipesift.sources.splits import (
    align_labels,
    cast_code_columns,
    select_split,
    add_split_column,
)
from swipesift.sources.tables import (
    get_current_snapshot,
    commit_snapshot,
    next_snapshot_path,
    read_table,
    write_table,
)

# Without a concurrent writer for every split, each task sorts the wide rows by split and spills.
_WIDE_TABLE_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": len(SPLITS) + 1,
    "spark.sql.parquet.compression.codec": "zstd",
}


def export_splits(
    df: DataFrame, output_dir: str, splits: Sequence[str] = SPLITS
) -> dict[str, str]:
    """Export each split to a new ``<split>.csv`` for external tools and return the paths.

    Rows are written in ``seq`` order without the ``seq`` column. The test split has no label.
    """
    paths = {split: f"{output_dir}/{split}.csv" for split in splits}
    for split, path in paths.items():
        write_csv(select_split(df, split).orderBy("seq").drop("seq"), path)
    return paths


def write_features(
    df: DataFrame, output_dir: str, name: str, as_csv: bool = False
) -> DataFrame:
    """Overwrite table ``name`` in ``output_dir`` with ``df`` and return a materialized copy."""
    if not as_csv:
        with session_settings(df.sparkSession, _WIDE_TABLE_WRITE_SETTINGS):
            return write_table(df, output_dir, name, ["split"])
    materialized_df = materialize(df)
    snapshot_path = next_snapshot_path(df.sparkSession, f"{output_dir}/{name}")
    export_splits(materialized_df, snapshot_path)
    commit_snapshot(df.sparkSession, snapshot_path, df.schema)
    return materialized_df


def _find_csv_splits(spark: SparkSession, path: str) -> dict[str, str]:
    if is_csv(path):
        split_pattern = "|".join(sorted(SPLITS, key=len, reverse=True))
        matches = re.findall(split_pattern, posixpath.basename(path.rstrip("/")))
        return {matches[-1] if matches else "train": path}
    csv_names = files.list_names(spark, path, "*.csv")
    return {
        split: f"{path}/{split}.csv" for split in SPLITS if f"{split}.csv" in csv_names
    }


def read_features(
    spark: SparkSession, path: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Read the given splits of a full or pruned feature table without loading the other splits.

    ``path`` may be the output of ``write_features`` or ``export_splits``, any Parquet table with a
    ``split`` column, or a single CSV whose split is taken from its file name (default: train). For
    CSV, ``seq`` is the row number, and types are inferred if no schema was stored with the table.
    """
    snapshot_path, stored_schema = get_current_snapshot(spark, path)
    csv_paths = _find_csv_splits(spark, snapshot_path)
    if not csv_paths:
        return read_table(spark, path).filter(col("split").isin(*splits))
    if csv_paths.keys().isdisjoint(splits):
        raise FileNotFoundError(f"{path} holds none of the splits {', '.join(splits)}")
    schema = stored_schema or infer_types(spark, list(csv_paths.values()), RAW_SCHEMA)

    def load_split(split: str) -> DataFrame:
        # Part files we write are small enough for one task each, so multi-line parsing is safe.
        is_spark_output = files.exists(spark, f"{csv_paths[split]}/_SUCCESS")
        df = read_csv(spark, csv_paths[split], schema, multi_line=is_spark_output)
        double_code_columns = [
            name for name, dtype in df.dtypes if name in CODES and dtype == "double"
        ]
        split_df = add_split_column(cast_code_columns(df, double_code_columns), split)
        return align_labels(split_df, split in LABELLED_SPLITS)

    return union_all(load_split(split) for split in splits if split in csv_paths)
