"""Load the input splits and union them into a single DataFrame."""

from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from swipesift.functions.numbers import truncate_to_long
from swipesift.operators.reshape import union_all
from swipesift.schema import (
    CODES,
    RAW_SCHEMA,
    LABELLED_SPLITS,
    ROW_ID,
    SPLITS,
    validate_split_schema,
    require_columns,
    split_schema,
)
from swipesift.sources import files
from swipesift.sources.csv_files import csv_reader, infer_types, is_csv, read_csv
from swipesift.sources.tables import read_table

_SCAN_BLOCK_BYTES = 128 * 1024 * 1024


def split_paths(data_dir: str, splits: Sequence[str] = SPLITS) -> dict[str, str]:
    """Map each split to its ``txn_<split>.parquet`` path under ``data_dir``."""
    return {split: f"{data_dir}/txn_{split}.parquet" for split in splits}


def cast_code_columns(df: DataFrame, columns: Iterable[str] = CODES) -> DataFrame:
    """Cast code columns that arrive as decimal numbers to integers."""
    return df.withColumns({name: truncate_to_long(name) for name in columns})


def add_split_column(df: DataFrame, split: str) -> DataFrame:
    """Prepend a ``split`` column containing the split name."""
    if split not in SPLITS:
        raise ValueError(
            f"unknown split {split!r}; expected one of {', '.join(SPLITS)}"
        )
    return df.selectExpr(f"'{split}' AS split", "*")


def align_labels(df: DataFrame, is_labelled: bool) -> DataFrame:
    """Add a null ``label`` column to an unlabelled split so it can be unioned with the others."""
    return df if is_labelled else df.withColumn("label", lit(None).cast("long"))


def limit_rows(df: DataFrame, limit: int | None, order_col: str = "seq") -> DataFrame:
    """Return the first ``limit`` rows (in file order by default), or all rows for ``None``."""
    return df if limit is None else df.orderBy(order_col).limit(limit)


def normalize_split(df: DataFrame, split: str) -> DataFrame:
    """Validate a raw split and convert it to the schema that all jobs expect."""
    validate_split_schema(df, split)
    return align_labels(
        add_split_column(cast_code_columns(df), split), split in LABELLED_SPLITS
    )


def validate_input_columns(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Raise if a split is missing a column, reading only CSV headers and Parquet footers."""
    for split, path in paths.items():
        if is_csv(path):
            expected_cols = [
                name for name in split_schema(split).names if name != "seq"
            ]
            require_columns(
                csv_reader(spark).csv(path), expected_cols, f"split {split}"
            )
        else:
            validate_split_schema(read_table(spark, path), split)


def load_split(
    spark: SparkSession,
    path: str,
    split: str,
    limit: int | None = None,
    schema: StructType = RAW_SCHEMA,
    multi_line: bool = False,
) -> DataFrame:
    """Load and validate one split from Parquet or via ``read_csv``. Extra columns pass through."""
    raw_df = (
        read_csv(spark, path, schema, multi_line)
        if is_csv(path)
        else read_table(spark, path)
    )
    return limit_rows(normalize_split(raw_df, split), limit)


def load_splits(
    spark: SparkSession,
    paths: Mapping[str, str],
    limit: int | None = None,
    extra_types: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load each split with ``load_split`` and union the results, keeping duplicates.

    Extra CSV columns take their type from ``extra_types``, or it is inferred across all splits.
    """
    declared_schema = StructType([*RAW_SCHEMA, *(extra_types or ())])
    schema = infer_types(
        spark, list(filter(is_csv, paths.values())), declared_schema, multi_line
    )
    return union_all(
        load_split(spark, path, split, limit, schema, multi_line)
        for split, path in paths.items()
    )


def read_splits(
    spark: SparkSession, data_dir: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Union the splits in ``data_dir`` using their declared schemas, opening no files up front."""
    combined_df = union_all(
        align_labels(
            add_split_column(
                spark.read.schema(split_schema(split)).parquet(path), split
            ),
            split in LABELLED_SPLITS,
        )
        for split, path in split_paths(data_dir, splits).items()
    )
    return cast_code_columns(combined_df)


def select_split(df: DataFrame, split: str) -> DataFrame:
    """Select one split for output, dropping ``split`` and, if it is unlabelled, ``label``."""
    split_df = df.filter(col("split") == split).drop("split")
    return split_df if split in LABELLED_SPLITS else split_df.drop("label")


def count_rows_per_split(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy("split").count().collect())


def spread(df: DataFrame, partition_by: Sequence[str] = ROW_ID) -> DataFrame:
    """Repartition input from a few small files across all cores before expensive per-row work.

    Input with many files or large files is already read in parallel and is not shuffled.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    # Keep the list in the JVM, because a large table has too many file names to fetch.
    input_files = df._jdf.inputFiles()
    if len(input_files) >= parallelism:
        return df
    if (
        sum(files.size(spark, unquote(uri)) for uri in input_files)
        > parallelism * _SCAN_BLOCK_BYTES
    ):
        return df
    return df.repartitionByRange(parallelism, *partition_by)
