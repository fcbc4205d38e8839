"""Read and write CSV files with headers. Reads are permissive and number rows in file order."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    row_number,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from swipesift.functions.cells import (
    CSV_DIALECT,
    parse_cell,
    parse_decimal,
    parse_integer,
)
from swipesift.functions.numbers import null_to_zero
from swipesift.operators.lookup import Lookup, attach
from swipesift.operators.ordering import preceding_rows_window
from swipesift.schema import require_columns
from swipesift.sources.files import generate_unique_name
from swipesift.sources.scratch import materialize
from swipesift.sources.tables import commit_snapshot, next_snapshot_path, read_table

# The source file and block offset of a scanned row.
BLOCK = ("_file", "_block")
BLOCK_SQL = ("_metadata.file_path AS _file", "_metadata.file_block_start AS _block")

# Infer an undeclared column as numeric if at most this fraction of non-empty values fail to parse.
MAX_BAD_CELL_FRACTION = 0.1


def is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz", ".csv.bz2"))


def csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(header=True, recursiveFileLookup=True, **CSV_DIALECT)


def _read_as_strings(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    """Read all header columns as strings. Empty fields are null, but ``""`` is an empty string."""
    string_schema = csv_reader(spark).csv(path).schema
    # Spark reads any field equal to nullValue as null, so use a sentinel that never occurs.
    options = {
        "enforceSchema": False,
        "multiLine": multi_line,
        "nullValue": generate_unique_name(),
    }
    return csv_reader(spark).csv(path, string_schema, **options)


def _file_sort_key() -> Column:
    """Return the file path with its part number zero-padded, so 99999 sorts before 100000."""
    padded_path = regexp_replace("_file", r"/part-(\d+)", "/part-" + "0" * 10 + "$1")
    return regexp_replace(padded_path, r"/part-0*(\d{10})", "/part-$1")


def number_in_file_order(
    df: DataFrame, source_columns: Mapping[str, Column], drop_headers: bool = False
) -> DataFrame:
    """Add ``source_columns``, derived from ``_file``, and a 1-based ``row_no`` per source.

    ``df`` must come directly from a file scan and include the ``BLOCK`` columns. Spark reads blocks
    in arbitrary order but scans each one sequentially, so per-block row counts are enough to number
    the rows without sorting or shuffling them.
    """
    indexed_df = materialize(df.withColumn("_counter", monotonically_increasing_id()))
    is_first_block = (
        row_number().over(Window.partitionBy("_file").orderBy("_block")) == 1
    )
    n_headers = is_first_block.cast("long") if drop_headers else lit(0)
    preceding_blocks = preceding_rows_window(
        list(source_columns), [_file_sort_key(), *BLOCK]
    )
    block_offsets_df = (
        indexed_df.groupBy(*BLOCK)
        .agg(F.min("_counter").alias("_first"), F.count("*").alias("_size"))
        .withColumns(
            {"_first": col("_first") + n_headers, "_size": col("_size") - n_headers}
        )
        .withColumns(dict(source_columns))
        .withColumn("_before", null_to_zero(F.sum("_size").over(preceding_blocks)))
    )
    return (
        attach(
            indexed_df, Lookup.compute(block_offsets_df, *BLOCK), spread_by=["_counter"]
        )
        .filter("_counter >= _first")
        .withColumn("row_no", expr("_before + _counter - _first + 1"))
        .drop(*BLOCK, "_counter", "_first", "_size", "_before")
    )


def infer_types(
    spark: SparkSession,
    paths: Sequence[str],
    declared_schema: StructType | None = None,
    multi_line: bool = False,
    max_bad_cell_fraction: float = MAX_BAD_CELL_FRACTION,
) -> StructType:
    """Return a common schema for the CSV tables, inferring undeclared column types from all rows.

    A column is a string if more than ``max_bad_cell_fraction`` of its non-empty values are
    non-numeric. Otherwise it is long if it has numeric values and all are integers, else double.
    Columns in ``declared_schema`` keep their types and are not scanned.
    """
    declared_fields = {field.name: field for field in declared_schema or ()}
    n_non_empty, n_numeric, n_integers = counters = Counter(), Counter(), Counter()
    for path in paths:
        raw_df = _read_as_strings(spark, path, multi_line)
        if undeclared := [
            f"`{name}`" for name in raw_df.columns if name not in declared_fields
        ]:
            cell = nullif("cell", lit(""))
            count_exprs = map(F.count, (cell, parse_decimal(cell), parse_integer(cell)))
            unpivoted_df = raw_df.unpivot([], undeclared, "name", "cell")
            for name, *counts in (
                unpivoted_df.groupBy("name").agg(*count_exprs).collect()
            ):
                for counter, count in zip(counters, counts, strict=True):
                    counter[name] += count
        n_non_empty.update(
            {name: 0 for name in raw_df.columns if name not in declared_fields}
        )

    def infer_column_type(name: str) -> DataType:
        if (
            n_non_empty[name] - n_numeric[name]
            > max_bad_cell_fraction * n_non_empty[name]
        ):
            return StringType()
        return LongType() if n_integers[name] == n_numeric[name] > 0 else DoubleType()

    return StructType(
        [
            *declared_fields.values(),
            *(StructField(name, infer_column_type(name)) for name in n_non_empty),
        ]
    )


def read_csv(
    spark: SparkSession,
    path: str,
    declared_schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or a directory of same-schema files, adding the row number as ``seq``.

    Column names come from the header and may appear in any order. Types come from
    ``declared_schema``, falling back to ``infer_types``. Unparseable values become null and their
    rows are kept. ``multi_line`` allows line breaks in quoted fields, but makes files
    non-splittable, so each is read by a single task.
    """
    schema = infer_types(spark, [path], declared_schema, multi_line)
    raw_df = _read_as_strings(spark, path, multi_line)

    def parse_column(name: str) -> Column:
        raw_col, field = col(f"`{name}`"), schema[name]
        return (
            raw_col
            if field.dataType == StringType()
            else parse_cell(raw_col, field).alias(name)
        )

    typed_df = raw_df.select(*map(parse_column, raw_df.columns), *map(expr, BLOCK_SQL))
    numbered_df = number_in_file_order(typed_df, {"_table": lit(path)})
    return numbered_df.selectExpr(
        "row_no AS seq", *(f"`{name}`" for name in raw_df.columns)
    )


def read_requests(spark: SparkSession, path: str, key_col: str = "txkey") -> DataFrame:
    """Read the requested keys from a CSV or Parquet table, ignoring other columns."""
    requests_df = (
        csv_reader(spark).csv(path) if is_csv(path) else read_table(spark, path)
    )
    require_columns(requests_df, [key_col], "the table of requests")
    return requests_df.select(key_col)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` to a new directory of CSV part files, each with a header.

    ``single_file`` writes one part file, so use it only for results small enough for one task.
    """
    output_df = df.repartition(1) if single_file else df
    output_df.write.options(header=True, **CSV_DIALECT).csv(path)


def write_submission(
    predictions_df: DataFrame, output_dir: str, single_file: bool = False
) -> str:
    """Write a ``txkey,pred`` CSV with integer predictions and return its path.

    As with tables, each run writes a new ``submission`` snapshot that supersedes earlier ones once
    committed. Use ``get_current_snapshot`` to locate it and ``read_table`` to read it.
    """
    path = (
        next_snapshot_path(predictions_df.sparkSession, f"{output_dir}/submission")
        + ".csv"
    )
    submission_df = predictions_df.select("txkey", col("pred").cast("long")).filter(
        isnotnull("pred")
    )
    write_csv(submission_df, path, single_file)
    commit_snapshot(submission_df.sparkSession, path, submission_df.schema)
    return path
