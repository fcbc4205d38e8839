"""Audit raw CSV lines: infer each file's column types and find missing or malformed cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    when,
    zip_with,
)

from swipesift.functions.cells import (
    is_blank,
    parse_decimal,
    parse_integer,
    split_cells,
)
from swipesift.functions.numbers import null_to_zero
from swipesift.operators.lookup import Lookup, attach
from swipesift.schema import RAW_SCHEMA
from swipesift.sources.deliveries import FILE, with_values
from swipesift.sources.splits import spread

CELL_STATES = ("absent", "empty", "bad", "good")
# Narrowest to widest: each type can represent the values of those before it.
_WIDENING_TYPES = ["bigint", "double", "string"]


def _split_headers_and_data(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each file's header (first non-blank line) and its data lines split into ``cells``."""
    non_blank = lines.filter(~is_blank(col("line_text")))
    first_lines = non_blank.groupBy(*FILE).agg(
        F.min("line_id").alias("header_id"),
        min_by("line_text", "line_id").alias("header"),
    )
    headers = Lookup.compute(first_lines, *FILE)
    data = attach(spread(non_blank, ["line_id"]), headers, spread_by=["line_id"])
    cells = split_cells(col("line_text")).alias("cells")
    return headers.table, data.filter("line_id != header_id").select(
        *lines.columns, cells
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty cells, per file and header column."""
    headers, data = _split_headers_and_data(lines)
    text = col("text")
    type_index = (
        when(parse_integer(text).isNotNull(), 0)
        .when(parse_decimal(text).isNotNull(), 1)
        .otherwise(2)
    )
    column_stats = (
        data.select(*FILE, posexplode_outer("cells").alias("place", "text"))
        .filter(text != "")
        .groupBy(*FILE, "place")
        .agg(count("*").alias("n_filled"), F.max(type_index).alias("type_no"))
    )
    header_columns = headers.select(
        *FILE, posexplode(split_cells(col("header"))).alias("place", "column_name")
    )
    widest_type = get(lit(_WIDENING_TYPES), "type_no")
    return header_columns.join(column_stats, [*FILE, "place"], "left").select(
        *FILE,
        (col("place") + 1).alias("cell_no"),
        "column_name",
        null_to_zero("n_filled").alias("n_filled"),
        coalesce(widest_type, lit("string")).alias("inferred_type"),
    )


def classify_cells(lines: DataFrame) -> DataFrame:
    """Return data lines with the ``states`` of their expected cells. Test lines have no label."""
    _, data = _split_headers_and_data(lines)
    states_sql = ", ".join(
        f"""CASE WHEN size(cells) <= {i} THEN 'absent' WHEN cells[{i}] = '' THEN 'empty'
                 WHEN {name} IS NULL THEN 'bad' ELSE 'good' END"""
        for i, name in enumerate(RAW_SCHEMA.names)
    )
    n_expected = f"IF(split = 'test', {len(RAW_SCHEMA) - 1}, {len(RAW_SCHEMA)})"
    return with_values(data).selectExpr(
        *lines.columns, f"slice(array({states_sql}), 1, {n_expected}) AS states"
    )


def count_cell_states(classified_lines: DataFrame) -> DataFrame:
    """Count the cells in each of the ``CELL_STATES``, per split and column."""
    return (
        classified_lines.select("split", posexplode("states").alias("place", "state"))
        .groupBy("split", get(lit(RAW_SCHEMA.names), "place").alias("column_name"))
        .agg(
            count("*").alias("n_lines"),
            *(
                count_if(col("state") == state).alias(f"n_{state}")
                for state in CELL_STATES
            ),
        )
    )


def find_invalid_lines(classified_lines: DataFrame) -> DataFrame:
    """Return lines with malformed or missing cells, listing the affected ``columns``."""
    invalid_cols = zip_with(
        "states",
        lit(RAW_SCHEMA.names),
        lambda state, name: when(state.isin("bad", "absent"), name),
    )
    annotated = classified_lines.withColumn(
        "columns", array_compact(invalid_cols)
    ).drop("states")
    return annotated.filter(size("columns") > 0)
