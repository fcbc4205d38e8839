"""Queries on the raw CSV lines of a delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StructField

from swipesift.operators.csv_audit import infer_types
from swipesift.plans.ingest import audit_lines, ingest_delivery
from swipesift.queries.workspace import read_auxiliary_table
from swipesift.schema import CODES, RAW_SCHEMA
from swipesift.sources.deliveries import lay_out
from swipesift.sources.scratch import new_scratch_dir


def _integer_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') "
        f"THEN TRY_CAST(trim({expr}, ' ') AS BIGINT) END"
    )


def _decimal_sql(expr: str) -> str:
    cast_expr = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def _value_sql(expr: str, field: StructField) -> str:
    if field.name in CODES:
        return f"TRY_CAST(trunc({_decimal_sql(expr)}) AS BIGINT)"
    if field.dataType == DoubleType():
        return _decimal_sql(expr)
    return _integer_sql(expr) if field.dataType == LongType() else f"nullif({expr}, '')"


_PARSE_EXPRESSIONS = {
    f.name: _value_sql(f"cells[{i}]", f) for i, f in enumerate(RAW_SCHEMA, start=1)
}

_WITH_LINES = """
WITH lines AS (
    SELECT split, file_name,
        row_number() OVER (PARTITION BY split, file_name ORDER BY line_id) - 1 AS row_no,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1).list_transform(
            lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
        ) AS cells
    FROM txn_csv_lines WHERE trim(line_text, ' ') != ''
)"""


def ingest_csv_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files into one typed table, keeping file order and rows with invalid cells."""
    scratch_dir = new_scratch_dir(spark, "ingest")
    lay_out(
        read_auxiliary_table(spark, data_dir, "txn_csv_lines"),
        f"{scratch_dir}/delivery",
    )
    return ingest_delivery(spark, f"{scratch_dir}/delivery", scratch_dir)


INGEST_CSV_SPLITS_SQL = f"""{_WITH_LINES}
SELECT * REPLACE (CASE WHEN split != 'test' THEN label END AS label)
FROM (
    SELECT split, file_name, row_no,
        {", ".join(f"{expr} AS {name}" for name, expr in _PARSE_EXPRESSIONS.items())}
    FROM lines WHERE row_no > 0
)"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its lines to expose schema drift between files."""
    return infer_types(read_auxiliary_table(spark, data_dir, "txn_csv_lines"))


INFER_CSV_SCHEMA_SQL = f"""{_WITH_LINES}, texts AS (
    SELECT split, file_name, row_no, generate_subscripts(cells, 1) AS cell_no, unnest(cells) AS cell
    FROM lines
)
SELECT split, file_name, cell_no::INT AS cell_no,
    any_value(cell) FILTER (row_no = 0) AS column_name,
    count(*) FILTER (row_no > 0 AND cell != '') AS n_filled,
    CASE n_filled
        WHEN 0 THEN 'string'
        WHEN count({_integer_sql("cell")}) FILTER (row_no > 0) THEN 'bigint'
        WHEN count({_decimal_sql("cell")}) FILTER (row_no > 0) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM texts GROUP BY split, file_name, cell_no HAVING min(row_no) = 0"""


def audit_csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, empty, invalid and valid cells per split and column; save malformed lines."""
    return audit_lines(
        read_auxiliary_table(spark, data_dir, "txn_csv_lines"),
        new_scratch_dir(spark, "audit"),
    )


AUDIT_CSV_CELLS_SQL = f"""{_WITH_LINES}, texts AS (
    SELECT split, unnest({list(_PARSE_EXPRESSIONS)}) AS column_name, unnest(cells[:{len(_PARSE_EXPRESSIONS)}]) AS cell,
        unnest([{", ".join(f"{expr} IS NOT NULL" for expr in _PARSE_EXPRESSIONS.values())}]) AS is_read
    FROM lines WHERE row_no > 0
)
SELECT split, column_name, count(*) AS n_lines,
    count(*) FILTER (cell IS NULL) AS n_absent,
    count(*) FILTER (cell = '') AS n_empty,
    count(*) FILTER (cell != '' AND NOT is_read) AS n_bad,
    count(*) FILTER (is_read) AS n_good
FROM texts WHERE split != 'test' OR column_name != 'label' GROUP BY ALL"""
