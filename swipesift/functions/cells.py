"""Permissive parsing of CSV cells: malformed numbers become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StructField

# Quotes inside a quoted cell are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Stricter than Spark's casts, which also accept NaN, Infinity, 0x1p3 and 5d.
_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_CELL_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def is_blank(line: Column) -> Column:
    return trim(line) == ""


def parse_integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a long; null if invalid or out of range."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with an optional exponent as a double; null if invalid or not finite."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_cell(text: Column, field: StructField) -> Column:
    """Parse a cell as the field's data type; an empty cell becomes null."""
    if field.dataType == DoubleType():
        return parse_decimal(text)
    if field.dataType == LongType():
        return parse_integer(text)
    return when(text != "", text.try_cast(field.dataType))


def split_cells(line: Column) -> Column:
    """Split a CSV line into an array of unquoted cells.

    Unlike ``from_csv``, this distinguishes empty cells from missing ones, and a malformed line,
    such as one containing U+FFFF, cannot corrupt the next line.
    """

    def unquote(cell: Column) -> Column:
        unescaped = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.like('"%"'), unescaped).otherwise(cell)

    cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_AND_COMMA), 1)
    return when(line.contains('"'), transform(cells, unquote)).otherwise(
        split(line, ",")
    )
