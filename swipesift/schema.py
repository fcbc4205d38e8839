"""Schemas, column groups and dataset splits for the transaction table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, find_in_set, lit
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

SPLITS = ("train", "valid", "valid2", "test")
LABELLED_SPLITS = ("train", "valid", "valid2")
TRAINING_SPLITS = ("train", "valid")
SCORING_SPLITS = ("valid", "test")

# Transaction keys are not unique, so rows are identified by split and sequence number.
ROW_ID = ("split", "seq")

IDS = ("chid", "cano", "mchno", "acqic")
CODES = ("etymd", "mcc", "stocn", "scity", "hcefg", "csmcu")
AMOUNTS = ("conam", "flam1")
FLAGS = ("ecfg", "insfg", "bnsfg", "ovrlt", "flbmk", "flg_3dsmk")
SPARSE_COLUMNS = ("etymd", "mcc", "stocn", "scity", "stscd", "hcefg", "csmcu")
CATEGORIES = ("contp", *SPARSE_COLUMNS)

# Raw input fields, in file order. Codes arrive as decimals such as 5.0.
RAW_SCHEMA = StructType(
    [
        StructField("txkey", StringType()),
        StructField("locdt", LongType()),
        StructField("loctm", LongType()),
        *(StructField(name, StringType()) for name in IDS),
        StructField("contp", LongType()),
        *(StructField(name, DoubleType()) for name in CODES),
        StructField("stscd", StringType()),
        *(StructField(name, DoubleType()) for name in AMOUNTS),
        *(StructField(name, LongType()) for name in FLAGS),
        StructField("label", LongType()),
    ]
)

LABELLED_SCHEMA = StructType([StructField("seq", LongType()), *RAW_SCHEMA])
UNLABELLED_SCHEMA = StructType(
    [field for field in LABELLED_SCHEMA if field.name != "label"]
)

LABEL_RELEASES_SCHEMA = StructType(
    [
        StructField("release_id", LongType()),
        StructField("txkey", StringType()),
        StructField("label", LongType()),
        StructField("release_day", LongType()),
    ]
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def split_schema(split: str) -> StructType:
    """Return the schema of a stored split: ``seq`` followed by the raw columns."""
    return LABELLED_SCHEMA if split in LABELLED_SPLITS else UNLABELLED_SCHEMA


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str = "the table"
) -> None:
    """Raise ``SchemaError`` if any required columns are missing, listing all of them."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise SchemaError(
            f"{description} lacks the columns {', '.join(missing_columns)}"
        )


def validate_split_schema(df: DataFrame, split: str) -> None:
    """Raise ``SchemaError`` unless the split has every expected column with the correct type.

    Extra columns are allowed, as are code columns already cast to long.
    """
    expected_schema = split_schema(split)
    require_columns(df, expected_schema.names, f"split {split}")
    actual_types = {field.name: field.dataType for field in df.schema}
    mismatches = [
        f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types[field.name] != field.dataType
        and not (field.name in CODES and actual_types[field.name] == LongType())
    ]
    if mismatches:
        raise SchemaError(f"in split {split}, {'; '.join(mismatches)}")


def split_no() -> Column:
    """Return the 1-based index of the row's split in delivery order."""
    return find_in_set(col("split"), lit(",".join(SPLITS)))


def input_order() -> list[Column]:
    """Return the sort keys that restore input order across unioned splits."""
    return [split_no(), col("seq")]


def has_label(label_col: str = "label") -> Column:
    """Return a predicate that is true where the label is valid (0 or 1)."""
    return col(label_col).isin(0, 1)
