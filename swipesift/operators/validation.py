"""Data quality checks that validate input transactions against the feature job's assumptions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from swipesift.functions.clock import is_invalid_hhmmss
from swipesift.operators.lookup import Lookup, attach
from swipesift.schema import (
    AMOUNTS,
    FLAGS,
    IDS,
    LABELLED_SPLITS,
    ROW_ID,
    has_label,
    split_no,
)
from swipesift.sources.tables import create_local_df

REQUIRED_COLUMNS = ("locdt", "loctm", *IDS, "contp", *AMOUNTS, *FLAGS)


def _row_position() -> Column:
    return struct(split_no().alias("split_no"), "seq")


def _validation_rules() -> dict[str, Column]:
    has_valid_label = coalesce(has_label(), lit(False))
    return {
        "missing_value": expr(
            " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)
        ),
        "bad_clock": is_invalid_hhmmss(col("loctm")),
        "bad_flag": expr(" OR ".join(f"{name} NOT IN (0, 1)" for name in FLAGS)),
        "bad_label": col("split").isin(*LABELLED_SPLITS) & ~has_valid_label,
        "repeated_key": _row_position() > col("first_place"),
    }


def find_rule_violations(df: DataFrame) -> DataFrame:
    """Return one row per input row and violated ``rule_name``, across the combined splits.

    The first occurrence of a key is not flagged as a duplicate.
    """
    duplicate_keys = (
        df.groupBy("txkey")
        .agg(F.count("*").alias("copies"), F.min(_row_position()).alias("first_place"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    violations = array(
        *(when(is_violated, name) for name, is_violated in _validation_rules().items())
    )
    return (
        attach(df, Lookup.compute(duplicate_keys, "txkey"))
        .select(*ROW_ID, explode(violations).alias("rule_name"), "txkey")
        .filter(isnotnull("rule_name"))
    )


def summarise_splits(df: DataFrame, n_columns: Mapping[str, int]) -> DataFrame:
    """Summarise size, day range and label balance for each split in ``n_columns``, even if empty."""
    counts = {
        "n_txkeys": count_distinct("txkey"),
        "n_cardholders": count_distinct("chid"),
        "n_labelled": count_if(has_label()),
        "n_fraud": count_if(col("label") == 1),
    }
    split_stats = df.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        *(count.alias(name) for name, count in counts.items()),
        F.min("locdt").alias("first_day"),
        F.max("locdt").alias("last_day"),
    )
    splits = create_local_df(
        df.sparkSession, n_columns.items(), "split string, n_columns int"
    )
    return (
        splits.join(split_stats, "split", "left")
        .fillna(0, ["n_rows", *counts])
        .select("split", "n_rows", "n_columns", *counts, "first_day", "last_day")
    )
