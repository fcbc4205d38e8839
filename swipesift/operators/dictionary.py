"""Dictionary encoding of categorical columns as small integers, consistent across splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from swipesift.operators.group_stats import GROUP, StatsLookup
from swipesift.operators.ordering import add_running_sums
from swipesift.operators.reshape import stack_keys


def build_dictionaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values as strings, indexed in code point order."""
    entries = stack_keys(df, columns).select(*GROUP).dropna().distinct()
    ranked = add_running_sums(
        entries.withColumn("n", lit(1)), ["key_name"], ["key_value"], ["n"]
    )
    return ranked.select(*GROUP, col("n_before").cast("int").alias("index"))


def encode(
    df: DataFrame, dictionaries: StatsLookup, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_index`` for each column. Null and unseen values get a null index."""
    return dictionaries.attach_to(df, dict.fromkeys(columns, ("index",)))
