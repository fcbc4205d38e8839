"""Document columns, keys and helpers for handling duplicate or null ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from swipesift.operators.lookup import Lookup, join_unsalted

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Rows with the same id and text are duplicates of one document.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Words are delimited by ASCII whitespace; terms are sequences of letters, marks and digits.
WHITE_SPACE = r"\x20\x09-\x0D"
TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
WORD = f"[^{WHITE_SPACE}]+"
TERM = f"[{TERM_CHARACTERS}]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_cols
    )


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return ``texts`` plus the ``text_hash`` column required by ``DOCUMENT_KEY``."""
    return texts(docs, *extra_cols).withColumn("text_hash", xxhash64("text"))


def row_as_struct() -> Column:
    """Nest all input columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def corpus_sort_key(*extra_keys: str) -> Column:
    """Return a struct that identifies documents or their parts and sorts them by id, nulls last."""
    return struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY, *extra_keys)


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate ``(id, value)`` rows, dropping null ids and keeping the maximum value per id.

    Only the ids are shuffled to detect duplicates, so a table without any avoids a full shuffle.
    """
    id_col, value_col = df.columns
    valid_df = df.dropna(subset=id_col)
    duplicate_ids = Lookup.compute(
        valid_df.groupBy(id_col).count().filter("count > 1").select(id_col), id_col
    )
    if duplicate_ids.is_empty:
        return valid_df
    deduplicated_df = (
        join_unsalted(valid_df, duplicate_ids, "left_semi")
        .groupBy(id_col)
        .agg(F.max(value_col))
    )
    return join_unsalted(valid_df, duplicate_ids, "left_anti").union(deduplicated_df)
