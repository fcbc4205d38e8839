"""Hold out the last labelled rows to evaluate a model on data that follows its training set."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from swipesift.operators.ordering import add_row_numbers
from swipesift.schema import ROW_ID, SPLITS, TRAINING_SPLITS, has_label, input_order

# By default the holdout is 20% of the rows, capped at this size.
_DEFAULT_HOLDOUT_ROWS = 100_000
_HOLDOUT_DIVISOR = 5


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the train and valid splits that are labelled 0 or 1."""
    return df.filter(col("split").isin(*TRAINING_SPLITS) & has_label())


def _count_fit_rows(n_rows: int, holdout_rows: int | None) -> int:
    if holdout_rows is None:
        holdout_rows = min(_DEFAULT_HOLDOUT_ROWS, n_rows // _HOLDOUT_DIVISOR)
    if holdout_rows < 0:
        raise ValueError("the holdout cannot have a negative size")
    if holdout_rows >= n_rows:
        raise ValueError(
            f"no row is left to fit: {n_rows} are labelled, {holdout_rows} held out"
        )
    return n_rows - holdout_rows


def assign_holdout_split(df: DataFrame, holdout_rows: int | None = None) -> DataFrame:
    """Return the training rows with ``row_no`` (input order) and ``side`` (fit or holdout)."""
    numbered_df, n_rows = add_row_numbers(filter_training_rows(df), input_order())
    is_fit_row = col("row_no") <= _count_fit_rows(n_rows, holdout_rows)
    return numbered_df.withColumn("side", when(is_fit_row, "fit").otherwise("holdout"))


def _is_at_or_after_row(index_df: DataFrame, row_no: int) -> Column:
    """Build a filter for rows at or after ``row_no`` that supports predicate pushdown."""
    matches = index_df.filter(col("row_no") == row_no).collect()
    if not matches:
        return lit(False)
    split, seq = matches[0].split, matches[0].seq
    later_splits = list(SPLITS[SPLITS.index(split) + 1 :])
    return col("split").isin(later_splits) | (
        (col("split") == split) & (col("seq") >= seq)
    )


@dataclass(frozen=True)
class HoldoutSplit:
    """The same split as ``assign_holdout_split``, without sorting or shuffling the wide rows."""

    fitted: DataFrame
    held_out: DataFrame
    n_fitted: int
    n_held_out: int
    places: DataFrame

    def without_fold(self, fold: int, n_folds: int) -> DataFrame:
        """Return the fit rows, excluding one of ``n_folds`` contiguous, equal-sized folds."""
        start, end = (-(-k * self.n_fitted // n_folds) + 1 for k in (fold, fold + 1))
        return self.fitted.filter(
            ~_is_at_or_after_row(self.places, start)
            | _is_at_or_after_row(self.places, end)
        )


def split_tail_holdout(df: DataFrame, holdout_rows: int | None = None) -> HoldoutSplit:
    labelled_df = filter_training_rows(df)
    index_df, n_rows = add_row_numbers(labelled_df.select(*ROW_ID), input_order())
    n_fit = _count_fit_rows(n_rows, holdout_rows)
    is_holdout = _is_at_or_after_row(index_df, n_fit + 1)
    return HoldoutSplit(
        labelled_df.filter(~is_holdout),
        labelled_df.filter(is_holdout),
        n_fit,
        n_rows - n_fit,
        index_df,
    )
