"""Feature encoding and vector assembly, shared by training and scoring."""

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import compress
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from swipesift.operators.dictionary import build_dictionaries, encode
from swipesift.operators.group_stats import StatsLookup
from swipesift.schema import IDS, ROW_ID, require_columns
from swipesift.sources import files
from swipesift.sources.tables import read_table, write_table

# ID cardinality is too high for categorical features, so their group statistics are used instead.
NON_INPUT_COLUMNS = (*ROW_ID, "txkey", *IDS, "label")

# MLlib accepts neither null nor infinity, so these map to the extreme finite doubles.
_MAX_DOUBLE_SQL = f"{sys.float_info.max}D"


def get_input_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name not in NON_INPUT_COLUMNS]


def _is_missing(expr: str) -> str:
    return f"({expr} IS NULL OR isnan({expr}))"


class Slot(NamedTuple):
    """A feature vector entry: its input index, SQL expression and category count (0 if numeric)."""

    input_no: int
    sql: str
    n_categories: int = 0


@dataclass(frozen=True)
class InputLayout:
    """The ordered input columns, with a dictionary for each string column, such as ``stscd``.

    ``partly_missing`` lists the numeric columns missing in some, but not all, training rows.
    """

    names: Sequence[str]
    n_entries: Mapping[str, int]
    partly_missing: Sequence[str]
    max_categories: int
    dictionaries: StatsLookup | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        names: Sequence[str] | None = None,
        max_categories: int = 256,
    ) -> "InputLayout":
        """Build the string dictionaries and detect partially missing numeric columns."""
        names = list(names or get_input_columns(df))
        require_columns(df, names)
        string_cols = [
            name for name, dtype in df.dtypes if dtype == "string" and name in names
        ]
        n_entries = dict.fromkeys(string_cols, 0)
        dictionaries = None
        if string_cols:
            dictionaries = StatsLookup.compute(build_dictionaries(df, string_cols))
            n_entries |= dict(dictionaries.table.groupBy("key_name").count().collect())
        numeric_cols = [name for name in names if name not in string_cols]
        missing_exprs = (
            _is_missing(f"CAST(`{name}` AS DOUBLE)") for name in numeric_cols
        )
        n_rows, *n_missing = df.selectExpr(
            "count(*)", *map("count_if{}".format, missing_exprs)
        ).first()
        partly_missing = list(
            compress(numeric_cols, (0 < n < n_rows for n in n_missing))
        )
        return cls(names, n_entries, partly_missing, max_categories, dictionaries)

    def narrowed(self, names: Sequence[str]) -> "InputLayout":
        """Return the layout ``fit`` would build from the same rows for a subset of inputs."""
        n_entries = {name: n for name, n in self.n_entries.items() if name in names}
        dictionaries = None
        if n_entries:
            entries_df = self.dictionaries.table.filter(
                col("key_name").isin(*n_entries)
            )
            dictionaries = replace(self.dictionaries, table=entries_df)
        partly_missing = [name for name in names if name in self.partly_missing]
        return InputLayout(
            [*names], n_entries, partly_missing, self.max_categories, dictionaries
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        if self.dictionaries:
            write_table(self.dictionaries.table, folder, "dictionaries")
        fields = ("names", "n_entries", "partly_missing", "max_categories")
        files.write_record(
            spark, f"{folder}/inputs.json", {key: vars(self)[key] for key in fields}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "InputLayout":
        metadata = files.read_json(spark, f"{folder}/inputs.json")
        dictionaries = None
        if metadata["n_entries"]:
            dictionaries = StatsLookup.measure(
                read_table(spark, f"{folder}/dictionaries")
            )
        return cls(**metadata, dictionaries=dictionaries)

    def with_inputs(self, df: DataFrame) -> DataFrame:
        """Add the ``inputs`` array. Nulls are preserved, and unseen categories become null."""
        require_columns(df, self.names, "the model's input")
        index_cols = {name: f"{name}_index" for name in self.n_entries}
        encoded_df = (
            encode(df, self.dictionaries, list(index_cols)) if index_cols else df
        )
        exprs = ", ".join(
            f"CAST(`{index_cols.get(name, name)}` AS DOUBLE)" for name in self.names
        )
        return encoded_df.withColumn("inputs", F.expr(f"array({exprs})")).drop(
            *index_cols.values()
        )

    def _category_slots(self, input_no: int) -> list[Slot]:
        """Return one slot per digit of the category code, where code 0 means null or unseen.

        A split can distinguish at most ``max_categories`` values, so that is used as the base.
        Larger dictionaries get extra digits, which keeps the encoding free of collisions.
        """
        n_entries = self.n_entries[self.names[input_no]]
        base = max(self.max_categories, 2)
        code_sql = f"CAST(coalesce(inputs[{input_no}] + 1, 0) AS BIGINT)"
        slots, divisor = [], 1
        while divisor <= max(n_entries, 1):
            n_categories = min(base, n_entries // divisor + 1)
            slots.append(
                Slot(
                    input_no, f"DOUBLE({code_sql} DIV {divisor} % {base})", n_categories
                )
            )
            divisor *= base
        return slots

    @cached_property
    def slots(self) -> list[Slot]:
        """One slot per input, followed by extra category digits and missing-value indicators.

        Numeric inputs are binned by quantile, so rare nulls would otherwise be indistinguishable
        from the other values in their bin.
        """
        primary_slots, extra_slots = [], []
        for input_no, name in enumerate(self.names):
            if name in self.n_entries:
                low_digit, *high_digits = self._category_slots(input_no)
                primary_slots = [*primary_slots, low_digit]
                extra_slots = extra_slots + high_digits
            else:
                primary_slots.append(Slot(input_no, f"inputs[{input_no}]"))
            if name in self.partly_missing:
                extra_slots.append(
                    Slot(input_no, f"DOUBLE{_is_missing(primary_slots[-1].sql)}", 2)
                )
        return primary_slots + extra_slots

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add ``inputs`` and ``features``, an MLlib vector of ``slots`` with only finite values."""
        array_sql = f"array({', '.join(slot.sql for slot in self.slots)})"
        finite_sql = f"IF({_is_missing('x')}, -{_MAX_DOUBLE_SQL}, greatest(least(x, {_MAX_DOUBLE_SQL}), -{_MAX_DOUBLE_SQL}))"
        vector = array_to_vector(F.expr(f"transform({array_sql}, x -> {finite_sql})"))
        nominal = [
            {"idx": i, "num_vals": slot.n_categories}
            for i, slot in enumerate(self.slots)
            if 2 <= slot.n_categories <= self.max_categories
        ]
        attributes = {"nominal": nominal} if nominal else {}
        metadata = {"ml_attr": {"num_attrs": len(self.slots), "attrs": attributes}}
        return self.with_inputs(df).select(
            "*", vector.alias("features", metadata=metadata)
        )
