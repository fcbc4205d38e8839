"""Exact value counts for many columns, without shuffling one row per value.

Each task counts one block of rows at a time, splits each column's distinct values into ranges, and
emits one compressed record per range. A hot value is therefore shuffled only once per block.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, isnan, sort_array

from swipesift.functions.batches import rebatch
from swipesift.functions.numbers import round_array
from swipesift.operators.ordering import RANGE_ID
from swipesift.operators.reshape import (
    COLUMNS_PER_SCAN,
    doubles_sql,
    unpivot_values,
    union_all,
)

BLOCK_ROWS = 250_000
# Approximate upper bound on the number of per-block distinct values in one range.
RANGE_VALUES = 1_000_000
_SAMPLES_PER_RANGE = 100
_NULL_RANGE = -1
_WORD_BYTES = 8

_RANGE_KEY_SCHEMA = f"column_no int, {RANGE_ID} int"
_COUNT_COLUMNS = ("n_rows", "n_fraud", "n_legit", "fraud_below", "legit_below")


def _pack_counts(values: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode sorted values, then byte-shuffle and compress them with their counts.

    Adjacent values differ only in their low bytes, so bytes are grouped by significance.
    """
    words = np.vstack([np.diff(values.view(np.int64), prepend=0), counts])
    planes = (
        words.view(np.uint8).reshape(len(words), -1, _WORD_BYTES).transpose(0, 2, 1)
    )
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack_counts(packed: bytes, n_values: int) -> tuple[np.ndarray, np.ndarray]:
    shape = 4, _WORD_BYTES, n_values
    planes = np.frombuffer(
        pa.decompress(packed, np.prod(shape), "zstd"), np.uint8
    ).reshape(shape)
    words = planes.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0]
    return words[0].cumsum().view(np.float64), words[1:]


def _compute_range_boundaries(
    df: DataFrame, columns: Sequence[str], decimals: int | None
) -> dict[int, list[float]]:
    """Sample the lower bounds of each column's ranges. They only affect how work is partitioned."""
    if df.count() <= RANGE_VALUES:
        return {}
    sample_df = df.sample(min(1.0, _SAMPLES_PER_RANGE / RANGE_VALUES), seed=0)
    sorted_values = sort_array(collect_set("value"))
    boundaries = F.filter(sorted_values, lambda _, i: (i + 1) % _SAMPLES_PER_RANGE == 0)
    sampled_values = unpivot_values(sample_df, columns, decimals=decimals).filter(
        ~isnan("value")
    )
    return dict(sampled_values.groupBy("column_no").agg(boundaries).collect())


def _count_values_by_label(
    cells: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their row counts: total, fraud, and neither label."""
    values, n_rows = np.unique(cells, return_counts=True)
    subsets = cells[labels == 1], cells[(labels != 0) & (labels != 1)]
    counts = (
        np.bincount(values.searchsorted(subset), minlength=len(values))
        for subset in subsets
    )
    return values, np.array([n_rows, *counts])


def _compute_partial_counts(
    df: DataFrame,
    column_offset: int,
    boundaries: Mapping[int, list[float]],
    decimals: int | None,
) -> DataFrame:
    block_rows = BLOCK_ROWS
    types = {
        "column_no": pa.int32(),
        RANGE_ID: pa.int32(),
        "size": pa.int64(),
        "packed": pa.binary(),
    }

    def count_column(
        column: pa.ChunkedArray, labels: np.ndarray, column_no: int
    ) -> Iterator[tuple]:
        is_null = column.is_null().to_numpy()
        if is_null.any():
            yield _NULL_RANGE, *_count_values_by_label(
                np.zeros(is_null.sum()), labels[is_null]
            )
            column = column.drop_null()
            labels = labels[~is_null]
        cells = column.to_numpy() + 0.0
        values, counts = _count_values_by_label(
            cells if decimals is None else round_array(cells, decimals), labels
        )
        offsets = [0, *values.searchsorted(boundaries.get(column_no, [])), len(values)]
        for range_id, (start, end) in enumerate(pairwise(offsets)):
            if start < end:
                yield range_id, values[start:end], counts[:, start:end]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, block_rows):
            labels = block.column(0).to_numpy()
            records = [
                (column_no, range_id, len(values), _pack_counts(values, counts))
                for column_no, column in enumerate(
                    block.columns[1:], start=column_offset
                )
                for range_id, values, counts in count_column(column, labels, column_no)
            ]
            yield pa.record_batch(
                list(zip(*records, strict=True)), schema=pa.schema(types)
            )

    return df.mapInArrow(
        count_partition, f"{_RANGE_KEY_SCHEMA}, size long, packed binary"
    )


def _merge_partial_counts(pieces: pa.Table) -> pa.Table:
    unpacked = map(
        _unpack_counts, pieces["packed"].to_pylist(), pieces["size"].to_pylist()
    )
    all_values, counts = map(np.hstack, zip(*unpacked, strict=True))
    values, inverse = np.unique(all_values, return_inverse=True)
    n_rows, n_fraud, n_neither = (
        np.bincount(inverse, row).astype(np.int64) for row in counts
    )
    n_legit = n_rows - n_fraud - n_neither
    totals = (
        n_rows,
        n_fraud,
        n_legit,
        n_fraud.cumsum() - n_fraud,
        n_legit.cumsum() - n_legit,
    )
    is_null = pieces[RANGE_ID][0].as_py() == _NULL_RANGE
    return pa.table(
        {
            name: pa.repeat(pieces[name][0], len(values))
            for name in ("column_no", RANGE_ID)
        }
        | {"value": pa.nulls(1, pa.float64()) if is_null else values}
        | dict(zip(_COUNT_COLUMNS, totals, strict=True))
    )


def count_values_by_range(
    df: DataFrame, columns: Sequence[str], decimals: int | None
) -> DataFrame:
    """Count ``n_rows``, ``n_fraud`` and ``n_legit`` per ``column_no`` and ``value``, null included.

    Each column's values are split into consecutive ranges, numbered by ``RANGE_ID``.
    ``fraud_below`` and ``legit_below`` count the rows with a smaller value in the same range.
    """
    boundaries = _compute_range_boundaries(df, columns, decimals)

    def count_column_batch(offset: int) -> DataFrame:
        exprs = doubles_sql(
            df, ["label", *columns[offset : offset + COLUMNS_PER_SCAN]], None
        )
        aliased = (f"{sql} AS cell_{i}" for i, sql in enumerate(exprs))
        return _compute_partial_counts(
            df.selectExpr(*aliased), offset, boundaries, decimals
        )

    partial_counts = union_all(
        map(count_column_batch, range(0, len(columns), COLUMNS_PER_SCAN))
    )
    schema = ", ".join(
        [
            _RANGE_KEY_SCHEMA,
            "value double",
            *(f"{name} long" for name in _COUNT_COLUMNS),
        ]
    )
    return partial_counts.groupBy("column_no", RANGE_ID).applyInArrow(
        _merge_partial_counts, schema
    )
