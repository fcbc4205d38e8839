"""Array expressions that scale to the large arrays produced by very long documents."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    element_at,
    flatten,
    get,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

_CHUNK_SIZE = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if per-element lambdas use it."""
    return transform(array(value), lambda x: body(x))[0]


def _split_into_chunks(values: Column) -> Column:
    """Split an array into fixed-size chunks, zero-padding the last one.

    Avoids ``slice``, which would copy the whole array for every chunk.
    """

    def build_chunk(start: Column) -> Column:
        padding = lit([0] * _CHUNK_SIZE)
        return transform(padding, lambda pad, i: coalesce(get(values, start + i), pad))

    return transform(sequence(lit(0), size(values), lit(_CHUNK_SIZE)), build_chunk)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum, over non-negative integers.

    Appending copies the array, so the scan runs within small chunks and across the chunk totals.
    """

    def scan(arr: Column, initial: Column) -> Column:
        def accumulate(acc: Column, x: Column) -> Column:
            return array_append(acc, combine(element_at(acc, -1), x))

        return aggregate(arr, array(initial), accumulate)

    def scan_chunks(chunks: Column) -> Column:
        totals = transform(chunks, lambda chunk: aggregate(chunk, lit(0), combine))
        offsets = F.slice(scan(totals, lit(0)), 1, size(chunks))
        return zip_with(
            chunks,
            offsets,
            lambda chunk, offset: F.slice(scan(chunk, offset), 2, _CHUNK_SIZE),
        )

    def scan_all(arr: Column) -> Column:
        return F.slice(flatten(let(_split_into_chunks(arr), scan_chunks)), 1, size(arr))

    return let(values, scan_all)
